"""Find embeddings that point almost the same way, by spherical-cap filters.

A filter is a direction; a vector enters the filters whose direction it is
close to. Directions are products: any code word for the first half of the
components with any for the second half. So a vector finds all its filters by
comparing itself with two short lists, although there are as many filters as
pairs of code words. Near vectors enter common filters; others rarely do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.llm.tables import written
from boxsift.llm.tiles import meets, pairs_within_keys
from boxsift.operators.components import connected_components

#: at least and at most so many code words per half; with few, some vectors lie far from all
FEWEST, MOST = 256, 4096


def code_words(vectors: int) -> int:
    """Code words per half for about four filters per vector, so that unlike vectors in a filter stay few."""
    return min(MOST, max(FEWEST, int(np.ceil(np.sqrt(4 * vectors)))))


@lru_cache(maxsize=8)
def _codes(words: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit code words for both halves, turned so that no half of the components matters more."""
    rng = np.random.default_rng([words, size])
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    split = (size + 1) // 2
    halves = []
    for part in (turn[:split], turn[split:]):
        found = rng.standard_normal((words, len(part)))
        halves.append((found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)) @ part)
    return halves[0], halves[1]


@lru_cache(maxsize=8)
def _least_product(words: int, size: int, similarity: float, common: float, pairs: int = 100) -> float:
    """The bound at which random pairs at the limit share ``common`` filters on average, from some of the filters."""
    rng = np.random.default_rng(5)
    one = _unit(rng.standard_normal((pairs, size)))
    across = rng.standard_normal((pairs, size))
    across -= (across * one).sum(1, keepdims=True) * one
    other = similarity * one + np.sqrt(1 - similarity ** 2) * across / np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-9)
    first, second = (code[:FEWEST].T for code in _codes(words, size))
    share = min(1.0, FEWEST / words) ** 2
    wanted = max(1, round(pairs * common * share))
    top = np.empty(0)
    for x, y in zip(one, other):
        shared = np.minimum(np.add.outer(x @ first, x @ second), np.add.outer(y @ first, y @ second)).ravel()
        top = np.concatenate([top, np.partition(shared, -min(wanted, len(shared)))[-wanted:]])
        top = np.partition(top, -min(wanted, len(top)))[-wanted:]
    return float(top.min())


def filters_of(vectors: np.ndarray, words: int, similarity: float, common: float = 12.0) -> tuple[np.ndarray, np.ndarray]:
    """``(row, filter)`` for every filter that a unit vector enters.

    Those are all above the bound, and the products of its three best code
    words in either half, so that vectors far from all filters meet others too.
    """
    size = vectors.shape[1]
    least = _least_product(words, size, similarity, common)
    first, second = (vectors @ code.T for code in _codes(words, size))
    rows, heads = np.nonzero(first >= least - second.max(1, keepdims=True))
    at, tails = np.nonzero(second[rows] >= (least - first[rows, heads])[:, None])
    best = [np.argpartition(values, -3, axis=1)[:, -3:] for values in (first, second)]
    always = (best[0][:, :, None] * words + best[1][:, None, :]).reshape(len(vectors), -1)
    found = np.unique(np.stack([np.append(rows[at], np.repeat(np.arange(len(vectors)), 9)),
                                np.append(heads[at] * words + tails, always.ravel())]), axis=1)
    return found[0], found[1]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def link_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = 0.95) -> DataFrame:
    """``(key, n_links, component_id, kept)``, one row per input row.

    Two vectors are linked if they share a filter and their cosine in double
    precision is at least ``similarity``; no pair below it is linked, and above
    it hardly any at the very limit is missed, and none much
    closer. Equal vectors are compared once and counted in full. A vector that
    is null, zero, empty or holds a null or non-finite component links with
    nothing, nor do vectors of different lengths link. ``component_id`` is the
    smallest key reachable by links; ``kept`` marks it. Other columns are ignored.
    """
    value = F.col(vector).cast("array<double>")
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    sound = F.coalesce(sound, F.lit(False))
    rows = table.select(F.col(key).alias("key"), F.when(sound, F.xxhash64(F.size(value), value)).alias("id"), F.when(sound, value).alias("vector"))
    distinct = written(rows.where("id is not null").groupBy("id").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    words = code_words(distinct.count())

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["vector"].map(len)):
                for start in range(0, len(own), 256):
                    part = own.iloc[start:start + 256]
                    at, found = filters_of(_unit(np.stack(part["vector"])), words, similarity)
                    yield pd.DataFrame({"id": part["id"].to_numpy()[at], "key": found * 65_537 + size})

    def close(frame: pd.DataFrame, side: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, unit = frame["id"].to_numpy(), _unit(np.stack(frame["vector"]))
        i, j = np.nonzero(np.triu(unit @ unit.T >= similarity, 1))
        keep = meets(side, i, j)
        a, b = ids[i[keep]], ids[j[keep]]
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    entered = written(distinct.select("id", "vector").mapInPandas(enter, "id long, key long"), "filters")
    shared = entered.groupBy("key").count().where("count > 1").select("key")
    candidates = entered.join(shared, "key").join(distinct.select("id", "vector"), "id")
    links = written(pairs_within_keys(candidates, close, "a long, b long").distinct(), "vector-links")

    ends = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
    reached = (ends.join(distinct.select(F.col("id").alias("other"), "copies"), "other").groupBy("id").agg(F.sum("copies").alias("others")))
    classes = written(distinct.select("id", "copies").join(reached, "id", "left").join(connected_components(links), "id", "left")
                      .select("id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                              F.coalesce("component", "id").alias("component")), "vector-classes")
    labelled = rows.select("key", "id").join(classes, "id", "left")
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("key").alias("least"))
    component = F.coalesce("least", "key")
    return (labelled.join(smallest, "component", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept")))
