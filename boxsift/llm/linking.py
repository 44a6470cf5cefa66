"""Components of similar sets, from keys that similar sets share.

Comparing all rows of a key with each other would take the square of a large
group of near copies. So one row of each key stands for it first, and what
links to it is one component. Only rows that share a key and are still in
different components are compared with each other after that, where they meet;
what leaves a task are the links that join components, fewer than its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.llm import count_tree
from boxsift.llm.tables import written
from boxsift.llm.tiles import meets, pairs_within_keys
from boxsift.llm.words import groups_of_texts, shingle_sets
from boxsift.operators.components import connected_components


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets' Jaccard similarity is at least ``percent``."""
    both = np.sort(np.concatenate([one, other]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared > 0 and 100 * shared >= percent * (len(both) - shared)


def shingles_of(ids: DataFrame, bodies: Callable[[DataFrame], DataFrame], lower: bool) -> DataFrame:
    """``(id, elements)``: the sets of five-word shingles of some texts, written once.

    ``bodies(ids)`` gives ``(id, text)``, the text as binary.
    """
    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts):
                yield pd.DataFrame({"id": batch["id"].iloc[part].to_numpy(), "elements": [s.tobytes() for s in shingle_sets(texts[part], lower=lower)]})

    return written(bodies(ids).dropDuplicates(["id"]).mapInPandas(to_sets, "id long, elements binary"), "sets")


def shingle_links(pairs: DataFrame, bodies: Callable[[DataFrame], DataFrame], percent: int, lower: bool) -> DataFrame:
    """The pairs ``(a, b)`` whose texts' sets of five-word shingles are similar enough, compared exactly."""
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_similar(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), percent)
                    for one, other in zip(batch["one"], batch["other"])]
            yield batch.loc[keep, ["a", "b"]]

    ids = written(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared")
    sets = shingles_of(ids, bodies, lower)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("elements").alias("other")), "b"))
    return both.mapInPandas(similar, "a long, b long")


def _top(joined: dict[int, int], component: int) -> int:
    """The component that ``component`` has become part of."""
    path = []
    while component in joined:
        path.append(component)
        component = joined[component]
    joined.update(dict.fromkeys(path, component))
    return component


def similar_components(items: DataFrame, bodies: Callable[[DataFrame], DataFrame], percent: int = 80, lower: bool = False) -> DataFrame:
    """``(id, component)`` of all items that are similar to another.

    ``items`` has ``id`` (unique), ``point`` (group counts of the item's set)
    and ``keys`` (as many for each item, 0 for none); two similar items have at
    least one key in common.
    """
    points = items.select("id", "point")
    keyed = items.select("id", F.explode("keys").alias("key")).where("key != 0")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = written(keyed.join(sizes, "key"), "shared-keys")

    def bounded(pairs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    keep = count_tree.may_match(count_tree.points(batch["one"].tolist()), count_tree.points(batch["other"].tolist()), percent)
                    yield batch.loc[keep, ["a", "b"]]

        return (pairs.join(points.select(F.col("id").alias("a"), F.col("point").alias("one")), "a")
                .join(points.select(F.col("id").alias("b"), F.col("point").alias("other")), "b").mapInPandas(run, "a long, b long"))

    # the original of many edited copies shares more keys than any copy does, so it stands for its keys
    scored = shared.join(shared.groupBy("id").agg(F.sum("members").alias("score")), "id")
    heads = scored.groupBy("key").agg(F.max(F.struct("score", "id")).alias("head"))
    # each item meets two of its keys' heads: the one with most company, and the one that most keys name
    met = (shared.join(heads, "key").where("id != head.id").groupBy("id", "head").count()
           .groupBy("id").agg(F.max("head").alias("best"), F.max(F.struct("count", "head")).alias("most")))
    first = met.select("id", F.explode(F.array_distinct(F.array("best.id", "most.head.id"))).alias("head")) \
        .select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    first = written(bounded(first), "first-pairs")
    links = written(shingle_links(first, bodies, percent, lower), "first-links")
    known = written(connected_components(links), "first-components")

    members = shared.join(known, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    several = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")

    def candidates(frame: pd.DataFrame, side: np.ndarray, points: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows in different components whose points allow a link, under the first key that both have."""
        i, j = count_tree.matches(count_tree.points(points), percent)
        own = frame["component"].to_numpy()
        keep = (own[i] != own[j]) & meets(side, i, j)
        i, j = i[keep], j[keep]
        keys = np.stack(frame["keys"]) if len(i) else None
        for start in range(0, len(i), 20_000):
            a, b = i[start:start + 20_000], j[start:start + 20_000]
            common = (keys[a] == keys[b]) & (keys[a] != 0)
            counts = ~common.any(1) | (keys[a, common.argmax(1)] == frame["key"].iloc[0])
            yield a[counts], b[counts]

    def search(frame: pd.DataFrame, side: np.ndarray) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(frame), bool)
        for a, b in candidates(frame, side, frame["point"].tolist()):
            found[a] = found[b] = True
        if found.any():
            yield frame.loc[found, ["key", "id", "component"]]

    def compare(frame: pd.DataFrame, side: np.ndarray) -> Iterator[pd.DataFrame]:
        sets = [np.frombuffer(e, np.uint64) for e in frame["elements"]]
        own, ids = frame["component"].tolist(), frame["id"].tolist()
        joined: dict[int, int] = {}
        links = []
        for a, b in candidates(frame, side, [count_tree.point(s) for s in sets]):
            for x, y in zip(a.tolist(), b.tolist()):
                # components that a link of this tile has joined need no second one
                one, other = _top(joined, own[x]), _top(joined, own[y])
                if one != other and _similar(sets[x], sets[y], percent):
                    joined[one] = other
                    links.append((ids[x], ids[y]))
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])

    # points are short and leave few rows, so only those rows' sets have to move
    rows = members.join(several, "key").join(items.select("id", "point", "keys"), "id")
    left = written(pairs_within_keys(rows, search, "key long, id long, component long").distinct(), "open-keys")
    rows = left.join(items.select("id", "keys"), "id").join(shingles_of(left.select("id").distinct(), bodies, lower), "id")
    # long sets count for more, so that a tile's size in bytes is bounded as well
    more = pairs_within_keys(rows, compare, "a long, b long", weight=1 + F.octet_length("elements") / 16_000)
    return connected_components(links.union(more))
