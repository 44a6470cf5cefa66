"""Group documents whose sets of five-word shingles are similar.

Candidates are found by banding: sets meet in a tile if they agree on all
elements of one stretch of the hash range. Two sets that share four fifths of
their elements agree on many stretches, so they almost surely meet in some tile;
unlike sets hardly meet. Within a tile each set is a point of group counts in an
R-tree, which leaves out pairs that cannot be similar enough. From 32 elements
on, a pair right at the limit is missed with a chance of up to 1 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.llm import count_tree
from boxsift.llm.linking import similar_components
from boxsift.llm.tables import written
from boxsift.llm.words import groups_of_texts, mix, shingle_sets

#: stretches that a set enters per size band; a pair at the limit agrees on each with a chance above 0.4
STRETCHES = 32
#: sets below 2^5 elements enter a tile per element, as many as they may lack in a similar set, and one
SMALL = 5


def identity(elements: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int((mix(elements).sum(dtype=np.uint64) ^ mix(np.array([len(elements)], np.uint64))[0]).astype(np.int64))


def tile_keys(elements: np.ndarray) -> np.ndarray:
    """The tiles that a set enters.

    Bands double in size, and a set also enters the next band if a similar
    set can be there. Within a band all sets cut the hash range alike, into
    stretches of 1 to 4 elements; a stretch's key names all elements in it.
    Keys of neighbouring bands have places of their own, an empty place is 0.
    """
    size = len(elements)
    bands = {max(SMALL, int(size).bit_length()), max(SMALL, int(size * 5 // 4).bit_length())}
    keys = np.zeros(2 * STRETCHES, np.uint64)
    for band in bands:
        own = keys[band % 2 * STRETCHES:][:STRETCHES]
        if band == SMALL:
            count = size - -(-size * 4 // 5) + 1
            own[:count] = mix(elements[:count])
            continue
        # bit_length b holds sizes 2^(b-1) to 2^b - 1
        count = np.uint64(2 ** band * 2 // 5 if band <= 8 else 2 ** band // 4)
        stretch = ((elements >> np.uint64(32)) * count) >> np.uint64(32)
        end = int(np.searchsorted(stretch, STRETCHES))
        if end:
            stretch = stretch[:end]
            starts = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
            content = np.add.reduceat(mix(elements[:end]), starts)
            own[stretch[starts]] = mix(content + mix(stretch[starts] * np.uint64(64) + np.uint64(band)))
    return keys.astype(np.int64)


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``(key, body, n_shingles, component_id)``, one row per input row.

    Words are split at ASCII white space and compared without the case of A-Z.
    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``percent`` (80 or more); ``component_id`` is the smallest
    key reachable by links, its own included. A text of fewer words is one
    shingle; one without words, or null, has none and links with nothing.
    ``body`` is the hash of the text, to tell rows apart that repeat a key.
    Other columns are ignored. Sets are named by 64-bit hashes.
    """
    if percent < 80:
        raise ValueError("tiles are made for similarities of 80 percent or more")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in groups_of_texts(texts):
                own = batch.iloc[part]
                sets = shingle_sets(texts[part], lower=True)
                yield pd.DataFrame({
                    "key": own["key"].to_numpy(), "body": own["body"].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "id": [identity(s) if len(s) else body for s, body in zip(sets, own["body"])],
                    "point": [count_tree.point(s) if len(s) else None for s in sets],
                    "keys": [tile_keys(s) if len(s) else None for s in sets]})

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("body"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    described = written(rows.mapInPandas(describe, f"key {kind}, body long, n_shingles long, id long, point binary, keys array<long>"), "described")
    filled = described.where("n_shingles > 0")
    items = written(filled.dropDuplicates(["id"]).select("id", "key", "body", "point", "keys"), "sets-found")

    def bodies(ids: DataFrame) -> DataFrame:
        wanted = items.join(ids, "id").select("id", "body")
        return rows.join(wanted, "body").select("id", "text")

    found = similar_components(items, bodies, percent, lower=True)
    labelled = described.select("key", "body", "n_shingles", "id").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = written(labelled.select("key", "body", "n_shingles", "component"), "labelled")
    smallest = labelled.groupBy("component").agg(F.min("key").alias("component_id"))
    return labelled.join(smallest, "component").select(F.col("key").alias(key), "body", "n_shingles", "component_id")
