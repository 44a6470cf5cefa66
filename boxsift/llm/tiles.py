"""Compare rows that share a key, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pairs_within_keys(rows: DataFrame, find: Callable[[pd.DataFrame, np.ndarray], Iterator[pd.DataFrame]], schema: str,
                      block_rows: int = 2000, weight: Column | None = None) -> DataFrame:
    """What ``find`` returns for the rows of each key, over all their pairs.

    ``rows`` has ``key``, ``id`` and what ``find`` needs. The rows of a frequent
    key are dealt into blocks of about ``block_rows`` by their id, and each two
    blocks meet in a tile of their own, so no task gets all rows of a key. A row
    counts as ``weight`` rows if that is given.
    ``find(rows, side)`` gets a tile; pairs count if their ``side`` differs or
    is -1 (a tile of one block).
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.sum(F.lit(1) if weight is None else weight) / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (rows.join(sizes, "key").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("tile", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
             .withColumn("side", F.when(F.col("block") == F.col("other"), F.lit(0)).otherwise(F.signum(F.col("block") - F.col("other"))).cast("int"))
             .drop("blocks", "block", "other"))

    def tile(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(frame) > 1:
            side = frame["side"].to_numpy()
            yield from find(frame, side if side.any() else np.full(len(side), -1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            tiles = frame["tile"].to_numpy()
            cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1)]
            for start, end in zip(cuts, cuts[1:]):
                yield from tile(frame.iloc[start:end])
            rest = frame.iloc[cuts[-1]:]
        if rest is not None:
            yield from tile(rest)

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInPandas(run, schema)


def meets(side: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether rows i and j of a tile are to be compared in it."""
    return (side[i] == -1) | (side[i] != side[j])
