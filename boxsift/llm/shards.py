"""Deal rows into shards of exact size by a uniform random permutation.

How many rows of each input partition go to each shard is drawn first, from
the distribution that a uniform shuffle of all rows would give (multivariate
hypergeometric). Every partition then deals its own rows at random into
exactly those counts, one exchange moves them, and each shard is permuted
again. Shard sizes are exact by construction and no row is sorted globally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift.llm.tables import written
from boxsift.session import work_root

#: numpy draws from populations below this; larger ones are halved first
_DRAW_LIMIT = 900_000_000


def _large_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` draws without replacement are good, for any population.

    Inverts the distribution on a window of 40 deviations around its mode,
    built from the ratios of neighbouring probabilities.
    """
    total = good + bad
    low, high = max(0, sample - bad), min(good, sample)
    mean = sample * good / total
    spread = int(40 * np.sqrt(mean * (bad / total) * max(total - sample, 1) / max(total - 1, 1)) + 40)
    low, high = max(low, int(mean) - spread), min(high, int(mean) + spread)
    if low >= high:
        return low
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def _deal(rng: np.random.Generator, sizes: np.ndarray, sample: int) -> np.ndarray:
    """Counts per shard of ``sample`` rows drawn without replacement from shards of ``sizes``."""
    total = int(sizes.sum())
    if total < _DRAW_LIMIT:
        return rng.multivariate_hypergeometric(sizes, sample, method="marginals")
    out = np.zeros_like(sizes)
    for i, size in enumerate(sizes):
        rest = total - int(size)
        out[i] = _large_hypergeometric(rng, int(size), rest, sample) if rest else sample
        sample, total = sample - int(out[i]), rest
    return out


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows of each partition that go to each shard; columns differ by one at most.

    Partitions are drawn in blocks, so that only the draws between blocks see
    the whole population.
    """
    total = sum(rows)
    left = np.full(shards, total // shards, np.int64)
    left[: total % shards] += 1
    rng = np.random.default_rng([seed, shards, 0])
    out = np.zeros((len(rows), shards), np.int64)
    start = 0
    while start < len(rows):
        end, block = start + 1, rows[start]
        while end < len(rows) and block + rows[end] < _DRAW_LIMIT // 2:
            block, end = block + rows[end], end + 1
        own = _deal(rng, left, block)
        left = left - own
        for i in range(start, end):
            out[i] = _deal(rng, own, rows[i])
            own = own - out[i]
        start = end
    return out


def _destinations(seed: int, partition: int, counts: list[int], pieces: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shard, piece and order key of each row of a partition, by position."""
    rng = np.random.default_rng([seed, partition, 1])
    shard = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    rng.shuffle(shard)
    order = rng.integers(0, 1 << 62, len(shard), dtype=np.int64)
    return shard, (order >> 40) * pieces >> 22, order


def into_shards(df: DataFrame, shards: int, seed: int = 0, piece_rows: int = 1_000_000) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, from 0 without gaps).

    Every permutation of the rows is equally likely, and shard sizes differ by
    one row at most. Shards above ``piece_rows`` are permuted in pieces whose
    sizes are known from the draw, so no task holds a whole shard. Rows are
    taken by position: nulls, repeated rows and repeated keys need no care.
    An input without rows gives none. Like-named input columns are replaced.
    """
    spark = df.sparkSession
    work_root(spark)  # sets the folder that checkpoint() needs
    fixed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")).checkpoint()
    counted = fixed.groupBy(F.spark_partition_id().alias("part")).count().collect()  # a row per input partition
    rows = {r["part"]: r["count"] for r in counted}
    parts = sorted(rows)
    matrix = communication_matrix([rows[p] for p in parts], shards, seed)
    plan = {p: matrix[i].tolist() for i, p in enumerate(parts)}
    pieces = max(1, -(-sum(rows.values()) // (shards * piece_rows)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, where = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            if where is None:
                where = _destinations(seed, part, plan[part], pieces)
            new = [pa.array(column[at:at + batch.num_rows]) for column in where]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=["row", "shard", "piece", "key"])
            at += batch.num_rows

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch["id"]:
                shard, piece, _ = _destinations(seed, int(part), plan[int(part)], pieces)
                sizes = np.bincount(shard * pieces + piece, minlength=shards * pieces)
                at = np.flatnonzero(sizes)
                yield pd.DataFrame({"shard": (at // pieces).astype("int32"), "piece": at % pieces, "rows": sizes[at]})

    schema = T.StructType([fixed.schema["row"], T.StructField("shard", T.IntegerType()),
                           T.StructField("piece", T.LongType()), T.StructField("key", T.LongType())])
    dealt = fixed.mapInArrow(deal, schema)
    local = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key")) - 1
    placed = dealt.withColumn("slot", local.cast("long"))
    if pieces > 1:
        parts_df = spark.createDataFrame([(p,) for p in parts], "id long").repartition(max(1, len(parts) // 64))
        sizes = parts_df.mapInPandas(count_pieces, "shard int, piece long, rows long").groupBy("shard", "piece").agg(F.sum("rows").alias("rows"))
        before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
        offsets = written(sizes.select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")), "shard-offsets")
        placed = placed.join(offsets, ["shard", "piece"]).withColumn("slot", F.col("slot") + F.col("offset"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")
