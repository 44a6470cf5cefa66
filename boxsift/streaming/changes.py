"""Upsert tables for streaming results: a change log compacted on read.

``foreachBatch`` writes each micro-batch's changed rows to
``<table>/batch=<id>`` (overwriting that folder, so a replayed batch after a
restart replaces its own output instead of adding to it). Reading the table
keeps, per key, the row of the latest batch. Together with the query's
checkpoint this gives exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(table: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function appending a batch's rows as its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id:012d}")

    return write


def read_current(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key over all committed batches."""
    log = spark.read.parquet(table)
    cols = [c for c in log.columns if c not in (*keys, "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return latest.select(*keys, "_r.*")


def read_all(spark: SparkSession, table: str) -> DataFrame:
    """Every appended row (for append-mode outputs)."""
    return spark.read.parquet(table).drop("batch")
