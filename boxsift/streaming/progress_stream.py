"""Structured Streaming jobs over a stream of progress events.

Events may arrive late and more than once. Every job sets a watermark on the
event time ``ts`` (3 hours by default): an event more than that behind the
latest event seen may be dropped, so state for finished windows, sessions and
duplicates can be evicted. Each job writes to a sink table through a
checkpoint folder, so a stopped query restarts where it stopped.

* :func:`dedup_events`   – each event once (append).
* :func:`snapshots`      – one reading per task and fixed interval (append).
* :func:`task_sessions`  – activity sessions split at silences (append).

Count, rate and ETA per task and alerts for silent tasks need state of their
own; see :mod:`boxsift.streaming.task_state`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.streaming.changes import batch_writer

WATERMARK = "3 hours"
#: State in RocksDB; a batch saves only its changes, and rows are not looked up just to count them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def dedup_events(events: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Drop redelivered events: copies share ``event_id`` and ``ts``.

    A copy arriving after the watermark passed its ``ts`` is late and dropped,
    so each event is emitted once while the dedup state stays bounded.
    """
    return events.withWatermark("ts", delay).dropDuplicates(["event_id", "ts"])


def snapshots(events: DataFrame, interval: str = "60 seconds", min_items: float = 1.0,
              delay: str = WATERMARK) -> DataFrame:
    """Per task and tumbling window of ``interval``: items and events, when items >= min_items."""
    d = dedup_events(events, delay)
    agg = d.groupBy("task", F.window("ts", interval).alias("w")).agg(
        F.sum(F.when(F.col("kind") == "update", F.col("delta"))).alias("items"),
        F.count("*").alias("events"))
    return agg.where(F.col("items") >= min_items).select(
        "task", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "items", "events")


def task_sessions(events: DataFrame, gap: str = "10 seconds", delay: str = WATERMARK) -> DataFrame:
    """Sessions of each task: consecutive events at most ``gap`` apart."""
    d = dedup_events(events, delay)
    agg = d.groupBy("task", F.session_window("ts", gap).alias("s")).agg(
        F.count("*").alias("events"), F.sum(F.when(F.col("kind") == "update", F.col("delta"))).alias("items"))
    return agg.select("task", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      "events", "items")


def run_to_table(stream: DataFrame, table: str, checkpoint: str, mode: str = "append",
                 available_now: bool = True):
    """Start ``stream`` into a change-log table; returns the started query.

    State is kept in RocksDB, which holds more than a worker's memory.
    """
    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    try:
        return writer.start()
    finally:  # a started query has its own copy of the settings
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
