"""Live values per task from a stream of progress events, in state that takes events of any age.

:func:`live_segments` keeps the events of every task and hour and returns that
hour's totals whenever one of its events arrives, however late.
:func:`current_progress` adds the hours of each task up to its present count,
rate and ETA. A busy task is so spread over many small groups.

:func:`stall_alerts` reports tasks that have gone silent. A timer fires when
the stream's clock has passed the allowed gap, so no further event of the task
is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from boxsift.operators.progress import BUCKET_SECONDS, STARTS
from boxsift.operators.sequence import time_bucket

KINDS = ("update", "unpause", "close", *STARTS)
_EVENT = np.dtype([("seq", "i8"), ("at", "i8"), ("kind", "i1"), ("delta", "f8"), ("total", "f8")])

SEGMENT_SCHEMA = ("task string, bucket long, events long, starts int, first_us long, last_us long, unpaused boolean, "
                  "head_n double, head_peak double, head_pause_us long, "
                  "run_start_us long, run_total double, run_n double, run_peak double, run_pause_us long")


def _span(added: np.ndarray, pauses: np.ndarray) -> tuple:
    """Items, the highest count on the way, and paused time of some events in order."""
    counts = np.cumsum(added)
    return (float(counts[-1]), float(counts.max()), int(pauses.sum())) if len(added) else (0.0, None, 0)


def segment(events: np.ndarray) -> tuple:
    """The totals of one stretch of a task's events: of those before its first start, and from its last start on.

    They are all that later counts, pauses and estimates need to know of it.
    """
    at, kind = events["at"], events["kind"]
    is_update, is_open = kind == KINDS.index("update"), kind == KINDS.index("open")
    added = np.where(is_update | is_open, np.nan_to_num(events["delta"]), 0.0)
    pauses = np.where(kind == KINDS.index("unpause"), np.diff(at, prepend=at[0]), 0)
    starts = np.flatnonzero(np.isin(kind, [KINDS.index(k) for k in STARTS]))
    first = starts[0] if len(starts) else len(events)
    head = _span(added[:first], pauses[:first])
    out = (len(events), len(starts), int(at[0]), int(at[-1]), bool(kind[0] == KINDS.index("unpause")), *head)
    if not len(starts):
        return (*out, None, None, None, None, None)
    last = starts[-1]
    total = float(events["total"][last])
    pauses[last] = 0
    return (*out, int(at[last]), total if np.isfinite(total) else None, *_span(added[last:], pauses[last:]))


class _Segments(StatefulProcessor):
    """Keeps the events of one task and bucket, packed, each once by its number."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getValueState("events", "packed binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.events.get() if self.events.exists() else None
        parts = [np.frombuffer(known[0], _EVENT)] if known else []
        for batch in rows:
            new = np.zeros(len(batch), _EVENT)
            for name in ("seq", "at", "delta", "total"):
                new[name] = batch[name]
            new["kind"] = [KINDS.index(k) if k in KINDS else -1 for k in batch["kind"]]
            parts.append(new)
        events = np.concatenate(parts)
        events = events[np.unique(events["seq"], return_index=True)[1]]
        events = events[np.lexsort((events["seq"], events["at"]))]
        self.events.update((events.tobytes(),))
        yield pd.DataFrame([(*key, *segment(events))], columns=[c.split()[0] for c in SEGMENT_SCHEMA.split(", ")])

    def close(self) -> None:
        pass


def live_segments(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """A stream of the totals of every task and time bucket that got events, keyed by ``task, bucket``.

    Events count once by ``seq`` and are placed by ``(ts, seq)``, whenever they
    arrive. State grows with the number of events, a few dozen bytes each.
    """
    rows = events.select("task", time_bucket("ts", bucket_seconds).alias("bucket"), "seq", F.unix_micros("ts").alias("at"), "kind",
                         F.coalesce("delta", F.lit(float("nan"))).alias("delta"), F.coalesce("total", F.lit(float("nan"))).alias("total"))
    return rows.groupBy("task", "bucket").transformWithStateInPandas(_Segments(), SEGMENT_SCHEMA, "Update", "None")


def current_progress(segments: DataFrame) -> DataFrame:
    """``(task, events, run, n, total, elapsed_s, rate, eta_s, last_ts)`` of every task at its last event."""
    task = Window.partitionBy("task")
    order = task.orderBy("bucket")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("starts") > 0, F.col("bucket"))).over(task)
    starts_here = F.col("bucket") == F.col("run_bucket")
    gap = F.when(F.col("unpaused") & F.col("before_us").isNotNull(), F.col("first_us") - F.col("before_us")).otherwise(0)
    rows = (segments.withColumn("run_bucket", latest).withColumn("before_us", F.lag("last_us").over(order))
            .withColumn("own", F.when(F.col("run_bucket").isNull() | (F.col("bucket") > F.col("run_bucket")),
                                      F.struct(F.col("head_n").alias("n"), F.col("head_peak").alias("peak"), (F.col("head_pause_us") + gap).alias("pause")))
                        .when(starts_here, F.struct(F.col("run_n").alias("n"), F.col("run_peak").alias("peak"), F.col("run_pause_us").alias("pause"))))
            .withColumn("peak", F.coalesce(F.sum("own.n").over(before), F.lit(0.0)) + F.col("own.peak")))
    ends = rows.groupBy("task").agg(
        F.sum("events").alias("events"), F.sum("starts").cast("int").alias("run"), F.sum("own.n").alias("n"), F.max("peak").alias("peak"),
        F.max(F.when(starts_here, F.col("run_total"))).alias("run_total"), F.max("last_us").alias("last_us"),
        F.coalesce(F.max(F.when(starts_here, F.col("run_start_us"))), F.min("first_us")).alias("start_us"), F.sum("own.pause").alias("pause_us"))
    total = F.when(F.col("peak") < F.col("run_total") + 0.5, F.col("run_total"))
    elapsed = (F.col("last_us") - F.col("start_us") - F.col("pause_us")) / 1_000_000.0
    rated = ends.select("task", "events", "run", "n", total.alias("total"), elapsed.alias("elapsed_s"), F.timestamp_micros("last_us").alias("last_ts")) \
        .withColumn("rate", F.when(F.col("elapsed_s") != 0, F.col("n") / F.col("elapsed_s")))
    eta = F.when(F.col("rate") != 0, (F.col("total") - F.col("n")) / F.col("rate"))
    return rated.select("task", "events", "run", "n", "total", "elapsed_s", "rate", eta.alias("eta_s"), "last_ts")


ALERT_SCHEMA = "task string, silent_us long, items double, resumed_us long"


class _Silences(StatefulProcessor):
    """Remembers when a task was last heard of, its items, whether it has closed, and the events of that last moment."""

    def __init__(self, gap_us: int):
        self.gap_us = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "heard_us long, items double, closed boolean, event_ids array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        heard, items, closed, ids = self.last.get() if self.last.exists() else (None, 0.0, False, [])
        new = pd.concat(list(rows), ignore_index=True).drop_duplicates("event_id")
        if heard is not None:  # what was received before the last moment has been counted
            new = new[(new["at"] > heard) | ((new["at"] == heard) & ~new["event_id"].isin(list(ids)))]
        if new.empty:
            return
        new["items"] = new["delta"].where(new["kind"] == "update").fillna(0.0)
        new["closed"] = new["kind"] == "close"
        moments = new.groupby("at").agg({"items": "sum", "closed": "any"})
        at, count, ends = moments.index.to_numpy(), items + moments["items"].cumsum().to_numpy(), moments["closed"].cummax().to_numpy() | closed
        if heard is not None and at[0] > heard:
            at, count, ends = np.append(heard, at), np.append(items, count), np.append(closed, ends)
        silent = np.flatnonzero((np.diff(at) > self.gap_us) & ~ends[:-1])
        latest = new.loc[new["at"] == at[-1], "event_id"].tolist()
        self.last.update((int(at[-1]), float(count[-1]), bool(ends[-1]), [*(ids if at[-1] == heard else []), *latest]))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if not ends[-1]:
            self.handle.registerTimer((int(at[-1]) + self.gap_us) // 1000 + 1)
        if len(silent):
            yield pd.DataFrame({"task": key[0], "silent_us": at[silent], "items": count[silent], "resumed_us": at[silent + 1]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        heard, items, *_ = self.last.get()
        yield pd.DataFrame({"task": [key[0]], "silent_us": [heard], "items": [items], "resumed_us": pd.array([None], "Int64")})

    def close(self) -> None:
        pass


def stall_alerts(events: DataFrame, gap_seconds: float = 10.0) -> DataFrame:
    """A stream of alerts ``(task, silent_since, alert_at, items, resumed_at)``, keyed by task and ``silent_since``.

    A task is silent from the moment one of its events is received until the
    next one is. The clock is the latest ``received_at`` of any task, to the
    millisecond; events are to arrive in that order. An open silence is
    reported as soon as the clock has passed the gap, with no ``resumed_at``,
    and again when the task goes on. A task that has closed raises none.
    Repeats count once.
    """
    gap_us = int(gap_seconds * 1_000_000)
    rows = events.withWatermark("received_at", "0 seconds").select("task", "event_id", "received_at", F.unix_micros("received_at").alias("at"), "kind", "delta")
    found = rows.groupBy("task").transformWithStateInPandas(_Silences(gap_us), ALERT_SCHEMA, "Update", "EventTime")
    return found.select("task", F.timestamp_micros("silent_us").alias("silent_since"), F.timestamp_micros(F.col("silent_us") + gap_us).alias("alert_at"),
                        "items", F.timestamp_micros("resumed_us").alias("resumed_at"))
