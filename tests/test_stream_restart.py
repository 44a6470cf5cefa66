"""Streams restarted from their checkpoint after a stop give the batch result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from boxsift.operators import ledger as L
from boxsift.streaming import changes, ledger_stream, progress_stream, task_state
from tests.compare import bag


def _halves(spark, df, col, folder):
    cut = df.select(F.percentile_approx(F.unix_micros(col), 0.5)).first()[0]
    first = df.where(F.unix_micros(col) < cut)
    second = df.where(F.unix_micros(col) >= cut)
    first.coalesce(1).write.parquet(f"{folder}/part1")
    second.coalesce(1).write.parquet(f"{folder}/part2")
    return f"{folder}/part1", f"{folder}/part2"


def _stage(src: str, dst: str, stamp: int) -> None:
    os.makedirs(dst, exist_ok=True)
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            target = os.path.join(dst, f"{stamp}-{name}")
            os.replace(os.path.join(src, name), target)
            os.utime(target, (stamp, stamp))


def _run_twice(spark, df, order_col, build, mode, keys, tmp_path):
    p1, p2 = _halves(spark, df, order_col, str(tmp_path / "halves"))
    stream_dir, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate((p1, p2)):
        _stage(part, stream_dir, 1_700_000_000 + i * 100)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(stream_dir)
        progress_stream.run_to_table(build(stream), table, ckpt, mode=mode).awaitTermination()
    return changes.read_current(spark, table, keys)


def _live(spark, log, tmp_path):
    return task_state.current_progress(_run_twice(spark, log, "received_at", task_state.live_segments, "update", ["task", "bucket"], tmp_path))


def _same(got, want):
    assert bag([tuple(r) for r in got.select(*want.columns).collect()]) == bag([tuple(r) for r in want.collect()])


EVENTS = "event_id long, task string, seq long, ts timestamp, received_at timestamp, kind string, delta double, total double, unit string"


def _events(spark, rows):
    """Events made up for the test: (task, seq, second it happened, second it was received, kind, delta, total)."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, task, seq, at + dt.timedelta(seconds=happened), at + dt.timedelta(seconds=received), kind, delta, total, "it")
                                  for i, (task, seq, happened, received, kind, delta, total) in enumerate(rows)], EVENTS)


def test_a_silent_task_is_reported_without_another_event(spark, tmp_path):
    rows = [("quiet", 0, 0, 0, "open", 0.0, None), ("quiet", 1, 1, 1, "update", 3.0, None), ("done", 0, 0, 2, "update", 1.0, None), ("done", 1, 0, 3, "close", None, None),
            ("busy", 0, 0, 5, "update", 1.0, None), ("busy", 1, 0, 15, "update", 1.0, None), ("busy", 2, 0, 40, "update", 1.0, None), ("clock", 0, 0, 60, "close", None, None)]
    found = _run_twice(spark, _events(spark, rows), "received_at", task_state.stall_alerts, "update", ["task", "silent_since"], tmp_path)
    seconds = [(F.unix_seconds(c) - 1_772_409_600).alias(c) for c in ("silent_since", "alert_at", "resumed_at")]
    assert sorted((r["task"], r["silent_since"], r["alert_at"], r["items"], r["resumed_at"] or 0) for r in found.select("task", "items", *seconds).collect()) == \
        [("busy", 15, 25, 2.0, 40), ("busy", 40, 50, 3.0, 0), ("quiet", 1, 11, 3.0, 0)]


def test_ledger_upserts_survive_a_restart(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/work_ledger.parquet")
    got = _run_twice(spark, rows, "committed_at", ledger_stream.ledger_updates, "update",
                     ["job", "item_key"], tmp_path)
    want = L.merge_ledger(rows)
    cols = want.columns
    assert bag([tuple(r) for r in got.select(*cols).collect()]) == bag([tuple(r) for r in want.collect()])


def test_a_batch_saves_only_the_changes_of_its_state(spark, sf_small, tmp_path):
    log = spark.read.parquet(f"{sf_small}/progress_log.parquet")
    log.write.parquet(str(tmp_path / "in"))
    before = {key: spark.conf.get(key, None) for key in progress_stream.STATE_STORE}
    stream = spark.readStream.schema(log.schema).parquet(str(tmp_path / "in"))
    progress_stream.run_to_table(progress_stream.task_sessions(stream), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert list((tmp_path / "ckpt/state").rglob("*.changelog"))
    assert {key: spark.conf.get(key, None) for key in progress_stream.STATE_STORE} == before
