"""Ledger reports agree with their SQL statements, and resumable operators
call only unfinished keys on a rerun."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift.jobs import ledger as J
from boxsift.operators import ledger as L
from boxsift.operators import resumable as R
from tests.compare import assert_same_bag
from tests.conftest import duck_views

CASES = [
    (J.commit_ledger, J.COMMIT_LEDGER_SQL),
    (J.pending_work, J.PENDING_WORK_SQL),
    (J.work_counts, J.WORK_COUNTS_SQL),
    (J.partial_results, J.PARTIAL_RESULTS_SQL),
    (J.failure_report, J.FAILURE_REPORT_SQL),
    (J.resumable_map, J.RESUMABLE_MAP_SQL),
    (J.resumable_apply_rows, J.RESUMABLE_APPLY_ROWS_SQL),
    (J.resumable_apply_columns, J.RESUMABLE_APPLY_COLUMNS_SQL),
    (J.stale_ledger_keys, J.STALE_LEDGER_KEYS_SQL),
    (J.compact_ledger, J.COMPACT_LEDGER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(job(spark, root), duck_views(root), sql)


def test_merge_is_idempotent(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/work_ledger.parquet")
    once = L.merge_ledger(rows)
    twice = L.merge_ledger(rows.unionByName(rows))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_rerun_calls_only_failed_keys(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    broken = {50}

    def fn(v):
        calls.add(1)
        if int(v) in broken:
            raise ValueError("broken input")
        return float(v) * 2

    items = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    ledger = L.Ledger(spark, str(tmp_path / "ledger"), "double")
    with pytest.raises(L.JobFailed) as err:
        R.resumable_map(items, "k", "v", fn, ledger, T.DoubleType())
    assert err.value.failed_keys == ["50"]
    assert calls.value == 100
    # finished results are readable after the failure
    assert L.partial_results(ledger.rows(), "double").count() == 99
    broken.clear()
    calls.value = 0
    out = R.resumable_map(items, "k", "v", fn, ledger, T.DoubleType())
    assert calls.value == 1
    rows = {r["item_key"]: r for r in out.collect()}
    assert len(rows) == 100 and rows["50"]["attempt"] == 2 and not rows["50"]["from_ledger"]
    assert rows["7"]["from_ledger"] and rows["7"]["value"] == 14.0


def test_restart_starts_a_new_generation(spark, tmp_path):
    items = spark.range(5).select(F.col("id").cast("string").alias("k"))
    ledger = L.Ledger(spark, str(tmp_path / "ledger"), "ident")
    R.resumable_map(items, "k", "k", str, ledger)
    assert ledger.rows().count() == 5
    ledger.restart()
    assert ledger.rows().count() == 0
    R.resumable_map(items, "k", "k", str, ledger)
    assert ledger.rows().agg(F.max("attempt")).first()[0] == 1


def test_apply_rows_resumes(spark, tmp_path):
    df = spark.createDataFrame([(1, 3), (2, 4)], "id long, a long")
    ledger = L.Ledger(spark, str(tmp_path / "ledger"), "rowsum")
    schema = T.StructType([T.StructField("s", T.LongType())])
    out = R.resumable_apply_rows(df, ["id"], ["id", "a"], lambda r, k=0: {"s": r["id"] + r["a"] + k},
                                 ledger, schema, kwargs={"k": 5})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 9), (2, 11)]


def test_apply_columns_skips_finished(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "a double, b double")
    ledger = L.Ledger(spark, str(tmp_path / "ledger"), "means")
    R.resumable_apply_columns(df, ["a"], F.avg, ledger)
    out = R.resumable_apply_columns(df, ["a", "b"], F.avg, ledger)
    assert dict((r[0], r[1]) for r in out.collect()) == {"a": 2.0, "b": 2.0}
    assert ledger.rows().count() == 2


def test_a_success_outlives_a_failure_of_the_same_attempt(spark, tmp_path):
    ledger = L.Ledger(spark, str(tmp_path / "ledger"), "job")
    for ok in (False, True, False):
        ledger.commit(spark.createDataFrame([("k", 1, ok)], "item_key string, attempt int, ok boolean"))
    assert [r["ok"] for r in ledger.rows().collect()] == [True]


def test_a_snapshot_reads_like_its_commits(spark, tmp_path):
    ledger = L.Ledger(spark, str(tmp_path), "job")
    assert ledger.compact() is None

    def commit(*rows):
        ledger.commit(spark.createDataFrame(rows, "item_key string, attempt int, ok boolean, value string"))

    def reports():
        rows = ledger.rows()
        found = (L.partial_results(rows, "job"), L.failure_report(rows), L.attempt_counts(rows), L.finished_keys(rows))
        return [sorted(map(str, df.collect())) for df in found]

    commit(("a", 1, False, None), ("b", 1, False, None), ("c", 1, True, "x"))
    commit(("a", 2, False, None), ("b", 2, True, "y"), ("c", 2, False, None))
    commit(("a", 3, False, None), ("b", 3, True, "z"), ("c", 3, False, None))
    before = reports()
    kept = spark.read.parquet(ledger.compact())
    assert reports() == before and kept.count() == 4
    again = spark.read.parquet(ledger.compact())
    assert reports() == before and again.exceptAll(kept).count() == 0 and again.count() == 4
    # a compaction that broke off before its last file is not read; later commits count
    (tmp_path / "gen-000001" / "snapshot-99999999" / "rows").mkdir(parents=True)
    assert reports() == before
    commit(("a", 4, True, "w"))
    assert {r["item_key"]: (r["attempts"], r["done"]) for r in L.attempt_counts(ledger.rows()).collect()} == {"a": (4, True), "b": (3, True), "c": (3, True)}
