"""Empty inputs give empty results with the right columns, never errors."""

from __future__ import annotations
from pyspark.sql import types as T

from boxsift.operators import ledger as L
from boxsift.operators import resumable as R
from boxsift.operators import sequence as Q


def test_positions_and_limits_of_nothing(spark):
    empty = spark.createDataFrame([], "k string")
    assert Q.with_positions(empty, ["k"]).count() == 0
    assert Q.limit_first(empty, ["k"], 5).count() == 0
    assert Q.limit_drop_last(empty, ["k"], 1).count() == 0


def test_resumable_map_of_nothing(spark, tmp_path):
    items = spark.createDataFrame([], "k string")
    ledger = L.Ledger(spark, str(tmp_path / "ledger"), "nothing")
    out = R.resumable_map(items, "k", "k", str.upper, ledger)
    assert out.columns == ["item_key", "ok", "value", "attempt", "from_ledger", "error"] and out.count() == 0
    assert L.partial_results(ledger.rows(), "nothing").columns == ["item_key", "value", "attempt", "committed_at"]
