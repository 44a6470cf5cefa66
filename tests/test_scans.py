"""Distributed scans equal their one-pass definitions for any block or bucket size."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from boxsift.operators.sequence import keyed_scan


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_keyed_scan_matches_a_sequential_pass(spark, width):
    # made-up keyed series: one hot key, ties in the order column broken by a sequence number
    rng = np.random.default_rng(7)
    n = 3000
    key = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c"], n))
    t = rng.integers(0, 5000, n)
    pdf = pd.DataFrame({"key": key, "t": t, "seq": np.arange(n), "v": rng.integers(-5, 6, n).astype(float)})
    pdf.loc[rng.random(n) < 0.1, "v"] = np.nan
    df = spark.createDataFrame(pdf)
    out = keyed_scan(df, ["key"], ["t", "seq"], F.floor(F.col("t") / width), sums={"s": F.col("v")},
                     previous=["seq"], position="pos").toPandas()
    ref = pdf.sort_values(["key", "t", "seq"]).copy()
    ref["s"] = ref.groupby("key")["v"].transform(lambda x: x.fillna(0).cumsum())
    ref["prev_seq"] = ref.groupby("key")["seq"].shift(1)
    ref["pos"] = ref.groupby("key").cumcount()
    merged = out.merge(ref, on="seq", suffixes=("", "_ref"))
    assert len(merged) == n
    assert (merged["s"] == merged["s_ref"]).all()
    assert (merged["pos"] == merged["pos_ref"]).all()
    same_prev = (merged["prev_seq"].isna() & merged["prev_seq_ref"].isna()) | (merged["prev_seq"] == merged["prev_seq_ref"])
    assert same_prev.all()
