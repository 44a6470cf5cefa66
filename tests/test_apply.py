"""User-function reports agree with their SQL statements; native and Python
paths of each operator agree on small hand-made frames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift.jobs import apply as J
from boxsift.operators import apply as A
from boxsift.operators import sequence as Q
from tests.compare import assert_same_bag
from tests.conftest import duck_views

CASES = [
    (J.map_values, J.MAP_VALUES_SQL),
    (J.map_cells, J.MAP_CELLS_SQL),
    (J.apply_rows, J.APPLY_ROWS_SQL),
    (J.apply_columns, J.APPLY_COLUMNS_SQL),
    (J.group_aggregate, J.GROUP_AGGREGATE_SQL),
    (J.group_transform, J.GROUP_TRANSFORM_SQL),
    (J.apply_column_groups, J.APPLY_COLUMN_GROUPS_SQL),
    (J.map_zipped, J.MAP_ZIPPED_SQL),
    (J.parallel_map, J.PARALLEL_MAP_SQL),
    (J.observed_counts, J.OBSERVED_COUNTS_SQL),
    (J.zip_by_position, J.ZIP_BY_POSITION_SQL),
    (J.cross_product, J.CROSS_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(job(spark, root), duck_views(root), sql)


def test_python_and_native_paths_agree(spark):
    # made-up titles for the test: accented, null, empty and emoji text
    df = spark.createDataFrame([(1, "héllo"), (2, None), (3, ""), (4, "😀 x")], "id long, t string")
    native = A.map_values(df, "t", F.char_length, "n").select("id", F.col("n").cast("long"))
    python = A.map_values(df, "t", lambda s: None if s is None else len(s), "n", T.LongType()).select("id", "n")
    assert sorted(native.collect()) == sorted(python.collect())
    rows = A.apply_rows(df, ["id", "t"], lambda r, k: r["id"] + k, "s", T.LongType(), {"k": 5})
    assert sorted(r["s"] for r in rows.collect()) == [6, 7, 8, 9]


def test_python_functions_get_values_as_stored(spark):
    # a null in the batch and a number that no double holds, made up for the test
    big = 2 ** 53 + 1
    df = spark.createDataFrame([(1, 5), (2, None), (3, big)], "id long, v long").coalesce(1)
    want = {1: "5", 2: "None", 3: str(big)}
    assert dict(A.map_values(df, "v", str, "s", T.StringType()).select("id", "s").collect()) == want
    assert dict(A.map_cells(df, ["v"], str, T.StringType()).collect()) == want
    rows = A.apply_rows(df, ["id", "v"], lambda r: str(r["v"]), "s", T.StringType())
    assert dict(rows.select("id", "s").collect()) == want


def test_observed_counts_in_the_same_pass(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (2, "a")], "a long, b string")
    out, obs = A.observed(df, "t", expected=5)
    assert out.count() == 3
    got = obs.get
    assert got["rows"] == 3 and got["nonnull_b"] == 2 and got["remaining"] == 2


def test_wide_frame_cells_rows_and_columns(spark):
    # 100 rows by 200 columns, x + 1 by cell; sums by row and by column
    cols = [f"c{i}" for i in range(200)]
    df = spark.range(100).select(F.col("id"), *[(F.col("id") + i).alias(c) for i, c in enumerate(cols)])
    cells = A.map_cells(df, cols, lambda c: c + 1)
    assert cells.agg(F.sum("c199")).first()[0] == sum(i + 199 + 1 for i in range(100))
    per_col = A.apply_columns(cells, cols, {"total": F.sum})
    assert per_col.count() == 200


def test_enumerate_cells_and_cross_product(spark):
    m = spark.createDataFrame([(1, [[1.0, None], [3.0]]), (2, None), (3, [])],
                              "id long, m array<array<double>>")
    cells = Q.enumerate_cells(m, ["id"], "m")
    assert sorted(tuple(r) for r in cells.collect()) == [(1, 0, 0, 1.0), (1, 0, 1, None), (1, 1, 0, 3.0)]
    r = spark.range(9)
    assert Q.cross_product([r, r.withColumnRenamed("id", "b")]).count() == 81
    assert Q.cross_product([spark.range(20_000), r.withColumnRenamed("id", "b")]).count() == 180_000
