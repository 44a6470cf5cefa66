"""Audits and reports against their reference SQL, and column functions on rows made up for the test."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from boxsift.jobs import audits
from boxsift.operators import apply as A
from boxsift.operators.audits import double_boxes, reconcile_ledger, repeated_bodies, same_pictures
from tests.compare import assert_same_bag
from tests.conftest import duck_views

CASES = [(getattr(audits, name), getattr(audits, f"{name.upper()}_SQL")) for name in (
    "category_pairs_boxes", "category_licenses", "repeated_bodies", "reconcile_ledger", "match_boxes_to_images", "export_credits", "rank_columns", "same_pictures", "double_boxes")]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(job(spark, root), duck_views(root), sql)


def test_percentile_ranks_of_ties_nulls_and_infinite_values(spark):
    rows = [(i, v) for i, v in enumerate([0.0, -0.0, None, 5.0, float("inf"), 5.0, -1.0, float("-inf")])]
    ranked = A.map_columns(spark.createDataFrame(rows, "id int, x double"), ["x"], A.percentile_rank)
    assert [r["x"] for r in ranked.orderBy("id").collect()] == [4 / 7, 4 / 7, None, 6 / 7, 1.0, 6 / 7, 2 / 7, 1 / 7]


def test_any_function_of_a_whole_column(spark):
    def share_of_rows(values):
        total = values.groupBy("column").agg(F.sum("n").alias("all"))
        return values.join(total, "column").select("column", "value", (F.col("n") / F.col("all")).alias("result"))

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 4.0)], "name string, x double")
    assert sorted(r["x"] for r in A.map_columns(df, ["x"], share_of_rows).collect()) == [0.25, 0.25, 0.5, 0.5]


def test_one_placeholder_behind_several_urls(spark):
    # made-up answers: a placeholder on two hosts, an empty body, an error page that does not count
    rows = [("https://a.example/1", 1, 200, b"gone"), ("https://a.example/1", 2, 200, b"gone"), ("https://B.example/2", 1, 200, b"gone"),
            ("https://a.example/3", 1, 404, b"gone"), ("https://a.example/4", 1, 200, b""), ("https://a.example/5", 1, 200, b""), ("https://a.example/6", 1, 200, None)]
    found = repeated_bodies(spark.createDataFrame(rows, "url string, attempt int, status int, body binary")).collect()
    assert sorted((r["bytes"], r["urls"], r["hosts"], r["first_url"]) for r in found) == [(0, 2, 1, "https://a.example/4"), (4, 2, 2, "https://B.example/2")]


def test_the_verdict_can_be_a_python_function(spark):
    catalog = spark.createDataFrame([("u",), ("v",)], "OriginalURL string")
    responses = spark.createDataFrame([("u", 1, 200)], "url string, attempt int, status int")
    ledger = spark.createDataFrame([("job", "v", True)], "job string, item_key string, ok boolean")
    found = reconcile_ledger(catalog, responses, ledger, "job", F.udf(lambda done, usable: f"{done}/{usable}"))
    assert {r["OriginalURL"]: r["verdict"] for r in found.collect()} == {"u": "None/True", "v": "True/False"}


def test_one_picture_through_a_chain_of_shared_urls_and_checksums(spark):
    # made-up catalog: a-b share a URL, b-c a checksum, c-d a URL; e is in two subsets; f and g only lack a URL
    rows = [("b", "u1", "m2", "train"), ("a", "u1", "m1", "train"), ("c", "u3", "m2", "test"), ("d", "u3", "m4", "test"), ("d", "u3", "m4", "test"),
            ("e", "u5", "m5", "train"), ("e", "u5", "m5", "validation"), ("f", None, "m6", "train"), ("g", None, "m7", "train")]
    catalog = spark.createDataFrame(rows, "ImageID string, OriginalURL string, OriginalMD5 string, Subset string")
    found = {r["ImageID"]: (r["picture"], r["images"], r["subsets"]) for r in same_pictures(catalog).collect()}
    assert found == {**dict.fromkeys("abcd", ("a", 4, ["test", "train"])), "e": ("e", 1, ["train", "validation"])}
    assert same_pictures(catalog.limit(0)).count() == 0


def test_double_boxes_on_a_crowded_image(spark):
    """Boxes made up for the test: many sizes and places, corners on round numbers, copies, and corners that are no numbers."""
    rng, rows = random.Random(3), []
    for i in range(900):
        unit = rng.choice([0.125, 0.01, 0.001])
        x, y = (round(rng.uniform(-0.5, 0.5) / unit) * unit for _ in "xy")
        w, h = (rng.choice([1, 2, 3, 4, rng.uniform(1, 40)]) * unit for _ in "wh")
        rows.append(("crowd", rng.choice("AB"), rng.choice(["hand", "machine"]), x, x + w, y, y + h))
    rows += rows[:50] + [(*r[:2], "third", *r[3:]) for r in rows[:50]]
    rows += [("crowd", "A", "hand", *corners) for corners in [(None, 1.0, 0.0, 1.0), (0.0, float("inf"), 0.0, 1.0), (0.0, float("nan"), 0.0, 1.0), (0.5, 0.5, 0.0, 1.0)]]
    box_annotations = spark.createDataFrame(rows, "ImageID string, LabelName string, Source string, XMin double, XMax double, YMin double, YMax double")
    con = duckdb.connect()
    con.execute("CREATE TABLE box_annotations (ImageID VARCHAR, LabelName VARCHAR, Source VARCHAR, XMin DOUBLE, XMax DOUBLE, YMin DOUBLE, YMax DOUBLE)")
    con.executemany("INSERT INTO box_annotations VALUES (?, ?, ?, ?, ?, ?, ?)", rows)
    found = double_boxes(box_annotations)
    assert found.count() > 200
    assert_same_bag(found, con, audits.DOUBLE_BOXES_SQL)
    assert double_boxes(box_annotations.limit(0)).count() == 0
