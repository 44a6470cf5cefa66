"""Column expressions on hand-made values, including odd URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxsift.functions import urls as U


def test_url_parts(spark):
    # made-up URLs for the test, with an embedded URL in the query string
    rows = [("HTTPS://Img.Example.com/a/b.jpg?x=1#f",), ("http://h.example/?next=https://other.example/",),
            ("no-scheme/name.png",), ("https://h.example/dir/",), ("https://h.example/.",), ("plain",)]
    df = spark.createDataFrame(rows, "url string")
    got = df.select("url", U.host("url").alias("h"), U.file_name("url").alias("f"),
                    U.is_valid_file_name(U.file_name("url")).alias("ok")).collect()
    out = {r["url"]: (r["h"], r["f"], r["ok"]) for r in got}
    assert out["HTTPS://Img.Example.com/a/b.jpg?x=1#f"] == ("img.example.com", "b.jpg?x=1#f", True)
    assert out["http://h.example/?next=https://other.example/"][0] == "h.example"
    assert out["no-scheme/name.png"] == ("", "name.png", True)
    assert out["https://h.example/dir/"][1:] == ("", False)
    assert out["https://h.example/."][1:] == (".", False)
    assert out["plain"][1] == "plain"


def test_status_and_retry_after(spark):
    df = spark.createDataFrame([(200, None), (404, None), (429, "retry-after: 72"), (None, "reset"), (503, "x")],
                               "status int, error string")
    got = df.select(U.status_class("status"), U.retry_after_seconds("error"), U.is_retryable("status"),
                    U.is_usable_answer("status", "error")).collect()
    assert [tuple(r) for r in got] == [("2xx", None, False, True), ("4xx", None, False, False),
                                       ("4xx", 72, True, False), ("none", None, True, False),
                                       ("5xx", None, True, False)]
