"""Embedding links and archive revisits on hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from boxsift.llm.caps import link_vectors
from boxsift.llm.revisits import resolve_revisits


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 32))
    vectors = np.concatenate([centres, centres[:40] + rng.standard_normal((40, 32)) * 0.15, centres[:5], centres[:5] * 7])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    missed = links.sum(1) - 1 - [found[i]["n_links"] for i in range(len(vectors))]
    assert (missed >= 0).all() and missed.sum() <= 0.1 * (links.sum() - len(vectors))
    assert (missed[100:] <= 1).all()  # copies meet all their copies; only a noisy neighbour may be missed
    assert all(found[i]["component_id"] == i for i in range(60))
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    def row(record, url, hour, status, **headers):
        at = None if hour is None else dt.datetime(2026, 1, 1, hour)
        return record, url, at, status, {k.replace("_", "-"): v for k, v in headers.items()} or None

    rows = [row(1, "http://www.a.example/x/", 1, 200, ETag='"1"', Content_Type="text/html", Date="d1"),
            row(2, "https://A.example/x?utm_source=f#top", 2, 304, etag='W/"1"', Date="d2", Content_Type="none"),
            row(3, "http://a.example/x", 3, 200, ETag='"2"'),
            row(4, "http://a.example/x", 3, 304, ETag='"1"'),
            row(5, "http://a.example/x", 4, 304, ETag='"1"'),
            row(6, "http://a.example/x", 5, 304),
            row(7, "http://a.example/y", 5, 304), row(8, None, 5, 304), row(9, "http://a.example/x", None, 304)]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: (r["outcome"], r["response_id"], r["headers"]) for r in resolve_revisits(table).collect()}
    assert found[2] == ("resolved", 1, {"etag": 'W/"1"', "content-type": "text/html", "date": "d2"})
    assert found[4][:2] == ("resolved", 1)  # a response of the same time is not earlier
    assert found[5] == ("changed", 3, None)
    assert found[6] == ("resolved", 3, {"etag": '"2"'})
    assert [found[i] for i in (7, 8, 9)] == [("missing", None, None)] * 3
    assert resolve_revisits(table.limit(0)).count() == 0
