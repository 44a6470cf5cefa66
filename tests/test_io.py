"""Exports read back equal what was written; text counts agree with SQL."""

from __future__ import annotations

import pytest
from boxsift.jobs import io as J
from tests.compare import assert_same_bag
from tests.conftest import duck_views

CASES = [
    (J.count_bytes, J.COUNT_BYTES_SQL),
    (J.sink_annotations, J.SINK_ANNOTATIONS_SQL),
    (J.sink_labels, J.SINK_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(job(spark, root), duck_views(root), sql)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_label_table_without_request_is_the_whole_dictionary(spark, request, which):
    root = request.getfixturevalue(which)
    sql = """SELECT CAST(row_number() OVER (ORDER BY Category NULLS LAST, LabelName NULLS LAST) - 1 AS BIGINT) AS pos,
                    Category, LabelName FROM class_names"""
    assert_same_bag(J.sink_labels(spark, root, categories=None), duck_views(root), sql)
