"""Selection and manifest reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from boxsift.jobs import selection as J
from boxsift.operators import selection as S
from tests.compare import assert_same_bag
from tests.conftest import duck_views

CASES = [
    (J.resolve_categories, J.RESOLVE_CATEGORIES_SQL),
    (J.unknown_categories, J.UNKNOWN_CATEGORIES_SQL),
    (J.resolve_all_categories, J.RESOLVE_ALL_CATEGORIES_SQL),
    (J.semi_join_labels, J.SEMI_JOIN_LABELS_SQL),
    (J.left_join_catalog, J.LEFT_JOIN_CATALOG_SQL),
    (J.inner_join_categories, J.INNER_JOIN_CATEGORIES_SQL),
    (J.union_annotations, J.UNION_ANNOTATIONS_SQL),
    (J.select_any, J.SELECT_ANY_SQL),
    (J.select_all, J.SELECT_ALL_SQL),
    (J.drop_missing_urls, J.DROP_MISSING_URLS_SQL),
    (J.project_manifest, J.PROJECT_MANIFEST_SQL),
    (J.dedup_urls, J.DEDUP_URLS_SQL),
    (J.limit_first, J.LIMIT_FIRST_SQL),
    (J.limit_drop_last, J.LIMIT_DROP_LAST_SQL),
    (J.enumerate_rows, J.ENUMERATE_ROWS_SQL),
    (J.url_file_name, J.URL_FILE_NAME_SQL),
    (J.file_name_collisions, J.FILE_NAME_COLLISIONS_SQL),
    (J.shared_urls, J.SHARED_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_bag(job(spark, root), duck_views(root), sql)


def test_unknown_names_are_all_listed(spark, sf_tiny):
    labels = spark.read.parquet(f"{sf_tiny}/class_names.parquet")
    req = S.request_frame(spark, ["Person", "Lamp", "nope", "Lamp"])
    with pytest.raises(S.UnknownCategoryError) as err:
        S.resolve_categories(labels, req)
    assert err.value.names == ["Lamp", "nope", "Lamp"]


def test_all_mode_needs_a_name(spark, sf_tiny):
    labels = spark.read.parquet(f"{sf_tiny}/class_names.parquet")
    boxes = spark.read.parquet(f"{sf_tiny}/box_annotations.parquet")
    with pytest.raises(ValueError):
        S.select_images(labels, boxes, S.request_frame(spark, []), mode="all")
    with pytest.raises(ValueError):
        S.normalize_mode("union")


def test_one_name_all_equals_any(spark, sf_small):
    labels, boxes, catalog = J._inputs(spark, sf_small)
    req = S.request_frame(spark, ["Napkin"])
    a = S.select_all(labels, boxes, catalog, req)
    b = S.select_any(labels, boxes, catalog, req)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_positions_do_not_depend_on_partitions(spark, sf_small):
    m = J.full_manifest(spark, sf_small)
    from boxsift.operators.sequence import with_positions
    a = with_positions(m, J.MANIFEST_ORDER, partitions=3)
    b = with_positions(m.repartition(11), J.MANIFEST_ORDER, partitions=7)
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()
