"""Selection reports over a folder of tables: which boxes, images and URLs a
category request picks, and how the manifest is ordered, limited and named.

Each job takes ``(spark, root)``, reads the Parquet tables under ``root`` and
returns a DataFrame. The ``*_SQL`` constants state the same result in plain SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsift import tables as T
from boxsift.functions import urls as U
from boxsift.jobs._sql import name_list, request_values
from boxsift.operators import selection as S
from boxsift.operators import sequence as Q

#: Default category requests. Names are exact: ' Lamp' (leading space) is a
#: dictionary name of its own, 'Napkin' owns two label ids.
ANY_CATEGORIES = ("Person", "Napkin", " Lamp")
ALL_CATEGORIES = ("Person", "Lighthouse")
REPEATED_CATEGORIES = ("Napkin", "Lighthouse", "Napkin")
PAIR_CATEGORIES = ("Person", "Lighthouse")
CHECKED_CATEGORIES = ("Person", "Lamp", "lamp", "Unicorn", None, "Unicorn", " Lamp")

MANIFEST_ORDER = ("ImageID", "OriginalURL")
BOX_COLUMNS = ("ImageID", "Source", "LabelName", "Confidence", "XMin", "XMax", "YMin", "YMax",
               "IsOccluded", "IsTruncated", "IsGroupOf", "IsDepiction", "IsInside")
CATALOG_COLUMNS = ("Subset", "OriginalURL", "OriginalLandingURL", "License", "AuthorProfileURL",
                   "Author", "Title", "OriginalSize", "OriginalMD5", "Thumbnail300KURL", "Rotation")


def _inputs(spark: SparkSession, root: str):
    return (T.read_table(spark, root, T.LABELS), T.read_table(spark, root, T.BOXES),
            T.read_table(spark, root, T.CATALOG))


def full_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-null URL of the catalog with its smallest ImageID."""
    return S.manifest_of_images(T.read_table(spark, root, T.CATALOG))


def resolve_categories(spark: SparkSession, root: str,
                       categories: Sequence[str] = REPEATED_CATEGORIES + (" Lamp",)) -> DataFrame:
    labels = T.read_table(spark, root, T.LABELS)
    return S.resolve_categories(labels, S.request_frame(spark, categories))


RESOLVE_CATEGORIES_SQL = f"""
SELECT DISTINCT req.pos, req.Category, c.LabelName
FROM {request_values(REPEATED_CATEGORIES + (" Lamp",))}
JOIN class_names c ON c.Category = req.Category
"""


def unknown_categories(spark: SparkSession, root: str,
                       categories: Sequence[str | None] = CHECKED_CATEGORIES) -> DataFrame:
    labels = T.read_table(spark, root, T.LABELS)
    return S.unknown_categories(labels, S.request_frame(spark, categories))


UNKNOWN_CATEGORIES_SQL = f"""
SELECT req.pos, req.Category
FROM {request_values(CHECKED_CATEGORIES)}
WHERE NOT EXISTS (SELECT 1 FROM class_names c WHERE c.Category = req.Category)
"""


def resolve_all_categories(spark: SparkSession, root: str) -> DataFrame:
    return S.resolve_all_categories(T.read_table(spark, root, T.LABELS))


RESOLVE_ALL_CATEGORIES_SQL = "SELECT DISTINCT LabelName FROM class_names"


def semi_join_labels(spark: SparkSession, root: str,
                     categories: Sequence[str] = ANY_CATEGORIES) -> DataFrame:
    labels, boxes, _ = _inputs(spark, root)
    ids = S.resolve_categories(labels, S.request_frame(spark, categories))
    return S.semi_join_labels(boxes, ids)


SEMI_JOIN_LABELS_SQL = f"""
SELECT * FROM box_annotations
WHERE LabelName IN (SELECT LabelName FROM class_names WHERE Category IN ({name_list(ANY_CATEGORIES)}))
"""


def left_join_catalog(spark: SparkSession, root: str) -> DataFrame:
    _, boxes, catalog = _inputs(spark, root)
    return S.left_join_catalog(boxes, catalog)


LEFT_JOIN_CATALOG_SQL = f"""
SELECT b.*, {", ".join("i." + c for c in CATALOG_COLUMNS)}
FROM box_annotations b LEFT JOIN image_catalog i ON b.ImageID = i.ImageID
"""


def inner_join_categories(spark: SparkSession, root: str,
                          name_a: str = PAIR_CATEGORIES[0], name_b: str = PAIR_CATEGORIES[1]) -> DataFrame:
    labels, boxes, _ = _inputs(spark, root)
    return S.inner_join_categories(labels, boxes, name_a, name_b)


INNER_JOIN_CATEGORIES_SQL = f"""
WITH a AS (SELECT * FROM box_annotations WHERE LabelName IN
             (SELECT LabelName FROM class_names WHERE Category = '{PAIR_CATEGORIES[0]}')),
     b AS (SELECT * FROM box_annotations WHERE LabelName IN
             (SELECT LabelName FROM class_names WHERE Category = '{PAIR_CATEGORIES[1]}'))
SELECT a.ImageID,
       a.LabelName AS LabelName_x, a.XMin AS XMin_x, a.XMax AS XMax_x, a.YMin AS YMin_x, a.YMax AS YMax_x,
       b.LabelName AS LabelName_y, b.XMin AS XMin_y, b.XMax AS XMax_y, b.YMin AS YMin_y, b.YMax AS YMax_y
FROM a JOIN b ON a.ImageID = b.ImageID
"""


def union_annotations(spark: SparkSession, root: str,
                      categories: Sequence[str] = REPEATED_CATEGORIES) -> DataFrame:
    labels, boxes, catalog = _inputs(spark, root)
    rows = S.union_annotations(labels, boxes.select("ImageID", "LabelName", "XMin", "XMax", "YMin", "YMax"),
                               catalog.select("ImageID", "OriginalURL"), S.request_frame(spark, categories))
    return rows.select("pos", "ImageID", "LabelName", "XMin", "XMax", "YMin", "YMax", "OriginalURL")


UNION_ANNOTATIONS_SQL = f"""
WITH sel AS (SELECT DISTINCT req.pos, c.LabelName
             FROM {request_values(REPEATED_CATEGORIES)} JOIN class_names c ON c.Category = req.Category)
SELECT sel.pos, b.ImageID, b.LabelName, b.XMin, b.XMax, b.YMin, b.YMax, i.OriginalURL
FROM box_annotations b JOIN sel ON b.LabelName = sel.LabelName
LEFT JOIN image_catalog i ON b.ImageID = i.ImageID
"""


def select_any(spark: SparkSession, root: str, categories: Sequence[str] = ANY_CATEGORIES) -> DataFrame:
    labels, boxes, catalog = _inputs(spark, root)
    return S.select_any(labels, boxes, catalog, S.request_frame(spark, categories))


def _manifest_sql(selected: str) -> str:
    return f"""
SELECT min(ImageID) AS ImageID, OriginalURL
FROM image_catalog
WHERE OriginalURL IS NOT NULL AND ImageID IN ({selected})
GROUP BY OriginalURL
"""


SELECT_ANY_SQL = _manifest_sql(f"""
    SELECT b.ImageID FROM box_annotations b JOIN class_names c ON b.LabelName = c.LabelName
    WHERE c.Category IN ({name_list(ANY_CATEGORIES)})""")


def select_all(spark: SparkSession, root: str, categories: Sequence[str] = ALL_CATEGORIES) -> DataFrame:
    labels, boxes, catalog = _inputs(spark, root)
    return S.select_all(labels, boxes, catalog, S.request_frame(spark, categories),
                        distinct_names=S.distinct_name_count(categories))


def _all_images_sql(categories: Sequence[str]) -> str:
    return f"""
    SELECT b.ImageID FROM box_annotations b JOIN class_names c ON b.LabelName = c.LabelName
    WHERE c.Category IN ({name_list(categories)})
    GROUP BY b.ImageID HAVING count(DISTINCT c.Category) = {len(set(categories))}"""


SELECT_ALL_SQL = _manifest_sql(_all_images_sql(ALL_CATEGORIES))


def drop_missing_urls(spark: SparkSession, root: str) -> DataFrame:
    return S.drop_missing_urls(T.read_table(spark, root, T.CATALOG))


DROP_MISSING_URLS_SQL = "SELECT * FROM image_catalog WHERE OriginalURL IS NOT NULL"


def project_manifest(spark: SparkSession, root: str) -> DataFrame:
    _, boxes, catalog = _inputs(spark, root)
    return S.project_manifest(S.left_join_catalog(boxes.select("ImageID"),
                                                  catalog.select("ImageID", "OriginalURL")))


PROJECT_MANIFEST_SQL = """
SELECT b.ImageID, i.OriginalURL
FROM box_annotations b LEFT JOIN image_catalog i ON b.ImageID = i.ImageID
"""


def dedup_urls(spark: SparkSession, root: str) -> DataFrame:
    catalog = T.read_table(spark, root, T.CATALOG).select("ImageID", "OriginalURL")
    return S.dedup_urls(catalog, with_counts=True).select("OriginalURL", "ImageID", "n_images")


DEDUP_URLS_SQL = """
SELECT OriginalURL, min(ImageID) AS ImageID, count(DISTINCT ImageID) AS n_images
FROM image_catalog WHERE OriginalURL IS NOT NULL GROUP BY OriginalURL
"""

_ORDERED_MANIFEST_SQL = """
WITH m AS (SELECT min(ImageID) AS ImageID, OriginalURL FROM image_catalog
           WHERE OriginalURL IS NOT NULL GROUP BY OriginalURL)
SELECT CAST(row_number() OVER (ORDER BY ImageID, OriginalURL) - 1 AS BIGINT) AS pos, ImageID, OriginalURL
FROM m
"""

LIMIT_FIRST_N = 1000
DROP_LAST_K = 1


def limit_first(spark: SparkSession, root: str, n: int = LIMIT_FIRST_N) -> DataFrame:
    m = full_manifest(spark, root)
    return Q.limit_first(m, MANIFEST_ORDER, n).select("pos", "ImageID", "OriginalURL")


LIMIT_FIRST_SQL = f"SELECT * FROM ({_ORDERED_MANIFEST_SQL}) WHERE pos < {LIMIT_FIRST_N}"


def limit_drop_last(spark: SparkSession, root: str, k: int = DROP_LAST_K) -> DataFrame:
    m = full_manifest(spark, root)
    return Q.limit_drop_last(m, MANIFEST_ORDER, k).select("pos", "ImageID", "OriginalURL")


LIMIT_DROP_LAST_SQL = f"""
SELECT * FROM ({_ORDERED_MANIFEST_SQL})
WHERE pos < (SELECT count(DISTINCT OriginalURL) FROM image_catalog) - {DROP_LAST_K}
"""


def enumerate_rows(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    m = full_manifest(spark, root)
    return Q.with_positions(m, MANIFEST_ORDER, start=start).select("pos", "ImageID", "OriginalURL")


ENUMERATE_ROWS_SQL = _ORDERED_MANIFEST_SQL


def url_file_name(spark: SparkSession, root: str) -> DataFrame:
    urls = T.read_table(spark, root, T.CATALOG).select("OriginalURL").where(F.col("OriginalURL").isNotNull()).distinct()
    name = U.file_name("OriginalURL")
    return urls.select("OriginalURL", name.alias("file_name"), U.output_path(name).alias("path"),
                       U.is_valid_file_name(name).alias("valid"))


URL_FILE_NAME_SQL = """
WITH u AS (SELECT DISTINCT OriginalURL, regexp_extract(OriginalURL, '[^/]*$') AS file_name
           FROM image_catalog WHERE OriginalURL IS NOT NULL)
SELECT OriginalURL, file_name, 'images/' || file_name AS path, file_name NOT IN ('', '.', '..') AS valid FROM u
"""


def file_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    m = full_manifest(spark, root).withColumn("file_name", U.file_name("OriginalURL"))
    m = m.where(U.is_valid_file_name("file_name"))
    key = F.struct("ImageID", "OriginalURL")
    grouped = m.groupBy("file_name").agg(
        F.count("*").alias("n_urls"),
        F.max_by("OriginalURL", key).alias("winner"),
        F.array_sort(F.collect_list(key)).alias("_all"))
    grouped = grouped.where(F.col("n_urls") >= 2)
    return grouped.select("file_name", "n_urls", "winner",
                          F.transform(F.slice("_all", 1, F.col("n_urls").cast("int") - 1),
                                      lambda s: s["OriginalURL"]).alias("losers"))


FILE_NAME_COLLISIONS_SQL = """
WITH m AS (SELECT min(ImageID) AS ImageID, OriginalURL, regexp_extract(OriginalURL, '[^/]*$') AS file_name
           FROM image_catalog WHERE OriginalURL IS NOT NULL GROUP BY OriginalURL)
SELECT file_name, count(*) AS n_urls, arg_max(OriginalURL, (ImageID, OriginalURL)) AS winner,
       list(OriginalURL ORDER BY ImageID, OriginalURL)[1:-2] AS losers
FROM m WHERE file_name NOT IN ('', '.', '..')
GROUP BY file_name HAVING count(*) >= 2
"""


def shared_urls(spark: SparkSession, root: str) -> DataFrame:
    catalog = T.read_table(spark, root, T.CATALOG).select("ImageID", "OriginalURL")
    pairs = S.drop_missing_urls(catalog).distinct()
    return (pairs.groupBy("OriginalURL")
            .agg(F.count("*").alias("n_images"), F.array_sort(F.collect_list("ImageID")).alias("image_ids"))
            .where(F.col("n_images") >= 2))


SHARED_URLS_SQL = """
SELECT OriginalURL, count(DISTINCT ImageID) AS n_images, list(DISTINCT ImageID ORDER BY ImageID) AS image_ids
FROM image_catalog WHERE OriginalURL IS NOT NULL
GROUP BY OriginalURL HAVING count(DISTINCT ImageID) >= 2
"""
