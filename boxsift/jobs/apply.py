"""User-function reports over the tables: per value, cell, row, column and
group, over aligned inputs, and in parallel; plus pass-through metering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsift import tables as T
from boxsift.functions import urls as U
from boxsift.jobs.selection import MANIFEST_ORDER, full_manifest
from boxsift.operators import apply as A
from boxsift.operators import sequence as Q

COORDINATES = ("XMin", "XMax", "YMin", "YMax")


def box_area(row: dict) -> Column:
    """Relative box area; null if any corner is null (inverted boxes as computed)."""
    return (row["XMax"] - row["XMin"]) * (row["YMax"] - row["YMin"])


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """Length of every catalog title in Unicode code points."""
    catalog = T.read_table(spark, root, T.CATALOG)
    return A.map_values(catalog, "Title", F.char_length, "title_chars").select("ImageID", "title_chars")


MAP_VALUES_SQL = "SELECT ImageID, CAST(length(Title) AS INTEGER) AS title_chars FROM image_catalog"


def to_pixels(c: Column) -> Column:
    """A coordinate on a 1000-pixel grid."""
    return F.floor(c * F.lit(1000.0)).cast("bigint")


def map_cells(spark: SparkSession, root: str) -> DataFrame:
    boxes = T.read_table(spark, root, T.BOXES).select("ImageID", "LabelName", *COORDINATES)
    return A.map_cells(boxes, COORDINATES, to_pixels)


MAP_CELLS_SQL = "SELECT ImageID, LabelName, " + ", ".join(
    f"CAST(floor({c} * 1000.0::DOUBLE) AS BIGINT) AS {c}" for c in COORDINATES) + " FROM box_annotations"


def apply_rows(spark: SparkSession, root: str) -> DataFrame:
    boxes = T.read_table(spark, root, T.BOXES)
    return A.apply_rows(boxes, COORDINATES, box_area, "area").select("ImageID", "LabelName", "area")


APPLY_ROWS_SQL = "SELECT ImageID, LabelName, (XMax - XMin) * (YMax - YMin) AS area FROM box_annotations"


def apply_columns(spark: SparkSession, root: str) -> DataFrame:
    boxes = T.read_table(spark, root, T.BOXES)
    return A.apply_columns(boxes, COORDINATES, {"non_null": F.count, "min": F.min, "max": F.max, "mean": F.avg})


APPLY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS non_null, min({c}) AS min, max({c}) AS max, avg({c}) AS mean "
    f"FROM box_annotations" for c in COORDINATES)


def group_aggregate(spark: SparkSession, root: str) -> DataFrame:
    boxes = T.read_table(spark, root, T.BOXES)
    area = box_area({c: F.col(c) for c in COORDINATES})
    return A.group_aggregate(boxes, ["LabelName"], {
        "boxes": F.count(F.lit(1)), "images": F.count_distinct("ImageID"), "max_area": F.max(area)})


GROUP_AGGREGATE_SQL = """
SELECT LabelName, count(*) AS boxes, count(DISTINCT ImageID) AS images,
       max((XMax - XMin) * (YMax - YMin)) AS max_area
FROM box_annotations GROUP BY LabelName
"""


def group_transform(spark: SparkSession, root: str) -> DataFrame:
    boxes = T.read_table(spark, root, T.BOXES)
    with_area = boxes.select("ImageID", "LabelName", box_area({c: F.col(c) for c in COORDINATES}).alias("area"))
    out = A.group_transform(with_area, ["ImageID"], {"image_boxes": F.count(F.lit(1)), "_sum": F.sum("area")})
    share = F.when(F.col("area").isNotNull() & (F.col("_sum") != 0), F.col("area") / F.col("_sum"))
    return out.select("ImageID", "LabelName", "area", "image_boxes", share.alias("area_share"))


GROUP_TRANSFORM_SQL = """
WITH a AS (SELECT ImageID, LabelName, (XMax - XMin) * (YMax - YMin) AS area FROM box_annotations)
SELECT ImageID, LabelName, area, count(*) OVER (PARTITION BY ImageID) AS image_boxes,
       CASE WHEN area IS NOT NULL AND sum(area) OVER (PARTITION BY ImageID) <> 0
            THEN area / sum(area) OVER (PARTITION BY ImageID) END AS area_share
FROM a
"""


def extent(values: Column) -> Column:
    """Largest minus smallest value of a group of columns; null if any is null."""
    any_null = F.exists(values, lambda v: v.isNull())
    return F.when(~any_null, F.array_max(values) - F.array_min(values))


def apply_column_groups(spark: SparkSession, root: str) -> DataFrame:
    boxes = T.read_table(spark, root, T.BOXES)
    return A.apply_column_groups(boxes, {"x": ["XMin", "XMax"], "y": ["YMin", "YMax"]}, extent,
                                 keep=["ImageID", "LabelName"])


APPLY_COLUMN_GROUPS_SQL = """
SELECT ImageID, LabelName,
       CASE WHEN XMin IS NOT NULL AND XMax IS NOT NULL THEN greatest(XMin, XMax) - least(XMin, XMax) END AS x,
       CASE WHEN YMin IS NOT NULL AND YMax IS NOT NULL THEN greatest(YMin, YMax) - least(YMin, YMax) END AS y
FROM box_annotations
"""


def file_to_write(url: Column, status: Column, body: Column) -> Column:
    """The file an answer is saved as, or null when it is not saved."""
    name = U.file_name(url)
    keep = status.between(200, 399) & body.isNotNull() & U.is_valid_file_name(name)
    return F.when(keep, name)


def _first_answers(spark: SparkSession, root: str) -> DataFrame:
    return (T.read_table(spark, root, T.RESPONSES).where(F.col("attempt") == 1)
            .dropDuplicates(["url", "attempt"]))


def map_zipped(spark: SparkSession, root: str) -> DataFrame:
    m = full_manifest(spark, root)
    answers = _first_answers(spark, root).join(
        m.select(F.col("OriginalURL").alias("url"), "ImageID"), "url", "inner")
    zipped = Q.zip_by_position(m.select("ImageID", "OriginalURL"), MANIFEST_ORDER,
                               answers.select(F.col("ImageID").alias("_id"), F.col("url").alias("_url"),
                                              "status", "body"), ["_id", "_url"])
    out = A.map_zipped(zipped, ["OriginalURL", "status", "body"], file_to_write, "file_name")
    return out.select("pos", F.col("OriginalURL").alias("url"), "file_name")


MAP_ZIPPED_SQL = """
WITH m AS (SELECT min(ImageID) AS ImageID, OriginalURL FROM image_catalog
           WHERE OriginalURL IS NOT NULL GROUP BY OriginalURL),
a AS (SELECT DISTINCT url, status, body FROM fetch_responses WHERE attempt = 1),
p AS (SELECT row_number() OVER (ORDER BY ImageID, OriginalURL) - 1 AS pos, OriginalURL FROM m),
q AS (SELECT row_number() OVER (ORDER BY m.ImageID, m.OriginalURL) - 1 AS pos, a.status, a.body
      FROM a JOIN m ON m.OriginalURL = a.url)
SELECT p.pos, p.OriginalURL AS url,
       CASE WHEN q.status BETWEEN 200 AND 399 AND q.body IS NOT NULL
                 AND regexp_extract(p.OriginalURL, '[^/]*$') NOT IN ('', '.', '..')
            THEN regexp_extract(p.OriginalURL, '[^/]*$') END AS file_name
FROM p JOIN q ON p.pos = q.pos
"""


def parallel_map(spark: SparkSession, root: str, max_workers: int = 4) -> DataFrame:
    ok = (T.read_table(spark, root, T.RESPONSES).where(F.col("status") == 200)
          .dropDuplicates(["url", "attempt"]))
    digests = A.parallel_map(ok, ["url", "attempt"], "body", A.md5_hex, "md5", "string", max_workers)
    sizes = ok.select("url", "attempt", F.length("body").cast("bigint").alias("body_bytes"))
    return digests.join(sizes, ["url", "attempt"], "inner")


PARALLEL_MAP_SQL = """
SELECT url, attempt, md5(body) AS md5, octet_length(body) AS body_bytes
FROM (SELECT DISTINCT url, attempt, body FROM fetch_responses WHERE status = 200)
"""


def observed_counts(spark: SparkSession, root: str, expected: int | None = None) -> DataFrame:
    boxes = T.read_table(spark, root, T.BOXES)
    out, _ = A.observed(boxes, "box_counts", expected)
    return out


OBSERVED_COUNTS_SQL = "SELECT * FROM box_annotations"


def zip_by_position(spark: SparkSession, root: str) -> DataFrame:
    m = full_manifest(spark, root)
    ticks = (T.read_table(spark, root, T.PROGRESS).dropDuplicates(["event_id"])
             .where((F.col("task") == "download-main") & (F.col("kind") == "update"))
             .select("event_id", "ts", "seq"))
    z = Q.zip_by_position(m, MANIFEST_ORDER, ticks, ["ts", "seq"])
    return z.select("pos", "OriginalURL", "event_id", "ts")


ZIP_BY_POSITION_SQL = """
WITH m AS (SELECT min(ImageID) AS ImageID, OriginalURL FROM image_catalog
           WHERE OriginalURL IS NOT NULL GROUP BY OriginalURL),
p AS (SELECT row_number() OVER (ORDER BY ImageID, OriginalURL) - 1 AS pos, OriginalURL FROM m),
t AS (SELECT row_number() OVER (ORDER BY ts, seq) - 1 AS pos, event_id, ts
      FROM (SELECT DISTINCT * FROM progress_log WHERE task = 'download-main' AND kind = 'update'))
SELECT p.pos, p.OriginalURL, t.event_id, t.ts FROM p JOIN t ON p.pos = t.pos
"""


def cross_product(spark: SparkSession, root: str) -> DataFrame:
    subsets = T.read_table(spark, root, T.CATALOG).select("Subset").distinct()
    sources = T.read_table(spark, root, T.BOXES).select("Source").distinct()
    units = T.read_table(spark, root, T.PROGRESS).select("unit").distinct()
    return Q.cross_product([subsets, sources, units])


CROSS_PRODUCT_SQL = """
SELECT s.Subset, b.Source, u.unit
FROM (SELECT DISTINCT Subset FROM image_catalog) s
CROSS JOIN (SELECT DISTINCT Source FROM box_annotations) b
CROSS JOIN (SELECT DISTINCT unit FROM progress_log) u
"""
