"""Checks of a dataset's inputs, ledger and saved files over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxsift import tables as T
from boxsift.functions.urls import MAX_NAME_BYTES
from boxsift.jobs.catalog import _CATEGORY_BOXES_SQL, _HOST_SQL
from boxsift.jobs.dataset import FETCH_JOB
from boxsift.operators import apply as A
from boxsift.operators import audits
from boxsift.session import new_run_dir
from boxsift.sources.csv_tables import write_csv

CORNERS = ("XMin", "XMax", "YMin", "YMax")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [T.read_table(spark, root, name) for name in names]


def category_pairs_boxes(spark: SparkSession, root: str) -> DataFrame:
    """The size of every join of two names' boxes by image, before running it."""
    return audits.category_pair_sizes(*_tables(spark, root, T.LABELS, T.BOXES))


CATEGORY_PAIRS_BOXES_SQL = f"""
WITH n AS (SELECT ImageID, Category, count(*) AS boxes FROM {_CATEGORY_BOXES_SQL} GROUP BY ALL)
SELECT a.Category AS a, b.Category AS b, count(*) AS images, sum(a.boxes * b.boxes) AS pairs
FROM n a JOIN n b ON a.ImageID = b.ImageID AND a.Category <= b.Category GROUP BY a.Category, b.Category
"""


def category_licenses(spark: SparkSession, root: str) -> DataFrame:
    """What the images of each name may be used for, and whom to credit."""
    return audits.category_licenses(*_tables(spark, root, T.LABELS, T.BOXES, T.CATALOG))


CATEGORY_LICENSES_SQL = f"""
SELECT c.Category, i.License, count(DISTINCT i.ImageID) AS images, count(DISTINCT i.OriginalURL) AS urls, count(DISTINCT i.Author) AS authors,
       count(DISTINCT CASE WHEN i.Author IS NULL THEN i.ImageID END) AS uncredited
FROM (SELECT DISTINCT Category, ImageID FROM {_CATEGORY_BOXES_SQL}) c JOIN image_catalog i ON i.ImageID = c.ImageID GROUP BY c.Category, i.License
"""


def repeated_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Contents behind several URLs, such as a host's placeholder picture."""
    return audits.repeated_bodies(*_tables(spark, root, T.RESPONSES))


REPEATED_BODIES_SQL = f"""
SELECT md5(body) AS md5, octet_length(body) AS bytes, count(DISTINCT url) AS urls, count(DISTINCT {_HOST_SQL}) AS hosts, min(url) AS first_url
FROM fetch_responses WHERE status BETWEEN 200 AND 399 AND body IS NOT NULL GROUP BY body HAVING count(DISTINCT url) > 1
"""


def reconcile_ledger(spark: SparkSession, root: str) -> DataFrame:
    """URLs that an earlier run calls done without a usable answer, and the other way round."""
    return audits.reconcile_ledger(*_tables(spark, root, T.CATALOG, T.RESPONSES, T.LEDGER), FETCH_JOB)


RECONCILE_LEDGER_SQL = f"""
WITH l AS (SELECT item_key, bool_or(ok) AS ok FROM work_ledger WHERE job = '{FETCH_JOB}' GROUP BY item_key),
r AS (SELECT DISTINCT url, status FROM fetch_responses f WHERE attempt = (SELECT max(attempt) FROM fetch_responses g WHERE g.url = f.url)),
j AS (SELECT u.OriginalURL, l.ok AS ledger_ok, coalesce(r.status BETWEEN 200 AND 399, false) AS answer_ok
      FROM (SELECT DISTINCT OriginalURL FROM image_catalog WHERE OriginalURL IS NOT NULL) u
      LEFT JOIN l ON l.item_key = u.OriginalURL LEFT JOIN r ON r.url = u.OriginalURL)
SELECT *, CASE WHEN ledger_ok IS NULL THEN 'new' WHEN ledger_ok = answer_ok THEN 'agree' WHEN ledger_ok THEN 'unproven' ELSE 'lost' END AS verdict FROM j
"""


def match_boxes_to_images(spark: SparkSession, root: str) -> DataFrame:
    """The annotations that a finished dataset can be trained on, by image file."""
    labels, boxes, catalog, responses = _tables(spark, root, T.LABELS, T.BOXES, T.CATALOG, T.RESPONSES)
    return audits.match_boxes_to_images(labels, boxes, catalog, audits.saved_files(catalog, responses))


_SAVED_SQL = f"""
SELECT file_name, arg_max(OriginalURL, (ImageID, OriginalURL)) AS OriginalURL FROM (
    SELECT OriginalURL, min(ImageID) AS ImageID, regexp_extract(OriginalURL, '[^/]*$') AS file_name FROM image_catalog
    WHERE OriginalURL IN (SELECT url FROM fetch_responses WHERE attempt = 1 AND status BETWEEN 200 AND 399) GROUP BY OriginalURL)
WHERE file_name NOT IN ('', '.', '..') AND strlen(file_name) <= {MAX_NAME_BYTES} GROUP BY file_name
"""
MATCH_BOXES_TO_IMAGES_SQL = f"""
SELECT s.file_name, s.OriginalURL, b.ImageID, b.LabelName, c.Category, b.XMin, b.XMax, b.YMin, b.YMax
FROM ({_SAVED_SQL}) s JOIN (SELECT DISTINCT ImageID, OriginalURL FROM image_catalog) i ON i.OriginalURL = s.OriginalURL
JOIN box_annotations b ON b.ImageID = i.ImageID JOIN (SELECT DISTINCT LabelName, Category FROM class_names) c ON c.LabelName = b.LabelName
"""


def export_credits(spark: SparkSession, root: str) -> DataFrame:
    """Write the credits of all saved images as ``credits.csv`` and return them."""
    catalog, responses = _tables(spark, root, T.CATALOG, T.RESPONSES)
    rows = audits.image_credits(catalog, audits.saved_files(catalog, responses))
    path = f"{new_run_dir(spark, 'credits')}"
    rows.write.parquet(f"{path}/rows")
    kept = spark.read.parquet(f"{path}/rows")
    write_csv(kept, f"{path}/credits.csv")
    return kept


EXPORT_CREDITS_SQL = f"""
SELECT DISTINCT s.file_name, s.OriginalURL, nullif(trim(regexp_replace(i.Title, '[ \\t\\r\\n]+', ' ', 'g')), '') AS Title,
       nullif(trim(regexp_replace(i.Author, '[ \\t\\r\\n]+', ' ', 'g')), '') AS Author, i.AuthorProfileURL, i.License, i.OriginalLandingURL
FROM ({_SAVED_SQL}) s JOIN image_catalog i ON i.OriginalURL = s.OriginalURL
"""


def rank_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each box corner's percentile rank in its column, to find outliers."""
    boxes = T.read_table(spark, root, T.BOXES).select("ImageID", "LabelName", *CORNERS)
    return A.map_columns(boxes, CORNERS, A.percentile_rank)


RANK_COLUMNS_SQL = "SELECT ImageID, LabelName, " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN count({c}) OVER (ORDER BY {c} RANGE UNBOUNDED PRECEDING) / CAST(count({c}) OVER () AS DOUBLE) END AS {c}"
    for c in CORNERS) + " FROM box_annotations"


def same_pictures(spark: SparkSession, root: str) -> DataFrame:
    """Pictures under several ids or in several subsets, so that none is both trained on and tested."""
    return audits.same_pictures(*_tables(spark, root, T.CATALOG))


SAME_PICTURES_SQL = """
WITH RECURSIVE k AS (SELECT ImageID, 'url ' || OriginalURL AS k FROM image_catalog WHERE OriginalURL IS NOT NULL
                     UNION SELECT ImageID, 'md5 ' || OriginalMD5 FROM image_catalog WHERE OriginalMD5 IS NOT NULL),
f AS (SELECT k, min(ImageID) AS first FROM k GROUP BY k),
l AS (SELECT ImageID AS a, first AS b FROM k JOIN f USING (k) WHERE ImageID <> first UNION SELECT first, ImageID FROM k JOIN f USING (k) WHERE ImageID <> first),
r AS (SELECT a AS id, a AS reached FROM l UNION SELECT r.id, l.b FROM r JOIN l ON l.a = r.reached),
n AS (SELECT i.ImageID, coalesce(p.picture, i.ImageID) AS picture, i.Subset
      FROM image_catalog i LEFT JOIN (SELECT id, min(reached) AS picture FROM r GROUP BY id) p ON p.id = i.ImageID),
s AS (SELECT picture, count(DISTINCT ImageID) AS images, list_sort(list(DISTINCT Subset)) AS subsets FROM n GROUP BY picture)
SELECT DISTINCT n.ImageID, n.picture, s.images, s.subsets FROM n JOIN s ON s.picture = n.picture WHERE s.images > 1 OR len(s.subsets) > 1
"""


def double_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Boxes that mark one object twice, often because several annotation sources drew it."""
    return audits.double_boxes(*_tables(spark, root, T.BOXES))


DOUBLE_BOXES_SQL = """
WITH o AS (SELECT DISTINCT ImageID, LabelName, Source, XMin, XMax, YMin, YMax FROM box_annotations
           WHERE isfinite(XMin) AND isfinite(XMax) AND isfinite(YMin) AND isfinite(YMax) AND XMin < XMax AND YMin < YMax),
p AS (SELECT a.*, greatest(least(a.XMax, b.XMax) - greatest(a.XMin, b.XMin), 0) * greatest(least(a.YMax, b.YMax) - greatest(a.YMin, b.YMin), 0) AS shared,
             (a.XMax - a.XMin) * (a.YMax - a.YMin) + (b.XMax - b.XMin) * (b.YMax - b.YMin) AS both_areas
      FROM o a JOIN o b ON a.ImageID = b.ImageID AND a.LabelName = b.LabelName
       AND (a.Source, a.XMin, a.XMax, a.YMin, a.YMax) IS DISTINCT FROM (b.Source, b.XMin, b.XMax, b.YMin, b.YMax))
SELECT ImageID, LabelName, Source, XMin, XMax, YMin, YMax, count(*) AS doubles, max(shared / (both_areas - shared)) AS overlap
FROM p WHERE shared / (both_areas - shared) >= 0.5 GROUP BY ALL
"""
