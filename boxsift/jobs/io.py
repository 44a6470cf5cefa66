"""Reports that write the job's exports and read them back, and text counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsift import tables as T
from boxsift.jobs._sql import request_values
from boxsift.jobs.selection import REPEATED_CATEGORIES
from boxsift.operators import selection as S
from boxsift.session import new_run_dir
from boxsift.sources import csv_tables as C
from boxsift.sources import records as R

LABEL_REQUEST = REPEATED_CATEGORIES + (" Lamp",)


def count_bytes(spark: SparkSession, root: str) -> DataFrame:
    docs = T.read_table(spark, root, T.DOCUMENTS)
    return R.count_bytes(docs, "text", ["source"])


COUNT_BYTES_SQL = """
SELECT source, count(*) AS documents, coalesce(sum(octet_length(encode(text))), 0) AS bytes,
       coalesce(sum(length(text)), 0) AS chars
FROM documents GROUP BY source
"""


def sink_annotations(spark: SparkSession, root: str, categories: Sequence[str] = REPEATED_CATEGORIES,
                     mode: str = "all") -> DataFrame:
    """Write the annotation export as a headed CSV dataset and read it back."""
    labels, boxes, catalog = (T.read_table(spark, root, n) for n in (T.LABELS, T.BOXES, T.CATALOG))
    export = S.annotation_export(labels, boxes, catalog, S.request_frame(spark, categories), mode)
    path = f"{new_run_dir(spark, 'export')}/bbox/bbox_data.csv"
    C.write_csv(export, path)
    return C.read_headed(spark, path, ["ImageID", "LabelName"], {**C.BOX_TYPES, **C.CATALOG_TYPES})


SINK_ANNOTATIONS_SQL = f"""
WITH sel AS (SELECT DISTINCT req.pos, c.LabelName
             FROM {request_values(REPEATED_CATEGORIES)} JOIN class_names c ON c.Category = req.Category)
SELECT b.*, i.Subset, i.OriginalURL, i.OriginalLandingURL, i.License, i.AuthorProfileURL, i.Author, i.Title,
       i.OriginalSize, i.OriginalMD5, i.Thumbnail300KURL, i.Rotation
FROM box_annotations b JOIN sel ON b.LabelName = sel.LabelName
LEFT JOIN image_catalog i ON b.ImageID = i.ImageID
"""


def sink_labels(spark: SparkSession, root: str, categories: Sequence[str] | None = LABEL_REQUEST) -> DataFrame:
    """Write the label table (pos, Category, LabelName) and read it back."""
    labels = T.read_table(spark, root, T.LABELS)
    req = None if categories is None else S.request_frame(spark, categories)
    path = f"{new_run_dir(spark, 'labels')}/bbox/label_data.csv"
    C.write_csv(S.label_table(labels, req), path, single_file=True)
    return C.read_headed(spark, path, ["pos", "Category", "LabelName"], {"pos": "bigint"})


SINK_LABELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY req.pos, c.LabelName) - 1 AS BIGINT) AS pos, c.Category, c.LabelName
FROM {request_values(LABEL_REQUEST)} JOIN class_names c ON c.Category = req.Category
"""
