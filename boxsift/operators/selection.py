"""Selecting images by category and building the URL manifest.

The job's three inputs are a label dictionary ``(LabelName, Category)``, box
annotations (one row per box, ``ImageID`` and ``LabelName`` required) and an
image catalog (``ImageID``, ``OriginalURL`` required). Names, ids and URLs are
compared exactly: case, spaces and accents count.

Only the dictionary, or the part of it a request resolves to, is broadcast; the
boxes and the catalog are joined and grouped by shuffle on ``ImageID`` or URL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift.operators.joins import broadcast_if_small, broadcast_when, check_no_overlap, is_small

MODES_ANY = ("any", "sum")
MODES_ALL = ("all", "inter")


class UnknownCategoryError(KeyError):
    """Requested display names that the dictionary does not contain."""

    def __init__(self, names: Sequence[str | None]):
        self.names = list(names)
        super().__init__(f"unknown categories: {self.names}")


def normalize_mode(mode: str) -> str:
    if mode in MODES_ANY:
        return "any"
    if mode in MODES_ALL:
        return "all"
    raise ValueError(f"mode must be one of {MODES_ANY + MODES_ALL}, got {mode!r}")


def distinct_name_count(categories: Sequence[str | None]) -> int:
    """Distinct non-null names of a request."""
    return len({c for c in categories if c is not None})


def request_frame(spark: SparkSession, categories: Sequence[str | None]) -> DataFrame:
    """The category request as rows ``(pos, Category)``, pos being 0-based.

    Built from literals, so it plans as a local relation in the JVM.
    """
    rows = [F.struct(F.lit(i).cast("int").alias("pos"), F.lit(c).cast("string").alias("Category"))
            for i, c in enumerate(categories)]
    if not rows:
        schema = T.StructType([T.StructField("pos", T.IntegerType(), False),
                               T.StructField("Category", T.StringType(), True)])
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*rows)))


def dictionary(labels: DataFrame) -> DataFrame:
    """Distinct ``(LabelName, Category)`` rows; verbatim repeats count once."""
    return labels.select("LabelName", "Category").distinct()


def dictionary_is_small(labels: DataFrame) -> bool:
    """Whether the dictionary can be broadcast (checked once per session).

    Label-id sets resolved from it for a request (a short list of names) are
    bounded by it, so they are broadcast on this one check.
    """
    return is_small(dictionary(labels))


def unknown_categories(labels: DataFrame, request: DataFrame) -> DataFrame:
    """Request rows ``(pos, Category)`` whose name equals no dictionary Category."""
    names = labels.select("Category").where(F.col("Category").isNotNull()).distinct()
    return request.join(broadcast_if_small(names), "Category", "left_anti").select("pos", "Category")


def check_categories(labels: DataFrame, request: DataFrame) -> None:
    """Raise :class:`UnknownCategoryError` listing every unknown name."""
    unknown = unknown_categories(labels, request).orderBy("pos").collect()
    if unknown:
        raise UnknownCategoryError([r["Category"] for r in unknown])


def resolve_categories(labels: DataFrame, request: DataFrame, check: bool = True) -> DataFrame:
    """``(pos, Category, LabelName)``: every label id of each requested name.

    A name owning several ids gives several rows; a name given twice gives rows
    at both positions. Unknown names raise unless ``check`` is false.
    """
    if check:
        check_categories(labels, request)
    named = broadcast_when(dictionary(labels).where(F.col("Category").isNotNull()), dictionary_is_small(labels))
    return request.join(named, "Category", "inner").select("pos", "Category", "LabelName")


def resolve_all_categories(labels: DataFrame) -> DataFrame:
    """Every label id of the dictionary, whatever its display name."""
    return labels.select("LabelName").distinct()


def semi_join_labels(boxes: DataFrame, label_ids: DataFrame, small: bool | None = None) -> DataFrame:
    """Boxes whose label is in ``label_ids``; never multiplies box rows.

    ``small`` says whether the id set is known to be small; None checks it.
    """
    ids = label_ids.select("LabelName").distinct()
    ids = broadcast_when(ids, is_small(ids) if small is None else small)
    return boxes.join(ids, "LabelName", "left_semi").select(*boxes.columns)


def left_join_catalog(boxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Box columns, then catalog columns other than ImageID.

    Unmatched boxes keep null catalog columns; an image listed twice in the
    catalog doubles its boxes. Null ids never match.
    """
    check_no_overlap(boxes, catalog, ["ImageID"])
    cat_cols = [c for c in catalog.columns if c != "ImageID"]
    joined = boxes.join(catalog, "ImageID", "left")
    return joined.select(*boxes.columns, *cat_cols)


def boxes_of_categories(labels: DataFrame, boxes: DataFrame, request: DataFrame,
                        check: bool = True) -> DataFrame:
    """Each box once per request position whose name it shows, with ``pos``."""
    resolved = resolve_categories(labels, request, check=check).select("pos", "LabelName").distinct()
    return boxes.join(broadcast_when(resolved, dictionary_is_small(labels)), "LabelName", "inner") \
        .select("pos", *boxes.columns)


def union_annotations(labels: DataFrame, boxes: DataFrame, catalog: DataFrame,
                      request: DataFrame, check: bool = True) -> DataFrame:
    """Bag union, over request positions, of each name's boxes with catalog columns.

    Computed in one scan of the boxes: a name given twice appears twice.
    """
    per_pos = boxes_of_categories(labels, boxes, request, check=check)
    return per_pos.join(catalog.select("ImageID", *[c for c in catalog.columns if c != "ImageID"]),
                        "ImageID", "left")


def inner_join_categories(labels: DataFrame, boxes: DataFrame, name_a: str, name_b: str,
                          columns: Sequence[str] = ("LabelName", "XMin", "XMax", "YMin", "YMax")
                          ) -> DataFrame:
    """Every (box of A, box of B) pair on the same image, sides suffixed _x / _y."""
    spark = boxes.sparkSession
    sides = []
    for name, suffix in ((name_a, "_x"), (name_b, "_y")):
        ids = resolve_categories(labels, request_frame(spark, [name]), check=True)
        side = semi_join_labels(boxes, ids, small=dictionary_is_small(labels)).select(
            "ImageID", *[F.col(c).alias(c + suffix) for c in columns])
        sides.append(side)
    return sides[0].join(sides[1], "ImageID", "inner")


def drop_missing_urls(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("OriginalURL").isNotNull())


def project_manifest(joined: DataFrame) -> DataFrame:
    return joined.select("ImageID", "OriginalURL")


def dedup_urls(catalog_rows: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per distinct non-null URL with the smallest ImageID listing it.

    A plain aggregate, so Spark combines map-side before the shuffle on URL;
    a URL shared by many images costs no more than one row per map task.
    """
    aggs = [F.min("ImageID").alias("ImageID")]
    if with_counts:
        aggs.append(F.count_distinct("ImageID").alias("n_images"))
    return drop_missing_urls(catalog_rows).groupBy("OriginalURL").agg(*aggs)


def manifest_of_images(catalog: DataFrame, image_ids: DataFrame | None = None) -> DataFrame:
    """``(ImageID, OriginalURL)``: catalog rows of the given images, one per URL."""
    rows = catalog.select("ImageID", "OriginalURL")
    if image_ids is not None:
        rows = rows.join(image_ids.select("ImageID"), "ImageID", "left_semi")
    return dedup_urls(rows).select("ImageID", "OriginalURL")


def selected_images_any(labels: DataFrame, boxes: DataFrame, request: DataFrame | None,
                        check: bool = True) -> DataFrame:
    """ImageIDs with a box of at least one requested name (all names if none)."""
    ids = (resolve_all_categories(labels) if request is None
           else resolve_categories(labels, request, check=check))
    return semi_join_labels(boxes.select("ImageID", "LabelName"), ids,
                            small=dictionary_is_small(labels)).select("ImageID").distinct()


def selected_images_all(labels: DataFrame, boxes: DataFrame, request: DataFrame,
                        check: bool = True, distinct_names: int | None = None) -> DataFrame:
    """ImageIDs showing every distinct requested name (relational division).

    Distinct names are counted, not labels or boxes: the join gives
    ``(ImageID, Category)`` pairs, deduplicated map-side, then counted per image.
    ``distinct_names`` is the number of distinct non-null requested names when
    the caller knows it; otherwise it is counted from the request.
    """
    resolved = resolve_categories(labels, request, check=check)
    k = distinct_names
    if k is None:
        k = request.where(F.col("Category").isNotNull()).select("Category").distinct().count()
    if k == 0:
        raise ValueError("selecting images that show all categories needs at least one name")
    names = broadcast_when(resolved.select("LabelName", "Category").distinct(), dictionary_is_small(labels))
    pairs = boxes.select("ImageID", "LabelName").join(names, "LabelName", "inner")
    return (pairs.select("ImageID", "Category").distinct()
            .groupBy("ImageID").agg(F.count("*").alias("_k"))
            .where(F.col("_k") == k).select("ImageID"))


def select_images(labels: DataFrame, boxes: DataFrame, request: DataFrame | None,
                  mode: str = "any", check: bool = True, distinct_names: int | None = None) -> DataFrame:
    mode = normalize_mode(mode)
    if mode == "all":
        if request is None:
            raise ValueError("selecting images that show all categories needs at least one name")
        return selected_images_all(labels, boxes, request, check=check, distinct_names=distinct_names)
    return selected_images_any(labels, boxes, request, check=check)


def select_any(labels: DataFrame, boxes: DataFrame, catalog: DataFrame,
               request: DataFrame | None) -> DataFrame:
    """Manifest of images showing at least one requested name."""
    return manifest_of_images(catalog, selected_images_any(labels, boxes, request))


def select_all(labels: DataFrame, boxes: DataFrame, catalog: DataFrame,
               request: DataFrame, distinct_names: int | None = None) -> DataFrame:
    """Manifest of images showing every requested name."""
    return manifest_of_images(catalog, selected_images_all(labels, boxes, request,
                                                           distinct_names=distinct_names))


def annotation_export(labels: DataFrame, boxes: DataFrame, catalog: DataFrame,
                      request: DataFrame | None, mode: str = "any",
                      only_images: DataFrame | None = None, check: bool = True) -> DataFrame:
    """Rows of ``bbox_data``: selected boxes with their catalog columns.

    Mode any: each selected box once. Mode all: the bag union over request
    positions, so images outside the intersection appear and a name given
    twice doubles its boxes. ``only_images`` optionally semi-joins the export
    to the selected images.
    """
    mode = normalize_mode(mode)
    if request is None:
        selected = semi_join_labels(boxes, resolve_all_categories(labels), small=dictionary_is_small(labels))
    elif mode == "any":
        selected = semi_join_labels(boxes, resolve_categories(labels, request, check=check),
                                    small=dictionary_is_small(labels))
    else:
        selected = boxes_of_categories(labels, boxes, request, check=check).drop("pos")
    if only_images is not None:
        selected = selected.join(only_images.select("ImageID"), "ImageID", "left_semi").select(*boxes.columns)
    return left_join_catalog(selected, catalog)


def label_table(labels: DataFrame, request: DataFrame | None, check: bool = True) -> DataFrame:
    """Rows of ``label_data``: ``(pos, Category, LabelName)`` numbered from 0.

    With a request: per position, each dictionary row of that name (verbatim
    repeats kept), ordered by position then LabelName. Without: the whole
    dictionary by (Category, LabelName), null Category last. The table is
    dictionary-sized, so numbering it with one ordered window is bounded.
    """
    from pyspark.sql import Window

    if request is None:
        rows = labels.select("Category", "LabelName")
        order = [F.col("Category").asc_nulls_last(), F.col("LabelName").asc_nulls_last()]
        with_key = rows
    else:
        if check:
            check_categories(labels, request)
        rows = request.join(broadcast_if_small(labels.select("Category", "LabelName")
                                               .where(F.col("Category").isNotNull())),
                            "Category", "inner")
        order = [F.col("pos"), F.col("LabelName")]
        with_key = rows
    numbered = with_key.withColumn("_n", F.row_number().over(Window.orderBy(*order)) - 1)
    return numbered.select(F.col("_n").cast("bigint").alias("pos"), "Category", "LabelName")
