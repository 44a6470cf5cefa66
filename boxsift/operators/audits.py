"""Checks before and after a dataset is built: join sizes, licences, shared contents, ledgers and saved files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsift.functions import urls as U
from boxsift.operators.components import connected_components
from boxsift.operators.joins import broadcast_if_small
from boxsift.operators.profiling import category_boxes, first_answers
from boxsift.operators.selection import dictionary


def category_pair_sizes(labels: DataFrame, boxes: DataFrame) -> DataFrame:
    """``(a, b, images, pairs)``: how many rows joining the boxes of two names by image would give.

    Boxes are counted per image and name first, so an image adds one row per
    two of its names, however many boxes it has. ``a`` is ``b`` or before it.
    """
    counts = category_boxes(labels, boxes).groupBy("ImageID", "Category").agg(F.count("*").alias("boxes"))
    one, other = (counts.select("ImageID", F.col("Category").alias(name), F.col("boxes").alias(f"{name}_boxes")) for name in "ab")
    return one.join(other, "ImageID").where("a <= b").groupBy("a", "b").agg(
        F.count("*").alias("images"), F.sum(F.col("a_boxes") * F.col("b_boxes")).alias("pairs"))


def category_licenses(labels: DataFrame, boxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(Category, License, images, urls, authors, uncredited)`` of the catalogued images that show each name.

    The catalog is first reduced to what an image adds to a licence, so that a
    name shown on a third of all images is counted from narrow rows.
    """
    images = category_boxes(labels, boxes).select("Category", "ImageID").distinct()
    listed = catalog.select("ImageID", "License", "OriginalURL", "Author").distinct()
    return images.join(listed, "ImageID").groupBy("Category", "License").agg(
        F.count_distinct("ImageID").alias("images"), F.count_distinct("OriginalURL").alias("urls"), F.count_distinct("Author").alias("authors"),
        F.count_distinct(F.when(F.col("Author").isNull(), F.col("ImageID"))).alias("uncredited"))


def repeated_bodies(responses: DataFrame) -> DataFrame:
    """``(md5, bytes, urls, hosts, first_url)`` of every content that several URLs returned.

    Bodies are reduced to digests where they are read. A content that very many
    URLs share is counted per host first, so no task gets all of them.
    """
    usable = responses.where(F.col("status").between(200, 399) & F.col("body").isNotNull())
    seen = usable.select(F.sha2("body", 256).alias("digest"), F.md5("body").alias("md5"), F.length("body").cast("bigint").alias("bytes"), "url").distinct()
    content = ["digest", "md5", "bytes"]
    hosts = seen.groupBy(*content, U.host("url").alias("host")).agg(F.count("*").alias("urls"), F.min("url").alias("first_url"))
    return hosts.groupBy(*content).agg(F.sum("urls").alias("urls"), F.count("*").alias("hosts"), F.min("first_url").alias("first_url")) \
        .where("urls > 1").drop("digest")


def ledger_verdict(ledger_ok: Column, answer_ok: Column) -> Column:
    """What it means if a ledger and the recorded answers differ about a URL."""
    return (F.when(ledger_ok.isNull(), "new").when(ledger_ok == answer_ok, "agree")
            .when(ledger_ok, "unproven").otherwise("lost"))


def reconcile_ledger(catalog: DataFrame, responses: DataFrame, ledger: DataFrame, job: str,
                     verdict: Callable[[Column, Column], Column] = ledger_verdict) -> DataFrame:
    """``(OriginalURL, ledger_ok, answer_ok, verdict)`` of every URL of the catalog.

    ``verdict`` is any function of the two aligned values; wrap a Python
    function with ``pyspark.sql.functions.udf``.
    """
    urls = catalog.where(F.col("OriginalURL").isNotNull()).select("OriginalURL").distinct()
    done = ledger.where(F.col("job") == job).groupBy(F.col("item_key").alias("OriginalURL")).agg(F.max("ok").alias("ledger_ok"))
    last = responses.groupBy(F.col("url").alias("OriginalURL")).agg(F.max_by("status", "attempt").alias("status"))
    rows = urls.join(done, "OriginalURL", "left").join(last, "OriginalURL", "left")
    aligned = rows.select("OriginalURL", "ledger_ok", F.coalesce(F.col("status").between(200, 399), F.lit(False)).alias("answer_ok"))
    return aligned.withColumn("verdict", verdict(F.col("ledger_ok"), F.col("answer_ok")))


def saved_files(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """``(file_name, OriginalURL)``: the URL whose first answer each image file holds."""
    urls = catalog.where(F.col("OriginalURL").isNotNull()).groupBy("OriginalURL").agg(F.min("ImageID").alias("ImageID"))
    answered = first_answers(responses).where(F.col("status").between(200, 399)).select(F.col("url").alias("OriginalURL"))
    named = urls.join(answered, "OriginalURL").withColumn("file_name", U.file_name("OriginalURL"))
    return (named.where(U.is_valid_file_name("file_name", U.MAX_NAME_BYTES)).groupBy("file_name")
            .agg(F.max_by("OriginalURL", F.struct("ImageID", "OriginalURL")).alias("OriginalURL")))


def match_boxes_to_images(labels: DataFrame, boxes: DataFrame, catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Every box with a known label on an image that has a saved file, with that file's name.

    ``files`` has ``(file_name, OriginalURL)``. Images that share a URL share
    its file; a URL that lost its name to another has none.
    """
    images = catalog.select("ImageID", "OriginalURL").distinct().join(files, "OriginalURL")
    known = boxes.select("ImageID", "LabelName", "XMin", "XMax", "YMin", "YMax").join(broadcast_if_small(dictionary(labels)), "LabelName")
    return known.join(images, "ImageID").select("file_name", "OriginalURL", "ImageID", "LabelName", "Category", "XMin", "XMax", "YMin", "YMax")


def image_credits(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Title, author, licence and source page of every saved file, each distinct credit once, texts on one line."""
    def line(name: str) -> Column:
        text = F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))
        return F.when(text != "", text).alias(name)

    return catalog.join(files, "OriginalURL").select("file_name", "OriginalURL", line("Title"), line("Author"), "AuthorProfileURL", "License", "OriginalLandingURL").distinct()


def same_pictures(catalog: DataFrame) -> DataFrame:
    """``(ImageID, picture, images, subsets)`` of pictures listed under several ids or in several subsets.

    Ids show one picture if they share a URL or a checksum, or are connected by
    others that do. ``picture`` is its smallest id. Each id is linked only with
    the smallest one that has the same value, so a placeholder behind very many
    ids adds one link per id.
    """
    listed = catalog.where(F.col("ImageID").isNotNull())

    def links(column: str) -> DataFrame:
        keyed = listed.where(F.col(column).isNotNull()).select("ImageID", F.col(column).alias("shared")).distinct()
        first = keyed.groupBy("shared").agg(F.min("ImageID").alias("first"), F.count("*").alias("ids")).where("ids > 1")
        return keyed.join(first, "shared").select("ImageID", "first")

    found = connected_components(links("OriginalURL").union(links("OriginalMD5")), "ImageID", "first")
    named = (listed.select("ImageID", "Subset").distinct().join(found.withColumnRenamed("id", "ImageID"), "ImageID", "left")
             .select("ImageID", "Subset", F.coalesce("component", "ImageID").alias("picture")))
    pictures = named.groupBy("picture").agg(F.count_distinct("ImageID").alias("images"), F.sort_array(F.collect_set("Subset")).alias("subsets"))
    return (named.select("ImageID", "picture").distinct().join(pictures.where("images > 1 or size(subsets) > 1"), "picture")
            .select("ImageID", "picture", "images", "subsets"))


def _cells(low: str, high: str, axis: str) -> Column:
    """The stretches of one axis in which a side of a box looks for sides like it.

    Stretches are twice to four times as long as the side, and each length is
    laid out twice, half a stretch apart. Two sides that share half of the
    longer one start less than half a stretch apart, so one layout has both
    starts in one stretch.
    """
    level = F.floor(F.log2(F.col(high) - F.col(low)))
    return F.array(*[F.struct((level + up).alias(f"{axis}_level"), F.lit(shift).alias(f"{axis}_shift"),
                              F.floor(F.col(low) / F.pow(F.lit(2.0), level + up + 1) + shift / 2).alias(f"{axis}_cell"))
                     for up in (0, 1) for shift in (0, 1)])


def _meet_first(low: str, high: str, axis: str) -> Column:
    """Whether boxes ``a`` and ``b`` share no earlier cell on an axis than this one, so that a pair counts once."""
    longer = F.greatest(*[F.floor(F.log2(F.col(f"{side}.{high}") - F.col(f"{side}.{low}"))) for side in "ab"])
    plain = [F.floor(F.col(f"{side}.{low}") / F.pow(F.lit(2.0), longer + 1)) for side in "ab"]
    return (F.col(f"a.{axis}_level") == longer) & ((F.col(f"a.{axis}_shift") == 0) | (plain[0] != plain[1]))


def double_boxes(boxes: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Boxes of one image and label that lie largely on each other, with ``doubles`` (how many) and the largest ``overlap``.

    The overlap is the shared area divided by the area covered together.
    Repeated rows count once; boxes with a missing or infinite corner, or
    without an area, are left out. Boxes meet by size and place, so an image
    with very many boxes is not compared box by box.
    """
    if not 0.5 <= min_overlap <= 1:
        raise ValueError("min_overlap must be between 0.5 and 1")
    corners = ["XMin", "XMax", "YMin", "YMax"]
    columns = ["ImageID", "LabelName", "Source", *corners]
    sound = (F.col("XMin") < F.col("XMax")) & (F.col("YMin") < F.col("YMax"))
    for corner in corners:
        sound &= F.abs(F.col(corner)) < float("inf")
    own = boxes.select(*columns).where(sound).distinct()
    company = own.groupBy("ImageID", "LabelName").agg(F.count("*").alias("boxes")).where("boxes > 1").drop("boxes")
    placed = (own.join(company, ["ImageID", "LabelName"]).select(*columns, F.explode(_cells("XMin", "XMax", "x")).alias("x"))
              .select(*columns, "x", F.explode(_cells("YMin", "YMax", "y")).alias("y")).select(*columns, "x.*", "y.*"))
    cell = ["ImageID", "LabelName", *[f"{axis}_{part}" for axis in "xy" for part in ("level", "shift", "cell")]]
    same_cell = F.lit(True)
    for name in cell:
        same_cell &= F.col(f"a.{name}") == F.col(f"b.{name}")
    other = F.struct(*[f"a.{c}" for c in columns]) != F.struct(*[f"b.{c}" for c in columns])
    width, height = (F.least(f"a.{axis}Max", f"b.{axis}Max") - F.greatest(f"a.{axis}Min", f"b.{axis}Min") for axis in "XY")
    shared = F.greatest(width, F.lit(0.0)) * F.greatest(height, F.lit(0.0))
    area_a, area_b = ((F.col(f"{s}.XMax") - F.col(f"{s}.XMin")) * (F.col(f"{s}.YMax") - F.col(f"{s}.YMin")) for s in "ab")
    pairs = placed.alias("a").join(placed.alias("b"), same_cell & other & _meet_first("XMin", "XMax", "x") & _meet_first("YMin", "YMax", "y"))
    return (pairs.select(*[F.col(f"a.{c}").alias(c) for c in columns], (shared / (area_a + area_b - shared)).alias("overlap"))
            .where(F.col("overlap") >= min_overlap).groupBy(*columns).agg(F.count("*").alias("doubles"), F.max("overlap").alias("overlap")))
