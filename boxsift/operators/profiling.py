"""Sizing and validating the inputs before a build, and summarising fetches.

Category statistics join the boxes to the (broadcast) dictionary once and
aggregate by display name; distinct counts are two-phase aggregates, so the
hot category is combined map-side. Per-host fetch statistics are plain
aggregates; the busiest-window audit cuts each host's requests into time
buckets (with the following seconds as a halo) so no host lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxsift.functions import urls as U
from boxsift.operators.joins import broadcast_if_small
from boxsift.operators.selection import dictionary


def category_boxes(labels: DataFrame, boxes: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(Category, ImageID, ...)`` for each box of each non-null display name."""
    d = dictionary(labels).where(F.col("Category").isNotNull())
    keep = ["ImageID", "LabelName", *(cols or [])]
    return boxes.select(*keep).join(broadcast_if_small(d), "LabelName", "inner")


def category_coverage(labels: DataFrame, boxes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per display name: labels, boxes, images, catalogued images, distinct URLs.

    The boxes are read once: they are reduced to ``(Category, ImageID, boxes)``
    pairs, from which every other count follows.
    """
    d = dictionary(labels).where(F.col("Category").isNotNull())
    names = d.groupBy("Category").agg(F.count("*").alias("labels"))
    pairs = category_boxes(labels, boxes).groupBy("Category", "ImageID").agg(F.count("*").alias("_boxes"))
    box_stats = pairs.groupBy("Category").agg(F.sum("_boxes").alias("boxes"), F.count("*").alias("images"))
    cat = catalog.select("ImageID", "OriginalURL")
    per_image = cat.groupBy("ImageID").agg(F.lit(1).alias("_listed"))
    catalogued = (pairs.join(per_image, "ImageID", "inner")
                  .groupBy("Category").agg(F.count("*").alias("catalog_images")))
    urls = (pairs.select("Category", "ImageID").join(cat.where(F.col("OriginalURL").isNotNull()), "ImageID", "inner")
            .groupBy("Category").agg(F.count_distinct("OriginalURL").alias("urls")))
    out = names.join(box_stats, "Category", "left").join(catalogued, "Category", "left").join(urls, "Category", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("Category", F.col("labels").cast("bigint").alias("labels"),
                      *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                        for c in ("boxes", "images", "catalog_images", "urls")])


def category_cooccurrence(labels: DataFrame, boxes: DataFrame) -> DataFrame:
    """Images per pair of display names shown together (a before b).

    Pairs are formed per image from its distinct names, so an image adds at
    most n(n-1)/2 pairs for n names of the dictionary, however many boxes it
    has; the dictionary, not the data, bounds that.
    """
    per_image = category_boxes(labels, boxes).select("ImageID", "Category").distinct()
    a = per_image.select("ImageID", F.col("Category").alias("a"))
    b = per_image.select("ImageID", F.col("Category").alias("b"))
    pairs = a.join(b, "ImageID", "inner").where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("images"))


def catalog_quality(labels: DataFrame, boxes: DataFrame, catalog: DataFrame) -> dict[str, int]:
    """Counts of dangling boxes, unknown labels, repeated or conflicting catalog
    rows, missing and shared URLs and unusable file names.

    Five aggregations in all: box repeats, box references, catalog repeats and
    conflicts, missing URLs, shared URLs and file names.
    """
    copies = boxes.groupBy(*boxes.columns).agg(F.count("*").alias("_n"))
    b = copies.agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct")).first()
    listed = catalog.select("ImageID").distinct().withColumn("_listed", F.lit(True))
    known = broadcast_if_small(labels.select("LabelName").distinct().withColumn("_known", F.lit(True)))
    refs = (boxes.select("ImageID", "LabelName").join(listed, "ImageID", "left").join(known, "LabelName", "left")
            .agg(F.count_if(F.col("_listed").isNull()).alias("dangling"),
                 F.count_if(F.col("_known").isNull()).alias("unknown")).first())
    rows = catalog.groupBy(*catalog.columns).agg(F.count("*").alias("_n"))
    c = (rows.groupBy("ImageID").agg(F.sum("_n").alias("_rows"), F.count("*").alias("_variants"),
                                     F.sum(F.when(F.col("OriginalURL").isNull(), F.col("_n"))).alias("_null"))
         .agg(F.sum("_rows").alias("rows"), F.sum("_variants").alias("distinct"),
              F.count_if(F.col("_variants") >= 2).alias("conflicting"),
              F.coalesce(F.sum("_null"), F.lit(0)).alias("null_urls")).first())
    per_url = (catalog.select("OriginalURL", "ImageID").where(F.col("OriginalURL").isNotNull())
               .groupBy("OriginalURL").agg(F.count_distinct("ImageID").alias("_ids")))
    u = per_url.agg(F.count_if(F.col("_ids") >= 2).alias("shared"),
                    F.count_if(~U.is_valid_file_name(U.file_name("OriginalURL"))).alias("bad")).first()
    return {
        "box_rows": b["rows"] or 0, "box_repeats": (b["rows"] or 0) - b["distinct"],
        "boxes_without_catalog": refs["dangling"], "boxes_unknown_label": refs["unknown"],
        "catalog_rows": c["rows"] or 0, "catalog_repeats": (c["rows"] or 0) - (c["distinct"] or 0),
        "conflicting_ids": c["conflicting"] or 0, "null_urls": c["null_urls"] or 0,
        "shared_urls": u["shared"], "bad_file_names": u["bad"],
    }


def box_quality(boxes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Boxes unfit for training, counted per group (all boxes when ``by`` is empty).

    ``missing_coords``: any corner null; ``inverted``: XMin > XMax or YMin > YMax;
    ``out_of_range``: a corner outside [0, 1]; ``empty``: zero width or height;
    ``unknown_flags``: an Is* flag that is -1 or null.
    """
    x0, x1, y0, y1 = (F.col(c) for c in ("XMin", "XMax", "YMin", "YMax"))
    corners = [x0, x1, y0, y1]
    missing = x0.isNull() | x1.isNull() | y0.isNull() | y1.isNull()
    flags = [c for c in ("IsOccluded", "IsTruncated", "IsGroupOf", "IsDepiction", "IsInside") if c in boxes.columns]
    unknown = F.lit(False)
    for c in flags:
        unknown = unknown | F.col(c).isNull() | (F.col(c) == -1)
    out_of_range = F.lit(False)
    for c in corners:
        out_of_range = out_of_range | (c < 0) | (c > 1)
    return boxes.groupBy(*(by or [])).agg(
        F.count("*").alias("boxes"),
        F.count_if(missing).alias("missing_coords"),
        F.count_if(~missing & ((x0 > x1) | (y0 > y1))).alias("inverted"),
        F.count_if(~missing & out_of_range).alias("out_of_range"),
        F.count_if(~missing & ((x0 == x1) | (y0 == y1))).alias("empty"),
        F.count_if(unknown).alias("unknown_flags"))


def top_images_by_boxes(boxes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` images with the most boxes (ties by ImageID), ranked from 1."""
    per_image = boxes.groupBy("ImageID").agg(F.count("*").alias("boxes"),
                                             F.count_distinct("LabelName").alias("labels"))
    order = [F.col("boxes").desc(), F.col("ImageID").asc()]
    top = per_image.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ImageID", "boxes", "labels")


def first_answers(responses: DataFrame) -> DataFrame:
    """Each URL's attempt-1 answer; verbatim repeats once."""
    return responses.where(F.col("attempt") == 1).dropDuplicates(["url", "attempt"])


def category_fetch_bytes(labels: DataFrame, boxes: DataFrame, catalog: DataFrame,
                         responses: DataFrame) -> DataFrame:
    """Per display name: URLs, URLs fetched fine on the first try, and their bytes."""
    pairs = category_boxes(labels, boxes).select("Category", "ImageID").distinct()
    urls = (pairs.join(catalog.select("ImageID", "OriginalURL").where(F.col("OriginalURL").isNotNull()),
                       "ImageID", "inner").select("Category", F.col("OriginalURL").alias("url")).distinct())
    ans = first_answers(responses).select(
        "url", (F.col("status").between(200, 399) & F.col("error").isNull()).alias("ok"),
        F.coalesce(F.length("body"), F.lit(0)).cast("bigint").alias("bytes"))
    joined = urls.join(ans, "url", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return joined.groupBy("Category").agg(
        F.count("*").alias("urls"), F.count(F.when(ok, 1)).alias("ok_urls"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).cast("bigint").alias("ok_bytes"))


def approx_category_images(labels: DataFrame, boxes: DataFrame, catalog: DataFrame,
                           rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct images and URLs per display name.

    HyperLogLog sketches (``approx_count_distinct``, relative error ``rsd``)
    give the estimate; names whose estimate is below ``exact_below`` are
    recounted exactly, which is cheap because they are small.
    """
    cb = category_boxes(labels, boxes).select("Category", "ImageID")
    with_url = cb.join(catalog.select("ImageID", "OriginalURL").where(F.col("OriginalURL").isNotNull()),
                       "ImageID", "inner")
    est_img = cb.groupBy("Category").agg(F.approx_count_distinct("ImageID", rsd).alias("images_est"))
    est_url = with_url.groupBy("Category").agg(F.approx_count_distinct("OriginalURL", rsd).alias("urls_est"))
    est = est_img.join(est_url, "Category", "left")
    small = broadcast_if_small(est.where((F.col("images_est") < exact_below)
                                         | (F.coalesce(F.col("urls_est"), F.lit(0)) < exact_below))
                               .select("Category"))
    exact_img = (cb.join(small, "Category", "left_semi").groupBy("Category")
                 .agg(F.count_distinct("ImageID").alias("_ei")))
    exact_url = (with_url.join(small, "Category", "left_semi").groupBy("Category")
                 .agg(F.count_distinct("OriginalURL").alias("_eu")))
    out = est.join(exact_img, "Category", "left").join(exact_url, "Category", "left")
    img = F.when(F.col("images_est") < exact_below, F.col("_ei")).otherwise(F.col("images_est"))
    url = (F.when(F.coalesce(F.col("urls_est"), F.lit(0)) < exact_below, F.coalesce(F.col("_eu"), F.lit(0)))
           .otherwise(F.col("urls_est")))
    return out.select("Category", img.cast("bigint").alias("images_est"), url.cast("bigint").alias("urls_est"))


def with_host(responses: DataFrame) -> DataFrame:
    return responses.withColumn("host", U.host("url"))


def host_fetch_summary(responses: DataFrame) -> DataFrame:
    r = with_host(responses.dropDuplicates(["url", "attempt"]))
    s = F.col("status")
    return r.groupBy("host").agg(
        F.count("*").alias("requests"),
        F.count(F.when(s.between(200, 399) & F.col("error").isNull(), 1)).alias("ok"),
        F.count(F.when(s.between(400, 499) & (s != 429), 1)).alias("client_errors"),
        F.count(F.when(s == 429, 1)).alias("throttled"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(s.isNull(), 1)).alias("no_response"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).cast("bigint").alias("bytes"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"))


def latency_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of latency per host (rank error about 1/accuracy)."""
    r = with_host(responses.dropDuplicates(["url", "attempt"]))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy("host").agg(F.count("*").alias("requests"), q.alias("_q"))
    return agg.select("host", "requests", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                      F.col("_q")[2].alias("p99_ms"))


def busiest_window(responses: DataFrame, calls: int = 5, seconds: float = 5.0,
                   bucket_seconds: int = 300) -> DataFrame:
    """Per host: requests and the most requests in any half-open window of ``seconds``.

    The maximum is reached by a window starting at some request. Requests are
    cut into time buckets; each bucket also gets the requests of the next
    ``seconds`` (a halo), so every window is counted inside one bucket.
    """
    if bucket_seconds < seconds:
        raise ValueError("buckets must be at least one window long")
    win_us = int(round(seconds * 1_000_000))
    bucket_us = bucket_seconds * 1_000_000
    r = with_host(responses.dropDuplicates(["url", "attempt"])).select(
        "host", F.unix_micros("fetched_at").alias("_t"))
    own = r.withColumn("_b", F.floor(F.col("_t") / bucket_us)).withColumn("_own", F.lit(True))
    halo = (own.where(F.col("_t") - F.col("_b") * bucket_us < win_us)
            .withColumn("_b", F.col("_b") - 1).withColumn("_own", F.lit(False)))
    both = own.unionByName(halo)
    w = Window.partitionBy("host", "_b").orderBy("_t").rangeBetween(0, win_us - 1)
    counted = both.withColumn("_n", F.count(F.lit(1)).over(w)).where("_own")
    return counted.groupBy("host").agg(F.count("*").alias("requests"),
                                       F.max("_n").alias("max_in_window")).withColumn(
        "over_cap", F.col("max_in_window") > calls)


def retry_queue(responses: DataFrame) -> DataFrame:
    """URLs whose latest recorded answer is retryable, with the next attempt."""
    latest = responses.dropDuplicates(["url", "attempt"]).groupBy("url").agg(
        F.max_by(F.struct("attempt", "status", "error", "fetched_at"), F.col("attempt")).alias("_l"))
    due = latest.where(U.is_retryable(F.col("_l.status")))
    return due.select("url", (F.col("_l.attempt") + 1).cast("int").alias("next_attempt"),
                      F.col("_l.status").alias("last_status"),
                      U.retry_after_seconds(F.col("_l.error")).alias("retry_after_s"),
                      F.col("_l.fetched_at").alias("last_fetched_at"))


def split_fetched(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejects)``: usable answers, and the rest with status and error."""
    usable = U.is_usable_answer("status", "error")
    return answers.where(usable), answers.where(~usable | usable.isNull())
