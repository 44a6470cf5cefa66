"""Structured Streaming jobs that keep tables current: the job ledger, the URL
manifest, running fetch outcome counts, and a streaming download.

Each is an aggregation in update mode (or a ``foreachBatch`` job) writing
through :mod:`boxsift.streaming.changes`, so each micro-batch upserts the keys
it changed and a restart from the checkpoint neither loses nor double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsift.functions import urls as U
from boxsift.operators import ledger as L
from boxsift.operators import selection as S
from boxsift.plans import dataset as D
from boxsift.sources import blobs
from boxsift.sources.fetch import RateLimit, next_window, schedule_requests
from boxsift.streaming.changes import batch_writer

REPEAT_HORIZON = "1 hour"


def ledger_updates(results: DataFrame, horizon: str = REPEAT_HORIZON) -> DataFrame:
    """The merged ledger per (job, item_key) from a stream of attempt results.

    Copies of an attempt share ``committed_at``, so they are dropped with
    bounded state; the merge is the batch :func:`~boxsift.operators.ledger.merge_ledger`.
    """
    d = (results.withWatermark("committed_at", horizon)
         .dropDuplicates(["job", "item_key", "attempt", "committed_at"]))
    agg = d.groupBy("job", "item_key").agg(
        F.count("*").alias("attempts"),
        F.max_by(F.struct("attempt", "ok", "value", "error"), F.col("attempt")).alias("_l"),
        F.max(F.col("ok").cast("int")).alias("_ever"),
        F.min("committed_at").alias("first_committed"),
        F.max("committed_at").alias("last_committed"))
    return agg.select("job", "item_key", "attempts", F.col("_l.attempt").alias("last_attempt"),
                      F.col("_l.ok").alias("ok"), F.col("_l.value").alias("value"),
                      F.col("_l.error").alias("error"), (F.col("_ever") == 1).alias("ever_ok"),
                      "first_committed", "last_committed")


def manifest_updates(catalog_rows: DataFrame) -> DataFrame:
    """The smallest ImageID per non-null URL, as catalog rows arrive."""
    return (catalog_rows.where(F.col("OriginalURL").isNotNull())
            .groupBy("OriginalURL").agg(F.min("ImageID").alias("ImageID")))


def fetch_outcome_counts(answers: DataFrame, horizon: str = REPEAT_HORIZON) -> DataFrame:
    """Running answers and bytes per host and status class."""
    d = (answers.withWatermark("fetched_at", horizon)
         .dropDuplicates(["url", "attempt", "fetched_at"]))
    return (d.withColumn("host", U.host("url")).withColumn("status_class", U.status_class("status"))
            .groupBy("host", "status_class")
            .agg(F.count("*").alias("answers"),
                 F.coalesce(F.sum(F.length("body")), F.lit(0)).cast("bigint").alias("bytes")))


def download_batches(spark: SparkSession, labels: DataFrame, boxes: DataFrame, fetcher, save_path: str,
                     categories: list[str] | None, ledger: L.Ledger, rate: RateLimit | None = None):
    """A ``foreachBatch`` function: fetch and store the new manifest URLs of a
    batch of catalog rows, once each.

    URLs the ledger has finished are skipped, so a replayed batch after a
    restart requests nothing twice. Outcomes go to ``<save_path>/outcomes``.
    """
    rate = rate or RateLimit()
    request = None if categories is None else S.request_frame(spark, categories)
    if request is not None:
        S.check_categories(labels, request)
    images = S.selected_images_any(labels, boxes, request, check=False)

    def run(batch: DataFrame, batch_id: int) -> None:
        import datetime as dt

        work = f"{save_path}/_job/batch-{batch_id:012d}"
        m = S.manifest_of_images(batch, images)
        m = L.pending_work(m, "OriginalURL", ledger.rows()).withColumn("file_name", U.file_name("OriginalURL"))
        m = D.materialise(m, f"{work}/manifest-{dt.datetime.now(dt.timezone.utc):%H%M%S%f}")
        req = m.select(F.col("OriginalURL").alias("url"), "ImageID").withColumn("attempt", F.lit(1))
        scheduled = schedule_requests(req, ["ImageID", "url"], rate, next_window(rate))
        answers = D.fetch_once(scheduled, fetcher, f"{work}/answers-{batch_id}-{dt.datetime.now():%H%M%S%f}")
        rows = m.join(answers.select(F.col("url").alias("OriginalURL"), "slot", "status",
                                     F.length("content").cast("bigint").alias("body_bytes")), "OriginalURL", "left")
        rows = rows.withColumn("outcome", D.answer_outcome(F.col("file_name"), F.col("status"))) \
                   .withColumn("pos", F.col("slot"))
        outcome = D.materialise(D.settle_collisions(rows, F.col("outcome") == "written"),
                                 f"{work}/outcome-{dt.datetime.now():%H%M%S%f}")
        winners = outcome.where(F.col("outcome") == "written").select("file_name", F.col("OriginalURL").alias("url"))
        blobs.write_blobs(winners.join(answers.select("url", "content"), "url", "inner"), save_path,
                          f"{work}/written-{dt.datetime.now():%H%M%S%f}")
        ledger.commit(D.ledger_rows(answers))
        batch_writer(f"{save_path}/outcomes")(
            outcome.select("ImageID", "OriginalURL", "file_name", "status", "body_bytes", "outcome", "pos"),
            batch_id)

    return run


def final_download_outcomes(spark: SparkSession, save_path: str) -> DataFrame:
    """Per URL its outcome; a name written again in a later batch marks earlier ones overwritten."""
    log = spark.read.parquet(f"{save_path}/outcomes")
    ordered = log.withColumn("_order", F.struct("batch", "pos"))
    last = (ordered.where(F.col("outcome") == "written").groupBy("file_name")
            .agg(F.max("_order").alias("_last")))
    joined = ordered.join(last, "file_name", "left")
    return joined.select(
        "ImageID", "OriginalURL", "file_name", "status", "body_bytes",
        F.when((F.col("outcome") == "written") & (F.col("_order") < F.col("_last")), F.lit("overwritten"))
        .otherwise(F.col("outcome")).alias("outcome"))
