"""Ledger reports: merging attempt results, what is done and pending, what
failed, and resumable map/apply over the tables.

``work_ledger`` holds an earlier, interrupted run's attempt results. Jobs that
commit results write a new ledger under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift import tables as TB
from boxsift.jobs.selection import full_manifest
from boxsift.operators import ledger as L
from boxsift.operators import resumable as R
from boxsift.session import new_run_dir

FETCH_JOB = "fetch_images"
CHECKSUM_JOB = "image_checksums"
COORDINATES = ("XMin", "XMax", "YMin", "YMax")


def commit_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Merge the recorded attempts into a ledger table keyed by (job, item_key).

    The merged table is written to a new folder; the previous one stays
    readable if this write fails.
    """
    merged = L.merge_ledger(TB.read_table(spark, root, TB.LEDGER))
    path = f"{new_run_dir(spark, 'ledger-merge')}/merged"
    merged.repartition("job", "item_key").write.parquet(path)
    return spark.read.parquet(path)


COMMIT_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT * FROM work_ledger),
l AS (SELECT *, row_number() OVER (PARTITION BY job, item_key ORDER BY attempt DESC) AS rn FROM d),
a AS (SELECT job, item_key, count(*) AS attempts, bool_or(ok) AS ever_ok,
             min(committed_at) AS first_committed, max(committed_at) AS last_committed
      FROM d GROUP BY job, item_key)
SELECT a.job, a.item_key, a.attempts, l.attempt AS last_attempt, l.ok, l.value, l.error, a.ever_ok,
       a.first_committed, a.last_committed
FROM a JOIN l ON l.job = a.job AND l.item_key = a.item_key AND l.rn = 1
"""


def pending_work(spark: SparkSession, root: str, job: str = FETCH_JOB) -> DataFrame:
    m = full_manifest(spark, root)
    rows = L.distinct_attempts(TB.read_table(spark, root, TB.LEDGER))
    return L.pending_work(m, "OriginalURL", rows, job).select("ImageID", "OriginalURL")


_MANIFEST_SQL = """SELECT min(ImageID) AS ImageID, OriginalURL FROM image_catalog
                   WHERE OriginalURL IS NOT NULL GROUP BY OriginalURL"""

PENDING_WORK_SQL = f"""
SELECT ImageID, OriginalURL FROM ({_MANIFEST_SQL}) m
WHERE OriginalURL NOT IN (SELECT item_key FROM work_ledger WHERE job = '{FETCH_JOB}' AND ok)
"""


def work_counts(spark: SparkSession, root: str, job: str = FETCH_JOB) -> DataFrame:
    m = full_manifest(spark, root)
    return L.work_counts(m, "OriginalURL", TB.read_table(spark, root, TB.LEDGER), job)


WORK_COUNTS_SQL = f"""
WITH m AS ({_MANIFEST_SQL}),
d AS (SELECT count(*) AS done FROM m
      WHERE OriginalURL IN (SELECT item_key FROM work_ledger WHERE job = '{FETCH_JOB}' AND ok))
SELECT (SELECT count(*) FROM m) AS total, d.done, (SELECT count(*) FROM m) - d.done AS remaining FROM d
"""


def partial_results(spark: SparkSession, root: str, job: str = FETCH_JOB) -> DataFrame:
    return L.partial_results(TB.read_table(spark, root, TB.LEDGER), job)


PARTIAL_RESULTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM work_ledger WHERE job = '{FETCH_JOB}' AND ok),
l AS (SELECT *, row_number() OVER (PARTITION BY item_key ORDER BY attempt DESC) AS rn FROM d)
SELECT item_key, value, attempt, committed_at FROM l WHERE rn = 1
"""


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    return L.failure_report(TB.read_table(spark, root, TB.LEDGER))


FAILURE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM work_ledger),
l AS (SELECT *, row_number() OVER (PARTITION BY job, item_key ORDER BY attempt DESC) AS rn,
             count(*) FILTER (WHERE NOT ok) OVER (PARTITION BY job, item_key) AS fails FROM d)
SELECT job, item_key, attempt, error, run_id, committed_at, fails - 1 AS earlier_failures
FROM l WHERE rn = 1 AND NOT ok
"""


def upper_unless_f(image_id: str) -> str:
    """Stand-in checksum step: the id upper-cased; ids ending in 'f' fail."""
    if image_id.endswith("f"):
        raise ValueError("id ends in f")
    return image_id.upper()


def resumable_map(spark: SparkSession, root: str) -> DataFrame:
    """Resume the checksum job over every catalog image from the recorded ledger.

    Keys that failed are reported as rows (``ok`` false) rather than raised, so
    the report is complete; the operator raises by default.
    """
    keys = TB.read_table(spark, root, TB.CATALOG).select(F.col("ImageID").alias("item_key")).distinct()
    base = TB.read_table(spark, root, TB.LEDGER).join(keys, "item_key", "left_semi")
    ledger = L.Ledger(spark, f"{new_run_dir(spark, 'checksums')}/ledger", CHECKSUM_JOB, base=base)
    return R.resumable_map(keys, "item_key", "item_key", upper_unless_f, ledger, raise_on_failure=False)


RESUMABLE_MAP_SQL = f"""
WITH k AS (SELECT DISTINCT ImageID AS item_key FROM image_catalog),
l AS (SELECT DISTINCT * FROM work_ledger WHERE job = '{CHECKSUM_JOB}'),
o AS (SELECT item_key, value, attempt FROM
        (SELECT *, row_number() OVER (PARTITION BY item_key ORDER BY attempt DESC) AS rn FROM l WHERE ok)
      WHERE rn = 1),
n AS (SELECT item_key, count(DISTINCT attempt) AS n FROM l GROUP BY item_key)
SELECT k.item_key,
       CASE WHEN o.item_key IS NOT NULL THEN true ELSE NOT ends_with(k.item_key, 'f') END AS ok,
       CASE WHEN o.item_key IS NOT NULL THEN o.value
            WHEN ends_with(k.item_key, 'f') THEN NULL ELSE upper(k.item_key) END AS value,
       CAST(CASE WHEN o.item_key IS NOT NULL THEN o.attempt ELSE coalesce(n.n, 0) + 1 END AS INTEGER) AS attempt,
       o.item_key IS NOT NULL AS from_ledger,
       CASE WHEN o.item_key IS NULL AND ends_with(k.item_key, 'f') THEN 'ValueError: id ends in f' END AS error
FROM k LEFT JOIN o ON o.item_key = k.item_key LEFT JOIN n ON n.item_key = k.item_key
"""

STATUS_SIZE = T.StructType([T.StructField("status_class", T.StringType()),
                            T.StructField("small", T.BooleanType())])


def status_and_size(row: dict, min_bytes: int = 100) -> dict:
    """Row function: the status class and whether the body is under ``min_bytes``."""
    status, body = row["status"], row["body"]
    status_class = "none" if status is None or status != status else f"{int(status) // 100}xx"
    small = None if body is None else len(body) < min_bytes
    return {"status_class": status_class, "small": small}


def resumable_apply_rows(spark: SparkSession, root: str, min_bytes: int = 100) -> DataFrame:
    rows = TB.read_table(spark, root, TB.RESPONSES).dropDuplicates(["url", "attempt"])
    ledger = L.Ledger(spark, f"{new_run_dir(spark, 'row-apply')}/ledger", "status_and_size")
    return R.resumable_apply_rows(rows, ["url", "attempt"], ["status", "body"], status_and_size, ledger,
                                  STATUS_SIZE, kwargs={"min_bytes": min_bytes})


RESUMABLE_APPLY_ROWS_SQL = """
SELECT url, attempt,
       CASE WHEN status IS NULL THEN 'none' ELSE CAST(status // 100 AS VARCHAR) || 'xx' END AS status_class,
       CASE WHEN body IS NULL THEN NULL ELSE octet_length(body) < 100 END AS small
FROM (SELECT DISTINCT url, attempt, status, body FROM fetch_responses)
"""


def resumable_apply_columns(spark: SparkSession, root: str) -> DataFrame:
    boxes = TB.read_table(spark, root, TB.BOXES)
    ledger = L.Ledger(spark, f"{new_run_dir(spark, 'column-apply')}/ledger", "column_means")
    out = R.resumable_apply_columns(boxes, COORDINATES, F.avg, ledger)
    return out.withColumnRenamed("value", "mean")


RESUMABLE_APPLY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, avg({c}) AS mean FROM box_annotations" for c in COORDINATES)



def stale_ledger_keys(spark: SparkSession, root: str, job: str = FETCH_JOB) -> DataFrame:
    """Keys of the earlier run's ledger that the current manifest no longer holds."""
    return L.stale_keys(TB.read_table(spark, root, TB.LEDGER), full_manifest(spark, root), "OriginalURL", job)


STALE_LEDGER_KEYS_SQL = f"""
SELECT job, item_key, count(*) AS attempts, bool_or(ok) AS ever_ok, max(committed_at) AS last_committed
FROM (SELECT DISTINCT * FROM work_ledger WHERE job = '{FETCH_JOB}')
WHERE item_key NOT IN (SELECT OriginalURL FROM image_catalog WHERE OriginalURL IS NOT NULL)
GROUP BY job, item_key
"""


def compact_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Fold the recorded attempts into a snapshot; per job and hour, how many results it keeps."""
    rows = L.distinct_attempts(TB.read_table(spark, root, TB.LEDGER))
    ledger = L.Ledger(spark, new_run_dir(spark, "ledger"), FETCH_JOB)
    ledger.commit(rows)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("committed_at") / 3600) * 3600).alias("commit_hour")
    results = rows.groupBy("job", hour).agg(F.count("*").alias("results"))
    kept = spark.read.parquet(ledger.compact()).groupBy("job", hour).agg(F.count("*").alias("kept"))
    return results.join(kept, ["job", "commit_hour"], "left").select("job", "commit_hour", "results", F.coalesce("kept", F.lit(0)).alias("kept"))


COMPACT_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT * FROM work_ledger),
k AS (SELECT *, attempt = max(attempt) OVER w OR (ok AND attempt = max(CASE WHEN ok THEN attempt END) OVER w) AS keep
      FROM d WINDOW w AS (PARTITION BY job, item_key))
SELECT job, date_trunc('hour', committed_at) AS commit_hour, count(*) AS results, count(*) FILTER (keep) AS kept FROM k GROUP BY ALL
"""
