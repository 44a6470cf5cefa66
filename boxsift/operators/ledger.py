"""Durable result ledgers for resumable jobs.

A ledger keeps one row per attempt at a key::

    item_key string, job string, attempt int, ok boolean, value string,
    error string, run_id string, committed_at timestamp

It lives in shared storage as ``<path>/gen-<n>/commit-<id>/`` Parquet folders.
Each commit is one Spark write into a fresh folder: a failed write commits
nothing (Spark's committer only publishes finished tasks), and earlier commits
stay readable. A restart opens the next generation; older generations are kept
but no longer read. A snapshot folds the commits of a long-lived ledger into the rows
that its readers need and is read in their place. Results from elsewhere (an earlier run recorded as a
table) can be given as ``base`` rows of generation 0.

Resume is by key, never by position: a key is *finished* once any attempt is
ok; pending keys are anti-joined against the finished ones. The operators below
also run directly on any DataFrame of ledger rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift.sources.storage import filesystem, uri_prefix

LEDGER_SCHEMA = T.StructType([
    T.StructField("item_key", T.StringType(), False),
    T.StructField("job", T.StringType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("ok", T.BooleanType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
#: A snapshot's rows also say how many attempts, and failed ones, of their key it left out.
SNAPSHOT_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("folded", T.LongType()), T.StructField("folded_failures", T.LongType())])


class JobFailed(RuntimeError):
    """Some keys failed; their successes were committed before this was raised."""

    def __init__(self, failed_keys: list[str], total_failed: int):
        self.failed_keys = failed_keys
        self.total_failed = total_failed
        super().__init__(f"{total_failed} keys failed, e.g. {failed_keys[:5]}")


def distinct_attempts(rows: DataFrame) -> DataFrame:
    """One row per job, key and attempt.

    Copies count once. Where two runs numbered their attempts alike, a success
    is kept over a failure, then the later row over the earlier one.
    """
    keys = ["job", "item_key", "attempt"]
    folded = [c for c in ("folded", "folded_failures") if c in rows.columns]
    rest = [c for c in rows.columns if c not in keys + folded]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("ok", "committed_at")).alias("_r"), *[F.max(c).alias(c) for c in folded])
    return best.select(*[F.col(c) if c in keys + folded else F.col(f"_r.{c}") for c in rows.columns])


def _left_out(rows: DataFrame, column: str) -> Column:
    """Per key, what a snapshot among ``rows`` left out; one row of each key says so."""
    return F.coalesce(F.max(column), F.lit(0)) if column in rows.columns else F.lit(0)


def compacted(rows: DataFrame) -> DataFrame:
    """Of each key the latest attempt and the latest success, with the numbers of attempts left out.

    Every reader in this module gives the same result from these rows as from
    all of them, but for the first commit time. Compacting again changes nothing.
    """
    d = distinct_attempts(rows)
    row = F.struct(*LEDGER_COLUMNS)
    ok = F.col("ok")
    keys = d.groupBy("job", "item_key").agg(
        F.max_by(row, "attempt").alias("latest"), F.max(F.when(ok, F.struct("attempt", row.alias("row")))).alias("success"),
        (F.count("*") + _left_out(d, "folded")).alias("attempts"), (F.count_if(~ok) + _left_out(d, "folded_failures")).alias("failures"))
    both = F.col("success").isNotNull() & ~F.col("latest.ok")
    kept = keys.select("latest", "attempts", "failures", F.explode(
        F.when(both, F.array("latest", "success.row")).otherwise(F.array("latest"))).alias("row"), F.when(both, 2).otherwise(1).alias("rows"))
    first = F.col("row.attempt") == F.col("latest.attempt")
    return kept.select("row.*", F.when(first, F.col("attempts") - F.col("rows")).otherwise(0).cast("long").alias("folded"),
                       F.when(first, F.col("failures") - (~F.col("latest.ok")).cast("long")).otherwise(0).cast("long").alias("folded_failures"))


def finished_keys(rows: DataFrame, job: str | None = None) -> DataFrame:
    """``item_key`` of every key with at least one ok attempt."""
    r = rows if job is None else rows.where(F.col("job") == job)
    return r.where(F.col("ok")).select("item_key").distinct()


def attempt_counts(rows: DataFrame, job: str | None = None) -> DataFrame:
    """``(item_key, attempts, done)``: distinct attempts so far and whether any was ok."""
    r = rows if job is None else rows.where(F.col("job") == job)
    return (r.groupBy("item_key")
            .agg((F.count_distinct("attempt") + _left_out(r, "folded")).alias("attempts"), F.max(F.col("ok").cast("int")).alias("_ok"))
            .select("item_key", "attempts", (F.col("_ok") == 1).alias("done")))


def pending_work(items: DataFrame, key_col: str, rows: DataFrame, job: str | None = None) -> DataFrame:
    """Items whose key has no ok attempt; ledger keys not among the items are ignored."""
    done = finished_keys(rows, job).withColumnRenamed("item_key", key_col)
    return items.join(done, key_col, "left_anti")


def work_counts(items: DataFrame, key_col: str, rows: DataFrame, job: str | None = None) -> DataFrame:
    """One row ``(total, done, remaining)`` over the distinct item keys."""
    keys = items.select(key_col).distinct()
    done = finished_keys(rows, job).withColumnRenamed("item_key", key_col).withColumn("_done", F.lit(1))
    joined = keys.join(done, key_col, "left")
    return joined.agg(F.count("*").alias("total"),
                      F.count("_done").alias("done")).select(
        "total", "done", (F.col("total") - F.col("done")).alias("remaining"))


def stale_keys(rows: DataFrame, items: DataFrame, key_col: str, job: str) -> DataFrame:
    """Ledger keys of ``job`` that no current item has, with their attempts.

    They are never read as done and never deleted; this lists them for review.
    """
    d = distinct_attempts(rows).where(F.col("job") == job)
    keys = items.select(F.col(key_col).alias("item_key"))
    stale = d.join(keys, "item_key", "left_anti")
    return stale.groupBy("job", "item_key").agg(
        (F.count("*") + _left_out(d, "folded")).alias("attempts"), (F.max(F.col("ok").cast("int")) == 1).alias("ever_ok"),
        F.max("committed_at").alias("last_committed"))


def partial_results(rows: DataFrame, job: str) -> DataFrame:
    """``(item_key, value, attempt, committed_at)`` of each key's latest ok attempt.

    No ok rows give an empty DataFrame with these columns.
    """
    ok = distinct_attempts(rows).where((F.col("job") == job) & F.col("ok"))
    latest = ok.groupBy("item_key").agg(
        F.max_by(F.struct("value", "attempt", "committed_at"), F.col("attempt")).alias("_r"))
    return latest.select("item_key", "_r.value", "_r.attempt", "_r.committed_at")


def failure_report(rows: DataFrame) -> DataFrame:
    """Keys whose latest attempt failed, with that attempt and earlier failures."""
    d = distinct_attempts(rows)
    agg = d.groupBy("job", "item_key").agg(
        F.max_by(F.struct("attempt", "ok", "error", "run_id", "committed_at"), F.col("attempt")).alias("_l"),
        (F.count_if(~F.col("ok")) + _left_out(d, "folded_failures")).alias("_fails"))
    failed = agg.where(~F.col("_l.ok"))
    return failed.select("job", "item_key", F.col("_l.attempt").alias("attempt"),
                         F.col("_l.error").alias("error"), F.col("_l.run_id").alias("run_id"),
                         F.col("_l.committed_at").alias("committed_at"),
                         (F.col("_fails") - 1).cast("bigint").alias("earlier_failures"))


def merge_ledger(rows: DataFrame) -> DataFrame:
    """The current result per (job, item_key), the latest attempt winning.

    Idempotent: merging the same rows twice gives the same result.
    """
    d = distinct_attempts(rows)
    agg = d.groupBy("job", "item_key").agg(
        (F.count("*") + _left_out(d, "folded")).alias("attempts"),
        F.max_by(F.struct("attempt", "ok", "value", "error"), F.col("attempt")).alias("_l"),
        F.max(F.col("ok").cast("int")).alias("_ever"),
        F.min("committed_at").alias("first_committed"),
        F.max("committed_at").alias("last_committed"))
    return agg.select("job", "item_key", "attempts", F.col("_l.attempt").alias("last_attempt"),
                      F.col("_l.ok").alias("ok"), F.col("_l.value").alias("value"),
                      F.col("_l.error").alias("error"), (F.col("_ever") == 1).alias("ever_ok"),
                      "first_committed", "last_committed")


def _fs(path: str):
    return filesystem(path)


def _complete_dirs(path: str) -> list[str]:
    """Sub-folders of ``path`` that hold a finished Spark write (``_SUCCESS``)."""
    import pyarrow.fs as pafs

    fs, base = _fs(path)
    infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    dirs = sorted(i.path for i in infos if i.type == pafs.FileType.Directory)
    good = []
    for d in dirs:
        if fs.get_file_info(f"{d}/_SUCCESS").type == pafs.FileType.File:
            good.append(d)
    prefix = uri_prefix(path, base)
    return [prefix + d for d in good]


class Ledger:
    """A job's ledger in shared storage."""

    def __init__(self, spark: SparkSession, path: str, job: str, base: DataFrame | None = None):
        self.spark, self.path, self.job = spark, path.rstrip("/"), job
        self.base = base

    # generations -------------------------------------------------------
    def _generations(self) -> list[int]:
        import pyarrow.fs as pafs

        fs, base = _fs(self.path)
        infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        return sorted(int(i.base_name[4:]) for i in infos
                      if i.type == pafs.FileType.Directory and i.base_name.startswith("gen-"))

    @property
    def generation(self) -> int:
        gens = self._generations()
        return gens[-1] if gens else 0

    def _gen_dir(self, gen: int) -> str:
        return f"{self.path}/gen-{gen:06d}"

    def restart(self) -> int:
        """Start a new generation: earlier results are kept but no longer read."""
        gen = self.generation + 1
        fs, base = _fs(self._gen_dir(gen))
        fs.create_dir(base, recursive=True)
        return gen

    # reading -----------------------------------------------------------
    def rows(self) -> DataFrame:
        """Every committed attempt of the current generation, repeats once."""
        gen = self.generation
        parts = []
        if gen == 0 and self.base is not None:
            parts.append(self.base.select(*LEDGER_COLUMNS))
        dirs = _complete_dirs(self._gen_dir(gen)) if gen > 0 or self._generations() else []
        if dirs:
            parts.append(self._committed(gen, dirs))
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return distinct_attempts(out.where(F.col("job") == self.job))

    def _committed(self, gen: int, dirs: list[str]) -> DataFrame:
        """The rows of some commits; those that the newest whole snapshot replaces are read from it."""
        import pyarrow.fs as pafs

        fs, base = _fs(self._gen_dir(gen))
        found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        for name in sorted((i.base_name for i in found if i.base_name.startswith("snapshot-")), reverse=True):
            if fs.get_file_info(f"{base}/{name}/rows/_SUCCESS").type == pafs.FileType.File:
                with fs.open_input_stream(f"{base}/{name}/commits.txt") as f:
                    replaced = set(f.read().decode().split("\n"))
                newer = [d for d in dirs if d.rsplit("/", 1)[-1] not in replaced]
                return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self._gen_dir(gen)}/{name}/rows", *newer)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*dirs)

    # writing -----------------------------------------------------------
    def compact(self) -> str | None:
        """Fold all commits of the current generation into a snapshot; returns its folder, none without commits.

        The snapshot lists the commits that it replaces, so commits made
        meanwhile still count. Until its last file is written it is not read.
        """
        gen = self.generation
        dirs = _complete_dirs(self._gen_dir(gen))
        if not dirs:
            return None
        now = dt.datetime.now(dt.timezone.utc)
        target = f"{self._gen_dir(gen)}/snapshot-{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        fs, base = _fs(target)
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(f"{base}/commits.txt") as f:
            f.write("\n".join(d.rsplit("/", 1)[-1] for d in dirs).encode())
        compacted(self._committed(gen, dirs)).write.parquet(f"{target}/rows")
        return f"{target}/rows"

    def commit(self, results: DataFrame, run_id: str | None = None) -> str:
        """Append attempt rows ``(item_key, attempt, ok, value, error)``.

        ``job``, ``run_id`` and ``committed_at`` are filled in when missing.
        Returns the commit folder.
        """
        gen = self.generation
        if gen == 0:
            gen = self.restart() if self.base is None else 0
        run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
        now = dt.datetime.now(dt.timezone.utc)
        r = results
        fill: dict[str, Column] = {
            "job": F.lit(self.job), "run_id": F.lit(run_id),
            "committed_at": F.lit(now).cast("timestamp"),
            "value": F.lit(None).cast("string"), "error": F.lit(None).cast("string"),
        }
        for c, expr in fill.items():
            if c not in r.columns:
                r = r.withColumn(c, expr)
        r = r.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])
        target = f"{self._gen_dir(gen)}/commit-{now.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        r.write.mode("errorifexists").parquet(target)
        return target


def resumable_apply(items: DataFrame, key_col: str, ledger: Ledger, compute,
                    raise_on_failure: bool = True, run_id: str | None = None) -> DataFrame:
    """Run ``compute`` on the items whose key the ledger has not finished.

    ``compute(pending)`` receives the pending items with an ``attempt`` column
    (1 + distinct earlier attempts) and returns rows
    ``(item_key, attempt, ok, value, error)``; it is evaluated exactly once, by
    the commit. Successes and failures are committed together, then a
    :class:`JobFailed` is raised if any key failed. The result reads the
    ledger: ``(item_key, ok, value, attempt, from_ledger, error)`` per item key.
    """
    earlier = ledger.rows()
    counts = attempt_counts(earlier).withColumnRenamed("item_key", key_col)
    keyed = items.join(counts, key_col, "left")
    pending = keyed.where(~F.coalesce(F.col("done"), F.lit(False))).withColumn(
        "attempt", (F.coalesce(F.col("attempts"), F.lit(0)) + 1).cast("int")).drop("attempts", "done")
    results = compute(pending)
    folder = ledger.commit(results, run_id=run_id)
    new_rows = ledger.spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    failed = new_rows.where(~F.col("ok"))
    outcome = result_view(items, key_col, earlier, new_rows)
    if raise_on_failure:
        sample = [r["item_key"] for r in failed.select("item_key").limit(20).collect()]
        if sample:
            raise JobFailed(sample, failed.count())
    return outcome


def result_view(items: DataFrame, key_col: str, earlier: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per item key: the kept result, from the earlier ledger when finished there."""
    keys = items.select(F.col(key_col).alias("item_key")).distinct()
    old_ok = (earlier.where(F.col("ok")).groupBy("item_key")
              .agg(F.max_by(F.struct("value", "attempt"), F.col("attempt")).alias("_o")))
    new = new_rows.select("item_key", F.struct("ok", "value", "attempt", "error").alias("_n"))
    joined = keys.join(old_ok, "item_key", "left").join(new, "item_key", "left")
    from_ledger = F.col("_o").isNotNull()
    return joined.select(
        "item_key",
        F.when(from_ledger, F.lit(True)).otherwise(F.col("_n.ok")).alias("ok"),
        F.when(from_ledger, F.col("_o.value")).otherwise(
            F.when(F.col("_n.ok"), F.col("_n.value"))).alias("value"),
        F.when(from_ledger, F.col("_o.attempt")).otherwise(F.col("_n.attempt")).alias("attempt"),
        from_ledger.alias("from_ledger"),
        F.when(from_ledger, F.lit(None).cast("string")).otherwise(F.col("_n.error")).alias("error"))
