"""Access to the Parquet tables a job reads, by name, under a root folder."""

from __future__ import annotations

import contextlib
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from boxsift.session import new_run_dir
from boxsift.sources.storage import filesystem

#: The job's own inputs: label dictionary, boxes, image catalog, recorded host
#: answers, an earlier run's ledger and the workers' progress log.
LABELS = "class_names"
BOXES = "box_annotations"
CATALOG = "image_catalog"
RESPONSES = "fetch_responses"
LEDGER = "work_ledger"
PROGRESS = "progress_log"
DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"

#: Spark's setting that removes a query's shuffle files when the query ends
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables written by the steps that ``written_after`` runs
_steps_tables: ContextVar[list[str] | None] = ContextVar("steps_tables", default=None)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage, survives lost executors and gives the optimizer the
    real size, so joins with small results become broadcasts by themselves.
    Nothing needs the shuffle files of the write after it, so they go at once;
    else those of all steps of a job would stay until the driver collects garbage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    if _steps_tables.get() is not None:
        _steps_tables.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def written_after(steps: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the result of ``steps`` like ``written``, then remove the tables that the steps wrote on the way to it."""
    made: list[str] = []
    outer = _steps_tables.set(made)
    try:
        result = steps()
    finally:
        _steps_tables.reset(outer)
    table = written(result, name)
    for path in made:
        # in storage that only Spark can reach they stay
        with contextlib.suppress(OSError, ValueError):
            store, inner = filesystem(path)
            store.delete_dir(inner)
    return table
