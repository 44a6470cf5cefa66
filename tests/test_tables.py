"""Tables that a job writes between its steps."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from boxsift.session import work_root
from boxsift.tables import written, written_after


def shuffle_files(spark) -> set[str]:
    root = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
    return set(glob.glob(f"{root}/**/shuffle_*", recursive=True))


def test_a_written_table_leaves_no_shuffle_files(spark, tmp_path):
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    before = shuffle_files(spark)
    counted.write.parquet(str(tmp_path / "plain"))
    plain = shuffle_files(spark)
    assert plain - before, "the query has no shuffle, or its files are elsewhere"

    table = written(counted, "counted")
    end = time.time() + 20  # they are removed in the background
    while shuffle_files(spark) - plain and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - plain
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, counted.collect())) == [(i, 143 if i < 6 else 142) for i in range(7)]


def test_the_session_keeps_its_own_setting_for_shuffle_files(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    written(spark.range(3), "three")
    assert spark.conf.get(name, "false") == before


def test_only_the_last_table_of_some_steps_stays(spark):
    def tables() -> set[str]:
        return {name for name in os.listdir(work_root(spark).removeprefix("file:")) if name.startswith("steps-test-")}

    def inner():
        return written(spark.range(10), "steps-test-a").where("id > 2")

    def outer():
        found = written_after(inner, "steps-test-b")
        assert {name.rsplit("-", 1)[0] for name in tables()} == {"steps-test-before", "steps-test-b"}
        return found.join(written(spark.range(5), "steps-test-c"), "id")

    earlier = written(spark.range(4), "steps-test-before")
    last = written_after(outer, "steps-test-d")
    assert {name.rsplit("-", 1)[0] for name in tables()} == {"steps-test-before", "steps-test-d"}
    assert sorted(row.id for row in last.collect()) == [3, 4]
    assert earlier.count() == 4
