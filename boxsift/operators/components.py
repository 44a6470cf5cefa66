"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxsift.tables import written


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(id, component)`` of every linked node; a component is named by its smallest node.

    Links turn step by step into stars around the smallest nodes: first every
    node hands its larger neighbours to its smallest one, then every node joins
    its smaller neighbours to the smallest of them. The number of steps grows
    with the logarithm of the longest chain. Self-links and nulls are ignored.
    """
    edges = written(links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
                    .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        ends = edges.select(F.col("lo").alias("node"), F.col("lo").alias("other")).union(edges.select("hi", "lo"))
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        large = edges.join(least, F.col("lo") == F.col("node")).select("hi", F.col("least").alias("lo")).distinct()
        least = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        small = (large.join(least, F.col("hi") == F.col("node")).where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                 .union(least.select("node", "least")))
        edges = written(small.distinct(), "links")
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(edges.select("lo", "lo").distinct())
