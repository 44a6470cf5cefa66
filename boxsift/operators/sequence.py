"""Order-dependent operators: positions, limits, zips, products, cells and scans.

Spark tables have no row order, so every operator here takes the order
explicitly. Two building blocks keep the work distributed:

* :func:`with_positions` numbers a whole table consecutively. It range-
  partitions and sorts once, materialises that (range bounds are sampled, so a
  recomputation could move rows), numbers rows inside each partition and adds
  per-partition offsets. The offsets table has one row per partition.
* :func:`keyed_scan` computes running sums, positions and previous-row values
  per key (a task, a job) in key order. A single hot key must not land in one
  task, so rows are split by ``(key, bucket)``, where the bucket is any
  expression that never decreases along the order (a time bucket, say). Each
  bucket is scanned locally; bucket totals (one row per bucket) are scanned
  per key and joined back as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxsift.operators.joins import broadcast_if_small
from boxsift.session import work_root

#: Above this many rows a "first n" limit is computed from global positions
#: instead of a single top-k task.
TOP_K_MAX = 1_000_000

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_positions(df: DataFrame, order: Sequence[str | Column], start: int = 0,
                   pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add consecutive positions ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (include a unique key). The result does not
    depend on the number of partitions.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _cols(order)
    ranged = df.repartitionByRange(n, *ordered).sortWithinPartitions(*ordered).checkpoint(eager=True)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _PID_SHIFT)))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_c"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select(
        "_pid",
        (F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid", "inner")
    out = out.withColumn(pos_col, (F.col("_off") + F.col("_local") + F.lit(start)).cast("bigint"))
    return out.drop("_pid", "_local", "_off")


def limit_first(df: DataFrame, order: Sequence[str | Column], n: int,
                pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with 0-based positions."""
    if n < 0:
        raise ValueError("n must be >= 0; use limit_drop_last for a negative limit")
    ordered = _cols(order)
    if n <= TOP_K_MAX:
        # TakeOrderedAndProject: each task keeps its own top n, one task merges.
        top = df.orderBy(*ordered).limit(n)
        return top.withColumn(pos_col, (F.row_number().over(Window.orderBy(*ordered)) - 1).cast("bigint"))
    return with_positions(df, order, pos_col=pos_col).where(F.col(pos_col) < n)


def limit_drop_last(df: DataFrame, order: Sequence[str | Column], k: int,
                    pos_col: str = "pos") -> DataFrame:
    """All rows in ``order`` except the last ``k``, with 0-based positions."""
    if k < 1:
        raise ValueError("k must be >= 1")
    positioned = with_positions(df, order, pos_col=pos_col)
    total = positioned.count()
    return positioned.where(F.col(pos_col) < F.lit(total - k))


def apply_limit(df: DataFrame, order: Sequence[str | Column], ndata: int | None,
                pos_col: str = "pos") -> DataFrame:
    """``ndata`` n keeps the first n, -n all but the last n, None keeps all."""
    if ndata is None:
        return with_positions(df, order, pos_col=pos_col)
    if ndata >= 0:
        return limit_first(df, order, ndata, pos_col=pos_col)
    return limit_drop_last(df, order, -ndata, pos_col=pos_col)


def zip_by_position(left: DataFrame, left_order: Sequence[str | Column],
                    right: DataFrame, right_order: Sequence[str | Column],
                    pos_col: str = "pos") -> DataFrame:
    """Pair the i-th rows of two ordered inputs; stops at the shorter one.

    Both sides are numbered, then joined on the position, which hashes evenly.
    """
    a = with_positions(left, left_order, pos_col=pos_col)
    b = with_positions(right, right_order, pos_col=pos_col)
    return a.join(b, pos_col, "inner")


def cross_product(sets: Sequence[DataFrame]) -> DataFrame:
    """Every combination of the rows of some value sets of any size.

    The result has as many rows as the product of the sets' sizes, which is the
    point of the operator; Spark broadcasts the sets that are small.
    """
    out, *others = sets
    for s in others:
        out = out.crossJoin(s)
    return out


def enumerate_cells(df: DataFrame, id_cols: Sequence[str], matrix_col: str,
                    index_names: Sequence[str] = ("i", "j"), value_col: str = "value") -> DataFrame:
    """``(ids..., index tuple, value)`` for each cell of a nested array column.

    One ``posexplode`` per nesting level; null or empty arrays give no rows.
    """
    current = df.select(*id_cols, F.col(matrix_col).alias("_v"))
    for depth, name in enumerate(index_names):
        done = list(id_cols) + list(index_names[:depth])
        current = current.select(*done, F.posexplode("_v").alias(name, "_v"))
    return current.select(*id_cols, *[F.col(n).cast("int").alias(n) for n in index_names],
                          F.col("_v").alias(value_col))


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               bucket: Column, sums: dict[str, Column] | None = None,
               previous: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """Per-key running sums, positions and previous-row values, skew-safe.

    * ``sums`` maps an output name to a numeric expression; the output is the
      inclusive running sum in key order (nulls add nothing).
    * ``previous`` lists columns whose value in the previous row of the same
      key is added as ``prev_<name>`` (null on a key's first row).
    * ``position`` names a 0-based position column within the key.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    sums = dict(sums or {})
    keys = list(keys)
    ordered = _cols(order)
    d = df.withColumn("_b", bucket)
    for name, expr in sums.items():
        d = d.withColumn("_v_" + name, F.coalesce(expr, F.lit(0)))
    local_w = Window.partitionBy(*keys, "_b").orderBy(*ordered)
    running = local_w.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_rn", F.row_number().over(local_w))
    for name in sums:
        d = d.withColumn("_l_" + name, F.sum("_v_" + name).over(running))
    for c in previous:
        d = d.withColumn("_lp_" + c, F.lag(c).over(local_w))

    order_struct = F.struct(*ordered)
    aggs = [F.count("*").alias("_cnt")]
    aggs += [F.sum("_v_" + name).alias("_t_" + name) for name in sums]
    if previous:
        aggs.append(F.max_by(F.struct(*[F.col(c).alias(c) for c in previous]), order_struct).alias("_last"))
    totals = d.groupBy(*keys, "_b").agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bw = Window.partitionBy(*keys).orderBy("_b")
    offs = totals.select(
        *keys, "_b",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_o_cnt"),
        *[F.coalesce(F.sum("_t_" + n).over(before), F.lit(0)).alias("_o_" + n) for n in sums],
        *([F.lag("_last").over(bw).alias("_plast")] if previous else []))

    out = d.join(offs, [*keys, "_b"], "inner")
    for name in sums:
        out = out.withColumn(name, F.col("_o_" + name) + F.col("_l_" + name))
    for c in previous:
        out = out.withColumn("prev_" + c, F.when(F.col("_rn") == 1, F.col("_plast." + c))
                             .otherwise(F.col("_lp_" + c)))
    if position:
        out = out.withColumn(position, (F.col("_o_cnt") + F.col("_rn") - 1).cast("bigint"))
    drop = ["_b", "_rn", "_cnt", "_o_cnt", "_plast"] + [p + n for n in sums for p in ("_v_", "_l_", "_t_", "_o_")]
    drop += ["_lp_" + c for c in previous]
    return out.drop(*[c for c in drop if c in out.columns])


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """A bucket id that never decreases with ``ts``: whole ``seconds`` since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("bigint")


def position_blocks(df: DataFrame, keys: Sequence[str], pos_col: str, block: int,
                    halo: int) -> DataFrame:
    """Split keyed, positioned rows into blocks of ``block`` positions.

    Each block also receives the ``halo`` rows before it (``_halo`` true), so a
    window over at most ``halo + 1`` rows can be evaluated per block with the
    same result as over the whole key, and no block exceeds ``block + halo``
    rows whatever the key's size.
    """
    if halo >= block:
        raise ValueError("block must be larger than the halo")
    own = df.withColumn("_blk", F.floor(F.col(pos_col) / block).cast("bigint")).withColumn("_halo", F.lit(False))
    tail = (own.where((F.col(pos_col) % block) >= block - halo)
            .withColumn("_blk", F.col("_blk") + 1).withColumn("_halo", F.lit(True)))
    return own.unionByName(tail)


def rows_window(keys: Sequence[str], pos_col: str, k: int) -> Window:
    """The last ``k`` rows up to the current one, within a block from :func:`position_blocks`."""
    return Window.partitionBy(*keys, "_blk").orderBy(pos_col).rowsBetween(-(k - 1), 0)


__all__ = ["with_positions", "limit_first", "limit_drop_last", "apply_limit", "zip_by_position",
           "cross_product", "enumerate_cells", "keyed_scan", "time_bucket", "position_blocks",
           "rows_window", "broadcast_if_small"]
