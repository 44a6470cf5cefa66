"""Applying user functions to values, cells, rows, columns and groups.

Every operator takes either a *Column function* (``Column -> Column``), which
Spark compiles into the query and keeps in the JVM, or a Python function with
a declared return type, which gets its values in Arrow batches. Nulls
reach Python functions as ``None``. Keyword arguments are forwarded.

Group operators aggregate per key and join the result back instead of
sorting each group into one task, so a hot key is combined map-side and the
join is split by adaptive execution if it is skewed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift.operators.joins import broadcast_if_small
from boxsift.operators.progress import cut_lineage
from boxsift.operators.sequence import keyed_scan

ColumnFn = Callable[..., Column]


def _python_udf(fn: Callable, return_type: T.DataType, kwargs: Mapping | None):
    kw = dict(kwargs or {})
    # values arrive as stored: pandas would turn integers next to a null into floats
    return F.udf(lambda *values: fn(*values, **kw), return_type, useArrow=True)


def map_values(df: DataFrame, column: str, fn: Callable, out: str,
               return_type: T.DataType | None = None, kwargs: Mapping | None = None) -> DataFrame:
    """Add ``out`` = ``fn(column)`` for every row.

    With ``return_type`` None, ``fn`` is a Column function; otherwise a
    Python function of one value.
    """
    if return_type is None:
        return df.withColumn(out, fn(F.col(column), **(kwargs or {})))
    return df.withColumn(out, _python_udf(fn, return_type, kwargs)(F.col(column)))


def map_cells(df: DataFrame, columns: Sequence[str], fn: Callable,
              return_type: T.DataType | None = None, kwargs: Mapping | None = None) -> DataFrame:
    """Replace each of ``columns`` by ``fn`` of its value, in one projection."""
    conv = (lambda c: fn(F.col(c), **(kwargs or {}))) if return_type is None else \
        (lambda c: _python_udf(fn, return_type, kwargs)(F.col(c)))
    return df.select(*[conv(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def apply_rows(df: DataFrame, columns: Sequence[str], fn: Callable, out: str,
               return_type: T.DataType | None = None, kwargs: Mapping | None = None) -> DataFrame:
    """Add ``out`` = ``fn(row)``; the row is a dict of ``columns``.

    A Column function receives a dict of Columns; a Python function a dict
    of values.
    """
    if return_type is None:
        return df.withColumn(out, fn({c: F.col(c) for c in columns}, **(kwargs or {})))
    names = list(columns)
    apply = _python_udf(lambda *values, **kw: fn(dict(zip(names, values)), **kw), return_type, kwargs)
    return df.withColumn(out, apply(*names))


def apply_columns(df: DataFrame, columns: Sequence[str],
                  reducers: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per column: ``column`` and one value per named reducer.

    All reducers of all columns run in one aggregate (one scan, partial
    aggregation); the single result row is then unstacked.
    """
    aggs = [fn(F.col(c)).alias(f"{c}\u0000{name}") for c in columns for name, fn in reducers.items()]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"`{c}\u0000{name}`").alias(name) for name in reducers])
        for c in columns]))
    return one.select(rows.alias("_r")).select("_r.*")


def map_columns(df: DataFrame, columns: Sequence[str], fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Turn whole columns into new columns of equal length, in place.

    ``fn`` gets every column's distinct non-null values with their frequency,
    ``(column, value, n)``, and returns ``(column, value, result)``. A whole
    column is so seen by one distributed job instead of one task; nulls stay
    null.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    values = df.select(cells.alias("c")).select("c.*").where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    results = cut_lineage(fn(values))
    out = df
    for i, c in enumerate(columns):
        own = results.where(F.col("column") == c).select(F.col("value").alias(f"_value{i}"), F.col("result").alias(f"_result{i}"))
        out = out.join(broadcast_if_small(own), F.col(c) == F.col(f"_value{i}"), "left")
    replaced = {c: F.col(f"_result{i}").alias(c) for i, c in enumerate(columns)}
    return out.select(*[replaced.get(c, F.col(c)) for c in df.columns])


def percentile_rank(values: DataFrame) -> DataFrame:
    """For :func:`map_columns`: the share of a column's values that are at most as large; equal values are equal."""
    finite = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    ends = values.groupBy("column").agg(F.min(finite).alias("low"), F.max(finite).alias("high"), F.sum("n").alias("total"))  # one row per column
    place = F.when(F.col("value") > F.col("high"), 1001).when(F.col("value") < F.col("low"), -1) \
        .otherwise(F.coalesce(F.floor((F.col("value") - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0)) * 1000), F.lit(0)))
    ranked = keyed_scan(values.join(F.broadcast(ends), "column"), ["column"], ["value"], place, sums={"upto": F.col("n")})
    return ranked.select("column", "value", (F.col("upto") / F.col("total")).alias("result"))


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Reduce each group with named Column aggregates (native, partial-aggregated)."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def group_transform(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Add per-group aggregates to every row of the group (one value per input row).

    Groups are reduced first, then joined back on the keys.
    """
    per_group = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.join(per_group, list(keys), "left")


def apply_column_groups(df: DataFrame, groups: Mapping[str, Sequence[str]],
                        fn: Callable[[Column], Column], keep: Sequence[str] = ()) -> DataFrame:
    """Row by row, ``fn`` of each named group of columns (given as an array Column)."""
    return df.select(*keep, *[fn(F.array(*cols)).alias(name) for name, cols in groups.items()])


def map_zipped(zipped: DataFrame, args: Sequence[str], fn: Callable[..., Column], out: str) -> DataFrame:
    """An n-ary Column function over aligned inputs (see ``zip_by_position``)."""
    return zipped.withColumn(out, fn(*[F.col(a) for a in args]))


def parallel_map(df: DataFrame, key_cols: Sequence[str], column: str, fn: Callable, out: str,
                 out_type: str, max_workers: int = 4, partitions: int | None = None) -> DataFrame:
    """Call an expensive Python ``fn`` on each value, ``max_workers`` calls at a time per task.

    Results stay aligned with their keys, so they do not depend on the number
    of tasks or partitions. Suited to I/O-bound or GIL-releasing functions.
    """
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(*key_cols).schema.fields]
                       + [f"{out} {out_type}"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max_workers) as pool:
            for pdf in batches:
                values = list(pool.map(lambda v: fn(None if v is None else v), pdf[column]))
                res = pdf[list(key_cols)].copy()
                res[out] = values
                yield res

    src = df.select(*key_cols, column)
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(run, schema)


def md5_hex(body: bytes | None) -> str | None:
    """MD5 digest of bytes as 32 lower-case hex digits."""
    if body is None:
        return None
    return hashlib.md5(bytes(body)).hexdigest()


def observed(df: DataFrame, name: str = "observed", expected: int | None = None,
             columns: Sequence[str] | None = None) -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting rows and non-null cells.

    The metrics are filled in by the first action that consumes the returned
    DataFrame; no extra read happens. ``observation.get`` then holds ``rows``,
    ``nonnull_<column>`` and, with ``expected``, ``done`` and ``remaining``.
    """
    obs = Observation(name)
    cols = list(columns or df.columns)
    metrics = [F.count(F.lit(1)).alias("rows")] + [F.count(F.col(f"`{c}`")).alias(f"nonnull_{c}") for c in cols]
    if expected is not None:
        metrics += [F.count(F.lit(1)).alias("done"), (F.lit(expected) - F.count(F.lit(1))).alias("remaining")]
    return df.observe(obs, *metrics), obs
