"""Resumable map and apply: after a failure, a rerun computes only the keys the
ledger has not finished and keeps every finished result.

User functions are plain Python called per value or per row inside
``mapInArrow`` tasks (one Arrow batch at a time). Each call is wrapped: an
exception becomes a failed ledger row with its text, never a job failure, so
one bad input does not stop the others. Results are committed to the ledger
once, then the operator raises :class:`~boxsift.operators.ledger.JobFailed` if
any key failed (unless told not to), and the returned DataFrame reads the
ledger. Keyword arguments are forwarded to the function.

Whole-column functions (:func:`resumable_apply_columns`) take Column
aggregates, which Spark evaluates with partial aggregation in one scan for all
pending columns; a Python function over a whole column would need that column
in one task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxsift.operators import ledger as L

RESULT_SCHEMA = "item_key string, attempt int, ok boolean, value string, error string"
RESULT_TYPES = pa.schema([("item_key", pa.string()), ("attempt", pa.int32()), ("ok", pa.bool_()),
                          ("value", pa.string()), ("error", pa.string())])


def _encoder(return_type: T.DataType) -> Callable[[object], str | None]:
    if isinstance(return_type, T.StringType):
        return lambda v: None if v is None else str(v)
    return lambda v: json.dumps(v, default=_plain)


def _plain(v):
    if hasattr(v, "tolist"):
        return v.tolist()
    if hasattr(v, "to_dict"):
        return v.to_dict()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    raise TypeError(f"cannot store a {type(v).__name__} result")


def decode(value: Column, return_type: T.DataType) -> Column:
    """The typed result from a ledger ``value`` text."""
    if isinstance(return_type, T.StringType):
        return value
    if isinstance(return_type, (T.StructType, T.ArrayType, T.MapType)):
        return F.from_json(value, return_type)
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(return_type))[0]


def _call_rows(pending: DataFrame, key_col: str, arg_cols: Sequence[str], fn: Callable,
               kwargs: Mapping, return_type: T.DataType, as_row: bool) -> DataFrame:
    encode = _encoder(return_type)
    kwargs = dict(kwargs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rec in batch.to_pylist():  # values as stored, whatever else is in the batch
                try:
                    if as_row:
                        result = fn({c: rec[c] for c in arg_cols}, **kwargs)
                    else:
                        result = fn(*[rec[c] for c in arg_cols], **kwargs)
                    out.append((rec["_key"], int(rec["attempt"]), True, encode(result), None))
                except Exception as err:  # a failing input is a ledger row, not a job failure
                    out.append((rec["_key"], int(rec["attempt"]), False, None, f"{type(err).__name__}: {err}"))
            yield pa.RecordBatch.from_pylist([dict(zip(RESULT_TYPES.names, row)) for row in out], RESULT_TYPES)

    cols = [F.col(key_col).cast("string").alias("_key"), "attempt", *arg_cols]
    return pending.select(*cols).mapInArrow(run, RESULT_SCHEMA)


def resumable_map(items: DataFrame, key_col: str, value_col: str, fn: Callable, ledger: L.Ledger,
                  return_type: T.DataType = T.StringType(), kwargs: Mapping | None = None,
                  raise_on_failure: bool = True) -> DataFrame:
    """Map ``fn`` over ``value_col`` of keyed items, resumably.

    Returns ``(item_key, ok, value, attempt, from_ledger, error)`` per key;
    ``value`` has ``return_type`` and is null for failed keys.
    """
    def compute(pending: DataFrame) -> DataFrame:
        return _call_rows(pending, key_col, [value_col], fn, kwargs or {}, return_type, as_row=False)

    out = L.resumable_apply(items.select(F.col(key_col).cast("string").alias(key_col), value_col)
                            if key_col != value_col else items.select(F.col(key_col).cast("string")),
                            key_col, ledger, compute, raise_on_failure=raise_on_failure)
    return out.withColumn("value", decode(F.col("value"), return_type))


def row_key(cols: Sequence[str]) -> Column:
    """A text key for composite keys: a JSON array of the key values."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))


def resumable_apply_rows(rows: DataFrame, key_cols: Sequence[str], arg_cols: Sequence[str], fn: Callable,
                         ledger: L.Ledger, return_type: T.StructType, kwargs: Mapping | None = None,
                         raise_on_failure: bool = True) -> DataFrame:
    """Apply ``fn(row_dict, **kwargs)`` per row, resumably; a struct result becomes columns.

    Rows are keyed by ``key_cols``; the result has the key columns, then the
    fields of ``return_type``, for keys whose latest result is ok.
    """
    keyed = rows.withColumn("_rk", row_key(key_cols))
    def compute(pending: DataFrame) -> DataFrame:
        return _call_rows(pending, "_rk", list(arg_cols), fn, kwargs or {}, return_type, as_row=True)

    result = L.resumable_apply(keyed.select("_rk", *arg_cols), "_rk", ledger, compute,
                               raise_on_failure=raise_on_failure)
    decoded = result.where("ok").select(F.col("item_key").alias("_rk"),
                                        decode(F.col("value"), return_type).alias("_v"))
    keys = keyed.select("_rk", *key_cols).dropDuplicates(["_rk"])
    return keys.join(decoded, "_rk", "inner").select(*key_cols, "_v.*")


def resumable_apply_columns(df: DataFrame, columns: Sequence[str], reducer: Callable[[Column], Column],
                            ledger: L.Ledger, result_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Reduce each named column with a Column aggregate, one ledger entry per column.

    Finished columns are skipped; the pending ones are reduced together in one
    scan. Returns ``(column, value)`` for every requested column.
    """
    spark = df.sparkSession
    finished = {r["item_key"] for r in L.finished_keys(ledger.rows()).collect()}
    pending = [c for c in columns if c not in finished]
    if pending:
        reduced = df.agg(*[reducer(F.col(c)).cast(result_type).alias(c) for c in pending])
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("item_key"),
                                             F.col(c).cast("string").alias("value")) for c in pending]))
        results = (reduced.select(stack.alias("_r")).select("_r.*")
                   .withColumn("attempt", F.lit(1)).withColumn("ok", F.lit(True)))
        ledger.commit(results)
    wanted = spark.createDataFrame([(c,) for c in columns], "column string")
    done = L.partial_results(ledger.rows(), ledger.job).select(
        F.col("item_key").alias("column"), F.col("value").cast(result_type).alias("value"))
    return wanted.join(done, "column", "left")
