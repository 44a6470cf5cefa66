"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that is shipped whole to every executor. The label
#: dictionary (hundreds of rows) and a category request are far below it.
BROADCAST_MAX_ROWS = 200_000


_checked: dict[tuple[int, int], bool] = {}


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check itself is cheap,
    and its answer is remembered per logical plan for the session.
    """
    key = (df.semanticHash(), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if len(_checked) > 10_000:
            _checked.clear()
        _checked[key] = small
    return small


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when it is known to be small (checked or bounded)."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    A larger side is returned unmarked and joined by shuffle (adaptive
    execution may still switch to a broadcast at run time from measured sizes).
    """
    return broadcast_when(df, is_small(df, max_rows))


def check_no_overlap(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    """Refuse a join whose inputs share non-key column names."""
    overlap = (set(left.columns) & set(right.columns)) - set(keys)
    if overlap:
        raise ValueError(f"columns overlap in join: {sorted(overlap)}")
