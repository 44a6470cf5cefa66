"""Tables an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from boxsift.tables import written, written_after


def replacing(df: DataFrame, columns: dict) -> DataFrame:
    """Add columns; like-named input columns (in any letter case) are replaced."""
    lowered = {c.lower() for c in columns}
    kept = [df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in lowered]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])


__all__ = ["replacing", "written", "written_after"]
