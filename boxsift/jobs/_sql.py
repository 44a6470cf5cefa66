"""Small helpers for writing reference SQL next to a job."""

from __future__ import annotations

from collections.abc import Sequence


def quote(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("'", "''") + "'"


def request_values(categories: Sequence[str | None]) -> str:
    """A ``(pos, Category)`` relation literal for a category request."""
    rows = ", ".join(f"({i}, CAST({quote(c)} AS VARCHAR))" for i, c in enumerate(categories))
    return f"(VALUES {rows}) AS req(pos, Category)"


def name_list(categories: Sequence[str]) -> str:
    return ", ".join(quote(c) for c in categories)
