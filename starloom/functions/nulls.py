"""Column expressions for detecting and handling nulls."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def null_columns(columns: Iterable[str]) -> Column:
    """Return an array with the names of each row's null columns, in the given order."""
    return F.array_compact(F.array(*[F.when(F.isnull(name), name) for name in columns]))


def default_if_null(column: Column | str, default: Any) -> Column:
    """Replace nulls in the column with the literal ``default``."""
    return F.coalesce(column, F.lit(default))


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum the column, optionally filtered by ``where``. Return 0 if there are no values to sum."""
    column = F.col(column) if isinstance(column, str) else column
    return default_if_null(F.sum(column if where is None else F.when(where, column)), 0)
