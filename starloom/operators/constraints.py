"""Validate not-null and primary key constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConstraintError
from starloom.functions.nulls import any_null, null_columns


def find_missing_values(
    df: DataFrame, required_columns: Sequence[str], key: Sequence[str] = ()
) -> DataFrame:
    """Return one row per null in a required column, with the row's ``key`` and the ``column_name``."""
    null_column_name = F.explode(null_columns(required_columns)).alias("column_name")
    return df.where(any_null(required_columns)).select(*key, null_column_name)


def find_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``missing_columns``."""
    missing_columns = F.array_join(null_columns(required_columns), ",")
    return df.where(any_null(required_columns)).withColumn(
        "missing_columns", missing_columns
    )


def check_constraints(
    df: DataFrame, required_columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Count the rows that violate each rule, returning ``rule``, ``column_name`` and ``bad_rows``.

    The rules are ``not_null``, for required and key columns, and ``unique``, for the key. Keys
    containing a null are excluded from the uniqueness check. The result is empty for valid data.
    """
    not_null_columns = list(dict.fromkeys([*key, *required_columns]))
    null_violations = (
        find_missing_values(df, not_null_columns)
        .groupBy(F.lit("not_null").alias("rule"), "column_name")
        .agg(F.count("*").alias("bad_rows"))
    )
    if not key:
        return null_violations
    unique_violations = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .count()
        .where("count > 1")
        .groupBy(
            F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("column_name")
        )
        .agg(F.sum("count").alias("bad_rows"))
    )
    return null_violations.unionByName(unique_violations)


def enforce_constraints(
    df: DataFrame, required_columns: Sequence[str], key: Sequence[str], table_name: str
) -> None:
    """Raise ``ConstraintError`` if any row violates a rule of ``check_constraints``.

    Valid data takes a single pass. Per-rule counts are computed only if a violation is found.
    """
    has_nulls = F.bool_or(any_null([*key, *required_columns]))
    has_violation = has_nulls | (F.count("*") > 1) if key else has_nulls
    if df.groupBy(*key).agg(has_violation.alias("faulty")).where("faulty").count():
        violations = sorted(check_constraints(df, required_columns, key).collect())
        details = "; ".join(
            f"{count} break {rule}({column})" for rule, column, count in violations
        )
        raise ConstraintError(f"rows refused for {table_name}: {details}")
