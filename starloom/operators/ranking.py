"""Per-group value counts, ranking and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.numbering import add_running_totals


def top_per_group(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank if ``rank_column`` is given.

    Spark applies the limit in each partition before the shuffle, so a group of any size is safe.
    """
    rank = rank_column or "_rank"
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.where(F.col(rank) <= limit).drop("_rank")


def value_counts(
    df: DataFrame, key: Sequence[str], column: str, name: str
) -> DataFrame:
    """Count each non-null value of ``column`` per group, into a column called ``name``."""
    return df.dropna(subset=column).groupBy(*key, column).agg(F.count("*").alias(name))


def rank_within_group(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    split: bool,
) -> DataFrame:
    """Number the rows of each group from 1. With ``split``, a group may span many partitions."""
    if split:
        return add_running_totals(df, key, order_by, {name: F.lit(1)})
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(name, row_number.cast("long"))
