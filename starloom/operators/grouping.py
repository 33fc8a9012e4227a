"""Single-pass aggregation of skewed data, where most groups are small and a few are very large."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.skew import HotKeys, find_hot_keys, is_small

_ROW_COUNT_COLUMN = "_rows"
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class LowCardinalityMeasure:
    """A statistic of a low-cardinality column, grouped by ``key``.

    It is computed from raw rows (``of_rows``) or from partial aggregates (``of_cells``) that each
    represent ``_rows`` rows with the same value.
    """

    name: str
    column: str
    key: Sequence[str]
    of_rows: Column
    of_cells: Column


@dataclass(frozen=True)
class HighCardinalityMeasure:
    """A measure of a column with unbounded cardinality.

    ``share`` computes each row's partial result over the window of rows with the same value.
    ``merge`` combines partial results and must be associative and commutative. ``finish`` produces
    the final value.
    """

    name: str
    column: str
    share: Callable[[WindowSpec], Column]
    merge: Callable[[str], Column]
    finish: Callable[[Column], Column]


def median(column: str, name: str, key: Sequence[str]) -> LowCardinalityMeasure:
    """Build a measure for the exact, interpolated median of the non-null values."""
    weighted_median = F.percentile(name, 0.5, F.col(_ROW_COUNT_COLUMN)).over(
        Window.partitionBy(*key)
    )
    return LowCardinalityMeasure(
        name, column, key, F.percentile(column, 0.5), weighted_median
    )


def low_cardinality_mode(
    column: str, name: str, key: Sequence[str]
) -> LowCardinalityMeasure:
    """Build a low-cardinality mode measure. Nulls are ignored; ties go to the smallest value."""
    frequency = F.sum(_ROW_COUNT_COLUMN).over(Window.partitionBy(*key, name))
    weighted_mode = F.min(_mode_sort_key(name, frequency)).over(
        Window.partitionBy(*key)
    )["value"]
    return LowCardinalityMeasure(
        name, column, key, F.mode(column, deterministic=True), weighted_mode
    )


def high_cardinality_mode(column: str, name: str) -> HighCardinalityMeasure:
    """Build a high-cardinality mode measure. Nulls are ignored; ties go to the smallest value."""

    def compute_partial(value_window: WindowSpec) -> Column:
        return _mode_sort_key(column, F.count("*").over(value_window))

    return HighCardinalityMeasure(
        name, column, compute_partial, F.min, lambda sort_key: sort_key["value"]
    )


def distinct_count(column: str, name: str) -> HighCardinalityMeasure:
    """Build a measure for the exact distinct count of ``column``, which must not contain nulls."""

    def compute_partial(value_window: WindowSpec) -> Column:
        return (F.row_number().over(value_window.orderBy(column)) == 1).cast("long")

    return HighCardinalityMeasure(
        name, column, compute_partial, F.sum, lambda total: total
    )


def estimate_summary_partitions(df: DataFrame) -> int | None:
    """Return the partition count for ``summarize``, or None if all rows fit in one partition.

    Each task sorts its rows once per window, but Spark would size it by compressed bytes alone.
    """
    num_partitions = 0 if is_small(df) else math.ceil(df.count() / _ROWS_PER_TASK)
    return (
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def find_hot_groups(df: DataFrame, keys: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Find hot keys, including any too large for a partition from ``estimate_summary_partitions``."""
    return find_hot_keys(df, keys, _ROWS_PER_TASK)


def summarize(
    df: DataFrame,
    key: Sequence[str],
    hot_keys: HotKeys,
    totals: Sequence[Column],
    statistics: Sequence[LowCardinalityMeasure],
    wide: HighCardinalityMeasure,
    greatest: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate by ``key``, computing the sums and counts in ``totals`` and the maxima of ``greatest``.

    ``hot_keys`` lists the most frequent values of the key or of a key prefix. The high-cardinality
    measure ``wide`` is grouped by those columns, and no statistic may use a coarser grouping.

    The input is shuffled once, and only hot groups are salted, by ``wide.column``. Other groups are
    fully aggregated in that stage. Hot groups are reduced to one partial aggregate per combination of
    the statistics' values, and these few rows are merged after repartitioning by the first key column,
    so a join on that column needs no further shuffle. All stages use ``tasks`` partitions, if given.
    """
    partition_args = [tasks] if tasks else []
    salt = ["_salt"] if hot_keys else []
    df = hot_keys.spread(df, [wide.column]) if hot_keys else df
    df = df.repartition(*partition_args, *hot_keys.columns, *salt)
    value_window = Window.partitionBy(*hot_keys.columns, *salt, wide.column)
    stat_columns = {
        s.name: s.of_rows.over(Window.partitionBy(*s.key, *salt)) for s in statistics
    }
    if hot_keys:
        for statistic in statistics:
            raw_value_if_hot = F.when(hot_keys.matches(), F.col(statistic.column))
            stat_columns[statistic.name] = raw_value_if_hot.otherwise(
                stat_columns[statistic.name]
            )
    merge_exprs = [
        wide.merge(wide.name).alias(wide.name),
        *[F.max(c).alias(c) for c in greatest],
    ]
    aggregated = (
        df.withColumn(wide.name, wide.share(value_window))
        .withColumns(stat_columns)
        .groupBy(*key, *salt, *stat_columns)
        .agg(*merge_exprs, F.count("*").alias(_ROW_COUNT_COLUMN), *totals)
    )
    if hot_keys:
        total_fields = aggregated.schema.fields[len(aggregated.columns) - len(totals) :]
        sum_exprs = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in total_fields]
        partial_aggregates = (
            aggregated.repartition(*partition_args, *key, *stat_columns)
            .groupBy(*key, *stat_columns)
            .agg(
                *merge_exprs,
                F.sum(_ROW_COUNT_COLUMN).alias(_ROW_COUNT_COLUMN),
                *sum_exprs,
            )
        )
        aggregated = (
            partial_aggregates.repartition(*partition_args, key[0])
            .withColumns(
                {statistic.name: statistic.of_cells for statistic in statistics}
            )
            .groupBy(*key, *stat_columns)
            .agg(*merge_exprs, *sum_exprs)
        )
    merged = F.col(wide.name)
    if len(hot_keys.columns) < len(key):
        merged = wide.merge(wide.name).over(Window.partitionBy(*hot_keys.columns))
    return aggregated.withColumn(wide.name, wide.finish(merged)).drop(_ROW_COUNT_COLUMN)


def _mode_sort_key(column: str, frequency: Column) -> Column:
    """Build a sort key whose minimum identifies the mode. Null values are excluded."""
    sort_key = F.struct((-frequency).alias("against"), F.col(column).alias("value"))
    return F.when(F.isnotnull(column), sort_key)
