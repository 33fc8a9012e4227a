"""Row numbers, identity columns and running totals, without shuffling into a single partition.

Each partition is numbered or summed locally, then offset by the totals of the preceding partitions.
The rows are materialized in between, so a task retry cannot change the numbering.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.errors import ConstraintError
from starloom.operators.joins import join_null_safe
from starloom.storage.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in the lowest 33 bits.
_ROW_OFFSET_BITS = 33


class IdAssignment(NamedTuple):
    """The rows after id assignment, and the number of ids assigned."""

    rows: DataFrame
    new_ids: int


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the highest id in use, or 0 if there is none."""
    return df.agg(F.max(id_column)).first()[0] or 0


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a column of consecutive row numbers starting at 1, in the given order if any."""
    return assign_identity(
        df.withColumn(name, F.lit(None).cast("long")), name, 0, order_by
    ).rows


def assign_identity(
    df: DataFrame,
    id_column: str,
    last_id: int,
    order_by: Sequence[Column | str] = (),
    eligible: Column | None = None,
) -> IdAssignment:
    """Fill null ids with consecutive values after ``last_id``, only in ``eligible`` rows if given.

    Existing ids are preserved. With ``order_by``, new ids follow that order regardless of input
    partitioning. Without it the order is arbitrary, which avoids a global sort.
    """
    needs_id = (
        F.isnull(id_column) if eligible is None else F.isnull(id_column) & eligible
    )
    # Sort rows that need an id first in each partition, so that their offsets are contiguous.
    if order_by:
        ordered = df.orderBy(~needs_id, *order_by, id_column)
    else:
        ordered = df.sortWithinPartitions(~needs_id)
    monotonic_id = F.monotonically_increasing_id()
    indexed = materialize(ordered.withColumn("_slot", monotonic_id), compact=True)
    partition_id = F.shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    row_index = F.col("_slot") % 2**_ROW_OFFSET_BITS

    counts = dict(indexed.where(needs_id).groupBy(partition_id).count().collect())
    new_ids = sum(counts.values())
    if last_id + new_ids >= 2**63:
        raise ConstraintError(
            f"{id_column} has no room for {new_ids} ids after {last_id}"
        )
    base_ids = accumulate(
        (counts.get(p, 0) for p in range(max(counts, default=0))), initial=last_id
    )
    offsets = F.expr(f"array({', '.join(f'{offset}L' for offset in base_ids)})")
    ids = F.when(needs_id, F.get(offsets, partition_id) + row_index + 1).otherwise(
        F.col(id_column)
    )
    return IdAssignment(indexed.withColumn(id_column, ids).drop("_slot"), new_ids)


def add_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each non-null amount within ``key``; summing 1 gives a rank.

    Unlike a plain window, this range-partitions a large group, or a table without a key, on
    ``order_by``, which must define a total order within each group.
    """
    partitioned = materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_key = [*key, "_range"]
    # This window runs over subtotals only: one row for each range partition that a group spans.
    preceding = (
        Window.partitionBy(*key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(range_key)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *range_key,
            *[F.sum(name).over(preceding).alias(f"_{name}") for name in amounts],
        )
        .dropna(subset=[f"_{name}" for name in amounts])
    )
    window = (
        Window.partitionBy(range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(window) + F.coalesce(f"_{name}", F.lit(0))
        for name, amount in amounts.items()
    }
    # Only a partition's first group can start in an earlier partition, so the broadcast holds at
    # most one offset row per partition.
    joined = join_null_safe(partitioned, F.broadcast(offsets), range_key, "left")
    return joined.withColumns(totals).select(*df.columns, *amounts)
