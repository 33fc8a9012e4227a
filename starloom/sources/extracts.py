"""Order records represented as unjoined source tables.

Joining large tables shuffles every order's text columns. Most steps need much less data: the
dimension values that orders reference, the few incomplete records, or only ids.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.nulls import any_null
from starloom.operators.joins import Lookup, join_lookups, prefilter_by_keys, union_all
from starloom.operators.merge import find_unmatched_rows
from starloom.schemas import ORDER_RECORD
from starloom.session import run_in_parallel
from starloom.storage.scratch import materialize

ORDER_DATE = "order_created_date"

_MOST_BROADCAST_FAULTS = 1_000_000


class Extract:
    """A deferred inner join of ``orders`` and ``lookups``.

    All tables are read multiple times. The columns of each dimension (customer, craftsman, product)
    must come from a single table. Order-level columns are in ``orders``.
    """

    def __init__(self, orders: DataFrame, lookups: Sequence[Lookup] = ()):
        self.orders, self.lookups = orders, lookups
        self._matching = Lock()

    def table_with(self, columns: Sequence[str]) -> DataFrame:
        """Return the first table that contains all of ``columns``."""
        tables = [self.orders, *(lookup.table for lookup in self.lookups)]
        return next(table for table in tables if set(columns) <= set(table.columns))

    def joined(self, orders: DataFrame) -> DataFrame:
        """Join a subset of the orders to the lookups and return the full records."""
        if not self.lookups:
            return orders.select(ORDER_RECORD.fieldNames())
        orders = materialize(orders.select(self.orders.columns), compact=True)
        filtered_lookups = [
            Lookup(prefilter_by_keys(lookup.table, orders, lookup.key), lookup.key)
            for lookup in self.lookups
        ]
        return join_lookups(orders, filtered_lookups).select(ORDER_RECORD.fieldNames())

    def ordered(self, columns: Sequence[str]) -> DataFrame:
        """Return each value of ``columns`` in the records with its latest order date.

        The result is not deduplicated: a value may also appear with earlier dates.
        """
        table = self.table_with(columns)
        output_columns = list(dict.fromkeys([*columns, ORDER_DATE]))
        with self._matching:
            orders = self._matched_orders
        if table is self.orders:
            return orders.select(output_columns)
        join_key = next(
            list(lookup.key) for lookup in self.lookups if lookup.table is table
        )
        latest_dates = orders.groupBy(join_key).agg(F.max(ORDER_DATE).alias(ORDER_DATE))
        return table.join(latest_dates, join_key).select(output_columns)

    def incomplete(self, required: Sequence[str]) -> DataFrame:
        """Return the full records that have a null in any ``required`` column."""
        order_columns = [name for name in required if name in self.orders.columns]
        orders = self.orders
        is_candidate = any_null(order_columns)
        for index, lookup in enumerate(self.lookups):
            if lookup_columns := [
                name for name in required if name in lookup.table.columns
            ]:
                flag = f"_incomplete_{index}"
                invalid_keys = (
                    lookup.table.where(any_null(lookup_columns))
                    .select(*lookup.key)
                    .distinct()
                )
                orders = _join_invalid_keys(
                    orders, invalid_keys.withColumn(flag, F.lit(1)), lookup.key, "left"
                )
                is_candidate |= F.isnotnull(flag)
        return self.joined(orders.where(is_candidate)).where(any_null(required))

    @cached_property
    def _matched_orders(self) -> DataFrame:
        """The orders that have a match in every lookup table."""
        orders = self.orders
        for lookup in self.lookups:
            orders = orders.dropna(subset=list(lookup.key))
            unmatched_keys = find_unmatched_rows(
                orders.select(*lookup.key).distinct(), lookup.table, lookup.key
            )
            orders = _join_invalid_keys(orders, unmatched_keys, lookup.key, "left_anti")
        return orders


# Order records, either as a single DataFrame or as extracts from several source systems.
Records = DataFrame | Sequence[Extract]


def as_extracts(records: Records) -> Sequence[Extract]:
    """Normalize ``records`` to extracts, wrapping a DataFrame as an extract without lookups."""
    return [Extract(records)] if isinstance(records, DataFrame) else records


def union_over_extracts(
    records: Records, transform: Callable[[Extract], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each extract in parallel and union the results."""
    extracts = as_extracts(records)
    steps = [partial(transform, extract) for extract in extracts]
    return union_all(run_in_parallel(extracts[0].orders.sparkSession, steps))


def _join_invalid_keys(
    orders: DataFrame, invalid_keys: DataFrame, join_key: Sequence[str], how: str
) -> DataFrame:
    """Join orders to the invalid keys, broadcasting small key sets to avoid a shuffle."""
    invalid_keys = materialize(invalid_keys, compact=True)
    if invalid_keys.count() <= _MOST_BROADCAST_FAULTS:
        return orders.join(F.broadcast(invalid_keys), list(join_key), how)
    return materialize(
        join_lookups(orders, [Lookup(invalid_keys, join_key, how)]), compact=True
    )
