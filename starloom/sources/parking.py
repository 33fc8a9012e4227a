"""Handle late-arriving lookup rows by parking the orders that staging would drop for a retry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.nulls import any_null
from starloom.operators.joins import Lookup, join_lookups, find_new_rows, union_all
from starloom.schemas import ORDER_RECORD, TEXT, fields
from starloom.sources.systems import SYSTEMS, LookupTable, SourceSystem
from starloom.sources.tables import TableReader
from starloom.storage.scratch import materialize, temporary_work
from starloom.storage.store import Store
from starloom.storage.table import Table

_SOURCE_RECORD_SCHEMA = StructType(fields(source=TEXT) + ORDER_RECORD.fields)
RECORDS = Table("records", ORDER_RECORD)
PARKED_ORDERS = Table("parked_orders", _SOURCE_RECORD_SCHEMA)
RELEASED_RECORDS = Table("released_records", _SOURCE_RECORD_SCHEMA)


def stage_and_park(
    read: TableReader, store: Store, systems: Sequence[SourceSystem] = SYSTEMS
) -> None:
    """Write distinct joined records to ``RECORDS`` and unmatched orders to ``PARKED_ORDERS``."""
    with temporary_work(store.spark), store.begin() as draft:
        joined_dfs = [
            _try_join_lookups(
                system,
                read(system.orders),
                [read(lookup.table) for lookup in system.lookups],
            )
            for system in systems
        ]
        joined = materialize(union_all(joined_dfs))
        draft.replace(
            RECORDS, joined.where("complete").select(RECORDS.columns).distinct()
        )
        draft.replace(PARKED_ORDERS, joined.where("NOT complete").distinct())
        draft.recreate(RELEASED_RECORDS)


def retry_parked(
    store: Store,
    read_existing: TableReader,
    read_delivery: TableReader,
    systems: Sequence[SourceSystem] = SYSTEMS,
) -> None:
    """Retry the joins for parked orders, with delivered lookup rows overriding existing ones.

    Records of orders that now match every lookup are logged in ``RELEASED_RECORDS``, and appended
    to ``RECORDS`` if not already present. Source order tables are not read.
    """

    def upsert_lookup_rows(lookup: LookupTable) -> DataFrame:
        key = list(lookup.key)
        updates = read_delivery(lookup.table)
        unchanged = (
            read_existing(lookup.table)
            .distinct()
            .join(updates.select(key).distinct(), key, "left_anti")
        )
        return unchanged.unionByName(updates)

    with temporary_work(store.spark), store.begin() as draft:
        parked = draft.read(PARKED_ORDERS)
        source = F.col("source")
        other_source_orders = parked.where(
            ~source.isin([system.name for system in systems])
        )
        joined_dfs = [
            _try_join_lookups(
                system,
                parked.where(source == system.name),
                [*map(upsert_lookup_rows, system.lookups)],
            )
            for system in systems
        ]
        joined = materialize(
            union_all(
                [*joined_dfs, other_source_orders.withColumn("complete", F.lit(False))]
            )
        )
        released = joined.where("complete")
        draft.append(
            RECORDS,
            find_new_rows(released.select(RECORDS.columns), draft.read(RECORDS)),
        )
        draft.append(RELEASED_RECORDS, released)
        draft.replace(PARKED_ORDERS, joined.where("NOT complete").distinct())


def _try_join_lookups(
    system: SourceSystem, orders: DataFrame, lookup_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Left join orders to their lookups. Rows that are not ``complete`` keep only order values."""
    match_flags = [f"_found_{index}" for index in range(len(lookup_dfs))]
    lookups = [
        Lookup(df.distinct().withColumn(flag, F.lit(True)), lookup.key, "left")
        for df, lookup, flag in zip(lookup_dfs, system.lookups, match_flags)
    ]
    is_complete = ~any_null(match_flags) if match_flags else F.lit(True)
    order_columns = system.orders.columns
    return join_lookups(orders.select(order_columns), lookups).select(
        F.lit(system.name).alias("source"),
        *[
            c if c in order_columns else F.when(is_complete, F.col(c)).alias(c)
            for c in RECORDS.columns
        ],
        is_complete.alias("complete"),
    )
