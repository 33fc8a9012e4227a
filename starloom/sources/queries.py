"""Predefined queries that read and stage the source tables in ``folder``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import union_all
from starloom.sources import parking
from starloom.sources.deliveries import delivery_reader
from starloom.sources.staging import (
    joined_records,
    open_sources,
    stage_table,
    staged_records,
)
from starloom.sources.systems import EXT, SRC1, SRC2, SRC3
from starloom.sources.tables import folder_reader
from starloom.storage.scratch import new_work_path
from starloom.storage.store import Store


def source_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return order records from the source with a single wide table."""
    return joined_records(folder_reader(spark, folder), SRC1)


def source_two_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return order records from the source with orders and catalogue tables."""
    return joined_records(folder_reader(spark, folder), SRC2)


def source_three_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return order records from the source with orders, craftsmen and customers tables."""
    return joined_records(folder_reader(spark, folder), SRC3)


def source_external(spark: SparkSession, folder: str) -> DataFrame:
    """Return order records from the external source with orders and customers tables."""
    return joined_records(folder_reader(spark, folder), EXT)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union and deduplicate records from all sources without writing a staging table."""
    return staged_records(folder_reader(spark, folder))


def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the sources, write their distinct records to a staging table and return it."""
    records_df = staged_records(open_sources(spark, folder))
    return stage_table(records_df, Store(spark, new_work_path(spark)), "records")


def recover_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the sources, then retry unmatched orders against the next delivery's lookup rows.

    Returns the recovered records (state ``released``) and still-unmatched orders (``waiting``).
    """
    reader = open_sources(spark, folder)
    store = Store(spark, new_work_path(spark))
    parking.stage_and_park(reader, store)
    parking.retry_parked(store, reader, delivery_reader(spark, folder))
    tables_by_state = {
        "released": parking.RELEASED_RECORDS,
        "waiting": parking.PARKED_ORDERS,
    }
    return union_all(
        store.read(table).select(
            "source", F.lit(state).alias("state"), *parking.RECORDS.columns
        )
        for state, table in tables_by_state.items()
    )
