"""Individual warehouse load steps, each run standalone on the tables in ``folder``."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.defaults import EXTRACT_TIME
from starloom.operators import columns, constraints, merge
from starloom.plans.warehouse import load, star
from starloom.plans.warehouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from starloom.plans.warehouse.queries import RECORD_VALUES, resolve_order_keys
from starloom.schemas import ORDER_RECORD
from starloom.sources import staging
from starloom.sources.systems import EXT_CUSTOMERS, SRC2_CATALOGUE, SRC3_CRAFTSMEN
from starloom.sources.tables import folder_reader, read_table
from starloom.storage.scratch import new_work_path
from starloom.storage.store import Store


def distinct_dimension(
    spark: SparkSession, folder: str, dimension: Entity = CUSTOMERS
) -> DataFrame:
    """Return a dimension's distinct source rows, before deduplication by natural key."""
    records = staging.read_all_records(folder_reader(spark, folder))
    return records.select(*dimension.key, *dimension.rule.attributes).distinct()


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input to the order merge: deduplicated orders with surrogate keys resolved."""
    records = staging.open_records(folder_reader(spark, folder))
    resolved_df = load.resolve_keys(records, star.Star.open(spark, folder))
    return merge.deduplicate_by_key(resolved_df, ORDERS.key, ORDERS.rule.prefer)


def stamp_load_time(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the staged records with ``run_ts`` as their load timestamp."""
    return columns.with_load_timestamp(
        staging.staged_records(folder_reader(spark, folder)), run_ts
    )


def stage_table(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write and return a staging table of orders with surrogate keys and a load timestamp."""
    orders = columns.with_load_timestamp(resolve_order_keys(spark, folder), run_ts)
    return staging.stage_table(
        orders, Store(spark, new_work_path(spark)), "resolved_orders"
    )


def upsert(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return customers after upserting the external customers, including those without orders."""
    customers = read_table(spark, folder, CUSTOMERS.table)
    source_df = read_table(spark, folder, EXT_CUSTOMERS)
    return merge.upsert(
        customers,
        source_df,
        _merge_rule_without_dates(CUSTOMERS),
        run_ts,
        merge.OnMatch.IF_DIFFERENT,
    )


def insert_rows(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return existing craftsmen plus unmatched ones from the three-table source, with new ids."""
    craftsmen = read_table(spark, folder, CRAFTSMEN.table)
    rule = _merge_rule_without_dates(CRAFTSMEN)
    source_df = merge.deduplicate_by_key(
        read_table(spark, folder, SRC3_CRAFTSMEN), rule.key, rule.prefer
    )
    new_df = columns.with_load_timestamp(
        merge.find_unmatched_rows(source_df, craftsmen, rule.key), run_ts
    )
    return merge.insert_rows(craftsmen, new_df, rule.id_column, order_by=rule.key)


def update_from(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with their type updated from the catalogue. No rows are inserted."""
    rule = _merge_rule_without_dates(PRODUCTS)
    catalogue = read_table(spark, folder, SRC2_CATALOGUE).select(
        *rule.key, *rule.attributes
    )
    updates_df = merge.deduplicate_by_key(catalogue, rule.key, rule.prefer)
    return merge.update_from(
        read_table(spark, folder, PRODUCTS.table), updates_df, rule.key
    )


def check_constraints(
    spark: SparkSession, folder: str, entity: Entity = ORDERS
) -> DataFrame:
    """Count the rows that would violate a primary key constraint on the table's natural key."""
    return constraints.check_constraints(
        read_table(spark, folder, entity.table), [], entity.key
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join warehouse orders to their dimensions to produce denormalized order records."""
    orders = star.star_join(star.Star.open(spark, folder), *RECORD_VALUES)
    return orders.select(ORDER_RECORD.fieldNames())


def project_columns(
    spark: SparkSession, folder: str, dimension: Entity = CUSTOMERS
) -> DataFrame:
    """Project a dimension for external use, removing column prefixes and the load timestamp."""
    selected_columns = [name for name in dimension.table.columns if name != "load_dttm"]
    aliases = {
        name: name.removeprefix(f"{dimension.name}_") for name in selected_columns
    }
    return columns.project_columns(read_table(spark, folder, dimension.table), aliases)


def _merge_rule_without_dates(dimension: Entity) -> merge.MergeRule:
    """Return the dimension's merge rule for sources with no order dates to rank duplicates by."""
    return replace(
        dimension.rule,
        prefer=tuple(map(merge.SortPreference, dimension.rule.attributes)),
    )
