"""Predefined dry runs of the load that read the tables in ``folder`` without modifying them.

Each runs the real job against a warehouse in a scratch directory and returns the stored results.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import EXTRACT_TIME, NEXT_DELIVERY_TIME
from starloom.functions.dates import timestamp_literal, latest_timestamp, report_period
from starloom.operators.joins import join_null_safe, cross_join_totals, union_all
from starloom.operators.merge import (
    INSERTED,
    KEPT,
    UPDATED,
    OnMatch,
    compare_versions,
    insert_rows,
    find_unmatched_rows,
)
from starloom.plans.warehouse import load
from starloom.plans.warehouse.load import WarehouseLoad
from starloom.plans.warehouse.model import (
    CHANGE_LOG,
    CRAFTSMEN,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    RECORD_KEY,
    REJECTED_RECORDS,
    REPLACED_IDS,
    Entity,
)
from starloom.plans.warehouse.repair import repair_duplicates
from starloom.plans.warehouse.star import (
    DIMENSION_TIMESTAMP_COLUMNS,
    Star,
    orders_with_attributes,
    orders_with_load_timestamps,
)
from starloom.plans.warehouse.store import Warehouse
from starloom.schemas import ORDER_RECORD
from starloom.session import run_in_parallel
from starloom.sources.deliveries import delivery_reader
from starloom.sources.staging import read_all_records, open_staged_records
from starloom.sources.systems import EXT, EXT_CUSTOMERS, SYSTEMS
from starloom.sources.tables import folder_reader, read_table
from starloom.storage.scratch import materialize, temporary_work, new_work_path

WAREHOUSE_IDS = ("order_id", "product_id", "craftsman_id", "customer_id")
RECORD_VALUES = tuple(
    name for name in ORDER_RECORD.fieldNames() if name not in WAREHOUSE_IDS
)


def load_warehouse(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load all sources into the existing star schema and return every order with its attributes.

    ``old_order_id`` is the order's id before the load, or null for a newly inserted order.
    """
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    last_id = warehouse.snapshot().last_id(ORDERS.table)
    load.load_warehouse(spark, folder, warehouse.location, run_ts)
    old_id = F.when(F.col("order_id") <= last_id, F.col("order_id")).alias(
        "old_order_id"
    )
    orders = orders_with_attributes(warehouse.star())
    return orders.select("order_id", old_id, *RECORD_VALUES, "load_dttm")


def load_warehouse_first(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run an initial load into an empty warehouse and return every order with its attributes."""
    warehouse = Warehouse(spark, new_work_path(spark))
    load.load_warehouse(spark, folder, warehouse.location, run_ts)
    orders = orders_with_attributes(warehouse.star())
    return orders.select(*WAREHOUSE_IDS, *RECORD_VALUES, "load_dttm")


def load_warehouse_restart(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Simulate recovery: interrupt a load after the dimension merge, rerun it, then replay it.

    Return per-table counts of rows, ids, rows loaded at ``run_ts`` and rows changed by the replay.
    """
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    initial_star = warehouse.star()
    with temporary_work(spark), warehouse.begin() as draft:
        WarehouseLoad(load.stage(spark, folder), run_ts).merge_dimensions(draft)
    load.load_warehouse(spark, folder, warehouse.location, run_ts)
    recovered_star = warehouse.star()
    load.load_warehouse(spark, folder, warehouse.location, run_ts)
    replayed_star = warehouse.star()

    def compute_metrics(entity: Entity) -> list[DataFrame]:
        diff_df = compare_versions(
            recovered_star[entity], replayed_star[entity], entity.id_column
        )
        return [
            initial_star[entity].agg(F.count("*").alias("rows_before")),
            replayed_star[entity].agg(
                F.count("*").alias("rows_after"),
                F.count_distinct(entity.id_column).alias("distinct_ids"),
                F.count_if(F.col("load_dttm") == timestamp_literal(run_ts)).alias(
                    "rows_stamped"
                ),
            ),
            diff_df.selectExpr(
                "rows_inserted + rows_removed + rows_changed AS rows_changed_by_replay"
            ),
        ]

    return union_all(
        _with_table_name(entity, cross_join_totals(*compute_metrics(entity)))
        for entity in ENTITIES
    )


def add_external_source(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load without the external system, then with it a day later. Count the changes per table."""
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    internal_systems = [system for system in SYSTEMS if system is not EXT]
    load.load_warehouse(spark, folder, warehouse.location, run_ts, internal_systems)
    baseline_star = warehouse.star()
    counts = load.load_warehouse(
        spark, folder, warehouse.location, run_ts + timedelta(days=1)
    )

    def compute_metrics(entity: Entity) -> DataFrame:
        table_counts = counts[entity.table.name]
        return baseline_star[entity].agg(
            F.count("*").alias("rows_before"),
            F.lit(table_counts.inserted).cast("long").alias("rows_inserted"),
            F.lit(table_counts.changed).cast("long").alias("rows_changed"),
            (F.count("*") + table_counts.inserted).alias("rows_after"),
        )

    return union_all(
        _with_table_name(entity, compute_metrics(entity)) for entity in ENTITIES
    )


def load_changes_only(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load without updating unchanged rows' timestamps and return the logged old and new values."""
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    load.load_warehouse(
        spark,
        folder,
        warehouse.location,
        run_ts,
        on_match=OnMatch.IF_DIFFERENT,
        log_changes=True,
    )
    return warehouse.read(CHANGE_LOG).drop("load_dttm")


def load_then_replay_changes_only(
    spark: SparkSession,
    folder: str,
    run_ts: datetime = EXTRACT_TIME,
    next_run_ts: datetime = NEXT_DELIVERY_TIME,
) -> DataFrame:
    """Load changes from the full extracts, then from the next incremental delivery.

    Return every order with its second-load merge action and whether its partition was rewritten.
    """
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    load_options = {"on_match": OnMatch.IF_DIFFERENT, "log_changes": True}
    initial_snapshot = warehouse.snapshot()
    load.load_warehouse(spark, folder, warehouse.location, run_ts, **load_options)
    first_snapshot = warehouse.snapshot()
    delivery = delivery_reader(spark, folder)
    load.load_warehouse(
        spark, delivery, warehouse.location, next_run_ts, **load_options
    )
    second_snapshot = warehouse.snapshot()
    table = ORDERS.table
    order_id = F.col("order_id")

    rewritten_partitions = map(
        table.partition_in,
        set(second_snapshot.folders(table)) - set(first_snapshot.folders(table)),
    )
    log_filter = (F.col("table_name") == table.name) & (
        F.col("load_dttm") == timestamp_literal(next_run_ts)
    )
    changed_ids_df = materialize(
        second_snapshot.read(CHANGE_LOG).where(log_filter).select("row_id").distinct()
    )
    action = F.when(order_id > first_snapshot.last_id(table), INSERTED).when(
        F.isnotnull("row_id"), UPDATED
    )
    star = Star.published(second_snapshot)
    flagged_star = star.with_orders(
        star.orders.join(changed_ids_df, order_id == F.col("row_id"), "left")
    )
    return orders_with_attributes(flagged_star, with_stamps=True).select(
        order_id,
        F.when(order_id <= initial_snapshot.last_id(table), order_id).alias(
            "old_order_id"
        ),
        *RECORD_VALUES,
        "load_dttm",
        latest_timestamp(*DIMENSION_TIMESTAMP_COLUMNS).alias("dimension_load_dttm"),
        report_period().alias("report_period"),
        action.otherwise(KEPT).alias("action"),
        table.partition_label().isin(*rewritten_partitions).alias("month_rewritten"),
    )


def upsert_craftsmen(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Upsert craftsmen by name and email, overwriting address and birthday."""
    return _merge_entity(spark, folder, CRAFTSMEN, run_ts)


def upsert_customers(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Upsert customers by name and email, overwriting address and birthday."""
    return _merge_entity(spark, folder, CUSTOMERS, run_ts)


def upsert_products(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Upsert products, overwriting the type. A price change creates a new product."""
    return _merge_entity(spark, folder, PRODUCTS, run_ts)


def upsert_orders(
    spark: SparkSession, folder: str, run_ts: datetime = EXTRACT_TIME
) -> DataFrame:
    """Upsert orders that match every dimension, overwriting status and completion date."""
    return _merge_entity(spark, folder, ORDERS, run_ts)


def resolve_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged orders that match every dimension, with surrogate keys resolved."""
    records = open_staged_records(folder_reader(spark, folder))
    return load.resolve_keys(records, Star.open(spark, folder))


def assign_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing customers plus new external customers, assigning new ids in key order."""
    key = CUSTOMERS.key
    existing_df = Star.open(spark, folder)[CUSTOMERS].select("customer_id", *key)
    source_df = read_table(spark, folder, EXT_CUSTOMERS).select(key).dropna()
    new_df = find_unmatched_rows(source_df.distinct(), existing_df, key)
    return insert_rows(
        existing_df.withColumn("is_new", F.lit(False)),
        new_df.withColumn("is_new", F.lit(True)),
        "customer_id",
        order_by=key,
    )


def quarantine_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return staged records with null keys, listing the null key columns."""
    with Warehouse(spark, new_work_path(spark)).begin() as draft:
        WarehouseLoad(
            read_all_records(folder_reader(spark, folder)), EXTRACT_TIME
        ).quarantine(draft)
    return draft.read(REJECTED_RECORDS)


def dedupe_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the warehouse and return each surviving order with its merged row count."""
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    repair_duplicates(warehouse)
    duplicate_counts_df = (
        warehouse.read(REPLACED_IDS)
        .where(F.col("table_name") == ORDERS.table.name)
        .groupBy(F.col("surviving_id").alias("order_id"))
        .count()
    )
    orders = (
        warehouse.read(ORDERS.table)
        .drop("load_dttm")
        .join(duplicate_counts_df, "order_id", "left")
    )
    return orders.withColumn("merged_rows", F.coalesce("count", F.lit(0)) + 1).drop(
        "count"
    )


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return denormalized orders with their duration, report period and last change time."""
    star = Star.open(spark, folder)
    product_columns = "product_name", "product_type", "product_price"
    return orders_with_load_timestamps(
        star, "customer_name", "craftsman_name", *product_columns
    ).select(
        "order_id",
        "customer_id",
        "customer_name",
        "craftsman_id",
        "craftsman_name",
        "product_id",
        *product_columns,
        "order_created_date",
        "order_completion_date",
        "order_status",
        "diff_order_date",
        "report_period",
        "changed_at",
    )


def _merge_entity(
    spark: SparkSession, folder: str, entity: Entity, run_ts: datetime
) -> DataFrame:
    """Merge a single table and return its stored rows with their ``old_id`` and ``action``.

    The action is inferred from the id and load timestamp. Only unchanged rows whose timestamp
    already equaled ``run_ts`` require a lookup.
    """
    entities, key = (
        (ENTITIES, RECORD_KEY) if entity is ORDERS else ([entity], entity.key)
    )
    adopt_tables = partial(
        Warehouse(spark, new_work_path(spark)).adopt, folder, entities
    )
    warehouse, records = run_in_parallel(
        spark, [adopt_tables, partial(load.stage, spark, folder)]
    )
    warehouse_load = WarehouseLoad(records, run_ts)
    initial_snapshot = warehouse.snapshot()
    with warehouse.begin() as draft:
        steps = partial(warehouse_load.merge_table, draft, entity), partial(
            warehouse_load.quarantine, draft, key
        )
        (merged_df, _), _ = run_in_parallel(spark, steps)

    id_column, *value_columns = entity.table.columns
    has_run_ts = F.col("load_dttm") == timestamp_literal(run_ts)
    ambiguous_ids_df = (
        initial_snapshot.read(entity.table)
        .where(has_run_ts)
        .select(id_column)
        .distinct()
    )
    same_ts_updates_df = merged_df.where(
        f"action = '{UPDATED}' AND previous.load_dttm = load_dttm"
    )
    unchanged_df = find_unmatched_rows(
        ambiguous_ids_df, same_ts_updates_df, [id_column]
    ).withColumn("action", F.lit(KEPT))
    result_df = join_null_safe(
        draft.read(entity.table), materialize(unchanged_df), [id_column], "left"
    )
    is_new = F.col(id_column) > initial_snapshot.last_id(entity.table)
    action = F.coalesce(
        "action", F.when(is_new, INSERTED).when(has_run_ts, UPDATED).otherwise(KEPT)
    )
    old_id = F.when(action != INSERTED, F.col(id_column))
    return result_df.select(
        id_column, old_id.alias("old_id"), *value_columns, action.alias("action")
    )


def _with_table_name(entity: Entity, df: DataFrame) -> DataFrame:
    return df.select(F.lit(entity.table.name).alias("table_name"), "*")
