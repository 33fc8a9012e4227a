"""Dry-run checks for loading the sources in ``folder``. Nothing is written to the warehouse.

The warehouse tables are read from ``warehouse`` if given, otherwise from ``folder``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import report_period
from starloom.functions.measures import order_count_distinct
from starloom.functions.nulls import any_null, sum_or_zero
from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.operators.merge import UPDATED, merge_rows, deduplicate_by_key
from starloom.operators.repeats import deduplicate_wide_rows
from starloom.plans.warehouse.load import build_id_lookup, resolve_keys
from starloom.plans.warehouse.model import (
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    RECORD_KEY,
    Entity,
)
from starloom.plans.warehouse.star import Star, star_join
from starloom.schemas import DATE, MONEY
from starloom.sources.staging import (
    read_all_records,
    open_records,
    read_source_records,
    staged_records,
)
from starloom.sources.systems import SYSTEMS, SourceSystem
from starloom.sources.tables import folder_reader, read_table
from starloom.storage.scratch import materialize

_ORDER_STATE_COLUMNS = ORDERS.rule.attributes


def merge_conflicts(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Find natural keys with conflicting attributes. A load keeps only one variant per key."""

    def build_dimension_struct(dimension: Entity) -> Column:
        name, detail, *price = map(F.col, dimension.key)
        text, *day = map(F.col, dimension.rule.attributes)
        return F.struct(
            F.lit(dimension.name).alias("dimension"),
            name.alias("key_name"),
            detail.alias("key_detail"),
            F.coalesce(*price, F.lit(None).cast(MONEY)).alias("key_price"),
            text.alias("text"),
            F.coalesce(*day, F.lit(None).cast(DATE)).alias("day"),
            any_null(dimension.key).alias("null_key"),
        )

    key = "dimension", "key_name", "key_detail", "key_price"
    return (
        staged_records(folder_reader(spark, folder), systems)
        .select(F.inline(F.array(*map(build_dimension_struct, DIMENSIONS))))
        .where("NOT null_key")
        .groupBy(*key, "text", "day")
        .count()
        .groupBy(*key)
        .agg(F.count("*").alias("variants"), F.sum("count").alias("records"))
        .where("variants > 1")
    )


def order_key_collisions(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Find order keys shared by staged records: same-day reorders, replicas or older versions."""
    key = [
        *(name for dimension in DIMENSIONS for name in dimension.key),
        "order_created_date",
    ]
    staged = staged_records(folder_reader(spark, folder), systems).dropna(subset=key)
    records = materialize(
        staged.select(
            *key, "order_id", *_ORDER_STATE_COLUMNS, F.xxhash64(*key).alias("hash")
        )
    )
    # Collisions are rare, so prefilter by key hash to avoid shuffling every record's text columns.
    duplicate_hashes = records.groupBy("hash").count().where("count > 1")
    return (
        join_lookups(
            records, [Lookup(materialize(duplicate_hashes), ["hash"], "left_semi")]
        )
        .groupBy(key)
        .agg(
            F.count("*").alias("records"),
            order_count_distinct().alias("source_order_ids"),
            F.count_distinct(F.struct(*_ORDER_STATE_COLUMNS)).alias("states"),
        )
        .where("records > 1")
    )


def order_status_transitions(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    systems: Sequence[SourceSystem] = SYSTEMS,
) -> DataFrame:
    """Count the status and completion date changes that a load would apply to existing orders."""
    star = Star.open(spark, warehouse or folder)
    records = open_records(folder_reader(spark, folder), systems)
    merged = merge_rows(
        star.orders, resolve_keys(records, star), ORDERS.rule, datetime.now(UTC)
    )
    old_date = F.col("previous.order_completion_date")
    new_date = F.col("order_completion_date")
    return (
        merged.where(F.col("action") == UPDATED)
        .groupBy(
            F.col("previous.order_status").alias("old_status"),
            F.col("order_status").alias("new_status"),
        )
        .agg(
            F.count("*").alias("count_order"),
            F.count_if(old_date.isNull() & new_date.isNotNull()).alias(
                "completion_set"
            ),
            F.count_if(old_date.isNotNull() & new_date.isNull()).alias(
                "completion_cleared"
            ),
            F.count_if(old_date != new_date).alias("completion_moved"),
        )
    )


def reconcile_warehouse(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    systems: Sequence[SourceSystem] = SYSTEMS,
) -> DataFrame:
    """Count source-only, warehouse-only, matching and mismatched orders per month."""

    def get_order_states(orders: DataFrame, alias: str) -> DataFrame:
        deduplicated = deduplicate_by_key(
            orders.select(*RECORD_KEY, *_ORDER_STATE_COLUMNS),
            RECORD_KEY,
            ORDERS.rule.prefer,
        )
        return deduplicated.select(
            *RECORD_KEY, F.struct(*_ORDER_STATE_COLUMNS).alias(alias)
        )

    source_states = get_order_states(
        read_all_records(folder_reader(spark, folder), systems), "source"
    )
    warehouse_states = get_order_states(
        star_join(Star.open(spark, warehouse or folder), *RECORD_KEY), "warehouse"
    )
    return (
        source_states.join(warehouse_states, list(RECORD_KEY), "full")
        .groupBy(report_period().alias("report_period"))
        .agg(
            F.count_if(F.isnull("warehouse")).alias("source_only"),
            F.count_if(F.isnull("source")).alias("warehouse_only"),
            F.count_if(F.col("source") == F.col("warehouse")).alias("same_state"),
            F.count_if(F.col("source") != F.col("warehouse")).alias("other_state"),
        )
    )


def source_id_crosswalk(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    systems: Sequence[SourceSystem] = SYSTEMS,
) -> DataFrame:
    """Map source ids, which a load discards, to warehouse ids (null if unmatched)."""
    read = folder_reader(spark, folder)
    star = Star.open(spark, warehouse or folder)
    records = union_all(
        read_source_records(read, system).withColumn("source", F.lit(system.name))
        for system in systems
    )
    deduplicated = deduplicate_wide_rows(records)

    def map_source_ids(dimension: Entity) -> DataFrame:
        """Map one dimension's ids, aggregating first so a key is looked up once per source id."""
        source_records = deduplicated.withColumnRenamed(
            dimension.id_column, "source_id"
        )
        grouped = source_records.dropna(subset="source_id").groupBy(
            "source", "source_id", *dimension.key
        )
        lookup = build_id_lookup(star[dimension], dimension, "left")
        return join_lookups(grouped.count(), [lookup]).select(
            "source",
            F.lit(dimension.name).alias("entity"),
            "source_id",
            F.col(dimension.id_column).alias("warehouse_id"),
            "count",
        )

    return (
        union_all(map(map_source_ids, DIMENSIONS))
        .groupBy("source", "entity", "source_id", "warehouse_id")
        .agg(sum_or_zero("count").alias("records"))
    )


def customer_source_overlap(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    systems: Sequence[SourceSystem] = SYSTEMS,
) -> DataFrame:
    """Count customers per combination of sources, and how many are already in the warehouse."""
    flags = [f"in_{system.name}" for system in systems]
    tables = [
        read_table(spark, folder, system.table_with("customer_name"))
        for system in systems
    ]
    tables.append(Star.open(spark, warehouse or folder)[CUSTOMERS])
    customer_keys = union_all(
        table.select(*CUSTOMERS.key, F.lit(index).alias("table"))
        for index, table in enumerate(tables)
    )
    membership_aggs = [
        F.bool_or(F.col("table") == index).alias(flag)
        for index, flag in enumerate([*flags, "stored"])
    ]
    return (
        customer_keys.dropna()
        .groupBy(CUSTOMERS.key)
        .agg(*membership_aggs)
        .where(" OR ".join(flags))
        .groupBy(flags)
        .agg(
            F.count("*").alias("customers"), F.count_if("stored").alias("in_warehouse")
        )
    )
