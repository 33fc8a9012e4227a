"""Data quality checks for the source extracts in ``folder``, which declare no constraints."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starloom.functions.dates import report_period
from starloom.functions.measures import order_count, order_count_distinct
from starloom.functions.nulls import any_null, sum_or_zero
from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.schemas import BIGINT, DATE, MONEY, ORDER_RECORD, TEXT
from starloom.sources.staging import read_source_records
from starloom.sources.systems import SYSTEMS, LookupTable, SourceSystem
from starloom.sources.tables import folder_reader, read_table
from starloom.storage.table import Table

# Use one value column per data type, so that min and max follow each type's native ordering.
_VALUE_COLUMN_TYPES = {"number": BIGINT, "day": DATE, "money": MONEY, "text": TEXT}


def profile_source_columns(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Profile each source column: row, null and exact distinct counts, and range or max length."""
    tables = _list_source_tables(systems)
    values = union_all(
        _unpivot_values(read_table(spark, folder, table), table, 1) for table in tables
    )
    # Add a zero-weight null per column so that empty tables still appear in the result.
    placeholders = union_all(
        _unpivot_values(_null_row(spark, table), table, 0) for table in tables
    )
    value_counts = (
        values.unionByName(placeholders)
        .groupBy("table_name", "column_name", *_VALUE_COLUMN_TYPES)
        .agg(F.sum("weight").alias("rows"))
    )
    is_not_null = F.expr(
        " OR ".join(f"{name} IS NOT NULL" for name in _VALUE_COLUMN_TYPES)
    )

    def aggregate_as_string(agg_func) -> Column:
        return F.coalesce(
            *[agg_func(name).cast("string") for name in ("number", "day", "money")]
        )

    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero("rows", where=~is_not_null).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        aggregate_as_string(F.min).alias("min_value"),
        aggregate_as_string(F.max).alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )


def check_source_keys(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Count duplicate rows and null, duplicate or conflicting keys per source table.

    Null keys drop orders during staging, and conflicting lookup keys cause join fan-out.
    """
    keys = [(system.orders, ("order_id",)) for system in systems]
    keys += [
        (lookup.table, lookup.key) for system in systems for lookup in system.lookups
    ]
    return union_all(
        _check_table_key(read_table(spark, folder, t), t.name, key) for t, key in keys
    )


def count_distinct_orders(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Count rows, order ids and distinct order ids per source, customer and month.

    Where the counts differ, a report on the raw source would count an order more than once.
    """
    orders = union_all(
        read_table(spark, folder, system.orders).select(
            F.lit(system.name).alias("source"),
            "customer_id",
            report_period().alias("report_period"),
            "order_id",
        )
        for system in systems
    )
    return orders.groupBy("source", "customer_id", "report_period").agg(
        F.count("*").alias("count_rows"),
        order_count().alias("count_order"),
        order_count_distinct().alias("count_order_distinct"),
    )


def source_orphan_orders(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Return the orphaned order rows that staging drops, once per lookup table with no match."""
    columns = (
        "order_id",
        "order_created_date",
        "craftsman_id",
        "product_id",
        "customer_id",
    )

    def find_orphans(system: SourceSystem) -> DataFrame:
        table_names = [lookup.table.name for lookup in system.lookups]
        missing_in = F.array(
            *[F.when(F.isnull(name), name) for name in table_names]
        ).cast("array<string>")
        return _with_match_counts(spark, folder, system).select(
            F.lit(system.orders.name).alias("order_table"),
            F.explode(F.array_compact(missing_in)).alias("missing_in"),
            *columns,
        )

    return union_all(find_orphans(system) for system in systems)


def source_load_audit(
    spark: SparkSession, folder: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Audit staging row counts per source: input, unmatched, joined, distinct and shared."""

    def count_join_results(system: SourceSystem) -> DataFrame:
        match_counts = [F.col(lookup.table.name) for lookup in system.lookups]
        fan_out = math.prod(match_counts, start=F.lit(1))
        return _with_match_counts(spark, folder, system).agg(
            F.lit(system.name).alias("source"),
            F.count("*").alias("order_rows"),
            F.count_if(fan_out.isNull()).alias("unmatched_rows"),
            sum_or_zero(fan_out).alias("joined_records"),
        )

    read = folder_reader(spark, folder)
    tagged_records = union_all(
        read_source_records(read, system).withColumn("source_bit", F.lit(1 << bit))
        for bit, system in enumerate(systems)
    )
    source_names = F.posexplode(F.lit([system.name for system in systems])).alias(
        "position", "source"
    )
    record_counts = (
        tagged_records.groupBy(ORDER_RECORD.fieldNames())
        .agg(F.bit_or("source_bit").alias("source_bits"))
        .select("source_bits", source_names)
        .where(F.getbit("source_bits", "position") == 1)
        .groupBy("source")
        .agg(
            F.count("*").alias("distinct_records"),
            F.count_if(F.bit_count("source_bits") > 1).alias("shared_records"),
        )
    )
    join_counts = union_all(count_join_results(system) for system in systems)
    return join_counts.join(record_counts, "source", "left").fillna(0)


def _list_source_tables(systems: Sequence[SourceSystem]) -> list[Table]:
    return [table for system in systems for table in system.tables]


def _null_row(spark: SparkSession, table: Table) -> DataFrame:
    return spark.sql(f"SELECT {', '.join(f'NULL AS {name}' for name in table.columns)}")


def _unpivot_values(df: DataFrame, table: Table, weight: int) -> DataFrame:
    """Unpivot to one row per cell, placing each value in the column for its data type."""

    def build_stack_args(field: StructField) -> str:
        casts = [
            f"CAST({field.name if field.dataType == data_type else 'NULL'} AS {data_type.simpleString()})"
            for data_type in _VALUE_COLUMN_TYPES.values()
        ]
        return ", ".join([f"'{field.name}'", *casts])

    stack_expr = F.expr(
        f"stack({len(table.schema)}, {', '.join(map(build_stack_args, table.schema))})"
    )
    return df.select(
        F.lit(table.name).alias("table_name"),
        stack_expr.alias("column_name", *_VALUE_COLUMN_TYPES),
        F.lit(weight).alias("weight"),
    )


def _check_table_key(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    key_counts = (
        df.groupBy(df.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("versions"))
    )
    has_null_key = any_null(key)
    return key_counts.agg(
        F.lit(table_name).alias("table_name"),
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(F.col("rows") - F.col("versions")).alias("repeated_rows"),
        sum_or_zero("rows", where=has_null_key).alias("null_key_rows"),
        F.count_if(~has_null_key & (F.col("rows") > 1)).alias("repeated_keys"),
        F.count_if(~has_null_key & (F.col("versions") > 1)).alias("conflicting_keys"),
    )


def _with_match_counts(
    spark: SparkSession, folder: str, system: SourceSystem
) -> DataFrame:
    """Return the order rows with a match count column per lookup table (null if unmatched)."""

    def build_count_lookup(lookup: LookupTable) -> Lookup:
        df = read_table(spark, folder, lookup.table)
        key_counts = df.groupBy(*lookup.key).agg(F.count("*").alias(lookup.table.name))
        return Lookup(key_counts, lookup.key, "left")

    orders = read_table(spark, folder, system.orders)
    return join_lookups(
        orders, [build_count_lookup(lookup) for lookup in system.lookups]
    )
