"""Streaming aggregations over orders, each maintained in a stored table.

No job uses a watermark: an order is counted in its own month or day, however late it arrives.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampType

from starloom.functions.dates import month_number, report_period, to_utc_date
from starloom.functions.measures import (
    STATUSES,
    platform_fee,
    status_counts,
    total_spend,
)
from starloom.operators.columns import cast_to_schema
from starloom.operators.joins import Lookup, join_lookups, join_null_safe, split_by_keys
from starloom.schemas import BIGINT, DATE, MONEY_TOTAL, TEXT, fields
from starloom.storage.store import Draft
from starloom.storage.table import Table
from starloom.streaming.batches import StreamJob

PLATFORM_REVENUE = Table(
    "platform_revenue",
    StructType(
        fields(
            report_period=TEXT,
            count_order=BIGINT,
            gross_money=MONEY_TOTAL,
            platform_money=BIGINT,
            count_order_done=BIGINT,
            count_order_not_done=BIGINT,
        )
    ),
)
LOAD_ACTIVITY = Table(
    "load_activity",
    StructType(
        fields(
            load_date=DATE,
            count_order=BIGINT,
            last_load_dttm=TimestampType(),
            earlier_month_orders=BIGINT,
            max_lag_days=IntegerType(),
        )
    ),
)
# Each range of about a million ids maps to one of 256 partitions, so a batch of recent orders
# rewrites only a few partitions.
ORDER_STATES = Table(
    "order_states",
    StructType(
        fields(
            order_id=BIGINT,
            furthest_status=TEXT,
            order_completion_date=DATE,
            rows_seen=BIGINT,
            odd_status_rows=BIGINT,
        )
    ),
    partition=lambda: F.pmod(F.shiftright("order_id", 20), F.lit(256)),
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# Each task pre-aggregates to one row per day, so a few state partitions suffice at any volume.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def revenue_job(orders: DataFrame, products: DataFrame) -> StreamJob:
    """Maintain ``PLATFORM_REVENUE``: order count, spend, fee and status counts by creation month.

    Each micro-batch looks up prices with a batch join, which can handle skewed product keys, and
    is then added to the running totals.
    """
    price_lookup = Lookup(
        products.select("product_id", "product_price"), ["product_id"]
    )

    def update_totals(draft: Draft, batch_df: DataFrame) -> None:
        batch_totals_df = (
            join_lookups(batch_df, [price_lookup])
            .groupBy(report_period().alias("report_period"))
            .agg(
                F.count("*").alias("count_order"),
                total_spend().alias("gross_money"),
                *status_counts("done", "not_done"),
            )
        )
        totals_df = (
            batch_totals_df.unionByName(
                draft.read(PLATFORM_REVENUE).select(batch_totals_df.columns)
            )
            .groupBy("report_period")
            .agg(*[F.sum(name).alias(name) for name in batch_totals_df.columns[1:]])
            .withColumn("platform_money", platform_fee(F.col("gross_money")))
        )
        draft.replace(
            PLATFORM_REVENUE, cast_to_schema(totals_df, PLATFORM_REVENUE.schema)
        )

    return StreamJob(PLATFORM_REVENUE.name, orders, update_totals)


def load_activity_job(orders: DataFrame) -> StreamJob:
    """Maintain ``LOAD_ACTIVITY``: orders loaded per day, and late arrivals for earlier months."""
    daily_activity_df = (
        orders.withColumn("load_date", to_utc_date("load_dttm"))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("count_order"),
            F.max("load_dttm").alias("last_load_dttm"),
            F.count_if(month_number() < month_number("load_date")).alias(
                "earlier_month_orders"
            ),
            F.max(F.datediff("load_date", "order_created_date")).alias("max_lag_days"),
        )
    )
    return _upsert_aggregates_job(
        daily_activity_df, LOAD_ACTIVITY, "load_date", _SMALL_STATE_CONF
    )


def order_status_job(orders: DataFrame) -> StreamJob:
    """Maintain ``ORDER_STATES``: each source order's furthest status. Late rows never revert it."""
    statuses = F.lit(list(STATUSES))
    status_rank = F.nullif(
        F.array_position(statuses, F.col("order_status")), F.lit(0)
    ).cast("int")
    order_states_df = (
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.try_element_at(statuses, F.max(status_rank)).alias("furthest_status"),
            F.max("order_completion_date").alias("order_completion_date"),
            F.count("*").alias("rows_seen"),
            F.count_if(status_rank.isNull()).alias("odd_status_rows"),
        )
    )
    return _upsert_aggregates_job(
        order_states_df, ORDER_STATES, "order_id", _ROCKSDB_STATE_CONF
    )


def _upsert_aggregates_job(
    aggregates_df: DataFrame, table: Table, key: str, conf: Mapping[str, str]
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(draft: Draft, updates_df: DataFrame) -> None:
        partitions = table.partitions_of(updates_df)
        candidates_df, unchanged_df = split_by_keys(
            draft.read(table, partitions), updates_df, [key]
        )
        merged_df = join_null_safe(
            candidates_df, updates_df, [key], "left_anti"
        ).unionByName(updates_df)
        draft.replace(table, merged_df, partitions, unchanged_df)

    return StreamJob(table.name, aggregates_df, upsert_batch, "update", conf)
