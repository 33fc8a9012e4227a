"""Monthly customer metrics: spend, platform fee, order counts, completion time and favourites."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.dates import customer_age
from starloom.functions.measures import spend_ratios, spend_totals, status_counts
from starloom.operators.columns import cast_to_schema
from starloom.operators.grouping import (
    low_cardinality_mode,
    median,
    high_cardinality_mode,
    summarize,
    estimate_summary_partitions,
)
from starloom.operators.ranking import rank_within_group, top_per_group, value_counts
from starloom.plans.warehouse.model import CRAFTSMEN, CUSTOMERS, PRODUCTS
from starloom.plans.warehouse.star import DIMENSION_TIMESTAMP_COLUMNS, Star, star_join
from starloom.schemas import CUSTOMER_REPORT

CUSTOMER_KEY = ("customer_id",)
REPORT_KEY = ("customer_id", "report_period")
_PRE_AGGREGATION_TIMESTAMPS = (CRAFTSMEN.stamp, PRODUCTS.stamp)


def customer_report(
    star: Star,
    favourites: Literal["period", "customer"] = "period",
    traced: bool = False,
) -> DataFrame:
    """Aggregate orders of every status into one row per customer and order creation month.

    The favourite category and craftsman are those with the most orders in that month, or across
    all months with ``favourites="customer"``. Ties are broken by the lowest value.

    If ``traced`` is set, rows also include the ``orders`` count and latest dimension timestamps.
    """
    favourites_key = CUSTOMER_KEY if favourites == "customer" else REPORT_KEY
    return _to_report_rows(
        compute_monthly_metrics(star, favourites_key, traced), star, traced
    )


def customer_snapshot(star: Star, traced: bool = False) -> DataFrame:
    """Return each customer's latest monthly report row, with their all-time favourites."""
    monthly_df = compute_monthly_metrics(star, CUSTOMER_KEY, traced)
    if traced:
        customer_window = Window.partitionBy(*CUSTOMER_KEY)
        max_timestamps = {
            column: F.max(column).over(customer_window)
            for column in _PRE_AGGREGATION_TIMESTAMPS
        }
        monthly_df = monthly_df.withColumns(
            max_timestamps | {"orders": F.sum("orders").over(customer_window)}
        )
    latest_df = top_per_group(
        monthly_df, CUSTOMER_KEY, [F.desc_nulls_last("report_period")]
    )
    return _to_report_rows(latest_df, star, traced)


def get_priced_orders(star: Star, *columns: str, tasks: int | None = None) -> DataFrame:
    """Inner join orders to craftsmen and products, adding product type, price and ``columns``.

    Customer reports join the customer dimension after aggregation, when hot keys have few rows.
    """
    columns = "product_type", "product_price", *columns
    return star_join(star, *columns, dimensions=(CRAFTSMEN, PRODUCTS), tasks=tasks)


def aggregate_by_customer(
    star: Star, key_columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate ``get_priced_orders`` by customer or customer-month, dropping unknown customers."""
    aggregated_df = get_priced_orders(star).groupBy(*key_columns).agg(*measures)
    return aggregated_df.join(star[CUSTOMERS], "customer_id", "left_semi")


def avg_customer_age(star: Star, as_of: date) -> DataFrame:
    """Return the order count and average customer age per customer and month.

    Age is calculated at ``as_of``, so it is the same for all of a customer's orders.
    """
    monthly_df = (
        get_priced_orders(star)
        .groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("count_order"))
    )
    age = (
        customer_age("customer_birthday", as_of)
        .cast("double")
        .alias("avg_age_customer")
    )
    return monthly_df.join(star[CUSTOMERS].select("customer_id", age), "customer_id")


def category_counts(star: Star) -> DataFrame:
    """Count orders per customer and product category."""
    orders_df = star_join(star, "product_type", dimensions=(CRAFTSMEN, PRODUCTS))
    counts_df = value_counts(orders_df, CUSTOMER_KEY, "product_type", "count_product")
    return counts_df.join(star[CUSTOMERS], "customer_id", "left_semi")


def craftsman_counts(star: Star) -> DataFrame:
    """Count orders per customer and craftsman."""
    return value_counts(
        star_join(star), CUSTOMER_KEY, "craftsman_id", "count_craftsman_orders"
    )


def rank_categories(star: Star) -> DataFrame:
    """Rank each customer's product categories by descending order count."""
    sort_order = [F.desc("count_product"), "product_type"]
    # Categories have low cardinality, so even a hot customer key fits in one task.
    counts_df = category_counts(star)
    return rank_within_group(
        counts_df, CUSTOMER_KEY, sort_order, "rank_count_product", split=False
    )


def rank_craftsmen(star: Star) -> DataFrame:
    """Rank each customer's craftsmen by descending order count."""
    sort_order = [F.desc("count_craftsman_orders"), "craftsman_id"]
    counts_df = craftsman_counts(star)
    has_hot_keys = bool(star.hot(CUSTOMER_KEY))
    return rank_within_group(
        counts_df, CUSTOMER_KEY, sort_order, "rank_count_craftsman_orders", has_hot_keys
    )


def compute_monthly_metrics(
    star: Star, favourites_key: Sequence[str], traced: bool = False
) -> DataFrame:
    """Compute metrics per customer and month, with favourites grouped by ``favourites_key``."""
    timestamp_columns = _PRE_AGGREGATION_TIMESTAMPS if traced else ()
    num_partitions = estimate_summary_partitions(star.orders)
    monthly_df = summarize(
        get_priced_orders(star, *timestamp_columns, tasks=num_partitions),
        REPORT_KEY,
        star.hot(favourites_key),
        totals=[*spend_totals("customer_money"), *status_counts()],
        statistics=[
            low_cardinality_mode(
                "product_type", "top_product_category", favourites_key
            ),
            median("diff_order_date", "median_time_order_completed", REPORT_KEY),
        ],
        wide=high_cardinality_mode("craftsman_id", "top_craftsman_id"),
        greatest=timestamp_columns,
        tasks=num_partitions,
    )
    return monthly_df.withColumns(
        spend_ratios("customer_money") | {"orders": F.col("count_order")}
    )


def _to_report_rows(metrics_df: DataFrame, star: Star, traced: bool) -> DataFrame:
    customers_df = star[CUSTOMERS].withColumnRenamed("load_dttm", CUSTOMERS.stamp)
    report_df = metrics_df.join(customers_df, "customer_id")
    audit_fields = [
        report_df.schema[name]
        for name in ("orders", *DIMENSION_TIMESTAMP_COLUMNS)
        if traced
    ]
    return cast_to_schema(report_df, StructType(CUSTOMER_REPORT.fields + audit_fields))
