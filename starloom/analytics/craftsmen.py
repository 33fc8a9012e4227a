"""Craftsman sales, backlog and ranking reports, built from the warehouse tables in ``folder``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.defaults import LAST_LOAD_DAY
from starloom.functions.dates import completion_days
from starloom.functions.measures import (
    OPEN_STATUSES,
    median_completion_days,
    spend_ratios,
    spend_totals,
    status_counts,
    total_spend,
)
from starloom.operators.columns import cast_to_schema
from starloom.operators.grouping import (
    distinct_count,
    low_cardinality_mode,
    median,
    summarize,
    estimate_summary_partitions,
)
from starloom.operators.joins import Lookup
from starloom.operators.pagerank import bipartite_pagerank
from starloom.operators.ranking import top_per_group
from starloom.plans.warehouse.model import CRAFTSMEN, CUSTOMERS, PRODUCTS
from starloom.plans.warehouse.star import Star, star_join
from starloom.schemas import AVERAGE_PRICE, BIGINT, MEDIAN_DAYS, MONEY, TEXT, fields

CRAFTSMAN_REPORT = StructType(
    fields(
        craftsman_id=BIGINT,
        craftsman_name=TEXT,
        report_period=TEXT,
        count_order=BIGINT,
        count_customers=BIGINT,
        gross_money=MONEY,
        platform_money=BIGINT,
        avg_price_order=AVERAGE_PRICE,
        median_time_order_completed=MEDIAN_DAYS,
        top_product_category=TEXT,
        count_order_done=BIGINT,
        count_order_not_done=BIGINT,
    )
)


def craftsman_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each craftsman's monthly sales, fee, customers, median duration and top category."""
    star = Star.open(spark, folder)
    group_keys = "craftsman_id", "report_period"
    num_partitions = estimate_summary_partitions(star.orders)
    monthly_summary = summarize(
        _join_sales(star, num_partitions),
        group_keys,
        star.hot(group_keys),
        totals=[*spend_totals("gross_money"), *status_counts("done", "not_done")],
        statistics=[
            median("diff_order_date", "median_time_order_completed", group_keys),
            low_cardinality_mode("product_type", "top_product_category", group_keys),
        ],
        wide=distinct_count("customer_id", "count_customers"),
        tasks=num_partitions,
    ).withColumns(spend_ratios("gross_money"))
    return cast_to_schema(
        monthly_summary.join(star[CRAFTSMEN], "craftsman_id"), CRAFTSMAN_REPORT
    )


def top_craftsmen_by_category(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return the top craftsmen by revenue per month and category, breaking ties by lowest id."""
    star = Star.open(spark, folder)
    group_keys = "report_period", "product_type"
    totals = (
        _join_sales(star)
        .dropna(subset=["order_created_date", "product_type", "product_price"])
        .groupBy(*group_keys, "craftsman_id")
        .agg(total_spend().alias("gross_money"), F.count("*").alias("count_order"))
        .join(star[CRAFTSMEN], "craftsman_id")
    )
    ranked = top_per_group(
        totals, group_keys, [F.desc("gross_money"), "craftsman_id"], top_n, "place"
    )
    return ranked.select(
        *group_keys,
        "place",
        "craftsman_id",
        "craftsman_name",
        "gross_money",
        "count_order"
    )


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count each craftsman's open orders at the end of every day an order opens or closes."""
    orders = Star.open(spark, folder).orders.dropna(subset="order_created_date")
    daily_counts = (
        orders.where(F.isnull("order_completion_date") | (completion_days() >= 0))
        .unpivot(
            "craftsman_id",
            ["order_created_date", "order_completion_date"],
            "event",
            "day",
        )
        .dropna(subset="day")
        .groupBy("craftsman_id", F.col("day").alias("backlog_date"))
        .agg(
            F.count_if(F.col("event") == "order_created_date").alias("opened"),
            F.count_if(F.col("event") == "order_completion_date").alias("closed"),
        )
    )
    # Each window partition has at most one row per day, regardless of order volume.
    window = Window.partitionBy("craftsman_id").orderBy("backlog_date")
    return daily_counts.withColumn(
        "open_orders", F.sum(F.col("opened") - F.col("closed")).over(window)
    )


def overdue_orders(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DAY
) -> DataFrame:
    """Return orders that have been open longer than their craftsman's median completion time."""
    star = Star.open(spark, folder)
    median_days = (
        median_completion_days(completion_days()).cast(MEDIAN_DAYS).alias("median_days")
    )
    median_lookup = Lookup(
        star.orders.groupBy("craftsman_id").agg(median_days), ["craftsman_id"]
    )
    open_orders = star.orders.where(
        F.col("order_status").isin(*OPEN_STATUSES) & F.isnull("order_completion_date")
    ).withColumn("waiting_days", F.datediff(F.lit(as_of), "order_created_date"))
    return (
        star.look_up(open_orders, median_lookup)
        .where("waiting_days > median_days")
        .select(
            "order_id",
            "craftsman_id",
            "customer_id",
            "order_status",
            "waiting_days",
            "median_days",
        )
    )


def craftsman_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute craftsman PageRank on the craftsman-customer graph, weighted by order count."""
    edges = (
        Star.open(spark, folder).orders.groupBy("craftsman_id", "customer_id").count()
    )
    ranks = bipartite_pagerank(edges, "craftsman_id", "customer_id", "count")
    return ranks.withColumnRenamed("neighbours", "count_customers")


def _join_sales(star: Star, num_partitions: int | None = None) -> DataFrame:
    """Inner join orders to products and customers. Craftsmen are joined after aggregation."""
    columns = "product_type", "product_price"
    return star_join(
        star, *columns, dimensions=(PRODUCTS, CUSTOMERS), tasks=num_partitions
    )
