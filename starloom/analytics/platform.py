"""Platform-wide revenue, completion time and price reports, built from the tables in ``folder``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import (
    QUANTILES,
    platform_fee,
    quantile_columns,
    total_spend,
)
from starloom.functions.nulls import sum_or_zero
from starloom.operators.joins import union_all
from starloom.plans.report.customers import aggregate_by_customer
from starloom.plans.warehouse.model import PRODUCTS
from starloom.plans.warehouse.star import Star, star_join
from starloom.schemas import MONEY_TOTAL

# Aggregation levels of the cube over period and product type, indexed by grouping id.
_ROLLUP_COLUMNS = ["period_type", "period", "type", "total"]


def platform_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers, spend and fee by month and category.

    The result includes subtotals and a grand total.
    """
    star = Star.open(spark, folder)
    group_keys = "report_period", "product_type"
    measures = F.count("*").alias("orders"), total_spend().alias("money")
    # The join partitions by customer, so the rows expanded by the cube are aggregated map-side.
    customer_totals = aggregate_by_customer(
        star, ["customer_id", *group_keys], *measures
    )
    cube_totals = customer_totals.cube(*group_keys).agg(
        F.get(F.lit(_ROLLUP_COLUMNS), F.grouping_id().cast("int")).alias("level"),
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("money").alias("money"),
    )
    # A cube over empty input has no grand total row, so add a placeholder.
    placeholder_total = spark.sql("SELECT 'total' AS level")
    return (
        union_all([cube_totals, placeholder_total], fill_missing=True)
        .groupBy("level", *group_keys)
        .agg(
            sum_or_zero("orders").alias("count_order"),
            sum_or_zero("customers").alias("count_customers"),
            F.sum("money").cast(MONEY_TOTAL).alias("gross_money"),
        )
        .withColumn("platform_money", platform_fee(F.col("gross_money")))
    )


def completion_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact p50, p90 and p99 completion times in days, per month and category.

    Spark shuffles one count per distinct duration rather than the order rows.
    """
    orders = star_join(Star.open(spark, folder), "product_type", dimensions=[PRODUCTS])
    percentiles = F.percentile("diff_order_date", list(QUANTILES.values()))
    return (
        orders.dropna(subset="diff_order_date")
        .groupBy("report_period", "product_type")
        .agg(F.count("*").alias("count_completed"), *quantile_columns(percentiles))
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product and price, versioned by first order date."""
    star = Star.open(spark, folder)
    sales = (
        star.orders.dropna(subset="order_created_date")
        .groupBy("product_id")
        .agg(
            F.min("order_created_date").alias("first_ordered"),
            F.max("order_created_date").alias("last_ordered"),
            F.count("*").alias("count_order"),
        )
    )
    prices = (
        sales.join(star[PRODUCTS].dropna(subset=PRODUCTS.key), "product_id")
        .groupBy(PRODUCTS.key)
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("first_ordered").alias("first_ordered"),
            F.max("last_ordered").alias("last_ordered"),
            F.sum("count_order").alias("count_order"),
        )
    )
    # Each window partition has one row per price, regardless of order volume or duplicate products.
    window = Window.partitionBy("product_name", "product_description").orderBy(
        "first_ordered", "product_price"
    )
    return prices.select(
        "product_id",
        "product_name",
        "product_price",
        F.row_number().over(window).alias("version"),
        F.lag("product_price").over(window).alias("previous_price"),
        "first_ordered",
        "last_ordered",
        "count_order",
    )
