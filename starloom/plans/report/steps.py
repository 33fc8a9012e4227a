"""Run individual report steps on ``folder`` to trace a metric back to its source data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.defaults import EXTRACT_DAY
from starloom.functions import dates, measures
from starloom.operators import columns, ranking
from starloom.plans.report import customers
from starloom.plans.report.customers import CUSTOMER_KEY, REPORT_KEY
from starloom.plans.report.export import period_sort_order
from starloom.plans.warehouse.model import CUSTOMERS
from starloom.plans.warehouse.star import Star
from starloom.schemas import AVERAGE_PRICE, CUSTOMER_REPORT


def report_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's reporting month."""
    return _select_per_order(
        spark, folder, dates.report_period().alias("report_period")
    )


def completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's completion time in days."""
    return _select_per_order(
        spark, folder, dates.completion_days().alias("diff_order_date")
    )


def status_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 0/1 flag per order for each of the report's status counts."""
    flags = [
        F.when(condition, 1).otherwise(0).alias(f"is_{flag}")
        for flag, condition in measures.status_flags().items()
    ]
    return _select_per_order(spark, folder, *flags)


def customer_age(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return each customer's age in completed years."""
    age = dates.customer_age("customer_birthday", as_of).alias("customer_age")
    return Star.open(spark, folder)[CUSTOMERS].select("customer_id", age)


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend per customer and month."""
    return _aggregate_by_customer_month(
        spark, folder, measures.total_spend().alias("customer_money")
    )


def platform_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Return the platform fee per customer and month."""
    fee = measures.platform_fee(measures.total_spend())
    return _aggregate_by_customer_month(spark, folder, fee.alias("platform_money"))


def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per customer and month."""
    return _aggregate_by_customer_month(
        spark, folder, measures.order_count().alias("count_order")
    )


def order_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``order_count`` over distinct ids. The two differ only if a join fans out orders."""
    return _aggregate_by_customer_month(
        spark, folder, measures.order_count_distinct().alias("count_order")
    )


def avg_order_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order price per customer and month."""
    avg_price = measures.avg_order_price().cast(AVERAGE_PRICE)
    return _aggregate_by_customer_month(
        spark, folder, avg_price.alias("avg_price_order")
    )


def median_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median order completion time in days per customer and month."""
    median = measures.median_completion_days()
    return _aggregate_by_customer_month(
        spark, folder, median.alias("median_time_order_completed")
    )


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders in each status per customer and month."""
    return _aggregate_by_customer_month(spark, folder, *measures.status_counts())


def cast_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the unrounded fee and average price per customer and month to the report's types."""
    unrounded_df = _aggregate_by_customer_month(
        spark,
        folder,
        (measures.total_spend() * F.lit(measures.PLATFORM_FEE_RATE)).alias(
            "platform_money"
        ),
        measures.avg_order_price().alias("avg_price_order"),
    )
    return columns.cast_to_schema(
        unrounded_df, StructType([CUSTOMER_REPORT[c] for c in unrounded_df.columns])
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per customer and product category."""
    return customers.category_counts(Star.open(spark, folder))


def craftsman_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per customer and craftsman."""
    return customers.craftsman_counts(Star.open(spark, folder))


def top_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's favourite craftsman and the number of orders placed with them."""
    sort_order = [F.desc("count_craftsman_orders"), "craftsman_id"]
    return ranking.top_per_group(
        craftsman_counts(spark, folder), CUSTOMER_KEY, sort_order
    )


def attach_favourites(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's monthly spend with their all-time favourite category and craftsman."""
    star = Star.open(spark, folder)
    monthly_df = customers.compute_monthly_metrics(star, CUSTOMER_KEY)
    matched_df = monthly_df.join(star[CUSTOMERS], "customer_id", "left_semi")
    return matched_df.select(
        *REPORT_KEY, "customer_money", "top_product_category", "top_craftsman_id"
    )


def order_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full report sorted by month, then by customer."""
    return customers.customer_report(Star.open(spark, folder)).orderBy(
        period_sort_order()
    )


def _select_per_order(spark: SparkSession, folder: str, *values: Column) -> DataFrame:
    return Star.open(spark, folder).orders.select("order_id", *values)


def _aggregate_by_customer_month(
    spark: SparkSession, folder: str, *values: Column
) -> DataFrame:
    return customers.aggregate_by_customer(
        Star.open(spark, folder), REPORT_KEY, *values
    )
