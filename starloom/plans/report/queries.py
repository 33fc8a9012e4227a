"""Predefined customer report queries over the warehouse tables in ``folder``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.defaults import EXTRACT_DAY
from starloom.operators.numbering import add_row_numbers
from starloom.plans.report import customers
from starloom.plans.report.export import export_report, period_sort_order, read_export
from starloom.plans.warehouse.star import Star
from starloom.schemas import CUSTOMER_REPORT
from starloom.storage.scratch import new_work_path


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend, fee, counts, median completion time and favourites per customer and month."""
    return customers.customer_report(Star.open(spark, folder))


def customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest report row, with their all-time favourites."""
    return customers.customer_snapshot(Star.open(spark, folder))


def rank_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each customer's product categories by order count."""
    return customers.rank_categories(Star.open(spark, folder))


def rank_craftsmen(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each customer's craftsmen by order count."""
    return customers.rank_craftsmen(Star.open(spark, folder))


def avg_customer_age(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the order count and customer age per customer and month."""
    return customers.avg_customer_age(Star.open(spark, folder), as_of)


def export_report_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Export the report by month, read it back and add row numbers in month and customer order."""
    location = new_work_path(spark)
    export_report(customer_report(spark, folder), location)
    numbered_df = add_row_numbers(
        read_export(spark, location), period_sort_order(), "row_position"
    )
    return numbered_df.select("row_position", *CUSTOMER_REPORT.fieldNames())
