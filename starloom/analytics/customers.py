"""Customer spend, retention, basket and address reports, built from the tables in ``folder``."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_number, report_period
from starloom.functions.nulls import default_if_null, sum_or_zero
from starloom.operators.joins import union_all
from starloom.operators.numbering import add_running_totals
from starloom.plans.report.customers import (
    CUSTOMER_KEY,
    REPORT_KEY,
    aggregate_by_customer,
)
from starloom.plans.warehouse.model import CUSTOMERS, PRODUCTS
from starloom.plans.warehouse.star import Star, star_join
from starloom.schemas import MONEY_TOTAL
from starloom.sources.systems import SYSTEMS
from starloom.sources.tables import read_table
from starloom.storage.scratch import materialize


def customer_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer spend with prior-month, rolling three-month and cumulative totals."""
    monthly_spend = aggregate_by_customer(
        Star.open(spark, folder),
        REPORT_KEY,
        sum_or_zero("product_price").alias("customer_money"),
        month_number(F.max("order_created_date")).alias("month"),
    ).dropna(subset="report_period")
    window = Window.partitionBy("customer_id").orderBy("month")

    def sum_spend(start: int, end: int) -> Column:
        total = F.sum("customer_money").over(window.rangeBetween(start, end))
        return default_if_null(total, 0).cast(MONEY_TOTAL)

    return monthly_spend.select(
        *REPORT_KEY,
        "customer_money",
        sum_spend(-1, -1).alias("previous_money"),
        sum_spend(-2, 0).alias("three_month_money"),
        sum_spend(Window.unboundedPreceding, 0).alias("lifetime_money"),
        (F.col("month") - F.lag("month").over(window)).alias("months_since_last"),
    )


def customer_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by lifetime spend and add the cumulative share of revenue."""
    lifetime_spend = aggregate_by_customer(
        Star.open(spark, folder),
        CUSTOMER_KEY,
        sum_or_zero("product_price").alias("customer_money"),
    )
    spend = F.col("customer_money")
    ranked = add_running_totals(
        lifetime_spend,
        [],
        [spend.desc(), "customer_id"],
        {"place": F.lit(1), "running_money": spend},
    )
    grand_total = ranked.agg(F.sum(spend).cast("double")).first()[0]
    running_total = F.col("running_money")
    return ranked.withColumns(
        {
            "running_money": running_total.cast(MONEY_TOTAL),
            "running_share": F.try_divide(
                running_total.cast("double"), F.lit(grand_total)
            ),
        }
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    active_months = (
        Star.open(spark, folder)
        .orders.dropna(subset="order_created_date")
        .groupBy("customer_id", F.trunc("order_created_date", "month").alias("month"))
        .count()
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = active_months.groupBy("first_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("count").alias("count_order")
    )
    # Every member is active in the first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return cohorts.select(
        report_period("first_month").alias("cohort"),
        (month_number("month") - month_number("first_month")).alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "count_order",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def frequent_category_sets(
    spark: SparkSession, folder: str, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find category itemsets that occur in at least ``min_support`` of customer-month baskets."""
    orders = star_join(Star.open(spark, folder), "product_type", dimensions=[PRODUCTS])
    # Basket size is bounded by the small number of categories, regardless of order volume.
    baskets = materialize(
        orders.dropna(subset=["order_created_date", "product_type"])
        .groupBy(*REPORT_KEY)
        .agg(F.collect_set("product_type").alias("items"))
        .select("items")
    )
    num_baskets = baskets.count()
    # Subtract half a basket so floating-point error cannot drop itemsets exactly at the threshold.
    adjusted_support = max(math.ceil(min_support * num_baskets) - 0.5, 0) / max(
        num_baskets, 1
    )
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets)
        .freqItemsets.select(
            F.array_join(F.sort_array("items"), "|").alias("categories"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / num_baskets).alias("support"),
        )
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 address history per customer, with version numbers and validity dates.

    The dimension overwrites addresses, but some sources record the address on every order.
    """
    columns = [*CUSTOMERS.key, "customer_address", "order_created_date"]
    tables = [
        system.orders
        for system in SYSTEMS
        if "customer_address" in system.orders.columns
    ]
    daily_addresses = (
        union_all(read_table(spark, folder, table).select(columns) for table in tables)
        .dropna()
        .groupBy(*CUSTOMERS.key, F.col("order_created_date").alias("valid_from"))
        .agg(F.max("customer_address").alias("customer_address"))
    )
    # Each window partition has at most one row per day, regardless of order volume.
    window = Window.partitionBy(*CUSTOMERS.key).orderBy("valid_from")
    address_changed = ~F.equal_null(
        "customer_address", F.lag("customer_address").over(window)
    )
    return (
        daily_addresses.withColumn("moved", address_changed)
        .where("moved")
        .select(
            *CUSTOMERS.key,
            F.row_number().over(window).alias("version"),
            "customer_address",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )
