"""Data quality checks for the warehouse tables in ``folder`` and the report built from them."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.errors import ConstraintError
from starloom.functions.dates import completion_days, report_period
from starloom.functions.measures import PLATFORM_FEE_RATE, STATUSES
from starloom.functions.nulls import any_null, sum_or_zero
from starloom.operators.constraints import find_missing_values
from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.operators.numbering import add_row_numbers
from starloom.plans.mart.model import REQUIRED_COLUMNS
from starloom.plans.mart.refresh import ReportMart
from starloom.plans.report.customers import REPORT_KEY, customer_report
from starloom.plans.warehouse.model import (
    DIMENSIONS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from starloom.plans.warehouse.star import Star
from starloom.schemas import MONEY_TOTAL
from starloom.storage.scratch import new_work_path


def check_star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Return integrity violations, one per warehouse row and violated rule.

    The load and report assume these rules, but nothing enforces them: natural keys are non-null and
    unique, and each order has matching dimension rows, a known status and chronological dates.
    """
    star = Star.open(spark, folder)
    key_violations = [_find_key_violations(star[entity], entity) for entity in ENTITIES]
    return union_all([*key_violations, _find_order_violations(star)])


def check_report_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Try writing the full customer report to a temporary mart and return NOT NULL violations.

    A refresh quarantines these rows. The result is empty if the report passes validation.
    """
    report = customer_report(Star.open(spark, folder))
    batch = add_row_numbers(report, order_by=(), name="id")
    with suppress(ConstraintError):
        ReportMart(spark, new_work_path(spark)).reset().write_batch(batch)
    return find_missing_values(batch, REQUIRED_COLUMNS, REPORT_KEY)


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders per month that are dropped by the join, quarantined or loaded to the mart.

    ``fee_drift`` is the sum of the rounded per-row fees minus the exact fee on the mart total.
    """
    star = Star.open(spark, folder)
    facts = star.orders.select(
        report_period().alias("report_period"), F.lit(1).alias("facts")
    )
    report = customer_report(star).withColumn("rejected", any_null(REQUIRED_COLUMNS))
    is_rejected = F.col("rejected")
    exact_fee = F.col("mart_money") * F.lit(PLATFORM_FEE_RATE)
    return (
        facts.unionByName(report, allowMissingColumns=True)
        .groupBy("report_period")
        .agg(
            sum_or_zero("facts").alias("fact_orders"),
            (sum_or_zero("facts") - sum_or_zero("count_order")).alias(
                "unjoined_orders"
            ),
            sum_or_zero("count_order", is_rejected).alias("quarantined_orders"),
            sum_or_zero("count_order", ~is_rejected).alias("mart_orders"),
            sum_or_zero("customer_money", is_rejected).alias("quarantined_money"),
            sum_or_zero("customer_money", ~is_rejected).alias("mart_money"),
            sum_or_zero("platform_money", ~is_rejected).alias("mart_fee"),
        )
        .withColumn(
            "fee_drift", (F.col("mart_fee") - exact_fee).cast(DecimalType(25, 3))
        )
    )


def repriced_order_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders stored at multiple prices, and the spend overstated by the later duplicates.

    Price is part of the product key, so an order resent after repricing is treated as new.
    """
    star = Star.open(spark, folder)
    repriced_lookup = Lookup(_find_repriced_products(star[PRODUCTS]), ["product_id"])
    orders = star.look_up(
        star.orders.dropna(subset="order_created_date"), repriced_lookup
    )
    order_key = "customer_id", "craftsman_id", "order_created_date", "product_name"
    first_price = F.min_by("product_price", "order_id")
    return (
        orders.groupBy(*order_key, "first_product_id")
        .agg(
            F.min("order_id").alias("first_order_id"),
            first_price.alias("first_price"),
            F.count("*").alias("count_order"),
            F.count_distinct("product_price").alias("count_prices"),
            (F.sum("product_price") - first_price)
            .cast(MONEY_TOTAL)
            .alias("excess_money"),
        )
        .where("count_prices > 1")
        .select(
            "first_order_id",
            *order_key,
            "first_price",
            "count_order",
            "count_prices",
            "excess_money",
        )
    )


def _find_repriced_products(products: DataFrame) -> DataFrame:
    """Return products listed at multiple prices, with a shared id per name and description."""
    product_key = ["product_name", "product_description"]
    valid_products = products.dropna(subset=PRODUCTS.key)
    repriced = (
        valid_products.groupBy(product_key)
        .agg(
            F.min("product_id").alias("first_product_id"),
            (F.min("product_price") < F.max("product_price")).alias("repriced"),
        )
        .where("repriced")
    )
    return join_lookups(
        valid_products, [Lookup(repriced, product_key)], ["product_id"]
    ).select("product_id", "first_product_id", "product_name", "product_price")


def _find_key_violations(df: DataFrame, entity: Entity) -> DataFrame:
    non_null_key_rows = df.dropna(subset=entity.key)
    duplicate_keys = non_null_key_rows.groupBy(entity.key).count().where("count > 1")
    lookup = Lookup(duplicate_keys, entity.key, "left_semi")
    duplicates = join_lookups(non_null_key_rows, [lookup], [entity.id_column])
    return _find_violations(df, entity, {"null_key": any_null(entity.key)}).unionByName(
        _find_violations(duplicates, entity, {"repeated_key": F.lit(True)})
    )


def _find_order_violations(star: Star) -> DataFrame:
    status = F.col("order_status")
    rules = {
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "negative_duration": completion_days() < 0,
    }
    orders = star.orders
    for dimension in DIMENSIONS:
        match_flag = f"has_{dimension.name}"
        ids = star[dimension].select(dimension.id_column, F.lit(True).alias(match_flag))
        orders = star.look_up(orders, Lookup(ids, [dimension.id_column], "left"))
        rules[f"missing_{dimension.name}"] = F.isnull(match_flag)
    return _find_violations(orders, ORDERS, rules)


def _find_violations(
    df: DataFrame, entity: Entity, rules: dict[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *[F.when(condition, rule) for rule, condition in rules.items()]
    )
    return df.select(
        F.lit(entity.table.name).alias("table_name"),
        F.col(entity.id_column).alias("row_id"),
        F.explode(violated_rules).alias("rule"),
    ).dropna(subset="rule")
