"""Detect warehouse changes since a watermark, and the report rows they affect."""

from datetime import datetime
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal, report_period
from starloom.operators.joins import Lookup, union_all
from starloom.operators.skew import is_small
from starloom.plans.report.customers import (
    CUSTOMER_KEY,
    REPORT_KEY,
    aggregate_by_customer,
)
from starloom.plans.warehouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
)
from starloom.plans.warehouse.star import Star, orders_with_load_timestamps
from starloom.storage.scratch import materialize


def changed_since(star: Star, watermark: datetime, *columns: str) -> DataFrame:
    """Return timestamped orders whose fact or dimension rows were written after ``watermark``."""
    orders = orders_with_load_timestamps(
        _prefilter_changed_orders(star, watermark), *columns
    )
    return orders.where(_is_after_watermark("changed_at", watermark))


def flag_existing(star: Star, orders: DataFrame, reported: DataFrame) -> DataFrame:
    """Add ``exist_customer_id``: the order's customer id if it is in ``reported``, else null."""
    existing_ids = reported.select("customer_id").distinct()
    flagged = existing_ids.withColumn("exist_customer_id", F.col("customer_id"))
    return star.look_up(orders, Lookup(flagged, CUSTOMER_KEY, "left"))


def split_new_existing(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged orders into those of new customers and those of already reported customers."""
    is_new = F.isnull("exist_customer_id")
    return flagged.where(is_new), flagged.where(~is_new)


def order_delta(star: Star, watermark: datetime, *columns: str) -> DataFrame:
    """Return changed orders, flagged by whether their customer was reported as of ``watermark``."""
    reported = aggregate_by_customer(star.as_of(watermark), CUSTOMER_KEY, F.count("*"))
    return flag_existing(star, changed_since(star, watermark, *columns), reported)


def restrict_to_keys(star: Star, keys: DataFrame) -> DataFrame:
    """Filter orders to exactly the given customers or customer-months."""
    orders = star.orders.withColumn("report_period", report_period())
    key_lookup = Lookup(keys, keys.columns, "left_semi", nulls_match=True)
    return star.look_up(orders, key_lookup).select(ORDERS.table.columns)


def changed_report_keys(star: Star, watermark: datetime) -> DataFrame:
    """Return the customer-months that have a changed order, with change counts per source table.

    ``is_new`` is true if all of the month's orders are changed, so no earlier refresh saw any.
    """
    change_counts = [
        F.count_if(_is_after_watermark(entity.stamp, watermark)).alias(
            f"by_{entity.name}"
        )
        for entity in (ORDERS, CUSTOMERS, CRAFTSMEN, PRODUCTS)
    ]
    return (
        orders_with_load_timestamps(star)
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("count_order"),
            F.count_if(_is_after_watermark("changed_at", watermark)).alias(
                "changed_orders"
            ),
            *change_counts,
        )
        .where("changed_orders > 0")
        .withColumn("is_new", F.col("changed_orders") == F.col("count_order"))
    )


def _is_after_watermark(timestamp_column: str, watermark: datetime) -> Column:
    return F.col(timestamp_column) > timestamp_literal(watermark)


def _prefilter_changed_orders(star: Star, watermark: datetime) -> Star:
    """Filter out unchanged orders during the scan, where that avoids reading or shuffling them.

    Spark cannot push a predicate on four tables below their join. If no dimension has changed, the
    orders' own load timestamp suffices, and files with no newer rows are skipped. Otherwise the
    changed ids are usually few, and can then be broadcast even when the dimensions cannot.
    """
    is_changed = _is_after_watermark("load_dttm", watermark)
    ids = {
        d.id_column: star[d].where(is_changed).select(d.id_column) for d in DIMENSIONS
    }
    counts = union_all(ids.values(), fill_missing=True).agg(*map(F.count, ids)).first()
    if not any(counts):
        return star.where(is_changed)
    if all(is_small(star[d].select(d.id_column, "load_dttm")) for d in DIMENSIONS):
        return star
    orders = star.orders
    for id_column in compress(ids, counts):
        if not is_small(changed_ids := materialize(ids[id_column])):
            return star
        flag = f"{id_column}_changed"
        orders = orders.join(
            changed_ids.withColumn(flag, F.lit(True)), id_column, "left"
        )
        is_changed |= F.col(flag)
    return star.narrowed_to(orders.where(is_changed))
