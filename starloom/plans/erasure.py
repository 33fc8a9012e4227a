"""Anonymise long-inactive customers while preserving their orders and all totals."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.operators.joins import Lookup, join_lookups
from starloom.plans.mart.refresh import ReportMart
from starloom.plans.warehouse.model import CUSTOMERS
from starloom.plans.warehouse.star import Star
from starloom.plans.warehouse.store import Warehouse
from starloom.storage.scratch import materialize, temporary_work
from starloom.storage.store import Draft
from starloom.storage.table import Table

PERSONAL_COLUMNS = (
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
)


def anonymise_customers(
    spark: SparkSession,
    warehouse_location: str,
    mart_location: str,
    active_since: date,
    run_ts: datetime,
) -> dict[str, int]:
    """Mask the personal data of inactive customers and return the updated row count per table.

    This covers ``d_customer``, whose updated rows get ``run_ts``, the mart and its quarantine.
    Nulls stay null, so no row moves between the mart and the quarantine. Rerun after a failure.

    Superseded directories keep the old values until they are expired. The warehouse load's
    quarantine and change log are not modified.
    """
    with temporary_work(spark):
        with Warehouse(spark, warehouse_location).begin() as draft:
            inactive = materialize(
                find_inactive_customers(Star.published(draft), active_since)
            )
            erased_count = _erase_personal_data(
                draft, CUSTOMERS.table, inactive, load_dttm=timestamp_literal(run_ts)
            )
        mart = ReportMart(spark, mart_location)
        grain = mart.grain()
        counts = {CUSTOMERS.table.name: erased_count}
        with mart.store.begin() as draft:
            for table in (grain.table, grain.quarantine):
                counts[table.name] = _erase_personal_data(draft, table, inactive)
        return counts


def find_inactive_customers(star: Star, active_since: date) -> DataFrame:
    """Return the ids of customers with no order, of any status, on or after ``active_since``."""
    recent_orders = star.orders.where(
        F.col("order_created_date") >= F.lit(active_since)
    )
    active_ids = recent_orders.select("customer_id").distinct()
    return (
        star[CUSTOMERS]
        .select("customer_id")
        .join(active_ids, "customer_id", "left_anti")
    )


def _erase_personal_data(
    draft: Draft, table: Table, customers: DataFrame, **updates: Column
) -> int:
    """Rewrite the partitions that still hold personal data of ``customers``."""
    masked_email = F.concat(F.lit("erased-"), F.col("customer_id").cast("string"))
    placeholders = zip(
        PERSONAL_COLUMNS, ["erased", "erased", date(1900, 1, 1), masked_email]
    )
    masks = {name: F.when(F.isnotnull(name), value) for name, value in placeholders}
    has_pii = F.greatest(*[~F.equal_null(name, value) for name, value in masks.items()])
    lookup = Lookup(
        customers.withColumn("listed", F.lit(True)), ["customer_id"], "left"
    )
    needs_mask = F.col("listed") & has_pii

    flagged = join_lookups(draft.read(table), [lookup])
    counts = dict(
        flagged.where(needs_mask).groupBy(table.partition_label()).count().collect()
    )
    if counts:
        values = {
            c: F.when(needs_mask, new).otherwise(F.col(c))
            for c, new in (masks | updates).items()
        }
        masked = join_lookups(draft.read(table, counts), [lookup]).withColumns(values)
        draft.replace(table, masked, counts)
    return sum(counts.values())
