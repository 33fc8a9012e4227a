"""Run individual refresh stages on ``folder`` to preview the refresh after ``watermark``.

Stages that need the mart read it from the ``mart`` location. If none is given, a mart is first
built in a scratch directory by a refresh as of the watermark.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import EXTRACT_TIME, LAST_REFRESH
from starloom.functions import nulls
from starloom.functions.dates import to_utc, timestamp_literal, start_of_utc_day
from starloom.operators.joins import union_all
from starloom.plans.mart import delta, log
from starloom.plans.mart.model import LOAD_LOG, REQUIRED_COLUMNS
from starloom.plans.mart.refresh import ReportMart
from starloom.plans.report.customers import REPORT_KEY, customer_report
from starloom.plans.warehouse.model import ENTITIES
from starloom.plans.warehouse.star import (
    LOAD_TIMESTAMP_COLUMNS,
    Star,
    orders_with_load_timestamps,
)
from starloom.storage.scratch import materialize, new_work_path
from starloom.storage.store import Store


def latest_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's four load timestamps and the latest of them as ``changed_at``."""
    return orders_with_load_timestamps(Star.open(spark, folder)).select(
        "order_id", *LOAD_TIMESTAMP_COLUMNS, "changed_at"
    )


def default_if_null(
    spark: SparkSession, folder: str, watermark: datetime = LAST_REFRESH
) -> DataFrame:
    """Return each table's latest load timestamp, or the watermark if it has no newer rows."""
    star = Star.open(spark, folder)
    latest_load_ts = nulls.default_if_null(F.max("load_dttm"), to_utc(watermark)).alias(
        "load_dttm"
    )
    return union_all(
        star[entity]
        .where(F.col("load_dttm") > timestamp_literal(watermark))
        .agg(F.lit(entity.table.name).alias("table_name"), latest_load_ts)
        for entity in ENTITIES
    )


def changed_since(
    spark: SparkSession, folder: str, watermark: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the orders changed after the watermark, with their report keys."""
    changed_df = delta.changed_since(Star.open(spark, folder), watermark)
    return changed_df.select("order_id", *REPORT_KEY, "changed_at")


def flag_existing(
    spark: SparkSession,
    folder: str,
    watermark: datetime = LAST_REFRESH,
    mart: str | None = None,
) -> DataFrame:
    """Return the changed orders, with ``exist_customer_id`` set if the customer is in the mart."""
    star = Star.open(spark, folder)
    mart_df = _get_mart_rows(spark, star, watermark, mart)
    flagged_df = delta.flag_existing(
        star, delta.changed_since(star, watermark), mart_df
    )
    return flagged_df.select("order_id", *REPORT_KEY, "exist_customer_id")


def split_new_existing(
    spark: SparkSession,
    folder: str,
    watermark: datetime = LAST_REFRESH,
    mart: str | None = None,
) -> DataFrame:
    """Count changed orders per month, separately for new and existing customers."""
    split_dfs = delta.split_new_existing(flag_existing(spark, folder, watermark, mart))
    return union_all(
        orders_df.groupBy(F.lit(customer_type).alias("customers"), "report_period").agg(
            F.count("*").alias("changed_orders")
        )
        for customer_type, orders_df in zip(("new", "existing"), split_dfs)
    )


def affected_keys(
    spark: SparkSession,
    folder: str,
    watermark: datetime = LAST_REFRESH,
    mart: str | None = None,
) -> DataFrame:
    """Return the ids of customers in the mart who have a changed order."""
    _, existing_df = delta.split_new_existing(
        flag_existing(spark, folder, watermark, mart)
    )
    return existing_df.select("customer_id").distinct()


def restrict_to_keys(
    spark: SparkSession,
    folder: str,
    watermark: datetime = LAST_REFRESH,
    mart: str | None = None,
) -> DataFrame:
    """Return the full order history of the customers in ``affected_keys``."""
    keys_df = materialize(affected_keys(spark, folder, watermark, mart))
    return delta.restrict_to_keys(Star.open(spark, folder), keys_df)


def report_inserts(
    spark: SparkSession,
    folder: str,
    watermark: datetime = LAST_REFRESH,
    mart: str | None = None,
) -> DataFrame:
    """Return complete report rows for changed customer-months that are not yet in the mart."""
    return _recompute_changed_rows(spark, folder, watermark, mart, "left_anti")


def report_updates(
    spark: SparkSession,
    folder: str,
    watermark: datetime = LAST_REFRESH,
    mart: str | None = None,
) -> DataFrame:
    """Return complete, recomputed report rows for changed customer-months already in the mart."""
    return _recompute_changed_rows(spark, folder, watermark, mart, "left_semi")


def next_watermark(
    spark: SparkSession,
    folder: str,
    watermark: datetime = LAST_REFRESH,
    run_ts: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Return the watermark date that a refresh at ``run_ts`` would log."""
    changed_df = delta.changed_since(Star.open(spark, folder).as_of(run_ts), watermark)
    return changed_df.agg(log.next_watermark(run_ts).alias("load_dttm"))


def log_load(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime] = (LAST_REFRESH, EXTRACT_TIME),
) -> DataFrame:
    """Build the load log for refreshes at ``run_times`` without computing the report."""
    store = Store(spark, new_work_path(spark))
    for run_ts in run_times:
        with store.begin() as draft:
            watermark = start_of_utc_day(
                log.read_watermark(draft.read(LOAD_LOG)).first().mark_date
            )
            log.log_load(
                draft,
                next_watermark(spark, folder, watermark, run_ts).first().load_dttm,
            )
    return store.read(LOAD_LOG)


def read_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next refresh's starting watermark from the log built by ``log_load``."""
    return log.read_watermark(log_load(spark, folder))


def _get_mart_rows(
    spark: SparkSession, star: Star, watermark: datetime, location: str | None
) -> DataFrame:
    mart = ReportMart(spark, location or new_work_path(spark))
    if not location:
        mart.refresh(star, watermark)
    return mart.rows()


def _recompute_changed_rows(
    spark: SparkSession,
    folder: str,
    watermark: datetime,
    mart: str | None,
    join_type: str,
) -> DataFrame:
    """Recompute changed keys semi- or anti-joined to the mart, omitting rows due for quarantine."""
    star = Star.open(spark, folder)
    key_columns = list(REPORT_KEY)
    changed_keys_df = (
        delta.changed_since(star, watermark).select(key_columns).distinct()
    )
    keys_df = materialize(
        changed_keys_df.join(
            _get_mart_rows(spark, star, watermark, mart), key_columns, join_type
        )
    )
    report_df = customer_report(star.narrowed_to(delta.restrict_to_keys(star, keys_df)))
    return report_df.dropna(subset=REQUIRED_COLUMNS)
