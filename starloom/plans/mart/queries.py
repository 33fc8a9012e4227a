"""Predefined dry runs of the mart refresh. The source tables in ``folder`` are not modified.

Each runs the real job against a mart in a scratch directory and returns the stored result. If a
refresh needs an existing mart, one is first built as of ``last_refresh``.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import (
    ACTIVE_SINCE,
    EXTRACT_TIME,
    LAST_REFRESH,
    MONTHLY_REFRESHES,
)
from starloom.functions.dates import to_utc
from starloom.functions.nulls import sum_or_zero
from starloom.operators.joins import cross_join_totals, union_all
from starloom.operators.merge import INSERTED, KEPT, UPDATED
from starloom.plans.erasure import (
    PERSONAL_COLUMNS,
    anonymise_customers,
    find_inactive_customers,
)
from starloom.plans.mart import delta
from starloom.plans.mart.model import (
    LOAD_LOG,
    MONTHLY,
    REJECTED_ROWS,
    REPORT_TABLE,
    SNAPSHOT,
)
from starloom.plans.mart.refresh import ReportMart
from starloom.plans.views import query_favourite_craftsmen, register_views
from starloom.plans.warehouse.model import CRAFTSMEN, CUSTOMERS, PRODUCTS
from starloom.plans.warehouse.star import Star
from starloom.plans.warehouse.store import Warehouse
from starloom.storage.scratch import new_work_path
from starloom.storage.store import Snapshot


def build_report_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the mart and its load log, run a full refresh and return the mart rows."""
    star = Star.open(spark, folder)
    mart = ReportMart(spark, new_work_path(spark)).reset()
    mart.refresh(star, _get_run_ts_covering_all_rows(star))
    return mart.rows()


def refresh_report(
    spark: SparkSession, folder: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Refresh an existing mart and return its rows, each labelled with its merge ``action``."""
    star = Star.open(spark, folder)
    mart = ReportMart(spark, new_work_path(spark)).reset(MONTHLY)
    mart.refresh(star, last_refresh)
    before_df = mart.rows().select("id", F.col("count_order").alias("orders_before"))
    mart.refresh(star, _get_run_ts_covering_all_rows(star))

    # The first refresh excluded orders that changed after it, so updated rows have a higher count.
    action = (
        F.when(F.isnull("orders_before"), INSERTED)
        .when(F.col("count_order") > F.col("orders_before"), UPDATED)
        .otherwise(KEPT)
    )
    return (
        mart.rows()
        .join(before_df, "id", "left")
        .withColumn("action", action)
        .drop("orders_before")
    )


def refresh_report_restart(
    spark: SparkSession, folder: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Simulate a failure between publishing the mart and its load log, then rerun the refresh.

    Returns the mart rows, with the final load log row count in ``log_rows``.
    """
    star = Star.open(spark, folder)
    locations = new_work_path(spark), new_work_path(spark)
    interrupted_mart = ReportMart(spark, *locations).reset()
    interrupted_mart.refresh(star, last_refresh)
    run_ts = _get_run_ts_covering_all_rows(star)
    interrupted_mart.prepare_refresh(star, run_ts).mart_draft.publish()

    restarted_mart = ReportMart(spark, *locations)
    restarted_mart.refresh(star, run_ts)
    return restarted_mart.rows().withColumn(
        "log_rows", F.lit(restarted_mart.log().count()).cast("long")
    )


def refresh_report_series(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = MONTHLY_REFRESHES
) -> DataFrame:
    """Refresh at each of ``run_times`` and return the load log with each run's metrics."""
    star = Star.open(spark, folder)
    mart = ReportMart(spark, new_work_path(spark)).reset()
    runs = [(run_ts, mart.refresh(star, run_ts)) for run_ts in run_times]
    run_metrics = [
        F.struct(
            F.lit(to_utc(run_ts).date()).alias("run_date"),
            F.lit(summary.mark_date).alias("mark_date"),
            F.lit(summary.delta_orders).cast("long").alias("delta_orders"),
            F.lit(summary.delta_keys).cast("long").alias("delta_keys"),
        )
        for run_ts, summary in runs
    ]
    log_entry_metrics = F.element_at(F.array(*run_metrics), F.col("id").cast("int"))
    return (
        mart.log()
        .withColumn("run", log_entry_metrics)
        .select("id", "run.*", "load_dttm")
    )


def refresh_customer_snapshot(
    spark: SparkSession, folder: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Refresh a customer-grain mart and return its rows with their previous report period."""
    star = Star.open(spark, folder)
    mart = ReportMart(spark, new_work_path(spark)).reset(SNAPSHOT)
    mart.refresh(star, last_refresh)
    before_df = mart.rows().select(
        "id", F.col("report_period").alias("old_report_period")
    )
    mart.refresh(star, _get_run_ts_covering_all_rows(star))
    return mart.rows().join(before_df, "id", "left")


def publish_refresh_atomically(
    spark: SparkSession, folder: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Simulate a crash just before a refresh is published and summarise what readers see.

    Returns one row per stage. The failed refresh writes all of its files, but readers see no change
    to the mart, quarantine or load log. The next run updates all three atomically.
    """
    star = Star.open(spark, folder)
    mart = ReportMart(spark, new_work_path(spark)).reset()
    mart.refresh(star, last_refresh)
    run_ts = _get_run_ts_covering_all_rows(star)

    snapshots = {"before": mart.store.snapshot()}
    mart.prepare_refresh(star, run_ts)
    snapshots["after_crash"] = mart.store.snapshot()
    mart.refresh(star, run_ts)
    snapshots["after_publish"] = mart.store.snapshot()
    return union_all(
        _summarise_snapshot(stage, snapshot) for stage, snapshot in snapshots.items()
    )


def query_warehouse_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema and a full mart, register temp views and query favourite craftsmen."""
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    star = warehouse.star()
    mart = ReportMart(spark, new_work_path(spark)).reset()
    mart.refresh(star, _get_run_ts_covering_all_rows(star))
    register_views(spark, warehouse.location, mart.store.location)
    return query_favourite_craftsmen(spark)


def anonymise_inactive_customers(
    spark: SparkSession, folder: str, active_since: date = ACTIVE_SINCE
) -> DataFrame:
    """Build a mart, anonymise inactive customers and return all stored customers.

    Each row includes the customer's mart row count and total spend. ``stale_rows`` counts their
    mart and quarantine rows whose personal data differs from the customer dimension.
    """
    warehouse = Warehouse(spark, new_work_path(spark)).adopt(folder)
    source_star = warehouse.star()
    mart = ReportMart(spark, new_work_path(spark)).reset()
    last_load_ts = _get_run_ts_covering_all_rows(source_star)
    mart.refresh(source_star, last_load_ts)
    locations = warehouse.location, mart.store.location
    anonymise_customers(
        spark, *locations, active_since, last_load_ts + timedelta(seconds=1)
    )

    star = warehouse.star()
    personal_data = F.struct(*PERSONAL_COLUMNS)
    in_mart = F.isnotnull("id")
    report_df = union_all(
        [mart.rows(), mart.rejected_rows()], fill_missing=True
    ).select("customer_id", "id", "customer_money", personal_data.alias("shown"))
    inactive_df = find_inactive_customers(star, active_since).withColumn(
        "listed", F.lit(True)
    )
    return (
        star[CUSTOMERS]
        .join(inactive_df, "customer_id", "left")
        .join(report_df, "customer_id", "left")
        .groupBy(*CUSTOMERS.table.columns, F.isnotnull("listed").alias("inactive"))
        .agg(
            F.count_if(in_mart).alias("mart_rows"),
            sum_or_zero("customer_money", in_mart).alias("mart_money"),
            F.count_if(F.col("shown") != personal_data).alias("stale_rows"),
        )
    )


def order_delta(
    spark: SparkSession, folder: str, watermark: datetime = LAST_REFRESH
) -> DataFrame:
    """Return orders changed since the watermark, flagging previously reported customers."""
    customer_columns = (
        "customer_name",
        "customer_address",
        "customer_birthday",
        "customer_email",
    )
    star = Star.open(spark, folder)
    return delta.order_delta(
        star, watermark, *customer_columns, "product_price", "product_type"
    ).select(
        "order_id",
        "customer_id",
        *customer_columns,
        "product_id",
        "product_price",
        "product_type",
        "diff_order_date",
        "order_status",
        "report_period",
        "exist_customer_id",
        "craftsman_id",
        CRAFTSMEN.stamp,
        F.col(CUSTOMERS.stamp).alias("customers_load_dttm"),
        F.col(PRODUCTS.stamp).alias("products_load_dttm"),
    )


def changed_report_keys(
    spark: SparkSession, folder: str, watermark: datetime = LAST_REFRESH
) -> DataFrame:
    """Return the customer-months the next refresh must recompute and which tables changed."""
    return delta.changed_report_keys(Star.open(spark, folder), watermark)


def _get_run_ts_covering_all_rows(star: Star) -> datetime:
    """Return the earliest run timestamp at which a refresh includes every row of ``star``."""
    return star.last_load_time() or EXTRACT_TIME


def _summarise_snapshot(stage: str, snapshot: Snapshot) -> DataFrame:
    totals_df = cross_join_totals(
        snapshot.read(REPORT_TABLE).agg(
            F.count("*").alias("mart_rows"),
            F.sum("count_order").alias("mart_orders"),
            F.sum("customer_money").alias("mart_money"),
        ),
        snapshot.read(REJECTED_ROWS).agg(F.count("*").alias("rejected_rows")),
        snapshot.read(LOAD_LOG).agg(
            F.count("*").alias("log_rows"), F.max("load_dttm").alias("mark_date")
        ),
    )
    version = F.lit(snapshot.version).alias("version")
    return totals_df.select(F.lit(stage).alias("moment"), version, "*")
