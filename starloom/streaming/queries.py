"""One-off runs of the streaming jobs on the tables in ``input_dir``.

Each function streams its input tables until all available data is processed, writes to a store in
a scratch directory, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.scratch import new_work_path
from starloom.storage.store import Store
from starloom.storage.table import Table
from starloom.streaming import jobs
from starloom.streaming.batches import StreamJob
from starloom.streaming.monitors import LOAD_ACTIVITY, ORDER_STATES, PLATFORM_REVENUE
from starloom.streaming.staging import MATCHED_ORDERS, STAGED_RECORDS


def stream_stage_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct records of the four order streams, enriched from static lookup tables."""
    return _run_and_read_table(spark, jobs.staging(spark, input_dir), STAGED_RECORDS)


def stream_catalogue_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the inner join of the order stream and the catalogue stream."""
    return _run_and_read_table(
        spark, jobs.catalogue_join(spark, input_dir), MATCHED_ORDERS
    )


def stream_order_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the furthest status reached by each order in the three-table source."""
    return _run_and_read_table(spark, jobs.order_status(spark, input_dir), ORDER_STATES)


def stream_platform_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return running monthly totals of orders, spend, fees and status counts."""
    return _run_and_read_table(spark, jobs.revenue(spark, input_dir), PLATFORM_REVENUE)


def stream_load_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of orders loaded per day, and how many belong to an earlier month."""
    return _run_and_read_table(
        spark, jobs.load_activity(spark, input_dir), LOAD_ACTIVITY
    )


def _run_and_read_table(spark: SparkSession, job: StreamJob, table: Table) -> DataFrame:
    return job.catch_up(Store(spark, new_work_path(spark))).read(table)
