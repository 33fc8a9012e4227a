"""Factories for streaming jobs over the tables in ``folder``. Run a job with ``start(store)``."""

from pyspark.sql import SparkSession

from starloom.plans.warehouse.model import ORDERS, PRODUCTS
from starloom.plans.warehouse.star import Star
from starloom.sources.systems import SRC1_ORDERS, SRC2, SRC3_ORDERS, SYSTEMS
from starloom.sources.tables import folder_reader
from starloom.streaming.batches import StreamJob, read_stream
from starloom.streaming.monitors import load_activity_job, order_status_job, revenue_job
from starloom.streaming.staging import catalogue_join_job, staging_job
from starloom.streaming.warehouse import load_job, report_job


def staging(spark: SparkSession, folder: str) -> StreamJob:
    """Stage the order streams of all four source systems, using static lookup tables."""
    order_streams = {
        system: read_stream(spark, folder, system.orders) for system in SYSTEMS
    }
    return staging_job(order_streams, folder_reader(spark, folder))


def catalogue_join(spark: SparkSession, folder: str) -> StreamJob:
    """Join the two-table source's order stream to its catalogue stream."""
    return catalogue_join_job(
        *[read_stream(spark, folder, table) for table in SRC2.tables]
    )


def load(spark: SparkSession, folder: str, *buckets: int) -> StreamJob:
    """Load the warehouse from the wide source's stream, passing bucket counts to ``load_job``."""
    return load_job(read_stream(spark, folder, SRC1_ORDERS), *buckets)


def report(spark: SparkSession, folder: str) -> StreamJob:
    """Maintain a monthly data mart from the warehouse order stream and static dimensions."""
    return report_job(
        read_stream(spark, folder, ORDERS.table), Star.open(spark, folder)
    )


def revenue(spark: SparkSession, folder: str) -> StreamJob:
    """Maintain monthly totals from the warehouse order stream and a static product dimension."""
    return revenue_job(
        read_stream(spark, folder, ORDERS.table), Star.open(spark, folder)[PRODUCTS]
    )


def load_activity(spark: SparkSession, folder: str) -> StreamJob:
    """Monitor load timestamps in the warehouse order stream."""
    return load_activity_job(read_stream(spark, folder, ORDERS.table))


def order_status(spark: SparkSession, folder: str) -> StreamJob:
    """Track order statuses in the three-table source's order stream."""
    return order_status_job(read_stream(spark, folder, SRC3_ORDERS))


JOBS = (staging, catalogue_join, load, report, revenue, load_activity, order_status)
