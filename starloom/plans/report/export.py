"""Export the customer report for consumers outside the warehouse."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import ConcurrentWriteError
from starloom.operators.skew import repartition_for_write
from starloom.schemas import CUSTOMER_REPORT
from starloom.storage.files import HadoopFileSystem

_CURRENT_EXPORT_DIR = "customer_report"


def period_sort_order() -> list[Column]:
    """Return the report's sort order: by month with nulls last, then by customer."""
    return [F.asc_nulls_last("report_period"), F.asc("customer_id")]


def export_report(report_df: DataFrame, location: str) -> str:
    """Write the report as Parquet, partitioned by ``report_period``, each file sorted by customer.

    Returns the fixed output path ``<location>/customer_report``, which any Parquet reader can open.
    The export is staged and moved there only once complete. The previous export is archived
    under ``<location>/_earlier``, so nothing is deleted.
    """
    fs = HadoopFileSystem(report_df.sparkSession, location)
    current_path = f"{location}/{_CURRENT_EXPORT_DIR}"
    export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
    partitioned_df = repartition_for_write(report_df, "report_period")
    sorted_df = partitioned_df.sortWithinPartitions("report_period", "customer_id")
    sorted_df.write.partitionBy("report_period").parquet(
        f"{location}/_unfinished/{export_id}"
    )
    if fs.exists(current_path):
        fs.move(current_path, f"{location}/_earlier/until-{export_id}")
    if not fs.move(f"{location}/_unfinished/{export_id}", current_path):
        raise ConcurrentWriteError(f"another job is exporting to {location}")
    return fs.qualified(current_path)


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest export from ``location``."""
    return spark.read.schema(CUSTOMER_REPORT).parquet(
        f"{location}/{_CURRENT_EXPORT_DIR}"
    )
