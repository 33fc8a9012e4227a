"""Check a stored mart against the warehouse that feeds it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import LAST_REFRESH
from starloom.plans.mart.refresh import ReportMart
from starloom.plans.warehouse.star import Star
from starloom.schemas import CUSTOMER_REPORT
from starloom.storage.scratch import new_work_path


def find_mart_drift(mart: ReportMart, star: Star) -> DataFrame:
    """Return the keys where a mart differs from the valid rows of a full rebuild.

    Each row is labeled ``missing``, ``extra`` or ``stale``; ``stale_columns`` lists what differs.
    Right after a refresh, any drift in a monthly mart indicates that warehouse rows were updated
    or deleted without a new load timestamp.
    """
    grain = mart.grain()
    key = list(grain.key)
    value_columns = [name for name in CUSTOMER_REPORT.fieldNames() if name not in key]
    valid_rows = grain.compute(star).dropna(subset=grain.table.required)
    expected = valid_rows.select(*key, F.struct(*value_columns).alias("fresh"))
    actual = mart.rows().select(*key, F.struct(*value_columns).alias("stored"))

    stale_columns = [
        F.when(~F.equal_null(f"stored.{name}", f"fresh.{name}"), name)
        for name in value_columns
    ]
    finding = F.when(F.isnull("stored"), "missing").when(F.isnull("fresh"), "extra")
    return (
        actual.join(expected, key, "full")
        .where(~F.equal_null("stored", "fresh"))
        .select(
            *key,
            finding.otherwise("stale").alias("finding"),
            F.when(finding.isNull(), F.concat_ws(",", *stale_columns)).alias(
                "stale_columns"
            ),
        )
    )


def check_mart_drift(
    spark: SparkSession, folder: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build a temporary mart as of ``last_refresh`` and return its drift from the warehouse."""
    star = Star.open(spark, folder)
    mart = ReportMart(spark, new_work_path(spark))
    mart.refresh(star, last_refresh)
    return find_mart_drift(mart, star)
