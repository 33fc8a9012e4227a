"""The mart's table definitions and its two supported grains."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.plans.report.customers import (
    CUSTOMER_KEY,
    REPORT_KEY,
    customer_report,
    customer_snapshot,
)
from starloom.schemas import BIGINT, CUSTOMER_REPORT, DATE, TEXT, fields
from starloom.storage.table import Table

# Only the median is nullable, because a month may have no completed orders.
REQUIRED_COLUMNS = tuple(
    name
    for name in CUSTOMER_REPORT.fieldNames()
    if name != "median_time_order_completed"
)

REPORT_TABLE = Table(
    "customer_report_mart",
    StructType(fields(id=BIGINT) + CUSTOMER_REPORT.fields),
    id_column="id",
    required=REQUIRED_COLUMNS,
    partition=lambda: F.col("report_period"),
)
REJECTED_ROWS = Table(
    "rejected_report_rows",
    StructType(CUSTOMER_REPORT.fields + fields(missing_columns=TEXT)),
    partition=REPORT_TABLE.partition,
)
LOAD_LOG = Table(
    "load_log", StructType(fields(id=BIGINT, load_dttm=DATE)), "id", ("load_dttm",)
)


@dataclass(frozen=True)
class Grain:
    """What a mart row represents, and how to compute it from a star schema, optionally ``traced``.

    When a recomputed row is incomplete and is quarantined, the existing row is deleted from the
    mart unless ``keeps_last_good_row`` is set.
    """

    name: str
    table: Table
    key: tuple[str, ...]
    compute: Callable[..., DataFrame]
    keeps_last_good_row: bool = False

    @property
    def quarantine(self) -> Table:
        """The quarantine table for incomplete rows, partitioned the same way as the mart."""
        return replace(REJECTED_ROWS, partition=self.table.partition)


MONTHLY = Grain("monthly", REPORT_TABLE, REPORT_KEY, customer_report)

# A snapshot row tracks the customer's latest month, so its table is not partitioned by month.
SNAPSHOT = Grain(
    "snapshot",
    replace(REPORT_TABLE, partition=None),
    CUSTOMER_KEY,
    customer_snapshot,
    keeps_last_good_row=True,
)

GRAINS = {grain.name: grain for grain in (MONTHLY, SNAPSHOT)}
