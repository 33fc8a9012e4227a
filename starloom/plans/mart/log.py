"""The load log: one row per refresh, whose date is the watermark for the next refresh."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import to_utc, latest_timestamp, to_utc_date
from starloom.functions.nulls import default_if_null
from starloom.plans.mart.model import LOAD_LOG
from starloom.plans.warehouse.star import DIMENSION_TIMESTAMP_COLUMNS
from starloom.storage.store import Draft

# The watermark used when the log is empty. It predates every load.
INITIAL_WATERMARK = date(1900, 1, 1)


def create_load_log(draft: Draft) -> None:
    """Drop the load log and recreate it empty."""
    draft.recreate(LOAD_LOG)


def read_watermark(load_log: DataFrame) -> DataFrame:
    """Return one row with the latest logged date, ``mark_date``.

    The watermark is midnight UTC on that date.
    """
    return load_log.agg(
        default_if_null(F.max("load_dttm"), INITIAL_WATERMARK).alias("mark_date")
    )


def next_watermark(run_ts: datetime) -> Column:
    """Aggregate a delta to the next watermark: its latest dimension load date, else the run date.

    Midnight on that date is never after the run, so the next refresh may reprocess rows but never
    misses any.
    """
    max_load_ts = F.max(latest_timestamp(*DIMENSION_TIMESTAMP_COLUMNS))
    return default_if_null(to_utc_date(max_load_ts), to_utc(run_ts).date())


def log_load(draft: Draft, watermark_date: date) -> int:
    """Append a log entry and return its id. The log is tiny, so it is kept in one directory."""
    entry_id = draft.last_id(LOAD_LOG) + 1
    entry = draft.store.spark.range(entry_id, entry_id + 1, numPartitions=1)
    draft.reserve_ids(LOAD_LOG, 1)
    entries = draft.read(LOAD_LOG).unionByName(
        entry.withColumn("load_dttm", F.lit(watermark_date))
    )
    draft.replace(LOAD_LOG, entries.coalesce(1))
    return entry_id
