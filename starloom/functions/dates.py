"""Helpers for periods, durations, ages and load timestamps, independent of session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_period(day: Column | str = "order_created_date") -> Column:
    """Format a date as its year and month, e.g. ``2024-03``."""
    return F.date_format(day, "yyyy-MM")


def in_periods(
    periods: Iterable[str | None], day: str = "order_created_date"
) -> Column:
    """Check whether a date's ``report_period`` is in ``periods``.

    Uses date ranges so that predicate pushdown can skip Parquet files.
    """
    predicates = [
        (
            f"{day} BETWEEN DATE '{period}' AND last_day('{period}')"
            if period
            else f"{day} IS NULL"
        )
        for period in periods
    ]
    return F.expr(" OR ".join(predicates) or "false")


def month_number(day: Column | str = "order_created_date") -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def completion_days(
    completion_date: Column | str = "order_completion_date",
    created_date: Column | str = "order_created_date",
) -> Column:
    """Return days from creation to completion: null if a date is null, negative if reversed."""
    return F.datediff(completion_date, created_date)


def customer_age(birthday: Column | str, as_of: date) -> Column:
    """Return the age in whole years at ``as_of``, negative for a future ``birthday``.

    A 29 February birthday falls on 1 March in non-leap years.
    """

    def to_yyyymmdd(day: Column | str) -> Column:
        return (
            F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
        )

    return ((to_yyyymmdd(F.lit(as_of)) - to_yyyymmdd(birthday)) / 10_000).cast("int")


def latest_timestamp(*timestamps: Column | str) -> Column:
    """Return the latest of the given timestamps, ignoring nulls."""
    return F.greatest(*timestamps, F.lit(None))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. Midnight counts as the start of the day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(to_utc(timestamp))


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_utc_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)
