"""Aggregate order measures shared by all reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in lifecycle order, as spelled in the source systems.
STATUSES = ("created", "in progress", "delivery", "done")
DONE = STATUSES[-1]
OPEN_STATUSES = STATUSES[:-1]

# The share of a customer's spend that the platform keeps.
PLATFORM_FEE_RATE = Decimal("0.1")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def total_spend(price: Column | str = "product_price") -> Column:
    """Sum the prices before the platform fee. Return null if no order has a price."""
    return F.sum(price)


def platform_fee(spend: Column, rate: Decimal = PLATFORM_FEE_RATE) -> Column:
    """Compute the platform fee on ``spend``, rounded half away from zero to whole units."""
    return F.round(spend * F.lit(rate)).cast("long")


def order_count() -> Column:
    """Count the rows with a non-null order id."""
    return F.count("order_id")


def order_count_distinct() -> Column:
    """Count distinct order ids exactly, for inputs that contain duplicate orders."""
    return F.count_distinct("order_id")


def avg_order_price(price: Column | str = "product_price") -> Column:
    """Compute the unrounded mean of the non-null prices.

    Avoids ``avg``, which rounds to six decimal places: double rounding can be off by a cent.
    """
    return F.try_divide(F.sum(price), F.count(price))


def spend_totals(spend_column: str) -> list[Column]:
    """Return additive measures: ``total_spend`` as ``spend_column``, and order and price counts."""
    counts = F.count("*").alias("count_order"), F.count("product_price").alias(
        "count_priced"
    )
    return [total_spend().alias(spend_column), *counts]


def spend_ratios(spend_column: str) -> dict[str, Column]:
    """Derive the platform fee and unrounded mean price from fully aggregated ``spend_totals``."""
    mean_price = F.try_divide(spend_column, "count_priced")
    return {
        "platform_money": platform_fee(F.col(spend_column)),
        "avg_price_order": mean_price,
    }


def median_completion_days(days: Column | str = "diff_order_date") -> Column:
    """Compute the exact, interpolated median of the non-null durations.

    Spark keeps one count per distinct duration, so the buffer stays small for any group size.
    """
    return F.percentile(days, 0.5)


def quantile_columns(values: Column) -> list[Column]:
    """Split an array of quantile values into one named column per entry in ``QUANTILES``."""
    return [values[index].alias(name) for index, name in enumerate(QUANTILES)]


def status_flags(status_column: str = "order_status") -> dict[str, Column]:
    """Return one predicate per status, plus ``not_done``, which also matches unknown statuses.

    A null status matches none of them.
    """
    column = F.col(status_column)
    flags = {status.replace(" ", "_"): column == status for status in STATUSES}
    return flags | {"not_done": column != DONE}


def status_counts(*flags: str) -> list[Column]:
    """Return a ``count_order_<flag>`` aggregate for each given status flag (default: all)."""
    conditions = status_flags()
    return [
        F.count_if(conditions[flag]).alias(f"count_order_{flag}")
        for flag in flags or conditions
    ]
