"""Forecast the platform's daily order count from trend, weekday and seasonality."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import FORECAST_SPAN
from starloom.plans.warehouse.star import Star
from starloom.storage.scratch import materialize

_DAYS_PER_YEAR = 365.25

# Enough yearly Fourier harmonics to capture a two-week peak.
_HARMONICS = 12


def forecast_daily_orders(
    spark: SparkSession,
    folder: str,
    date_range: tuple[date, date] = FORECAST_SPAN,
    history_start: date | None = None,
    seasonal: bool = True,
) -> DataFrame:
    """Return actual and forecast orders for each day in ``date_range``, training on earlier days.

    The model is a Poisson regression on the full ``daily_orders`` series. Set ``history_start`` if
    an early outlier date would add years of zero counts. With less than a year of history, trend
    and seasonality cannot be separated; disable ``seasonal`` to use only the weekday features.
    """
    start_date = date_range[0]
    day = F.col("order_date")
    daily_counts = daily_orders(
        Star.open(spark, folder).orders, date_range, history_start
    )
    features_df = materialize(
        daily_counts.withColumn(
            "features", _build_feature_vector(day, start_date, seasonal)
        )
    )
    if features_df.where(
        (day < F.lit(start_date)) & (F.col("actual_orders") > 0)
    ).isEmpty():
        return daily_counts.where(day >= F.lit(start_date)).withColumn(
            "forecast_orders", F.lit(0.0)
        )

    model = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual_orders",
        predictionCol="forecast_orders",
        regParam=0.01,
        tol=1e-3,
    ).fit(features_df.where(day < F.lit(start_date)))
    return model.transform(features_df.where(day >= F.lit(start_date))).drop("features")


def daily_orders(
    orders: DataFrame, date_range: tuple[date, date], history_start: date | None = None
) -> DataFrame:
    """Count orders per day from ``history_start`` (or the first order) to the end of the range."""
    start_date, end_date = date_range
    day = F.col("order_created_date").alias("order_date")
    counts = materialize(orders.groupBy(day).agg(F.count("*").alias("actual_orders")))
    series_start = F.coalesce(
        F.lit(history_start), F.min("order_date"), F.lit(start_date)
    )
    history_days = max(
        counts.agg(F.datediff(F.lit(start_date), series_start)).first()[0], 0
    )
    return (
        orders.sparkSession.range(
            -history_days, (end_date - start_date).days + 1, numPartitions=1
        )
        .select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("order_date")
        )
        .join(counts, "order_date", "left")
        .fillna(0)
    )


def _build_feature_vector(day: Column, origin: date, seasonal: bool) -> Column:
    features = [(F.weekday(day) == weekday).cast("double") for weekday in range(7)]
    if seasonal:
        years = F.datediff(day, F.lit(origin)) / _DAYS_PER_YEAR
        angles = [
            years * (2 * math.pi * harmonic) for harmonic in range(1, _HARMONICS + 1)
        ]
        features += [years, *map(F.sin, angles), *map(F.cos, angles)]
    return array_to_vector(F.array(*features))
