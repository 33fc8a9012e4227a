"""Predict order completion time from the features available when the order is placed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import TRAINING_CUTOFF
from starloom.functions.nulls import default_if_null
from starloom.operators.joins import Lookup, join_lookups
from starloom.plans.warehouse.model import PRODUCTS
from starloom.plans.warehouse.star import Star, star_join
from starloom.storage.scratch import materialize

# Fitted in this order, each on the residuals of the previous factors.
_FACTORS = ("category", "weekday", "month", "craftsman_id")

# Shrink each effect towards zero by adding this many pseudo-observations with zero residual.
_SMOOTHING_WEIGHT = 3


def predict_completion_days(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders created before ``cutoff`` and predict completion days for all later orders.

    Log completion time is modelled as a sum of category, weekday, month and craftsman effects. The
    log scale targets the typical order rather than a mean skewed by stalled orders. Values not
    seen in training have zero effect.
    """
    star = Star.open(spark, folder)
    orders = star_join(star, "product_type", dimensions=[PRODUCTS]).select(
        "order_id",
        F.col("diff_order_date").alias("actual_days"),
        (F.col("order_created_date") < F.lit(cutoff)).alias("is_past"),
        default_if_null("product_type", "").alias("category"),
        F.dayofweek("order_created_date").alias("weekday"),
        F.month("order_created_date").alias("month"),
        "craftsman_id",
    )
    intercept, effects = _fit_factor_effects(
        orders.where("is_past AND actual_days >= 0")
    )
    scoring_df = join_lookups(
        orders.where("NOT is_past"), effects, spread_by=["order_id"]
    )
    predicted_days = F.greatest(
        F.expm1(_predict_log_days(intercept, effects)), F.lit(0.0)
    )
    return scoring_df.select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _fit_factor_effects(completed_orders: DataFrame) -> tuple[float, list[Lookup]]:
    """Return the intercept (mean log days) and a lookup table of effects for each factor."""
    train_df = materialize(
        completed_orders.select(*_FACTORS, F.log1p("actual_days").alias("log_days"))
    )
    intercept = train_df.agg(F.avg("log_days")).first()[0] or 0.0
    effects: list[Lookup] = []
    for factor in _FACTORS:
        residual = F.col("log_days") - _predict_log_days(intercept, effects)
        effect = (F.sum(residual) / (F.count("*") + _SMOOTHING_WEIGHT)).alias(
            f"{factor}_effect"
        )
        effect_df = join_lookups(train_df, effects).groupBy(factor).agg(effect)
        effects.append(Lookup(materialize(effect_df), [factor], "left"))
    return intercept, effects


def _predict_log_days(intercept: float, effects: list[Lookup]) -> Column:
    return sum(
        (default_if_null(f"{lookup.key[0]}_effect", 0.0) for lookup in effects),
        F.lit(intercept),
    )
