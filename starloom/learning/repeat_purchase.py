"""Predict which customers will order again, to identify those at risk of churn."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import NEXT_QUARTER
from starloom.plans.warehouse.star import Star
from starloom.storage.scratch import materialize

_LOOKBACK_DAYS = (30, 90, 180, 365)


def predict_repeat_purchase(
    spark: SparkSession, folder: str, date_range: tuple[date, date] = NEXT_QUARTER
) -> DataFrame:
    """Return each existing customer's probability of ordering in ``date_range``, and the outcome.

    A logistic regression is trained on the preceding period of equal length, so no orders from
    the prediction period leak into the model.
    """
    start_date, end_date = date_range
    horizon = end_date - start_date + timedelta(days=1)
    customers = materialize(
        Star.open(spark, folder)
        .orders.dropna(subset="order_created_date")
        .groupBy("customer_id")
        .agg(
            _aggregate_purchase_features(start_date - horizon, start_date).alias(
                "then"
            ),
            _aggregate_purchase_features(start_date, start_date + horizon).alias("now"),
        )
    )
    train_df, scoring_df = (
        customers.select("customer_id", f"{snapshot}.*")
        .where("past_orders > 0")
        .withColumn("features", array_to_vector("features"))
        for snapshot in ("then", "now")
    )
    if train_df.isEmpty():
        predictions, probability = scoring_df, F.lit(0.5)
    else:
        labelled_df = train_df.withColumn(
            "label", F.col("ordered_again").cast("double")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled_df)
        predictions = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    output_cols = "customer_id", "past_orders", "recency_days", "ordered_again"
    return predictions.select(*output_cols, probability.alias("probability"))


def _aggregate_purchase_features(start: date, end: date) -> Column:
    """Aggregate orders before ``start`` into features, and flag any order in ``[start, end)``."""
    age = F.datediff(F.lit(start), "order_created_date")
    past_age = F.when(age > 0, age)
    order_count = F.count(past_age)
    recency = F.min(past_age)
    tenure = F.max(past_age)
    recency_ratio = recency * order_count / tenure
    lookback_counts = [F.count_if(past_age <= days) for days in _LOOKBACK_DAYS]
    return F.struct(
        order_count.alias("past_orders"),
        recency.alias("recency_days"),
        F.bool_or((age <= 0) & (age > (start - end).days)).alias("ordered_again"),
        F.array(
            *map(
                F.log1p, [order_count, recency, tenure, recency_ratio, *lookback_counts]
            )
        ).alias("features"),
    )
