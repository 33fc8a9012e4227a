"""Cluster customers by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.defaults import EXTRACT_DAY
from starloom.functions.nulls import sum_or_zero
from starloom.plans.report.customers import CUSTOMER_KEY, aggregate_by_customer
from starloom.plans.warehouse.star import Star
from starloom.session import run_in_parallel
from starloom.storage.scratch import materialize

# k-means can converge to a poor local optimum, so try this many seeds and keep the lowest-cost fit.
_NUM_INITIALIZATIONS = 3


def segment_customers(
    spark: SparkSession, folder: str, today: date = EXTRACT_DAY, num_segments: int = 5
) -> DataFrame:
    """Return each customer's recency, order count and spend, and their k-means ``segment``.

    Count and spend are log-transformed so that an outlier such as a wholesale buyer does not get
    its own cluster. Segments are numbered in ascending order of spend.
    """
    star = Star.open(spark, folder)
    customers = materialize(
        aggregate_by_customer(
            star.where(F.isnotnull("order_created_date")),
            CUSTOMER_KEY,
            F.datediff(F.lit(today), F.max("order_created_date")).alias("recency_days"),
            F.count("*").alias("count_order"),
            sum_or_zero("product_price").alias("customer_money"),
        )
    )
    spend = F.greatest("customer_money", F.lit(0))
    features = F.array("recency_days", F.log1p("count_order"), F.log1p(spend))
    if not customers.agg(F.min(features) < F.max(features)).first()[0]:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)

    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.01)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_in_parallel(
        spark, [partial(estimator.fit, scaled_df) for estimator in estimators]
    )
    model = min(models, key=lambda fitted: fitted.summary.trainingCost)
    spend_rank = np.argsort(
        np.argsort([centroid[-1] for centroid in model.clusterCenters()])
    )
    segment = F.get(F.lit(spend_rank.tolist()), "prediction")
    return model.transform(scaled_df).select(
        *customers.columns, segment.alias("segment")
    )
