"""Single-pass approximate aggregates over the orders in ``folder``, using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from starloom.functions.dates import report_period
from starloom.functions.measures import QUANTILES, quantile_columns
from starloom.plans.warehouse.model import DIMENSIONS, PRODUCTS
from starloom.plans.warehouse.star import Star, star_join
from starloom.schemas import BIGINT, TEXT, fields
from starloom.storage.scratch import new_work_path
from starloom.storage.store import Store
from starloom.storage.table import Table

MONTHLY_ACTIVITY = Table(
    "monthly_activity",
    StructType(
        fields(
            report_period=TEXT,
            count_order=BIGINT,
            customers=BinaryType(),
            craftsmen=BinaryType(),
        )
    ),
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_SKETCHES_PER_MERGE = 1000


def monthly_activity(orders: DataFrame) -> DataFrame:
    """Compute monthly order counts and mergeable HLL sketches of customers and craftsmen."""
    return (
        orders.dropna(subset="order_created_date")
        .groupBy(report_period().alias("report_period"))
        .agg(
            F.count("*").alias("count_order"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
            F.hll_sketch_agg("craftsman_id", _HLL_LG_CONFIG_K).alias("craftsmen"),
        )
    )


def activity_by_period(monthly_df: DataFrame) -> DataFrame:
    """Roll ``monthly_activity`` up to months, years and ``all``, estimating distinct counts."""
    year = F.substring_index("report_period", "-", 1)
    return (
        monthly_df.withColumn(
            "period", F.explode(F.array("report_period", year, F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("count_order").alias("count_order"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("craftsmen")).alias(
                "approx_craftsmen"
            ),
        )
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, yearly and total distinct customers and craftsmen from stored sketches."""
    with Store(spark, new_work_path(spark)).begin() as txn:
        txn.replace(MONTHLY_ACTIVITY, monthly_activity(Star.open(spark, folder).orders))
    return activity_by_period(txn.read(MONTHLY_ACTIVITY))


def approx_price_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order prices, with rank error at most ``1 / accuracy``."""
    orders = star_join(Star.open(spark, folder), "product_price", dimensions=[PRODUCTS])
    quantiles = F.percentile_approx("product_price", list(QUANTILES.values()), accuracy)
    return (
        orders.dropna(subset="product_price")
        .groupBy("report_period")
        .agg(F.count("*").alias("count_priced"), *quantile_columns(quantiles))
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot customer, craftsman and product keys in the orders using top-k sketches.

    Every id with at least ``min_share`` of the orders is returned, and none with less than half
    of that. The sketches are sized to keep the count error within a tenth of ``min_share``. They
    are merged in two stages so that no single task receives every task's sketch.
    """
    id_columns = [dimension.id_column for dimension in DIMENSIONS]
    top_k = int(2 / min_share)
    max_tracked = int(30 / min_share)
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
        for name in id_columns
    ]
    top_k_estimates = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}), {top_k}) AS {name}"
        )
        for name in id_columns
    ]
    return (
        Star.open(spark, folder)
        .orders.groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(F.count("*").alias("orders"), *sketches)
        .groupBy(F.lit("all"))
        .agg(F.sum("orders").alias("total_orders"), *top_k_estimates)
        .unpivot("total_orders", id_columns, "column_name", "heaviest")
        .select(
            "column_name",
            F.inline("heaviest").alias("key_value", "approx_orders"),
            "total_orders",
        )
        .where(F.col("approx_orders") >= 0.75 * min_share * F.col("total_orders"))
    )
