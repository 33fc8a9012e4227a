"""Expose the stored star schema, mart and load log as Spark SQL temp views."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.mart.model import LOAD_LOG, REPORT_TABLE
from starloom.plans.warehouse.model import ENTITIES
from starloom.plans.warehouse.star import Star
from starloom.storage.store import Store

# Pre-aggregate orders by customer, craftsman and month so hot keys do not skew the join.
_FAVOURITE_CRAFTSMEN_SQL = """
    WITH bought AS (
        SELECT customer_id, craftsman_id, date_format(order_created_date, 'yyyy-MM') report_period,
            count(*) AS orders, sum(product_price) AS money
        FROM f_order JOIN d_product USING (product_id)
        GROUP BY ALL
    ),
    favoured AS (
        SELECT report_period, craftsman_id, count(*) AS count_customers,
            sum(customer_money) AS customer_money, coalesce(sum(orders), 0) AS own_orders,
            CAST(sum(money) AS DECIMAL(25, 2)) AS own_money
        FROM (SELECT *, bigint(top_craftsman_id) AS craftsman_id FROM customer_report_datamart)
        LEFT JOIN bought USING (customer_id, craftsman_id, report_period)
        GROUP BY ALL
    )
    SELECT report_period, craftsman_id, craftsman_name, count_customers, customer_money, own_orders,
        own_money, (SELECT count(*) FROM load_dates_customer_report_datamart) AS log_rows
    FROM favoured LEFT JOIN d_craftsman USING (craftsman_id)
"""


def register_views(
    spark: SparkSession,
    warehouse_location: str,
    mart_location: str,
    log_location: str | None = None,
) -> None:
    """Register the four warehouse tables, the mart and its load log as temp views.

    The last two are ``customer_report_datamart`` and ``load_dates_customer_report_datamart``. The
    views are pinned to the latest published version; call this again after a load or a refresh.
    """
    star = Star.open(spark, warehouse_location)
    mart_snapshot = Store(spark, mart_location).snapshot()
    log_snapshot = (
        Store(spark, log_location).snapshot() if log_location else mart_snapshot
    )
    for entity in ENTITIES:
        star[entity].createOrReplaceTempView(entity.table.name)
    mart_snapshot.read(REPORT_TABLE).createOrReplaceTempView("customer_report_datamart")
    log_snapshot.read(LOAD_LOG).createOrReplaceTempView(
        "load_dates_customer_report_datamart"
    )


def query_favourite_craftsmen(spark: SparkSession) -> DataFrame:
    """Aggregate customers by month and favourite craftsman, using only the registered views.

    ``customer_money`` is those customers' total spend, and ``own_money`` is the craftsman's share.
    """
    return spark.sql(_FAVOURITE_CRAFTSMEN_SQL)
