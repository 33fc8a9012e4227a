"""Report shuffle partitions scale with the order count to keep per-task sort size bounded."""

import math
import re

import pytest

from starloom.analytics.craftsmen import craftsman_report
from starloom.operators import grouping
from starloom.plans.mart.queries import refresh_customer_snapshot
from starloom.plans.report.queries import customer_snapshot
from starloom.plans.report.steps import attach_favourites
from starloom.plans.warehouse.star import Star
from tests.compare import assert_tables_equal, get_physical_plan, to_sorted_tuples
from tests.made_up import craftsman, customer, order, write_star_schema


@pytest.mark.parametrize(
    "query", [customer_snapshot, attach_favourites, craftsman_report]
)
def test_partition_count_scales_with_order_count(
    spark, sample, duck, as_if_large, monkeypatch, query
):
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", 200)
    required_partitions = math.ceil(Star.open(spark, sample).orders.count() / 200)
    report_df = query(spark, sample)
    partition_counts = set(
        map(
            int,
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(report_df)),
        )
    )
    assert partition_counts == {
        max(required_partitions, spark.sparkContext.defaultParallelism)
    }
    assert_tables_equal(report_df, duck.defined(query.__name__))


@pytest.fixture
def busy_customer(tmp_path, as_if_large, monkeypatch) -> str:
    """Star schema where customer 0 has a small share of orders but 3x the target rows per task."""
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", 50)
    customer_ids = [0] * 150 + [n % 285 + 1 for n in range(2850)]
    orders = [
        order(n, customer_id=customer_id, craftsman_id=n % 40)
        for n, customer_id in enumerate(customer_ids)
    ]
    dimensions = {
        "d_customer": map(customer, range(286)),
        "d_craftsman": map(craftsman, range(40)),
    }
    return write_star_schema(tmp_path, orders, **dimensions)


def test_customer_exceeding_rows_per_task_is_salted(spark, busy_customer):
    hot_keys = Star.open(spark, busy_customer).hot(["customer_id"])
    assert len(hot_keys.hashes) == 1 and hot_keys.salts >= 3
    snapshot_df = refresh_customer_snapshot(spark, busy_customer).where(
        "customer_id = 0"
    )
    assert to_sorted_tuples(snapshot_df, "count_order", "top_craftsman_id") == [
        (150, "0")
    ]


def test_salted_customer_favourites_include_all_orders(spark, busy_customer):
    favourites_df = attach_favourites(spark, busy_customer)
    assert re.search(
        r"customer_id#\w+, _salt#\w+, \d+\), REPARTITION_BY_NUM",
        get_physical_plan(favourites_df),
    )
    columns = (
        "customer_id",
        "customer_money",
        "top_product_category",
        "top_craftsman_id",
    )
    assert to_sorted_tuples(favourites_df, *columns)[0] == (0, 1500, "pottery", 0)


@pytest.mark.parametrize(
    "query", [attach_favourites, customer_snapshot, craftsman_report]
)
def test_shuffles_do_not_fall_back_to_session_partition_count(
    spark, busy_customer, query
):
    plan = get_physical_plan(query(spark, busy_customer))
    partition_counts = re.findall(
        r"(\d+)\), (?:REPARTITION_BY_NUM|ENSURE_REQUIREMENTS)", plan
    )
    assert set(partition_counts) == {"60"}
