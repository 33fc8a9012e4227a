"""Tests for edge cases in the report metrics and for the report export."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.analytics.craftsmen import craftsman_report
from starloom.functions.dates import customer_age
from starloom.plans.report import queries, steps
from starloom.plans.report.customers import customer_report
from starloom.plans.report.export import export_report, read_export
from starloom.plans.warehouse.star import Star
from tests.compare import assert_tables_equal, get_physical_plan, to_sorted_tuples
from tests.made_up import craftsman, order, make_product, write_star_schema


@pytest.fixture(params=["small", "large"])
def report(request, spark, tmp_path):
    """Return a factory for a single-customer report. The "large" variant treats that customer as a hot key."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return lambda *orders, **dimensions: queries.customer_report(
        spark, write_star_schema(tmp_path, orders, **dimensions)
    )


def test_fee_rounds_half_up_and_median_interpolates(report):
    (row,) = report(
        order(1, "2022-01-03", "2022-01-05", "done"),
        order(2, "2022-01-31", "2022-02-05", "Done", product_id=2),
        order(3, "2022-01-20", None, None, product_id=3),
        d_product=[
            make_product(1, "100.00"),
            make_product(2, "25.00"),
            make_product(3, None),
        ],
    ).collect()
    assert (row.report_period, row.customer_money, row.platform_money) == (
        "2022-01",
        125,
        13,
    )
    assert (row.avg_price_order, row.median_time_order_completed) == (62.5, 3.5)
    assert (row.count_order, row.count_order_done, row.count_order_not_done) == (
        3,
        1,
        1,
    )


def test_ties_resolve_to_min_id_and_min_non_null_category(report):
    (row,) = report(
        *[order(n, product_id=n, craftsman_id=10 - n % 2) for n in range(4)],
        d_craftsman=[craftsman(9), craftsman(10)],
        d_product=[
            make_product(n, type=category)
            for n, category in enumerate([None, None, "glass", "Toys"])
        ],
    ).collect()
    assert (row.top_craftsman_id, row.top_product_category) == ("9", "Toys")
    assert row.median_time_order_completed is None


def test_top_craftsman_can_be_ranked_per_period_or_across_all_periods(spark, tmp_path):
    orders = [order(1), order(2, "2022-01-04"), order(3, "2022-02-03", craftsman_id=2)]
    star = Star.open(
        spark,
        write_star_schema(tmp_path, orders, d_craftsman=[craftsman(1), craftsman(2)]),
    )
    for ranking_scope, expected_february_id in ("period", "2"), ("customer", "1"):
        rows = to_sorted_tuples(
            customer_report(star, ranking_scope), "report_period", "top_craftsman_id"
        )
        assert rows == [("2022-01", "1"), ("2022-02", expected_february_id)]


def test_mean_price_is_rounded_only_once(report):
    orders = [order(n, product_id=min(n, 1)) for n in range(20_001)]
    (row,) = report(
        *orders, d_product=[make_product(0, "100.00"), make_product(1, "0.00")]
    ).collect()
    assert row.avg_price_order == Decimal("0.00")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_raises(report, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="avg_price_order does not fit"):
        report(order(1), d_product=[make_product(1, "100000000.00")]).collect()


@pytest.mark.parametrize(
    ("born", "today", "age"),
    [
        (date(2000, 2, 29), date(2023, 2, 28), 22),
        (date(2000, 2, 29), date(2023, 3, 1), 23),
        (date(2000, 7, 15), date(2024, 7, 15), 24),
        (date(2025, 7, 14), date(2024, 7, 15), 0),
        (date(2025, 7, 15), date(2024, 7, 15), -1),
    ],
)
def test_age_counts_completed_years(spark, born, today, age):
    assert spark.range(1).select(customer_age(F.lit(born), today)).first()[0] == age


def test_report_prunes_unused_text_columns(spark, sample):
    plan = get_physical_plan(queries.customer_report(spark, sample), "formatted")
    assert "product_description" not in plan and "craftsman_address" not in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "query", [queries.customer_report, queries.customer_snapshot, craftsman_report]
)
def test_star_schema_is_joined_once_even_with_hot_key(spark, rough, as_if_large, query):
    plan = get_physical_plan(query(spark, rough))
    assert (
        "_rows" in plan
        and plan.count("FileScan") == 4
        and plan.count("SortMergeJoin") == 3
    )


def test_report_is_sorted_by_period_and_customer_with_nulls_last(
    spark, rough, as_if_large
):
    result = steps.order_by_period(spark, rough).toArrow()
    keys = list(
        zip(result["report_period"].to_pylist(), result["customer_id"].to_pylist())
    )
    assert (
        keys == to_sorted_tuples(result, "report_period", "customer_id")
        and keys[-1][0] is None
    )


def test_export_writes_sorted_monthly_partitions_and_replaces_previous_export(
    spark, sample, tmp_path
):
    location = str(tmp_path)
    report_df = queries.customer_report(spark, sample)
    first_export_path = export_report(
        report_df.withColumn("report_period", F.lit("1999-01")), location
    )
    folder = tmp_path / "customer_report"
    assert export_report(report_df, location) == first_export_path == f"file:{folder}"

    assert_tables_equal(read_export(spark, location), report_df)
    assert (
        len(pq.read_table(folder)) == len(pq.read_table(location)) == report_df.count()
    )
    assert len(list(tmp_path.glob("_earlier/*/report_period=1999-01"))) == 1
    assert len(list(folder.glob("report_period=*"))) == len(
        set(to_sorted_tuples(report_df, "report_period"))
    )
    for file in folder.glob("*/*.parquet"):
        ids = pq.ParquetFile(file).read()["customer_id"].to_pylist()
        assert ids == sorted(ids)
