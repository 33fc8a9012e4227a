"""Tests that loads and their steps avoid shuffling large order text columns in lookup joins."""

from random import Random

import pytest

from starloom.plans.warehouse import queries, steps
from starloom.plans.warehouse.store import Warehouse
from starloom.quality.contributions import source_contributions
from starloom.quality.load_preview import order_status_transitions
from starloom.sources.staging import open_sources
from tests.compare import count_shuffled_bytes
from tests.made_up import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_ORDER_COUNT,
    customer,
    order,
    make_product,
    record,
    write_star_schema,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write orders with long product descriptions to a star schema and a source with a separate customer table."""
    length = LARGE_TEXT_BYTES // LARGE_TEXT_ORDER_COUNT
    products = [
        make_product(n, description=Random(n).randbytes(length // 2).hex())
        for n in range(100)
    ]
    customers = [customer(n) for n in range(101)]
    orders = [
        order(n, product_id=n % 100, customer_id=n % 101)
        for n in range(LARGE_TEXT_ORDER_COUNT)
    ]
    records = [
        record(o, products[o["product_id"]], customers[o["customer_id"]])
        for o in orders
    ]
    tables = {
        "d_product": products,
        "d_customer": customers,
        "ext_customers": customers,
    }
    return write_star_schema(
        tmp_path_factory.mktemp("apart"), orders, ext_orders=records, **tables
    )


@pytest.fixture
def lean(spark, as_if_large):
    """Return a function that collects a query and asserts it shuffles less than half the order text size."""

    def collect_with_shuffle_limit(query, *args) -> list:
        rows = []
        shuffled_bytes = count_shuffled_bytes(
            spark, lambda: rows.extend(query(*args).collect())
        )
        assert shuffled_bytes < LARGE_TEXT_BYTES / 2
        return rows

    return collect_with_shuffle_limit


def test_replayed_load_limits_shuffle(spark, folder, lean):
    rows = lean(queries.load_then_replay_changes_only, spark, folder)
    assert [row.action for row in rows] == ["kept"] * LARGE_TEXT_ORDER_COUNT


def test_full_load_limits_shuffle(spark, folder, lean):
    rows = lean(queries.load_warehouse, spark, folder)
    assert sorted(row.old_order_id for row in rows) == list(
        range(LARGE_TEXT_ORDER_COUNT)
    )


def test_add_external_source_limits_shuffle(spark, folder, lean):
    rows = lean(queries.add_external_source, spark, folder)
    assert sorted(row.rows_after for row in rows) == [
        1,
        100,
        101,
        LARGE_TEXT_ORDER_COUNT,
    ]


def test_source_contributions_limits_shuffle(spark, folder, lean, tmp_path):
    snapshot = Warehouse(spark, str(tmp_path)).adopt(folder).snapshot()
    rows = lean(source_contributions, open_sources(spark, folder), snapshot, snapshot)
    assert [row.rows_updated for row in rows if row.source == "ext"] == [
        1,
        100,
        101,
        LARGE_TEXT_ORDER_COUNT,
    ]


def test_initial_load_limits_shuffle(spark, folder, lean):
    rows = lean(queries.load_warehouse_first, spark, folder)
    assert sorted(row.order_id for row in rows) == list(
        range(1, LARGE_TEXT_ORDER_COUNT + 1)
    )


def test_resolve_keys_limits_shuffle(spark, folder, lean):
    rows = lean(steps.resolve_keys, spark, folder)
    resolved_keys = sorted((row.product_id, row.customer_id) for row in rows)
    assert resolved_keys == sorted(
        (n % 100, n % 101) for n in range(LARGE_TEXT_ORDER_COUNT)
    )


def test_stage_table_limits_shuffle(spark, folder, lean):
    assert len(lean(steps.stage_table, spark, folder)) == LARGE_TEXT_ORDER_COUNT


def test_stage_table_drops_exact_duplicates_but_keeps_versions(
    spark, tmp_path, as_if_large
):
    duplicate_record = record(order(1, status="done"))
    unique_record = record(order(2))
    folder = write_star_schema(
        tmp_path,
        [],
        src1_orders_wide=[duplicate_record],
        ext_orders=[duplicate_record, duplicate_record, unique_record],
        ext_customers=[customer(1), customer(1), customer(1, address="Moved")],
    )
    statuses = sorted(
        row.order_status for row in steps.stage_table(spark, folder).collect()
    )
    assert statuses == ["created", "created", "done", "done"]


def test_upsert_orders_limits_shuffle(spark, folder, lean):
    rows = lean(queries.upsert_orders, spark, folder)
    assert [row.action for row in rows] == ["updated"] * LARGE_TEXT_ORDER_COUNT


def test_upsert_actions_need_no_shuffle_when_unchanged_row_matches_load_timestamp(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4096")
    existing_orders = [order(0, "2022-01-04"), *map(order, range(1, 5000))]
    source_records = [record(order(1, status="done")), record(order(2, "2022-01-05"))]
    folder = write_star_schema(
        tmp_path, existing_orders, src1_orders_wide=source_records
    )
    merged_df = queries.upsert_orders(spark, folder, existing_orders[0]["load_dttm"])
    assert count_shuffled_bytes(spark, merged_df.collect) == 0
    actions = [row.action for row in merged_df.orderBy("order_id").collect()]
    assert actions == ["kept", *["updated"] * 4999, "inserted"]


def test_status_preview_limits_shuffle(spark, folder, lean):
    assert lean(order_status_transitions, spark, folder) == [
        ("created", "created", LARGE_TEXT_ORDER_COUNT, 0, 0, 0)
    ]


def test_load_without_changes_limits_shuffle(spark, folder, lean):
    assert lean(queries.load_changes_only, spark, folder) == []
