"""Large writes are partitioned without a shuffle and still enforce table constraints."""

import pytest
from pyspark.sql import functions as F

from starloom.defaults import EXTRACT_TIME
from starloom.errors import ConstraintError
from starloom.operators.merge import OnMatch
from starloom.plans.warehouse.load import WarehouseLoad, MergeCounts, load_warehouse
from starloom.plans.warehouse.model import CHANGE_LOG, DIMENSIONS, ORDERS
from starloom.plans.warehouse.store import Warehouse
from starloom.sources.systems import SRC1, SRC1_ORDERS
from starloom.sources.tables import read_table
from starloom.storage.scratch import materialize
from starloom.storage.store import Store
from starloom.storage.table import Table
from tests.compare import assert_tables_equal, to_sorted_tuples, count_shuffled_rows
from tests.made_up import customer, order, record, write_star_schema


def test_large_write_skips_shuffle(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1024")
    df = materialize(spark.range(5000))
    txn = Store(spark, str(tmp_path)).begin()
    table = Table("numbers", df.schema, partition=lambda: F.col("id") % 2)
    assert (
        count_shuffled_rows(spark, lambda: txn.replace(table, df.limit(0), added=df))
        == 0
    )
    assert count_shuffled_rows(spark, lambda: txn.append(table, df, bulky=True)) == 0
    assert_tables_equal(txn.read(table, ["1"]), df.union(df).where("id % 2 = 1"))

    keyed_table = Table("keyed", df.schema, "id", partition=table.partition)
    with pytest.raises(ConstraintError, match="unique"):
        txn.replace(keyed_table, df.where("id = 7"), added=df)


def test_large_merge_is_written_without_extra_shuffle(
    spark, tmp_path, as_if_large, configure
):
    orders = [order(n, f"2022-0{n % 2 + 1}-03", customer_id=n) for n in range(5000)]
    incoming = [
        record(order(1, "2022-01-03")),
        record(order(2, "2022-02-03", status="done")),
    ]
    folder = write_star_schema(tmp_path / "given", orders, src1_orders_wide=incoming)

    def run_load(name: str) -> tuple:
        warehouse = Warehouse(spark, str(tmp_path / name)).adopt(folder)
        loader = WarehouseLoad(read_table(spark, folder, SRC1_ORDERS), EXTRACT_TIME)
        with warehouse.begin() as txn:
            shuffled_rows = count_shuffled_rows(spark, lambda: loader.merge_orders(txn))
        return shuffled_rows, warehouse.star().orders

    baseline_shuffled_rows, expected_df = run_load("usual")
    configure("spark.sql.files.maxPartitionBytes", "16384")
    large_shuffled_rows, actual_df = run_load("bulky")
    assert large_shuffled_rows < baseline_shuffled_rows - 0.9 * len(orders)
    assert_tables_equal(actual_df, expected_df)


@pytest.fixture
def as_if_bulky(as_if_large, monkeypatch):
    monkeypatch.setattr("starloom.operators.skew._BULKY_SHARE_OF_SPLIT", 0)
    monkeypatch.setattr("starloom.operators.skew._MOST_ROWS_PER_WRITER", 8)


def test_large_merge_stages_only_changed_rows(spark, tmp_path, as_if_bulky):
    existing = [order(n, f"2022-01-{n:02d}") for n in range(1, 21)]
    incoming = [
        existing[0],
        existing[1] | {"order_status": "done"},
        order(0, "2022-02-01"),
    ]
    folder = write_star_schema(
        tmp_path / "given", existing, src1_orders_wide=map(record, incoming)
    )
    txn = Warehouse(spark, str(tmp_path / "warehouse")).adopt(folder).begin()
    loader = WarehouseLoad(
        read_table(spark, folder, SRC1_ORDERS), EXTRACT_TIME, OnMatch.IF_DIFFERENT
    )
    staged_df, counts = loader.merge_table(txn, ORDERS)
    assert to_sorted_tuples(staged_df, "order_id", "action") == [
        (2, "updated"),
        (21, "inserted"),
    ]
    assert counts == MergeCounts(inserted=1, changed=1)
    statuses = to_sorted_tuples(txn.read(ORDERS.table), "order_id", "order_status")
    assert statuses == [(n, "done" if n == 2 else "created") for n in range(1, 22)]


def test_merge_rejects_duplicate_id_across_unchanged_and_updated_rows(
    spark, tmp_path, as_if_bulky
):
    existing = [order(1), order(1, "2022-01-04")]
    incoming = [record(order(1, status="done"))]
    folder = write_star_schema(tmp_path / "given", existing, src1_orders_wide=incoming)
    txn = Warehouse(spark, str(tmp_path / "warehouse")).adopt(folder).begin()
    with pytest.raises(ConstraintError, match="unique"):
        WarehouseLoad(
            read_table(spark, folder, SRC1_ORDERS), EXTRACT_TIME
        ).merge_orders(txn)


def test_large_load_matches_regular_load(spark, tmp_path, request):
    existing = [
        order(1),
        order(2),
        order(3, None),
        order(64, "2022-02-03"),
        order(65, "2022-01-09"),
    ]
    incoming = [
        record(order(1, status="done"), customer(1, address="Moved")),
        record(order(2, "2022-03-03"), customer(7)),
    ]
    tables = {
        "src1_orders_wide": incoming,
        "d_customer": [customer(1), customer(2, email=None)],
    }
    folder = write_star_schema(tmp_path / "given", existing, **tables)

    def run_load(name: str) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path / name)).adopt(folder)
        settings = {"on_match": OnMatch.IF_DIFFERENT, "log_changes": True}
        load_warehouse(
            spark, folder, warehouse.location, EXTRACT_TIME, [SRC1], **settings
        )
        return warehouse

    expected = run_load("usual")
    request.getfixturevalue("as_if_bulky")
    actual = run_load("bulky")
    for table in (
        ORDERS.table,
        CHANGE_LOG,
        *(dimension.table for dimension in DIMENSIONS),
    ):
        assert_tables_equal(actual.read(table), expected.read(table))


def test_compact_single_partition_output_is_read_in_parallel(spark):
    df = materialize(spark.range(0, 600_000, numPartitions=1), compact=True)
    assert df.count() == 600_000
    assert df.select(F.spark_partition_id()).distinct().count() > 1
