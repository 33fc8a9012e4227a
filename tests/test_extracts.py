"""Tests that loading unjoined source tables gives the same result as loading their join."""

import pytest
from pyspark.sql.types import StructType

from starloom.defaults import EXTRACT_TIME
from starloom.plans.warehouse.load import load_warehouse
from starloom.plans.warehouse.model import (
    CRAFTSMEN,
    CUSTOMERS,
    PRODUCTS,
    REJECTED_RECORDS,
)
from starloom.plans.warehouse.store import Warehouse
from starloom.schemas import CRAFTSMAN, CUSTOMER, ORDER, PRODUCT
from starloom.sources.staging import source_extract
from starloom.sources.systems import SRC1_ORDERS, SRC3, LookupTable, SourceSystem
from starloom.sources.tables import read_table
from starloom.storage.table import Table
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.made_up import craftsman, customer, order, make_product, record, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("broadcast_faults", [0, 10])
def test_only_matched_rows_are_loaded_or_quarantined(
    spark, tmp_path, colliding_hashes, monkeypatch, broadcast_faults
):
    monkeypatch.setattr(
        "starloom.sources.extracts._MOST_BROADCAST_FAULTS", broadcast_faults
    )
    sources = write_tables(
        tmp_path / "sources",
        src3_orders=[
            record(order(1, "2022-01-03")),
            record(order(2, "2022-02-03"), customer(2)),
            record(order(3, "2022-03-03"), craftsman(9), make_product(2)),
            record(order(4), customer(None), craftsman(2), make_product(3, None)),
            record(order(5), customer(3)),
        ],
        src3_craftsmen=[craftsman(1), craftsman(1), craftsman(2)],
        src3_customers=[
            customer(1, address="Old"),
            customer(1, id=2, address="New"),
            customer(3, email=None),
            customer(4),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_warehouse(spark, sources, warehouse.location, EXTRACT_TIME, [SRC3])
    star = warehouse.star()
    assert to_sorted_tuples(star[CUSTOMERS], "customer_name", "customer_address") == [
        ("Customer 1", "New")
    ]
    assert [df.count() for df in (star[CRAFTSMEN], star[PRODUCTS], star.orders)] == [
        1,
        1,
        2,
    ]
    rejected = to_sorted_tuples(
        warehouse.read(REJECTED_RECORDS), "order_id", "missing_columns"
    )
    assert rejected == [(5, "customer_email")]


def test_source_is_joined_first_when_customer_columns_span_two_tables(spark, tmp_path):
    records = [record(order(n), customer(n)) for n in range(3)]
    wide_df = read_table(
        spark, write_tables(tmp_path, src1_orders_wide=records), SRC1_ORDERS
    )
    orders = Table("orders", StructType(ORDER + CRAFTSMAN + PRODUCT + CUSTOMER[-1:]))
    customer_lookup = LookupTable(
        Table("customers", StructType(CUSTOMER)), ("customer_email",)
    )
    system = SourceSystem("split", orders, (customer_lookup,))
    extract = source_extract(lambda table: wide_df.select(table.columns), system)
    assert_tables_equal(
        extract.ordered(CUSTOMERS.key),
        wide_df.select(*CUSTOMERS.key, "order_created_date"),
    )
