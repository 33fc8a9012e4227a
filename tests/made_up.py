"""Build small test tables of synthetic people and orders."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import ALL_TABLES

DEFAULT_LOAD_DTTM = datetime(2022, 1, 1, 2, tzinfo=UTC)
DEFAULT_BIRTHDAY = date(1990, 5, 17)
LARGE_TEXT_ORDER_COUNT = 4000
LARGE_TEXT_BYTES = LARGE_TEXT_ORDER_COUNT * 2000


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Append one file to each named table in ``folder``; create other missing tables as empty."""
    for table in ALL_TABLES:
        path = folder / f"{table.name}.parquet"
        if table.name in rows_by_table or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(table.schema)
            data = pa.Table.from_pylist(list(rows_by_table.get(table.name, ())), schema)
            pq.write_table(data, path / f"{uuid4().hex}.parquet")
    return str(folder)


def make_person(role: str, number: int | None, **overrides) -> dict:
    values = {
        "id": number,
        "name": f"{role.title()} {number}",
        "address": f"{number} Mill Lane",
        "birthday": DEFAULT_BIRTHDAY,
        "email": f"{role}{number}@mail.example",
    }
    return _prefix_columns(role, values | overrides)


def craftsman(number: int, **overrides) -> dict:
    return make_person("craftsman", number, **overrides)


def customer(number: int, **overrides) -> dict:
    return make_person("customer", number, **overrides)


def make_product(number: int, price: str | None = "10.00", **overrides) -> dict:
    values = {
        "id": number,
        "name": f"Product {number}",
        "description": "Made by hand",
        "type": "pottery",
        "price": price and Decimal(price),
    }
    return _prefix_columns("product", values | overrides)


def order(
    number: int | None,
    created: str | None = "2022-01-03",
    completed: str | None = None,
    status: str | None = "created",
    **overrides,
) -> dict:
    """Build an order fact row. The customer, product and craftsman ids default to 1."""
    return {
        "order_id": number,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": created and date.fromisoformat(created),
        "order_completion_date": completed and date.fromisoformat(completed),
        "order_status": status,
        "load_dttm": DEFAULT_LOAD_DTTM,
    } | overrides


def record(order_row: dict, *overrides: dict) -> dict:
    """Build a denormalized order record with id 1 of each dimension, then apply ``overrides``."""
    merged = order_row | craftsman(1) | make_product(1) | customer(1)
    for override in overrides:
        merged |= override
    return merged


def write_star_schema(
    folder: Path, orders: Iterable[dict], **dimensions: Iterable[dict]
) -> str:
    """Write a star schema, using one default row for each dimension that is not provided."""
    defaults = {
        "d_craftsman": [craftsman(1)],
        "d_product": [make_product(1)],
        "d_customer": [customer(1)],
    }
    return write_tables(folder, f_order=orders, **(defaults | dimensions))


def write_large_text_tables(folder: Path) -> str:
    """Write matching warehouse and wide source orders with ``LARGE_TEXT_BYTES`` of random text."""
    length = LARGE_TEXT_BYTES // LARGE_TEXT_ORDER_COUNT
    products = [
        make_product(n, description=Random(n).randbytes(length // 2).hex())
        for n in range(400)
    ]
    customers = [customer(n) for n in range(101)]
    orders = [
        order(n, product_id=n % 400, customer_id=n % 101)
        for n in range(LARGE_TEXT_ORDER_COUNT)
    ]
    records = [
        record(o, products[o["product_id"]], customers[o["customer_id"]])
        for o in orders
    ]
    tables = {
        "d_product": products,
        "d_customer": customers,
        "src1_orders_wide": records,
    }
    return write_star_schema(folder, orders, **tables)


def _prefix_columns(prefix: str, values: dict) -> dict:
    load_dttm = values.pop("load_dttm", DEFAULT_LOAD_DTTM)
    return {f"{prefix}_{name}": value for name, value in values.items()} | {
        "load_dttm": load_dttm
    }
