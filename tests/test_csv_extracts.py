"""Tests that CSV extracts round-trip losslessly and malformed rows are quarantined."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starloom.schemas import ORDER_RECORD
from starloom.sources.csv_extracts import (
    INGESTED_ORDERS,
    UNREADABLE_ROWS,
    ingest_extract,
    write_extract,
)
from starloom.sources.systems import SRC1_ORDERS
from starloom.sources.tables import read_table
from starloom.storage.store import Store
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.made_up import customer, order, make_product, record, write_tables

HEADER = ",".join(ORDER_RECORD.fieldNames())

# Synthetic values that exercise CSV parser edge cases.
EDGE_CASE_STRINGS = [
    *(None, "", " ", "  padded\t", "null", "NULL", "\\N", "n/a", "#note"),
    *('"', '""', '"quoted"', 'a "b", c', '",', ',"', ",", "'"),
    *("\\", 'back\\"slash', "ends with \\", "\\n"),
    *("\n", "two\nlines", "\n\nblank\n\n", "\r", "dos\r\nline", "old\rmac", '"\n"'),
    *(
        "Зоя 😀",
        "e\u0301",
        "\ufeffmark",
        "\u2028",
        "\u0085",
        "nul\0byte",
        "\0",
        "long, " * 5000,
    ),
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def test_csv_round_trip_preserves_all_values(spark, tmp_path, store):
    records = [
        record(
            order(n, status=text),
            make_product(1, description=text),
            customer(1, email=text),
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    boundary_row = record(
        order(-(2**63), "0001-01-01", "9999-12-31"),
        make_product(1, "-9999999999999.99"),
    )
    folder = write_tables(
        tmp_path, src1_orders_wide=[*records, boundary_row, boundary_row, {}]
    )
    source_df = read_table(spark, folder, SRC1_ORDERS)
    write_extract(source_df, f"{folder}/extract")
    ingest_extract(f"{folder}/extract", store)
    assert_tables_equal(store.read(INGESTED_ORDERS), source_df)
    assert store.read(UNREADABLE_ROWS).isEmpty()


def test_malformed_rows_are_quarantined_once_with_raw_text(tmp_path, store):
    # Deliberately corrupted rows: a non-numeric ID, an invalid date, and a truncated row.
    malformed = [
        "one" + "," * 18,
        '2,2022-02-30,,"two\nlines"' + "," * 15,
        "3,2022-01-03",
    ]
    # Values that a lenient parser would silently coerce to different values.
    malformed += [
        f"5,{day}" + "," * 17 for day in ("2022", "2022-01-03 junk", '"2022-01-03\n"')
    ]
    malformed += [
        f'6,,,""{"," * 10}{price},,"a ""b""",,,'
        for price in ('"12,50"', "10.005", "1e3")
    ]
    malformed += [f"{order_id}" + "," * 18 for order_id in ("7.5", 2**63)]
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text("\n".join([HEADER, *malformed, "4" + "," * 18]) + "\n")
    for _ in range(2):
        ingest_extract(str(csv_path), store)
    assert to_sorted_tuples(store.read(INGESTED_ORDERS), "order_id") == [(4,)]
    quarantined = to_sorted_tuples(store.read(UNREADABLE_ROWS))
    assert [text.rstrip("\n") for _, text in quarantined] == sorted(malformed)
    assert all(source.endswith("orders.csv") for source, _ in quarantined)


def test_rejects_extract_with_reordered_columns(tmp_path, store):
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text(
        ",".join(reversed(ORDER_RECORD.fieldNames())) + "\n" + "," * 18 + "\n"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        ingest_extract(str(csv_path), store)
    assert store.snapshot().version == 0
