"""End-to-end tests for the CLI, invoked as a scheduler would invoke it."""

import json

import pytest

from starloom.cli import main
from starloom.plans.mart.refresh import ReportMart
from starloom.plans.warehouse.store import Warehouse
from starloom.quality.load_preview import reconcile_warehouse
from starloom.sources.csv_extracts import write_extract
from starloom.sources.systems import SRC1_ORDERS
from starloom.sources.tables import read_table
from tests.compare import to_sorted_tuples
from tests.made_up import customer, order, record, write_star_schema, write_tables


@pytest.fixture
def folder(spark, tmp_path) -> str:
    return write_star_schema(
        tmp_path, [order(1)], src1_orders_wide=[record(order(9, "2022-02-03"))]
    )


def test_pipeline_from_adopt_to_export(spark, folder, tmp_path, capsys):
    def run_cli(*argv: str) -> dict:
        assert main(argv) == 0
        return json.loads(capsys.readouterr().out or "{}")

    warehouse = ("--warehouse", f"{folder}/warehouse")
    mart = ("--mart", f"{folder}/mart")
    run_cli("adopt", "--tables", folder, *warehouse)
    run_cli("reset-mart", *mart)
    assert run_cli("refresh", *warehouse, *mart)["delta_orders"] == 1
    sources = "--sources", write_tables(tmp_path / "others"), f"src1={folder}"
    result = run_cli("nightly", *sources, *warehouse, *mart, "--changes-only")
    assert result["load"]["f_order"] == {"inserted": 1, "changed": 0}

    assert run_cli("verify-mart", *warehouse, *mart) == {}
    periods = [("2022-01",), ("2022-02",)]
    assert (
        to_sorted_tuples(ReportMart(spark, mart[1]).rows(), "report_period") == periods
    )
    export_path = run_cli("export", *warehouse, "--location", f"{folder}/export")[
        "folder"
    ]
    assert to_sorted_tuples(spark.read.parquet(export_path), "report_period") == periods
    assert run_cli("superseded", "--location", mart[1])["folders"]

    assert (
        run_cli("anonymise", *warehouse, *mart, "--active-since", "2023-01-01")[
            "d_customer"
        ]
        == 1
    )
    names_query = "SELECT DISTINCT customer_name FROM customer_report_datamart"
    run_cli("sql", names_query, *warehouse, *mart, "--output", f"{folder}/names")
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/names")) == [("erased",)]


def test_releasing_unmatched_orders_is_idempotent(spark, tmp_path, capsys):
    folder = write_tables(
        tmp_path,
        ext_orders=[record(order(n), customer(n)) for n in (1, 2, 2, 3)],
        ext_customers=[customer(1)],
        next_lookups=[customer(2) | {"source_table": "ext_customers"}] * 2,
    )
    location = "--location", f"{folder}/staging"
    release_args = ["release", "--tables", folder, "--delivery", folder, *location]
    stage_args = ["stage", "--sources", folder, *location]
    for argv, counts in (
        (stage_args, [1, 2]),
        (release_args, [2, 1]),
        (release_args, [2, 1]),
    ):
        assert main(argv) == 0
        assert list(json.loads(capsys.readouterr().out).values()) == counts


def test_report_runs_on_stream_loaded_warehouse(spark, folder):
    warehouse = f"{folder}/warehouse"
    output = f"{folder}/cohorts"
    buckets = "--buckets", "4", "3"
    assert (
        main(["stream", "load", "--tables", folder, "--location", warehouse, *buckets])
        == 0
    )
    query = "analytics.customers.cohort_retention"
    assert main(["query", query, "--tables", warehouse, "--output", output]) == 0
    assert to_sorted_tuples(spark.read.parquet(output), "cohort") == [("2022-02",)]
    assert to_sorted_tuples(reconcile_warehouse(spark, folder, warehouse)) == [
        ("2022-02", 0, 0, 1, 0)
    ]


def test_loads_csv_files_into_warehouse(spark, folder):
    files, landing, warehouse = (
        f"{folder}/{name}" for name in ("files", "landing", "warehouse")
    )
    write_extract(read_table(spark, folder, SRC1_ORDERS), files)
    assert main(["ingest", "--files", files, "--location", landing]) == 0
    assert main(["load-ingested", "--location", landing, "--warehouse", warehouse]) == 0
    assert main(["repair", "--warehouse", warehouse]) == 0
    assert Warehouse(spark, warehouse).star().orders.count() == 1


def test_missing_warehouse_error_is_reported_without_traceback(folder, capsys):
    assert (
        main(
            ["refresh", "--warehouse", f"{folder}/nowhere", "--mart", f"{folder}/mart"]
        )
        == 1
    )
    assert "holds no warehouse" in capsys.readouterr().err
