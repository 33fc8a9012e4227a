"""Tests that a mart refresh matches a full build, preserves ids and recovers from a crash."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.defaults import EXTRACT_TIME, LAST_REFRESH, MONTHLY_REFRESHES
from starloom.definitions import get_sql_definition
from starloom.errors import ConstraintError
from starloom.operators.merge import OnMatch
from starloom.plans.erasure import anonymise_customers
from starloom.plans.mart import queries, steps
from starloom.plans.mart.model import SNAPSHOT
from starloom.plans.mart.refresh import ReportMart
from starloom.plans.warehouse.repair import repair_duplicates
from starloom.plans.warehouse.star import Star
from starloom.plans.warehouse.store import Warehouse
from starloom.quality.mart import check_mart_drift, find_mart_drift
from tests.compare import Duck, assert_tables_equal, get_physical_plan, to_sorted_tuples
from tests.made_up import craftsman, customer, order, make_product, write_star_schema

KEY_COLUMNS = ("customer_id", "report_period")
NOT_NULL_PREDICATE = "COLUMNS(* EXCLUDE (median_time_order_completed)) IS NOT NULL"


def make_march_timestamp(day: int, hour: int = 10) -> datetime:
    return datetime(2022, 3, day, hour, tzinfo=UTC)


@pytest.fixture
def mart(spark, tmp_path) -> ReportMart:
    return ReportMart(spark, str(tmp_path / "mart"))


@pytest.fixture
def star(spark, tmp_path_factory):
    """Return a factory that builds a star schema from the given orders and dimensions."""
    return lambda *orders, **dimensions: Star.open(
        spark, write_star_schema(tmp_path_factory.mktemp("star"), orders, **dimensions)
    )


def assert_matches_full_build(result, duck: Duck, *extra_columns: str) -> None:
    assert_tables_equal(
        result, duck.defined("complete_report_rows"), ignore=["id", *extra_columns]
    )
    ids = result["id"].to_pylist()
    assert len(set(ids)) == len(ids) and min(ids, default=1) > 0


def compute_expected_watermark_log(duck: Duck, run_times) -> list[tuple]:
    """Compute the expected watermark log entry for each run in plain Python."""
    orders = duck.defined("joined_orders").to_pylist()
    log = []
    for run_id, run_ts in enumerate(run_times, start=1):
        watermark_date = max((entry[-1] for entry in log), default=date(1900, 1, 1))
        watermark = datetime.fromordinal(watermark_date.toordinal()).replace(tzinfo=UTC)
        delta = [o for o in orders if watermark < o["changed_at"] <= run_ts]
        load_timestamps = [
            o[f"{d}_load_dttm"]
            for o in delta
            for d in ("craftsman", "product", "customer")
        ]
        keys = {(o["customer_id"], o["report_period"]) for o in delta}
        logged_date = max(load_timestamps, default=run_ts).date()
        log.append(
            (run_id, run_ts.date(), watermark_date, len(delta), len(keys), logged_date)
        )
    return log


def test_initial_refresh_matches_full_build(spark, sample, duck):
    assert_matches_full_build(queries.build_report_mart(spark, sample).toArrow(), duck)


def test_incremental_refresh_matches_full_build(spark, tables):
    duck = Duck(tables)
    result = queries.refresh_report(spark, tables).toArrow()
    assert_matches_full_build(result, duck, "action")

    changed_keys = set(
        to_sorted_tuples(duck.defined("changed_report_keys"), *KEY_COLUMNS)
    )
    existing_keys = set(
        to_sorted_tuples(
            duck.forget_after(LAST_REFRESH).defined("complete_report_rows"),
            *KEY_COLUMNS,
        )
    )
    for action, *key in to_sorted_tuples(result, "action", *KEY_COLUMNS):
        action_if_matched = "updated" if tuple(key) in changed_keys else "kept"
        assert action == (
            action_if_matched if tuple(key) in existing_keys else "inserted"
        )


def test_changed_ids_filter_scan_when_only_ids_fit_broadcast_threshold(
    spark, data_dir, configure
):
    folder = str(data_dir / "sf0.01")
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    changed_df = steps.changed_since(spark, folder)
    assert not [file for file in changed_df.inputFiles() if "f_order" in file]
    assert_tables_equal(changed_df, Duck(folder).defined("changed_since"))


def test_timestamp_filter_is_pushed_down_when_no_dimension_has_changed(
    spark, tmp_path, as_if_large
):
    folder = write_star_schema(
        tmp_path, [order(1), order(2, "2022-02-03", load_dttm=make_march_timestamp(2))]
    )
    changed_df = steps.changed_since(spark, folder, make_march_timestamp(1))
    (scan,) = [
        node
        for node in get_physical_plan(changed_df, "formatted").split("\n\n")
        if "f_order" in node
    ]
    assert "GreaterThan(load_dttm" in scan
    assert to_sorted_tuples(changed_df, "order_id") == [(2,)]


def test_previews_match_refresh_for_quarantined_customers(spark, tmp_path, mart):
    old_orders = [order(n, customer_id=n) for n in (1, 2, 3, 4)]
    initial_customers = [
        customer(1),
        customer(2, address=None),
        customer(3, email=None),
        customer(4),
    ]
    initial_folder = write_star_schema(
        tmp_path / "first", old_orders, d_customer=initial_customers
    )
    mart.refresh(Star.open(spark, initial_folder), make_march_timestamp(1))
    rows_before = set(to_sorted_tuples(mart.rows().drop("id")))

    updated_customers = [
        customer(1),
        customer(2, load_dttm=make_march_timestamp(2)),
        *initial_customers[2:],
    ]
    order_specs = [
        (1, "2022-01-09"),
        (1, "2022-02-09"),
        (3, "2022-01-09"),
        (3, "2022-02-09"),
    ]
    new_orders = [
        order(n, order_date, customer_id=customer_id, load_dttm=make_march_timestamp(2))
        for n, (customer_id, order_date) in enumerate(order_specs, start=5)
    ]
    folder = write_star_schema(
        tmp_path / "second", old_orders + new_orders, d_customer=updated_customers
    )
    inserts, updates, affected_keys = (
        step(spark, folder, make_march_timestamp(1), mart.store.location).toArrow()
        for step in (steps.report_inserts, steps.report_updates, steps.affected_keys)
    )
    assert to_sorted_tuples(inserts, *KEY_COLUMNS) == [(1, "2022-02"), (2, "2022-01")]
    assert to_sorted_tuples(updates, *KEY_COLUMNS) == [
        (1, "2022-01")
    ] and to_sorted_tuples(affected_keys) == [(1,)]
    mart.refresh(Star.open(spark, folder), make_march_timestamp(3))
    assert set(to_sorted_tuples(mart.rows().drop("id"))) - rows_before == {
        *to_sorted_tuples(inserts),
        *to_sorted_tuples(updates),
    }


def test_anonymisation_preserves_ids_covers_quarantine_and_is_idempotent(
    spark, tmp_path, mart
):
    orders = [
        order(1, "2022-02-01"),
        order(2, customer_id=2),
        order(3, None, customer_id=2),
    ]
    folder = write_star_schema(tmp_path, orders, d_customer=[customer(1), customer(2)])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).adopt(folder)
    mart.refresh(warehouse.star(), make_march_timestamp(1))
    ids = to_sorted_tuples(mart.rows(), "customer_id", "id")

    args = spark, warehouse.location, mart.store.location, date(2022, 2, 1)
    assert list(anonymise_customers(*args, make_march_timestamp(2)).values()) == [
        1,
        1,
        1,
    ]
    assert list(anonymise_customers(*args, make_march_timestamp(3)).values()) == [
        0,
        0,
        0,
    ]
    assert to_sorted_tuples(mart.rows(), "customer_id", "id") == ids
    assert to_sorted_tuples(mart.rows(), "customer_name") == [
        ("Customer 1",),
        ("erased",),
    ]
    assert to_sorted_tuples(mart.rejected_rows(), "customer_email") == [("erased-2",)]
    assert warehouse.star().last_load_time() == make_march_timestamp(2)


def test_restarted_refresh_matches_full_build(spark, sample, duck):
    result = queries.refresh_report_restart(spark, sample).toArrow()
    assert_matches_full_build(result, duck, "log_rows")
    assert set(result["log_rows"].to_pylist()) == {2}


def test_refresh_series_matches_expected_watermark_log(spark, sample, duck):
    expected = compute_expected_watermark_log(duck, MONTHLY_REFRESHES)
    assert to_sorted_tuples(queries.refresh_report_series(spark, sample)) == expected


def test_log_and_watermark_can_be_previewed(spark, sample, duck):
    expected = [
        (run[0], run[-1])
        for run in compute_expected_watermark_log(duck, [LAST_REFRESH, EXTRACT_TIME])
    ]
    assert to_sorted_tuples(steps.log_load(spark, sample)) == expected
    assert to_sorted_tuples(steps.read_watermark(spark, sample)) == [
        (max(day for _, day in expected),)
    ]


def test_snapshot_mart_keeps_latest_complete_row_per_customer(spark, tables):
    duck = Duck(tables)
    complete_rows_sql = (
        f"FROM ({get_sql_definition('customer_snapshot')}) WHERE {NOT_NULL_PREDICATE}"
    )
    duck.replace("later", complete_rows_sql)
    duck.forget_after(LAST_REFRESH).replace("earlier", complete_rows_sql)
    expected = duck.query(
        "SELECT kept.*, earlier.report_period AS old_report_period"
        " FROM (FROM later UNION ALL FROM earlier ANTI JOIN later USING (customer_id)) kept"
        " LEFT JOIN earlier USING (customer_id)"
    )
    assert_tables_equal(
        queries.refresh_customer_snapshot(spark, tables), expected, ignore=["id"]
    )


def test_refresh_is_published_atomically(spark, sample, duck):
    states = {
        row.moment: row
        for row in queries.publish_refresh_atomically(spark, sample).collect()
    }
    assert states["after_crash"][1:] == states["before"][1:]
    for phase, log_rows in ("after_publish", 2), ("before", 1):
        complete_count = len(duck.defined("complete_report_rows"))
        assert (states[phase].log_rows, states[phase].mart_rows) == (
            log_rows,
            complete_count,
        )
        assert (
            states[phase].rejected_rows
            == len(duck.defined("customer_report")) - complete_count
        )
        duck.forget_after(LAST_REFRESH)


def test_retry_after_crash_before_log_write_preserves_ids_and_quarantines_once(
    spark, tmp_path, star
):
    mart = ReportMart(spark, str(tmp_path / "mart"), str(tmp_path / "log"))
    warehouse = star(order(1), order(2, "2022-02-03"), order(3, None))
    mart.prepare_refresh(warehouse, make_march_timestamp(1)).mart_draft.publish()
    before_df = mart.rows()
    assert mart.log().isEmpty()

    mart.refresh(warehouse, make_march_timestamp(1))
    assert_tables_equal(mart.rows(), before_df)
    assert to_sorted_tuples(mart.rejected_rows(), "missing_columns") == [
        ("report_period",)
    ]
    assert mart.log().count() == 1


def test_row_restored_from_quarantine_gets_new_id(mart, star):
    for day, address, expected_ids in (
        (1, "Here", [(1,)]),
        (2, None, []),
        (3, "There", [(2,)]),
    ):
        customer_row = customer(1, address=address, load_dttm=make_march_timestamp(day))
        mart.refresh(
            star(order(1), d_customer=[customer_row]), make_march_timestamp(day)
        )
        assert to_sorted_tuples(mart.rows(), "id") == expected_ids
        assert mart.rejected_rows().count() == 1 - len(expected_ids)


def test_snapshot_keeps_existing_row_when_new_row_is_incomplete(mart, star):
    products = [make_product(1), make_product(2, None)]
    null_price_order = order(
        2, "2022-02-03", product_id=2, load_dttm=make_march_timestamp(2)
    )
    warehouse = star(order(1), null_price_order, d_product=products)
    mart.reset(SNAPSHOT)
    for day in 1, 2:
        mart.refresh(warehouse, make_march_timestamp(day))
    assert to_sorted_tuples(mart.rows(), "id", "report_period") == [(1, "2022-01")]
    assert to_sorted_tuples(mart.rejected_rows(), "report_period") == [("2022-02",)]


def test_timestamp_equal_to_watermark_is_excluded_from_delta(mart, star):
    warehouse = star(
        order(1), d_customer=[customer(1, load_dttm=make_march_timestamp(1, hour=0))]
    )
    assert mart.refresh(warehouse, make_march_timestamp(1)).logged_date == date(
        2022, 3, 1
    )
    summary = mart.refresh(warehouse, make_march_timestamp(5))
    assert (summary.delta_orders, summary.logged_date) == (0, date(2022, 3, 5))


def test_reset_truncates_tables_and_restarts_id_sequence(mart, star):
    warehouse = star(order(1))
    mart.refresh(warehouse, make_march_timestamp(1))
    mart.reset()
    assert (
        mart.rows().isEmpty()
        and mart.log().isEmpty()
        and len(mart.rows().columns) == 19
    )
    mart.refresh(warehouse, make_march_timestamp(2))
    assert (
        to_sorted_tuples(mart.rows(), "id")
        == to_sorted_tuples(mart.log(), "id")
        == [(1,)]
    )


def test_rejects_entire_batch_with_null_value_or_duplicate_id(mart, star):
    mart.refresh(star(order(1)), make_march_timestamp(1))
    valid_df = mart.rows().withColumn("id", F.lit(7).cast("long"))
    mart.write_batch(valid_df)
    null_name_df = valid_df.withColumn("customer_name", F.lit(None).cast("string"))
    for batch_df in null_name_df, valid_df.union(valid_df):
        with pytest.raises(ConstraintError):
            mart.write_batch(batch_df)
    assert_tables_equal(mart.rows(), valid_df)
    mart.refresh(star(order(1), order(2, "2022-02-03")), make_march_timestamp(2))
    assert to_sorted_tuples(mart.rows(), "id") == [(7,), (8,)]


def test_refresh_after_repair_drops_rows_of_merged_customers(spark, tmp_path, mart):
    orders = [order(1), order(2, "2022-01-09", customer_id=2)]
    source_folder = write_star_schema(
        tmp_path / "given", orders, d_customer=[customer(1), customer(1, id=2)]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).adopt(source_folder)
    mart.refresh(warehouse.star(), make_march_timestamp(1))
    repair_duplicates(warehouse)
    drift_df = find_mart_drift(mart, warehouse.star())
    assert to_sorted_tuples(drift_df, "customer_id", "finding") == [
        (1, "stale"),
        (2, "extra"),
    ]

    mart.refresh(warehouse.star(), make_march_timestamp(2))
    assert to_sorted_tuples(mart.rows(), "customer_id", "count_order") == [(1, 2)]
    assert mart.refresh(warehouse.star(), make_march_timestamp(3)).mark_date == date(
        2022, 1, 1
    )


def test_drift_check_reports_missing_rows_and_stale_columns(spark, tables):
    def get_rows_by_key(duck: Duck) -> dict:
        rows = duck.defined("complete_report_rows").to_pylist()
        return {(row["customer_id"], row["report_period"]): row for row in rows}

    current_rows = get_rows_by_key(Duck(tables))
    mart_rows = get_rows_by_key(Duck(tables).forget_after(LAST_REFRESH))
    expected = [
        (*key, "missing", None) for key in current_rows.keys() - mart_rows.keys()
    ]
    for key, row in mart_rows.items():
        if stale_columns := [
            column for column in row if row[column] != current_rows[key][column]
        ]:
            expected.append((*key, "stale", ",".join(stale_columns)))
    assert to_sorted_tuples(check_mart_drift(spark, tables)) == sorted(expected)
