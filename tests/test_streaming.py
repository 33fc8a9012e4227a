"""Tests for the streaming jobs across micro-batches, with a stop after each and a simulated crash."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom.operators.joins import union_all
from starloom.plans.mart.model import REPORT_TABLE
from starloom.plans.warehouse.model import ENTITIES, ORDERS, PRODUCTS, REJECTED_RECORDS
from starloom.plans.warehouse.queries import WAREHOUSE_IDS
from starloom.plans.warehouse.star import Star, orders_with_attributes
from starloom.plans.warehouse.store import Warehouse
from starloom.sources.systems import SRC1_ORDERS, SRC2, SRC3_ORDERS, SYSTEMS
from starloom.sources.tables import folder_reader, read_table
from starloom.storage.scratch import materialize
from starloom.storage.store import Draft, Snapshot
from starloom.streaming import jobs, monitors, staging
from starloom.streaming.batches import read_stream
from starloom.streaming.warehouse import load_job, report_job
from tests.compare import (
    SOURCE_TABLES,
    STAR_TABLES,
    Duck,
    assert_tables_equal,
    to_sorted_tuples,
    count_shuffled_rows,
)
from tests.made_up import DEFAULT_LOAD_DTTM, order, write_star_schema, write_tables


@pytest.fixture
def duck(rough) -> Duck:
    return Duck(rough)


@pytest.fixture
def deliver(spark, tmp_path, duck, monkeypatch, as_if_large):
    """Return a function that runs a job over two micro-batches and returns the store snapshot after each.

    The second half of each table arrives first. The job crashes right after publishing the second
    batch, before Spark commits it to the checkpoint, so that batch is replayed on restart.
    """
    original_publish = Draft.publish

    def publish_then_crash(draft: Draft) -> None:
        original_publish(draft)
        raise RuntimeError("simulated crash")

    def run(make_job, *tables) -> tuple[Snapshot, Snapshot]:
        input_folder = tmp_path / "inbox"
        store = Warehouse(spark, str(tmp_path / "store"))
        rows_by_table = {
            table.name: duck.query(f"FROM {table.name}").to_pylist() for table in tables
        }

        def process_available() -> Snapshot:
            streams = [read_stream(spark, str(input_folder), table) for table in tables]
            return make_job(*streams).catch_up(store).snapshot()

        write_tables(
            input_folder,
            **{name: rows[len(rows) // 2 :] for name, rows in rows_by_table.items()},
        )
        first = process_available()
        write_tables(
            input_folder,
            **{name: rows[: len(rows) // 2] for name, rows in rows_by_table.items()},
        )
        with monkeypatch.context() as patch:
            patch.setattr(Draft, "publish", publish_then_crash)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                process_available()
        last = process_available()
        assert (first.version, last.version) == (1, 2)
        return first, last

    return run


def test_staging_emits_each_record_exactly_once(spark, deliver, duck, rough):
    def make_job(*streams):
        return staging.staging_job(
            dict(zip(SYSTEMS, streams)), folder_reader(spark, rough)
        )

    _, snapshot = deliver(make_job, *[system.orders for system in SYSTEMS])
    assert_tables_equal(
        snapshot.read(staging.STAGED_RECORDS), duck.defined("staged_records")
    )


def test_catalogue_join_is_independent_of_arrival_order(deliver, duck):
    _, snapshot = deliver(staging.catalogue_join_job, *SRC2.tables)
    assert_tables_equal(
        snapshot.read(staging.MATCHED_ORDERS), duck.defined("catalogue_matches")
    )


def test_order_states_never_regress(deliver, duck):
    _, snapshot = deliver(monitors.order_status_job, SRC3_ORDERS)
    assert_tables_equal(
        snapshot.read(monitors.ORDER_STATES), duck.defined("order_states")
    )


def test_revenue_attributes_late_orders_to_their_event_month(
    spark, deliver, duck, rough
):
    products_df = read_table(spark, rough, PRODUCTS.table)
    _, snapshot = deliver(
        lambda orders_df: monitors.revenue_job(orders_df, products_df), ORDERS.table
    )
    assert_tables_equal(
        snapshot.read(monitors.PLATFORM_REVENUE), duck.defined("platform_revenue")
    )


def test_load_activity_includes_late_data(spark, deliver, duck):
    _, snapshot = deliver(monitors.load_activity_job, ORDERS.table)
    assert_tables_equal(
        snapshot.read(monitors.LOAD_ACTIVITY), duck.defined("load_activity")
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streaming_load_matches_batch_load_and_preserves_ids(deliver, duck):
    first, last = deliver(load_job, SRC1_ORDERS)
    for table in SOURCE_TABLES[1:] + STAR_TABLES:
        duck.run(f"DELETE FROM {table.name}")
    assert_tables_equal(
        orders_with_attributes(Star(last.read)),
        duck.defined("load_warehouse"),
        ignore=[*WAREHOUSE_IDS, "old_order_id", "load_dttm"],
    )
    assert_tables_equal(
        last.read(REJECTED_RECORDS), duck.defined("quarantine_null_keys")
    )
    for entity in ENTITIES:
        columns = entity.id_column, *entity.key
        first_keys, last_keys = (
            set(to_sorted_tuples(snapshot.read(entity.table), *columns))
            for snapshot in (first, last)
        )
        assert first_keys <= last_keys


def test_streaming_mart_matches_full_build_and_preserves_ids(
    spark, deliver, duck, rough
):
    dimensions = Star.open(spark, rough)
    first, last = deliver(
        lambda orders_df: report_job(orders_df, dimensions), ORDERS.table
    )
    assert_tables_equal(
        last.read(REPORT_TABLE), duck.defined("complete_report_rows"), ignore=["id"]
    )
    columns = "id", "customer_id", "report_period"
    first_keys, last_keys = (
        set(to_sorted_tuples(snapshot.read(REPORT_TABLE), *columns))
        for snapshot in (first, last)
    )
    assert first_keys <= last_keys


def test_streaming_mart_counts_only_latest_order_version(spark, tmp_path):
    completed_order = order(
        1, status="done", load_dttm=DEFAULT_LOAD_DTTM.replace(day=9)
    )
    folder = write_star_schema(tmp_path, [completed_order])
    write_tables(tmp_path, f_order=[order(1, status="created")])
    orders_df = read_stream(spark, folder, ORDERS.table, files_per_batch=1)
    job = report_job(orders_df, Star.open(spark, folder))
    mart = job.catch_up(Warehouse(spark, f"{folder}/mart")).snapshot()
    assert mart.version == 2
    assert to_sorted_tuples(
        mart.read(REPORT_TABLE), "count_order", "count_order_done"
    ) == [(1, 1)]


@pytest.mark.parametrize(
    ("wire", "tables"),
    [
        (jobs.staging, [system.orders for system in SYSTEMS]),
        (jobs.catalogue_join, SRC2.tables),
        (jobs.load, [SRC1_ORDERS]),
        (jobs.report, [ORDERS.table]),
    ],
)
def test_small_batch_does_not_shuffle_historical_data(
    spark, data_dir, tmp_path, wire, tables
):
    folder = str(data_dir / "sf0.01")
    store = Warehouse(spark, str(tmp_path))
    job = wire(spark, folder)
    source_dfs = [
        read_table(spark, folder, t).withColumn("table_name", F.lit(t.name))
        for t in tables
    ]
    history_df = union_all(source_dfs, fill_missing=True).select(job.rows.columns)
    sample_df = union_all(
        [df.dropna().limit(2) for df in source_dfs], fill_missing=True
    )
    column_updates = {"order_completion_date": F.make_date(*map(F.lit, (2030, 1, 1)))}
    batch_df = materialize(
        sample_df.withColumns(column_updates).select(history_df.columns).coalesce(1)
    )

    job.apply_once(store, history_df, 0)
    before = store.snapshot()
    assert (
        count_shuffled_rows(spark, lambda: job.apply_once(store, batch_df, 1))
        < history_df.count() / 20
    )
    for entity in ENTITIES if wire is jobs.load else ():
        old_folders, new_folders = (
            set(snapshot.folders(entity.table))
            for snapshot in (before, store.snapshot())
        )
        assert len(old_folders) >= 16 and len(old_folders - new_folders) <= 2


def test_stream_config_does_not_leak_into_shared_session(spark, tmp_path, monkeypatch):
    conf_changes = []
    monkeypatch.setattr(spark.conf, "set", lambda *args: conf_changes.append(args))
    store = Warehouse(spark, str(tmp_path / "store"))
    query = jobs.load_activity(spark, write_star_schema(tmp_path, [order(1)])).start(
        store
    )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions == 4
        and not conf_changes
    )


def test_stream_fails_on_file_missing_required_column(spark, tmp_path):
    folder = write_star_schema(tmp_path, [order(1)])
    store = Warehouse(spark, str(tmp_path / "store"))
    (file,) = (tmp_path / "f_order.parquet").iterdir()
    pq.write_table(
        pq.read_table(file).drop_columns("order_status"), file.with_stem("deficient")
    )
    with pytest.raises(
        StreamingQueryException, match="f_order lacks the columns order_status"
    ):
        jobs.revenue(spark, folder).catch_up(store)
    assert store.snapshot().version == 0
