"""Tests for the warehouse load: full tables against reference SQL, and each rule on small inputs."""

import shutil
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from starloom.defaults import EXTRACT_TIME, NEXT_DELIVERY_TIME
from starloom.errors import SourceSchemaError, WarehouseStateError
from starloom.operators.merge import OnMatch
from starloom.plans.warehouse import queries
from starloom.plans.warehouse.load import (
    WarehouseLoad,
    MergeCounts,
    load_warehouse,
    stage,
)
from starloom.plans.warehouse.model import (
    CHANGE_LOG,
    CRAFTSMEN,
    CUSTOMERS,
    DIMENSIONS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    REJECTED_RECORDS,
    REPLACED_IDS,
)
from starloom.plans.warehouse.repair import repair_duplicates
from starloom.plans.warehouse.star import Star
from starloom.plans.warehouse.store import Warehouse
from starloom.quality.contributions import source_contributions
from starloom.quality.sources import source_load_audit
from starloom.schemas import ORDER
from starloom.sources.staging import joined_records, open_sources, staged_records
from starloom.sources.systems import SRC1, SYSTEMS, SourceSystem
from starloom.storage.table import Table
from tests.compare import SOURCE_TABLES, Duck, assert_tables_equal, to_sorted_tuples
from tests.made_up import (
    customer,
    order,
    make_product,
    record,
    write_star_schema,
    write_tables,
)

RUN_TIME = datetime(2022, 3, 1, 10, tzinfo=UTC)
NEXT_RUN_TIME = datetime(2022, 3, 2, 10, tzinfo=UTC)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def load(spark, tmp_path_factory, warehouse):
    """Return a function that loads wide order records into the ``warehouse`` fixture."""

    def load_records(*records, run_ts=RUN_TIME, **options):
        sources = write_tables(
            tmp_path_factory.mktemp("sources"), src1_orders_wide=records
        )
        return load_warehouse(
            spark, sources, warehouse.location, run_ts, [SRC1], **options
        )

    return load_records


def test_load_matches_reference_sql(spark, tables):
    duck = Duck(tables)
    result = queries.load_warehouse(spark, tables).toArrow()
    assert_tables_equal(result, duck.defined("load_warehouse"), ignore=["order_id"])

    max_id = duck.value("SELECT coalesce(max(order_id), 0) FROM f_order")
    id_pairs = to_sorted_tuples(result, "order_id", "old_order_id")
    new_ids = [new for new, old in id_pairs if old is None]
    assert new_ids == list(range(max_id + 1, max_id + 1 + len(new_ids)))
    assert all(old in (None, new) for new, old in id_pairs)


def test_order_upsert_matches_reference_sql(spark, tables):
    result = queries.upsert_orders(spark, tables).toArrow()
    assert_tables_equal(
        result, Duck(tables).defined("upsert_orders"), ignore=["order_id"]
    )
    id_pairs = to_sorted_tuples(result, "order_id", "old_id")
    existing = [(new, old) for new, old in id_pairs if old is not None]
    assert len(dict(id_pairs)) == len(id_pairs) and id_pairs[: len(existing)] == [
        (old, old) for _, old in existing
    ]


def test_second_load_rewrites_only_changed_month_partitions(spark, tables):
    duck = Duck(tables)

    def load_changes(run_ts: datetime) -> None:
        duck.load()
        for entity in ENTITIES:
            name = entity.table.name
            columns = "COLUMNS(* EXCLUDE (load_dttm))"
            changed_sql = (
                f"SELECT {columns} FROM {name} EXCEPT SELECT {columns} FROM old_{name}"
            )
            duck.replace(
                "changed",
                f"SELECT *, TIMESTAMPTZ '{run_ts}' load_dttm FROM ({changed_sql})",
            )
            unchanged_sql = (
                f"FROM old_{name} ANTI JOIN changed USING ({entity.id_column})"
            )
            duck.replace(name, f"FROM changed UNION ALL {unchanged_sql}")

    duck.replace("given", "SELECT order_id, order_id AS old_order_id FROM f_order")
    load_changes(EXTRACT_TIME)
    for table in SOURCE_TABLES:
        next_batch_sql = "(FROM next_orders UNION ALL BY NAME FROM next_lookups)"
        table_rows_sql = f"FROM {next_batch_sql} WHERE source_table = '{table.name}'"
        duck.replace(table.name, f"SELECT {', '.join(table.columns)} {table_rows_sql}")
    load_changes(NEXT_DELIVERY_TIME)
    expected = duck.query(
        f"""SELECT old_order_id, {", ".join(queries.RECORD_VALUES)}, o.load_dttm,
            greatest(a.load_dttm, b.load_dttm, c.load_dttm) AS dimension_load_dttm,
            strftime(order_created_date, '%Y-%m') AS report_period,
            CASE WHEN order_id NOT IN (SELECT order_id FROM old_f_order) THEN 'inserted'
                WHEN is_changed THEN 'updated' ELSE 'kept' END AS action,
            count(is_changed) OVER (PARTITION BY report_period) > 0 AS month_rewritten
        FROM f_order o LEFT JOIN given USING (order_id)
        LEFT JOIN (SELECT order_id, true AS is_changed FROM changed) USING (order_id)
        LEFT JOIN d_craftsman a USING (craftsman_id) LEFT JOIN d_product b USING (product_id)
        LEFT JOIN d_customer c USING (customer_id)"""
    )
    assert_tables_equal(
        queries.load_then_replay_changes_only(spark, tables), expected, ["order_id"]
    )


def test_load_reads_each_source_from_its_own_path(
    spark, sample, duck, tmp_path, warehouse
):
    source_paths = {system.name: str(tmp_path / system.name) for system in SYSTEMS}
    for system in SYSTEMS:
        (tmp_path / system.name).mkdir()
        for table in system.tables:
            shutil.copy(f"{sample}/{table.name}.parquet", source_paths[system.name])
    before = warehouse.adopt(sample).snapshot()
    with pytest.raises(SourceSchemaError, match="lacks the table ext_orders"):
        load_warehouse(
            spark,
            source_paths | {"ext": source_paths["src1"]},
            warehouse.location,
            EXTRACT_TIME,
        )
    load_warehouse(spark, source_paths, warehouse.location, EXTRACT_TIME)

    duck.load()
    duck.register("records", duck.defined("records_by_source"))
    resolved_sql = "records" + "".join(
        f" JOIN (SELECT {', '.join(d.key)}, min({d.id_column}) AS {d.name} FROM {d.table.name}"
        f" GROUP BY ALL) USING ({', '.join(d.key)})"
        for d in DIMENSIONS
    )
    expected = []
    for entity in ENTITIES:
        name = entity.table.name
        key_columns = ", ".join(entity.key)
        keys_sql = f"{key_columns} FROM records"
        if entity is ORDERS:
            keys_sql = (
                f"product, craftsman, customer, order_created_date FROM {resolved_sql}"
            )
        source_keys = [
            row
            for row in duck.rows(f"SELECT DISTINCT source, {keys_sql}")
            if None not in row
        ]
        sources_per_key = Counter(row[1:] for row in source_keys)
        action_counts = Counter(
            duck.rows(f"SELECT action, {key_columns} FROM merged_{name}")
        )
        for system in SYSTEMS:
            keys = [row[1:] for row in source_keys if row[0] == system.name]
            upsert_counts = [
                sum(action_counts[action, *k] for k in keys)
                for action in ("updated", "inserted")
            ]
            exclusive_key_count = sum(sources_per_key[k] == 1 for k in keys)
            expected.append(
                (system.name, name, len(keys), exclusive_key_count, *upsert_counts)
            )
    contributions_df = source_contributions(
        open_sources(spark, source_paths), before, warehouse.snapshot()
    )
    assert to_sorted_tuples(contributions_df) == sorted(expected)


def test_source_join_row_counts_match_audit(spark, rough):
    read = open_sources(spark, rough)
    counts = [(system.name, joined_records(read, system).count()) for system in SYSTEMS]
    assert sorted(counts) == to_sorted_tuples(
        source_load_audit(spark, rough), "source", "joined_records"
    )


def test_initial_load_assigns_one_surrogate_key_per_natural_key(spark, sample, duck):
    for entity in ENTITIES:
        duck.run(f"DELETE FROM {entity.table.name}")
    result = queries.load_warehouse_first(spark, sample).toArrow()
    id_columns = [*queries.WAREHOUSE_IDS, "old_order_id"]
    assert_tables_equal(result, duck.defined("load_warehouse"), ignore=id_columns)
    for entity in ENTITIES:
        pairs = set(to_sorted_tuples(result, entity.id_column, *entity.key))
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1:] for p in pairs})


def test_restarted_and_replayed_load_matches_uninterrupted_load(spark, sample, duck):
    duck.load()
    expected = [
        duck.rows(
            f"SELECT '{name}', count(old_id), count(*), count(*),"
            f" count(*) FILTER (load_dttm = '{EXTRACT_TIME}'), 0 FROM merged_{name}"
        )[0]
        for name in sorted(entity.table.name for entity in ENTITIES)
    ]
    assert to_sorted_tuples(queries.load_warehouse_restart(spark, sample)) == expected


def test_adding_source_matches_two_reference_sql_loads(spark, sample, duck):
    duck.replace("withheld", "FROM ext_orders")
    duck.run("DELETE FROM ext_orders")
    duck.load()
    duck.replace("ext_orders", "FROM withheld")
    duck.load()

    def get_expected_counts(name: str) -> tuple:
        changed_sql = f"SELECT * EXCLUDE (load_dttm) FROM old_{name}"
        changed_sql += f" EXCEPT SELECT * EXCLUDE (load_dttm) FROM {name}"
        before, after = duck.rows(f"SELECT count(old_id), count(*) FROM merged_{name}")[
            0
        ]
        return name, before, after - before, len(duck.query(changed_sql)), after

    expected = sorted(get_expected_counts(entity.table.name) for entity in ENTITIES)
    assert to_sorted_tuples(queries.add_external_source(spark, sample)) == expected


def test_change_log_lists_every_overwritten_value(spark, tables):
    duck = Duck(tables)
    duck.load()
    diff_queries = [
        f"SELECT '{e.table.name}' AS table_name, {e.id_column} AS row_id, '{name}' AS column_name,"
        f" was.{name}::VARCHAR AS old_value, now.{name}::VARCHAR AS new_value"
        f" FROM old_{e.table.name} was JOIN {e.table.name} now USING ({e.id_column})"
        " WHERE old_value IS DISTINCT FROM new_value"
        for e in ENTITIES
        for name in e.rule.attributes
    ]
    expected = duck.query(" UNION ALL ".join(diff_queries))
    assert_tables_equal(queries.load_changes_only(spark, tables), expected)


def test_address_comes_from_latest_order_even_if_null(load, warehouse):
    load(
        record(order(1, "2022-01-03"), customer(1, address="Old")),
        record(order(2, "2022-02-03"), customer(1, address=None)),
        record(order(3, None), customer(1, address="Undated")),
    )
    assert to_sorted_tuples(warehouse.read(CUSTOMERS.table), "customer_address") == [
        (None,)
    ]


def test_reload_clears_completion_date_and_preserves_ids_and_rows(load, warehouse):
    load(
        record(order(1, "2022-01-03", "2022-01-05", "done")),
        record(order(2, "2022-02-03")),
    )
    original_ids = to_sorted_tuples(
        warehouse.star().orders, "order_created_date", "order_id"
    )
    load(record(order(7, "2022-01-03", None, "delivery")), run_ts=NEXT_RUN_TIME)

    orders_df = warehouse.star().orders
    assert to_sorted_tuples(orders_df, "order_created_date", "order_id") == original_ids
    assert to_sorted_tuples(
        orders_df, "order_status", "order_completion_date", "load_dttm"
    ) == [
        ("created", None, RUN_TIME),
        ("delivery", None, NEXT_RUN_TIME),
    ]


def test_new_customer_does_not_reuse_id_referenced_by_orphaned_orders(
    load, warehouse, tmp_path
):
    warehouse.adopt(write_star_schema(tmp_path / "given", [order(1, customer_id=2)]))
    load(record(order(1), customer(7)))
    assert to_sorted_tuples(warehouse.star()[CUSTOMERS], "customer_id") == [(1,), (3,)]


def test_price_change_inserts_new_product_and_order(load):
    load(record(order(1), make_product(1, "10.00")))
    counts = load(record(order(1), make_product(1, "12.00")), run_ts=NEXT_RUN_TIME)
    assert (
        counts["d_product"] == counts["f_order"] == MergeCounts(inserted=1, changed=0)
    )


def test_null_key_record_is_quarantined_once_but_populates_other_dimensions(
    load, warehouse
):
    null_key_record = record(order(1), customer(1, email=None))
    load(null_key_record, null_key_record)
    load(null_key_record, run_ts=NEXT_RUN_TIME)
    assert to_sorted_tuples(warehouse.read(REJECTED_RECORDS), "missing_columns") == [
        ("customer_email",)
    ]
    star = warehouse.star()
    assert [star[e].count() for e in (CRAFTSMEN, PRODUCTS, CUSTOMERS, ORDERS)] == [
        1,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("size_limit", ["-1", "10MB"])
def test_changes_only_load_rewrites_only_changed_partition(
    load, warehouse, configure, size_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", size_limit)
    january = record(order(1, "2022-01-03"))
    load(january, record(order(2, "2022-02-03")))
    folders_before = set(warehouse.snapshot().all_folders())
    february = record(order(2, "2022-02-03", status="delivery"))
    load(
        january,
        february,
        run_ts=NEXT_RUN_TIME,
        on_match=OnMatch.IF_DIFFERENT,
        log_changes=True,
    )

    (replaced_folder,) = folders_before - set(warehouse.snapshot().all_folders())
    assert replaced_folder.endswith("part=2022-02")
    superseded = warehouse.superseded_folders()
    assert [f for f in superseded if warehouse.files.matches(f"{f}/part*")] == [
        replaced_folder
    ]
    assert to_sorted_tuples(warehouse.star().orders, "load_dttm") == [
        (RUN_TIME,),
        (NEXT_RUN_TIME,),
    ]
    logged_changes = to_sorted_tuples(
        warehouse.read(CHANGE_LOG), "old_value", "new_value"
    )
    assert logged_changes == [("created", "delivery")]


def test_partially_loaded_warehouse_rejects_reads_and_preserves_ids_on_restart(
    spark, tmp_path, warehouse
):
    sources = write_tables(tmp_path, src1_orders_wide=[record(order(1), customer(5))])
    with warehouse.begin() as txn:
        WarehouseLoad(stage(spark, sources), RUN_TIME).merge_dimensions(txn)
    with pytest.raises(WarehouseStateError):
        warehouse.star()

    write_tables(tmp_path, src1_orders_wide=[record(order(2), customer(4))])
    load_warehouse(spark, sources, warehouse.location, RUN_TIME)
    customers = to_sorted_tuples(
        warehouse.star()[CUSTOMERS], "customer_id", "customer_name"
    )
    assert customers == [(1, "Customer 5"), (2, "Customer 4")]


def test_readers_see_last_complete_version_during_load(
    spark, load, warehouse, tmp_path
):
    load(record(order(1), customer(1, address="Old")))
    updated_record = record(order(1), customer(1, address="New"))
    sources = write_tables(tmp_path, src1_orders_wide=[updated_record])
    for _ in range(2):
        with warehouse.begin() as txn:
            WarehouseLoad(
                stage(spark, sources, [SRC1]), NEXT_RUN_TIME
            ).merge_dimensions(txn, [CUSTOMERS])
    star = Star.open(spark, warehouse.location)
    assert to_sorted_tuples(star[CUSTOMERS], "customer_address") == [("Old",)]


def test_supports_non_parquet_sources(spark, duck, as_if_large):
    def read_from_duckdb(table: Table):
        return spark.createDataFrame(duck.query(f"FROM {table.name}"))

    assert_tables_equal(
        staged_records(open_sources(spark, read_from_duckdb)),
        duck.defined("staged_records"),
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("ext_customers", "customer_email"),
        ("src3_orders", "product_price"),
        ("src2_orders", "order_completion_date"),
        ("src2_catalogue", "craftsman_id"),
        ("f_order", "load_dttm"),
    ],
)
def test_rejects_table_when_one_file_lacks_required_column(
    spark, tmp_path, warehouse, table, column
):
    for _ in range(3):
        folder = write_tables(tmp_path, **{table: [record(order(1))]})
    part_file = sorted((tmp_path / f"{table}.parquet").iterdir())[1]
    pq.write_table(pq.read_table(part_file).drop_columns(column), part_file)
    error_pattern = f"{table} lacks the columns {column} in .*{part_file.name}"
    with pytest.raises(SourceSchemaError, match=error_pattern):
        if table == "f_order":
            warehouse.adopt(folder)
        load_warehouse(spark, folder, warehouse.location, RUN_TIME)
    assert warehouse.snapshot().version == 0


def test_rejects_source_system_missing_required_columns():
    with pytest.raises(SourceSchemaError, match="craftsman_name"):
        SourceSystem("bare", Table("bare_orders", StructType(ORDER)))


def test_repair_maps_removed_ids_and_is_idempotent(tmp_path, warehouse):
    duplicates = [
        customer(1),
        customer(1, id=2),
        customer(3, email=None),
        customer(3, id=4, email=None),
    ]
    orders = [
        order(1),
        order(2, customer_id=2, load_dttm=RUN_TIME),
        order(3, None),
        order(4, None),
    ]
    warehouse.adopt(
        write_star_schema(tmp_path / "given", orders, d_customer=duplicates)
    )
    for _ in range(2):
        repair_duplicates(warehouse)
        star = warehouse.star()
        assert to_sorted_tuples(warehouse.read(REPLACED_IDS)) == [
            ("d_customer", 2, 1),
            ("f_order", 1, 2),
        ]
        assert [star[dimension].count() for dimension in DIMENSIONS] == [1, 1, 3]
        assert to_sorted_tuples(
            star.orders, "order_id", "customer_id", "order_created_date"
        ) == [
            (2, 1, date(2022, 1, 3)),
            (3, 1, None),
            (4, 1, None),
        ]
