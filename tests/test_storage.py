"""Tests for table publishing, constraint enforcement and temporary folder cleanup."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import ConcurrentWriteError, ConstraintError, SettingError
from starloom.schemas import BIGINT, TEXT, fields
from starloom.session import run_in_parallel
from starloom.sources.staging import stage_table
from starloom.storage.scratch import materialize, get_checkpoint_folder, temporary_work
from starloom.storage.store import Store
from starloom.storage.table import Table
from tests.compare import to_sorted_tuples
from tests.made_up import create_dataframe

SCHEMA = StructType(fields(id=BIGINT, shelf=TEXT, label=TEXT))
ITEMS_TABLE = Table("items", SCHEMA, "id", ("label",), partition=lambda: F.col("shelf"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def items(spark):
    return lambda *rows: materialize(
        create_dataframe(spark, rows, SCHEMA.simpleString())
    )


def test_writes_are_invisible_until_published_and_old_versions_stay_readable(
    store, items
):
    with store.begin() as draft:
        draft.replace(ITEMS_TABLE, items((1, "a", "first")))
        assert (
            draft.read(ITEMS_TABLE).count() == 1 and store.read(ITEMS_TABLE).isEmpty()
        )
    first_snapshot = store.snapshot()
    with store.begin() as draft:
        draft.replace(ITEMS_TABLE, items((2, "a", "second")))
    assert to_sorted_tuples(first_snapshot.read(ITEMS_TABLE)) == [(1, "a", "first")]
    assert to_sorted_tuples(store.read(ITEMS_TABLE)) == [(2, "a", "second")]


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ((2, "a", None), r"1 break not_null\(label\)"),
        ((None, "a", "x"), r"1 break not_null\(id\)"),
        ((1, "b", "x"), r"2 break unique\(id\)"),
    ],
)
def test_constraint_violation_raises_and_leaves_table_unchanged(
    store, items, row, complaint
):
    with store.begin() as draft:
        draft.append(ITEMS_TABLE, items((1, "a", "kept")))
    with pytest.raises(ConstraintError, match=complaint), store.begin() as draft:
        draft.append(ITEMS_TABLE, items((3, "a", "sound"), row))
    assert to_sorted_tuples(store.read(ITEMS_TABLE)) == [(1, "a", "kept")]


def test_copied_store_uses_its_own_folders(spark, store, items, tmp_path):
    with store.begin() as draft:
        draft.append(ITEMS_TABLE, items((1, "a", "x")))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "a store", tmp_path / "copy"))
    )
    assert all("/copy/" in file for file in copied_store.read(ITEMS_TABLE).inputFiles())
    assert to_sorted_tuples(copied_store.read(ITEMS_TABLE)) == [(1, "a", "x")]
    assert copied_store.superseded_folders() == []


@pytest.mark.parametrize("size_limit", ["-1", "10MB"])
def test_partition_overwrite_rejects_id_used_by_unchanged_partition_or_row(
    store, items, configure, size_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", size_limit)
    with store.begin() as draft:
        draft.replace(ITEMS_TABLE, items((1, "a", "x"), (2, "b", "x"), (3, "b", "x")))
    assert set(store.snapshot().partitions(ITEMS_TABLE)) == {"a", "b"}
    retained_df = store.snapshot().read(ITEMS_TABLE, ["b"]).where("id = 3")
    for duplicate_id, unchanged_df in (1, None), (1, retained_df), (3, retained_df):
        with pytest.raises(
            ConstraintError, match=r"unique\(id\)"
        ), store.begin() as draft:
            draft.replace(
                ITEMS_TABLE,
                items((2, "b", "y"), (duplicate_id, "b", "y")),
                ["b"],
                unchanged_df,
            )
    assert store.snapshot().version == 1


def test_compaction_limits_folder_count_and_skips_large_folder(store, items):
    table = Table("log", SCHEMA, partition=ITEMS_TABLE.partition)
    with store.begin() as draft:
        draft.append(
            table, items(*[(row_id, "a", str(row_id)) for row_id in range(20_000)])
        )
    (large_folder,), small_batch_df = store.snapshot().folders(table), items(
        (0, "a", "x")
    )
    for version in range(2, 22):
        with store.begin() as draft:
            draft.append(table, small_batch_df)
        folders = store.snapshot().folders(table)
        assert (
            store.snapshot().version == version
            and len(folders) <= 8
            and large_folder in folders
        )
    assert store.read(table).count() == 20_020


def test_table_is_repartitioned_when_its_layout_changes(store, items):
    rows = [(row_id, "ab"[row_id % 2], "x") for row_id in range(12)]
    with store.begin() as draft:
        draft.replace(ITEMS_TABLE.bucketed(["id"], 3), items(*rows))
        assert to_sorted_tuples(draft.read(ITEMS_TABLE, ["b"])) == rows[1::2]
        draft.replace(ITEMS_TABLE, items(rows[0]), ["a"])
    assert to_sorted_tuples(store.read(ITEMS_TABLE)) == [rows[0], *rows[1::2]]
    assert set(store.snapshot().partitions(ITEMS_TABLE)) == {"a", "b"}


def test_stage_table_overwrites_existing_table_with_different_schema(
    spark, store, items
):
    stage_table(spark.range(5), store, "staged")
    assert to_sorted_tuples(stage_table(items((1, "a", "x")), store, "staged")) == [
        (1, "a", "x")
    ]


def test_second_concurrent_writer_is_rejected(store):
    first_draft = store.begin()
    second_draft = store.begin()
    first_draft.notes["writer"], second_draft.notes["writer"] = "first", "second"
    first_draft.publish()
    with pytest.raises(ConcurrentWriteError):
        second_draft.publish()
    assert store.snapshot().notes == {"writer": "first"}


@pytest.mark.parametrize("size_limits", [("-1", "-1"), ("-1", "10MB"), ("10MB", "-1")])
def test_partition_overwrite_preserves_other_rows(
    store, items, tmp_path, configure, size_limits
):
    source_folder = str(tmp_path / "given")
    source_df = items(
        (1, "a/b", "old"), (2, "c", "old"), (3, None, "old"), (4, "d", "old")
    )
    source_df.write.parquet(source_folder)
    with store.begin() as draft:
        draft.adopt(ITEMS_TABLE, source_folder)
        configure("spark.sql.autoBroadcastJoinThreshold", size_limits[0])
        draft.replace(ITEMS_TABLE, items((2, "c", "new")), ["c", "d"])
        configure("spark.sql.autoBroadcastJoinThreshold", size_limits[1])
        draft.replace(ITEMS_TABLE, items((1, "a/b", "new")), ["a/b"])
    assert to_sorted_tuples(store.read(ITEMS_TABLE)) == [
        (1, "a/b", "new"),
        (2, "c", "new"),
        (3, None, "old"),
    ]
    assert to_sorted_tuples(
        store.snapshot().read(ITEMS_TABLE, ["a/b", "none"]), "id"
    ) == [(1,), (3,)]
    assert store.spark.read.parquet(source_folder).count() == 4


def test_temporary_work_cleans_up_files_including_those_from_worker_threads(spark):
    def write_checkpoint_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = write_checkpoint_file()
    with temporary_work(spark):
        scoped_files = [
            write_checkpoint_file(),
            *run_in_parallel(spark, [write_checkpoint_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)


def test_cluster_without_shared_checkpoint_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
