"""Tests that a large micro-batch is staged without shuffling its text columns."""

from pyspark.sql import functions as F

from starloom.sources.systems import SRC1
from starloom.sources.tables import folder_reader
from starloom.storage.store import Store
from starloom.streaming.staging import STAGED_RECORDS, staging_job
from tests.compare import assert_tables_equal, count_shuffled_bytes
from tests.made_up import LARGE_TEXT_BYTES


def test_only_duplicate_records_are_shuffled(
    spark, wordy, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "65536")
    read = folder_reader(spark, wordy)
    store = Store(spark, str(tmp_path))
    job = staging_job({SRC1: read(SRC1.orders)}, read)
    job.apply_once(store, job.rows.where(F.col("order_id") < 20), 0)
    assert (
        count_shuffled_bytes(spark, lambda: job.apply_once(store, job.rows, 1))
        < LARGE_TEXT_BYTES / 10
    )
    assert_tables_equal(store.read(STAGED_RECORDS), read(SRC1.orders))
