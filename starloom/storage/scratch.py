"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate
size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import SettingError
from starloom.storage.files import HadoopFileSystem, TemporaryFolder

# For tables that scale with order volume: smaller files than Spark's default, at a higher CPU cost.
COMPACT_CODEC = "zstd"

# A default-sized input partition can hold more compressed rows than a task can sort in memory.
# Spark adds a per-file open cost when packing partitions, so smaller files limit rows per task.
_ROWS_PER_COMPACT_FILE = 200_000

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Required except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_work_path(spark: SparkSession) -> str:
    """Return a unique path scoped to the enclosing ``temporary_work`` block or the application."""
    return f"{_job_folder.get() or create_app_temp_folder(spark)}/{uuid4().hex}"


def create_app_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return _temporary_folder(spark).path


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    with closing(_temporary_folder(spark)) as folder:
        token = _job_folder.set(folder.path)
        try:
            yield
        finally:
            _job_folder.reset(token)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    folder = new_work_path(spark)
    options = {
        "compression": COMPACT_CODEC,
        "maxRecordsPerFile": _ROWS_PER_COMPACT_FILE,
    }
    df.write.options(**options if compact else {}).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _temporary_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_checkpoint_folder(spark)
    return HadoopFileSystem(spark, parent).temporary_folder(parent)
