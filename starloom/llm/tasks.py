"""Run vectorized code inside Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from tempfile import TemporaryDirectory
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import find_run_starts
from starloom.storage.scratch import create_app_temp_folder

_PACKAGE_DISTRIBUTION_LOCK = Lock()

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` once per partition. It must yield ``schema``'s columns, a batch at a time."""
    make_batch = _make_batch_factory(df, schema)
    return df.mapInArrow(lambda batches: map(make_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, key: Sequence[str], func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each group to get ``schema``'s columns. The caller must bound group sizes."""
    make_batch = _make_batch_factory(df, schema)
    return df.groupBy(*key).applyInArrow(
        lambda group: pa.Table.from_batches([make_batch(func(group))]), schema
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = 4 * 2**20
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices holding about ``size`` bytes of a binary column, each with that column's values.

    Values are never split, so a task's working memory scales with the longest value, not the batch.
    """
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*find_run_starts(end_offsets // size), len(end_offsets)]
        ):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, batch_slice[column].to_pylist()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving partitioning, and clean up its shuffle files."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(create_app_temp_folder(df.sparkSession))
    checkpointed = df.checkpoint()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _make_batch_factory(
    df: DataFrame, schema: str
) -> Callable[[Sequence], pa.RecordBatch]:
    with _PACKAGE_DISTRIBUTION_LOCK:
        _distribute_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


@cache
def _distribute_package(sc: SparkContext) -> TemporaryDirectory:
    """Ship this package to the executors. Caching keeps the archive alive for executors added later."""
    package_dir = Path(__file__).parents[1]
    temp_dir = TemporaryDirectory()
    if package_dir.is_dir():
        archive_path = Path(temp_dir.name, f"{package_dir.name}-tasks.zip")
        with ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))
    return temp_dir
