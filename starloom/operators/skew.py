"""Detect data skew: hot keys that have more rows than a single task should process."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALTS_PER_TASK = 8
_MAX_SMALL_TABLE_WRITERS = 32
_BULKY_SHARE_OF_SPLIT = 1 / 32
_MOST_ROWS_PER_WRITER = 3_000_000

# In a table above this size, hot keys are detected from a sample.
_SAMPLE_THRESHOLD_BYTES = 8 * 2**20
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the most frequent values of ``columns``, and the number of salts for each.

    These affect partitioning only. No result depends on which keys are listed.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key; never null."""
        return F.xxhash64(*self.columns).isin(*self.hashes)

    def spread(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a ``_salt`` that splits each hot key. It is a hash, so it is stable on task retry."""
        salt = F.pmod(F.hash(*spread_by), F.lit(self.salts))
        return df.withColumn("_salt", F.when(self.matches(), salt).otherwise(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per ``_salt``, to join to the output of ``spread``."""
        max_salt = F.when(self.matches(), self.salts - 1).otherwise(0)
        return lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def is_small(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def is_large_table(df: DataFrame) -> bool:
    """Return whether a stored table is large enough for one file per core in each partition."""
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    cores = spark.sparkContext.defaultParallelism
    return estimate_size_bytes(df) >= cores * split_bytes * _BULKY_SHARE_OF_SPLIT


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition by the output partition column, splitting large partitions.

    Rebalancing would coalesce a small table into one task, which then writes all files serially.
    """
    if is_small(df):
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(min(cores, _MAX_SMALL_TABLE_WRITERS), partition_column)
    return df.hint("rebalance", partition_column)


def get_write_batch_filters(df: DataFrame, id_column: str) -> list[Column]:
    """Return filters that batch stored rows so that a partitioned write can sort them in memory.

    An input split of compact files may hold too many rows for that. One read per batch avoids spill.
    """
    max_rows = df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    num_batches = math.ceil((max_rows or 1) / _MOST_ROWS_PER_WRITER)
    return [
        F.pmod(F.hash(id_column), F.lit(num_batches)) == n for n in range(num_batches)
    ]


def find_hot_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], rows_per_task: float = math.inf
) -> list[HotKeys]:
    """Find each key's values that exceed half a shuffle partition or half of ``rows_per_task``.

    This gives at most two hot values per task. All keys share one scan of their columns, and a
    small table is not read at all.
    """
    if not keys or is_small(df):
        return [HotKeys(tuple(key)) for key in keys]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if estimate_size_bytes(df) > _SAMPLE_THRESHOLD_BYTES:
        df = df.sample(_SAMPLE_FRACTION, seed=0)
        rows_per_task = rows_per_task * _SAMPLE_FRACTION

    hashes = F.posexplode(F.array(*[F.xxhash64(*key) for key in keys])).alias(
        "key", "hash"
    )
    counts = df.select(hashes).groupBy("key", "hash").count()
    row_count = counts.agg(F.sum("count") / len(keys)).scalar()
    skew_ratio = F.col("count") / F.least(
        row_count / num_partitions, F.lit(rows_per_task)
    )
    skewed = counts.withColumn("filled", skew_ratio).where("filled > 0.5").collect()

    hot_keys = []
    for key_index, key in enumerate(keys):
        skew_by_hash = {row.hash: row.filled for row in skewed if row.key == key_index}
        salts = math.ceil(max(skew_by_hash.values(), default=0) * _SALTS_PER_TASK)
        hot_keys.append(HotKeys(tuple(key), tuple(sorted(skew_by_hash)), max(salts, 1)))
    return hot_keys


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which has no public PySpark API."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
