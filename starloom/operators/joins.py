"""Skew-aware equi-joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import (
    HotKeys,
    estimate_size_bytes,
    find_hot_keys,
    is_small,
)
from starloom.storage.scratch import materialize

_KEYS_PER_BUCKET = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join key and join type (inner, left, semi or anti)."""

    table: DataFrame
    key: Sequence[str]
    how: str = "inner"
    nulls_match: bool = False

    @cached_property
    def is_small(self) -> bool:
        """Whether Spark will broadcast the table, so that the join needs no shuffle."""
        return is_small(self.table)


@dataclass(frozen=True)
class PackedLookup(Lookup):
    """An inner lookup from a unique numeric key to one value, broadcast as small bucketed maps.

    Each row of ``table`` holds a whole bucket, which amortizes Spark's per-row broadcast overhead.
    """

    buckets: int = 1
    is_small = True

    @classmethod
    def of(cls, df: DataFrame, key: str, value: str, row_count: int) -> "PackedLookup":
        """Pack a table of about ``row_count`` rows. Keys must be unique and non-null."""
        buckets = row_count // _KEYS_PER_BUCKET + 1
        entries = F.map_from_entries(F.collect_list(F.struct(key, value))).alias(value)
        packed = df.groupBy(F.pmod(key, F.lit(buckets)).alias("_bucket")).agg(entries)
        return cls(materialize(packed), [key], buckets=buckets)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the lookup value to each row, dropping rows whose key has no match."""
        key, (bucket, value) = F.col(*self.key), self.table.columns
        joined = df.join(
            F.broadcast(self.table), F.pmod(key, self.buckets) == F.col(bucket)
        )
        enriched = joined.withColumn(value, F.try_element_at(value, key))
        return enriched.where(F.isnotnull(value)).drop(bucket)


def order_lookups(lookups: Iterable[Lookup]) -> list[Lookup]:
    """Sort lookups so that shuffle joins run before broadcast joins widen the rows.

    Packed lookups only replace one number with another, so they run before any shuffle.
    """
    return sorted(lookups, key=lambda x: (not isinstance(x, PackedLookup), x.is_small))


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Join ``df`` to each lookup. All join keys must be columns of ``df``.

    Spark broadcasts the small lookups. For the others, hot keys in ``df`` are detected and salted.
    Pass ``spread_by`` to salt on columns known to distinguish rows that share a key.
    """
    shuffle_keys = [tuple(lookup.key) for lookup in lookups if not lookup.is_small]
    if shuffle_keys and not spread_by and not is_small(df):
        df = _with_row_position(df)
        spread_by = ["_position"]
    hot_keys = dict(zip(shuffle_keys, find_hot_keys(df, shuffle_keys)))
    for lookup in order_lookups(lookups):
        df = join_salted(df, lookup, hot_keys.get(tuple(lookup.key)), spread_by)
    return df.drop("_position")


def join_salted(
    df: DataFrame,
    lookup: Lookup,
    hot_keys: HotKeys | None,
    spread_by: Sequence[str],
    min_partitions: int | None = None,
) -> DataFrame:
    """Join to one lookup, salting precomputed hot keys that cover all or part of its join key.

    A shuffle join uses at least ``min_partitions`` partitions, if given.
    """
    if isinstance(lookup, PackedLookup):
        return lookup.attach(df)
    table, key = lookup.table, list(lookup.key)
    if hot_keys:
        df = hot_keys.spread(df, spread_by)
        table = hot_keys.replicate(table)
        key = [*key, "_salt"]
    if min_partitions and not lookup.is_small:
        # Repartition the lookup and let Spark shuffle df to match. If df were repartitioned
        # instead, Spark would push a semi join below the repartition.
        table = table.repartition(min_partitions, *key)
    if lookup.nulls_match:
        return join_null_safe(df, table, key, lookup.how).drop("_salt")
    return df.join(table, key, lookup.how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join using null-safe equality on ``key``."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = reduce(
        and_, [F.equal_null(name, alias) for name, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def can_broadcast_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> bool:
    """Return whether ``incoming`` is the smaller table and Spark will broadcast its key hashes."""
    is_smaller = estimate_size_bytes(incoming) < estimate_size_bytes(existing)
    return is_smaller and is_small(_key_hashes(incoming, key))


def split_by_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``existing`` into rows that may match an incoming key and rows that cannot.

    If ``can_broadcast_keys`` is true, the split happens during the scan, so only the candidate
    matches need a shuffle. Otherwise every row is a candidate and the second result is None.
    """
    if not can_broadcast_keys(incoming, existing, key):
        return existing, None
    hashes = _key_hashes(incoming, key)
    matches = F.xxhash64(*key) == F.col("_hash")
    return existing.join(hashes, matches, "left_semi"), existing.join(
        hashes, matches, "left_anti"
    )


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the existing rows that match an incoming key (null-safe)."""
    return split_by_keys(existing, incoming, key)[0]


def find_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing`` (null-safe).

    Unlike ``subtract``, this deduplicates before the shuffle, however many duplicates there are.
    """
    candidates = prefilter_by_keys(existing, df, df.columns).withColumn(
        "_known", F.lit(True)
    )
    combined = union_all([df, candidates], fill_missing=True)
    match_counts = combined.groupBy(df.columns).agg(F.count("_known").alias("_known"))
    return match_counts.where("_known = 0").drop("_known")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine one-row results that have different columns into a single row."""
    stacked = union_all(totals, fill_missing=True)
    return stacked.agg(*[F.max(name).alias(name) for name in stacked.columns])


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so it is cheap to reread, unless it is read directly from Parquet."""
    try:
        df.select(df.metadataColumn("_metadata"))
    except AnalysisException:
        return materialize(df, compact=True)
    return df


def _key_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(F.xxhash64(*key).alias("_hash")).distinct()


def _with_row_position(df: DataFrame) -> DataFrame:
    """Add each row's index within its Parquet file, which distinguishes even exact duplicates.

    Input that is not read directly from Parquet is materialized first, so it is computed only once.
    """
    try:
        return df.withColumn("_position", df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return _with_row_position(materialize(df))
