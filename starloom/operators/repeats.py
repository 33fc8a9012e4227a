"""Deduplicate large tables that have few duplicates, without shuffling the unique rows.

Only one hash per row is shuffled. It identifies duplicate candidates, which are then compared in
full, so hash collisions cannot affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import (
    prefilter_by_keys,
    find_new_rows,
    ensure_materialized,
    union_all,
)
from starloom.operators.skew import is_small
from starloom.storage.scratch import materialize

_MAX_BROADCAST_HASHES = 4_000_000


def split_duplicate_candidates(
    df: DataFrame, fingerprint: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique ``fingerprint`` (a bigint) and duplicate candidates.

    ``df`` is read several times. All rows are candidates if it is small, or if there are too many
    duplicate fingerprints to broadcast.
    """
    if is_small(df):
        return df.limit(0), df
    fingerprint = F.coalesce(fingerprint, F.lit(0))
    counts = df.groupBy(fingerprint.alias("_mark")).count()
    duplicates = materialize(counts.where("count > 1").select("_mark"))
    if duplicates.count() > _MAX_BROADCAST_HASHES:
        return df.limit(0), df
    lookup = F.broadcast(duplicates)
    condition = fingerprint == F.col("_mark")
    return df.join(lookup, condition, "left_anti"), df.join(
        lookup, condition, "left_semi"
    )


def deduplicate_wide_rows(df: DataFrame) -> DataFrame:
    """Return ``df.distinct()``, optimized for wide rows. Reading the result never shuffles."""
    unique, candidates = split_duplicate_candidates(
        ensure_materialized(df), F.xxhash64(*df.columns)
    )
    return unique.unionByName(materialize(candidates.distinct(), compact=True))


def find_new_wide_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Like ``find_new_rows``, for wide, mostly new rows. Both inputs are read several times."""
    if is_small(df):
        return find_new_rows(df, existing)
    sides = (df, False), (prefilter_by_keys(existing, df, df.columns), True)
    combined = union_all(side.withColumn("_seen", F.lit(seen)) for side, seen in sides)
    unique, candidates = split_duplicate_candidates(combined, F.xxhash64(*df.columns))

    def filter_side(flagged: DataFrame, seen: bool) -> DataFrame:
        return flagged.where(F.col("_seen") == seen).drop("_seen")

    verified_new = find_new_rows(
        filter_side(candidates, False), filter_side(candidates, True)
    )
    return filter_side(unique, False).unionByName(verified_new)
