"""Look up ids by the hash of a long string key to avoid shuffling the strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, PackedLookup
from starloom.storage.scratch import materialize

# About 80 MB when broadcast. Above this limit, the lookup falls back to a shuffle join.
_MOST_PACKED_KEYS = 4_000_000


def key_hash(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which must not contain nulls."""
    return F.xxhash64(*key)


def to_hashed_lookup(lookup: Lookup, id_column: str, hash_column: str) -> Lookup:
    """Convert an inner lookup to join on ``key_hash``, keeping the original key if hashes collide.

    The table must contain every key to be looked up exactly once, with a null id for keys that
    should not match. The collision check then covers all keys, so the result is exact.
    """
    table = lookup.table.dropna(subset=list(lookup.key))
    ids_by_hash = materialize(
        table.select(key_hash(lookup.key).alias(hash_column), id_column)
    )
    if ids_by_hash.groupBy(hash_column).count().where("count > 1").count():
        return Lookup(table.dropna(subset=id_column), lookup.key)
    hashed_lookup = Lookup(ids_by_hash.dropna(subset=id_column), [hash_column])
    if (
        hashed_lookup.is_small
        or (key_count := hashed_lookup.table.count()) > _MOST_PACKED_KEYS
    ):
        return hashed_lookup
    return PackedLookup.of(hashed_lookup.table, hash_column, id_column, key_count)
