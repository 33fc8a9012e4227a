"""Commit writes to multiple Parquet tables atomically.

Parquet has no transactions, so a failed overwrite destroys the existing data. Instead, every
write goes to a new folder, and a versioned manifest lists the folders that make up each table::

    location/_versions/0000000007.json
    location/f_order/<write id>/part=2024-03/*.parquet
    location/d_customer/<write id>/*.parquet

Readers use the latest manifest, so they see all of a job's writes or none. A crash leaves only
unreferenced folders. Nothing is overwritten or deleted. Each location supports one writer at a
time; committing a version that already exists raises ``ConcurrentWriteError``.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import ConcurrentWriteError
from starloom.operators.constraints import enforce_constraints
from starloom.operators.joins import prefilter_by_keys, union_all
from starloom.operators.skew import (
    estimate_size_bytes,
    is_large_table,
    repartition_for_write,
)
from starloom.storage.files import HadoopFileSystem
from starloom.storage.scratch import COMPACT_CODEC
from starloom.storage.table import PARTITION_COLUMN, Table

_FOLDERS_PER_PARTITION = 8
_SMALL_FILES_PER_FOLDER = 8
_SMALL_FILE_BYTES = 16 * 2**20


class Store:
    """A set of tables under one location that are versioned and committed together."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.location = self.files.qualified(location)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of ``version`` (default: latest), isolated from later commits."""
        return Snapshot(self, self._newest_version() if version is None else version)

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of ``table``."""
        return self.snapshot().read(table)

    def begin(self) -> "Draft":
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        return Draft(self, self._newest_version())

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest version, for a retention policy to expire.

        Call this only when no job is writing, since uncommitted folders are also unreferenced.
        """
        referenced = set(self.snapshot().all_folders())
        partition_folders = self.files.matches(
            f"{self.location}/[^_]*/*/{PARTITION_COLUMN}*=*"
        )
        partitioned = {folder.rpartition("/")[0] for folder in partition_folders}
        unpartitioned = (
            set(self.files.matches(f"{self.location}/[^_]*/{'[0-9a-f]' * 32}"))
            - partitioned
        )
        return sorted(unpartitioned.union(partition_folders) - referenced)

    def manifest_path(self, version: int) -> str:
        """Return the path of the manifest for ``version``."""
        return f"{self.location}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list every manifest.
        """

        def is_missing(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )


class Snapshot:
    """One version of a store: its tables and the job metadata (``notes``) committed with them."""

    def __init__(self, store: Store, version: int):
        self.store, self.version = store, version
        path = store.manifest_path(version)
        manifest = json.loads(store.files.read_text(path)) if version else {}
        self.notes: dict = manifest.get("notes", {})
        self._folders: dict[str, list[str]] = {
            name: [
                folder if ":" in folder else f"{store.location}/{folder}"
                for folder in folders
            ]
            for name, folders in manifest.get("folders", {}).items()
        }
        self._last_ids: dict[str, int] = manifest.get("last_ids", {})

    def folders(self, table: Table) -> list[str]:
        """Return the folders that contain the table's Parquet files."""
        return self._folders.get(table.name, [])

    def partitions(self, table: Table) -> dict[str | None, list[str]]:
        """Group the table's folders by partition, using None for those outside its layout."""
        folders_by_partition: dict[str | None, list[str]] = {}
        for folder in self.folders(table):
            folders_by_partition.setdefault(table.partition_in(folder), []).append(
                folder
            )
        return folders_by_partition

    def all_folders(self) -> list[str]:
        """Return the data folders of all tables."""
        return [folder for folders in self._folders.values() for folder in folders]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. A table never written reads as empty."""
        if partitions is None:
            return self._scan(table, self.folders(table))
        labels = {None, *partitions}
        folders = [
            folder
            for folder in self.folders(table)
            if table.partition_in(folder) in labels
        ]
        df = self._scan(table, folders)
        if all(map(table.partition_in, folders)):
            return df
        return df.where(table.partition_label().isin(*partitions))

    def last_id(self, table: Table) -> int:
        """Return the table's id high-water mark, which prevents reuse of deleted rows' ids."""
        return self._last_ids.get(table.name, 0)

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        if folders:
            return spark.read.schema(table.schema).parquet(*folders)
        nulls = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema
        ]
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


class Draft(Snapshot):
    """An open transaction. It reads its own writes; other readers see them after ``publish``."""

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.publish()

    def recreate(self, table: Table) -> None:
        """Truncate the table and restart its id sequence at 1."""
        self._folders[table.name] = []
        self._last_ids.pop(table.name, None)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table's contents, without copying or modifying it.

        If the data has ids, call ``reserve_ids`` afterwards.
        """
        self.recreate(table)
        self._folders[table.name] = [
            HadoopFileSystem(self.store.spark, path).qualified(path)
        ]

    def append(self, table: Table, df: DataFrame, bulky: bool = False) -> None:
        """Append ``df``, then compact small folders in partitions that have too many folders.

        Set ``bulky`` to skip the shuffle before writing, at the cost of more output files.
        """
        written = (
            self._write(table, df.limit(0), df) if bulky else self._write(table, df)
        )
        self._check(table, written, kept=self.folders(table))
        self._folders[table.name] = self.folders(table) + written

        fragmented = [
            f
            for f in self.partitions(table).values()
            if len(f) > _FOLDERS_PER_PARTITION
        ]
        if to_compact := {
            folder for folders in fragmented for folder in self._smallest(folders)
        }:
            compacted = self._write(table, self._scan(table, sorted(to_compact)))
            self._folders[table.name] = [
                f for f in self.folders(table) if f not in to_compact
            ] + compacted

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        unchanged_df: DataFrame | None = None,
        added: DataFrame | None = None,
    ) -> None:
        """Overwrite the table, or the given partitions, with ``df`` and ``unchanged_df``.

        ``unchanged_df`` holds existing rows to carry over. They were validated and clustered when
        first written, so they are copied without a shuffle. Other partitions keep their folders.
        Unpartitioned folders, such as those registered by ``adopt``, are rewritten as partitions.

        ``added`` holds additional new rows read from files. If large, it also skips the shuffle.
        """
        existing = self.partitions(table)
        df = df.select(table.columns)
        labels = set(existing) if partitions is None else {None, *partitions}
        kept = [
            folder
            for label in existing
            if label not in labels
            for folder in existing[label]
        ]
        replaced = [
            folder
            for label in existing
            if label in labels
            for folder in existing[label]
        ]
        if partitions is not None and None in existing:
            in_other_partition = ~table.partition_label().isin(*partitions)
            df = df.unionByName(
                self._scan(table, existing[None]).where(in_other_partition)
            )
        if unchanged_df is not None and not self._in_good_order(table, replaced):
            df = df.unionByName(unchanged_df)
            unchanged_df = None
        changed_df = df if added is None else df.unionByName(added)
        if added is not None and is_large_table(added):
            written = self._write(table, df, added, unchanged_df)
        else:
            written = self._write(table, changed_df, unchanged_df)
        self._check(
            table, written, kept, replaced, None if unchanged_df is None else changed_df
        )
        self._folders[table.name] = kept + written

    def reserve_ids(self, table: Table, count: int) -> None:
        """Reserve the next ``count`` ids after ``last_id``."""
        self._last_ids[table.name] = self.last_id(table) + count

    def publish(self) -> None:
        """Commit all pending writes atomically."""
        # Use relative paths, except for external folders, so the store can be moved or copied.
        folders = {
            name: [folder.removeprefix(f"{self.store.location}/") for folder in folders]
            for name, folders in self._folders.items()
        }
        manifest = {
            "version": self.version + 1,
            "folders": folders,
            "last_ids": self._last_ids,
            "notes": self.notes,
        }
        path = self.store.manifest_path(self.version + 1)
        if not self.store.files.create_text(path, json.dumps(manifest, indent=1)):
            raise ConcurrentWriteError(f"another job has already published {path}")
        self.version += 1

    def _write(
        self, table: Table, df: DataFrame, *clustered_dfs: DataFrame | None
    ) -> list[str]:
        """Write to new folders. ``clustered_dfs`` need no shuffle to produce large files."""
        folder = f"{self.store.location}/{table.name}/{uuid4().hex}"
        columns = table.columns
        extra_dfs = [part for part in clustered_dfs if part is not None]
        if table.partition is None:
            combined_df = union_all(part.select(columns) for part in [df, *extra_dfs])
            combined_df.write.parquet(folder, compression=COMPACT_CODEC)
            return [folder]
        label = table.partition_label().alias(table.layout)
        balanced_df = repartition_for_write(df.select(*columns, label), table.layout)
        output_df = union_all(
            [balanced_df, *(part.select(*columns, label) for part in extra_dfs)]
        )
        output_df.write.partitionBy(table.layout).parquet(
            folder, compression=COMPACT_CODEC
        )
        return self.store.files.matches(f"{folder}/{table.layout}=*")

    def _check(
        self,
        table: Table,
        written: list[str],
        kept: list[str],
        replaced: Sequence[str] = (),
        changed_df: DataFrame | None = None,
    ) -> None:
        """Enforce constraints on the written rows, limited to the ids in ``changed_df`` if given.

        Ids from ``replaced`` folders were already unique, so the ``kept`` folders are scanned only
        for the range of the new ids. Parquet statistics usually allow those files to be skipped.
        """
        key = [table.id_column] if table.id_column else []
        if not written or not (key or table.required):
            return
        df = self._scan(table, written)
        ids_df = (df if changed_df is None else changed_df).select(key)
        if key and changed_df is not None:
            df = prefilter_by_keys(df, ids_df, key)
        if key and kept:
            new_ids_df = ids_df.join(
                prefilter_by_keys(self._scan(table, replaced), ids_df, key),
                key,
                "left_anti",
            )
            min_id, max_id = new_ids_df.agg(F.min(*key), F.max(*key)).first()
            existing_df = self._scan(table, kept).where(
                F.col(*key).between(min_id, max_id)
            )
            df = df.unionByName(prefilter_by_keys(existing_df, ids_df, key))
        enforce_constraints(df, table.required, key, table.name)

    def _in_good_order(self, table: Table, folders: list[str]) -> bool:
        """Return whether the folders are store-managed, match the layout and are not fragmented."""
        is_managed = all(
            folder.startswith(f"{self.store.location}/{table.name}/")
            for folder in folders
        )
        if (
            not is_managed
            or table.partition
            and not all(map(table.partition_in, folders))
        ):
            return False
        df = self._scan(table, folders)
        max_large_files = estimate_size_bytes(df) // _SMALL_FILE_BYTES
        return len(df.inputFiles()) <= max_large_files + _SMALL_FILES_PER_FOLDER * len(
            folders
        )

    def _smallest(self, folders: list[str]) -> list[str]:
        """Select folders to compact, starting with the two smallest.

        A larger folder is included only if it does not exceed the total size selected so far.
        """
        selected, total_bytes = [], 0
        for size, folder in sorted(
            (self.store.files.size(folder), folder) for folder in folders
        ):
            if len(selected) < 2 or size <= total_bytes:
                selected.append(folder)
                total_bytes += size
        return selected
