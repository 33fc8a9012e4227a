"""Merge source system orders into the warehouse: dimensions first, then orders.

Each phase is committed atomically, and rows are matched by natural key. An interrupted load can
therefore be completed by rerunning it, and previously assigned ids are preserved.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import enforce_constraints, find_incomplete_rows
from starloom.operators.hashed_keys import to_hashed_lookup, key_hash
from starloom.operators.id_sets import exclude_ids
from starloom.operators.joins import (
    Lookup,
    can_broadcast_keys,
    join_lookups,
    prefilter_by_keys,
    find_new_rows,
    ensure_materialized,
    split_by_keys,
    union_all,
)
from starloom.operators.merge import (
    INSERTED,
    KEPT,
    UPDATED,
    OnMatch,
    differs_from_previous,
    assign_insert_ids,
    merge_rows,
)
from starloom.operators.repeats import split_duplicate_candidates
from starloom.operators.skew import is_large_table, is_small, get_write_batch_filters
from starloom.plans.warehouse.model import (
    CHANGE_LOG,
    DIMENSIONS,
    ORDERS,
    RECORD_KEY,
    REJECTED_RECORDS,
    Entity,
)
from starloom.plans.warehouse.star import ORDERS_PENDING, Star
from starloom.plans.warehouse.store import Warehouse
from starloom.session import run_in_parallel
from starloom.sources.extracts import (
    ORDER_DATE,
    Extract,
    Records,
    as_extracts,
    union_over_extracts,
)
from starloom.sources.staging import Sources, check_sources, open_records, source_reader
from starloom.sources.systems import SYSTEMS, SourceSystem
from starloom.storage.scratch import materialize, temporary_work
from starloom.storage.store import Draft


@dataclass(frozen=True)
class MergeCounts:
    """Counts of inserted rows and of existing rows whose attributes changed in a merge."""

    inserted: int
    changed: int


@dataclass(frozen=True)
class WarehouseLoad:
    """A single load of staged ``records``. Each step writes to a warehouse draft.

    With ``OnMatch.IF_DIFFERENT``, unchanged rows keep their load timestamp, so the next refresh
    stays small and unaffected monthly partitions are not rewritten. ``log_changes`` records every
    overwritten value in the change log.
    """

    records: Records
    run_ts: datetime
    on_match: OnMatch = OnMatch.ALWAYS
    log_changes: bool = False

    def run(self, warehouse: Warehouse) -> dict[str, MergeCounts]:
        """Merge and commit the dimensions, then the orders. Return merge counts by table."""
        with warehouse.create_if_missing().begin() as draft:
            counts = self.merge_dimensions(draft)
        with warehouse.begin() as draft:
            return counts | self.merge_orders(draft, all_known=True)

    def merge_dimensions(
        self, draft: Draft, dimensions: Sequence[Entity] = DIMENSIONS
    ) -> dict[str, MergeCounts]:
        """Merge the records into each dimension and quarantine those with a null key column."""
        draft.notes[ORDERS_PENDING] = True
        return self._merge(draft, dimensions, partial(self.quarantine, draft))

    def merge_orders(
        self, draft: Draft, orders: Entity = ORDERS, all_known: bool = False
    ) -> dict[str, MergeCounts]:
        """Merge records that have a match in every dimension into the orders table.

        ``all_known`` indicates that these records were already merged into all three dimensions.
        """
        draft.notes[ORDERS_PENDING] = False
        return self._merge(draft, [orders], all_known=all_known)

    def quarantine(self, draft: Draft, key: Sequence[str] = RECORD_KEY) -> None:
        """Quarantine records with a null in ``key``, skipping those already quarantined."""
        existing_df = draft.read(REJECTED_RECORDS, self._months)
        rejected_df = union_over_extracts(
            self.records, lambda extract: extract.incomplete(key)
        )
        draft.append(
            REJECTED_RECORDS,
            find_new_rows(find_incomplete_rows(rejected_df, key), existing_df),
        )

    def merge_table(
        self, draft: Draft, entity: Entity, all_known: bool = False
    ) -> tuple[DataFrame, MergeCounts]:
        """Upsert the records into one table. Return the merged rows and merge counts.

        Only partitions with incoming records are read, and only those with changes are rewritten.
        For a large table, the merged rows exclude unchanged rows. These are copied directly from
        the table's files, so only the changes go through id assignment and staging.
        """
        table, partitions = entity.table, None
        if entity.name == ORDERS.name:
            incoming_df = resolve_keys(
                self.records, Star(draft.read), all_known=all_known
            )
            if can_broadcast_keys(self._orders, draft.read(table), [ORDER_DATE]):
                incoming_df = materialize(incoming_df)
        else:
            columns = [*entity.key, *entity.rule.attributes]
            incoming_df = union_over_extracts(
                self.records, lambda extract: extract.ordered(columns)
            )
        if table.partition:
            partitions = (
                self._months
                if table is ORDERS.table
                else table.partitions_of(incoming_df)
            )
        target_df, unmatched_df = split_by_keys(
            draft.read(table, partitions), incoming_df, entity.key
        )
        merged_df = merge_rows(
            target_df, incoming_df, entity.rule, self.run_ts, self.on_match
        )
        changes_only = unmatched_df is None and is_large_table(target_df)
        if changes_only:
            merged_df = merged_df.where(F.col("action") != KEPT)
        merged_df = assign_insert_ids(merged_df, entity.rule, draft.last_id(table))
        unchanged_df = (
            _get_unchanged_rows(entity, target_df, merged_df) if changes_only else None
        )
        return merged_df, _write_changes(
            draft, entity, merged_df, unmatched_df, unchanged_df
        )

    @cached_property
    def _orders(self) -> DataFrame:
        return union_all(
            (extract.orders for extract in as_extracts(self.records)), fill_missing=True
        )

    @cached_property
    def _months(self) -> list[str]:
        return ORDERS.table.partitions_of(self._orders)

    def _merge(
        self,
        draft: Draft,
        entities: Sequence[Entity],
        *extra_tasks: Callable[[], None],
        all_known: bool = False,
    ) -> dict[str, MergeCounts]:
        tasks = [
            *(partial(self.merge_table, draft, e, all_known) for e in entities),
            *extra_tasks,
        ]
        results = list(zip(entities, run_in_parallel(draft.store.spark, tasks)))
        if self.log_changes:
            entries = [
                build_change_log(entity, merged_df)
                for entity, (merged_df, _) in results
            ]
            draft.append(CHANGE_LOG, union_all(entries))
        return {entity.table.name: counts for entity, (_, counts) in results}


def load_warehouse(
    spark: SparkSession,
    sources: Sources,
    warehouse_location: str,
    run_ts: datetime,
    systems: Sequence[SourceSystem] = SYSTEMS,
    on_match: OnMatch = OnMatch.ALWAYS,
    log_changes: bool = False,
) -> dict[str, MergeCounts]:
    """Stage the source extracts and merge them into the warehouse, creating it if missing.

    ``sources`` is a single directory, a mapping of system names to directories, or a table reader.
    ``run_ts`` is the written rows' load timestamp. It must be later than every mart's last refresh.
    """
    with temporary_work(spark):
        load = WarehouseLoad(
            stage(spark, sources, systems), run_ts, on_match, log_changes
        )
        return load.run(Warehouse(spark, warehouse_location))


def stage(
    spark: SparkSession, sources: Sources, systems: Sequence[SourceSystem] = SYSTEMS
) -> Records:
    """Validate the sources and stage their records so every load step can read them cheaply.

    Small inputs are joined and materialized once. Large inputs stay in separate tables, and each
    step joins only what it needs. Duplicates are retained because each step deduplicates by key.
    """

    def read_records() -> Records:
        records = open_records(source_reader(spark, sources, systems), systems)
        return (
            materialize(records, compact=True)
            if isinstance(records, DataFrame)
            else records
        )

    _, records = run_in_parallel(
        spark, [partial(check_sources, spark, sources, systems), read_records]
    )
    return records


def build_id_lookup(df: DataFrame, dimension: Entity, how: str = "inner") -> Lookup:
    """Build a lookup from a dimension's natural key to its id, using the lowest for duplicates."""
    min_id = F.min(dimension.id_column).alias(dimension.id_column)
    return Lookup(df.groupBy(dimension.key).agg(min_id), dimension.key, how)


def resolve_keys(
    records: Records, star: Star, *extra_columns: str, all_known: bool = False
) -> DataFrame:
    """Replace natural keys with surrogate ids, dropping records with an unmatched key.

    Unless the input is small, joins use key hashes instead of text. If ``all_known`` is set, every
    complete key already exists in the star schema, so only the dimension keys are checked for hash
    collisions. An extract's lookups are resolved before they are joined to its orders.
    """
    values, is_small_input = [*ORDERS.rule.attributes, *extra_columns], False
    if isinstance(records, DataFrame):
        records = ensure_materialized(records.select(*RECORD_KEY, *values))
        is_small_input = is_small(records)
    extracts = as_extracts(records)

    def build_lookup(dimension: Entity) -> Lookup:
        key = dimension.key
        source_df = union_all(
            (extract.table_with(key) for extract in extracts), fill_missing=True
        )
        dimension_df = prefilter_by_keys(star[dimension], source_df, key)
        if is_small_input:
            return build_id_lookup(dimension_df, dimension)
        if all_known:
            lookup = _build_dimension_id_lookup(dimension_df, dimension)
        else:
            combined_df = union_all(
                [dimension_df, source_df.select(key)], fill_missing=True
            )
            lookup = build_id_lookup(combined_df, dimension)
        return to_hashed_lookup(lookup, dimension.id_column, f"{dimension.name}_hash")

    spark = extracts[0].orders.sparkSession
    ids = dict(
        zip(
            DIMENSIONS,
            run_in_parallel(spark, [partial(build_lookup, d) for d in DIMENSIONS]),
        )
    )
    return union_over_extracts(
        extracts, partial(_resolve_extract_keys, ids=ids, values=values)
    )


def build_change_log(entity: Entity, merged_df: DataFrame) -> DataFrame:
    """Return one change log entry for each changed attribute of each updated row."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in entity.rule.attributes
    ]
    return (
        merged_df.where(F.col("action") == UPDATED)
        .select(
            F.lit(entity.table.name).alias("table_name"),
            F.col(entity.id_column).alias("row_id"),
            F.inline(F.array(*entries)),
            "load_dttm",
        )
        .where(~F.equal_null("old_value", "new_value"))
    )


def _build_dimension_id_lookup(dimension_df: DataFrame, dimension: Entity) -> Lookup:
    """Like ``build_id_lookup`` on dimension rows, but shuffle text only for possible duplicates."""
    keys_df = dimension_df.select(*dimension.key, dimension.id_column)
    unique_df, candidates_df = split_duplicate_candidates(
        keys_df, key_hash(dimension.key)
    )
    return Lookup(
        unique_df.unionByName(build_id_lookup(candidates_df, dimension).table),
        dimension.key,
    )


def _resolve_extract_keys(
    extract: Extract, ids: dict[Entity, Lookup], values: list[str]
) -> DataFrame:
    """Resolve each table's natural keys, then join the tables on the source system's ids."""
    key_aliases = {
        name: f"_source_{name}" for lookup in extract.lookups for name in lookup.key
    }

    def resolve_table(
        df: DataFrame, source_keys: Iterable[str], *lookups: Lookup
    ) -> DataFrame:
        dimensions = [d for d in DIMENSIONS if extract.table_with(d.key) is df]
        natural_keys = [name for d in dimensions for name in d.key]
        complete_df = df.dropna(subset=natural_keys) if dimensions else df
        hashed_df = complete_df.withColumns(
            {f"{d.name}_hash": key_hash(d.key) for d in dimensions}
        )
        join_keys = [name for d in dimensions for name in ids[d].key]
        fact_columns = [ORDER_DATE, *values] if df is extract.orders else []
        projected_df = hashed_df.select(
            *join_keys,
            *fact_columns,
            *[F.col(name).alias(key_aliases[name]) for name in source_keys],
        )
        partition_keys = (
            [] if fact_columns else [key_aliases[name] for name in source_keys]
        )
        return join_lookups(
            projected_df, [*(ids[d] for d in dimensions), *lookups], partition_keys
        ).drop(*join_keys)

    def resolve_lookup(lookup: Lookup) -> Lookup:
        resolved_df = materialize(resolve_table(lookup.table, lookup.key), compact=True)
        return Lookup(resolved_df, [key_aliases[name] for name in lookup.key])

    orders_df = resolve_table(
        extract.orders, key_aliases, *map(resolve_lookup, extract.lookups)
    )
    return orders_df.select(*ORDERS.key, *values)


def _get_unchanged_rows(
    entity: Entity, target_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return target rows that were not updated. Raise if one shares an id with an updated row."""
    updated_df = changes_df.where(F.col("action") == UPDATED)
    unchanged_df = exclude_ids(target_df, updated_df, entity.id_column)
    if unchanged_df.count() + updated_df.count() != target_df.count():
        enforce_constraints(target_df, [], [entity.id_column], entity.table.name)
    return union_all(
        map(unchanged_df.where, get_write_batch_filters(target_df, entity.id_column))
    )


def _write_changes(
    draft: Draft,
    entity: Entity,
    merged_df: DataFrame,
    unmatched_df: DataFrame | None,
    unchanged_df: DataFrame | None,
) -> MergeCounts:
    """Rewrite changed partitions, and partition the table if it is still stored unpartitioned."""
    table = entity.table
    attributes = entity.rule.attributes
    is_new = F.col("action") == INSERTED
    partition_counts = (
        merged_df.where(differs_from_previous([*attributes, "load_dttm"]))
        .groupBy(table.partition_label().alias("label"))
        .agg(
            F.count_if(is_new).alias("inserted"),
            F.count_if(~is_new & differs_from_previous(attributes)).alias("changed"),
        )
        .collect()
    )
    counts = MergeCounts(
        sum(p.inserted for p in partition_counts),
        sum(p.changed for p in partition_counts),
    )
    if partition_counts or table.partition and None in draft.partitions(table):
        labels = [partition.label for partition in partition_counts]
        partition_filter = table.partition_label().isin(labels)
        output_df = merged_df.where(partition_filter).select(table.columns)
        if unchanged_df is not None:
            output_df = output_df.unionByName(unchanged_df.where(partition_filter))
        passthrough_df = (
            None if unmatched_df is None else unmatched_df.where(partition_filter)
        )
        draft.reserve_ids(table, counts.inserted)
        draft.replace(table, merged_df.limit(0), labels, passthrough_df, output_df)
    return counts
