"""Conform each source system to the common order record schema and deduplicate the records."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import SourceSchemaError
from starloom.operators.columns import cast_to_schema
from starloom.operators.joins import (
    Lookup,
    join_lookups,
    prefilter_by_keys,
    ensure_materialized,
    union_all,
)
from starloom.operators.repeats import deduplicate_wide_rows, split_duplicate_candidates
from starloom.operators.skew import is_small
from starloom.schemas import CRAFTSMAN, CUSTOMER, ORDER, ORDER_RECORD, PRODUCT
from starloom.session import run_in_parallel
from starloom.sources.extracts import Extract, Records, union_over_extracts
from starloom.sources.systems import SYSTEMS, SourceSystem
from starloom.sources.tables import TableReader, read_table, require_columns
from starloom.storage.scratch import materialize
from starloom.storage.store import Store
from starloom.storage.table import Table

# Location of the source tables: a single folder, a mapping of system name to folder, or a reader.
Sources = str | Mapping[str, str] | TableReader


def open_sources(
    spark: SparkSession, sources: Sources, systems: Sequence[SourceSystem] = SYSTEMS
) -> TableReader:
    """Validate the sources and return a reader for their tables."""
    check_sources(spark, sources, systems)
    return source_reader(spark, sources, systems)


def check_sources(
    spark: SparkSession, sources: Sources, systems: Sequence[SourceSystem]
) -> None:
    """Raise ``SourceSchemaError`` if a source system is missing a table or column."""
    if not callable(sources):
        require_columns(spark, _folders(sources, systems))
        return
    for table in (table for system in systems for table in system.tables):
        if missing := sorted(
            set(table.columns) - set(map(str.lower, sources(table).columns))
        ):
            raise SourceSchemaError(
                f"{table.name} lacks the columns {', '.join(missing)}"
            )


def source_reader(
    spark: SparkSession, sources: Sources, systems: Sequence[SourceSystem]
) -> TableReader:
    """Return a table reader for any supported form of ``sources``."""
    if callable(sources):
        return lambda table: sources(table).select(table.columns)
    folders = _folders(sources, systems)
    return lambda table: read_table(spark, folders[table], table)


def joined_records(reader: TableReader, system: SourceSystem) -> DataFrame:
    """Join a system's tables without deduplication, returning one record per match."""
    lookups = [Lookup(reader(lookup.table), lookup.key) for lookup in system.lookups]
    return cast_to_schema(join_lookups(reader(system.orders), lookups), ORDER_RECORD)


def read_source_records(
    reader: TableReader, system: SourceSystem, orders_df: DataFrame | None = None
) -> DataFrame:
    """Join a system's orders, or ``orders_df`` if given, to its deduplicated lookup tables.

    Duplicate lookup rows are dropped first so they do not fan out the join. Use this for jobs
    that do not need to preserve duplicates.
    """
    table_dfs = {
        system.orders: reader(system.orders) if orders_df is None else orders_df
    }
    for lookup in system.lookups:
        df = reader(lookup.table)
        filtered_df = (
            df if orders_df is None else prefilter_by_keys(df, orders_df, lookup.key)
        )
        table_dfs[lookup.table] = filtered_df.distinct()
    return joined_records(table_dfs.get, system)


def read_all_records(
    reader: TableReader, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Union the results of ``read_source_records`` for all systems."""
    return union_all(read_source_records(reader, system) for system in systems)


def source_extract(reader: TableReader, system: SourceSystem) -> Extract:
    """Return a system's records as an ``Extract``, deferring the lookup joins where possible.

    The tables are joined up front only if an order attribute comes from a lookup table, or if
    a dimension's attributes span multiple tables.
    """

    def read_materialized(table: Table) -> DataFrame:
        return ensure_materialized(cast_to_schema(reader(table), table.schema))

    order_tables, *dimension_tables = [
        {system.table_with(field.name).name for field in attributes}
        for _, *attributes in (ORDER, CRAFTSMAN, PRODUCT, CUSTOMER)
    ]
    if order_tables != {system.orders.name} or any(
        len(names) > 1 for names in dimension_tables
    ):
        return Extract(materialize(read_source_records(reader, system), compact=True))
    lookups = [
        Lookup(deduplicate_wide_rows(read_materialized(lookup.table)), lookup.key)
        for lookup in system.lookups
    ]
    return Extract(read_materialized(system.orders), lookups)


def open_records(
    reader: TableReader, systems: Sequence[SourceSystem] = SYSTEMS
) -> Records:
    """Return all records: one DataFrame for small inputs, otherwise one extract per system."""
    if has_few_orders(reader, systems):
        return read_all_records(reader, systems)
    spark = reader(systems[0].orders).sparkSession
    return run_in_parallel(
        spark, [partial(source_extract, reader, system) for system in systems]
    )


def has_few_orders(reader: TableReader, systems: Sequence[SourceSystem]) -> bool:
    """Return whether every orders table is small enough to shuffle its text columns cheaply."""
    return all(is_small(reader(system.orders)) for system in systems)


def staged_records(
    reader: TableReader, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Deduplicate records across all systems. Nulls compare equal; strings must match exactly."""
    df = read_all_records(reader, systems)
    return (
        df.distinct() if has_few_orders(reader, systems) else deduplicate_wide_rows(df)
    )


def open_staged_records(
    reader: TableReader, systems: Sequence[SourceSystem] = SYSTEMS
) -> Records:
    """Return deduplicated records: one DataFrame for small inputs, otherwise a list of extracts.

    Duplicate records imply duplicate orders, so only those orders are joined and compared in full.
    """
    if has_few_orders(reader, systems):
        return staged_records(reader, systems)
    extracts = open_records(reader, systems)
    common_columns = sorted(
        set(ORDER_RECORD.names).intersection(*(e.orders.columns for e in extracts))
    )
    tagged_dfs = [
        e.orders.withColumn("_extract", F.lit(i)) for i, e in enumerate(extracts)
    ]
    unique_df, candidates_df = split_duplicate_candidates(
        union_all(tagged_dfs, fill_missing=True), F.xxhash64(*common_columns)
    )

    def filter_by_extract(orders_df: DataFrame, extract: Extract) -> DataFrame:
        in_extract = F.col("_extract") == extracts.index(extract)
        return orders_df.where(in_extract).select(extract.orders.columns)

    deduplicated_df = union_over_extracts(
        extracts, lambda e: e.joined(filter_by_extract(candidates_df, e))
    ).distinct()
    unique_extracts = [
        Extract(filter_by_extract(unique_df, e), e.lookups) for e in extracts
    ]
    return [*unique_extracts, Extract(materialize(deduplicated_df, compact=True))]


def stage_table(df: DataFrame, store: Store, name: str) -> DataFrame:
    """Overwrite the staging table ``name`` with ``df`` and read it back from the store."""
    table = Table(name, df.schema)
    with store.begin() as draft:
        draft.replace(table, df)
    return draft.read(table)


def _folders(
    sources: str | Mapping[str, str], systems: Sequence[SourceSystem]
) -> dict[Table, str]:
    names = [system.name for system in systems]
    folders = dict.fromkeys(names, sources) if isinstance(sources, str) else sources
    if missing := [name for name in names if name not in folders]:
        raise SourceSchemaError(f"no location is given for {', '.join(missing)}")
    return {
        table: folders[system.name] for system in systems for table in system.tables
    }
