"""Audit what each source system contributed to a load."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.nulls import sum_or_zero
from starloom.operators.joins import union_all
from starloom.plans.warehouse.load import resolve_keys
from starloom.plans.warehouse.model import (
    DIMENSIONS,
    ENTITIES,
    ORDERS,
    RECORD_KEY,
    Entity,
)
from starloom.plans.warehouse.star import Star
from starloom.sources.extracts import Extract
from starloom.sources.staging import has_few_orders, open_records, read_source_records
from starloom.sources.systems import SYSTEMS, SourceSystem
from starloom.sources.tables import TableReader
from starloom.storage.scratch import materialize
from starloom.storage.store import Snapshot


def source_contributions(
    read: TableReader,
    before: Snapshot,
    after: Snapshot,
    systems: Sequence[SourceSystem] = SYSTEMS,
) -> DataFrame:
    """Summarize the load between two snapshots, with one row per source and warehouse table.

    ``keys_offered`` counts the source's distinct non-null keys, and ``keys_sole`` those exclusive
    to it. ``rows_updated`` and ``rows_inserted`` count the existing and new rows matching its keys.
    A row counts toward every source that supplies its key, regardless of which record was kept.
    """
    star = Star.published(after)
    source_keys = _get_source_keys(read, systems, star)

    def count_contributions(entity: Entity) -> DataFrame:
        non_null_keys = source_keys[entity].dropna(subset=entity.key)
        key_masks = non_null_keys.groupBy(entity.key).agg(
            F.bit_or("systems").alias("systems")
        )
        is_new = F.col(entity.id_column) > before.last_id(entity.table)
        row_counts = F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias(
            "new_rows"
        )
        key_stats = key_masks.join(
            star[entity].groupBy(entity.key).agg(*row_counts), entity.key, "left"
        )
        counts = F.array(
            *[
                _contribution_counts(entity, *indexed_system)
                for indexed_system in enumerate(systems)
            ]
        )
        return key_stats.agg(counts.alias("counts")).select(F.inline("counts"))

    return union_all(map(count_contributions, ENTITIES))


def _get_source_keys(
    read: TableReader, systems: Sequence[SourceSystem], star: Star
) -> dict[Entity, DataFrame]:
    """Return the source keys for each entity, tagged with a source bitmask in ``systems``."""

    def add_source_bits(dfs: Iterable[DataFrame]) -> list[DataFrame]:
        return [df.withColumn("systems", F.lit(1 << bit)) for bit, df in enumerate(dfs)]

    if has_few_orders(read, systems):
        columns = *RECORD_KEY, *ORDERS.rule.attributes
        source_dfs = add_source_bits(
            read_source_records(read, system).select(*columns) for system in systems
        )
        records = materialize(union_all(source_dfs), compact=True)
        source_keys = dict.fromkeys(DIMENSIONS, records)
    else:
        extracts = open_records(read, systems)
        order_dfs = add_source_bits(extract.orders for extract in extracts)
        records = [
            Extract(df, extract.lookups) for df, extract in zip(order_dfs, extracts)
        ]
        source_keys = {
            d: union_all(add_source_bits(e.ordered(d.key) for e in extracts))
            for d in DIMENSIONS
        }
    return source_keys | {
        ORDERS: resolve_keys(records, star, "systems", all_known=True)
    }


def _contribution_counts(entity: Entity, bit: int, system: SourceSystem) -> Column:
    in_source = F.getbit("systems", F.lit(bit)) == 1
    return F.struct(
        F.lit(system.name).alias("source"),
        F.lit(entity.table.name).alias("table_name"),
        F.count_if(in_source).alias("keys_offered"),
        F.count_if(F.col("systems") == 1 << bit).alias("keys_sole"),
        sum_or_zero("old_rows", in_source).alias("rows_updated"),
        sum_or_zero("new_rows", in_source).alias("rows_inserted"),
    )
