"""Deduplicate warehouse tables by natural key and remap foreign keys to the surviving rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, join_lookups, union_all
from starloom.plans.warehouse.model import DIMENSIONS, ORDERS, REPLACED_IDS, Entity
from starloom.plans.warehouse.star import GENERATION, Star
from starloom.plans.warehouse.store import Warehouse
from starloom.session import run_in_parallel
from starloom.storage.scratch import materialize, temporary_work
from starloom.storage.store import Draft


def repair_duplicates(warehouse: Warehouse) -> None:
    """Keep one row per non-null natural key in each table, and commit all four atomically.

    Dimensions keep the row with the lowest id. Orders are then remapped to the surviving ids and
    deduplicated, keeping the most recently loaded row. ``replaced_ids`` maps each removed id to its
    surviving id. If any row was removed, the next refresh fully rebuilds its mart.
    """
    spark = warehouse.spark
    with temporary_work(spark), warehouse.begin() as draft:
        star = Star.published(draft)
        steps = [
            partial(_deduplicate_entity, draft, dimension, star[dimension])
            for dimension in DIMENSIONS
        ]
        id_mappings = run_in_parallel(spark, steps)

        orders = star.orders
        for dimension, id_mapping_df in zip(DIMENSIONS, id_mappings):
            orders = _remap_foreign_keys(star, orders, dimension, id_mapping_df)
        newest_first = -F.unix_micros("load_dttm")
        id_mappings.append(
            _deduplicate_entity(draft, ORDERS, materialize(orders), newest_first)
        )
        if not (replaced_ids_df := union_all(id_mappings)).isEmpty():
            draft.append(REPLACED_IDS, replaced_ids_df)
            draft.notes[GENERATION] = star.generation + 1


def _deduplicate_entity(
    draft: Draft, entity: Entity, rows: DataFrame, *order_by: Column
) -> DataFrame:
    """Write the first row per key, by ``order_by`` then id. Return removed and surviving ids."""
    id_column = entity.id_column
    surviving_id = F.min(F.struct(*order_by, id_column))[id_column].alias(
        "surviving_id"
    )
    duplicate_keys_df = (
        rows.dropna(subset=entity.key)
        .groupBy(entity.key)
        .agg(surviving_id, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    id_mapping_df = materialize(
        join_lookups(
            rows, [Lookup(materialize(duplicate_keys_df), entity.key)], [id_column]
        )
        .where(F.col(id_column) != F.col("surviving_id"))
        .select(id_column, "surviving_id")
    )
    draft.replace(entity.table, rows.join(id_mapping_df, id_column, "left_anti"))
    return id_mapping_df.select(
        F.lit(entity.table.name).alias("table_name"),
        F.col(id_column).alias("removed_id"),
        "surviving_id",
    )


def _remap_foreign_keys(
    star: Star, orders: DataFrame, dimension: Entity, id_mapping_df: DataFrame
) -> DataFrame:
    id_column = dimension.id_column
    lookup_df = id_mapping_df.select(
        F.col("removed_id").alias(id_column), "surviving_id"
    )
    joined_df = star.look_up(orders, Lookup(lookup_df, [id_column], "left"))
    return joined_df.withColumn(id_column, F.coalesce("surviving_id", id_column)).drop(
        "surviving_id"
    )
