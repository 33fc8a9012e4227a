"""Streaming jobs that incrementally update the star schema and the customer mart."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.dates import report_period
from starloom.operators.merge import OnMatch
from starloom.operators.ranking import top_per_group
from starloom.operators.repeats import split_duplicate_candidates
from starloom.operators.skew import is_large_table
from starloom.plans.mart.delta import restrict_to_keys
from starloom.plans.mart.model import MONTHLY
from starloom.plans.mart.refresh import merge_report_rows
from starloom.plans.warehouse.load import WarehouseLoad
from starloom.plans.warehouse.model import DIMENSIONS, ORDERS, Entity
from starloom.plans.warehouse.star import Star
from starloom.schemas import DATE, fields
from starloom.storage.scratch import materialize
from starloom.storage.store import Draft
from starloom.storage.table import Table
from starloom.streaming.batches import StreamJob

RECEIVED_ORDERS = Table("received_orders", ORDERS.table.schema, partition=report_period)


def load_job(
    records: DataFrame, dimension_buckets: int = 16, month_buckets: int = 2
) -> StreamJob:
    """Upsert each micro-batch of order records into the warehouse: dimensions first, then orders.

    A record overwrites a stored row only if it would also take precedence within a single batch, so
    the result does not depend on arrival order. A batch load does not store source order dates, so
    any dated record overwrites the dimension rows that it wrote.

    Each dimension and each month of orders is bucketed by natural key, and a micro-batch reads and
    rewrites only the buckets for its keys. Choose bucket counts that give about one file per
    bucket. A table written with a different bucket count, or by a batch load, is rebucketed once.
    """
    dimensions = [
        _bucketed(_with_source_order_date(d), dimension_buckets) for d in DIMENSIONS
    ]
    orders_entity = _bucketed(ORDERS, month_buckets)

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        load = WarehouseLoad(batch_df, datetime.now(UTC), OnMatch.IF_PREFERRED)
        load.merge_dimensions(draft, dimensions)
        load.merge_orders(draft, orders_entity, all_known=True)

    return StreamJob("load", records, merge_batch)


def report_job(orders: DataFrame, dimensions: Star) -> StreamJob:
    """Maintain the monthly mart from a stream of warehouse orders and static ``dimensions``.

    Exact medians and modes need all of a month's orders, so the job stores them by month and
    recomputes the customer-months that a micro-batch touches. If an order arrives more than once,
    the version with the latest ``load_dttm`` is used.
    """

    def refresh_mart(draft: Draft, batch_df: DataFrame) -> None:
        months = RECEIVED_ORDERS.partitions_of(batch_df)
        keys_df = batch_df.select(
            "customer_id", report_period().alias("report_period")
        ).distinct()
        received_star = dimensions.with_orders(draft.read(RECEIVED_ORDERS, months))
        existing_df = materialize(
            restrict_to_keys(received_star, keys_df), compact=True
        )
        draft.append(RECEIVED_ORDERS, batch_df, is_large_table(batch_df))
        affected_df = existing_df.unionByName(batch_df.select(existing_df.columns))
        unique_df, candidates_df = split_duplicate_candidates(
            affected_df, F.col(ORDERS.id_column)
        )
        latest_df = top_per_group(
            candidates_df, [ORDERS.id_column], [F.desc("load_dttm")]
        )
        deduplicated_df = unique_df.unionByName(materialize(latest_df, compact=True))
        affected_star = received_star.with_orders(deduplicated_df).without_unused_rows()
        merge_report_rows(
            draft, MONTHLY, MONTHLY.compute(affected_star), keys_df, months
        )

    return StreamJob("report", orders, refresh_mart)


def _bucketed(entity: Entity, num_buckets: int) -> Entity:
    return replace(entity, table=entity.table.bucketed(entity.key, num_buckets))


def _with_source_order_date(dimension: Entity) -> Entity:
    """Add a dimension column for the date of the order that supplied the row's attributes."""
    table, rule = dimension.table, dimension.rule
    schema = StructType(table.schema.fields + fields(order_created_date=DATE))
    return replace(
        dimension,
        table=replace(table, schema=schema),
        rule=replace(rule, attributes=(*rule.attributes, "order_created_date")),
    )
