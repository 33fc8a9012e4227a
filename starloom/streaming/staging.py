"""Stage orders continuously as they arrive from the source systems.

A duplicate or a join match can arrive arbitrarily late, so state can never be evicted. These jobs
keep their history in Parquet tables instead of in streaming state, which would grow as large as
the sources and put all rows of a hot key into one task. For a small micro-batch, stored rows are
filtered by its keys during the scan, so the shuffle stays proportional to the batch size.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import report_period
from starloom.operators.joins import Lookup, join_lookups, prefilter_by_keys, union_all
from starloom.operators.repeats import find_new_wide_rows
from starloom.operators.skew import is_large_table
from starloom.schemas import ORDER_RECORD
from starloom.session import run_in_parallel
from starloom.sources.staging import read_source_records
from starloom.sources.systems import SRC2, SourceSystem
from starloom.sources.tables import TableReader
from starloom.storage.scratch import materialize
from starloom.storage.store import Draft
from starloom.storage.table import Table
from starloom.streaming.batches import StreamJob

STAGED_RECORDS = Table("staged_records", ORDER_RECORD, partition=report_period)
MATCHED_ORDERS = Table("matched_orders", ORDER_RECORD)


def staging_job(
    orders: Mapping[SourceSystem, DataFrame], lookup_reader: TableReader
) -> StreamJob:
    """Deduplicate the source systems' order streams and append new records to ``STAGED_RECORDS``.

    Each micro-batch is compared only with the month partitions that it touches.
    """

    def stage_batch(draft: Draft, batch_df: DataFrame) -> None:
        records_df = union_all(
            read_source_records(lookup_reader, s, _part(batch_df, s.orders))
            for s in orders
        )
        existing_df = draft.read(STAGED_RECORDS, STAGED_RECORDS.partitions_of(batch_df))
        new_records_df = find_new_wide_rows(
            materialize(records_df, compact=True), existing_df
        )
        draft.append(STAGED_RECORDS, new_records_df, is_large_table(batch_df))

    streams = {system.orders.name: df for system, df in orders.items()}
    return StreamJob("staging", _union_streams(streams), stage_batch)


def catalogue_join_job(orders: DataFrame, catalogue: DataFrame) -> StreamJob:
    """Incrementally join orders to catalogue rows and append the matches to ``MATCHED_ORDERS``.

    A match is emitted when its later side arrives: new orders are joined to the full catalogue, and
    new catalogue rows are joined to previously stored orders.
    """
    (lookup,) = SRC2.lookups

    def join_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_orders_df = _part(batch_df, SRC2.orders)
        new_catalogue_df = _part(batch_df, lookup.table)
        existing_catalogue_df = prefilter_by_keys(
            draft.read(lookup.table), new_orders_df, lookup.key
        )
        join_inputs = [
            (new_orders_df, existing_catalogue_df.unionByName(new_catalogue_df))
        ]
        if not new_catalogue_df.isEmpty():
            join_inputs.append(
                (
                    prefilter_by_keys(
                        draft.read(SRC2.orders), new_catalogue_df, lookup.key
                    ),
                    new_catalogue_df,
                )
            )
        matched_df = union_all(
            join_lookups(left, [Lookup(right, lookup.key)])
            for left, right in join_inputs
        )
        appends = (
            (MATCHED_ORDERS, matched_df),
            (SRC2.orders, new_orders_df),
            (lookup.table, new_catalogue_df),
        )
        run_in_parallel(
            draft.store.spark, [partial(draft.append, *args) for args in appends]
        )

    streams = {SRC2.orders.name: orders, lookup.table.name: catalogue}
    return StreamJob("catalogue_join", _union_streams(streams), join_batch)


def _union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Tag each stream with its table name and union them, so one checkpoint covers them all."""
    tagged_dfs = [
        df.withColumn("table_name", F.lit(name)) for name, df in streams.items()
    ]
    return union_all(tagged_dfs, fill_missing=True)


def _part(batch_df: DataFrame, table: Table) -> DataFrame:
    return batch_df.where(F.col("table_name") == table.name).select(table.columns)
