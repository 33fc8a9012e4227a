"""Refresh the customer report mart incrementally by recomputing only the changed rows.

Medians and modes cannot be updated from the changed orders alone, so each affected row is
recomputed from all of its orders. This also makes the refresh idempotent.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import in_periods, start_of_utc_day
from starloom.functions.nulls import any_null, sum_or_zero
from starloom.operators.constraints import enforce_constraints, find_incomplete_rows
from starloom.operators.id_sets import exclude_ids
from starloom.operators.joins import join_null_safe, split_by_keys
from starloom.operators.numbering import assign_identity, get_max_id
from starloom.plans.mart.delta import changed_since, restrict_to_keys
from starloom.plans.mart.log import (
    INITIAL_WATERMARK,
    create_load_log,
    log_load,
    next_watermark,
    read_watermark,
)
from starloom.plans.mart.model import (
    GRAINS,
    LOAD_LOG,
    MONTHLY,
    REJECTED_ROWS,
    REPORT_TABLE,
    Grain,
)
from starloom.plans.warehouse.star import DIMENSION_TIMESTAMP_COLUMNS, GENERATION, Star
from starloom.plans.warehouse.store import Warehouse
from starloom.session import run_in_parallel
from starloom.storage.scratch import materialize, temporary_work
from starloom.storage.store import Draft, Snapshot, Store
from starloom.storage.table import NULL_PARTITION


@dataclass(frozen=True)
class RefreshSummary:
    """Refresh metrics: the starting watermark, changed order and key counts, and the log entry."""

    log_id: int
    mark_date: date
    delta_orders: int
    delta_keys: int
    logged_date: date


@dataclass(frozen=True)
class PreparedRefresh:
    """A staged refresh whose files are written but not yet visible to readers."""

    summary: RefreshSummary
    mart_draft: Draft
    log_draft: Draft

    def publish(self) -> RefreshSummary:
        """Publish the mart and load log: atomically if they share a location, otherwise log last.

        If the job fails in between, the watermark is unchanged and the next run redoes the work.
        """
        self.mart_draft.publish()
        if self.log_draft is not self.mart_draft:
            self.log_draft.publish()
        return self.summary


class ReportMart:
    """The report table, its quarantine table and its load log, which may be stored separately."""

    def __init__(
        self, spark: SparkSession, location: str, log_location: str | None = None
    ):
        self.spark = spark
        self.store = Store(spark, location)
        self.log_store = Store(spark, log_location or location)

    def rows(self) -> DataFrame:
        """Return a snapshot of the current report rows, unaffected by later refreshes."""
        return self.store.read(REPORT_TABLE)

    def rejected_rows(self) -> DataFrame:
        """Return the quarantined rows, each with its ``missing_columns``."""
        return self.store.read(REJECTED_ROWS)

    def log(self) -> DataFrame:
        """Return the load log, with one row per completed refresh."""
        return self.log_store.read(LOAD_LOG)

    def grain(self) -> Grain:
        """Return the grain of the report table."""
        return _get_grain(self.store.snapshot())

    def mark(self) -> datetime:
        """Return the watermark after which the next refresh looks for changes."""
        return start_of_utc_day(
            _get_watermark_date(self.store.snapshot(), self.log_store.snapshot())
        )

    def write_batch(self, batch_df: DataFrame) -> None:
        """Overwrite the mart with precomputed rows that already have ids.

        Nothing is quarantined: a null required value or duplicate id raises ``ConstraintError``
        before anything is written, leaving the mart unchanged.
        """
        enforce_constraints(batch_df, REPORT_TABLE.required, ["id"], REPORT_TABLE.name)
        with self.store.begin() as draft:
            table = _get_grain(draft).table
            draft.replace(table, batch_df)
            draft.reserve_ids(
                table, max(get_max_id(batch_df, "id") - draft.last_id(table), 0)
            )

    def reset(self, grain: Grain = MONTHLY) -> "ReportMart":
        """Drop and recreate the mart and its load log, so the next run is a full refresh."""
        mart_draft, log_draft = self._drafts()
        create_load_log(log_draft)
        if log_draft is not mart_draft:
            # Publish the log first: a stale watermark on an empty mart would skip earlier orders.
            log_draft.publish()
        create_report_table(mart_draft, grain)
        mart_draft.publish()
        return self

    def refresh(self, star: Star, run_ts: datetime) -> RefreshSummary:
        """Refresh the mart from the warehouse rows written up to ``run_ts``.

        A mart that predates a warehouse repair is fully rebuilt with new ids.
        """
        return self.prepare_refresh(star, run_ts).publish()

    def prepare_refresh(self, star: Star, run_ts: datetime) -> PreparedRefresh:
        """Compute and stage a refresh without publishing it."""
        mart_draft, log_draft = self._drafts()
        star = star.as_of(run_ts)
        grain = _get_grain(mart_draft)
        watermark_date = _get_watermark_date(mart_draft, log_draft)
        if star.generation != mart_draft.notes.get(GENERATION, 0):
            create_report_table(mart_draft, grain)
            mart_draft.notes[GENERATION], watermark_date = (
                star.generation,
                INITIAL_WATERMARK,
            )
        with temporary_work(self.spark):
            if watermark_date == INITIAL_WATERMARK:
                delta_totals = _run_full_refresh(mart_draft, grain, star, run_ts)
            else:
                delta_totals = _run_incremental_refresh(
                    mart_draft, grain, star, run_ts, start_of_utc_day(watermark_date)
                )
        log_id = log_load(log_draft, delta_totals.next_mark)
        summary = RefreshSummary(
            log_id,
            watermark_date,
            delta_totals.orders,
            delta_totals.keys,
            delta_totals.next_mark,
        )
        return PreparedRefresh(summary, mart_draft, log_draft)

    def _drafts(self) -> tuple[Draft, Draft]:
        mart_draft = self.store.begin()
        same_location = self.log_store.location == self.store.location
        return mart_draft, mart_draft if same_location else self.log_store.begin()


def refresh_report(
    spark: SparkSession,
    warehouse_location: str,
    mart_location: str,
    log_location: str | None = None,
    run_ts: datetime | None = None,
) -> RefreshSummary:
    """Refresh the mart from the warehouse as of ``run_ts``, which defaults to the current time."""
    star = Warehouse(spark, warehouse_location).star()
    return ReportMart(spark, mart_location, log_location).refresh(
        star, run_ts or datetime.now(UTC)
    )


def create_report_table(draft: Draft, grain: Grain) -> None:
    """Drop and recreate the report and quarantine tables at the given grain."""
    draft.recreate(grain.table)
    draft.recreate(grain.quarantine)
    draft.notes["grain"] = grain.name


def merge_report_rows(
    draft: Draft,
    grain: Grain,
    computed_df: DataFrame,
    keys_df: DataFrame | None = None,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Upsert recomputed rows into the mart and its quarantine, and return them with their ids.

    Complete rows replace the stored row and keep its id, or are inserted with a new id. Incomplete
    rows are upserted into the quarantine by key and removed from it once complete. If given,
    ``partitions`` must cover all input rows, and only those partitions are read and rewritten.
    If ``keys_df`` holds the input keys and is small, the other stored rows are not shuffled.
    """
    table, key_columns = grain.table, list(grain.key)
    existing_df = draft.read(table, partitions)
    unchanged_df = None
    if keys_df is not None:
        existing_df, unchanged_df = split_by_keys(existing_df, keys_df, key_columns)
    is_complete = ~any_null(table.required)

    joined_df = _join_existing_ids(computed_df, existing_df, key_columns)
    upserts_df, new_id_count = assign_identity(
        joined_df, "id", draft.last_id(table), eligible=is_complete
    )
    draft.reserve_ids(table, new_id_count)

    valid_df = upserts_df.where(is_complete).select(table.columns)
    superseding_df = valid_df if grain.keeps_last_good_row else upserts_df
    retained_df = exclude_ids(existing_df, superseding_df, "id")
    quarantined_df = draft.read(grain.quarantine, partitions)
    still_rejected_df = join_null_safe(
        quarantined_df, upserts_df.select(key_columns), key_columns, "left_anti"
    )
    newly_rejected_df = find_incomplete_rows(upserts_df, table.required).select(
        grain.quarantine.columns
    )
    rejected_df = still_rejected_df.unionByName(newly_rejected_df)
    run_in_parallel(
        draft.store.spark,
        [
            partial(
                draft.replace, table, retained_df, partitions, unchanged_df, valid_df
            ),
            partial(draft.replace, grain.quarantine, rejected_df, partitions),
        ],
    )
    return upserts_df


def _join_existing_ids(
    computed_df: DataFrame, existing_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Left join existing ids by key, keeping the wide computed rows partitioned by customer.

    The month uses a range predicate because an equality would make Spark shuffle by month too.
    """
    stored_columns = {name: F.col(f"_stored_{name}") for name in key_columns}
    ids_df = existing_df.select(
        "id", *[F.col(name).alias(f"_stored_{name}") for name in key_columns]
    )
    customer_key, *other_keys = key_columns
    range_conditions = [
        F.col(name).between(stored_columns[name], stored_columns[name])
        for name in other_keys
    ]
    joined_df = computed_df.join(
        ids_df,
        [F.col(customer_key) == stored_columns[customer_key], *range_conditions],
        "left",
    )
    return joined_df.select(*computed_df.columns, "id")


def _get_grain(mart_snapshot: Snapshot) -> Grain:
    return GRAINS[mart_snapshot.notes.get("grain", MONTHLY.name)]


def _get_watermark_date(mart_snapshot: Snapshot, log_snapshot: Snapshot) -> date:
    """Return the logged watermark, or the initial one if there is no mart or no log data yet."""
    if not mart_snapshot.version or not log_snapshot.folders(LOAD_LOG):
        return INITIAL_WATERMARK
    return read_watermark(log_snapshot.read(LOAD_LOG)).first().mark_date


def _run_full_refresh(
    mart_draft: Draft, grain: Grain, star: Star, run_ts: datetime
) -> Row:
    """Compute every row and, in the same pass, the delta totals, which cover all orders."""
    return _aggregate_delta_totals(
        merge_report_rows(mart_draft, grain, grain.compute(star, traced=True)),
        grain,
        run_ts,
    )


def _run_incremental_refresh(
    mart_draft: Draft, grain: Grain, star: Star, run_ts: datetime, watermark: datetime
) -> Row:
    """Recompute the rows affected by changed orders and return the delta totals."""
    max_timestamps = [
        F.max(column).alias(column) for column in DIMENSION_TIMESTAMP_COLUMNS
    ]
    keys_df = materialize(
        changed_since(star, watermark)
        .groupBy(*grain.key)
        .agg(F.count("*").alias("orders"), *max_timestamps)
    )
    delta_totals = _aggregate_delta_totals(keys_df, grain, run_ts)
    if "report_period" in grain.key:
        months = [
            None if label == NULL_PARTITION else label
            for label in delta_totals.partitions
        ]
        star = star.where(in_periods(months))
    if delta_totals.keys:
        affected_star = star.narrowed_to(
            restrict_to_keys(star, keys_df.select(*grain.key))
        )
        merge_report_rows(
            mart_draft,
            grain,
            grain.compute(affected_star),
            keys_df,
            delta_totals.partitions,
        )
    return delta_totals


def _aggregate_delta_totals(keys_df: DataFrame, grain: Grain, run_ts: datetime) -> Row:
    """Aggregate per-key ``orders`` counts and latest dimension timestamps into delta totals."""
    return keys_df.agg(
        sum_or_zero("orders").alias("orders"),
        next_watermark(run_ts).alias("next_mark"),
        F.count("*").alias("keys"),
        F.collect_set(grain.table.partition_label()).alias("partitions"),
    ).first()
