"""DataFrame access to the four star schema tables, and joins from orders to their dimensions."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import WarehouseStateError
from starloom.functions.dates import (
    completion_days,
    timestamp_literal,
    latest_timestamp,
    report_period,
)
from starloom.operators.grouping import find_hot_groups
from starloom.operators.joins import (
    Lookup,
    join_salted,
    prefilter_by_keys,
    order_lookups,
    union_all,
)
from starloom.operators.skew import HotKeys, is_small
from starloom.plans.warehouse.model import DIMENSIONS, ENTITIES, ORDERS, Entity
from starloom.sources.tables import TableReader, folder_reader
from starloom.storage.scratch import materialize
from starloom.storage.store import Snapshot, Store

LOAD_TIMESTAMP_COLUMNS = tuple(entity.stamp for entity in ENTITIES)
DIMENSION_TIMESTAMP_COLUMNS = tuple(dimension.stamp for dimension in DIMENSIONS)

# Snapshot metadata keys: whether a load has yet to commit its orders, and ``Star.generation``.
ORDERS_PENDING = "orders_pending"
GENERATION = "generation"

# Join and grouping keys for orders. Hot keys are detected for all of them in a single pass.
_SKEW_CANDIDATE_KEYS = (
    *((dimension.id_column,) for dimension in DIMENSIONS),
    ("customer_id", "report_period"),
    ("craftsman_id", "report_period"),
)

# Identifies a product sold by a specific craftsman.
_PRODUCT_CRAFTSMAN_KEY = ("product_id", "craftsman_id")


class Star:
    """The order fact table and its dimensions, with lazy table reads and hot key detection.

    ``generation`` is incremented whenever rows are deleted, as load timestamps cannot track
    deletes. A subset of a ``parent`` star reuses the parent's hot keys instead of detecting its own.
    """

    def __init__(
        self, reader: TableReader, generation: int = 0, parent: "Star | None" = None
    ):
        self._read = cache(reader)
        self.generation = generation
        self._whole = parent or self
        self._hot_keys: dict[tuple[str, ...], HotKeys] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Star":
        """Open the star from a managed warehouse or a folder of plain Parquet tables.

        If a load is incomplete, read the last snapshot from before that load.
        """
        snapshot = Store(spark, location).snapshot()
        if not snapshot.version:
            return cls(folder_reader(spark, location))
        while snapshot.notes.get(ORDERS_PENDING):
            snapshot = snapshot.store.snapshot(snapshot.version - 1)
        return cls.published(snapshot)

    @classmethod
    def published(cls, snapshot: Snapshot) -> "Star":
        """Open the star from a snapshot. Raise if the warehouse is missing or partially loaded."""
        location = snapshot.store.location
        if not snapshot.version:
            raise WarehouseStateError(f"{location} holds no warehouse")
        if snapshot.notes.get(ORDERS_PENDING):
            raise WarehouseStateError(f"the last load of {location} has not finished")
        return cls(snapshot.read, snapshot.notes.get(GENERATION, 0))

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._read(entity.table)

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    def hot(self, key: Sequence[str]) -> HotKeys:
        """Return values of a key in ``_SKEW_CANDIDATE_KEYS`` with too many orders for one task."""
        parent = self._whole
        if not parent._hot_keys:
            orders = parent.orders.withColumn("report_period", report_period())
            parent._hot_keys = dict(
                zip(_SKEW_CANDIDATE_KEYS, find_hot_groups(orders, _SKEW_CANDIDATE_KEYS))
            )
        return parent._hot_keys[tuple(key)]

    def last_load_time(self) -> datetime | None:
        """Return the latest load timestamp across the four tables, or None if they are empty."""
        timestamps_df = union_all(
            self[entity].select("load_dttm") for entity in ENTITIES
        )
        micros = timestamps_df.agg(F.unix_micros(F.max("load_dttm"))).first()[0]
        if micros is None:
            return None
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)

    def as_of(self, cutoff_ts: datetime) -> "Star":
        """Return a star with only the rows last written at or before ``cutoff_ts``."""
        cutoff_filter = F.col("load_dttm") <= timestamp_literal(cutoff_ts)
        return Star(
            lambda table: self._read(table).where(cutoff_filter),
            self.generation,
            self._whole,
        )

    def with_orders(self, orders: DataFrame) -> "Star":
        """Return a star with the same dimensions and the given orders."""
        return Star(
            lambda table: orders if table is ORDERS.table else self._read(table)
        )

    def where(self, condition: Column) -> "Star":
        """Return a star with orders filtered by ``condition``, allowing predicate pushdown."""
        return self._part(self.orders.where(condition))

    def narrowed_to(self, subset_df: DataFrame) -> "Star":
        """Return a star with a subset of the orders, materialized once if this star is large."""
        subset_df = subset_df.select(ORDERS.table.columns)
        if is_small(self.orders):
            return self._part(subset_df)
        return self._part(materialize(subset_df, compact=True))

    def without_unused_rows(self) -> "Star":
        """Prune unreferenced dimension rows before any shuffle, if the order table is small."""
        tables = {
            d.table: prefilter_by_keys(self[d], self.orders, [d.id_column])
            for d in DIMENSIONS
        }
        return Star(
            lambda table: tables.get(table, self.orders), self.generation, self._whole
        )

    def look_up(
        self,
        orders: DataFrame,
        *lookups: Lookup,
        spread_by: Sequence[str] = (ORDERS.id_column,),
        tasks: int | None = None,
    ) -> DataFrame:
        """Join orders to lookups whose join keys start with a dimension id, salting hot keys."""
        for lookup in order_lookups(lookups):
            hot_keys = None if lookup.is_small else self.hot(lookup.key[:1])
            orders = join_salted(orders, lookup, hot_keys, spread_by, tasks)
        return orders

    def _part(self, orders: DataFrame) -> "Star":
        """Build a subset star, reusing cached hot keys or else detecting them on the smaller data."""
        parent = self._whole if self._whole._hot_keys else None
        return Star(self.with_orders(orders)._read, self.generation, parent)


def star_join(
    star: Star,
    *columns: str,
    dimensions: Sequence[Entity] = DIMENSIONS,
    tasks: int | None = None,
) -> DataFrame:
    """Return orders that match all ``dimensions``, with the requested dimension columns.

    Also add ``report_period`` and ``diff_order_date``, the order's duration in days.
    Each table's ``load_dttm`` is renamed to its ``Entity.stamp``. If given, ``tasks`` sets the
    minimum number of tasks for shuffle joins.
    """

    def build_lookup(dimension: Entity) -> Lookup:
        dimension_df = star[dimension].withColumnRenamed("load_dttm", dimension.stamp)
        selected_columns = [
            name
            for name in columns
            if name in (*dimension.table.columns, dimension.stamp)
        ]
        key = [dimension.id_column]
        return Lookup(
            dimension_df.select(*key, *selected_columns),
            key,
            "inner" if selected_columns else "left_semi",
        )

    orders = star.orders.withColumnRenamed("load_dttm", ORDERS.stamp)
    orders = _join_dimensions(star, orders, [*map(build_lookup, dimensions)], tasks)
    return orders.withColumns(
        {"report_period": report_period(), "diff_order_date": completion_days()}
    )


def orders_with_load_timestamps(star: Star, *columns: str) -> DataFrame:
    """Return ``star_join`` with all four load timestamps and their maximum as ``changed_at``."""
    orders = star_join(star, *columns, *DIMENSION_TIMESTAMP_COLUMNS)
    return orders.withColumn("changed_at", latest_timestamp(*LOAD_TIMESTAMP_COLUMNS))


def orders_with_attributes(star: Star, with_stamps: bool = False) -> DataFrame:
    """Left join orders to all dimension attributes, leaving nulls where no row matches."""
    tables = {
        d.id_column: star[d].withColumnRenamed("load_dttm", d.stamp) for d in DIMENSIONS
    }
    lookups = [
        Lookup(table, [id_column], "left") for id_column, table in tables.items()
    ]
    orders = _join_dimensions(star, star.orders, lookups)
    return orders if with_stamps else orders.drop(*DIMENSION_TIMESTAMP_COLUMNS)


def _join_dimensions(
    star: Star, orders: DataFrame, lookups: Sequence[Lookup], tasks: int | None = None
) -> DataFrame:
    """Apply ``Star.look_up`` without shuffling craftsman or product strings with every order.

    If all three joins need a shuffle, the string columns are first joined to the distinct
    product-craftsman pairs, and that result is joined to the orders last.
    """

    def has_product_or_craftsman_strings(lookup: Lookup) -> bool:
        return (
            lookup.key[0] in _PRODUCT_CRAFTSMAN_KEY
            and "string" in dict(lookup.table.dtypes).values()
        )

    wide_lookups = [
        lookup for lookup in lookups if has_product_or_craftsman_strings(lookup)
    ]
    other_lookups = [
        lookup for lookup in lookups if not has_product_or_craftsman_strings(lookup)
    ]
    if (
        len(wide_lookups) < len(_PRODUCT_CRAFTSMAN_KEY)
        or not other_lookups
        or any(lookup.is_small for lookup in lookups)
    ):
        return star.look_up(orders, *lookups, tasks=tasks)
    pairs_df = star.look_up(
        orders.select(*_PRODUCT_CRAFTSMAN_KEY).distinct(),
        *wide_lookups,
        spread_by=_PRODUCT_CRAFTSMAN_KEY,
    )
    return star.look_up(
        orders,
        *other_lookups,
        Lookup(pairs_df, _PRODUCT_CRAFTSMAN_KEY, nulls_match=True),
        tasks=tasks,
    )
