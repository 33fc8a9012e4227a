"""Warehouse table definitions and the rules for merging source records into them."""

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from starloom.functions.dates import report_period
from starloom.operators.merge import MergeRule, SortPreference
from starloom.schemas import (
    BIGINT,
    CRAFTSMAN,
    CUSTOMER,
    LOAD_TIMESTAMP,
    ORDER,
    ORDER_RECORD,
    PRODUCT,
    TEXT,
    fields,
)
from starloom.storage.table import Table


@dataclass(frozen=True)
class Entity:
    """A warehouse dimension or fact, defined by its table and its merge rule."""

    name: str
    table: Table
    rule: MergeRule

    @property
    def id_column(self) -> str:
        return self.rule.id_column

    @property
    def key(self) -> list[str]:
        """The natural key columns. Source ids are only meaningful within their own system."""
        return list(self.rule.key)

    @property
    def stamp(self) -> str:
        """The alias of the entity's ``load_dttm`` column in a star join."""
        return f"{self.name}_load_dttm"


def _define_dimension(
    name: str,
    columns: list[StructField],
    key: tuple[str, ...],
    attributes: tuple[str, ...],
) -> Entity:
    """Define an SCD Type 1 dimension whose attributes come from the latest order for each key."""
    id_column = f"{name}_id"
    sort_preferences = tuple(
        SortPreference(column) for column in ("order_created_date", *attributes)
    )
    table = Table(f"d_{name}", StructType(columns + LOAD_TIMESTAMP), id_column)
    return Entity(name, table, MergeRule(id_column, key, attributes, sort_preferences))


CRAFTSMEN = _define_dimension(
    "craftsman",
    CRAFTSMAN,
    key=("craftsman_name", "craftsman_email"),
    attributes=("craftsman_address", "craftsman_birthday"),
)
PRODUCTS = _define_dimension(
    "product",
    PRODUCT,
    key=("product_name", "product_description", "product_price"),
    attributes=("product_type",),
)
CUSTOMERS = _define_dimension(
    "customer",
    CUSTOMER,
    key=("customer_name", "customer_email"),
    attributes=("customer_address", "customer_birthday"),
)
DIMENSIONS = (CRAFTSMEN, PRODUCTS, CUSTOMERS)

_DIMENSION_IDS = fields(product_id=BIGINT, craftsman_id=BIGINT, customer_id=BIGINT)

# The creation date is part of the natural key, so an order never moves between monthly partitions.
ORDERS = Entity(
    "order",
    Table(
        "f_order",
        StructType(ORDER[:1] + _DIMENSION_IDS + ORDER[1:] + LOAD_TIMESTAMP),
        id_column="order_id",
        partition=report_period,
    ),
    MergeRule(
        "order_id",
        key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
        attributes=("order_completion_date", "order_status"),
        prefer=(
            SortPreference("order_completion_date"),
            SortPreference("order_status", greatest=False),
        ),
        ordered_ids=False,
    ),
)
ENTITIES = (*DIMENSIONS, ORDERS)

# Identifies an order before its dimensions' natural keys are resolved to surrogate keys.
RECORD_KEY = ("order_created_date", *CRAFTSMEN.key, *PRODUCTS.key, *CUSTOMERS.key)

REJECTED_RECORDS = Table(
    "rejected_records",
    StructType(ORDER_RECORD.fields + fields(missing_columns=TEXT)),
    partition=report_period,
)
CHANGE_LOG = Table(
    "change_log",
    StructType(
        fields(
            table_name=TEXT,
            row_id=BIGINT,
            column_name=TEXT,
            old_value=TEXT,
            new_value=TEXT,
        )
        + LOAD_TIMESTAMP
    ),
)
REPLACED_IDS = Table(
    "replaced_ids",
    StructType(fields(table_name=TEXT, removed_id=BIGINT, surviving_id=BIGINT)),
)
