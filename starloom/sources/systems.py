"""Source system definitions: the tables and join keys used to build order records.

To add a source, declare a new ``SourceSystem`` and pass it to the load job.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from starloom.errors import SourceSchemaError
from starloom.schemas import (
    BIGINT,
    CRAFTSMAN,
    CUSTOMER,
    ORDER,
    ORDER_RECORD,
    PRODUCT,
    fields,
)
from starloom.storage.table import Table


@dataclass(frozen=True)
class LookupTable:
    """A lookup table that enriches a system's orders, and its join key."""

    table: Table
    key: tuple[str, ...]


@dataclass(frozen=True)
class SourceSystem:
    """An orders table and its lookups, which together must cover the order record schema."""

    name: str
    orders: Table
    lookups: tuple[LookupTable, ...] = ()

    def __post_init__(self):
        provided = list(self.orders.schema)
        for lookup in self.lookups:
            provided += [
                field for field in lookup.table.schema if field.name not in lookup.key
            ]
        invalid = [
            expected.simpleString()
            for expected in ORDER_RECORD
            if [f.dataType for f in provided if f.name == expected.name]
            != [expected.dataType]
        ]
        if invalid:
            raise SourceSchemaError(
                f"{self.name} must supply exactly once: {', '.join(invalid)}"
            )

    @property
    def tables(self) -> list[Table]:
        return [self.orders, *(lookup.table for lookup in self.lookups)]

    def table_with(self, column: str) -> Table:
        """Return the source table that provides ``column``."""
        return next(table for table in self.tables if column in table.columns)


_CRAFTSMAN_ID = fields(craftsman_id=BIGINT)
_PRODUCT_ID = fields(product_id=BIGINT)
_CUSTOMER_ID = fields(customer_id=BIGINT)

SRC1_ORDERS = Table("src1_orders_wide", ORDER_RECORD)
SRC2_ORDERS = Table(
    "src2_orders", StructType(ORDER + _CRAFTSMAN_ID + _PRODUCT_ID + CUSTOMER)
)
SRC2_CATALOGUE = Table("src2_catalogue", StructType(CRAFTSMAN + PRODUCT))
SRC3_ORDERS = Table(
    "src3_orders", StructType(ORDER + _CRAFTSMAN_ID + PRODUCT + _CUSTOMER_ID)
)
SRC3_CRAFTSMEN = Table("src3_craftsmen", StructType(CRAFTSMAN))
SRC3_CUSTOMERS = Table("src3_customers", StructType(CUSTOMER))
EXT_ORDERS = Table("ext_orders", StructType(ORDER + CRAFTSMAN + PRODUCT + _CUSTOMER_ID))
EXT_CUSTOMERS = Table("ext_customers", StructType(CUSTOMER))

SRC1 = SourceSystem("src1", SRC1_ORDERS)
SRC2 = SourceSystem(
    "src2", SRC2_ORDERS, (LookupTable(SRC2_CATALOGUE, ("product_id", "craftsman_id")),)
)
SRC3 = SourceSystem(
    "src3",
    SRC3_ORDERS,
    (
        LookupTable(SRC3_CRAFTSMEN, ("craftsman_id",)),
        LookupTable(SRC3_CUSTOMERS, ("customer_id",)),
    ),
)
EXT = SourceSystem("ext", EXT_ORDERS, (LookupTable(EXT_CUSTOMERS, ("customer_id",)),))

SYSTEMS = (SRC1, SRC2, SRC3, EXT)
