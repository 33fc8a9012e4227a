"""Incremental deliveries, which combine the new rows of all source tables into two tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.schemas import CRAFTSMAN, CUSTOMER, ORDER, PRODUCT, TEXT, fields
from starloom.sources.tables import TableReader, read_table, require_columns
from starloom.storage.table import Table

_LOOKUP_FIELDS = CRAFTSMAN + PRODUCT + CUSTOMER + fields(source_table=TEXT)
NEXT_ORDERS = Table("next_orders", StructType(ORDER + _LOOKUP_FIELDS))
NEXT_LOOKUPS = Table("next_lookups", StructType(_LOOKUP_FIELDS))


def delivery_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader that selects a table's rows from the delivery by ``source_table``."""
    df_cache: dict[str, DataFrame] = {}

    def read(table: Table) -> DataFrame:
        delivery_table = NEXT_ORDERS if "order_id" in table.columns else NEXT_LOOKUPS
        if delivery_table.name not in df_cache:
            require_columns(spark, {delivery_table: folder})
            df_cache[delivery_table.name] = read_table(spark, folder, delivery_table)
        return (
            df_cache[delivery_table.name]
            .where(F.col("source_table") == table.name)
            .select(table.columns)
        )

    return read
