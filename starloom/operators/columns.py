"""Project, rename and cast columns to match a target table's schema."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from starloom.functions.dates import timestamp_literal


def project_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the source columns in ``column_mapping``, in order, and rename them to their targets."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def with_load_timestamp(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``load_dttm`` to the fixed run timestamp so that retries write the same value."""
    return df.withColumn("load_dttm", timestamp_literal(run_ts))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to its types.

    Numbers are rounded half away from zero. A value that does not fit its target type fails the
    job, even in a session that would otherwise cast it to null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        [_strict_cast(field, source_types[field.name]) for field in schema]
    )


def _strict_cast(field: StructField, source_type: DataType) -> Column | str:
    if source_type == field.dataType:
        return field.name
    value = F.col(field.name)
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        value = F.round(value)
    error_message = (
        f"a value of {field.name} does not fit {field.dataType.simpleString()}"
    )
    cast_error = F.when(value.isNotNull(), F.raise_error(error_message))
    return F.coalesce(value.try_cast(field.dataType), cast_error).alias(field.name)
