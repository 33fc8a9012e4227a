"""Read input tables from a folder of Parquet tables or through a custom reader."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.errors import SourceSchemaError
from starloom.operators.joins import union_all
from starloom.storage.table import Table

# Returns the DataFrame for a table definition, e.g. ``lambda table: spark.table(table.name)``.
TableReader = Callable[[Table], DataFrame]

# A column missing from a Parquet file is read as null unless it has a default. These sentinel
# defaults are far outside the range of real data, so they identify missing columns.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9111222333444555666L",
    "date": "DATE '9876-05-04'",
    "decimal(15,2)": "-9111222333444.55BD",
    "string": "'\U0010ffffabsent'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01Z'",
}


def table_path(folder: str, table: Table) -> str:
    """Return the table's path in ``folder``, which may be a Parquet file or a directory."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def folder_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader for the tables in ``folder``."""
    return partial(read_table, spark, folder)


def require_columns(spark: SparkSession, folders: Mapping[Table, str]) -> None:
    """Raise ``SourceSchemaError`` if a table is missing or any file lacks a declared column.

    A single job checks all files. Parquet statistics let it skip the rows of valid files.
    """
    error_dfs = []
    for table, folder in folders.items():
        try:
            df = spark.read.schema(schema_with_sentinels(table)).parquet(
                table_path(folder, table)
            )
        except AnalysisException as error:
            raise SourceSchemaError(f"{folder} lacks the table {table.name}") from error
        invalid_df = df.where(" OR ".join(map(_is_missing_sql, table.schema)))
        error_dfs.append(
            invalid_df.selectExpr(
                f"{_missing_columns_message_sql(table, table.schema)} AS complaint"
            )
        )
    if error_message := union_all(error_dfs).agg(F.min("complaint")).first()[0]:
        raise SourceSchemaError(error_message)


def schema_with_sentinels(table: Table) -> StructType:
    """Return a read schema whose sentinel defaults distinguish missing columns from nulls."""
    return StructType(
        [
            StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _get_sentinel(f)})
            for f in table.schema
        ]
    )


def guarded_columns(table: Table) -> list[Column]:
    """Return column expressions that raise an error if the source file lacks the column.

    The table must be read with ``schema_with_sentinels``.
    """
    return [
        F.expr(
            f"if({_is_missing_sql(f)}, raise_error({_missing_columns_message_sql(table, [f])}), {f.name}) AS {f.name}"
        )
        for f in table.schema
    ]


def _missing_columns_message_sql(table: Table, fields: Iterable[StructField]) -> str:
    """Build SQL for an error message naming a row's source file and its missing ``fields``."""
    names_sql = ", ".join(
        f"if({_is_missing_sql(field)}, '{field.name}', NULL)" for field in fields
    )
    message_sql = f"'{table.name} lacks the columns ' || concat_ws(', ', {names_sql})"
    return f"{message_sql} || ' in ' || _metadata.file_path"


def _is_missing_sql(field: StructField) -> str:
    return f"{field.name} <=> {_get_sentinel(field)}"


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
