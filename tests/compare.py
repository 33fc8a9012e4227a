"""Compare Spark's results with DuckDB's."""

import math
from collections.abc import Callable, Sequence
from contextlib import redirect_stdout, suppress
from datetime import datetime
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starloom.definitions import get_sql_definition
from starloom.plans.warehouse.model import ENTITIES
from starloom.sources.deliveries import NEXT_LOOKUPS, NEXT_ORDERS
from starloom.sources.systems import SYSTEMS

SOURCE_TABLES = [table for system in SYSTEMS for table in system.tables]
STAR_TABLES = [entity.table for entity in ENTITIES]
ALL_TABLES = [*SOURCE_TABLES, *STAR_TABLES, NEXT_ORDERS, NEXT_LOOKUPS]


class Duck:
    """An in-memory DuckDB copy of the tables in a folder."""

    def __init__(self, folder: str):
        self._connection = duckdb.connect()
        self.run("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            path = Path(folder, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.replace(table.name, f"SELECT * FROM '{files}'")

    def run(self, statement: str) -> None:
        self._connection.execute(statement)

    def replace(self, table_name: str, query: str) -> None:
        self.run(f"CREATE OR REPLACE TABLE {table_name} AS {query}")

    def query(self, query: str) -> pa.Table:
        return pa.table(self._connection.sql(query))

    def defined(self, name: str) -> pa.Table:
        return self.query(get_sql_definition(name))

    def rows(self, query: str) -> list[tuple]:
        return to_sorted_tuples(self.query(query))

    def value(self, query: str):
        ((value,),) = self.rows(query)
        return value

    def load(self) -> None:
        """Run a load in SQL, saving merge inputs and outputs as ``old_*`` and ``merged_*``."""
        upsert_names = (
            "upsert_craftsmen",
            "upsert_products",
            "upsert_customers",
            "upsert_orders",
        )
        for entity, upsert_name in zip(ENTITIES, upsert_names):
            table = entity.table
            self.replace(f"old_{table.name}", f"FROM {table.name}")
            self.replace(f"merged_{table.name}", get_sql_definition(upsert_name))
            id_column, *other_columns = table.columns
            max_id_sql = f"greatest(max(old_id) OVER (), (SELECT max({id_column}) FROM f_order), 0)"
            row_number_sql = f"row_number() OVER (PARTITION BY old_id ORDER BY {', '.join(entity.key)})"
            columns = ", ".join(
                [
                    f"coalesce(old_id, {max_id_sql} + {row_number_sql}) AS {id_column}",
                    *other_columns,
                ]
            )
            self.replace(table.name, f"SELECT {columns} FROM merged_{table.name}")

    def forget_after(self, cutoff: datetime) -> "Duck":
        """Delete the warehouse rows loaded after ``cutoff``."""
        for table in STAR_TABLES:
            self.run(f"DELETE FROM {table.name} WHERE load_dttm > '{cutoff}'")
        return self

    def register(self, name: str, table: DataFrame | pa.Table) -> None:
        self._connection.register(
            name, table.toArrow() if isinstance(table, DataFrame) else table
        )


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls last, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    values = [
        table[column].to_pylist() for column in columns or range(table.num_columns)
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write records of the jobs triggered by ``action``."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def count_shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write bytes of the jobs triggered by ``action``."""
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of its stages.

    A long-running session soon evicts skipped stages from the status store. They wrote nothing, so
    they may be missing, but every other stage must be present.
    """
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        for stage_id in job.stageIds:
            with suppress(Py4JJavaError):
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
        assert (
            len(set(job.stageIds) - set(stages))
            <= status_store.job(job.jobId).numSkippedStages()
        )
    return list(stages.values())


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = (),
) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for floats only."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    types = _get_column_types(actual, ignore)
    assert types == _get_column_types(expected, ignore)
    columns = sorted(types, key=lambda name: types[name] == "double")
    actual_rows = to_sorted_tuples(actual, *columns)
    expected_rows = to_sorted_tuples(expected, *columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"


def _get_column_types(table: pa.Table, ignore: Sequence[str]) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
        if field.name not in ignore
    }


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
