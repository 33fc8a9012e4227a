"""Read and write order extracts as CSV files.

The dialect is UTF-8 with a header, LF line endings and quotes escaped by doubling. An empty field
is null and ``""`` is an empty string. Fields may contain line breaks, so files are not splittable
and each is read by a single task: deliver a large extract as multiple files.

A value is valid only if it matches its type's strict format and casts losslessly. Spark's own
parser would read ``12,50`` as 1250, round ``10.005``, and parse ``2022`` as January 1.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.schemas import BIGINT, DATE, MONEY, ORDER_RECORD, TEXT, fields
from starloom.session import run_in_parallel
from starloom.storage.scratch import materialize, temporary_work
from starloom.storage.store import Store
from starloom.storage.table import Table

INGESTED_ORDERS = Table("ingested_orders", ORDER_RECORD)
UNREADABLE_ROWS = Table(
    "unreadable_rows", StructType(fields(source_file=TEXT, raw_text=TEXT))
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TYPE_PATTERNS = {
    BIGINT: r"[+-]?\d+",
    DATE: r"(\d{4}|[+-]\d{4,7})-\d\d-\d\d",
    MONEY: r"[+-]?\d+(\.\d\d?0*)?",
}


def write_extract(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows to a new folder as CSV files that round-trip through ``read_extract``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read order records from CSV files, tagging each with its ``source_file``.

    ``raw_text`` is null unless the row is malformed. If the row parses but has an invalid value,
    the text is rebuilt from the raw fields with minimal quoting. A header mismatch fails the job.
    """
    # Spark reads an empty field as the null marker. A unique marker keeps "" distinct from null.
    null_marker = uuid4().hex
    columns = ORDER_RECORD.fieldNames()
    raw_records = (
        spark.read.schema(
            StructType(fields(**dict.fromkeys([*columns, "raw_text"], TEXT)))
        )
        .options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=null_marker
        )
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord="raw_text")
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    typed_columns = {}
    for field in ORDER_RECORD:
        if pattern := _TYPE_PATTERNS.get(field.dataType):
            matches_pattern = F.col(field.name).rlike(rf"\A{pattern}\z")
            typed_columns[field.name] = F.when(
                matches_pattern, F.col(field.name).try_cast(field.dataType)
            )
    has_invalid_value = F.greatest(
        *[F.isnotnull(name) & value.isNull() for name, value in typed_columns.items()]
    )
    raw_text = F.coalesce(
        "raw_text",
        F.when(has_invalid_value, F.concat_ws(",", *map(_to_csv_field, columns))),
    )
    return raw_records.withColumns(typed_columns | {"raw_text": raw_text})


def ingest_extract(path: str, store: Store) -> None:
    """Store an extract's valid rows and quarantine malformed rows with their raw text.

    Both tables are replaced together, so ingestion is idempotent.
    """
    spark = store.spark
    with temporary_work(spark), store.begin() as draft:
        # Column pruning affects which rows Spark flags as corrupt, so parse all columns first.
        parsed = materialize(read_extract(spark, path))
        is_valid = F.isnull("raw_text")
        run_in_parallel(
            spark,
            [
                partial(draft.replace, INGESTED_ORDERS, parsed.where(is_valid)),
                partial(draft.replace, UNREADABLE_ROWS, parsed.where(~is_valid)),
            ],
        )


def _to_csv_field(name: str) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = F.col(name).rlike(r'[",\r\n]|\A\z')
    return F.coalesce(F.when(needs_quotes, quoted), name, F.lit(""))
