"""Input handling shared by all corpus operators.

* An operator reads only the columns it declares. Other columns are ignored, regardless of name.
* Rows with a null id are dropped, since no result could reference them.
* Rows are deduplicated by id, keeping the maximum row and comparing the text first. Identical
  texts with different ids are separate documents.
* Null text is treated as an empty string. Texts are always processed in full.
* An empty table produces an empty result with the usual schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import SourceSchemaError

METADATA_TYPES = {"lang": "string", "source": "string", "n_chars": "long"}

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_and_cast(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast columns by case-sensitive name, taking the first if a name is duplicated."""
    names = df.columns
    if missing := [name for name in column_types if name not in names]:
        raise SourceSchemaError(f"the table lacks the columns {missing}")
    renamed_df = df.toDF(*[f"column_{index}" for index in range(len(names))])
    return renamed_df.select(
        [
            renamed_df[names.index(name)].cast(dtype).alias(name)
            for name, dtype in column_types.items()
        ]
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the maximum row for each non-null value of the first column.

    The ids are checked first, so the wide columns are only shuffled if there are duplicates.
    """
    key, *value_cols = df.columns
    valid_df = df.where(F.col(key).isNotNull())
    if not valid_df.groupBy(key).count().where("count > 1").count():
        return valid_df
    return (
        valid_df.groupBy(key)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )


def prepare_documents(docs: DataFrame, **extra_types: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``text`` and any extra columns requested."""
    return deduplicate_by_id(
        select_and_cast(docs, {"doc_id": "long", "text": "string", **extra_types})
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def prepare_document_bytes(docs: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` and its ``text`` as UTF-8 bytes."""
    return prepare_documents(docs).select("doc_id", text_bytes())


def plain_words(text: bytes) -> tuple[bytes, ...]:
    """Split on non-alphanumeric ASCII characters and lowercase A-Z, preserving non-ASCII bytes."""
    return tuple(text.translate(_NORMALIZATION_TABLE).split())
