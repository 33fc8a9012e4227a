"""Build packed training windows from raw documents: filter, deduplicate, decontaminate, mask, pack.

Each stage takes the previous stage's output and the directory containing the other tables. All
but the last return only ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. See
``starloom.llm.corpus`` for the handling of missing and duplicate ids, long texts and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import METADATA_TYPES, prepare_documents, read_table
from starloom.llm.credentials import mask_credentials
from starloom.llm.decontamination import find_contamination
from starloom.llm.packing import pack_documents
from starloom.llm.quality import score_quality
from starloom.llm.queries import BYTE_BPE_FILE, with_checksums
from starloom.llm.simhash import cluster_by_simhash
from starloom.llm.tokenizing import resolve_tokenizer_path
from starloom.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts, and those a model trained on ``labels`` rates as junk or toxic."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, scores.where("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Null and blank texts form a single cluster."""
    clusters = cluster_by_simhash(docs, shingle_words=3, max_distance=2)
    return _exclude_rejected(docs, clusters.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null and empty texts are kept."""
    hits = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, hits.where(F.size("hit_words") > 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for masked texts. Other rows are unchanged."""
    masked = mask_credentials(docs, **METADATA_TYPES)
    n_chars = F.when(F.col("n_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop("n_spans")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token windows, returning one row per window segment.

    A null or empty text contributes only a separator token.
    """
    return with_checksums(pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the rejected documents with an anti join.

    The rejected ids are materialized so that Spark knows their size and broadcasts them if small.
    """
    rejected_ids = materialize(rejected.select("doc_id"))
    return prepare_documents(docs, **METADATA_TYPES).join(
        rejected_ids, "doc_id", "left_anti"
    )
