"""Run each corpus operator on the full tables in a folder, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table
from starloom.llm.credentials import find_credentials
from starloom.llm.decontamination import find_contamination
from starloom.llm.embeddings import cluster_embeddings
from starloom.llm.packing import pack_documents
from starloom.llm.quality import score_quality
from starloom.llm.sharding import assign_shards
from starloom.llm.simhash import cluster_by_simhash
from starloom.llm.substrings import remove_repeated_passages
from starloom.llm.token_counts import count_tokens, load_unigram_vocabulary
from starloom.llm.tokenizing import resolve_tokenizer_path
from starloom.llm.training_order import read_training_order, write_training_order
from starloom.storage.scratch import new_work_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def training_order(spark: SparkSession, folder: str, key: str = "epoch-0") -> DataFrame:
    """Write shuffled token shards to a work folder and read back one row per sequence."""
    output_path = new_work_path(spark)
    docs = read_table(spark, folder, "documents")
    write_training_order(docs, output_path, resolve_tokenizer_path(BYTE_BPE_FILE), key)
    return (
        read_training_order(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot.

    ``law`` names the sharding strategy, which is to balance by bytes. Adding shards recomputes
    every boundary, so no stable assignment is guaranteed and ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, folder, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters_df = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash its remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's definite matches, plus all of its spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_credentials(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's word overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes, pre-tokens and tokens in each document."""
    vocabulary = load_unigram_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's content, metadata and combined quality scores, and its toxicity."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_quality(docs, labels)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(BYTE_BPE_FILE)
    )
    return with_checksums(chunks_df).drop("ids")


def with_checksums(chunks_df: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed chunk's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    document_cols = ["doc_id", "start", "length", checksum, "doc_tokens"]
    return chunks_df.select(*document_cols, "sequence_id", "offset", "source", "ids")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count and near-duplicate cluster."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))
