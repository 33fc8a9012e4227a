"""Tests for all queries and pipeline stages on sample data, edge-case rows and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.definitions import get_sql_definition
from starloom.errors import SourceSchemaError
from starloom.llm import queries
from starloom.llm.corpus import prepare_documents, read_table
from tests.compare import assert_tables_equal, to_sorted_tuples
from tests.llm.corpora import make_edge_case_texts, make_random_text
from tests.made_up import create_dataframe

TABLES = ("documents", "labels", "benchmark", "embeddings")
ONE_ROW_PER_ID_QUERIES = [
    queries.balanced_shards,
    queries.simhash_duplicates,
    queries.repeated_passages,
    queries.credential_scan,
    queries.benchmark_contamination,
    queries.unigram_token_counts,
    queries.quality_scores,
    queries.embedding_duplicates,
]
CONFLICTING_COLUMN_NAMES = (
    "count size end slot shard spans fingerprint component_id keep ids queue node row"
)


def run_stage(stage, spark, folder: str):
    return stage(spark, read_table(spark, folder, "documents"), folder)


JOBS = {
    q.__name__: q
    for q in (*ONE_ROW_PER_ID_QUERIES, queries.training_order, queries.packed_pieces)
}
JOBS |= {name: partial(run_stage, stage) for name, stage in corpus_pipeline.STAGES}


@pytest.fixture(scope="module")
def run_all(spark, sample, tmp_path_factory):
    """Return a function that runs every job on the given rows, with optional extra string columns."""

    def run_jobs(
        tables: dict[str, list[tuple]], extra_columns: str = ""
    ) -> dict[str, pa.Table]:
        folder = tmp_path_factory.mktemp("corpus")
        for name in TABLES:
            schema, rows = pq.read_schema(f"{sample}/{name}.parquet"), tables.get(
                name, []
            )
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            for column in extra_columns.split():
                table = table.append_column(
                    column, pa.array(["x"] * len(rows), pa.string())
                )
            pq.write_table(table, folder / f"{name}.parquet")
        with ThreadPoolExecutor(max_workers=6) as pool:
            results = pool.map(
                lambda job: job(spark, str(folder)).toArrow(), JOBS.values()
            )
            return dict(zip(JOBS, results))

    return run_jobs


@pytest.fixture(scope="module")
def odd_tables() -> dict[str, list[tuple]]:
    rng = random.Random(12)
    # The token is a fake credential for this test.
    texts = make_edge_case_texts(12) | {
        n: f"{make_random_text(rng, 40)} token=madeup{n}" for n in range(12)
    }
    return {
        "documents": [
            (n, text, *[rng.choice([value, None]) for value in ("en", "web", -5)])
            for n, text in texts.items()
        ],
        "labels": [
            (n, rng.choice([0, 1, 1, 1, None]), (0, 0, 1, None)[n % 4]) for n in texts
        ],
        "benchmark": [(1, texts[3]), (2, None), (None, "one")],
        "embeddings": [
            (n, rng.choice([None, [1.0, 0.1], [1.0, 0.2]]), rng.choice([1, 1, None]))
            for n in texts
        ],
    }


@pytest.fixture(scope="module")
def odd_results(run_all, odd_tables) -> dict[str, pa.Table]:
    return run_all(odd_tables)


def test_rows_with_nulls_and_edge_case_texts_are_preserved(odd_tables, odd_results):
    expected_ids = sorted(row[0] for row in odd_tables["documents"])
    for query in ONE_ROW_PER_ID_QUERIES:
        assert sorted(odd_results[query.__name__][0].to_pylist()) == expected_ids


def test_duplicate_rows_null_ids_and_extra_columns_are_ignored(
    run_all, odd_tables, odd_results, subtests
):
    dirty_tables = {name: rows + rows[::2] for name, rows in odd_tables.items()}
    dirty_tables["documents"] += [
        (None, "no id", "en", "web", 5),
        (3, None, "zz", "zz", 9),
    ]
    dirty_tables["embeddings"] += [(None, [1.0, 0.1], 1)]
    for name, result in run_all(dirty_tables, CONFLICTING_COLUMN_NAMES).items():
        with subtests.test(name):
            assert_tables_equal(result, odd_results[name])


def test_empty_tables_give_empty_results(run_all, odd_results, subtests):
    for name, result in run_all({}).items():
        with subtests.test(name):
            assert_tables_equal(result, odd_results[name].slice(0, 0))


def test_columns_are_selected_by_exact_name(spark):
    docs = create_dataframe(spark, [(1, "own")], "doc_id int, text string")
    ambiguous_df = docs.select(
        F.lit(0).alias("Text"), "*", F.lit("other").alias("text")
    )
    assert to_sorted_tuples(prepare_documents(ambiguous_df)) == [(1, "own")]
    with pytest.raises(SourceSchemaError, match="source"):
        prepare_documents(docs, source="string")


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.benchmark_contamination]
)
def test_query_matches_sql_definition(spark, sample, query):
    conn = duckdb.connect()
    for name in TABLES:
        conn.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
    assert_tables_equal(
        query(spark, sample), pa.table(conn.sql(get_sql_definition(query.__name__)))
    )
