"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.scratch import materialize
from tests.made_up import create_dataframe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö the and of".split()

# Synthetic edge cases for text splitting, case folding and encoding.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "a  b\n\nc \n d  ",
        "end\n\n",
        "x",
    ),
    *(
        "ÉCOLE école İ ǅ",
        "no\u00a0break \u2003 wide\u3000\u3000 gap \u0085x",
        "😀 😀😀 e\u0301",
    ),
    *(
        "nul\0byte \x1c\x1f x",
        "it's 'tis we'll ''s 12ab3",
        "a\n\n<|endoftext|>b <|endoftext|>",
    ),
]


def make_random_text(rng: random.Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in words)


def make_edge_case_texts(seed: int) -> dict[int, str | None]:
    """Return the edge-case texts by id, adding a very long text and word, and min/max int64 ids."""
    rng = random.Random(seed)
    boundary_cases = {
        -(2**63): make_random_text(rng, 30),
        2**63 - 1: make_random_text(rng, 70_000),
        -1: "ab" * 5000,
    }
    return dict(enumerate(EDGE_CASE_TEXTS, 9000)) | boundary_cases


def make_corpus(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    sources: Mapping[int, str] | None = None,
) -> DataFrame:
    """Return a DataFrame of documents materialized across several files in arbitrary order."""
    rows = [
        (doc_id, text, "en", (sources or {}).get(doc_id), text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    return make_materialized_df(spark, rows, COLUMNS)


def make_materialized_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return materialize(create_dataframe(spark, rows, schema).repartition(3))


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record.pop(df.columns[0]): record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id
