"""Each pipeline stage catches the bad records seeded for it and leaves clean documents unchanged."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np

import corpus_pipeline
from tests.llm.corpora import make_corpus, make_random_text
from tests.made_up import create_dataframe


def test_pipeline_packs_only_clean_text(spark, tmp_path, ids_of, monkeypatch):
    rng = random.Random(13)
    clean = {n: make_random_text(rng, 300) for n in range(60)}
    benchmark_text = make_random_text(rng, 30)
    # The spam, toxic text and password are synthetic test data.
    spam = {
        n: make_random_text(rng, 300).upper().replace(" ", "!! ")
        for n in range(100, 130)
    }
    toxic = {
        n: f"{make_random_text(rng, 200)} Dolt, {make_random_text(rng, 99)}"
        for n in range(140, 170)
    }
    duplicates = {200: clean[1], 201: clean[2].replace(" ", "  ", 3)}
    contaminated = {
        300: f"{make_random_text(rng, 200)} {benchmark_text} {make_random_text(rng, 70)}"
    }
    prefix = make_random_text(rng, 300)
    texts = clean | spam | toxic | duplicates | contaminated
    texts |= {400: f'{prefix} password = "madeup123"', 500: None}
    labels = [
        (n, int(n not in spam), int(n in toxic)) for n in clean | spam | toxic if n % 2
    ]
    tables = {
        "documents": make_corpus(spark, texts, {n: f"site {n % 3}" for n in texts}),
        "labels": create_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, folder):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, folder)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).toArrow().sort_by("start").to_pylist()
    )

    ids = [set(docs["doc_id"].to_pylist()) for docs in stage_inputs]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [{*spam, *toxic, 500}, {*duplicates}, {*contaminated}, set()]
    assert all(
        docs.column_names == tables["documents"].columns for docs in stage_inputs
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_inputs[-1].to_pylist()
    )

    packed = defaultdict(list)
    for piece in pieces:
        assert piece["ids_crc32"] == crc32(piece["ids"])
        packed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    expected_texts = clean | {400: f'{prefix} password = "<SECRET>"'}
    assert packed == {doc_id: ids_of(text) for doc_id, text in expected_texts.items()}
