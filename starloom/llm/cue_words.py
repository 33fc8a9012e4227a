"""Learn cue words that indicate toxicity from labelled documents.

A few insults barely affect the statistics of a long text, so the content view needs word-level
features. Spark computes each word's toxic and harmless document frequency, treating exact or near
duplicates with the same label as one document with the union of their words. The most predictive
words are then selected greedily. Each document supports only a few cues, and a word must remain
mostly toxic after excluding the toxic documents of any single earlier cue. This filters out words
that merely occur in a frequently quoted passage.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.copies import compute_band_keys, cluster_near_duplicates
from starloom.llm.corpus import plain_words, text_bytes
from starloom.llm.tasks import Batches, map_batches, slice_batches
from starloom.storage.scratch import materialize, temporary_work

# Maps each cue word to the smoothed fraction of its labelled documents that are toxic.
CueWeights = dict[bytes, float]
# Maps each toxic duplicate group to the indices of the already selected cues it contains.
_CuesByGroup = dict[int, list[int]]

_MIN_DOCUMENTS = 3
_CUES_PER_DOCUMENT = 8
# An unrelated word reaches this log-likelihood ratio with probability below 1 in 20,000.
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_WORDS_AT_ONCE = 2_000
_SCORED_CANDIDATE_SCHEMA = (
    "word binary, toxic_ids array<long>, harmless long, lead long, evidence double"
)


def learn_cues(examples: DataFrame, max_cues: int) -> CueWeights:
    """Learn up to ``max_cues`` words from a bounded sample with ``doc_id``, ``text`` and ``toxic``.

    The sample's full vocabulary is considered. The result is empty unless the sample contains both
    toxic and harmless documents.
    """
    spark = examples.sparkSession
    texts = examples.select("doc_id", "toxic", text_bytes())
    with temporary_work(spark):
        schema = "doc_id long, toxic boolean, words array<binary>, bands binary"
        documents = materialize(map_batches(texts, _extract_words_and_bands, schema))
        ids, labels, bands = documents.drop("words").toArrow().columns
        if len(labels.unique()) < 2:
            return {}
        group_ids = cluster_near_duplicates(ids.to_numpy(), bands.to_pylist())
        base_rate = float(np.mean(labels.to_numpy()[group_ids == ids.to_numpy()]))
        doc_groups = spark.createDataFrame(
            pa.table({"doc_id": ids.to_numpy(), "group_id": group_ids})
        )
        candidates = materialize(
            _find_candidates(documents.join(F.broadcast(doc_groups), "doc_id"))
        )
        return _select_cues(candidates, base_rate, max_cues)


def _extract_words_and_bands(batches: Batches) -> Iterator[tuple]:
    """Extract each document's distinct words and band keys.

    The band keys are seeded with the label, since two texts may differ only by an insult.
    """
    for batch, texts in slice_batches(batches):
        distinct_words, bands = [], []
        for words, is_toxic in zip(map(plain_words, texts), batch["toxic"].to_pylist()):
            distinct_words.append(list(set(words)))
            bands.append(compute_band_keys(words, seed=int(is_toxic)))
        yield batch["doc_id"], batch["toxic"], distinct_words, bands


def _find_candidates(documents: DataFrame) -> DataFrame:
    """Find words that occur in more toxic than harmless duplicate groups; ``lead`` is the margin."""
    occurrences = documents.select(
        "group_id", "toxic", F.explode("words").alias("word")
    )
    toxic_words = (
        occurrences.where("toxic")
        .groupBy("word")
        .agg(F.collect_set("group_id").alias("toxic_ids"))
    )
    candidates = materialize(toxic_words.where(F.size("toxic_ids") >= _MIN_DOCUMENTS))
    harmless_occurrences = occurrences.where("NOT toxic").join(
        candidates, "word", "left_semi"
    )
    harmless_counts = harmless_occurrences.groupBy("word").agg(
        F.count_distinct("group_id").alias("count")
    )
    return (
        candidates.join(harmless_counts, "word", "left")
        .select("word", "toxic_ids", F.coalesce("count", F.lit(0)).alias("harmless"))
        .withColumn("lead", F.size("toxic_ids") - F.col("harmless"))
        .where("lead > 0")
    )


def _select_cues(candidates: DataFrame, base_rate: float, max_cues: int) -> CueWeights:
    """Select cues by greedy set cover. The result does not depend on the batch size.

    Spark scores all candidates against the selected cues and collects the top batch to the driver.
    Once no word left in the batch is guaranteed to rank first, all candidates are rescored.
    """
    cues, cues_by_group = {}, {}
    while len(cues) < max_cues:
        batch = (
            map_batches(
                candidates,
                partial(_score_candidate_batches, cues_by_group, base_rate),
                _SCORED_CANDIDATE_SCHEMA,
            )
            .where(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
            .orderBy(F.desc("evidence"), F.desc("lead"), "word")
            .limit(_WORDS_AT_ONCE)
            .toArrow()
        )
        is_last = len(batch) < _WORDS_AT_ONCE
        for index in _iter_best_candidates(batch, is_last, cues_by_group, base_rate):
            word, toxic_ids, n_harmless, *_ = (
                column[index].as_py() for column in batch.columns
            )
            for group_id in toxic_ids:
                cues_by_group.setdefault(group_id, []).append(len(cues))
            cues[word] = len(toxic_ids) / (len(toxic_ids) + n_harmless + 1)
            if len(cues) == max_cues:
                break
        if is_last:
            break
    return cues


def _iter_best_candidates(
    batch: pa.Table, is_last: bool, cues_by_group: _CuesByGroup, base_rate: float
) -> Iterator[int]:
    """Yield the row index of each next cue. The caller must update ``cues_by_group`` between yields.

    Scores can only decrease, so only the top candidate is rescored (lazy greedy evaluation), and no
    word outside the batch can beat the initial rank of the batch's lowest-ranked word.
    """
    words = batch["word"].to_pylist()
    margins = batch["lead"].to_pylist()

    def sort_key(index: int) -> tuple:
        return (
            -_score_candidate(batch, index, cues_by_group, base_rate),
            -margins[index],
            words[index],
            index,
        )

    heap = sorted(map(sort_key, range(len(batch))))
    cutoff = (math.inf,) if is_last else heap[-1]
    while heap:
        best = sort_key(heapq.heappop(heap)[-1])
        if -best[0] < _MIN_LOG_LIKELIHOOD_RATIO or best > cutoff:
            continue
        if heap and heap[0] < best:
            heapq.heappush(heap, best)
            continue
        yield best[-1]


def _score_candidate_batches(
    cues_by_group: _CuesByGroup, base_rate: float, batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        yield *batch.columns, [
            _score_candidate(batch, i, cues_by_group, base_rate)
            for i in range(len(batch))
        ]


def _score_candidate(
    batch: pa.RecordBatch | pa.Table,
    index: int,
    cues_by_group: _CuesByGroup,
    base_rate: float,
) -> float:
    """Score a candidate given the selected cues. Return 0 if any one cue makes it redundant."""
    toxic_group_cues = [
        cues_by_group.get(group_id, ())
        for group_id in batch["toxic_ids"][index].as_py()
    ]
    n_harmless = batch["harmless"][index].as_py()
    max_overlap = max(
        Counter(chain.from_iterable(toxic_group_cues)).values(), default=0
    )
    if len(toxic_group_cues) - max_overlap <= n_harmless:
        return 0.0
    return _log_likelihood_ratio(
        sum(len(cues) < _CUES_PER_DOCUMENT for cues in toxic_group_cues),
        n_harmless,
        base_rate,
    )


def _log_likelihood_ratio(n_toxic: int, n_harmless: int, base_rate: float) -> float:
    """Compute the log-likelihood ratio of a word's toxic document rate against the base rate."""
    rate = n_toxic / max(n_toxic + n_harmless, 1)
    if rate <= max(base_rate, 0.5):
        return 0.0
    harmless_term = (
        n_harmless * math.log((1 - rate) / (1 - base_rate)) if n_harmless else 0.0
    )
    return n_toxic * math.log(rate / base_rate) + harmless_term
