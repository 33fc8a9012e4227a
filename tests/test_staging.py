"""Tests that staging deduplicates without shuffling unique records."""

from starloom.sources.queries import union_sources
from tests.compare import count_shuffled_bytes
from tests.made_up import LARGE_TEXT_BYTES, LARGE_TEXT_ORDER_COUNT


def test_unique_records_are_not_shuffled(spark, wordy, as_if_large):
    def run_staging():
        assert len(union_sources(spark, wordy).toArrow()) == LARGE_TEXT_ORDER_COUNT

    assert count_shuffled_bytes(spark, run_staging) < LARGE_TEXT_BYTES / 10
