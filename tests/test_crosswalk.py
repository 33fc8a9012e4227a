"""Tests that the crosswalk looks up each key once per source ID rather than once per record."""

from starloom.quality.load_preview import source_id_crosswalk
from tests.compare import count_shuffled_bytes
from tests.made_up import LARGE_TEXT_BYTES, LARGE_TEXT_ORDER_COUNT


def test_crosswalk_does_not_shuffle_text_per_record(spark, wordy, as_if_large):
    def check_crosswalk():
        rows = source_id_crosswalk(spark, wordy).collect()
        assert all(row.source_id == row.warehouse_id for row in rows)
        assert sum(row.records for row in rows) == 3 * LARGE_TEXT_ORDER_COUNT

    assert count_shuffled_bytes(spark, check_crosswalk) < LARGE_TEXT_BYTES * 2 / 3
