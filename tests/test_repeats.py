"""Tests for exact deduplication that shuffles only candidate duplicates."""

import pytest

from starloom.operators.repeats import deduplicate_wide_rows, find_new_wide_rows
from tests.compare import assert_tables_equal
from tests.made_up import create_dataframe


@pytest.mark.parametrize("colliding", [False, True])
def test_removes_only_exact_duplicates(spark, as_if_large, request, colliding):
    if colliding:
        request.getfixturevalue("colliding_hashes")
    rows = [
        ("a", None),
        (None, "a"),
        (None, None),
        (None, None),
        ("b", "c"),
        ("d", "e"),
    ]
    df = create_dataframe(spark, rows, "x string, y string")
    existing_df = create_dataframe(
        spark, [("a", None), ("b", "c"), ("f", "g")], "x string, y string"
    )
    assert_tables_equal(deduplicate_wide_rows(df), df.distinct())
    assert_tables_equal(find_new_wide_rows(df, existing_df), df.subtract(existing_df))
