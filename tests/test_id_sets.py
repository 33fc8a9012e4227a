"""Tests that rows are excluded by ID without being shuffled."""

from starloom.operators.id_sets import exclude_ids
from starloom.storage.scratch import materialize
from tests.compare import to_sorted_tuples, count_shuffled_rows
from tests.made_up import create_dataframe


def test_exclude_ids_handles_full_int64_range(spark, as_if_large):
    retained_ids = [-(2**63) + 1, -64, 0, 64, 2**63 - 2]
    excluded_ids = [-(2**63), -65, -1, 63, 2**63 - 1]
    df = create_dataframe(
        spark, [(n,) for n in [*retained_ids, *excluded_ids, None]], "id long"
    )
    excluded_df = create_dataframe(
        spark, [(n,) for n in [*excluded_ids, *excluded_ids, None]], "id long"
    )
    assert to_sorted_tuples(exclude_ids(df, excluded_df, "id"), "id") == [
        (n,) for n in [*retained_ids, None]
    ]


def test_rows_are_not_shuffled_when_ids_exceed_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20000")
    df = materialize(spark.range(0, 64_000, numPartitions=1))

    def exclude_even_ids():
        assert exclude_ids(df, df.where("id % 2 = 0"), "id").count() == 32_000

    assert count_shuffled_rows(spark, exclude_even_ids) < 2000
