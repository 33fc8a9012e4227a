"""Tests for the generic operators against Python reference implementations, on skewed and edge-case input."""

import itertools
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.errors import ConstraintError
from starloom.operators.components import connected_components
from starloom.operators.constraints import check_constraints
from starloom.operators.joins import Lookup, join_lookups
from starloom.operators.merge import (
    MergeRule,
    OnMatch,
    SortPreference,
    merge_rows,
    update_from,
    upsert,
)
from starloom.operators.numbering import (
    assign_identity,
    add_row_numbers,
    add_running_totals,
)
from starloom.operators.pagerank import bipartite_pagerank
from starloom.operators.ranking import top_per_group
from starloom.operators.similarity import find_similar_text_pairs
from starloom.storage.scratch import materialize
from tests import brute_force
from tests.compare import assert_tables_equal, get_physical_plan, to_sorted_tuples
from tests.made_up import create_dataframe

THEN = datetime(2022, 1, 1, tzinfo=UTC)
NOW = datetime(2022, 2, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows are exact duplicates and another sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id"))
    return materialize(spark.range(6000).select(key.alias("key")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(4000).select((F.col("id") % 3000).alias("key"), "id")
    assert_tables_equal(
        join_lookups(skewed, [Lookup(lookup_df, ["key"], how)]),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_exact_duplicates_across_partitions(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(6000).select(F.col("id").alias("key"), "id")
    joined_df = join_lookups(skewed, [Lookup(lookup_df, ["key"], "left")])
    rows_per_partition = Counter(
        to_sorted_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert max(rows_per_partition.values()) < 6000 / 4


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_per_group(
        skewed.withColumn("value", -F.col("key")), ["key"], ["value"]
    )
    pre_shuffle_plan = get_physical_plan(top_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("tasks", ["3", "11"])
def test_row_numbers_are_independent_of_partition_count(
    spark, as_if_large, configure, tasks
):
    configure("spark.sql.shuffle.partitions", tasks)
    numbered_df = add_row_numbers(
        spark.range(500).repartition(5), [F.desc("id")], "place"
    )
    assert to_sorted_tuples(numbered_df) == [(n, 500 - n) for n in range(500)]


def test_assign_identity_allows_max_long_and_raises_on_overflow(spark):
    null_ids_df = create_dataframe(spark, [(None,), (None,)], "id long")
    assert to_sorted_tuples(assign_identity(null_ids_df, "id", 2**63 - 3).rows) == [
        (2**63 - 2,),
        (2**63 - 1,),
    ]
    with pytest.raises(ConstraintError, match="no room"):
        assign_identity(null_ids_df, "id", 2**63 - 2)


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    group = F.when(F.col("id") % 2 == 0, F.col("id") % 10)
    amounts = {"place": F.lit(1), "total": F.col("id")}
    result_df = add_running_totals(
        spark.range(400).withColumn("group", group), ["group"], ["id"], amounts
    )
    for _, group_rows in itertools.groupby(
        to_sorted_tuples(result_df, "group", "id", *amounts), lambda r: r[0]
    ):
        _, ids, row_numbers, totals = zip(*group_rows)
        assert row_numbers == tuple(range(1, len(ids) + 1))
        assert totals == tuple(itertools.accumulate(ids))


versions_strategy = st.lists(
    st.tuples(*[st.sampled_from([None, "a", "b", "c"])] * 3), max_size=12
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    existing_rows=versions_strategy,
    source_rows=versions_strategy,
    on_match=st.sampled_from(OnMatch),
)
def test_upsert_matches_row_by_row_merge(spark, existing_rows, source_rows, on_match):
    def sort_key(high, low):
        return ord(high) if high else -1000, -ord(low) if low else -1000

    preferred_by_key = {
        key: values
        for key, *values in sorted(source_rows, key=lambda r: sort_key(*r[1:]))
        if key
    }
    target_rows = [
        (row_id, *row, THEN) for row_id, row in enumerate(existing_rows, start=1)
    ]
    expected = []
    for row_id, key, *old, _ in target_rows:
        new = preferred_by_key.get(key)
        should_update = new and {
            OnMatch.ALWAYS: True,
            OnMatch.IF_DIFFERENT: new != old,
            OnMatch.IF_PREFERRED: sort_key(*new) > sort_key(*old),
        }.get(on_match)
        expected.append(
            (row_id, key, *new, NOW) if should_update else (row_id, key, *old, THEN)
        )
    for key in sorted(preferred_by_key.keys() - {row[0] for row in existing_rows}):
        expected.append((len(expected) + 1, key, *preferred_by_key[key], NOW))

    schema = "key string, high string, low string"
    rule = MergeRule(
        "id",
        ("key",),
        ("high", "low"),
        (SortPreference("high"), SortPreference("low", False)),
    )
    target_df = create_dataframe(
        spark, target_rows, f"id long, {schema}, load_dttm timestamp"
    )
    merged_df = upsert(
        target_df, create_dataframe(spark, source_rows, schema), rule, NOW, on_match
    )
    assert to_sorted_tuples(merged_df) == expected


def test_merge_uses_single_join_and_distributes_skewed_key(spark, skewed, as_if_large):
    target_df = skewed.withColumns({"value": F.lit(0), "load_dttm": F.lit(THEN)})
    source_df = create_dataframe(spark, [(7, 1), (-1, 2)], "key long, value int")
    rule = MergeRule("id", ("key",), ("value",), (SortPreference("value"),))
    merged_df = merge_rows(add_row_numbers(target_df, [], "id"), source_df, rule, NOW)
    assert get_physical_plan(merged_df).count("Join") == 1
    partition_ids, actions = zip(
        *to_sorted_tuples(merged_df.select(F.spark_partition_id(), "action"))
    )
    assert Counter(actions) == {"updated": 2000, "kept": 4000, "inserted": 1}
    assert max(Counter(partition_ids).values()) < 6000 / 4


def test_update_rejects_duplicate_keys(spark):
    target_df = create_dataframe(spark, [(1, "old")], "key int, value string")
    updates_df = create_dataframe(
        spark, [(1, "a"), (1, "b"), (None, "c"), (None, "d")], "key int, value string"
    )
    with pytest.raises(ConstraintError, match=r"2 break unique\(key\)"):
        update_from(target_df, updates_df, ["key"])
    assert to_sorted_tuples(
        update_from(target_df, updates_df.where("value > 'a'"), ["key"])
    ) == [(1, "b")]


def test_null_keys_violate_only_the_not_null_constraint(spark):
    df = create_dataframe(spark, [(None,), (None,), (1,), (1,), (1,), (2,)], "id int")
    violations = to_sorted_tuples(check_constraints(df, [], ["id"]))
    assert violations == [("not_null", "id", 2), ("unique", "id", 3)]


def test_connected_components_with_long_chain_hub_and_random_edges(spark, as_if_large):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((299, n) for n in range(100, 299)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    edges_df = create_dataframe(spark, edges, "a long, b long")
    component_ids = brute_force.components(edges)
    assert to_sorted_tuples(connected_components(edges_df)) == sorted(
        p for p in component_ids.items() if p[0] != p[1]
    )


@pytest.mark.parametrize("group_limit", [8, 10_000])
def test_finds_all_similar_text_pairs_regardless_of_group_limit(spark, group_limit):
    rng = random.Random(5)
    words = {"".join(rng.choices("aб😀 ", k=rng.randint(1, 8))) for _ in range(150)}
    words |= {f"{'long common start ' * 3}{word}" for word in sorted(words)[:30]}
    rows = [(index % 2, word) for index, word in enumerate(sorted(words))]
    expected = [
        (block, text, other_text, distance)
        for (block, text), (other_block, other_text) in itertools.combinations(
            sorted(rows), 2
        )
        if block == other_block
        and (distance := brute_force.edit_distance(text, other_text)) <= 2
    ]
    texts_df = create_dataframe(spark, rows * 2, "day long, name string")
    assert (
        to_sorted_tuples(find_similar_text_pairs(texts_df, "day", "name", group_limit))
        == expected
    )


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_pagerank_with_a_hub_on_each_side(spark, as_if_large, iterations):
    edge_weights = (
        {(1, n): n for n in range(1, 20)}
        | {(n, 1): 2 for n in range(2, 12)}
        | {(30, 30): 1}
    )
    edges_df = create_dataframe(
        spark, [(*k, w) for k, w in edge_weights.items()], "a long, b long, weight long"
    )
    scores_df = bipartite_pagerank(edges_df, "a", "b", "weight", iterations)
    expected = brute_force.pagerank(edge_weights, iterations)
    assert dict(to_sorted_tuples(scores_df, "a", "score")) == pytest.approx(expected)
