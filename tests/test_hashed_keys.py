"""Tests that natural keys are resolved exactly, without shuffling every record's text columns."""

from starloom.operators.joins import PackedLookup, join_lookups
from starloom.plans.warehouse import load, steps
from starloom.plans.warehouse.star import Star
from tests.compare import (
    assert_tables_equal,
    count_shuffled_bytes,
    to_sorted_tuples,
    count_shuffled_rows,
)
from tests.made_up import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_ORDER_COUNT,
    customer,
    create_dataframe,
    order,
    record,
    write_star_schema,
)


def test_key_resolution_does_not_shuffle_text_per_record(spark, wordy, as_if_large):
    resolved_ids = []

    def collect_resolved_ids():
        resolved_ids.extend(
            to_sorted_tuples(
                steps.resolve_keys(spark, wordy), "product_id", "customer_id"
            )
        )

    assert count_shuffled_bytes(spark, collect_resolved_ids) < LARGE_TEXT_BYTES / 2
    assert sorted(resolved_ids) == sorted(
        (n % 400, n % 101) for n in range(LARGE_TEXT_ORDER_COUNT)
    )


def test_hash_collision_does_not_cause_false_match(
    spark, tmp_path, as_if_large, colliding_hashes
):
    customers = [*map(customer, range(1, 9)), customer(1, email=None)]
    folder = write_star_schema(
        tmp_path,
        [],
        src1_orders_wide=map(_make_record_for_day, range(1, 10), customers),
    )
    (row,) = steps.resolve_keys(spark, folder).collect()
    assert (row.customer_id, row.order_created_date.day) == (1, 1)


def test_orders_are_shuffled_only_above_packed_key_limit(
    spark, wordy, as_if_large, monkeypatch
):
    records = load.stage(spark, wordy)
    star = Star.open(spark, wordy)
    unshuffled_df = load.resolve_keys(records, star, all_known=True)
    assert count_shuffled_rows(spark, unshuffled_df.collect) == 0

    monkeypatch.setattr("starloom.operators.hashed_keys._MOST_PACKED_KEYS", 200)
    shuffled_df = load.resolve_keys(records, star, all_known=True)
    assert (
        LARGE_TEXT_ORDER_COUNT
        < count_shuffled_rows(spark, shuffled_df.collect)
        < 2 * LARGE_TEXT_ORDER_COUNT
    )
    assert_tables_equal(unshuffled_df, shuffled_df)


def test_duplicate_key_check_does_not_shuffle_dimension_text(spark, wordy, as_if_large):
    records = load.stage(spark, wordy)
    star = Star.open(spark, wordy)
    shuffled_bytes = count_shuffled_bytes(
        spark, lambda: load.resolve_keys(records, star, all_known=True)
    )
    product_text_bytes = 400 * LARGE_TEXT_BYTES / LARGE_TEXT_ORDER_COUNT
    assert shuffled_bytes < product_text_bytes / 4


def test_packed_lookup_handles_full_int64_key_range(spark):
    entries = [
        (key, value) for value, key in enumerate([-(2**63), -3, 0, 3, 2**63 - 1])
    ]
    lookup = PackedLookup.of(
        create_dataframe(spark, entries, "key long, id long"), "key", "id", 40
    )
    probe_df = create_dataframe(
        spark, [(key,) for key in [*dict(entries), 3, 6, 2, None]], "key long"
    )
    assert to_sorted_tuples(join_lookups(probe_df, [lookup])) == sorted(
        [*entries, (3, 3)]
    )


def _make_record_for_day(day: int, customer_row: dict) -> dict:
    return record(order(day, f"2022-01-{day:02d}"), customer_row)
