"""Tests that the star schema is denormalized without shuffling product text once per order."""

from starloom.plans.warehouse import steps
from starloom.plans.warehouse.star import Star, orders_with_attributes
from tests.compare import count_shuffled_bytes, to_sorted_tuples
from tests.made_up import LARGE_TEXT_BYTES, order, write_star_schema


def test_product_text_is_not_shuffled_per_order(spark, wordy, as_if_large):
    for orders_df in (
        steps.star_join(spark, wordy),
        orders_with_attributes(Star.open(spark, wordy)),
    ):
        assert count_shuffled_bytes(spark, orders_df.toArrow) < LARGE_TEXT_BYTES / 3


def test_order_with_unmatched_dimension_keeps_other_attributes(
    spark, tmp_path, as_if_large
):
    orders = [order(1), order(2, craftsman_id=None), order(3, product_id=9)]
    denormalized_df = orders_with_attributes(
        Star.open(spark, write_star_schema(tmp_path, orders))
    )
    assert to_sorted_tuples(
        denormalized_df, "order_id", "craftsman_name", "product_name"
    ) == [
        (1, "Craftsman 1", "Product 1"),
        (2, None, "Product 1"),
        (3, "Craftsman 1", None),
    ]
