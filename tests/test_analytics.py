"""Test analytics and quality checks that have no SQL definition against brute-force or exact results."""

import itertools
from collections import Counter
from datetime import date

import pytest

from starloom.analytics import craftsmen, customers, duplicates, estimates
from starloom.quality.sources import check_source_keys, profile_source_columns
from starloom.sources.systems import SRC2_CATALOGUE
from tests import brute_force
from tests.compare import SOURCE_TABLES, Duck, to_sorted_tuples
from tests.made_up import customer, order, make_product, write_star_schema


def normalize_text(text: str | None) -> str:
    return (text or "").strip(" ").lower()


def fetch_normalized_people(duck: Duck) -> list[tuple]:
    query = "SELECT customer_id, customer_name, customer_email, customer_birthday FROM d_customer"
    return [
        (n, normalize_text(name), normalize_text(email), dob)
        for n, name, email, dob in duck.rows(query)
    ]


def find_similar_pairs(duck: Duck) -> list[tuple]:
    candidates = [
        (n, name, dob)
        for n, name, _, dob in fetch_normalized_people(duck)
        if name and dob
    ]
    return [
        (id_a, id_b, distance)
        for (id_a, name_a, dob_a), (id_b, name_b, dob_b) in itertools.combinations(
            candidates, 2
        )
        if dob_a == dob_b
        and (distance := brute_force.edit_distance(name_a, name_b)) <= 2
    ]


def test_similar_names_match_brute_force(spark, tables):
    assert to_sorted_tuples(
        duplicates.similar_customer_names(spark, tables)
    ) == find_similar_pairs(Duck(tables))


def test_similar_names_handle_unicode_whitespace_and_nulls(spark, tmp_path):
    names = [
        "Zoé Ray",
        "Zoe\u0301 Ray",
        " ZOÉ RAY ",
        "\tzoé ray",
        "Ян",
        "я",
        "A",
        "",
        " ",
        None,
    ]
    rows = [customer(customer_id, name=name) for customer_id, name in enumerate(names)]
    rows.append(customer(20, name="A", birthday=None))
    rows.append(customer(21, name="A", birthday=date(1900, 1, 1)))
    folder = write_star_schema(tmp_path, [], d_customer=rows)
    assert to_sorted_tuples(
        duplicates.similar_customer_names(spark, folder)
    ) == find_similar_pairs(Duck(folder))


def test_identity_clusters_match_connected_components(spark, tables):
    duck = Duck(tables)
    component_ids = brute_force.components(
        (a[0], b[0])
        for a, b in itertools.combinations_with_replacement(
            fetch_normalized_people(duck), 2
        )
        if a is b or (a[2] and a[2] == b[2]) or (a[1] and a[3] and a[1::2] == b[1::2])
    )
    sizes = Counter(component_ids.values())
    order_counts = Counter(
        component_ids.get(n) for (n,) in duck.rows("SELECT customer_id FROM f_order")
    )
    expected = sorted(
        (n, root, sizes[root], order_counts[root]) for n, root in component_ids.items()
    )
    assert (
        to_sorted_tuples(duplicates.customer_identity_clusters(spark, tables))
        == expected
    )


def test_network_rank_matches_twenty_pagerank_iterations(spark, tables):
    edge_weights = Counter(
        Duck(tables).rows("SELECT craftsman_id, customer_id FROM f_order")
    )
    result = craftsmen.craftsman_network_rank(spark, tables).toArrow()
    scores = dict(to_sorted_tuples(result, "craftsman_id", "score"))
    assert scores == pytest.approx(brute_force.pagerank(edge_weights, 20), rel=1e-10)
    assert dict(to_sorted_tuples(result, "craftsman_id", "count_customers")) == Counter(
        a for a, _ in edge_weights
    )


def test_category_set_at_min_support_is_included(spark, tmp_path):
    orders = [order(n, customer_id=n, product_id=int(n < 7)) for n in range(700)]
    folder = write_star_schema(
        tmp_path, orders, d_product=[make_product(0), make_product(1, type="glass")]
    )
    itemsets_df = customers.frequent_category_sets(spark, folder)
    assert to_sorted_tuples(itemsets_df, "categories", "baskets") == [
        ("glass", 7),
        ("pottery", 693),
    ]


@pytest.fixture(params=["large", "rough", "empty"])
def estimated(request, data_dir) -> str:
    """Input tables for approximate queries, which only deviate from exact results on large data."""
    is_large = request.param == "large"
    return (
        str(data_dir / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def test_approx_active_customers_are_within_five_percent(spark, estimated):
    exact = Duck(estimated).rows(
        "SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT craftsman_id) FROM ("
        " SELECT *, unnest([strftime(order_created_date, '%Y-%m'),"
        " strftime(order_created_date, '%Y'), 'all']) AS period"
        " FROM f_order WHERE order_created_date IS NOT NULL) GROUP BY period"
    )
    result = to_sorted_tuples(estimates.approx_active_customers(spark, estimated))
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(result, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, estimated):
    prices = Duck(estimated).rows(
        "SELECT strftime(order_created_date, '%Y-%m'), list(product_price) FROM f_order"
        " JOIN d_product USING (product_id) WHERE product_price IS NOT NULL GROUP BY ALL"
    )
    result = to_sorted_tuples(estimates.approx_price_quantiles(spark, estimated))
    assert [row[:2] for row in result] == [
        (period, len(values)) for period, values in prices
    ]
    for (_, count, *quantiles), (_, values) in zip(result, prices):
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            assert price in values
            assert (
                sum(value < price for value in values) <= (probability + 0.01) * count
            )
            assert (
                sum(value <= price for value in values) >= (probability - 0.01) * count
            )


def test_hot_keys_include_frequent_ids_and_exclude_rare_ids(spark, estimated):
    orders = Duck(estimated).query("FROM f_order")
    result = to_sorted_tuples(estimates.approx_hot_keys(spark, estimated))
    assert all(total == len(orders) for *_, total in result)
    for column in "customer_id", "craftsman_id", "product_id":
        exact = Counter(orders[column].to_pylist())
        hot_keys = {key: count for name, key, count, _ in result if name == column}
        assert all(
            key in hot_keys
            for key, count in exact.items()
            if count >= 0.01 * len(orders)
        )
        for key, count in hot_keys.items():
            assert exact[key] >= 0.005 * len(orders) >= abs(count - exact[key])


def test_source_profile(spark, tables):
    duck, expected = Duck(tables), []
    for table in SOURCE_TABLES:
        for name, values in duck.query(f"FROM {table.name}").to_pydict().items():
            distinct_values = set(values) - {None}
            if all(isinstance(value, str) for value in distinct_values):
                bounds = None, None, max(map(len, distinct_values), default=None)
            else:
                bounds = str(min(distinct_values)), str(max(distinct_values)), None
            counts = len(values), values.count(None), len(distinct_values)
            expected.append((table.name, name, *counts, *bounds))
    assert to_sorted_tuples(profile_source_columns(spark, tables)) == sorted(expected)


def test_source_key_check(spark, tables):
    duck, expected = Duck(tables), []
    for table in SOURCE_TABLES:
        key = (
            ["product_id", "craftsman_id"]
            if table is SRC2_CATALOGUE
            else table.columns[:1]
        )
        rows = to_sorted_tuples(duck.query(f"FROM {table.name}"), *key, *table.columns)
        keyed_rows = [row for row in rows if None not in row[: len(key)]]
        duplicate_key_counts = [
            sum(
                count > 1
                for count in Counter(row[: len(key)] for row in group).values()
            )
            for group in (keyed_rows, set(keyed_rows))
        ]
        total = len(rows)
        expected.append(
            (
                table.name,
                total,
                total - len(set(rows)),
                total - len(keyed_rows),
                *duplicate_key_counts,
            )
        )
    assert to_sorted_tuples(check_source_keys(spark, tables)) == sorted(expected)
