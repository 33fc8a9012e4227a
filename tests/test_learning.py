"""Tests for the ML models: accuracy on held-out data, data leakage, and edge-case input."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from starloom.learning import record_links
from starloom.learning.completion_time import predict_completion_days
from starloom.learning.forecast import daily_orders, forecast_daily_orders
from starloom.learning.product_types import infer_product_type
from starloom.learning.recommendations import recommend_craftsmen
from starloom.learning.record_links import link_customers_across_sources
from starloom.learning.repeat_purchase import predict_repeat_purchase
from starloom.learning.segments import segment_customers
from starloom.plans.warehouse.star import Star
from tests.brute_force import edit_distance
from tests.compare import Duck, to_sorted_tuples
from tests.made_up import customer, order, write_star_schema, write_tables

OUTPUT_COLUMNS = {
    predict_completion_days: "predicted_days",
    predict_repeat_purchase: "probability",
    recommend_craftsmen: "score",
    segment_customers: "segment",
    infer_product_type: "product_id",
    forecast_daily_orders: "forecast_orders",
    link_customers_across_sources: "probability",
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.fixture
def duck(folder) -> Duck:
    return Duck(folder)


def test_completion_days_model_beats_median_baseline(spark, folder, duck):
    duck.register("result", predict_completion_days(spark, folder))
    median = duck.value(
        "SELECT median(order_completion_date - order_created_date) FROM f_order"
        " WHERE order_created_date < '2024-01-01' AND order_completion_date >= order_created_date"
    )
    relative_mae = (
        f"avg(abs(predicted_days - actual_days)) / avg(abs({median} - actual_days))"
    )
    assert (
        duck.value(f"SELECT {relative_mae} FROM result WHERE actual_days >= 0") <= 0.8
    )
    assert duck.rows("SELECT order_id FROM result") == duck.rows(
        "SELECT order_id FROM f_order JOIN d_product USING (product_id)"
        " WHERE order_created_date >= '2024-01-01'"
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, folder, duck):
    result = predict_repeat_purchase(spark, folder).toArrow()
    assert to_sorted_tuples(result.drop_columns("probability")) == duck.rows(
        "SELECT customer_id, count(*) FILTER (age > 0) AS past, min(age) FILTER (age > 0),"
        " bool_or(order_created_date BETWEEN '2024-04-01' AND '2024-06-30')"
        " FROM (SELECT *, DATE '2024-04-01' - order_created_date AS age FROM f_order)"
        " GROUP BY customer_id HAVING past > 0"
    )
    probabilities = result["probability"].to_numpy()
    labels = result["ordered_again"].to_numpy()
    roc_auc = (probabilities[labels, None] > probabilities[~labels]).mean()
    assert roc_auc >= 0.8


def test_recommendations_beat_popularity_baseline(spark, folder, duck):
    pairs_sql = "SELECT DISTINCT customer_id, craftsman_id FROM f_order WHERE order_created_date"
    train_pairs, test_pairs = (
        set(duck.rows(f"{pairs_sql} {op} '2024-01-01'")) for op in ("<", ">=")
    )
    customer_ids = {customer_id for customer_id, _ in train_pairs}
    popularity = Counter(craftsman_id for _, craftsman_id in train_pairs)
    ranked_ids = sorted(
        popularity, key=lambda craftsman_id: (-popularity[craftsman_id], craftsman_id)
    )
    baseline_hits = 0
    for customer_id in customer_ids:
        candidates = (
            craftsman_id
            for craftsman_id in ranked_ids
            if (customer_id, craftsman_id) not in train_pairs
        )
        baseline_hits += sum(
            (customer_id, craftsman_id) in test_pairs
            for _, craftsman_id in zip(range(5), candidates)
        )

    recommended = set(
        to_sorted_tuples(
            recommend_craftsmen(spark, folder), "customer_id", "craftsman_id"
        )
    )
    assert len(recommended) == 5 * len(customer_ids) and not recommended & train_pairs
    assert len(recommended & test_pairs) >= 1.3 * baseline_hits


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, tmp_path, as_if_large
):
    history = {1: range(1, 2500), 2: range(3, 2500), 3: [2400], 4: [7, 7, 8]}
    pairs = [
        (customer_id, craftsman_id)
        for customer_id, craftsmen in history.items()
        for craftsman_id in craftsmen
    ]
    orders = [
        order(n, customer_id=customer_id, craftsman_id=craftsman_id)
        for n, (customer_id, craftsman_id) in enumerate(pairs)
    ]
    recommendations = defaultdict(list)
    for customer_id, _, craftsman_id, _ in to_sorted_tuples(
        recommend_craftsmen(spark, write_star_schema(tmp_path, orders))
    ):
        recommendations[customer_id].append(craftsman_id)
    assert recommendations == {2: [1, 2], 3: [7, 8, 3, 4, 5], 4: [2400, 3, 4, 5, 6]}


def test_segments_have_low_within_cluster_variance(spark, folder, duck):
    result = segment_customers(spark, folder).toArrow()
    feature_columns = "recency_days", "count_order", "customer_money"
    duck.register("orders", duck.defined("joined_orders"))
    assert to_sorted_tuples(result, "customer_id", *feature_columns) == duck.rows(
        "SELECT customer_id, DATE '2024-07-15' - max(order_created_date), count(*),"
        " coalesce(sum(product_price), 0) FROM orders WHERE report_period IS NOT NULL GROUP BY ALL"
    )
    segment, recency, frequency, monetary = np.array(
        to_sorted_tuples(result, "segment", *feature_columns), dtype=float
    ).T
    features = np.column_stack(
        [recency, np.log1p(frequency), np.log1p(monetary.clip(0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    within_variance = sum(
        features[segment == s].var(axis=0).sum() * (segment == s).mean()
        for s in range(5)
    )
    assert set(segment) == set(range(5))
    assert within_variance / 3 <= 0.35


def test_product_type_model_meets_accuracy_threshold(spark, folder, duck):
    duck.register("result", infer_product_type(spark, folder))
    assert (
        duck.value("SELECT avg((product_type = predicted_type)::INT) FROM result")
        >= 0.6
    )
    prediction_count = duck.value("SELECT count(predicted_type) FROM result")
    assert prediction_count == len(duck.query("FROM d_product"))


def test_forecast_beats_mean_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    counts = Counter(
        day for (day,) in Duck(folder).rows("SELECT order_created_date FROM f_order")
    )
    days, actual, forecast = zip(
        *to_sorted_tuples(forecast_daily_orders(spark, folder))
    )
    assert days == tuple(date(2024, 3, 1) + timedelta(days=n) for n in range(122))
    assert actual == tuple(counts[day] for day in days)
    mean = np.mean([counts[days[0] - timedelta(days=n)] for n in range(1, 791)])
    mae, baseline_mae = (
        np.abs(np.subtract(predicted, actual)).mean() for predicted in (forecast, mean)
    )
    assert mae / baseline_mae <= 0.8


@pytest.mark.parametrize(
    ("model", "key", "cutoff"),
    [
        (predict_completion_days, "order_id", "2024-01-01"),
        (predict_repeat_purchase, "customer_id", "2024-04-01"),
        (forecast_daily_orders, "order_date", "2024-03-01"),
    ],
)
def test_predictions_have_no_temporal_leakage(
    spark, sample, tmp_path, model, key, cutoff
):
    duck = Duck(sample)
    mask_sql = "DELETE FROM f_order"
    if model is predict_completion_days:
        mask_sql = "UPDATE f_order SET order_completion_date = NULL"
    duck.run(f"{mask_sql} WHERE order_created_date >= '{cutoff}'")
    rows = {
        name: duck.query(f"FROM {name}").to_pylist()
        for name in ("f_order", "d_product")
    }
    full_predictions, masked_predictions = (
        dict(to_sorted_tuples(model(spark, tables), key, OUTPUT_COLUMNS[model]))
        for tables in (sample, write_tables(tmp_path, **rows))
    )
    assert masked_predictions == pytest.approx(full_predictions, rel=1e-6)


def test_forecast_trains_from_first_order_date_unless_start_is_set(spark, tmp_path):
    orders = [order(n, f"2024-02-{n % 28 + 1:02d}") for n in range(2800)]
    folder = write_star_schema(tmp_path, [*orders, order(-1, "2024-01-04")])
    horizon = date(2024, 2, 29), date(2024, 3, 6)
    assert to_sorted_tuples(daily_orders(Star.open(spark, folder).orders, horizon))[
        0
    ] == (date(2024, 1, 4), 1)
    for train_start, daily_mean in (None, 50), (date(2024, 2, 1), 100):
        forecast_df = forecast_daily_orders(
            spark, folder, horizon, train_start, seasonal=False
        )
        assert np.mean(
            to_sorted_tuples(forecast_df, "forecast_orders")
        ) == pytest.approx(daily_mean, rel=0.01)


def test_product_type_model_has_no_label_leakage(spark, sample, tmp_path):
    products = Duck(sample).query("FROM d_product").to_pylist()
    outlier = products[0] | {"product_name": "Zzyzx", "product_type": "one of a kind"}
    duplicates = [
        outlier | {"product_id": -n, "product_price": n} for n in range(1, 30)
    ]
    result_df = infer_product_type(
        spark, write_tables(tmp_path, d_product=products + duplicates)
    )
    assert result_df.where("product_id < 0 AND predicted_type = product_type").isEmpty()


def test_record_linkage_matches_duplicate_customers(spark, tmp_path):
    rng = random.Random(11)

    def random_word() -> str:
        return "".join(rng.choices("abdeiklmnorstuv", k=7))

    def make_customer(customer_id: int, name: str) -> dict:
        birthday = date(1950, 1, 1) + timedelta(days=rng.randrange(18_000))
        contact = {
            "email": f"{random_word()}@mail.example",
            "address": f"{random_word()} {random_word()}",
        }
        return customer(customer_id, name=name, birthday=birthday, **contact)

    customers = [
        make_customer(n, f"{random_word()}é {random_word()}") for n in range(400)
    ]
    perturbations = [
        lambda name: {"customer_name": f" {name.upper()} "},
        lambda name: {"customer_name": name.replace("é", "e\u0301")},
        lambda name: {"customer_name": name[1:], "customer_address": None},
        lambda name: {"customer_name": f"{name.split()[0]} {random_word()}"},
        lambda name: {"customer_email": f"{random_word()}@post.example"},
    ]
    duplicates = [
        c | perturbations[n % 5](c["customer_name"])
        for n, c in enumerate(customers[:200])
    ]
    name_only_matches = [
        make_customer(-c["customer_id"], c["customer_name"]) for c in customers[200:300]
    ]
    ext_customers = duplicates + name_only_matches + customers[300:]
    folder = write_tables(
        tmp_path, src3_customers=customers, ext_customers=ext_customers
    )

    result_df = link_customers_across_sources(spark, folder)
    links = set(to_sorted_tuples(result_df, "left_customer_id", "right_customer_id"))
    true_links = {(n, n) for n in range(200)}
    assert len(links & true_links) >= 0.98 * max(len(links), len(true_links))


@pytest.mark.parametrize("crowded_above", [200, 3])
def test_record_linkage_matches_brute_force_with_non_matches_in_blocks(
    spark, tmp_path, crowded_above
):
    rng = random.Random(12)

    def random_word() -> str:
        return "".join(rng.choices("abdeiklmnorstuv", k=7))

    def make_customer(customer_id: int) -> dict:
        birthday = date(1950, 1, 1) + timedelta(days=rng.randrange(18_000))
        name = f"{random_word()} {random_word()}"
        address = f"{'abc'[customer_id % 3] * 5} street"
        return customer(
            customer_id,
            name=name,
            email=random_word(),
            birthday=birthday,
            address=address,
        )

    def perturb_customer(row: dict) -> dict:
        text_columns = "customer_name", "customer_email"
        return row | {
            c: rng.choice([row[c], row[c][1:], random_word(), None])
            for c in text_columns
        }

    # Both sources have non-matching customers with lower IDs at each of the three addresses.
    customers = [make_customer(n) for n in range(100, 160)]
    ext = [*map(make_customer, range(9)), *map(perturb_customer, customers)]
    src3 = [*map(make_customer, range(9)), *customers]
    folder = write_tables(tmp_path, ext_customers=ext, src3_customers=src3)
    match_weights = [[-2, 4, 5, 0], [-2, 4, 5, 0], [-3, 1, 2, 0], [-3, 1, 4, 0]]
    model = record_links.LinkModel(-8.5, np.array(match_weights))

    def score_pair(left: dict, right: dict) -> float:
        total = model.prior
        for (field, max_edits), weights in zip(
            record_links.COMPARISON_FIELDS.items(), model.weights
        ):
            left_value = left[f"customer_{field}"]
            right_value = right[f"customer_{field}"]
            if left_value and right_value:
                total += weights[
                    (left_value == right_value)
                    + (edit_distance(str(left_value), str(right_value)) <= max_edits)
                ]
        return total

    expected = [
        (left["customer_id"], right["customer_id"], log_odds)
        for left, right in itertools.product(ext, src3)
        if any(
            left[name] != right[name] for name in ("customer_name", "customer_email")
        )
        and (log_odds := score_pair(left, right)) >= 0
    ]
    records_df = record_links.customer_records(spark, folder)
    block_members_df = record_links.assign_blocks(records_df)
    links_df = record_links.link_records(
        records_df, block_members_df, model, crowded_above=crowded_above
    )
    assert (
        to_sorted_tuples(
            links_df, "left_customer_id", "right_customer_id", "match_weight"
        )
        == expected
    )
    assert 15 < len(expected) < len(customers)


@pytest.mark.parametrize("model", OUTPUT_COLUMNS, ids=lambda model: model.__name__)
@pytest.mark.parametrize("kind", ["rough", "empty", "single"])
def test_models_handle_edge_case_tables(spark, request, tmp_path, model, kind):
    if kind == "single":
        tables = write_star_schema(tmp_path, [order(1), order(2, "2024-05-05")])
    else:
        tables = request.getfixturevalue(kind)
        request.getfixturevalue("as_if_large")
    values = model(spark, tables).toArrow()[OUTPUT_COLUMNS[model]].to_numpy()
    assert np.isfinite(values).all() and (values >= 0).all()
