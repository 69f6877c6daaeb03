"""Evaluate models against simple baselines on held-out orders."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from tests.comparing import to_multiset, connect_duckdb
from tests.rows import MONDAY_EPOCH_SECONDS, entry, order, make_orders_df
from tillflow import tables
from tillflow.functions.times import HOUR, day_start
from tillflow.menu import DEFAULT_MENU, MAX_MENU_ITEMS, Menu
from tillflow.models.clusters import cluster_baskets
from tillflow.models.demand import forecast_demand
from tillflow.models.features import is_before, load_weights
from tillflow.models.party import PartyModel
from tillflow.models.payment import PaymentModel
from tillflow.models.unusual import OrderAnomalyModel
from tillflow.operators.gold import widen_orders
from tillflow.operators.trends import filter_dated_orders
from tillflow.plans import learning
from tillflow.plans.common_sql import EVENT_DAY, item_units, units
from tillflow.rules import DEFAULT_RULES, LOCAL_TIME_ZONE
from tillflow.sources.datasets import read_orders, stream_dataset
from tillflow.sources.warehouse import TableSpec
from tillflow.streaming.sinks import append_stream, await_streams

CUTOFF = learning.CUTOFF
BEFORE_CUTOFF_SQL = f"(timestamp < {day_start(CUTOFF)}) IS TRUE"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic_dir(request, data_root):
    return data_root / request.param


def query(data_dir, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_payment_model_beats_class_prior_baseline(spark, realistic_dir):
    modes = DEFAULT_RULES.payment_modes
    train_sql = (
        f"FROM order_events WHERE {BEFORE_CUTOFF_SQL} AND payment_mode IN {modes}"
    )
    class_counts = dict(
        query(realistic_dir, f"SELECT payment_mode, count(*) {train_sql} GROUP BY 1")
    )
    rows = learning.payment_mode_model(spark, str(realistic_dir)).collect()
    assert (
        len(rows) + sum(class_counts.values())
        == read_orders(spark, str(realistic_dir)).count()
    )
    labelled_rows = [row for row in rows if row.payment_mode in modes]
    log_loss = fmean(
        -math.log(row[f"p_{row.payment_mode.lower()}"]) for row in labelled_rows
    )
    baseline_loss = fmean(
        -math.log(class_counts[row.payment_mode] / sum(class_counts.values()))
        for row in labelled_rows
    )
    assert log_loss <= 0.95 * baseline_loss


def test_party_model_beats_training_mean_baseline(spark, realistic_dir):
    train_sql = f"FROM order_events WHERE {BEFORE_CUTOFF_SQL} AND customer_per_order BETWEEN 1 AND 10"
    ((train_count, train_mean),) = query(
        realistic_dir, f"SELECT count(*), avg(customer_per_order) {train_sql}"
    )
    rows = learning.party_size_model(spark, str(realistic_dir)).collect()
    assert len(rows) + train_count == read_orders(spark, str(realistic_dir)).count()
    labelled_rows = [row for row in rows if row.customer_per_order in range(1, 11)]
    mse = fmean(
        (row.predicted_party - row.customer_per_order) ** 2 for row in labelled_rows
    )
    baseline_mse = fmean(
        (train_mean - row.customer_per_order) ** 2 for row in labelled_rows
    )
    assert math.sqrt(mse) <= 0.85 * math.sqrt(baseline_mse)


def test_predictions_are_valid_with_missing_fields(spark, awkward_dir):
    for row in learning.payment_mode_model(spark, str(awkward_dir)).collect():
        assert all(0 <= probability <= 1 for probability in row[4:]) and sum(
            row[4:]
        ) == pytest.approx(1, abs=1e-9)
    assert all(
        1 <= row[-1] <= 10
        for row in learning.party_size_model(spark, str(awkward_dir)).collect()
    )
    forecasts = learning.item_demand_forecast(spark, str(awkward_dir)).collect()
    assert all(0 <= row.forecast_units < math.inf for row in forecasts)
    scored_rows = learning.unusual_order_scores(spark, str(awkward_dir)).collect()
    assert len(scored_rows) == read_orders(spark, str(awkward_dir)).count()
    assert all(0 <= row.score < math.inf for row in scored_rows)


def test_predictions_for_undated_orders_are_robust_to_training_outliers(
    spark, data_root
):
    history_df = filter_dated_orders(read_orders(spark, str(data_root / "sf0.01")))
    outliers_df = make_orders_df(
        spark, [order(timestamp=-5, payment_mode="CASH", customer_per_order=10)] * 3
    )
    undated_df = make_orders_df(spark, [order(timestamp=None)])
    for model, column, tolerance in (
        (PaymentModel, "p_cash", 0.1),
        (PartyModel, "predicted_party", 1.0),
    ):
        baseline_prediction, prediction_with_outliers = (
            model.fit(train_df, LOCAL_TIME_ZONE).predict(undated_df).first()[column]
            for train_df in (history_df, history_df.union(outliers_df))
        )
        assert prediction_with_outliers == pytest.approx(
            baseline_prediction, abs=tolerance
        )


@pytest.mark.parametrize(
    ("plan", "model", "spec"),
    [
        (learning.payment_mode_model, PaymentModel, tables.PAYMENT_WEIGHTS),
        (learning.party_size_model, PartyModel, tables.PARTY_WEIGHTS),
    ],
)
def test_streaming_predictions_from_saved_weights_match_batch(
    awkward_dir, warehouse, plan, model, spec
):
    batch_scores_df = plan(warehouse.spark, str(awkward_dir), warehouse)
    loaded_model = model(load_weights(warehouse.table(spec)), LOCAL_TIME_ZONE)
    stream_df = stream_dataset(warehouse.spark, str(awkward_dir), "order_events")
    scores_table = warehouse.table(TableSpec("scores"))
    await_streams(
        append_stream(
            loaded_model.predict(stream_df).select(*batch_scores_df.columns),
            scores_table,
        )
    )
    assert to_multiset(scores_table.read().filter(~is_before(CUTOFF))) == to_multiset(
        batch_scores_df.filter(~is_before(CUTOFF))
    )


def test_models_fall_back_to_defaults_without_training_data(spark):
    empty_df = make_orders_df(spark, [])
    test_df = make_orders_df(spark, [order()])
    assert PaymentModel.fit(empty_df, "UTC").predict(test_df).first()[
        -3:
    ] == pytest.approx([1 / 3] * 3)
    assert (
        PartyModel.fit(empty_df, "UTC").predict(test_df).first().predicted_party == 1.0
    )


def test_forecast_beats_four_week_mean_baseline(spark, realistic_dir):
    daily_units_sql = f"SELECT (name, {EVENT_DAY}), sum(units) FROM {item_units('order_events')} GROUP BY ALL"
    units_sold = Counter(dict(query(realistic_dir, daily_units_sql)))
    rows = learning.item_demand_forecast(spark, str(realistic_dir)).collect()
    forecast_keys = [
        (name, CUTOFF + timedelta(n)) for name in DEFAULT_MENU.names for n in range(14)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, units_sold[key]) for key in forecast_keys
    )
    lookback_days = [CUTOFF - timedelta(n) for n in range(1, 29)]
    means = {
        name: fmean(units_sold[name, day] for day in lookback_days)
        for name in DEFAULT_MENU.names
    }
    absolute_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert absolute_error < sum(abs(means[row.name] - row.actual_units) for row in rows)


def test_orders_after_cutoff_do_not_leak_into_forecast(spark, data_dir):
    def collect_forecasts(orders_df) -> dict:
        rows = forecast_demand(
            widen_orders(orders_df, with_day=True), DEFAULT_MENU, CUTOFF, 14
        ).collect()
        return {(row.name, row.day): row.forecast_units for row in rows}

    orders_df = read_orders(spark, str(data_dir))
    assert collect_forecasts(orders_df) == pytest.approx(
        collect_forecasts(orders_df.filter(is_before(CUTOFF)))
    )


def test_add_on_recommendations_beat_popularity_baseline(spark, realistic_dir):
    baskets_sql = f"""SELECT {BEFORE_CUTOFF_SQL}, list(name ORDER BY pos) FROM {item_units("order_events")}
        WHERE units > 0 GROUP BY order_no, 1"""
    popularity, held_out_counts = Counter(), {}
    for is_training, basket in query(realistic_dir, baskets_sql):
        for name in basket:
            if is_training:
                popularity[name] += 1
            elif len(basket) > 1:
                given_items = " + ".join(other for other in basket if other != name)
                held_out_counts.setdefault(given_items, Counter())[name] += 1

    hits = baseline_hits = 0
    for row in learning.add_on_recommendations(spark, str(realistic_dir)).collect():
        target_counts = held_out_counts.pop(row.given_items)
        candidates = [
            name
            for name in DEFAULT_MENU.names
            if name not in row.given_items.split(" + ")
        ]
        assert row.suggestion in candidates and (row.cases, row.hits) == (
            target_counts.total(),
            target_counts[row.suggestion],
        )
        hits += row.hits
        baseline_hits += target_counts[max(candidates, key=popularity.get)]
    assert not held_out_counts
    assert hits >= 1.5 * baseline_hits


def test_clusters_converge_with_lower_inertia_than_single_centroid(
    spark, realistic_dir
):
    columns = ", ".join(units(repr(name)) for name in DEFAULT_MENU.names)
    units_sold = np.array(
        query(realistic_dir, f"SELECT {columns} FROM order_events"), float
    ).clip(0)
    units_sold = units_sold[units_sold.sum(axis=1) > 0]
    item_shares = units_sold / units_sold.sum(axis=1, keepdims=True)

    rows = {
        row[:2]: row
        for row in learning.basket_clusters(spark, str(realistic_dir)).collect()
    }
    centroids = np.array(
        [[rows[n, name].centre for name in DEFAULT_MENU.names] for n in (1, 2, 3, 4)]
    )
    squared_distances = ((item_shares[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    cluster_sizes = [rows[n, "Tea"].orders for n in (1, 2, 3, 4)]
    assert (
        cluster_sizes
        == np.bincount(assignments).tolist()
        == sorted(cluster_sizes, reverse=True)
    )
    assert {row.all_orders for row in rows.values()} == {len(item_shares)}
    assert all(
        np.abs(item_shares[assignments == n].mean(axis=0) - centroids[n]).max() <= 0.02
        for n in range(4)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.8 * ((item_shares - item_shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_extra_clusters_are_empty_when_k_exceeds_distinct_baskets(spark, copies):
    gold_df = widen_orders(
        make_orders_df(spark, [order()] * copies + [order(items=[])])
    )
    rows = (
        cluster_baskets(gold_df, DEFAULT_MENU, 4)
        .filter("name = 'Coffee'")
        .orderBy("cluster_no")
        .collect()
    )
    assert [row.orders for row in rows] == [copies, 0, 0, 0]


def test_anomalies_score_above_75th_percentile_with_expected_reason(spark, data_root):
    history_df = read_orders(spark, str(data_root / "sf0.01"))
    model = OrderAnomalyModel.fit(history_df, DEFAULT_MENU, LOCAL_TIME_ZONE)
    base_order = order(timestamp=MONDAY_EPOCH_SECONDS + 3 * HOUR)
    overrides_by_reason = {
        "amount": {"amount": 18_500},
        "party": {"customer_per_order": 40},
        "time": {"timestamp": MONDAY_EPOCH_SECONDS + 22 * HOUR},
        "portions": {"items": [entry("Tea", 900)], "amount": 9_000},
        "items": {"items": [entry(name) for name in DEFAULT_MENU.names], "amount": 400},
        "entries": {"items": [*base_order["items"], *[entry("Pizza", 0)] * 30]},
        "price": {"items": [entry("Masala Dosa", 2, 7_000), entry("Coffee", 3, 15)]},
        "date": {"timestamp": MONDAY_EPOCH_SECONDS + 3 * HOUR + 27_000 * 24 * HOUR},
    }
    variants = [
        base_order | overrides for overrides in ({}, *overrides_by_reason.values())
    ]
    normal_row, *anomalous_rows = model.score(make_orders_df(spark, variants)).collect()
    scores = sorted(row.score for row in model.score(history_df).collect())
    assert [row.main_reason for row in anomalous_rows] == list(overrides_by_reason)
    assert (
        normal_row.score
        < scores[len(scores) * 3 // 4]
        < min(row.score for row in anomalous_rows)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_basket_keys_do_not_collide_with_large_menu(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        "tillflow.models.unusual._MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    menu = Menu.of({f"Dish {n}": 10 for n in range(20)})
    baskets = [
        order(items=list(map(entry, names))) for names in combinations(menu.names, 3)
    ]
    model = OrderAnomalyModel.fit(
        make_orders_df(spark, baskets + baskets[:1] * 9), menu, "UTC"
    )
    assert model.surprises.filter("trait = 'items'").count() == len(baskets)
    surprisals = sorted(
        row.items_surprise
        for row in model.score(make_orders_df(spark, baskets[:2])).collect()
    )
    assert surprisals == pytest.approx([0, np.log(10)])


def test_detects_anomalies_at_max_menu_size(spark):
    menu = Menu.of({f"Dish {n}": 10 for n in range(MAX_MENU_ITEMS)})
    common_order, rare_order = (
        order(items=[entry(menu.names[index])], amount=10) for index in (0, -1)
    )
    orders_df = make_orders_df(spark, [common_order] * 9 + [rare_order])
    scores = sorted(
        row.score
        for row in OrderAnomalyModel.fit(orders_df, menu, "UTC")
        .score(orders_df)
        .collect()
    )
    assert scores == pytest.approx([0] * 9 + [np.log(9)])


def test_predicts_larger_party_for_bulk_order_than_empty_order(spark, data_root):
    model = PartyModel.fit(
        read_orders(spark, str(data_root / "sf0.01")), LOCAL_TIME_ZONE
    )
    orders_df = make_orders_df(
        spark, [order(items=[]), order(items=[entry("Idli", 40)])]
    )
    empty_prediction, bulk_prediction = (
        row.predicted_party for row in model.predict(orders_df).collect()
    )
    assert bulk_prediction > empty_prediction + 3
