"""Tests for model accuracy on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.tables import (
    assert_rows,
    basket_revenues,
    run_reference_sql,
    read_table,
    write_table,
)
from tests.support.worked_example import write_worked_example
from trayline.operators.skew import join_dimension
from trayline.plans.models import local_grader, queries
from trayline.plans.nutrition.log import GRADE_KEY
from trayline.plans.nutrition.queries import wellness_price_plan
from trayline.sources.store import TableStore

ARCHIVE = ("booked_items", "booked_checks", "booked_lines")
FOLDERS = ["medium_dir", "odd_dir"]


def recent_transactions(folder, days):
    """Map each timestamped transaction's ID to whether it is in the last ``days`` days of data."""
    checks = [
        check for check in read_table(folder, "booked_checks") if check["sold_at"]
    ]
    cutoff = max(check["sold_at"] for check in checks).date() - timedelta(days)
    return {
        check["transaction_id"]: check["sold_at"].date() > cutoff for check in checks
    }


def write_modified_archive(source, target, table, update):
    for name in ARCHIVE:
        rows = read_table(source, name)
        write_table(
            target, name, [row | update(row) for row in rows] if name == table else rows
        )
    return str(target)


def test_local_grader_beats_majority_baseline_and_can_be_reloaded(
    spark, medium_dir, store
):
    items = queries.grade_model(spark, medium_dir, store.root).toPandas()
    holdout = items[items.held_out]
    baseline_accuracy = (holdout.label == items[~items.held_out].label.mode()[0]).mean()
    assert len(holdout) >= 200
    assert (holdout.label == holdout.predicted).mean() >= baseline_accuracy + 0.15

    model = TableStore(spark, store.root).read_table(local_grader.MODEL_TABLE)
    new_items = [
        ("Unheard-of Fizz", "Beverage", "Soda"),
        ("Glacier Water", "Beverage", "Water"),
    ]
    graded = local_grader.predict_grades(
        spark.createDataFrame(new_items, GRADE_KEY), model
    )
    assert_rows(
        graded.select("sub_category", "predicted"), [("Soda", "E"), ("Water", "A")]
    )


def test_holdout_grades_do_not_leak_into_training(spark, odd_dir, tmp_path):
    votes = defaultdict(Counter)
    for call in run_reference_sql(odd_dir, "logged_calls").to_pylist():
        if call["letter"]:
            votes[tuple(call[name] for name in GRADE_KEY)][call["letter"]] += 1
    original = queries.grade_model(spark, odd_dir)
    labels = [
        (*k, max(sorted(v), key=v.get), len(k[0]) % 5 == 0) for k, v in votes.items()
    ]
    assert_rows(original.drop("predicted"), labels)

    replies = read_table(odd_dir, "grade_replies")
    for reply in replies:
        if len(reply["item_name"]) % 5 == 0:
            reply["reply"] = "A"
    write_table(tmp_path, "grade_replies", replies)
    altered = queries.grade_model(spark, str(tmp_path))
    assert original.drop("label").subtract(altered.drop("label")).isEmpty()


@pytest.mark.parametrize(
    ("names", "predicted"), [(["Apple"], "C"), (["Apple", "Tea"], "B")]
)
def test_local_grader_with_zero_or_one_training_row(spark, tmp_path, names, predicted):
    replies = [
        (i, datetime(2024, 1, 1), name, "", "", "b", None)
        for i, name in enumerate(names)
    ]
    write_table(tmp_path, "grade_replies", replies)
    graded = queries.grade_model(spark, str(tmp_path))
    assert_rows(graded.select("predicted"), [(predicted,)] * len(names))


def test_local_grader_uses_rare_tokens_in_large_vocabulary(spark):
    token_expr = "translate(string(id % 70000), '0123456789', 'abcdefghij')"
    common = spark.range(140_000).selectExpr(
        token_expr, "''", "''", "if(id < 70000, 'A', 'E')"
    )
    rare = spark.createDataFrame([("zest", "", "", "A"), ("zilch", "", "", "E")])
    model = local_grader.train_grader(common.union(rare).toDF(*GRADE_KEY, "label"))
    graded = local_grader.predict_grades(rare.toDF(*GRADE_KEY, "label"), model)
    assert_rows(graded.select("label", "predicted"), [("A", "A"), ("E", "E")])


def test_backlog_grades_are_predicted_from_similar_items(spark, tmp_path, store):
    folder = write_worked_example(tmp_path)
    calls = [
        ("Cheese Burger", "Food", "Entree", "D"),
        ("Veg Bowl", "Food", "Deli > Cold", "A"),
    ]
    calls += [
        ("Salt Chips!", "Snacks", "Snacks", "E"),
        ("Cola", "Beverage", "Soda", "E"),
    ]
    replies = [(i, datetime(2024, 1, 1), *call, None) for i, call in enumerate(calls)]
    write_table(folder, "grade_replies", replies)
    queries.grade_model(spark, folder, store.root)
    for model_store in (None, store.root):
        graded = queries.predicted_backlog_grades(spark, folder, model_store)
        expected = [("Burger", "D"), ("Chips", "E"), ("Wrap - Veg", "A")]
        assert_rows(graded.select("item_name", "predicted"), expected)


def test_revenue_outlook_preserves_weekly_seasonality_after_site_closure(
    spark, tmp_path
):
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(70) if not 49 <= n < 63]
    checks = [(i, i, day, "North", False, None) for i, day in enumerate([*days, None])]
    write_table(tmp_path, "booked_checks", checks)
    lines = [(i, i, 0, Decimal(10 * day.weekday() - 10)) for i, day in enumerate(days)]
    write_table(tmp_path, "booked_lines", lines)
    forecast_dates = (days[-1].date() + timedelta(n) for n in range(1, 29))
    expected = [
        ("North", day, max(10.0 * day.weekday() - 10, 0.0)) for day in forecast_dates
    ]
    assert_rows(queries.revenue_outlook(spark, str(tmp_path)), expected)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    days = queries.revenue_forecast(spark, medium_dir).toPandas()
    actual = days.actual.astype(float)
    baseline = days.baseline.astype(float)
    assert (days.forecast - actual).abs().sum() < 0.9 * (baseline - actual).abs().sum()


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_reports_actuals_without_leakage(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    revenue = Counter()
    for check in run_reference_sql(folder, "check_totals").to_pylist():
        if check["sold_at"]:
            revenue[check["cost_center"], check["sold_at"].date()] += check[
                "check_total"
            ]
    holdout_start = max(day for _, day in revenue) - timedelta(27)
    expected = [
        (
            site,
            day,
            revenue[site, day],
            revenue[site, holdout_start + timedelta(offset % 7 - 7)],
        )
        for site in {site for site, day in revenue if day < holdout_start}
        for offset in range(28)
        for day in [holdout_start + timedelta(offset)]
    ]
    original = queries.revenue_forecast(spark, folder)
    assert_rows(original.drop("forecast"), expected)
    assert all(0 <= row.forecast < float("inf") for row in original.collect())

    recent = recent_transactions(folder, 28)

    def inflate_holdout_revenue(line):
        return (
            {"gross_revenue": Decimal(999)}
            if recent.get(line["transaction_id"])
            else {}
        )

    inflated_dir = write_modified_archive(
        folder, tmp_path, "booked_lines", inflate_holdout_revenue
    )
    altered = queries.revenue_forecast(spark, inflated_dir)
    assert_rows(
        altered.drop("actual"), list(map(tuple, original.drop("actual").collect()))
    )


def test_beverage_propensity_auc_and_calibration(spark, medium_dir):
    orders = queries.beverage_propensity(spark, medium_dir).toPandas()
    positives = orders.has_beverage.sum()
    negatives = (~orders.has_beverage).sum()
    u_stat = (
        orders.probability.rank()[orders.has_beverage].sum()
        - positives * (positives + 1) / 2
    )
    assert u_stat / (positives * negatives) >= 0.62
    assert orders.probability.mean() == pytest.approx(
        orders.has_beverage.mean(), abs=0.05
    )


def test_beverage_propensity_raises_if_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr("trayline.plans.models.logistic.MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        queries.beverage_propensity(spark, small_dir)


def test_beverage_propensity_has_no_label_leakage(spark, odd_dir, tmp_path):
    recent = recent_transactions(odd_dir, 90)
    items = read_table(odd_dir, "booked_items")
    lines = read_table(odd_dir, "booked_lines")
    non_beverage_ids = {
        item["item_id"] for item in items if item["category"] != "Beverage"
    }
    order_ids = {
        line["transaction_id"] for line in lines if line["item_id"] in non_beverage_ids
    }

    def predict_probabilities(folder):
        return dict(
            queries.beverage_propensity(spark, folder).drop("has_beverage").collect()
        )

    def flip_label(check):
        return {
            "has_beverage": check["has_beverage"]
            ^ recent.get(check["transaction_id"], False)
        }

    original = predict_probabilities(odd_dir)
    assert set(original) == set(filter(recent.get, order_ids))
    flipped_dir = write_modified_archive(
        odd_dir, tmp_path / "flipped", "booked_checks", flip_label
    )
    assert predict_probabilities(flipped_dir) == pytest.approx(original)

    same_day = {"sold_at": datetime(2023, 1, 1)}
    no_history_dir = write_modified_archive(
        odd_dir, tmp_path / "new", "booked_checks", lambda check: same_day
    )
    assert predict_probabilities(no_history_dir).keys() > original.keys()
    assert set(predict_probabilities(no_history_dir).values()) == {0.5}


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_segments_have_low_within_cluster_variance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    axes = {"Beverage": 0, "Food": 1, "Snacks": 2}
    item_axes = {
        i["item_id"]: axes.get(i["category"], 3)
        for i in read_table(folder, "booked_items")
    }
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for line in read_table(folder, "booked_lines"):
        if line["item_id"] in item_axes:
            counts[line["transaction_id"]][item_axes[line["item_id"]]] += 1
    baskets = queries.basket_segments(spark, folder)
    assert_rows(
        baskets.drop("segment"),
        [(basket, *vector) for basket, vector in counts.items()],
    )

    rows = np.array(baskets.collect())
    points = np.log1p(rows[:, 1:5])
    segments = rows[:, 5]
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(("folder", "lead"), [("medium_dir", 0.15), ("odd_dir", None)])
def test_suggested_add_ons(spark, request, folder, lead):
    folder = request.getfixturevalue(folder)
    baskets = basket_revenues(folder)
    recent = recent_transactions(folder, 90)
    train_counts = Counter(
        name for t, names in baskets.items() if recent.get(t) is False for name in names
    )
    popular = sorted(train_counts, key=lambda name: (-train_counts[name], name))

    rows = queries.basket_completion(spark, folder).collect()
    holdout_ids = [
        t for t, names in baskets.items() if recent.get(t) and len(names) > 1
    ]
    assert sorted(row.transaction_id for row in rows) == sorted(holdout_ids)
    hits = baseline_hits = 0
    for transaction_id, target_item, suggestions in rows:
        revenues = baskets[transaction_id]
        context_items = set(revenues) - {target_item}
        assert target_item == min(sorted(revenues), key=revenues.get)
        assert len(set(suggestions)) == len(suggestions) <= 5
        assert set(suggestions) <= set(train_counts) - context_items
        hits += target_item in suggestions
        baseline_hits += (
            target_item in [name for name in popular if name not in context_items][:5]
        )
    assert lead is None or hits - baseline_hits >= lead * len(rows)


def test_basket_completion_bounds_join_size_for_large_baskets(
    spark, tmp_path, monkeypatch
):
    """Add-on ``n`` co-occurs with item 100 ``60 - n`` times; the holdout basket has the top 30."""
    attrs = ("Grill", "Food", "Side", Decimal(1), "North", Decimal("0.4"))
    write_table(
        tmp_path, "booked_items", [(n, f"{n:04}", *attrs) for n in range(1, 5101)]
    )
    baskets = [{100: 9, n: 1} for n in range(1, 50) for _ in range(60 - n)]
    baskets.append(dict.fromkeys([*range(1, 31), *range(100, 5100)], 9) | {5100: 1})
    days = [datetime(2022, 1, 1)] * (len(baskets) - 1) + [datetime(2023, 1, 1)]
    write_table(
        tmp_path,
        "booked_checks",
        [(t, t, day, "North", False) for t, day in enumerate(days)],
    )
    sales = [
        (t, n, Decimal(amount))
        for t, basket in enumerate(baskets)
        for n, amount in basket.items()
    ]
    write_table(tmp_path, "booked_lines", [(i, *sale) for i, sale in enumerate(sales)])

    join_row_counts = []

    def join_and_record_count(*args):
        join_row_counts.append((joined := join_dimension(*args)).count())
        return joined

    monkeypatch.setattr(
        "trayline.plans.models.add_ons.join_dimension", join_and_record_count
    )
    (row,) = queries.basket_completion(spark, str(tmp_path)).collect()
    assert row.suggestions == [f"{n:04}" for n in range(31, 36)]
    assert max(join_row_counts) < 1000


def test_price_elasticity_recovers_known_value(spark, tmp_path):
    attrs = ("Grill", "Food", "Entree", Decimal(1), "North", Decimal("0.4"))
    write_table(
        tmp_path, "booked_items", [(1, "Burger", *attrs), (2, "Filler", *attrs)]
    )
    checks = [
        (month, month, datetime(2023, month, 1), "North", False, None)
        for month in (1, 2, 3)
    ]
    write_table(tmp_path, "booked_checks", checks)
    sales = []
    for month, price in ((1, 1), (2, 2), (3, 4)):
        units = 64 // price**2
        sales += [(month, 1, Decimal(price))] * units + [(month, 2, Decimal(1))] * (
            100 - units
        )
    write_table(tmp_path, "booked_lines", [(i, *sale) for i, sale in enumerate(sales)])
    assert_rows(
        queries.price_elasticity(spark, str(tmp_path)), [("Food", "Entree", 1, 3, -2.0)]
    )


def test_price_plan_downweights_noisy_elasticity_estimates(spark, tmp_path):
    """Sides and cake have a true elasticity of -2, but cake has almost no price variation."""
    rng, months = np.random.default_rng(0), range(24)
    menu = {
        1: ("Fries", "Side", "E"),
        2: ("Salad", "Side", "A"),
        3: ("Cake", "Sweet", "E"),
    }
    menu |= {4: ("Filler", "Other", "C"), 5: ("Bygone", "Other", "A")}
    attrs = (Decimal(10), "North", Decimal("0.4"))
    items = [
        (i, name, "", "Food", subcat, *attrs) for i, (name, subcat, _) in menu.items()
    ]
    start = datetime(2022, 1, 1)
    write_table(tmp_path, "booked_items", items)
    write_table(
        tmp_path,
        "grade_replies",
        [(i, start, n, "Food", *m) for i, (n, *m) in menu.items()],
    )
    checks = [
        (m, m, datetime(2022 + m // 12, m % 12 + 1, 1), "North", False) for m in months
    ]
    write_table(tmp_path, "booked_checks", checks)
    sales = [(0, 5, Decimal(10))]
    for month in months:
        prices = [rng.integers(7, 14), rng.integers(7, 14), 10 + month % 2 / 100]
        monthly_sales = [
            (month, item, Decimal(str(price)))
            for item, price in enumerate(prices, start=1)
            for _ in range(rng.poisson(20_000 / price**2))
        ]
        sales += monthly_sales + [(month, 4, Decimal(10))] * (1500 - len(monthly_sales))
    write_table(tmp_path, "booked_lines", [(i, *sale) for i, sale in enumerate(sales)])

    plan = wellness_price_plan(spark, str(tmp_path)).toPandas().set_index("item_name")
    assert abs(plan.measured_elasticity["Cake"] + 2) > 2
    assert plan.elasticity.to_numpy() == pytest.approx(-2, abs=0.15)
    assert plan.recommended_price["Bygone"] < 10 < plan.recommended_price["Fries"]
    prices = plan.recommended_price.astype(float)
    true_profit = (plan.units * (prices / 10) ** -2 * (prices - 6)).sum()
    assert plan.pessimistic_profit.sum() < true_profit
    assert plan.expected_profit.sum() == pytest.approx(true_profit, rel=0.002)


@pytest.mark.parametrize("elasticity", [-0.5, -2.3, -4.0])
def test_price_plan_matches_brute_force_search(spark, tmp_path, elasticity):
    menu = {1: ("Fries", "E", 60), 2: ("Salad", "A", 20), 3: ("Soup", "?", 5)}
    attrs = ("Grill", "Food", "Side", Decimal(10), "North", Decimal("0.4"))
    ts = datetime(2023, 1, 1)
    write_table(tmp_path, "booked_checks", [(1, 1, ts, "North", False, None)])
    write_table(
        tmp_path,
        "booked_items",
        [(i, name, *attrs) for i, (name, _, _) in menu.items()],
    )
    lines = [(i, 1, i, Decimal(10 * units)) for i, (_, _, units) in menu.items()]
    write_table(tmp_path, "booked_lines", [*lines, (9, 1, 0, Decimal(-3))])
    replies = [
        (i, ts, name, "Food", "Side", reply, None)
        for i, (name, reply, _) in menu.items()
    ]
    write_table(tmp_path, "grade_replies", replies)

    def change_in_profit(units, cents):
        return units * ((cents / 1000) ** elasticity * (cents - 600) - 400)

    fries_cents = max(range(1000, 1101), key=lambda cents: change_in_profit(60, cents))
    budget = 0.8 * change_in_profit(60, fries_cents)
    salad_cents = min(
        cents
        for cents in range(850, 1001, 10)
        if -change_in_profit(20, cents) <= budget
    )

    plan = wellness_price_plan(spark, str(tmp_path), default_elasticity=elasticity)
    cents = {row.item_name: int(row.recommended_price * 100) for row in plan.collect()}
    assert cents == {
        "Fries": pytest.approx(fries_cents, abs=1),
        "Salad": salad_cents,
        "Soup": 1000,
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_plan_discounts_healthy_items_and_increases_site_profit(
    spark, request, folder
):
    plan = wellness_price_plan(spark, request.getfixturevalue(folder)).toPandas()
    price_ratio = (
        plan.recommended_price.astype(float) / plan.price.astype(float)
    ).fillna(1)
    healthy = plan.nutri_score.isin(["A", "B"])
    unhealthy = plan.nutri_score.isin(["D", "E"])
    assert plan.item_id.is_unique
    assert plan.drop(columns="measured_elasticity").notna().all(axis=None)
    assert (
        price_ratio[healthy].between(0.84, 1).all()
        and (price_ratio[healthy] < 1).mean() > 0.5
    )
    assert price_ratio[unhealthy].between(1, 1.1).all()
    assert (price_ratio[~healthy & ~unhealthy] == 1).all()
    assert np.allclose(plan.expected_units, plan.units * price_ratio**plan.elasticity)
    sites = plan.groupby("cost_center")[["profit", "expected_profit"]].sum()
    assert (sites.expected_profit > sites.profit).all()
