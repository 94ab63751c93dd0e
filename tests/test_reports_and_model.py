"""Delay summaries, distributions and the classifier against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.operators import model as M
from flightmart.operators import reports as R
from flightmart.operators import sizing


def _features(spark, rows):
    return spark.createDataFrame(rows, "route string, delay_minutes double")


def test_route_means_drop_null_routes_and_keep_all_null_groups(spark):
    # Made-up delays: route a has only a NULL delay, route b has 2 and NULL.
    df = _features(spark, [("a", None), ("b", 2.0), ("b", None), (None, 1.0)])
    top = R.top_delayed_routes(R.delay_by_route(df)).collect()
    assert [(r["rank"], r["route"], r["avg_delay_minutes"]) for r in top] == [(1, "b", 2.0), (2, "a", None)]


def test_top_routes_break_ties_by_route_and_stop_at_ten(spark):
    rows = [(f"r{i:02d}", float(i // 2)) for i in range(30)]
    top = R.top_delayed_routes(R.delay_by_route(_features(spark, rows))).collect()
    assert len(top) == 10
    assert [r["route"] for r in top[:4]] == ["r28", "r29", "r26", "r27"]


def test_histogram_edges_and_empty_bins(spark):
    df = _features(spark, [("x", 0.0), ("x", 1.0), ("x", 50.0), ("x", None)])
    bins = R.delay_histogram(df).collect()
    assert len(bins) == 50
    counts = {r["bin"]: r["count"] for r in bins}
    assert {b for b, c in counts.items() if c} == {1, 2, 50} and sum(counts.values()) == 3
    assert bins[0]["lower"] == 0.0 and bins[-1]["upper"] == 50.0


def test_histogram_of_one_value_widens_the_range(spark):
    bins = R.delay_histogram(_features(spark, [("x", 7.0), ("x", 7.0)])).collect()
    assert bins[0]["lower"] == 6.5 and bins[-1]["upper"] == pytest.approx(7.5)
    assert [r["bin"] for r in bins if r["count"]] == [26]


def test_histogram_and_density_of_no_values_are_empty(spark):
    df = _features(spark, [("x", None)])
    assert R.delay_histogram(df).count() == 0
    assert R.delay_density(df).count() == 0
    assert R.delay_percentiles(df).count() == 0


def test_density_matches_direct_evaluation(spark):
    values = [-12.5, 0.0, 3.0, 3.0, 14.25, 40.0, 41.5, 300.0]
    out = R.delay_density(_features(spark, [("x", v) for v in values])).collect()
    d = np.array(values)
    n, s = len(d), d.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(d.min(), d.max(), 200)
    dens = np.exp(-0.5 * ((xs[:, None] - d[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(out) == 200
    for r in out:
        assert r["x"] == pytest.approx(xs[r["point"]])
        assert r["density"] == pytest.approx(dens[r["point"]], rel=1e-9)
        assert r["scaled_count"] == pytest.approx(dens[r["point"]] * n * (d.max() - d.min()) / 50, rel=1e-9)


def test_percentiles_lie_within_the_rank_tolerance(spark):
    values = [float((i * 37) % 1000) for i in range(2000)]
    out = R.delay_percentiles(_features(spark, [("x", v) for v in values])).collect()
    ordered = sorted(values)
    n = len(values)
    last = -math.inf
    for r in out:
        q, v = r["quantile"], r["delay_minutes"]
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert any(abs(k - q * n) <= 0.01 * n for k in ranks)
        assert v >= last
        last = v


def test_split_is_exact_and_repeatable_under_any_partitioning(spark, scratch):
    rows = [(i, i % 24, i % 7, float(i % 97), i % 11, i % 13, i % 2) for i in range(1001)]
    schema = "flight_id bigint, departure_hour int, weekday int, duration_minutes double, from_airport_id bigint, to_airport_id bigint, is_delayed int"
    seen = []
    for parts in (1, 4, 7):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        split = M.train_test_split(df, f"{scratch}/split{parts}")
        test_ids = sorted(r["flight_id"] for r in split.where("split = 'test'").collect())
        assert len(test_ids) == 201 and split.count() == 1001
        seen.append(test_ids)
    assert seen[0] == seen[1] == seen[2]


def _scored(spark, labels, preds):
    return spark.createDataFrame(list(zip(labels, preds)), "is_delayed int, prediction int")


def test_metrics_on_a_worked_example(spark):
    df = _scored(spark, [0, 0, 0, 1, 1], [0, 0, 1, 1, 0])
    assert M.accuracy(df).first()["accuracy"] == pytest.approx(0.6)
    matrix = [(r["true_label"], r["predicted_label"], r["count"]) for r in M.confusion_matrix(df).collect()]
    assert matrix == [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 1)]
    report = {r["label"]: r for r in M.classification_report(df).collect()}
    assert report["0"]["precision"] == pytest.approx(2 / 3) and report["0"]["recall"] == pytest.approx(2 / 3)
    assert report["1"]["f1_score"] == pytest.approx(0.5) and report["1"]["support"] == 2
    assert report["macro avg"]["f1_score"] == pytest.approx(7 / 12)
    assert report["weighted avg"]["precision"] == pytest.approx(0.6)
    assert report["accuracy"]["precision"] is None and report["accuracy"]["f1_score"] == pytest.approx(0.6)
    assert report["accuracy"]["support"] == 5


def test_zero_denominators_give_zero(spark):
    report = {r["label"]: r for r in M.classification_report(_scored(spark, [0, 1], [0, 0])).collect()}
    assert (report["1"]["precision"], report["1"]["recall"], report["1"]["f1_score"]) == (0.0, 0.0, 0.0)
    matrix = M.confusion_matrix(_scored(spark, [0, 0], [0, 0])).collect()
    assert [(r[0], r[1], r[2]) for r in matrix] == [(0, 0, 2)]


def _newton(X, y, iters=100):
    """The exact minimiser of sum(log-loss) + |w|^2 / 2 with a free intercept."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.ones(Xb.shape[1])
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = Xb.T @ (p - y) + reg * w
        hess = Xb.T @ (Xb * (p * (1 - p))[:, None]) + np.diag(reg)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_fit_matches_the_exact_minimiser(spark):
    rng = np.random.default_rng(7)
    n = 400
    X = np.column_stack([
        rng.integers(0, 24, n), rng.integers(0, 7, n), rng.normal(120, 40, n),
        rng.integers(1, 60, n), rng.integers(1, 60, n),
    ]).astype(float)
    margin = 0.15 * X[:, 0] - 0.2 * X[:, 1] + 0.01 * X[:, 2] - 0.03 * X[:, 3] + 0.02 * X[:, 4] - 2.5
    y = (rng.random(n) < 1 / (1 + np.exp(-margin))).astype(int)
    rows = [(i, int(X[i, 0]), int(X[i, 1]), float(X[i, 2]), int(X[i, 3]), int(X[i, 4]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "flight_id bigint, departure_hour int, weekday int, duration_minutes double, from_airport_id bigint, to_airport_id bigint, is_delayed int")
    model = M.fit_delay_model(df)
    expected = _newton(X, y)
    got = np.array([c for _, c in M.model_terms(model)])
    assert np.allclose(got, expected, rtol=1e-2, atol=1e-4)
    scored = M.predict(model, df).collect()
    for r, xi in zip(sorted(scored, key=lambda r: r["flight_id"]), X):
        p = 1 / (1 + np.exp(-(xi @ expected[:-1] + expected[-1])))
        assert r["probability"] == pytest.approx(p, rel=1e-2)
        assert r["prediction"] == int(r["probability"] > 0.5)


def test_fit_refuses_a_single_class(spark):
    df = spark.createDataFrame([(1, 1, 1, 1.0, 1, 1, 0), (2, 2, 2, 2.0, 2, 2, 0)], "flight_id bigint, departure_hour int, weekday int, duration_minutes double, from_airport_id bigint, to_airport_id bigint, is_delayed int")
    with pytest.raises(ValueError, match="one class"):
        M.fit_delay_model(df)


def test_fill_missing_replaces_nulls_and_nan(spark):
    df = spark.createDataFrame(
        [(1, None, 2, float("nan"), None, 3, 1)],
        "flight_id bigint, departure_hour int, weekday int, duration_minutes double, from_airport_id bigint, to_airport_id bigint, is_delayed int",
    )
    assert M.fill_missing(df).first()[1:] == (0, 2, 0.0, 0, 3, 1)


def test_evaluation_reports_held_out_accuracy(spark, scratch):
    rows = [(i, i % 24, i % 7, float(60 + i % 50), i % 9, i % 5, int(i % 24 >= 15)) for i in range(300)]
    df = spark.createDataFrame(rows, "flight_id bigint, departure_hour int, weekday int, duration_minutes double, from_airport_id bigint, to_airport_id bigint, is_delayed int")
    ev = M.evaluate_delay_model(df, f"{scratch}/split")
    summary = ev.summary.first()
    assert (summary["train_rows"], summary["test_rows"]) == (240, 60)
    assert 0.0 <= summary["accuracy"] <= 1.0
    assert sum(r["count"] for r in ev.confusion.collect()) == 60
    assert ev.report.where(F.col("label") == "accuracy").first()["f1_score"] == pytest.approx(summary["accuracy"])


def test_route_month_means_split_at_month_boundaries(spark):
    import datetime as dt

    # Made-up flights around a month boundary, one without departure.
    rows = [
        ("A-B", dt.datetime(2025, 1, 31, 23, 59), 10.0),
        ("A-B", dt.datetime(2025, 2, 1, 0, 0), 20.0),
        ("A-B", dt.datetime(2025, 2, 14, 8, 0), None),
        ("A-B", None, 99.0),
        ("B-A", dt.datetime(2025, 2, 2, 8, 0), None),
    ]
    df = spark.createDataFrame(rows, "route string, departure timestamp_ntz, delay_minutes double")
    out = {(r["route"], r["month"]): (r["rows"], r["avg_delay_minutes"]) for r in R.delay_by_route_month(df).collect()}
    assert out == {
        ("A-B", dt.date(2025, 1, 1)): (1, 10.0),
        ("A-B", dt.date(2025, 2, 1)): (2, 20.0),
        ("B-A", dt.date(2025, 2, 1)): (1, None),
    }


def test_equal_means_rank_by_name_in_every_row_order(spark):
    """Delays of thirds of a minute, whose sums as fractions depend on the order."""
    delays = [0.1, 1 / 3, 7 / 60, 2.3, 1e5 + 1 / 60, 0.7]
    rows = []
    for i in range(12):
        own = delays[i % 6 :] + delays[: i % 6]
        rows += [(f"r{i:02}", f"airline {i:02}", round(d * 60) / 60) for d in own * (1 + i % 3)]
    features = spark.createDataFrame(rows, "route string, airlinename string, delay_minutes double").repartition(5)
    assert [r.route for r in R.top_delayed_routes(R.delay_by_route(features)).collect()] == [f"r{i:02}" for i in range(10)]
    ranked = R.airline_delay_ranking(R.delay_by_airline(features)).collect()
    assert [r.airlinename for r in ranked] == [f"airline {i:02}" for i in range(12)]


def test_size_counts_what_nested_values_hold(spark):
    df = spark.range(1).selectExpr("sequence(1, 1000000) AS many", "map('a', array('bcd')) AS m", "named_struct('x', 'yz') AS s")
    assert 8_000_000 < sizing.value_bytes(df) < 17_000_000
    assert sizing.value_bytes(spark.createDataFrame([(None, None)], "a array<string>, b struct<c: string>")) < 100
