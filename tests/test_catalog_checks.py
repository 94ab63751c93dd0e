"""Catalog queries without reference SQL, checked against brute-force answers at sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flightmart.operators import model as M
from flightmart.plans import catalog
from tests.compare import duckdb_views
from tests.test_reports_and_model import _newton


@pytest.fixture(scope="module")
def duck(sf01):
    return duckdb_views(sf01)


def test_preview_rows_are_five_stored_flights(spark, sf01, duck):
    rows = catalog.preview_rows(spark, sf01).collect()
    assert len(rows) == 5 and len({r["flight_id"] for r in rows}) == 5
    for r in rows:
        stored = duck.sql(f'SELECT * FROM flight WHERE flight_id = {r["flight_id"]}').fetchall()
        assert [tuple(r)] == stored


def test_held_out_accuracy_is_the_accuracy_of_the_model_fitted_on_the_rest(spark, sf01):
    split = catalog.train_test_split(spark, sf01).toPandas()
    features = list(M.FEATURES)
    train, test = split[split["split"] == "train"], split[split["split"] == "test"]
    assert len(test) == math.ceil(0.2 * len(split))
    w = _newton(train[features].to_numpy(float), train["is_delayed"].to_numpy(float))
    p = 1 / (1 + np.exp(-(test[features].to_numpy(float) @ w[:-1] + w[-1])))
    clear = np.abs(p - 0.5) > 0.01
    expected = ((p > 0.5).astype(int) == test["is_delayed"].to_numpy())[clear]
    summary = catalog.delay_model_evaluate(spark, sf01).first()
    assert (summary["train_rows"], summary["test_rows"]) == (len(train), len(test))
    ambiguous = int((~clear).sum())
    assert abs(summary["accuracy"] * len(test) - expected.sum()) <= ambiguous + 1e-6


def test_analysis_report_repeats_the_individual_outputs(spark, sf01):
    report = {(r["section"], r["item"]): r["value"] for r in catalog.delay_analysis_report(spark, sf01).collect()}
    top = catalog.top_delayed_routes(spark, sf01).collect()
    assert report[("top_delayed_routes", f"1 {top[0]['route']}")] == pytest.approx(top[0]["avg_delay_minutes"])
    hist = {r["bin"]: r["count"] for r in catalog.delay_histogram(spark, sf01).collect()}
    assert {int(item): v for (section, item), v in report.items() if section == "delay_histogram"} == hist
    evaluation = catalog.delay_model_evaluate(spark, sf01).first()
    assert report[("model", "accuracy")] == pytest.approx(evaluation["accuracy"])
    assert report[("flights", "rows")] == catalog.flight_delay_features(spark, sf01).count()
