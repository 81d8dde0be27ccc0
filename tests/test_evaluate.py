"""Accuracy metrics, model choice and rolling-origin folds."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from stockplan.operators import evaluate as ev


def test_metrics(spark):
    pairs = spark.createDataFrame([(1, "A", 12, 10, 2), (1, "A", 3, 0, 3), (1, "B", 16, 20, -4)],
                                  "model_id bigint, sku string, forecast_units bigint, actual_units bigint, "
                                  "error bigint")
    m = ev.error_metrics(pairs, ["model_id"]).first()
    assert m["mae"] == pytest.approx(3.0)
    assert m["rmse"] == pytest.approx(math.sqrt(29 / 3))
    assert m["mape"] == pytest.approx(20.0)
    assert m["data_points"] == 3
    zero = ev.error_metrics(pairs.where("actual_units = 0"), ["model_id"]).first()
    assert zero["mape"] is None


def test_model_choice_ties_and_unscored(spark):
    models = spark.createDataFrame([(1, "Moving Average"), (2, "Exponential Smoothing"), (3, "Holt-Winters")],
                                   "model_id bigint, model_type string")
    pairs = spark.createDataFrame([(2, "A", 1, 2, -1), (3, "A", 3, 2, 1), (3, "B", 5, 5, 0)],
                                  "model_id bigint, sku string, forecast_units bigint, actual_units bigint, "
                                  "error bigint")
    acc = {r["model_id"]: r for r in ev.forecast_accuracy(pairs, models).collect()}
    assert acc[1]["status"] == "no_pairs" and acc[1]["mae"] is None and acc[1]["data_points"] == 0
    best = ev.compare_models(ev.forecast_accuracy(pairs, models)).first()
    assert (best["best_model_id"], best["models_scored"]) == (3, 2)
    per_sku = {r["sku"]: (r["best_model_id"], r["source"]) for r in ev.best_model_per_sku(
        spark.createDataFrame([("A",), ("B",), ("C",)], "sku string"), ev.accuracy_by_sku(pairs), 3).collect()}
    assert per_sku == {"A": (2, "sku"), "B": (3, "sku"), "C": (3, "overall")}
    none = ev.compare_models(ev.forecast_accuracy(pairs.limit(0), models)).first()
    assert (none["best_model_id"], none["best_mae"], none["models_scored"]) == (1, None, 0)


def _month_end_sales(spark, dates):
    return spark.createDataFrame([(i, "A", d, 1) for i, d in enumerate(dates)],
                                 "row_id bigint, sku string, sale_ts timestamp_ntz, units_sold bigint")


def test_folds_on_month_ends(spark):
    ends = [dt.datetime(2023, m, 1) for m in range(2, 13)] + [dt.datetime(2024, 1, 1)]
    ends = [e - dt.timedelta(days=1) for e in ends]
    folds = ev.cv_folds(_month_end_sales(spark, ends)).collect()
    assert [(f["fold"], f["train_cutoff"]) for f in folds] == [
        (1, dt.datetime(2023, 10, 1)), (2, dt.datetime(2023, 7, 1)), (3, dt.datetime(2023, 4, 1))]
    assert folds[0]["test_end"] == dt.datetime(2024, 1, 1)
    assert ev.cv_folds(_month_end_sales(spark, ends[:11])).count() == 0


def test_folds_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    stamps = [dt.datetime(2022, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 700)) for _ in range(400)]
    stamps += stamps[:50]
    distinct = sorted(set(stamps), reverse=True)
    size = len(distinct) // 4
    expected, seen = [], set()
    for i in (1, 2, 3):
        cut = distinct[i * size - 1].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        if cut not in seen:
            seen.add(cut)
            expected.append((i, cut))
    got = [(f["fold"], f["train_cutoff"]) for f in ev.cv_folds(_month_end_sales(spark, stamps)).collect()]
    assert got == expected


def test_cross_validation_pairs_and_skips(spark):
    months = [dt.date(2023, m, 28) for m in range(1, 13)]
    monthly = spark.createDataFrame([("A", dt.date(d.year, d.month, 1) + dt.timedelta(days=40) -
                                      dt.timedelta(days=(dt.date(d.year, d.month, 1) + dt.timedelta(days=40)).day), 10)
                                     for d in months], "sku string, month_end date, units bigint")
    folds = spark.createDataFrame([(1, dt.datetime(2023, 10, 1), dt.datetime(2024, 1, 1)),
                                   (2, dt.datetime(2022, 1, 1), dt.datetime(2022, 4, 1))],
                                  "fold int, train_cutoff timestamp_ntz, test_end timestamp_ntz")
    grid = [{"model_id": 1, "model_type": "Moving Average", "window_size": 3}]
    pairs, kept = ev.cross_validate_pairs(monthly, folds, grid)
    assert [r["fold"] for r in kept.collect()] == [1]
    rows = pairs.collect()
    assert len(rows) == 3 and all(r["error"] == 0 for r in rows)
    cv = ev.cross_validate(pairs, kept, grid).collect()
    assert len(cv) == 1 and cv[0]["mae"] == 0.0 and cv[0]["data_points"] == 3
