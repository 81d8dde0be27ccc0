"""Backtest jobs against direct computations from their own published parts."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from stockplan.plans import backtesting


@pytest.fixture(scope="module")
def run(spark, sf0001, tmp_path_factory):
    """Written tables of one backtest, and the pairs by model and product."""
    out = str(tmp_path_factory.mktemp("backtest"))
    best = {r["sku"]: r for r in backtesting.backtest_run(spark, sf0001, out_dir=out).collect()}
    errors = defaultdict(list)
    for r in spark.read.parquet(os.path.join(out, "pairs")).collect():
        assert r["error"] == r["forecast_units"] - r["actual_units"]
        errors[r["model_id"], r["sku"]].append(r["error"])
    return out, best, errors


def test_best_model_has_the_lowest_error(run):
    _, best, errors = run
    mae = defaultdict(dict)
    for (model, sku), e in errors.items():
        mae[sku][model] = sum(map(abs, e)) / len(e)
    assert {s: r["best_model_id"] for s, r in best.items()} == {
        s: min(m, key=lambda k: (m[k], k)) for s, m in mae.items()}


def test_summary_averages_the_folds(spark, sf0001, run):
    folds = defaultdict(list)
    for r in backtesting.cross_validate(spark, sf0001).collect():
        folds[r["model_id"]].append(r["mae"])
    for r in backtesting.cv_summary(spark, sf0001).collect():
        assert r["avg_mae"] == pytest.approx(sum(folds[r["model_id"]]) / len(folds[r["model_id"]]))
        assert r["num_folds"] == len(folds[r["model_id"]]) > 0
