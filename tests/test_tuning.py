"""Tuned smoothing weights against plain loops over every weight of the grid."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from stockplan.operators import forecast as fc
from stockplan.operators.tuning import GRID, tuned_forecasts

LAST = dt.date(2024, 6, 30)


def squared_misses(y, start, weights):
    """Sum of squared one-month-ahead misses; `start` is level, slope and seasonal parts, or None for a level alone."""
    a, b, g = weights
    if start is None:
        start, y = (y[0], 0.0, [0.0]), y[1:]
    level, slope, season = start[0], start[1], list(start[2])
    total = 0.0
    for units in y:
        old, before = season.pop(0), level
        total += (units - level - slope - old) ** 2
        season.append(g * (units - level - slope) + (1 - g) * old)
        level = a * (units - old) + (1 - a) * (level + slope)
        slope = b * (level - before) + (1 - b) * slope
    return total


@pytest.fixture(scope="module")
def series(spark):
    rnd = random.Random(5)
    made = {f"R{n}": [rnd.randint(0, 30) + n * (k % 12 == 3) for k in range(n)] for n in (1, 3, 4, 5, 23, 24, 24 + 7, 42)}
    made |= {"ZERO": [0] * 30, "RETURNS": [-3, 5, -8, 2, -1], "TREND": list(range(0, 300, 10)), "twin": made["R42"]}
    rows = [(sku, LAST, len(y), y) for sku, y in made.items()]
    return spark.createDataFrame(rows, "sku string, last_month date, n int, y array<bigint>")


def test_no_weights_of_the_grid_are_better(series):
    starts = {r["sku"]: (r["l0"], r["b0"], r["s0"]) for r in fc.HoltWinters().start(series).where("eligible").collect()}
    months = {r["sku"]: r["y"] for r in series.collect()}
    rows = {r["sku"]: r for r in tuned_forecasts(series).collect()}
    assert rows.keys() == months.keys()
    for sku, r in rows.items():
        y, start = months[sku], starts.get(sku)
        assert r["months"] == len(y)
        if len(y) < 4:
            assert r["alpha"] is r["beta"] is r["gamma"] is r["fit_error"] is r["default_error"] is None
            continue
        assert (r["beta"] is None) == (r["gamma"] is None) == (start is None)
        own = (r["alpha"], r["beta"] or 0.0, r["gamma"] or 0.0)
        assert all(0 <= w <= 1 for w in own)
        assert r["fit_error"] == pytest.approx(squared_misses(y, start, own), abs=1e-5)
        fixed = (0.3, 0.1, 0.1) if start else (0.3, 0.0, 0.0)
        assert r["default_error"] == pytest.approx(squared_misses(y, start, fixed), abs=1e-5)
        every = itertools.product(GRID, GRID, GRID) if start else ((a, 0.0, 0.0) for a in GRID)
        assert r["fit_error"] <= min(squared_misses(y, start, w) for w in every) + 1e-5
    assert rows["twin"][2:] == rows["R42"][2:]
    assert (rows["ZERO"]["alpha"], rows["ZERO"]["forecast_units"]) == (0.3, [0, 0, 0])  # nothing to gain


def test_forecasts_are_those_of_the_models_with_these_weights(series):
    for r in tuned_forecasts(series).collect():
        if r["beta"] is not None:
            model = fc.HoltWinters(smoothing_level=r["alpha"], smoothing_trend=r["beta"], smoothing_seasonal=r["gamma"])
        else:
            model = fc.ExponentialSmoothing(r["alpha"] or 0.3)
        want = fc.forecast(series.where(series.sku == r["sku"]), model).orderBy("step").collect()
        assert r["forecast_units"] == [w["forecast_units"] for w in want]
        assert {r["model"]} == {w["model"] for w in want}


def test_no_series(series):
    assert tuned_forecasts(series.limit(0)).collect() == []
