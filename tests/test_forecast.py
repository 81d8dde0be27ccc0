"""Monthly series and forecast models: worked examples and a brute-force Holt-Winters."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from stockplan.operators import forecast as fc
from stockplan.operators.series import demand_series, monthly_demand, monthly_units

LINES = "row_id bigint, sku string, sale_ts timestamp_ntz, units_sold bigint"


def _lines(spark):
    rows = [
        (1, "GAP", dt.datetime(2023, 1, 5), 10), (2, "GAP", dt.datetime(2023, 2, 5), 20),
        (3, "GAP", dt.datetime(2023, 4, 5), 25), (4, "GAP", dt.datetime(2023, 4, 30, 23, 59), 5),
        (5, "TIE", dt.datetime(2023, 1, 1), 2), (6, "TIE", dt.datetime(2023, 2, 28), 3),
        (7, "RET", dt.datetime(2023, 1, 15), -4),
    ]
    return spark.createDataFrame(rows, LINES)


def _series(spark):
    return demand_series(monthly_units(_lines(spark)))


def test_gap_months_are_zero_and_totals_kept(spark):
    rows = monthly_demand(_lines(spark)).collect()
    gap = sorted((r["month_end"], r["units"]) for r in rows if r["sku"] == "GAP")
    assert gap == [(dt.date(2023, 1, 31), 10), (dt.date(2023, 2, 28), 20), (dt.date(2023, 3, 31), 0),
                   (dt.date(2023, 4, 30), 30)]
    assert sum(r["units"] for r in rows) == 10 + 20 + 30 + 5 - 4


@pytest.mark.parametrize("model,expected", [
    (fc.MovingAverage(), {"GAP": (17, "Moving Average"), "TIE": (2, "Moving Average"), "RET": (-4, "Moving Average")}),
    (fc.ExponentialSmoothing(), {"GAP": (15, "Exponential Smoothing"), "TIE": (2, "Average (fallback)"),
                                 "RET": (-4, "Average (fallback)")}),
    (fc.HoltWinters(), {"GAP": (15, "Average (fallback)"), "TIE": (2, "Average (fallback)"),
                        "RET": (-4, "Average (fallback)")}),
    (fc.Fallback(), {"GAP": (15, "Average (fallback)"), "TIE": (2, "Average (fallback)"),
                     "RET": (-4, "Average (fallback)")}),
])
def test_worked_examples(spark, model, expected):
    rows = fc.forecast(_series(spark), model, 3).collect()
    assert len(rows) == 9
    for r in rows:
        assert (r["forecast_units"], r["model"]) == expected[r["sku"]]


def test_ses_level(spark):
    state = fc.ExponentialSmoothing().fit(_series(spark), 3).where("sku = 'GAP'").first()
    assert state["values"][0] == pytest.approx(15.37)


def test_dates_month_end_and_offset(spark):
    series = _series(spark).where("sku = 'TIE'")
    ends = [r["forecast_date"] for r in fc.forecast(series, fc.MovingAverage(), 3).orderBy("step").collect()]
    assert ends == [dt.date(2023, 3, 31), dt.date(2023, 4, 30), dt.date(2023, 5, 31)]
    offs = fc.forecast(series, fc.MovingAverage(), 3, date_mode="offset").orderBy("step").collect()
    assert [r["forecast_date"] for r in offs] == [dt.date(2023, 3, 28), dt.date(2023, 4, 28), dt.date(2023, 5, 28)]
    assert offs[0]["forecast_period"] == "March 2023"


def _one_series(spark, y, sku="S", last=dt.date(2024, 12, 31)):
    return spark.createDataFrame([(sku, last, len(y), [int(v) for v in y])],
                                 "sku string, last_month date, n int, y array<bigint>")


def test_seasonal_example(spark):
    season = [-10, -8, -6, -4, -2, 0, 0, 2, 4, 6, 8, 10]
    y = [100 + 2 * t + season[(t - 1) % 12] for t in range(1, 25)]
    values = fc.HoltWinters().fit(_one_series(spark, y), 3).first()["values"]
    assert values == pytest.approx([138.406816, 142.588849, 146.705836], abs=1e-6)
    units = [r["forecast_units"] for r in fc.forecast(_one_series(spark, y), fc.HoltWinters(), 3)
             .orderBy("step").collect()]
    assert units == [138, 143, 147]


def holt_winters_plain(y, m, trend, seasonal, a, b, g, horizon=3):
    """Plain-Python Holt-Winters with the same starting heuristic, for comparison."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < (max(2 * m, 10) if seasonal else 10):
        return None
    if ("mul" in (trend, seasonal)) and (y <= 0).any():
        return None
    if seasonal:
        half = m // 2
        k = max(min(5, n // m), math.ceil((10 + 2 * half) / m))
        part = pd.Series(y[:m * k])
        cma = part.rolling(m, center=True).mean()
        if m % 2 == 0:
            cma = cma.shift(-1).rolling(2).mean()
        detr = part - cma if seasonal == "add" else part / cma
        grid = np.full(k * m, np.nan)
        grid[:len(detr)] = detr.values
        s0 = np.nanmean(grid.reshape(k, m).T, axis=1)
        s0 = s0 - s0.mean() if seasonal == "add" else s0 / s0.mean()
        base = cma.dropna().values
    else:
        s0 = np.zeros(0)
        base = y
    slope, intercept = np.polyfit(np.arange(1, 11), base[:10], 1)
    level = intercept
    tr = slope if trend == "add" else (1 + slope / intercept if trend == "mul" else 0.0)
    seas = list(s0)
    for t in range(n):
        prev = level + tr if trend == "add" else (level * tr if trend == "mul" else level)
        old = seas[0] if seasonal else 0.0
        if seasonal == "add":
            new_level = a * (y[t] - old) + (1 - a) * prev
        elif seasonal == "mul":
            new_level = a * (y[t] / old) + (1 - a) * prev
        else:
            new_level = a * y[t] + (1 - a) * prev
        if trend == "add":
            tr = b * (new_level - level) + (1 - b) * tr
        elif trend == "mul":
            tr = b * (new_level / level) + (1 - b) * tr
        if seasonal == "add":
            seas = seas[1:] + [g * (y[t] - prev) + (1 - g) * old]
        elif seasonal == "mul":
            seas = seas[1:] + [g * (y[t] / prev) + (1 - g) * old]
        level = new_level
    out = []
    for h in range(1, horizon + 1):
        v = level + h * tr if trend == "add" else (level * tr ** h if trend == "mul" else level)
        if seasonal == "add":
            v += seas[(h - 1) % m]
        elif seasonal == "mul":
            v *= seas[(h - 1) % m]
        out.append(max(0.0, v))
    return out


@pytest.mark.parametrize("trend,seasonal", [("add", "add"), ("add", "mul"), (None, "add"), ("mul", "mul"),
                                            ("add", None)])
@pytest.mark.parametrize("n", [24, 31, 45, 70])
def test_holt_winters_matches_plain_python(spark, trend, seasonal, n):
    rnd = random.Random(n * 7 + len(str(trend)) + len(str(seasonal)))
    y = [max(1, int(40 + 10 * math.sin(t / 1.9) + rnd.randint(-6, 12) + 0.3 * t)) for t in range(n)]
    model = fc.HoltWinters(trend=trend, seasonal=seasonal, smoothing_level=0.3, smoothing_trend=0.1,
                           smoothing_seasonal=0.2)
    state = model.fit(_one_series(spark, y), 3).first()
    expected = holt_winters_plain(y, 12, trend, seasonal, 0.3, 0.1, 0.2)
    assert state["fitted"] is True
    assert state["values"] == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_multiplicative_needs_positive_series(spark):
    y = [5, 0] + [7] * 30
    state = fc.HoltWinters(trend="add", seasonal="mul").fit(_one_series(spark, y), 3).first()
    assert state["fitted"] is False and state["model"] == "Average (fallback)"
    assert state["values"] == pytest.approx([sum(y) / len(y)] * 3)


def test_custom_model_and_failures_fall_back(spark):
    def last_value(y, steps):
        if y[-1] < 0:
            raise ValueError("negative")
        return [float(y[-1])] * steps

    rows = fc.forecast(_series(spark), fc.CustomModel(last_value, "Last Value"), 2).collect()
    got = {(r["sku"], r["step"]): (r["forecast_units"], r["model"]) for r in rows}
    assert got[("GAP", 1)] == (30, "Last Value")
    assert got[("RET", 2)] == (-4, "Average (fallback)")


def test_grid_and_model_info(spark):
    grid = [{"model_id": 1, "model_type": "Moving Average", "window_size": 2},
            {"model_id": 2, "model_type": "Exponential Smoothing", "smoothing_level": 0.5},
            {"model_id": 3, "model_type": "Holt-Winters", "smoothing_level": 0.3, "smoothing_trend": 0.1,
             "smoothing_seasonal": 0.1, "seasonal_periods": 12, "trend": "add", "seasonal": "add"}]
    series = _series(spark)
    rows = fc.forecast_grid(series, grid, 3).collect()
    assert len(rows) == 3 * 3 * 3
    info = {r["model_id"]: (r["products"], r["products_fitted"]) for r in fc.model_info(fc.fit_grid(series, grid),
                                                                                         grid).collect()}
    assert info == {1: (3, 3), 2: (3, 1), 3: (3, 0)}


def test_short_series_fall_back_without_a_season_too(spark):
    """Two whole seasons of months are needed whether or not the model has a season."""
    for seasonal in (None, "add"):
        assert fc.HoltWinters(seasonal=seasonal).min_months == 24
