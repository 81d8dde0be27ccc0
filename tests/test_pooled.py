"""The pooled demand model: its examples against plain Python, its learning on made-up products."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from stockplan.operators import pooled
from stockplan.plans import backtesting

JUNE = dt.date(2024, 6, 30)
SERIES = "sku string, last_month date, y array<bigint>"


def plain_features(y, step):
    """What the months `y` say about the month `step` after them."""
    mean = lambda part: sum(part) / len(part)
    ago = len(y) + step - 13  # position of the same month a year earlier
    year_ago = y[ago] if ago >= 0 else mean(y[-12:])
    around = mean(y[ago - 1:ago + 2]) if ago >= 1 else year_ago
    return [1.0, y[-1], mean(y[-3:]), mean(y[-6:]), mean(y[-12:]), year_ago, around]


def test_examples_equal_plain_python(spark):
    rnd = random.Random(3)
    made = {n: [rnd.randint(-2, 40) for _ in range(n)] for n in (1, 2, 12, 13, 14, 30)}
    series = spark.createDataFrame([(str(n), dt.date(2024, 4, 30), y) for n, y in made.items()], SERIES)
    known = pooled.known_months(series, F.lit(JUNE))
    want = []
    for y in made.values():
        y = y + [0, 0]  # nothing was sold in May and June
        want += [(step, *plain_features(y[:k], step), y[k + step - 1])
                 for k in range(1, len(y)) for step in (1, 2, 3) if k + step <= len(y)]
    got = sorted(map(tuple, pooled.examples(known).collect()))
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want)):
        assert a == pytest.approx(b)


def test_learns_the_rule_that_all_products_follow(spark):
    """Made-up products that halve their sales each month, but for one wild month that must not matter."""
    rows = [(f"P{k}", JUNE, [k * 2 ** (9 - m) for m in range(9)]) for k in range(1, 40)]
    rows[6][2][4] = 9000
    known = pooled.known_months(spark.createDataFrame(rows, SERIES), F.lit(JUNE))
    got = pooled.predict(known, pooled.train(known), F.lit(JUNE)).where("sku = 'P32'").collect()
    assert {r["forecast_date"]: r["forecast_units"] for r in got} == {
        dt.date(2024, 7, 31): 32, dt.date(2024, 8, 31): 16, dt.date(2024, 9, 30): 8}


def test_nothing_to_learn_from(spark):
    known = pooled.known_months(spark.createDataFrame([("A", JUNE, [5])], SERIES), F.lit(JUNE))
    models = pooled.train(known)
    assert models.collect() == pooled.predict(known, models, F.lit(JUNE)).collect() == []


def test_job_beats_the_moving_average_from_its_written_model(spark, sf001, tmp_path):
    rows = backtesting.train_pooled_forecast(spark, sf001, out_dir=str(tmp_path)).collect()
    pairs = {(r["sku"], r["forecast_date"]): r for r in backtesting.match_actuals(spark, sf001).collect()}
    assert len(rows) == len(pairs)
    for r in rows:
        pair = pairs[r["sku"], r["forecast_date"]]
        assert (r["baseline_units"], r["actual_units"]) == (pair["forecast_units"], pair["actual_units"])
        assert r["forecast_units"] >= 0
    mae = spark.read.parquet(os.path.join(tmp_path, "accuracy")).first()
    for kind in ("forecast", "baseline"):
        assert mae[f"{kind}_mae"] == pytest.approx(sum(abs(r[f"{kind}_units"] - r["actual_units"]) for r in rows) / len(rows))
    assert mae["forecast_mae"] < 0.95 * mae["baseline_mae"]
