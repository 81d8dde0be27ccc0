"""Sales of overlapping periods against direct filtering of made-up lines."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from stockplan.operators import periods as P

LINES = "row_id bigint, sku string, sale_ts timestamp_ntz, units_sold bigint, total decimal(18,2), product_name string"


def _lines(rnd, n, products, days):
    """Few products sell most; there are returns, lines without code or time, and equal revenues."""
    out = []
    for i in range(n):
        ts = dt.datetime(2023, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 86_400 * days))
        if rnd.random() < 0.4:
            ts = ts.replace(hour=0, minute=0, second=0)
        sku = f"S{min(int(rnd.paretovariate(0.7)), products)}"
        out.append((i, None if i % 41 == 0 else sku, None if i % 53 == 0 else ts, rnd.randint(-2, 9),
                    Decimal(rnd.choice([-900, 0, 500, 500, 1200, rnd.randint(1, 4000)])) / 100, f"Name {i % 9}" if i % 4 else None))
    return out


def _periods(rnd, n, days):
    out = []
    for i in range(n):
        start = dt.datetime(2023, 1, 1) + dt.timedelta(seconds=rnd.randint(-86_400 * 5, 86_400 * days), microseconds=i % 3)
        length = rnd.choice([0, 3600, 86_400, 86_400 * 4, 86_400 * 35, 86_400 * rnd.randint(1, days)])
        if i % 3 == 0:
            start = start.replace(hour=0, minute=0, second=0, microsecond=0)
        out.append((i, start, start + dt.timedelta(seconds=length - (i % 20 == 0))))
    return out


@pytest.fixture(scope="module")
def made_up(spark):
    rnd = random.Random(5)
    lines, periods = _lines(rnd, 3000, 400, 300), _periods(rnd, 2500, 300)
    return lines, periods, spark.createDataFrame(lines, LINES), spark.createDataFrame(
        periods, "period_id bigint, start timestamp_ntz, end timestamp_ntz")


def _within(lines, start, end):
    return [x for x in lines if x[2] is not None and start <= x[2] <= end]


def test_totals_equal_direct_filtering(made_up):
    lines, periods, sales, asked = made_up
    got = {r["period_id"]: r for r in P.period_totals(asked, sales).collect()}
    for i, start, end in periods:
        own = _within(lines, start, end)
        if start > end:
            assert i not in got
        else:
            assert (got[i]["units"], got[i]["revenue"], got[i]["lines"]) == (
                sum(x[3] for x in own), sum((x[4] for x in own), Decimal(0)), len(own))


def test_product_counts_equal_direct_counting(made_up, monkeypatch):
    lines, periods, sales, asked = made_up
    want = {i: len({x[1] for x in _within(lines, start, end)} - {None}) for i, start, end in periods if start <= end}
    assert {r["period_id"]: r["products"] for r in P.product_counts(asked, sales).collect()} == want
    monkeypatch.setattr(P, "GRID_PERIODS", 100)  # several grids and passes
    monkeypatch.setattr(P, "GRIDS", 10)
    assert {r["period_id"]: r["products"] for r in P.product_counts(asked, sales).collect()} == want


@pytest.mark.parametrize("depth", [2, 50])
def test_top_products_equal_direct_ranking(made_up, depth):
    lines, periods, sales, asked = made_up
    got = {}
    for r in P.top_products(asked, sales, 5, depth).orderBy("period_id", "rank").collect():
        got.setdefault(r["period_id"], []).append((r["sku"], r["product_name"], r["units"], r["revenue"]))
    for i, start, end in periods:
        own = {}
        for x in _within(lines, start, end):
            if x[1] is not None:
                own.setdefault(x[1], []).append(x)
        best = sorted(own, key=lambda s: (-sum(x[4] for x in own[s]), s))[:5]
        want = [(s, next((x[5] for x in own[s] if x[5]), None), sum(x[3] for x in own[s]), sum(x[4] for x in own[s])) for s in best]
        assert got.get(i, []) == want


def test_few_list_entries_are_looked_up(spark, monkeypatch):
    """With steady best sellers, the totals of most products are never asked for."""
    start = dt.datetime(2023, 1, 1)
    lines = [(m * 1000 + k, f"S{k:03d}", start + dt.timedelta(days=30 * m, hours=k % 24), 1, Decimal(2000 // (k + 1)), "x")
             for m in range(10) for k in range(500)]
    asked = []
    totals = P._totals
    monkeypatch.setattr(P, "_totals", lambda pairs, *rest: asked.append(pairs.count()) or totals(pairs, *rest))
    periods = spark.createDataFrame([(k, start, start + dt.timedelta(days=100 + k)) for k in range(20)],
                                    "period_id bigint, start timestamp_ntz, end timestamp_ntz")
    top = P.top_products(periods, spark.createDataFrame(lines, LINES), 10, 20).where("rank = 10").collect()
    assert len(top) == 20 and all(r["sku"] == "S009" for r in top)
    assert sum(asked) < 20 * 60


def test_no_periods_and_no_sales(made_up):
    _, _, sales, asked = made_up
    for job in (P.period_totals, P.product_counts, P.top_products):
        assert job(asked.limit(0), sales).count() == 0
    assert P.top_products(asked, sales.limit(0)).count() == 0
    assert not np.any([r["products"] for r in P.product_counts(asked, sales.limit(0)).collect()])


def test_product_counts_need_codes_and_times_alone(made_up):
    _, _, sales, asked = made_up
    some = asked.where("period_id < 40")
    assert sorted(P.product_counts(some, sales.select("sku", "sale_ts").distinct()).collect()) == sorted(P.product_counts(some, sales).collect())


def test_running_totals_leave_out_products_that_are_not_asked_for(spark):
    at = dt.datetime(2024, 3, 1)
    lines = spark.createDataFrame([("A", at, at.date(), 1, 2, 1), ("B", at, at.date(), 5, 5, 1)],
                                  "sku string, sale_ts timestamp_ntz, day date, units bigint, revenue bigint, lines bigint")
    points = spark.createDataFrame([("A", at + dt.timedelta(days=1)), ("C", at)], "sku string, t timestamp_ntz")
    before = P.sales_before(points, lines, "sku")
    assert sorted((r["sku"], r["units"], r["lines"]) for r in before.collect()) == [("A", 1, 1), ("C", 0, 0)]
    assert before._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") > 1
