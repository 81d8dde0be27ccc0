"""Answers from hand-made tables (questions invented for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from stockplan.operators import answers as A
from stockplan.operators import questions as Q

ASKED = dt.datetime(2024, 4, 17, 10, 0, 0)


def _sales(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        ts = dt.datetime(2023, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 480))
        if i % 50 == 0:
            ts = None
        rows.append((i, f"S{rnd.randint(0, 12)}" if i % 37 else None, ts, rnd.randint(-1, 9),
                     Decimal(rnd.randint(0, 5000)) / 100, f"Name {i % 7}" if i % 5 else None))
    # Lines on month boundaries, where period pieces meet.
    for j, day in enumerate([dt.datetime(2023, 1, 31, 9), dt.datetime(2023, 2, 1, 9), dt.datetime(2023, 2, 28, 9),
                             dt.datetime(2023, 3, 1, 9), dt.datetime(2023, 4, 30, 9), dt.datetime(2023, 5, 31, 9),
                             dt.datetime(2023, 6, 1, 9)]):
        rows.append((1000 + j, "S1", day, 50, Decimal("900.00"), "Boundary"))
    return spark.createDataFrame(rows, "row_id bigint, sku string, sale_ts timestamp_ntz, units_sold bigint, "
                                       "total decimal(18,2), product_name string"), rows


def test_sales_totals_match_direct_filtering(spark):
    sales, rows = _sales(spark)
    texts = ["sales this month", "sales last month", "sales past 90 days", "sales last year", "sales today",
             "detailed sales revenue report from 2/10/2023 to 3/5/2024", "export sales between january and march",
             "sales report 2023", "sales revenue report overall", "sales on 5/5/2023 and sales",
             "detailed sales revenue report from 1/31/2023 to 6/1/2023",
             "export sales revenue report from 2/28/2023 to 3/1/2023", "export sales revenue from 3/1/2023 to 4/30/2023"]
    qs = spark.createDataFrame([(i + 1, t, ASKED) for i, t in enumerate(texts)],
                               "question_id bigint, text string, asked_at timestamp_ntz")
    parsed = Q.annotate_questions(qs).where("intent = 'sales_report'")
    got = {r["question_id"]: r for r in A.answer_sales(parsed, sales).collect()}
    assert len(got) == parsed.count()
    for qid, r in got.items():
        start, end = r["period_start"], r["period_end"]
        if start is None:
            chosen = rows
        else:
            chosen = [x for x in rows if x[2] is not None and start <= x[2] <= end]
        assert r["units"] == sum(x[3] for x in chosen), qid
        assert r["revenue"] == sum((x[4] for x in chosen), Decimal("0.00")), qid
        assert r["status"] == ("ok" if chosen else "no_data")
        if r["export"]:
            assert r["products"] == len({x[1] for x in chosen if x[1] is not None})
        if r["top_products"] is not None:
            per = {}
            for x in chosen:
                if x[1] is not None:
                    per.setdefault(x[1], []).append(x)
            best = sorted(per, key=lambda k: (-sum(x[4] for x in per[k]), k))[:10]
            assert [e["sku"] for e in r["top_products"]] == best
            assert [e["units"] for e in r["top_products"]] == [sum(x[3] for x in per[k]) for k in best]
            assert [e["revenue"] for e in r["top_products"]] == [sum((x[4] for x in per[k]), Decimal("0.00"))
                                                                  for k in best]
            first = min(per[best[0]], key=lambda x: x[0] if x[5] is not None else 10 ** 9)
            assert r["top_products"][0]["product_name"] == (first[5] if any(x[5] for x in per[best[0]]) else None)


def test_lists_use_one_ranking_and_respect_quantity(spark):
    stock = spark.createDataFrame([(i, f"S{i}", f"P{i}", 100 - i, 5, "Adequate") for i in range(30)],
                                  "row_id bigint, sku string, product string, current_stock bigint, "
                                  "minimum_stock bigint, stock_status string")
    qs = spark.createDataFrame([(1, "how many in stock", ASKED), (2, "show 3 items in stock", ASKED),
                                (3, "inventory in stock top 500 items", ASKED)],
                               "question_id bigint, text string, asked_at timestamp_ntz")
    out = A.answer_inventory(Q.annotate_questions(qs), stock).collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r["question_id"], []).append(r)
    assert [r["sku"] for r in by_q[1]] == [f"S{i}" for i in range(29, 19, -1)]
    assert len(by_q[2]) == 3 and len(by_q[3]) == 30
    assert [r["rank"] for r in by_q[3]] == list(range(1, 31))


def test_long_lists_are_ranked_exactly(spark):
    df = spark.range(0, 60000, 1, 7).selectExpr("(id * 7919) % 60000 as v", "concat('item ', id) as name",
                                                "if(id % 3 = 0, 'High', if(id % 3 = 1, 'Low', null)) as level")
    top = A.ranked(df, [df["v"].desc()], 20000).collect()
    assert sorted(r["rank"] for r in top) == list(range(1, 20001))
    assert all(r["rank"] == 60000 - r["v"] for r in top)
    by_level = {}
    for r in A.ranked(df, [df["v"].desc()], 15000, "level").collect():
        by_level.setdefault(r["level"], []).append((r["rank"], -r["v"]))
    for rows in by_level.values():
        assert [r[0] for r in sorted(rows)] == list(range(1, 15001))
        assert sorted(rows) == sorted(rows, key=lambda r: r[1])
    assert set(by_level) == {"High", "Low", None}


def test_twenty_thousand_items_when_asked_for(spark):
    stock = spark.range(0, 25000, 1, 5).selectExpr(
        "id as row_id", "concat('S', id) as sku", "concat('Item ', id) as product", "(id * 31) % 25000 as current_stock",
        "1L as minimum_stock", "'Adequate' as stock_status")
    asked = spark.createDataFrame([(1, "inventory_status", None, None, 20000)],
                                  "question_id long, intent string, sku string, product_name string, quantity long")
    rows = A.answer_inventory(asked, stock).collect()
    assert [r["rank"] for r in rows] == list(range(1, 20001))
    assert [r["current_stock"] for r in rows] == list(range(20000))


def test_period_reports_are_written_per_period(spark):
    import os
    import tempfile

    from stockplan.plans.reporting import write_period_reports

    sales, rows = _sales(spark)
    sales = sales.withColumns({"invoice_id": sales["row_id"] % 40, "customer_id": sales["sku"],
                               "customer_name": sales["sku"]})
    periods = spark.createDataFrame([
        (1, dt.datetime(2023, 1, 31), dt.datetime(2023, 6, 1, 23, 59, 59)),
        (2, dt.datetime(2023, 3, 1, 12), dt.datetime(2023, 3, 1, 18)),
        (3, None, None),
        (4, dt.datetime(2023, 1, 31), dt.datetime(2023, 6, 1, 23, 59, 59)),
    ], "question_id bigint, start timestamp_ntz, end timestamp_ntz")
    base = tempfile.mkdtemp(prefix="stockplan-reports-")
    write_period_reports(spark, sales, periods, base)
    period = {r["question_id"]: r["report_period"] for r in spark.read.parquet(os.path.join(base, "questions")).collect()}
    of_period = {r["report_period"]: r for r in spark.read.parquet(os.path.join(base, "sales_summary")).collect()}
    summary = {q: of_period[p] for q, p in period.items() if p in of_period}
    assert set(period) == {1, 2, 3, 4} and period[1] == period[4]
    for qid, start, end in periods.collect():
        chosen = rows if start is None else [x for x in rows if x[2] is not None and start <= x[2] <= end]
        if not chosen:
            assert qid not in summary
            continue
        assert summary[qid]["units"] == sum(x[3] for x in chosen)
        assert summary[qid]["revenue"] == sum((x[4] for x in chosen), Decimal("0.00"))
    detail = spark.read.parquet(os.path.join(base, "detail"))
    assert detail.where("report_period = 'all'").count() == len(rows)


PARSED = "question_id bigint, intent string, sku string, product_name string, quantity bigint, risk_level string"


def _asked(spark, intent, *rows):
    """Parsed questions, made up for the test."""
    return spark.createDataFrame([(k + 1, intent, *row) for k, row in enumerate(rows)], PARSED)


def _answers(df, *cols):
    return [tuple(r[c] for c in ("question_id", "status", *cols)) for r in df.collect()]


def test_risk_answers(spark):
    rows = spark.createDataFrame(
        [(1, "A", "Steel Bolt", "Low", 9, 1), (2, "C", "Brass Bolt", "High", 1, 8), (3, "B", "Nut", "High", 2, 7),
         (4, "D", "Washer", "Medium", 5, 5), (5, "E", "Bolt", "None", 5, 0)],
        "row_id bigint, sku string, product string, risk string, current_stock bigint, total_demand bigint")
    asked = _asked(spark, "stockout_risk", ("C", None, None, None), (None, "bolt", None, None), (None, "bolt", None, "high"),
                   (None, None, None, None), (None, None, 1, "medium"), ("A", None, None, "high"), (None, "screw", None, None))
    urgent, watch = "recommend immediate replenishment", "recommend monitoring the level"
    assert _answers(A.answer_risk(asked, rows), "rank", "sku", "advice") == [
        (1, "ok", 1, "C", urgent), (2, "ok", 1, "A", watch), (3, "ok", 1, "C", urgent),
        *((4, "ok", k, sku, None) for k, sku in enumerate("BCDAE", 1)), (5, "ok", 1, "D", None),
        (6, "no_data", 1, None, None), (7, "no_data", 1, None, None)]


def test_product_answers(spark):
    products = spark.createDataFrame(
        [(1, "A", "Steel Bolt", 9, 2, None, 40, Decimal("80.00")), (2, "B", "Nut", 3, 1, ASKED, None, None)],
        "row_id bigint, sku string, product string, current_stock bigint, minimum_stock bigint, last_update timestamp_ntz, "
        "total_units_sold bigint, total_sales_value decimal(28,2)")
    asked = _asked(spark, "product_info", ("B", None, None, None), (None, "STEEL", None, None), (None, None, 5, None), ("Z", "nut", None, None))
    assert _answers(A.answer_product(asked, products), "sku", "current_stock", "last_update", "total_units_sold") == [
        (1, "ok", "B", 3, ASKED, None), (2, "ok", "A", 9, None, 40), (3, "no_data", None, None, None, None), (4, "ok", "B", 3, ASKED, None)]


def test_forecast_answers(spark):
    days = [dt.date(2024, 10, 31), dt.date(2024, 11, 30)]
    forecast = spark.createDataFrame([(sku, step + 1, day, 10 * step + n, f"step {step + 1}") for n, sku in enumerate("BAX")
                                      for step, day in enumerate(days)],
                                     "sku string, step int, forecast_date date, forecast_units bigint, forecast_period string")
    inventory = spark.createDataFrame([(1, "A", "Bolt"), (2, "B", "Nut"), (3, "C", "New Nut")], "row_id bigint, sku string, product string")
    asked = _asked(spark, "forecast", ("B", None, None, None), (None, None, 3, None), ("C", None, None, None))
    assert _answers(A.answer_forecast(asked, forecast, inventory), "rank", "sku", "product", "forecast_units") == [
        (1, "ok", 1, "B", "Nut", 0), (2, "ok", 1, "A", "Bolt", 1), (2, "ok", 2, "A", "Bolt", 11), (2, "ok", 3, "B", "Nut", 0),
        (3, "no_data", 1, None, None, None)]


def test_low_rotation_answers(spark):
    slow = spark.createDataFrame([("B", "Nut", 2, "Last 3 months"), ("A", "Bolt", 1, "Last 3 months")],
                                 "sku string, product_name string, units_sold bigint, analysis_period string")
    asked = _asked(spark, "low_rotation", (None, None, 1, None), ("B", None, None, None))
    assert _answers(A.answer_low_rotation(asked, slow), "rank", "sku", "units_sold") == [
        (1, "ok", 1, "A", 1), (2, "ok", 1, "A", 1), (2, "ok", 2, "B", 2)]
    assert _answers(A.answer_low_rotation(asked, slow.limit(0)), "rank", "sku") == [(1, "no_data", 1, None), (2, "no_data", 1, None)]
