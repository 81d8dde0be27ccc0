"""Question parsing and product lookup on hand-made questions (invented for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from stockplan.operators import questions as Q

ASKED = dt.datetime(2024, 4, 17, 10, 0, 0)


def _annotate(spark, texts):
    rows = [(i + 1, t, ASKED) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "question_id bigint, text string, asked_at timestamp_ntz")
    return {r["question_id"]: r for r in Q.annotate_questions(df).collect()}


def test_worked_questions(spark):
    texts = ["How many units of SKU: A100 are in stock?", "Show top 5 high risk stockout items",
             "Detailed sales revenue report for March 2024", "Export sales revenue last month",
             "Tell me about product B200", "Forecast demand for the blue anvil", "List 3 slow moving or obsolete goods",
             "sales report", "", None]
    r = _annotate(spark, texts)
    assert (r[1]["intent"], r[1]["confidence"], r[1]["sku"]) == ("inventory_status", pytest.approx(3 / 9), "A100")
    assert (r[2]["intent"], r[2]["confidence"], r[2]["sku"], r[2]["quantity"], r[2]["risk_level"]) == \
        ("stockout_risk", pytest.approx(2 / 9), None, 5, "high")
    assert (r[3]["intent"], r[3]["confidence"], r[3]["report_type"]) == ("sales_report", pytest.approx(4 / 11),
                                                                        "detailed")
    assert r[3]["date_range"]["start"] == dt.datetime(2024, 3, 1)
    assert r[3]["date_range"]["end"] == dt.datetime(2024, 3, 31, 23, 59, 59)
    assert r[3]["product_name"] == "March 2024"
    assert (r[4]["intent"], r[4]["report_type"]) == ("sales_report", "excel")
    assert r[4]["time_frame"]["name"] == "last month"
    assert r[4]["time_frame"]["start"] == dt.datetime(2024, 3, 1) and r[4]["time_frame"]["end"] == ASKED
    assert (r[5]["intent"], r[5]["sku"]) == ("product_info", "B200")
    assert (r[6]["intent"], r[6]["sku"], r[6]["product_name"]) == ("forecast", None, "Blue Anvil")
    assert (r[7]["intent"], r[7]["quantity"]) == ("low_rotation", 3)
    assert (r[8]["intent"], r[8]["confidence"]) == ("unknown", 0.0)
    for q in (9, 10):
        assert (r[q]["intent"], r[q]["confidence"], r[q]["sku"], r[q]["time_frame"]) == ("unknown", 0.0, None, None)
    assert r[1]["risk_level"] is None and r[1]["report_type"] is None


def test_normalize_laws(spark):
    from pyspark.sql import functions as F
    from stockplan.functions.text import normalize_text
    df = spark.createDataFrame([("  ¿Cuántas  UNIDADES de KT-0000001, quedan?? 50% / día. ",), (None,)], "t string")
    once = df.select(normalize_text("t").alias("n"), normalize_text(F.upper("t")).alias("u"))
    rows = once.select("n", "u", normalize_text("n").alias("nn")).collect()
    assert rows[0]["n"] == "cuántas unidades de kt-0000001 quedan 50% / día."
    assert rows[0]["n"] == rows[0]["nn"] == rows[0]["u"]
    assert rows[1]["n"] is None


@pytest.mark.parametrize("phrase,start", [
    ("today", dt.datetime(2024, 4, 17)), ("yesterday", dt.datetime(2024, 4, 16, 10)),
    ("this week", dt.datetime(2024, 4, 15)), ("last week", dt.datetime(2024, 4, 10, 10)),
    ("this month", dt.datetime(2024, 4, 1)), ("this year", dt.datetime(2024, 1, 1)),
    ("last year", dt.datetime(2023, 1, 1)), ("past 90 days", dt.datetime(2024, 1, 18, 10)),
    ("past quarter", dt.datetime(2024, 1, 1)), ("past 6 months", dt.datetime(2023, 10, 1)),
])
def test_time_frames(spark, phrase, start):
    r = _annotate(spark, [f"sales {phrase} please"])[1]
    assert r["time_frame"]["name"] == phrase and r["time_frame"]["start"] == start and r["time_frame"]["end"] == ASKED


@pytest.mark.parametrize("text,start,end", [
    ("sales from 1/15/2024 to 2/3/2024", dt.datetime(2024, 1, 15), dt.datetime(2024, 2, 3, 23, 59, 59)),
    ("sales on 2/30/2024 and 3/1/2024", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 23, 59, 59)),
    ("sales jan 2023 to sept 2023", dt.datetime(2023, 1, 1), dt.datetime(2023, 9, 30, 23, 59, 59)),
    ("sales between march and may", dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 31, 23, 59, 59)),
    ("sales between november and february", dt.datetime(2024, 11, 1), dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("sales between early may of 2022 and june", dt.datetime(2022, 5, 1), dt.datetime(2024, 6, 30, 23, 59, 59)),
    ("sales in 2022", dt.datetime(2022, 1, 1), dt.datetime(2022, 12, 31, 23, 59, 59)),
])
def test_date_ranges(spark, text, start, end):
    r = _annotate(spark, [text])[1]
    assert (r["date_range"]["start"], r["date_range"]["end"]) == (start, end)


def test_quantity_and_sku_rules(spark):
    r = _annotate(spark, ["top 0 sellers", "show 12 items", "list 99999999999999999999 things",
                          "what about kt-0000163 today", "sku please", "item 7 and item abc"])
    assert [r[i]["quantity"] for i in (1, 2, 3)] == [None, 12, None]
    assert r[4]["sku"] == "KT-0000163"
    assert r[5]["sku"] == "PLEASE"
    assert r[6]["sku"] == "7"


def test_lookup_by_code_then_name_matches_brute_force(spark):
    inventory = spark.createDataFrame([
        (10, "A1", "Blue Anvil 2 kg"), (11, "B2", "Red Anvil"), (5, "C3", "blue anvil small"), (12, "D4", None),
        (13, "E5", "Ax"),
    ], "row_id bigint, sku string, product string")
    asked = spark.createDataFrame([
        (1, "A1", None), (2, "ZZ9", "Blue Anvil"), (3, None, "Anvil"), (4, None, "x"), (5, None, "nothing"),
        (6, None, "ax"), (7, None, None),
    ], "question_id bigint, sku string, product_name string")
    got = {r["question_id"]: (r["match"], r["row_id"]) for r in Q.lookup_items(asked, inventory).collect()}
    items = [(10, "A1", "Blue Anvil 2 kg"), (11, "B2", "Red Anvil"), (5, "C3", "blue anvil small"),
             (12, "D4", None), (13, "E5", "Ax")]
    for qid, sku, name in asked.collect():
        if sku is None and name is None:
            assert qid not in got
            continue
        exact = [i for i in items if sku is not None and i[1] == sku]
        named = sorted(i[0] for i in items if name and i[2] and name.lower() in i[2].lower())
        want = ("sku", exact[0][0]) if exact else (("name", named[0]) if named else (None, None))
        assert got[qid] == want, qid


def test_lookup_with_many_questions_for_one_common_name(spark):
    """Items share their names and most names share the asked word."""
    items = [(i, f"S{i}", f"Anvil {i % 40}" if i % 3 else f"steel anvil {i % 7}") for i in range(400, 0, -1)]
    names = ["anvil"] * 200 + ["ANVIL 1", "steel", "l 3", "il 39", "anvils"]
    got = {r["question_id"]: r["row_id"] for r in Q.lookup_items(
        spark.createDataFrame([(q, None, n) for q, n in enumerate(names)], "question_id bigint, sku string, product_name string"),
        spark.createDataFrame(items, "row_id bigint, sku string, product string")).collect()}
    assert got == {q: min((i for i, _, p in items if n.lower() in p.lower()), default=None) for q, n in enumerate(names)}


def test_months_between_end_at_word_boundaries(spark):
    """Made-up questions; the full stop is no part of the month."""
    texts = ["sales between january and march.", "sales between late Jan. 2023 and sept", "sales between janitors and march"]
    qs = spark.createDataFrame([(i, t, dt.datetime(2024, 4, 1)) for i, t in enumerate(texts)],
                               "question_id bigint, text string, asked_at timestamp_ntz")
    got = [r["date_range"] for r in Q.annotate_questions(qs).orderBy("question_id").collect()]
    assert [r and tuple(r) for r in got] == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 31, 23, 59, 59)), (dt.datetime(2023, 1, 1), dt.datetime(2024, 9, 30, 23, 59, 59)), None]
