"""Planning jobs on the sample data, against direct computations."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from stockplan.plans import planning, questions
from stockplan.plans.common import SALES_TABLE_KEY, Inputs


@pytest.fixture(scope="module")
def sales(spark, sf0001):
    return Inputs(spark, sf0001).sales.toPandas()


def test_unmatched_sales_codes(spark, sf0001, sales):
    stock = Inputs(spark, sf0001).inventory.toPandas().dropna(subset=["sku"]).sort_values("row_id")
    listed = {}
    for sku in stock["sku"]:
        listed.setdefault(sku.strip().lower(), sku)
    lost = sales[sales["sku"].notna() & ~sales["sku"].isin(set(stock["sku"]))]
    want = {sku: (len(g), g["units_sold"].sum(), g["total"].sum(), listed.get(sku.strip().lower()) if sku.strip() else None)
            for sku, g in lost.groupby("sku")}
    rows = planning.unmatched_sales_codes(spark, sf0001).collect()
    assert {r["sku"]: (r["lines"], r["units"], r["revenue"], r["suggested_sku"]) for r in rows} == want
    assert [r["revenue"] for r in rows] == sorted((r["revenue"] for r in rows), reverse=True)


def test_sales_completeness(spark, sf0001, sales):
    dated = sales.dropna(subset=["sale_ts"])
    totals = dated.groupby(pd.to_datetime(dated["sale_ts"]).dt.to_period("M"))["total"].sum()
    last = {}
    for r in planning.sales_completeness(spark, sf0001).collect():
        last[pd.Period(r["month_end"], "M")] = r["revenue_to_date"]
    assert last == totals.to_dict()


def test_jobs_read_an_already_cleaned_table(spark, sf0001, tmp_path):
    want = sorted(map(tuple, planning.low_rotation(spark, sf0001).collect()), key=str)
    planning.load_invoice_lines(spark, sf0001, str(tmp_path))
    spark.conf.set(SALES_TABLE_KEY, os.path.join(tmp_path, "sales"))
    try:
        assert sorted(map(tuple, planning.low_rotation(spark, sf0001).collect()), key=str) == want
    finally:
        spark.conf.unset(SALES_TABLE_KEY)


def test_every_question_gets_one_answer(spark, sf0001):
    """The combined answers agree with the job of each intent."""
    answers = {r["question_id"]: r for r in questions.answer_questions(spark, sf0001).collect()}
    assert len(answers) == spark.read.parquet(os.path.join(sf0001, "questions.parquet")).count()
    for job in (questions.answer_inventory, questions.answer_risk, questions.answer_forecast, questions.answer_low_rotation):
        rows = {}
        for r in job(spark, sf0001).collect():
            rows[r["question_id"]] = rows.get(r["question_id"], 0) + (r["status"] == "ok")
        assert rows and all(answers[q]["rows"] == n and answers[q]["answer"] for q, n in rows.items())
