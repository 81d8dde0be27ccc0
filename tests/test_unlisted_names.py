"""Questions about products that the stock sheet does not list (questions and tables made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockplan.plans import questions

ASKED = dt.datetime(2024, 4, 17, 10, 0, 0)
TEXTS = ["Inventory stock for Label Tape", "Stockout risk for Label Tape", "Forecast demand for Label Tape", "Product details for Label Tape"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("unlisted"))
    tables = {
        "questions": ([(k, text, ASKED) for k, text in enumerate(TEXTS, 1)], "question_id bigint, text string, asked_at timestamp_ntz"),
        "stock_sheet": ([(1, "KT-0000001", "Steel Bolt", "9", "2", "2024-03-01"), (2, "KT-0000002", "Brass Nut", "4", "5", "2024-03-02")],
                        "row_no bigint, sku string, product string, current_stock string, minimum_stock string, last_update_date string"),
        "invoice_lines": ([(1, "KT-0000001", "2", "2024-08-01", "1", "5.00", ASKED)],
                          "row_no bigint, product_code string, units_sold string, sale_date string, invoice_id string, total string, "
                          "loaded_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.mark.parametrize("job, asked", [
    ("answer_questions", [1, 2, 3, 4]),
    ("question_answering_run", [1, 2, 3, 4]),
    ("answer_forecast", [3]),
    ("answer_inventory", [1]),
    ("answer_product", [4]),
])
def test_no_answer_is_found(spark, folder, job, asked):
    rows = getattr(questions, job)(spark, folder).collect()
    assert [(r["question_id"], r["status"]) for r in rows] == [(k, "no_data") for k in asked]


def test_no_answer_is_found_in_exports(spark, folder, tmp_path):
    for name in ("stock_sheet", "questions"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).write.csv(str(tmp_path / name), header=True)
    rows = questions.answer_from_exports(spark, str(tmp_path / "stock_sheet"), str(tmp_path / "questions")).collect()
    assert [(r["question_id"], r["status"]) for r in rows] == [(1, "no_data")]


def test_no_product_is_found(spark, folder):
    rows = questions.lookup_product(spark, folder).collect()
    assert [(r["question_id"], r["match"], r["row_id"]) for r in rows] == [(k, None, None) for k in (1, 2, 3, 4)]
