"""Loading jobs on small sheets that the tests write."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import os
import re

import pytest

from stockplan.operators import risk
from stockplan.plans import planning, questions, reporting
from stockplan.plans.common import Inputs

LINES = ("row_no bigint, product_code string, units_sold string, sale_date string, invoice_id string, total string, "
         "loaded_at timestamp_ntz")
LOADED = dt.datetime(2024, 3, 10, 8)


def test_quarantine_splits_the_lines(spark, tmp_path):
    good = (1, "A", "-2.5", "2024-03-09", "7", "3.10", LOADED)
    rows = [good, good, (2, " ", "x", "N/A", "INV-1", "$3", LOADED), (3, None, None, None, None, None, LOADED),
            (4, "A", "1", "2024-10-03", "7", "1", LOADED), (4, "A", "1", "2024-10-03", "7", "1", LOADED)]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    bad = planning.quarantine_invoice_lines(spark, str(tmp_path), str(tmp_path / "out")).collect()
    unread = ["code", "units", "date", "invoice", "total"]
    assert [(r["row_id"], r["reasons"]) for r in bad] == [(2, unread), (3, unread), (4, ["future date"])]
    assert bad[0]["total"] == "$3"
    kept = spark.read.parquet(str(tmp_path / "out" / "sales")).collect()
    assert [(r["row_id"], r["units_sold"]) for r in kept] == [(1, -2)]


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_csv_exports_with_differing_headers(spark, tmp_path):
    name = ' "Été", 5 m\nlong\r\n '
    write_csv(str(tmp_path / "in/2022/a.csv"), ["row_no", "product_code", "units_sold", "sale_date", "invoice_id", "product_name"],
              [[1, "A", "2", "2022-01-31", "7", name], [2, "A", "3", "2022-03-01", "8", ""]])
    write_csv(str(tmp_path / "in/2024/b.csv"), [" customer_id ", " invoice_id ", " sale_date ", " units_sold ", " product_code ", " row_no "],
              [["C1", "9", "2024-01-01", "4", "B", 3]])
    rows = planning.load_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("row_id").collect()
    assert [(r["row_id"], r["sku"], r["units_sold"], r["invoice_id"], r["product_name"], r["customer_id"]) for r in rows] == [
        (1, "A", 2, 7, name, None), (2, "A", 3, 8, None, None), (3, "B", 4, 9, None, "C1")]
    demand = spark.read.parquet(str(tmp_path / "out/monthly_demand")).orderBy("sku", "month_end").collect()
    assert [(r["sku"], r["units"]) for r in demand] == [("A", 2), ("A", 0), ("A", 3), ("B", 4)]


def test_csv_export_without_a_required_header_writes_nothing(spark, tmp_path):
    write_csv(str(tmp_path / "in/a.csv"), ["product_code", "units_sold", "sale_date", "invoice_id"], [["A", 1, "2024-01-01", 1]])
    write_csv(str(tmp_path / "in/b.csv"), ["product_code", "units_sold", "invoice_id"], [["A", 1, 1]])
    with pytest.raises(ValueError, match="sale_date"):
        planning.load_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_risk_outcomes(spark):
    rows = spark.createDataFrame([("A", "High", 3.0), ("B", "Low", 999.0), (None, "Low", 1.0)],
                                 "sku string, risk string, days_until_stockout double")
    day = lambda n: dt.datetime(2024, 10, 1) + dt.timedelta(days=n)
    edits = spark.createDataFrame(
        [(1, "A", "4", day(0)), (2, "A", "0", day(1.5)), (2, "A", "0", day(1.5)), (3, "A", "-1", day(9)),
         (4, "A", "n/a", day(2)), (5, "A", None, day(2)), (6, "A", "-9", day(90)), (7, None, "0", day(1)),
         (8, "X", "0", day(1)), (9, "B", "7", day(-1))],
        "change_id bigint, sku string, current_stock string, changed_at timestamp_ntz")
    got = {r["sku"]: (r["counts"], r["lowest_stock"], r["days_to_zero"])
           for r in risk.risk_outcomes(rows, edits, "2024-10-01 00:00:00").collect()}
    assert got == {"A": (3, -1, 1.5), "B": (0, None, None), None: (0, None, None)}


def test_questions_are_answered_from_exports(spark, tmp_path):
    """Made-up exports: the first row of a code counts, by file name and then from top to bottom."""
    header = [" SKU", "Product", "Minimum Stock", "Current Stock ", "Last Update Date", "Notes"]
    write_csv(str(tmp_path / "stock/b.csv"), header, [["KT-1", "late", 1, 9, "2024-01-01", ""], ["KT-2", "B", 1, 4, "", " x "]])
    write_csv(str(tmp_path / "stock/a.csv"), header, [["KT-1", "Déjà, \"vu\"\nlong", 1, 5, "2024-01-01", ""], ["KT-1", "later", 1, 7, "", ""]] * 9)
    write_csv(str(tmp_path / "log/a.csv"), ["asked_at", "text", "question_id"],
              [["2024-07-01 10:00:00.123456", "how many units of KT-1 are in stock?", 1], ["2024-07-01 10:00:00", "inventory in stock", 2]])
    got = questions.answer_from_exports(spark, str(tmp_path / "stock"), str(tmp_path / "log"), "made_up", str(tmp_path / "out"))
    assert [(r["question_id"], r["rank"], r["sku"], r["product"], r["current_stock"]) for r in got.collect()] == [
        (1, 1, "KT-1", 'Déjà, "vu"\nlong', 5), (2, 1, "KT-2", "B", 4), (2, 2, "KT-1", 'Déjà, "vu"\nlong', 5)]
    assert spark.table("made_up_questions").where("question_id = 1").first()["asked_at"].microsecond == 123456
    write_csv(str(tmp_path / "log/b.csv"), ["asked_at", "question_id"], [["2024-07-01", 3]])
    with pytest.raises(ValueError, match="b.csv.*text"):
        questions.answer_from_exports(spark, str(tmp_path / "stock"), str(tmp_path / "log"), "missing", str(tmp_path / "none"))
    assert not (tmp_path / "none").exists() and not spark.catalog.tableExists("missing_inventory")


def test_kept_sales_hold_only_the_columns_asked_for(spark, tmp_path):
    rows = [(1, "A", "2", "2024-03-09", "7", "3.10", LOADED)] * 2 + [(2, "B", "1", "N/A", "8", "1", LOADED)]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    inputs = Inputs(spark, str(tmp_path))
    inputs.keep_sales("row_id", "units_sold")
    assert inputs.sales.columns == ["row_id", "units_sold"]
    assert sorted(tuple(r) for r in inputs.sales.collect()) == [(1, 2), (2, 1)]


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_date_texts_are_read_once_by_a_filter_on_the_sale_time(spark, tmp_path):
    dates = ["2024-03-09", "10/3/2024", "March 11, 2024", "2024-04-01", "N/A", None]
    rows = [(k, "A", "1", text, "7", "1", LOADED) for k, text in enumerate(dates)]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    inp = Inputs(spark, str(tmp_path))
    sold = inp.history("2024-04-01 00:00:00", "2024-03-10 00:00:00")
    between = inp.lines_between("2024-03-10 00:00:00", "2024-04-01 00:00:00")
    assert sorted(r["row_id"] for r in sold.collect()) == [1, 2]
    assert sorted(r["row_id"] for r in between.collect()) == [1, 2, 3]
    assert sorted(r["row_id"] for r in inp.lines_between(None, None).collect()) == [0, 1, 2, 3, 4, 5]
    for lines in (sold, between):
        assert optimized(lines.select("row_id", "sale_ts")).count("MMMM d, yyyy") == 1


def test_summary_looks_for_copies_with_the_summed_columns_only(spark, tmp_path):
    rows = [(1, "A", "2", "2024-03-09", "7", "3.10", LOADED), (2, "B", "1", "N/A", "7", "1", LOADED), (3, "B", "5", None, "x", None, LOADED)]
    spark.createDataFrame([*rows, rows[0]], LINES).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    summary = reporting.sales_summary(spark, str(tmp_path))
    day = dt.datetime(2024, 3, 9)
    assert [tuple(r) for r in summary.collect()] == [(1, 8, decimal.Decimal("4.10"), 4.1, day, day)]
    by_line = re.findall(r"Aggregate \[row_id#\d+L\], \[(.*)\]", optimized(summary))
    assert len(by_line) == 1 and "invoice_id" not in by_line[0] and "sale_ts" not in by_line[0]
