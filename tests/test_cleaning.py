"""Cleaning of raw sheets: numbers, dates, first row per SKU, copies of lines."""

from __future__ import annotations

import datetime as dt

import pytest

from stockplan.operators import clean

INVENTORY_COLS = "row_no bigint, sku string, product string, current_stock string, minimum_stock string, " \
                 "last_update_date string, location string, notes string"


def test_inventory_rows_are_typed_and_deduplicated(spark):
    raw = spark.createDataFrame([
        (1, "A100", "Anvil", "12.9", "5", "2023-01-31", "L1", None),
        (2, "A100", "Anvil again", "99", "9", "2023-02-01", "L2", None),
        (3, "B200", "Bolt", "1,200", "", "01/31/2023", None, "x"),
        (4, "300", "Cap", "-3.7", "1e2", "03/04/2023", None, None),
        (5, "D400", "Drill", "5d", "NaN", "31/02/2023", None, None),
        (6, "E500", "Elbow", "7", "$5", "January 31, 2023", None, None),
    ], INVENTORY_COLS)
    rows = {r["row_id"]: r for r in clean.clean_inventory(raw).collect()}
    assert sorted(rows) == [1, 3, 4, 5, 6]
    got = {k: (r["current_stock"], r["minimum_stock"], r["last_update"]) for k, r in rows.items()}
    assert got[1] == (12, 5, dt.datetime(2023, 1, 31))
    assert got[3] == (0, 0, dt.datetime(2023, 1, 31))
    assert got[4] == (-3, 100, dt.datetime(2023, 4, 3))
    assert got[5] == (0, 0, None)
    assert got[6] == (7, 0, dt.datetime(2023, 1, 31))
    assert rows[1]["location"] == "L1" and rows[3]["notes"] == "x"


def test_cleaning_counts(spark):
    inv = spark.createDataFrame([
        (1, "A", "p", "1", "1", "2023-01-01", None, None), (2, "A", "p", "1", "1", "x", None, None),
        (3, None, "p", "1", "1", "bad", None, None), (4, None, "q", "1", "1", "2023-01-01", None, None),
    ], INVENTORY_COLS)
    sales = spark.createDataFrame([
        (1, "A", "1", "2023-01-01", "1"), (1, "A", "1", "2023-01-01", "1"), (2, "B", "2", "junk", "2"),
    ], "row_no bigint, product_code string, units_sold string, sale_date string, invoice_id string")
    counts = {r["source"]: r.asDict() for r in clean.cleaning_counts(inv, sales).collect()}
    assert counts["inventory"] == {"source": "inventory", "raw_rows": 4, "rows_kept": 2, "duplicate_rows": 2,
                                   "unparsed_dates": 1}
    assert counts["sales"] == {"source": "sales", "raw_rows": 3, "rows_kept": 2, "duplicate_rows": 1,
                               "unparsed_dates": 1}


@pytest.mark.parametrize("text,expected", [
    ("2024-01-31", dt.datetime(2024, 1, 31)), ("31/01/2024", dt.datetime(2024, 1, 31)),
    ("01/31/2024", dt.datetime(2024, 1, 31)), ("1/31/2024", dt.datetime(2024, 1, 31)),
    ("31-01-2024", dt.datetime(2024, 1, 31)), ("2024/01/31", dt.datetime(2024, 1, 31)),
    ("31.01.2024", dt.datetime(2024, 1, 31)), ("January 31, 2024", dt.datetime(2024, 1, 31)),
    ("31 January 2024", dt.datetime(2024, 1, 31)), ("2024-01-31 14:05:09", dt.datetime(2024, 1, 31, 14, 5, 9)),
    ("03/04/2023", dt.datetime(2023, 4, 3)), ("  2024-1-5  ", dt.datetime(2024, 1, 5)),
    ("N/A", None), ("31/02/2023", None), ("2204-03-11", dt.datetime(2204, 3, 11)), (None, None), ("", None),
    ("2024-02-29", dt.datetime(2024, 2, 29)), ("2023-02-29", None), ("2024-13-01", None),
])
def test_date_formats(spark, text, expected):
    from stockplan.functions.parsing import parse_timestamp
    got = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t").alias("d")).first()["d"]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("12.9", 12), ("-3.7", -3), ("1e2", 100), ("5e1", 50), (" 40 ", 40), ("1,230", 0), ("$5", 0), ("5d", 0),
    ("NaN", 0), ("inf", 0), (None, 0), ("", 0), ("+7", 7), (".5", 0), ("5.", 5),
])
def test_numbers(spark, text, expected):
    from stockplan.functions.parsing import coerce_long
    got = spark.createDataFrame([(text,)], "t string").select(coerce_long("t").alias("n")).first()["n"]
    assert got == expected


def test_sales_copies_count_once_and_calendar(spark):
    raw = spark.createDataFrame([
        (1, "A", "2", "2023-01-01", "INV-1", "$3.50", "3.25"),
        (1, "A", "2", "2023-01-01", "INV-1", "$3.50", "3.25"),
        (2, "B", "-1", "2023-01-02", "7", "1.00", "1.00"),
    ], "row_no bigint, product_code string, units_sold string, sale_date string, invoice_id string, "
       "gross_value string, total string")
    rows = sorted(clean.clean_sales(raw).collect(), key=lambda r: r["row_id"])
    assert [r["row_id"] for r in rows] == [1, 2]
    assert rows[0]["invoice_id"] is None and rows[1]["invoice_id"] == 7
    assert float(rows[0]["gross_value"]) == 0.0 and float(rows[0]["total"]) == 3.25
    assert (rows[0]["year"], rows[0]["month"], rows[0]["week"]) == (2023, 1, 52)
    assert rows[1]["units_sold"] == -1


def test_missing_headers_are_all_named(spark):
    raw = spark.createDataFrame([(1, "A")], "row_no bigint, product_code string")
    with pytest.raises(ValueError) as err:
        clean.clean_sales(raw)
    assert "units_sold" in str(err.value) and "sale_date" in str(err.value) and "invoice_id" in str(err.value)


def test_padded_headers_are_trimmed(spark):
    raw = spark.createDataFrame([(1, "A", "p", "1", "2", "2023-01-01")],
                                "row_no bigint, ` sku` string, `product ` string, current_stock string, "
                                "minimum_stock string, last_update_date string")
    row = clean.clean_inventory(raw).first()
    assert (row["sku"], row["current_stock"], row["minimum_stock"]) == ("A", 1, 2)


def test_filter_sales_bounds_are_inclusive(spark):
    sales = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 31, 23, 59, 59)),
                                   (3, dt.datetime(2024, 2, 1)), (4, None)],
                                  "row_id bigint, sale_ts timestamp_ntz")
    got = clean.filter_sales(sales, "2024-01-01 00:00:00", "2024-01-31 23:59:59").select("row_id").collect()
    assert sorted(r[0] for r in got) == [1, 2]
    assert clean.filter_sales(sales).count() == 4


def test_numbers_are_cut_not_rounded_and_seconds_end_at_59(spark):
    from stockplan.functions.parsing import coerce_long, parse_timestamp

    texts = ["0.99999999999", "-7.99999999999", ".5", "12.", "5e1", "-.9", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_long("t").alias("n")).collect()
    assert [r["n"] for r in rows] == [0, -7, 0, 12, 50, 0, 0]
    times = spark.createDataFrame([("2024-01-31 14:05:60",), ("2024-01-31 14:05:59",)], "t string")
    assert [r["t"] for r in times.select(parse_timestamp("t").alias("t")).collect()] == [
        None, dt.datetime(2024, 1, 31, 14, 5, 59)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dates_are_not_read_in_a_fused_method(spark):
    raw = spark.range(3).selectExpr("id as row_no", "'A' as product_code", "'1' as units_sold", "'2024-01-0' || id as sale_date", "'7' as invoice_id")
    before = _plan(clean.clean_sales(raw, dedupe=False)).split("gettimestamp")[0]
    operator = before[:before.rindex("Project [")]
    assert not operator.endswith(") ")  # fused operators are marked *(1), *(2) and so on


def test_dates_in_digits_are_cast_without_a_format_parser(spark):
    from stockplan.functions.parsing import DATE_FORMATS, parse_timestamp
    texts = ["2024-2-29", "29/02/2024", "02/29/2024", "9-2-2024", "2024/02/9", "9.2.2024", "2024-02-09 7:05:3", "30/02/2024", "2024-02-09x"]
    digits = tuple(fmt for fmt in DATE_FORMATS if "MMMM" not in fmt)
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t", digits).alias("d"))
    leap, ninth = dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 9)
    assert [r["d"] for r in read.collect()] == [leap] * 3 + [ninth] * 3 + [dt.datetime(2024, 2, 9, 7, 5, 3), None, None]
    assert "gettimestamp" not in _plan(read)


def test_whole_lines_are_dealt_out_before_copies_are_dropped(spark):
    lines = spark.range(20).selectExpr("id % 7 as row_id", "'text' as sku")
    unique = clean.dedupe_lines(lines, whole=True)
    assert _plan(unique).rindex("Aggregate") < _plan(unique).index("Exchange")
    assert unique.count() == 7


def test_lines_dealt_out_by_month_count_once_after_one_shuffle(spark):
    lines = spark.range(60).selectExpr("id % 7 as row_id", "'text' as sku", "if(id % 7 = 3, null, 2024) as year", "int(id % 7 % 3) as month")
    unique = clean.dedupe_by_month(lines)
    assert _plan(unique).count("Exchange") == 1
    assert sorted(r["row_id"] for r in unique.collect()) == list(range(7))
