"""Reading sheets exported as CSV with their spreadsheet headers, and writing datasets."""

from __future__ import annotations

import os
import tempfile

import pytest

from stockplan.operators import clean
from stockplan.sources.sinks import write_tables
from stockplan.sources.tables import read_inventory, read_sales, read_table


def test_csv_sheet_with_spreadsheet_headers(spark):
    folder = tempfile.mkdtemp(prefix="stockplan-csv-")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w") as f:
        f.write(" Product Code (SKU) ,Units Sold,Date,Invoice ID,Total,Product Name\n")
        f.write("A1,3,2024-01-05,17,$4.50,Anvil\n")
        f.write("B2,2.9,05/01/2024,INV-9,4.50,\n")
    sales = clean.clean_sales(read_sales(spark, path))
    rows = sorted(sales.collect(), key=lambda r: r["sku"])
    assert [(r["sku"], r["units_sold"], r["invoice_id"], float(r["total"])) for r in rows] == \
        [("A1", 3, 17, 0.0), ("B2", 2, None, 4.5)]
    assert rows[1]["sale_ts"].month == 1 and rows[1]["sale_ts"].day == 5


def test_sources_need_a_location(spark):
    with pytest.raises(ValueError):
        read_inventory(spark, None)
    with pytest.raises(ValueError):
        read_sales(spark, "")


def test_empty_csv_gives_empty_table_and_datasets_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="stockplan-csv-")
    path = os.path.join(folder, "empty.csv")
    with open(path, "w") as f:
        f.write("SKU,Product,Current Stock,Minimum Stock,Last Update Date\n")
    inventory = clean.clean_inventory(read_table(spark, path))
    assert inventory.count() == 0 and "current_stock" in inventory.columns
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    paths = write_tables({"t": df}, os.path.join(folder, "out"))
    assert sorted(tuple(r) for r in spark.read.parquet(paths["t"]).collect()) == [(1, "a"), (2, "b")]
