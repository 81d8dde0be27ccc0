"""Inventory update and streaming jobs over the raw tables.

The streaming jobs read a raw table as their landing source (in production,
point them at the landing folder the sheet exports are appended to) and keep
their tables and checkpoints in a fresh folder under the output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockplan.functions.labels import sku_order
from stockplan.operators import clean, product_changes, upsert
from stockplan.plans.common import PLANNING_DATE, Inputs
from stockplan.session import new_run_dir
from stockplan.sources.versioned import VersionedTable
from stockplan.streaming import jobs


def upsert_stock_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the stock-edit feed into the cleaned inventory table.

    The cleaned inventory is version 0 of a versioned table and the merged
    feed version 1.  The merge is idempotent, so applying the feed again
    (version 2) leaves the table unchanged.
    """
    inp = Inputs(spark, data_dir)
    table = VersionedTable(spark, os.path.join(out_dir or new_run_dir(spark, "upsert_stock_updates"), "inventory"))
    base = table.write(upsert.start_state(inp.inventory), 0)
    merged = table.write(upsert.merge_edits(base, inp.raw("stock_updates")), 1)
    return upsert.public(merged).orderBy(sku_order())


def merge_product_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge sheet edits, removals and code changes into the cleaned inventory table.

    The cleaned sheet stays as version 0 and every run merges both whole feeds
    into it as version 1, so running again changes nothing.
    """
    inp = Inputs(spark, data_dir)
    table = VersionedTable(spark, os.path.join(out_dir or new_run_dir(spark, "merge_product_changes"), "inventory"))
    base = table.write(inp.inventory, 0)
    merged = product_changes.merge_product_changes(base, inp.raw("stock_updates"), inp.raw("product_changes"))
    return table.write(merged, 1).orderBy(sku_order())


def _landing(data_dir: str, name: str) -> str:
    """Landing files of a raw table: `<name>*.parquet` in the data folder."""
    return os.path.join(data_dir, f"{name}*.parquet")


def stream_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines into the cleaned sales table (each row number once)."""
    base = new_run_dir(spark, "stream_invoice_lines")
    return jobs.stream_invoice_lines(spark, _landing(data_dir, "invoice_lines"), os.path.join(base, "sales"),
                                     os.path.join(base, "_checkpoint"))


def monthly_demand_stream(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE) -> DataFrame:
    """Keep monthly units per product current as invoice lines arrive."""
    base = new_run_dir(spark, "monthly_demand_stream")
    return jobs.monthly_demand_stream(spark, _landing(data_dir, "invoice_lines"), os.path.join(base, "monthly"),
                                      os.path.join(base, "_checkpoint"), as_of)


def stockout_watch_stream(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE) -> DataFrame:
    """Keep stockout risk per product current as invoice lines arrive."""
    base = new_run_dir(spark, "stockout_watch_stream")
    inventory = clean.clean_inventory(Inputs(spark, data_dir).raw("stock_sheet"))
    return jobs.stockout_watch_stream(spark, _landing(data_dir, "invoice_lines"), inventory, base,
                                      os.path.join(base, "_checkpoint"), as_of)


def stream_stock_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stock-sheet edits to the inventory table as they arrive."""
    base = new_run_dir(spark, "stream_stock_updates")
    inventory = clean.clean_inventory(Inputs(spark, data_dir).raw("stock_sheet"))
    return jobs.stream_stock_updates(spark, _landing(data_dir, "stock_updates"), inventory,
                                     os.path.join(base, "inventory"), os.path.join(base, "_checkpoint"))


def annotate_questions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse questions as they are logged, one parsed row per question."""
    base = new_run_dir(spark, "annotate_questions_stream")
    return jobs.annotate_questions_stream(spark, _landing(data_dir, "questions"), os.path.join(base, "parsed"),
                                          os.path.join(base, "_checkpoint"))
