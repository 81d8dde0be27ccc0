"""Readers of raw sheets and writers of result datasets."""

from stockplan.sources.tables import read_inventory, read_sales, read_table, read_model_grid, raw_table
from stockplan.sources.sinks import write_table, write_tables

__all__ = ["read_inventory", "read_sales", "read_table", "read_model_grid", "raw_table", "write_table", "write_tables"]
