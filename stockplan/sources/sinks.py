"""Writers of result tables and report datasets.

Each table is written as its own dataset (parquet by default) under a base
folder.  Report detail tables can be partitioned, e.g. sales by year and
month, so later readers prune by date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                format: str = "parquet", mode: str = "overwrite") -> str:
    """Write one table and return its path."""
    writer = df.write.mode(mode).format(format)
    if format == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_tables(tables: dict[str, DataFrame], base: str, partition_by: dict[str, list[str]] | None = None,
                 format: str = "parquet") -> dict[str, str]:
    """Write several named tables under `base`; returns name -> path."""
    partition_by = partition_by or {}
    return {name: write_table(df, os.path.join(base, name), partition_by.get(name), format)
            for name, df in tables.items()}
