"""Table readers.

Sheets arrive as text columns under a header.  A reader returns them as they
are; cleaning and typing happen in `stockplan.operators.clean`.  Parquet, ORC,
JSON, CSV and catalog tables are all accepted, so the same jobs run against an
exported sheet, a landing folder or a managed table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators.clean import normalize_headers, require_columns

MAX_GRID_ROWS = 1000


def read_table(spark: SparkSession, source: str | list[str], format: str | None = None, **options: str) -> DataFrame:
    """Read a table from a path (or, with a `format`, several) or a catalog name.

    `format` defaults to the file extension (parquet when there is none).  CSV
    is read with a header and every column as text, so no value is guessed or
    lost before cleaning; an empty file gives an empty table.
    """
    if format is None:
        if "/" not in source and "." in source and not os.path.exists(source):
            return spark.table(source)
        ext = os.path.splitext(source.rstrip("/"))[1].lower().lstrip(".")
        format = ext if ext in {"parquet", "csv", "json", "orc"} else "parquet"
    if format == "table":
        return spark.table(source)
    reader = spark.read
    if format == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(format).load(source)


def read_csv_exports(spark: SparkSession, folder: str, required: tuple[str, ...] = (),
                     numbered: bool = False) -> DataFrame:
    """All CSV files under `folder`, exported over time with differing headers, as one table.

    Columns are matched by trimmed header, never by position; a column that a
    file lacks is NULL there, and so is empty text.  Other text is kept as it
    is, line breaks included.  A file without a `required` header fails the
    read before any row is loaded.  `numbered` adds a `row_no` in the order of the
    files' names and, within a file, of its rows; the numbers have gaps.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
             .where("at = 0").withColumn("line", F.monotonically_increasing_id()))
    headers = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    places = sorted(file for group in groups for file in group["files"])
    tables = []
    for group in groups:
        part = read_table(spark, group["files"], "csv", multiLine="true", escape='"')
        if numbered:
            part = _numbered(part, places)
        part = normalize_headers(part)
        try:
            require_columns(part, required)
        except ValueError as error:
            raise ValueError(f"{min(group['files'])}: {error}") from error
        tables.append(part.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c)
                                    for c, kind in part.dtypes]))
    if not tables:
        raise ValueError(f"no CSV files under {folder}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def _numbered(rows: DataFrame, files: list[str]) -> DataFrame:
    """Rows of whole files with a `row_no` that follows the order of `files`, then their place in the file."""
    order = rows.sparkSession.createDataFrame(list(enumerate(files)), "_number bigint, _file string")
    # One task reads a file from top to bottom, so the lower bits of the id follow its rows.
    placed = rows.withColumns({"_file": F.col("_metadata.file_path"), "_id": F.monotonically_increasing_id()})
    row_no = F.shiftleft("_number", 33) + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(order), "_file").select(*[F.col(f"`{c}`") for c in rows.columns if c != "row_no"], row_no.alias("row_no"))


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_inventory(spark: SparkSession, source: str | None, format: str | None = None) -> DataFrame:
    """Raw inventory sheet; a location is required."""
    if not source:
        raise ValueError("no inventory source configured")
    return read_table(spark, source, format)


def read_sales(spark: SparkSession, source: str | None, format: str | None = None) -> DataFrame:
    """Raw sales (invoice line) sheet; a location is required."""
    if not source:
        raise ValueError("no sales source configured")
    return read_table(spark, source, format)


def read_model_grid(grid: DataFrame) -> list[dict]:
    """The forecast model settings as a list of dicts, ordered by model_id.

    The grid is configuration, so it is brought to the driver to build one
    plan per setting; its size is checked first so a wrong input cannot flood
    the driver.
    """
    rows = grid.orderBy("model_id").limit(MAX_GRID_ROWS + 1).collect()
    if len(rows) > MAX_GRID_ROWS:
        raise ValueError(f"model grid has more than {MAX_GRID_ROWS} settings")
    return [r.asDict() for r in rows]
