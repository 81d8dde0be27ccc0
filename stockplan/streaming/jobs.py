"""Streaming jobs over landing folders of raw sheet rows.

Each job function takes the landing folder, the output table folder and the
checkpoint folder, runs every file available (`availableNow`, optionally a
limited number of files per micro-batch) and returns the maintained table.
Run it on a schedule, or pass a processing-time trigger to keep it running.

Invoice lines count once, however late they or their copies arrive: the streams
keep every row number seen as keyed state on disk, in the checkpoint.  A
micro-batch looks up its own row numbers there, so its cost does not grow with
the history, and no line is ever dropped for being late.

Maintained tables are split by product, and a micro-batch rewrites only the
parts whose products it touches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockplan.functions.labels import RISK_ORDER, rank_of, sku_order
from stockplan.operators import clean, questions, risk, upsert
from stockplan.operators.forecast import MovingAverage, forecast
from stockplan.operators.series import demand_series
from stockplan.session import materialize
from stockplan.sources.versioned import SplitTable

# Keyed state on disk, of which a checkpoint saves only the changes of each batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MONTHLY = "sku string, month_end date, units bigint"


def _source(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(writer: DataStreamWriter, trigger: dict | None) -> None:
    """Start the stream with its state on disk; wait for its end unless it is to run on."""
    spark = SparkSession.active()
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:  # a started stream keeps the settings it began with
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if "processingTime" not in (trigger or {}):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _run_batches(rows: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> None:
    _run(rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger)


def new_lines(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream of cleaned invoice lines, each row number once.

    Micro-batch functions may run one action on their rows, since it also moves the state on.
    """
    return clean.clean_sales(_source(spark, landing, max_files))


def stream_invoice_lines(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Append cleaned invoice lines to the sales table, partitioned by batch, year and month."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("year", "month").parquet(os.path.join(table, f"batch={batch_id}"))

    _run_batches(new_lines(spark, landing, max_files), apply, checkpoint, trigger)
    empty = clean.clean_sales(spark.read.parquet(landing).limit(0))
    return spark.read.schema(empty.schema).parquet(table).select(*empty.columns)


def _add_months(monthly: SplitTable, lines: DataFrame, version: int, as_of: str) -> list[int]:
    """Add a batch to the monthly units of its products; returns the parts that changed."""
    sold = clean.history(lines, as_of).groupBy("sku", F.last_day("sale_ts").alias("month_end"))
    new = materialize(sold.agg(F.sum("units_sold").cast("bigint").alias("units")))
    parts = monthly.parts_of(new)
    rows = monthly.read(parts, version).unionByName(new).groupBy("sku", "month_end")
    monthly.write(rows.agg(F.sum("units").cast("bigint").alias("units")), parts, version)
    return parts


def monthly_demand_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, as_of: str,
                          max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep monthly units per SKU and sale month current; late lines update their own month."""
    monthly = SplitTable(spark, table, MONTHLY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _add_months(monthly, batch, batch_id, as_of)

    _run_batches(new_lines(spark, landing, max_files), apply, checkpoint, trigger)
    return monthly.read()


def risk_from_monthly(inventory: DataFrame, monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Stockout risk from maintained monthly units (moving-average demand)."""
    fc = forecast(demand_series(monthly), MovingAverage(3), horizon)
    return risk.stockout_risk(inventory, fc, sort=False)


def stockout_watch_stream(spark: SparkSession, landing: str, inventory: DataFrame, base: str, checkpoint: str,
                          as_of: str, max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep the risk table current as invoice lines arrive.

    The inventory is written once, with the risk of products that never sold.
    Each micro-batch updates the monthly units and then the risk of the parts
    that it touched, from these units and never from the raw lines again.
    """
    stock = SplitTable(spark, os.path.join(base, "inventory"), inventory.schema)
    monthly = SplitTable(spark, os.path.join(base, "monthly"), MONTHLY)
    nothing_sold = spark.createDataFrame([], MONTHLY)
    risks = SplitTable(spark, os.path.join(base, "risk"), risk_from_monthly(inventory, nothing_sold).schema)
    everything = list(range(stock.parts))
    if not stock.versions():
        stock.write(inventory, everything, 0)
    if not risks.versions():
        risks.write(risk_from_monthly(stock.read(), nothing_sold), everything, 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        parts = _add_months(monthly, batch, version, as_of)
        risks.write(risk_from_monthly(stock.read(parts), monthly.read(parts, version + 1)), parts, version)

    _run_batches(new_lines(spark, landing, max_files), apply, checkpoint, trigger)
    return risks.read().orderBy(rank_of("risk", RISK_ORDER), sku_order())


def stream_stock_updates(spark: SparkSession, landing: str, inventory: DataFrame, table: str, checkpoint: str,
                         max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Merge stock-sheet edits into the inventory table as they arrive.

    Micro-batch n merges its edits into the parts of their products as they were
    before it, so a replayed batch gives the same table.
    """
    start = upsert.start_state(inventory)
    state = SplitTable(spark, table, start.schema)
    if not state.versions():
        state.write(start, list(range(state.parts)), 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parts = state.parts_of(batch)
        state.write(upsert.merge_edits(state.read(parts, batch_id + 1), batch), parts, batch_id + 1)

    _run_batches(_source(spark, landing, max_files), apply, checkpoint, trigger)
    return upsert.public(state.read()).orderBy(sku_order())


def annotate_questions_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Append one parsed row per logged question, parsed relative to its own asked_at."""
    parsed = questions.annotate_questions(_source(spark, landing, max_files)).select(
        "question_id", "intent", "confidence", "sku", "product_name", "quantity", "risk_level", "report_type")
    writer = (parsed.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    _run(writer, trigger)
    return spark.read.parquet(table).orderBy("question_id")
