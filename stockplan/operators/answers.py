"""Answers to a log of parsed questions, as joins against the result tables.

A question that names a product is answered by a lookup (exact SKU, else a
name match).  Other questions get a ranked list of `quantity` rows (10 by
default).  The ranking is computed once for all questions, exactly and in
parallel (range partitioning plus per-partition offsets), so no task ever
holds the whole table.  Each question then picks its first rows by an
equi-join on the rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.labels import RISK_ORDER, rank_of, sku_order
from stockplan.operators import periods
from stockplan.operators.questions import lookup_items
from stockplan.session import materialize

DEFAULT_LIST = 10


def ranked(df: DataFrame, order: list[Column], max_rank: int, key: str | None = None) -> DataFrame:
    """Rows of `df` numbered 1.. in the total `order` (within `key` if given), ranks up to `max_rank`.

    The rows are range-partitioned, sorted and stored once with their partition
    and position, so counts and ranks see the same split.  A row's rank is its
    partition's offset plus its position, less the rows of lower keys; no task
    ever sorts a whole table or a whole key.
    """
    if max_rank <= 0:
        return df.withColumn("rank", F.lit(None).cast("int")).where(F.lit(False))
    by = [F.col(key), *order] if key else order
    split = F.shiftright("_id", 33)
    placed = (df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
              .withColumns({"_pid": split, "_pos": F.col("_id") - F.shiftleft(split, 33)}))
    if key is None:  # what stands lower in its own partition is outside the list anyway
        placed = placed.where(F.col("_pos") < max_rank)
    placed = materialize(placed)
    ahead = _running_counts(placed, "_pid")
    rank = F.col("_ahead") + F.col("_pos") + 1
    out = placed.join(F.broadcast(ahead), "_pid")
    if key is not None:
        lower = _running_counts(placed, key).select(F.col(key).alias("_key"), F.col("_ahead").alias("_lower"))
        out = out.join(F.broadcast(lower), F.col(key).eqNullSafe(F.col("_key")))
        rank = rank - F.col("_lower")
    return out.select(*df.columns, rank.cast("int").alias("rank")).where(F.col("rank") <= max_rank)


def _running_counts(placed: DataFrame, column: str) -> DataFrame:
    """For each of the few values of `column`, the number of rows with lower values."""
    counts = placed.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(column, (F.sum("_n").over(Window.orderBy(column)) - F.col("_n")).alias("_ahead"))


def list_answers(requests: DataFrame, table: DataFrame, order: list[Column], key: str | None = None) -> DataFrame:
    """First `n` rows of `table` in `order` for each request (question_id, n[, key]).

    Returns question_id, rank and the table's columns; a request whose list
    is empty gets one row with NULL columns and rank 1, flagged by `_empty`.
    """
    biggest = requests.agg(F.max("n").alias("k")).first()["k"] or 0
    avail_by = [key] if key else ["_all"]
    if not key:
        table = table.withColumn("_all", F.lit(1))
        requests = requests.withColumn("_all", F.lit(1))
    avail = table.groupBy(*avail_by).agg(F.count(F.lit(1)).alias("_avail"))
    ranks = ranked(table, order, int(biggest), key)
    req = requests.join(F.broadcast(avail), avail_by, "left")
    req = req.withColumn("_take", F.least(F.col("n"), F.coalesce(F.col("_avail"), F.lit(0))))
    wanted = req.where(F.col("_take") > 0).select("question_id", *avail_by,
                                                  F.explode(F.sequence(F.lit(1), F.col("_take").cast("int"))).alias("rank"))
    hits = wanted.join(ranks, [*avail_by, "rank"]).withColumn("_empty", F.lit(False))
    empty = req.where(F.col("_take") <= 0).select("question_id", F.lit(1).alias("rank"), F.lit(True).alias("_empty"))
    out = hits.unionByName(empty, allowMissingColumns=True)
    return out if key else out.drop("_all")


def _requests(q: DataFrame) -> DataFrame:
    return q.select("question_id", F.coalesce("quantity", F.lit(DEFAULT_LIST).cast("bigint")).alias("n"))


def _names_product(q: DataFrame) -> Column:
    return F.col("sku").isNotNull() | F.col("product_name").isNotNull()


def _single(q: DataFrame, items: DataFrame, cols: list[str], id_col: str = "row_id",
            key: str | None = None) -> DataFrame:
    """One row per question naming a product: the looked-up item's columns or no_data."""
    hits = lookup_items(q, items, id_col=id_col, key=key)
    if key:
        hits = hits.join(q.select("question_id", key), "question_id")
    keys = [key] if key else []
    picked = hits.join(items.select(*keys, id_col, *cols), [*keys, id_col], "left")
    return picked.select("question_id", F.lit(1).alias("rank"),
                         F.when(F.col(id_col).isNotNull(), "ok").otherwise("no_data").alias("status"), *cols)


def _finish(single: DataFrame, listed: DataFrame, cols: list[str]) -> DataFrame:
    listed = listed.select("question_id", "rank",
                           F.when(F.col("_empty"), "no_data").otherwise("ok").alias("status"), *cols)
    return (single.select("question_id", "rank", "status", *cols).unionByName(listed)
            .withColumn("rank", F.col("rank").cast("int")).orderBy("question_id", "rank"))


def answer_inventory(q: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock questions: the named item with its status, or the items with least stock.

    `stock` is the inventory with stock_status."""
    cols = ["sku", "product", "current_stock", "minimum_stock", "stock_status"]
    asked = q.where(F.col("intent") == "inventory_status")
    single = _single(asked.where(_names_product(asked)), stock, cols)
    listed = list_answers(_requests(asked.where(~_names_product(asked))), stock,
                          [F.col("current_stock").asc_nulls_last(), F.col("row_id")])
    return _finish(single, listed, cols)


def _advice(risk: Column) -> Column:
    return (F.when(risk == "High", "recommend immediate replenishment")
            .when(risk == "Medium", "suggest planning replenishment soon")
            .otherwise("recommend monitoring the level"))


def answer_risk(q: DataFrame, risk_rows: DataFrame) -> DataFrame:
    """Risk questions, after keeping the asked risk level: the named item with
    advice, or the first rows by risk rank then SKU.

    `risk_rows` is the risk table with the inventory row_id."""
    cols = ["sku", "product", "risk", "current_stock", "total_demand", "advice"]
    asked = (q.where(F.col("intent") == "stockout_risk")
             .withColumn("level", F.coalesce(F.initcap("risk_level"), F.lit("ALL"))))
    levels = ["ALL", "High", "Medium", "Low"]
    tables = {lv: (risk_rows if lv == "ALL" else risk_rows.where(F.col("risk") == lv))
              .withColumn("level", F.lit(lv)).withColumn("advice", _advice(F.col("risk"))) for lv in levels}
    keyed = None
    for lv in levels:
        part = tables[lv]
        keyed = part if keyed is None else keyed.unionByName(part)
    singles = _single(asked.where(_names_product(asked)), keyed, cols, key="level")
    requests = asked.where(~_names_product(asked)).select("question_id", "level",
                                                          F.coalesce("quantity", F.lit(DEFAULT_LIST).cast("bigint"))
                                                          .alias("n"))
    listed = list_answers(requests, keyed, [rank_of("risk", RISK_ORDER), sku_order()], key="level")
    listed = listed.withColumn("advice", F.lit(None).cast("string"))
    return _finish(singles, listed.drop("level"), cols)


def answer_product(q: DataFrame, products: DataFrame) -> DataFrame:
    """Product questions: the named item's stock, minimum, last update and sales totals.

    `products` is the inventory enriched with sales totals."""
    cols = ["sku", "product", "current_stock", "minimum_stock", "last_update", "total_units_sold",
            "total_sales_value"]
    asked = q.where(F.col("intent") == "product_info")
    single = _single(asked.where(_names_product(asked)), products, cols)
    neither = asked.where(~_names_product(asked)).select(
        "question_id", F.lit(1).alias("rank"), F.lit("no_data").alias("status"),
        *[F.lit(None).alias(c) for c in cols])
    out = single.unionByName(neither, allowMissingColumns=True)
    return out.select("question_id", "status", *[F.col(c).cast(products.schema[c].dataType) for c in cols]) \
        .orderBy("question_id")


def answer_forecast(q: DataFrame, forecast: DataFrame, inventory: DataFrame) -> DataFrame:
    """Forecast questions: the named product's step-1 forecast, or the first
    forecast rows by SKU and step; product names come from the inventory."""
    cols = ["sku", "product", "forecast_date", "forecast_units", "forecast_period"]
    names = inventory.select("sku", "product")
    fc = forecast.join(names, "sku", "left")
    asked = q.where(F.col("intent") == "forecast")
    hits = lookup_items(asked.where(_names_product(asked)), inventory)
    item_sku = hits.join(inventory.select("row_id", F.col("sku").alias("_item_sku")), "row_id", "left")
    first_step = fc.where(F.col("step") == 1).select(F.col("sku").alias("_item_sku"), *cols)
    single = (item_sku.join(first_step, "_item_sku", "left")
              .select("question_id", F.lit(1).alias("rank"),
                      F.when(F.col("forecast_date").isNotNull(), "ok").otherwise("no_data").alias("status"),
                      *[F.when(F.col("forecast_date").isNotNull(), F.col(c)).alias(c) for c in cols]))
    listed = list_answers(_requests(asked.where(~_names_product(asked))), fc, [sku_order(), F.col("step")])
    return _finish(single, listed, cols)


def answer_low_rotation(q: DataFrame, low_rotation: DataFrame) -> DataFrame:
    """Slow-mover questions: the first low-rotation products by SKU; any named product is ignored."""
    cols = ["sku", "product_name", "units_sold", "analysis_period"]
    asked = q.where(F.col("intent") == "low_rotation")
    listed = list_answers(_requests(asked), low_rotation, [sku_order()])
    single = asked.limit(0).select("question_id", F.lit(1).alias("rank"), F.lit("ok").alias("status"),
                                   *[F.lit(None).cast(low_rotation.schema[c].dataType).alias(c) for c in cols])
    return _finish(single, listed, cols)


def describe(status: Column, text: Column) -> Column:
    return F.when(status == "ok", text).otherwise(F.lit("No matching data was found."))


def answer_text(answers: DataFrame, line: Column, intent: str) -> DataFrame:
    """One row per question of an answer table: status, ok rows and a text with
    one sentence per row in rank order."""
    per_row = answers.select("question_id", "status", F.struct("rank", describe(F.col("status"), line).alias("t"))
                             .alias("e"))
    return (per_row.groupBy("question_id")
            .agg(F.when(F.count_if(F.col("status") == "no_data") > 0, "no_data").otherwise("ok").alias("status"),
                 F.count_if(F.col("status") == "ok").alias("rows"),
                 F.array_join(F.transform(F.sort_array(F.collect_list("e")), lambda e: e["t"]), " ").alias("answer"))
            .withColumn("intent", F.lit(intent)))


# ---------------------------------------------------------------- sales questions

TOP_PRODUCT_TYPE = "array<struct<sku:string,product_name:string,units:bigint,revenue:decimal(28,2)>>"


def _collect_top(top: DataFrame, *by: str) -> DataFrame:
    """Ranked products gathered into one ordered array per question."""
    product = F.struct("rank", "sku", "product_name", "units", "revenue")
    return top.groupBy(*by).agg(F.transform(F.sort_array(F.collect_list(product)), lambda p: p.dropFields("rank"))
                                .cast(TOP_PRODUCT_TYPE).alias("top_products"))


def _all_time(sales: DataFrame, counted: bool, ranked: bool) -> DataFrame:
    """One row over all lines, those without a sale time included; products only where asked for."""
    out = sales.agg(F.sum("units_sold").alias("units"), F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    known = sales.where(F.col("sku").isNotNull())
    if counted:
        out = out.crossJoin(known.agg(F.count_distinct("sku").alias("products")))
    if ranked:
        named = F.when(F.col("product_name").isNotNull(), F.struct("row_id", "product_name"))
        best = (known.groupBy("sku").agg(F.sum("units_sold").alias("units"), F.sum("total").alias("revenue"),
                                         F.min(named)["product_name"].alias("product_name"))
                .orderBy(F.desc_nulls_last("revenue"), sku_order()).limit(DEFAULT_LIST))
        rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), sku_order()))
        out = out.crossJoin(_collect_top(best.withColumn("rank", rank)))
    return out


def answer_sales(q: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales questions: units and revenue over the asked period (time frame, else
    date range, else all time; bounds inclusive), the distinct SKU count for
    export questions and the ten best SKUs for detailed ones."""
    asked = q.where(F.col("intent") == "sales_report")
    period = F.coalesce(F.col("time_frame").dropFields("name"), F.col("date_range"))
    asked = materialize(asked.select("question_id", "report_type", period["start"].alias("start"), period["end"].alias("end")))
    bounded = asked.where(F.col("start").isNotNull()).withColumnRenamed("question_id", "period_id")
    unbounded = asked.where(F.col("start").isNull())
    # Which of the few kinds of questions occur, so that no work is done for others.
    kinds = {tuple(r) for r in asked.select(F.col("start").isNotNull(), "report_type").distinct().collect()}

    found = periods.period_totals(bounded, sales)
    if (True, "excel") in kinds:
        found = found.join(periods.product_counts(bounded.where("report_type = 'excel'"), sales), "period_id", "left")
    if (True, "detailed") in kinds:
        best = periods.top_products(bounded.where("report_type = 'detailed'"), sales, DEFAULT_LIST)
        found = found.join(_collect_top(best, "period_id"), "period_id", "left")
    found = found.withColumnRenamed("period_id", "question_id")
    if any(not has_period for has_period, _ in kinds):
        overall = _all_time(sales, (False, "excel") in kinds, (False, "detailed") in kinds)
        found = found.unionByName(unbounded.select("question_id").crossJoin(F.broadcast(overall)), allowMissingColumns=True)
    for column, kind in (("products", "bigint"), ("top_products", TOP_PRODUCT_TYPE)):
        if column not in found.columns:
            found = found.withColumn(column, F.lit(None).cast(kind))

    out = asked.join(found, "question_id", "left")
    has = F.coalesce(F.col("lines"), F.lit(0)) > 0
    excel = F.coalesce(F.col("report_type") == "excel", F.lit(False))
    return out.select(
        "question_id",
        F.when(has, "ok").otherwise("no_data").alias("status"),
        F.col("start").alias("period_start"), F.col("end").alias("period_end"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.when(excel, F.coalesce(F.col("products"), F.lit(0))).cast("bigint").alias("products"),
        excel.alias("export"),
        F.when(F.col("report_type") == "detailed",
               F.coalesce(F.col("top_products"), F.array().cast(TOP_PRODUCT_TYPE))).alias("top_products"),
    ).orderBy("question_id")
