"""Alert records and the alert digest.

Each alert table is a top-k (`orderBy(...).limit(k)`), which Spark runs as a
distributed take-ordered: every task keeps its own best k rows and only those
reach the final merge.  The digest gathers at most three limits' worth of
alerts into one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.labels import PRIORITY_ORDER, RISK_ORDER, SEVERITY_ORDER, rank_of, sku_order

# Digest marks per severity: red for CRITICAL, orange for WARNING, blue otherwise.
SEVERITY_MARKS = {"CRITICAL": "\U0001F534", "WARNING": "\U0001F7E0"}
OTHER_MARK = "\U0001F535"
# Alert types in digest order.
ALERT_TYPES = ("STOCKOUT_RISK", "REPLENISHMENT_NEEDED", "LOW_ROTATION")


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def _numbered(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first `limit` rows in `order`, numbered 1.. in that order."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("alert_no", F.row_number().over(Window.orderBy(*order)))


def stockout_alerts(risk: DataFrame, as_of: str, limit: int = 20, numbered: bool = False) -> DataFrame:
    """Alerts for the products most at risk: risk other than 'None', by risk
    rank, then days of cover, then SKU.

    Days are rounded half to even and mentioned only below 90; the remaining
    stock is floored at 0.
    """
    rows = risk.where(F.col("risk").isNotNull() & (F.col("risk") != "None"))
    top = _numbered(rows, [rank_of("risk", RISK_ORDER), F.col("days_until_stockout").asc_nulls_last(), sku_order()],
                    limit)
    days = F.bround("days_until_stockout", 0).cast("bigint")
    remaining = F.greatest(F.col("projected_stock"), F.lit(0).cast("bigint"))
    horizon = F.when(days < 90, F.concat(F.lit("Projected to run out in "), days.cast("string"), F.lit(" days"))) \
        .otherwise(F.lit("No immediate stockout risk"))
    message = F.concat(_text("product"), F.lit(" (SKU: "), _text("sku"), F.lit(") has "), _text("risk"),
                       F.lit(" stockout risk. Current stock: "), _text("current_stock"), F.lit(" units. "),
                       horizon, F.lit(". Forecasted demand: "), _text("total_demand"),
                       F.lit(" units. Projected remaining: "), remaining.cast("string"), F.lit(" units."))
    severity = F.when(F.col("risk") == "High", "CRITICAL").when(F.col("risk") == "Medium", "WARNING").otherwise("INFO")
    out = top.select(
        F.lit(as_of).cast("timestamp_ntz").alias("alert_ts"), severity.alias("severity"),
        F.lit("STOCKOUT_RISK").alias("type"), "sku", "product", message.alias("message"),
        F.col("risk").alias("risk_level"), days.alias("days_until_stockout"), "current_stock",
        F.col("total_demand").alias("forecasted_demand"), remaining.alias("projected_remaining"), "alert_no")
    return out if numbered else out.orderBy("alert_no").drop("alert_no")


def replenishment_alerts(plan: DataFrame, as_of: str, limit: int = 20, numbered: bool = False) -> DataFrame:
    """Alerts for products with a positive order quantity, by priority then SKU."""
    rows = plan.where(F.col("order_quantity") > 0)
    top = _numbered(rows, [rank_of("priority", PRIORITY_ORDER), sku_order()], limit)
    severity = (F.when(F.col("priority") == "High", "CRITICAL").when(F.col("priority") == "Medium", "WARNING")
                .otherwise("INFO"))
    message = F.concat(_text("product"), F.lit(" (SKU: "), _text("sku"), F.lit(") needs replenishment. Priority: "),
                       _text("priority"), F.lit(". Recommended action: "), _text("action"),
                       F.lit(". Order quantity: "), _text("order_quantity"), F.lit(" units. Current stock: "),
                       _text("current_stock"), F.lit(" units."))
    out = top.select(
        F.lit(as_of).cast("timestamp_ntz").alias("alert_ts"), severity.alias("severity"),
        F.lit("REPLENISHMENT_NEEDED").alias("type"), "sku", "product", message.alias("message"),
        "priority", "action", "order_quantity", "current_stock", "alert_no")
    return out if numbered else out.orderBy("alert_no").drop("alert_no")


def low_rotation_alerts(low_rotation: DataFrame, as_of: str, limit: int = 20, numbered: bool = False) -> DataFrame:
    """Informational alerts for slow sellers, fewest units first, then SKU."""
    top = _numbered(low_rotation, [F.col("units_sold").asc_nulls_last(), sku_order()], limit)
    product = F.coalesce(F.col("product_name"), F.concat(F.lit("SKU "), _text("sku")))
    message = F.concat(product, F.lit(" (SKU: "), _text("sku"), F.lit(") is a low rotation item. Only "),
                       _text("units_sold"), F.lit(" units sold in "), _text("analysis_period"),
                       F.lit(". Consider evaluating inventory strategy for this product."))
    out = top.select(
        F.lit(as_of).cast("timestamp_ntz").alias("alert_ts"), F.lit("INFO").alias("severity"),
        F.lit("LOW_ROTATION").alias("type"), "sku", product.alias("product"), message.alias("message"),
        "units_sold", F.col("analysis_period").alias("period"), "alert_no")
    return out if numbered else out.orderBy("alert_no").drop("alert_no")


def alert_digest(*alert_tables: DataFrame) -> DataFrame:
    """One text of all alerts: per type in the order given, an empty line, a
    heading, then one marked line per alert, CRITICAL before WARNING before
    INFO and otherwise in the table's order.

    Pass numbered alert tables (``numbered=True``) to keep each table's own
    order; without the number, ties inside a severity follow the SKU.
    """
    parts = []
    for type_no, table in enumerate(alert_tables):
        order = F.col("alert_no") if "alert_no" in table.columns else F.lit(0)
        mark = F.lit(OTHER_MARK)
        for sev, sym in reversed(list(SEVERITY_MARKS.items())):
            mark = F.when(F.col("severity") == sev, F.lit(sym)).otherwise(mark)
        parts.append(table.select(
            F.lit(type_no).alias("type_no"), F.col("type"),
            F.struct(rank_of("severity", SEVERITY_ORDER).alias("sev"), order.alias("no"),
                     F.coalesce(F.col("sku"), F.lit("")).alias("sku"),
                     F.concat(mark, F.lit(" "), F.coalesce(F.col("message"), F.lit(""))).alias("line")).alias("e")))
    if not parts:
        raise ValueError("no alert tables given")
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    per_type = (lines.groupBy("type_no", "type")
                .agg(F.sort_array(F.collect_list("e")).alias("entries"))
                .select(F.struct(
                    F.col("type_no"),
                    F.concat(F.array(F.lit(""),
                                     F.concat(F.lit("=== "), F.regexp_replace("type", "_", " "), F.lit(" ALERTS ==="))),
                             F.transform("entries", lambda e: e["line"])).alias("block")).alias("t")))
    blocks = per_type.agg(F.sort_array(F.collect_list("t")).alias("blocks"))
    text = F.array_join(F.flatten(F.transform("blocks", lambda b: b["block"])), "\n")
    return blocks.select(F.when(F.size("blocks") > 0, text).otherwise(F.lit("No alerts to display.")).alias("digest"))
