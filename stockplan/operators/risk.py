"""Stockout risk, low rotation, replenishment and forecast coverage.

Demand is aggregated to one row per SKU before it meets the inventory, so
each join is between two tables keyed by SKU.  The join strategy is left to
adaptive execution: the inventory grows with the catalogue, so it is never
forced into a broadcast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.functions.labels import COVERAGE_ORDER, PRIORITY_ORDER, RISK_ORDER, rank_of, sku_order
from stockplan.functions.parsing import coerce_long


def demand_by_sku(forecast: DataFrame, name: str = "total_demand") -> DataFrame:
    """Sum of each SKU's forecast units over the horizon (pass one model's rows)."""
    return forecast.groupBy("sku").agg(F.sum("forecast_units").cast("bigint").alias(name))


def inventory_with_demand(inventory: DataFrame, forecast: DataFrame) -> DataFrame:
    """Inventory rows with their total forecast demand, 0 when a SKU has none."""
    demand = demand_by_sku(forecast)
    return (inventory.join(demand, "sku", "left")
            .withColumn("total_demand", F.coalesce("total_demand", F.lit(0).cast("bigint"))))


def days_until_stockout(stock: str = "current_stock", demand: str = "total_demand", horizon_days: int = 90):
    """Days of cover at the forecast's daily rate (demand spread over `horizon_days`);
    999 when there is no positive demand.  Not capped."""
    return (F.when(F.col(demand) > 0, F.col(stock) / (F.col(demand) / F.lit(float(horizon_days))))
            .otherwise(F.lit(999.0)))


def classify_risk(inventory_demand: DataFrame, safety_stock_factor: float = 1.5) -> DataFrame:
    """Adds safety_stock, projected_stock, risk and days_until_stockout.

    Low when safety <= projected < 1.2 x stock; else Medium when
    minimum <= projected < safety; else High when projected < minimum; else
    'None'.  With positive stock and non-negative demand the Low test always
    holds for well-stocked items, so they are classed Low, not None.
    """
    safety = F.col("minimum_stock") * F.lit(float(safety_stock_factor))
    projected = F.col("current_stock") - F.col("total_demand")
    staged = inventory_demand.withColumns({"safety_stock": safety, "projected_stock": projected})
    s, p = F.col("safety_stock"), F.col("projected_stock")
    risk = (F.when((s <= p) & (p < F.col("current_stock") * F.lit(1.2)), "Low")
            .when((F.col("minimum_stock") <= p) & (p < s), "Medium")
            .when(p < F.col("minimum_stock"), "High")
            .otherwise("None"))
    return staged.withColumns({"risk": risk, "days_until_stockout": days_until_stockout()})


RISK_COLUMNS = ("sku", "product", "current_stock", "minimum_stock", "safety_stock", "total_demand",
                "projected_stock", "risk", "days_until_stockout")


def stockout_risk(inventory: DataFrame, forecast: DataFrame, safety_stock_factor: float = 1.5,
                  sort: bool = True) -> DataFrame:
    """Risk per inventory row from its forecast demand; High, Medium, Low, None, then SKU."""
    inv = inventory if "product" in inventory.columns else inventory.withColumn("product", F.col("sku"))
    scored = classify_risk(inventory_with_demand(inv, forecast), safety_stock_factor)
    out = scored.select(*RISK_COLUMNS, "row_id") if "row_id" in scored.columns else scored.select(*RISK_COLUMNS)
    if sort:
        out = out.orderBy(rank_of("risk", RISK_ORDER), sku_order())
    return out.select(*RISK_COLUMNS)


def months_before(as_of: str, months: int):
    """`as_of` minus whole calendar months, keeping the time of day."""
    return F.lit(as_of).cast("timestamp_ntz") - F.make_interval(months=F.lit(months))


def low_rotation(sales: DataFrame, as_of: str, months: int = 3, threshold: int = 3) -> DataFrame:
    """SKUs whose units since `as_of` minus `months` (inclusive, no upper bound)
    total at most `threshold`; SKUs with no line in the window never appear."""
    start = months_before(as_of, months)
    window = sales.where(F.col("sku").isNotNull() & (F.col("sale_ts") >= start))
    return (window.groupBy("sku")
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.min_by("product_name", F.when(F.col("product_name").isNotNull(), F.col("row_id")))
                 .alias("product_name"))
            .where(F.col("units_sold") <= threshold)
            .select("sku", "units_sold", "product_name", F.lit("Low").alias("rotation_status"),
                    F.lit(f"Last {months} months").alias("analysis_period")))


def low_rotation_share(sales: DataFrame, as_of: str, months: int = 3, threshold: int = 3) -> DataFrame:
    """SKUs sold in the window, how many of them are low rotation, and the share in percent."""
    start = months_before(as_of, months)
    per_sku = (sales.where(F.col("sku").isNotNull() & (F.col("sale_ts") >= start))
               .groupBy("sku").agg(F.sum("units_sold").alias("u")))
    agg = per_sku.agg(F.count(F.lit(1)).alias("skus_in_window"),
                      F.count_if(F.col("u") <= threshold).alias("low_rotation_skus"))
    return agg.select("skus_in_window", F.col("low_rotation_skus").cast("bigint").alias("low_rotation_skus"),
                      F.when(F.col("skus_in_window") > 0,
                             F.lit(100.0) * F.col("low_rotation_skus") / F.col("skus_in_window"))
                      .otherwise(F.lit(0.0)).alias("share_pct"))


REPLENISHMENT_COLUMNS = RISK_COLUMNS + ("low_rotation", "priority", "action", "order_quantity")


def replenishment(risk: DataFrame, low_rotation_items: DataFrame, sort: bool = True,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Priority, action and order quantity per risk row; `extra` columns of `risk` are kept.

    Quantities are rounded half to even and floored at 0; a quantity below 3
    becomes 0, and every zero quantity gets 'No replenishment needed' while
    keeping its priority.  Low-rotation membership is an ordinary join flag.
    """
    flags = low_rotation_items.select("sku", F.lit(True).alias("_lr")).dropDuplicates(["sku"])
    df = risk.join(flags, "sku", "left").withColumn("low_rotation", F.coalesce("_lr", F.lit(False))).drop("_lr")
    risk_c, lr = F.col("risk"), F.col("low_rotation")
    s, p, d, cur, mn = (F.col("safety_stock"), F.col("projected_stock"), F.col("total_demand"),
                        F.col("current_stock"), F.col("minimum_stock"))
    priority = (F.when(lr, "Low-Rotation").when(risk_c == "High", "High").when(risk_c == "Medium", "Medium")
                .when(risk_c == "Low", "Low").otherwise("None"))
    action = (F.when(lr, "Evaluate before replenishing")
              .when(risk_c == "High", "Immediate replenishment")
              .when(risk_c == "Medium", "Plan replenishment within 2 weeks")
              .when(risk_c == "Low", "Consider including in next order")
              .otherwise("No action needed"))
    raw_qty = (F.when(lr & (risk_c == "High"), mn - p)
               .when(lr, F.lit(0.0))
               .when(risk_c == "High", s + d - cur)
               .when(risk_c.isin("Medium", "Low"), s - p)
               .otherwise(F.lit(0.0)))
    qty = F.greatest(F.bround(raw_qty.cast("double"), 0), F.lit(0.0)).cast("bigint")
    qty = F.when(qty < 3, F.lit(0).cast("bigint")).otherwise(qty)
    df = df.withColumns({"priority": priority, "order_quantity": qty})
    df = df.withColumn("action", F.when(F.col("order_quantity") == 0, F.lit("No replenishment needed"))
                       .otherwise(action))
    out = df.select(*REPLENISHMENT_COLUMNS, *extra)
    if sort:
        out = out.orderBy(rank_of("priority", PRIORITY_ORDER), sku_order())
    return out


def risk_outcomes(risk: DataFrame, edits: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Risk rows with the stock counts recorded in the `days` after `as_of`.

    An edit counts when its stock cell holds a number; copies of an edit count
    once.  Gives the number of counts, the lowest one and the days until the
    first count of 0 or less; products never counted stay, with 0 counts.
    """
    start = F.lit(as_of).cast("timestamp_ntz")
    recorded = (edits.where(F.col("sku").isNotNull() & (F.col("changed_at") >= start)
                            & (F.col("changed_at") < start + F.make_interval(days=F.lit(days))))
                .select("change_id", "sku", "changed_at", coerce_long("current_stock", default=None).alias("stock"))
                .where("stock is not null").dropDuplicates(["change_id"]))
    per_sku = recorded.groupBy("sku").agg(
        F.count(F.lit(1)).alias("counts"), F.min("stock").alias("lowest_stock"),
        F.min(F.when(F.col("stock") <= 0, F.col("changed_at"))).alias("_empty_at"))
    return (risk.select("sku", "risk", "days_until_stockout").join(per_sku, "sku", "left")
            .select("sku", "risk", "days_until_stockout",
                    F.coalesce("counts", F.lit(0).cast("bigint")).alias("counts"), "lowest_stock",
                    (F.timestamp_diff("MICROSECOND", start, F.col("_empty_at")) / F.lit(86400e6)).alias("days_to_zero")))


def forecast_coverage(inventory: DataFrame, forecast: DataFrame, sort: bool = True) -> DataFrame:
    """Stock over total forecast per inventory row, with a coverage status.

    The ratio is NULL when the forecast total is 0.  Out of Stock at zero
    stock, else Insufficient below the forecast, else OK.
    """
    demand = demand_by_sku(forecast, "total_forecast")
    df = (inventory.join(demand, "sku", "left")
          .withColumn("total_forecast", F.coalesce("total_forecast", F.lit(0).cast("bigint"))))
    ratio = F.when(F.col("total_forecast") != 0, F.col("current_stock") / F.col("total_forecast"))
    status = (F.when(F.col("current_stock") == 0, "Out of Stock")
              .when(F.col("current_stock") < F.col("total_forecast"), "Insufficient").otherwise("OK"))
    out = df.select("sku", "product", "current_stock", "minimum_stock", "total_forecast",
                    ratio.cast("double").alias("coverage_ratio"), status.alias("status"))
    if sort:
        out = out.orderBy(rank_of("status", COVERAGE_ORDER), F.col("coverage_ratio").asc_nulls_last(),
                          sku_order())
    return out
