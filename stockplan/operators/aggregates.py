"""Report aggregations over cleaned sales, inventory, risk and forecasts.

All are grouped or global aggregations that Spark combines map-side; money
stays decimal so totals do not depend on the order in which partitions are
summed.  Grouped reports leave out rows with NULL grouping keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions.labels import month_period, sku_order
from stockplan.operators.clean import dedupe_lines

MAX_PERIODS = 1200


def sales_by_sku(sales: DataFrame) -> DataFrame:
    """Total units, total value and last sale time per SKU (all dates)."""
    return (sales.where(F.col("sku").isNotNull()).groupBy("sku")
            .agg(F.sum("units_sold").cast("bigint").alias("total_units"),
                 F.sum("total").alias("total_value"),
                 F.max("sale_ts").alias("last_sale_ts")))


def inventory_with_sales(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Inventory rows with their sales totals; unsold SKUs get 0, 0 and NULL.

    Sales are reduced to one row per SKU before the join.
    """
    totals = sales_by_sku(sales)
    joined = inventory.join(totals, "sku", "left")
    return joined.select(
        "row_id", "sku", "product", "current_stock", "minimum_stock", "last_update",
        F.coalesce("total_units", F.lit(0).cast("bigint")).alias("total_units_sold"),
        F.coalesce("total_value", F.lit(0).cast("decimal(28,2)")).alias("total_sales_value"),
        F.col("last_sale_ts"))


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Item count, total stock, items at or below their minimum and their share."""
    agg = inventory.agg(F.count(F.lit(1)).alias("total_items"),
                        F.coalesce(F.sum("current_stock"), F.lit(0)).cast("bigint").alias("total_stock"),
                        F.count_if(F.col("current_stock") <= F.col("minimum_stock")).alias("low_stock_items"))
    return agg.select("total_items", "total_stock", F.col("low_stock_items").cast("bigint").alias("low_stock_items"),
                      F.when(F.col("total_items") > 0,
                             F.lit(100.0) * F.col("low_stock_items") / F.col("total_items"))
                      .otherwise(F.lit(0.0)).alias("low_stock_pct"))


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Items per risk class (High, Medium, Low, No Risk) and their shares.

    The risk table has one row per inventory item, so its row count is the
    item count; No Risk is what the three classes leave.
    """
    agg = risk.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("risk") == "High").alias("high"),
                   F.count_if(F.col("risk") == "Medium").alias("medium"),
                   F.count_if(F.col("risk") == "Low").alias("low"))
    rows = agg.select("total", F.explode(F.array(
        F.struct(F.lit(0).alias("o"), F.lit("High").alias("risk_class"), F.col("high").alias("items")),
        F.struct(F.lit(1).alias("o"), F.lit("Medium").alias("risk_class"), F.col("medium").alias("items")),
        F.struct(F.lit(2).alias("o"), F.lit("Low").alias("risk_class"), F.col("low").alias("items")),
        F.struct(F.lit(3).alias("o"), F.lit("No Risk").alias("risk_class"),
                 (F.col("total") - F.col("high") - F.col("medium") - F.col("low")).alias("items")))).alias("r"))
    return rows.select(F.col("r.risk_class").alias("risk_class"), F.col("r.items").cast("bigint").alias("items"),
                       F.when(F.col("total") > 0, F.lit(100.0) * F.col("r.items") / F.col("total"))
                       .otherwise(F.lit(0.0)).alias("share_pct"), F.col("r.o").alias("o")).orderBy("o").drop("o")


def _covered() -> list[Column]:
    return [F.count_distinct("invoice_id").alias("invoices"), F.min("sale_ts").alias("first_sale_ts"),
            F.max("sale_ts").alias("last_sale_ts")]


def _sold() -> list[Column]:
    return [F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("total"), F.lit(0).cast("decimal(28,2)")).alias("revenue")]


def _summary(totals: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    per_invoice = F.when(F.col("invoices") > 0, F.col("revenue").cast("double") / F.col("invoices")).otherwise(0.0)
    return totals.select(*keys, "invoices", "units", "revenue", per_invoice.alias("revenue_per_invoice"),
                         "first_sale_ts", "last_sale_ts")


def sales_summary(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct invoices, units, revenue, revenue per invoice and the dates covered (per `keys`)."""
    return _summary(sales.groupBy(*keys).agg(*_covered(), *_sold()), keys)


def sales_summary_of_copies(lines: DataFrame) -> DataFrame:
    """`sales_summary` of typed lines among which are copies.

    Copies change neither the invoices nor the dates.  They are dropped for the
    sums alone, so that the tasks that look for them hold little of each line.
    """
    sold = dedupe_lines(lines.select("row_id", "units_sold", "total")).agg(*_sold())
    return _summary(lines.agg(*_covered()).crossJoin(sold))


def _monthly(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return (sales.where(F.col("sale_ts").isNotNull())
            .groupBy(*keys, F.year("sale_ts").alias("year"), F.month("sale_ts").alias("month"))
            .agg(F.sum("units_sold").cast("bigint").alias("units"), F.sum("total").alias("revenue"),
                 F.count_distinct("invoice_id").alias("invoices")))


def monthly_sales(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Units, revenue and distinct invoices per calendar month with sales."""
    m = _monthly(sales, keys)
    period = month_period(F.make_date("year", "month", F.lit(1)))
    return (m.select(*keys, "year", "month", period.alias("period"), "units", "revenue", "invoices")
            .orderBy(*keys, "year", "month"))


def monthly_trends(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The monthly measures in time order with month name and a 'yyyy-MM' label."""
    m = _monthly(sales, keys)
    first = F.make_date("year", "month", F.lit(1))
    return (m.select(*keys, "year", "month", F.date_format(first, "MMMM").alias("month_name"),
                     F.date_format(first, "yyyy-MM").alias("label"), "units", "revenue", "invoices")
            .orderBy(*keys, "year", "month"))


def product_sales(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per SKU and printed name: units, revenue, invoices, revenue per unit; by revenue."""
    agg = (sales.where(F.col("sku").isNotNull() & F.col("product_name").isNotNull())
           .groupBy(*keys, "sku", "product_name")
           .agg(F.sum("units_sold").cast("bigint").alias("units"), F.sum("total").alias("revenue"),
                F.count_distinct("invoice_id").alias("invoices")))
    per_unit = F.when(F.col("units") != 0, F.col("revenue").cast("double") / F.col("units"))
    return (agg.select(*keys, "sku", "product_name", "units", "revenue", "invoices",
                       per_unit.alias("revenue_per_unit"))
            .orderBy(*keys, F.col("revenue").desc_nulls_last(), sku_order(), F.col("product_name").asc_nulls_last()))


def customer_sales(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per customer id and name: revenue, invoices, revenue per invoice, units; by revenue."""
    agg = (sales.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
           .groupBy(*keys, "customer_id", "customer_name")
           .agg(F.sum("total").alias("revenue"), F.count_distinct("invoice_id").alias("invoices"),
                F.sum("units_sold").cast("bigint").alias("units")))
    per_invoice = F.when(F.col("invoices") != 0, F.col("revenue").cast("double") / F.col("invoices"))
    return (agg.select(*keys, "customer_id", "customer_name", "revenue", "invoices",
                       per_invoice.alias("revenue_per_invoice"), "units")
            .orderBy(*keys, F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
                     F.col("customer_name").asc_nulls_last()))


def forecast_periods(forecast: DataFrame) -> list:
    """The distinct forecast months (month ends) in time order.

    The list is bounded by the calendar, not by the data; it is checked
    before it is brought to the driver.
    """
    rows = (forecast.select(F.last_day("forecast_date").alias("p")).distinct().orderBy("p")
            .limit(MAX_PERIODS + 1).collect())
    if len(rows) > MAX_PERIODS:
        raise ValueError(f"forecast spans more than {MAX_PERIODS} months")
    return [r["p"] for r in rows]


def forecast_by_period(forecast: DataFrame) -> DataFrame:
    """Product-by-month matrix of forecast units in long form, 0 in empty cells.

    Periods are time-ordered.  Each SKU's units are gathered into a small map
    (one entry per forecast month) and read along the period list, so the
    matrix is built per SKU without a join.
    """
    periods = forecast_periods(forecast)
    per_sku = (forecast.groupBy("sku", F.last_day("forecast_date").alias("p"))
               .agg(F.sum("forecast_units").cast("bigint").alias("u"))
               .groupBy("sku").agg(F.map_from_entries(F.collect_list(F.struct("p", "u"))).alias("m")))
    period_array = F.array(*[F.lit(p) for p in periods]) if periods else F.array().cast("array<date>")
    cells = per_sku.select("sku", "m", F.explode(period_array).alias("period_end"))
    return cells.select("sku", "period_end", month_period("period_end").alias("forecast_period"),
                        F.coalesce(F.try_element_at(F.col("m"), F.col("period_end")),
                                   F.lit(0).cast("bigint")).alias("units"))
