"""Reporting jobs: sales and inventory views and the three report datasets."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.labels import sku_order
from stockplan.operators import aggregates as agg
from stockplan.operators import clean, periods, ranking, risk, rollups
from stockplan.plans.common import PLANNING_DATE, Inputs
from stockplan.plans.planning import risk_table
from stockplan.session import materialize, new_run_dir
from stockplan.sources.sinks import write_table

# Default date range of the sales report.
REPORT_START = "2024-01-01 00:00:00"
REPORT_END = "2024-06-30 23:59:59"


def sales_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units, total value and last sale time per product."""
    return agg.sales_by_sku(Inputs(spark, data_dir).sales)


def inventory_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned inventory with each product's sales totals."""
    inp = Inputs(spark, data_dir)
    return agg.inventory_with_sales(inp.inventory, inp.sales)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, units, revenue, revenue per invoice and dates covered."""
    inp = Inputs(spark, data_dir)
    return agg.sales_summary(inp.sales) if inp.cleaned else agg.sales_summary_of_copies(inp.typed)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and invoices per calendar month."""
    return agg.monthly_sales(Inputs(spark, data_dir).sales)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly measures as a time-ordered trend table."""
    return agg.monthly_trends(Inputs(spark, data_dir).sales)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product code and printed name, by revenue."""
    return agg.product_sales(Inputs(spark, data_dir).sales)


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per customer id and name, by revenue."""
    return agg.customer_sales(Inputs(spark, data_dir).sales)


def top_product_share(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The best-selling product rows and each one's share of their total."""
    return ranking.top_product_share(agg.product_sales(Inputs(spark, data_dir).sales), n)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The products with the highest revenue."""
    return ranking.top_products(Inputs(spark, data_dir).sales, n)


def _windows(sales: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """The last `days` days up to each day with sales, for each of the lengths."""
    day = F.to_date("sale_ts").alias("day")
    ends = sales.where(F.col("sale_ts").isNotNull()).select(day).distinct()
    after = F.date_add("day", 1).cast("timestamp_ntz")
    return ends.select("day", F.explode(F.array(*map(F.lit, lengths))).alias("days")).select(
        F.struct("day", "days").alias("period_id"), F.date_sub("day", F.col("days") - 1).cast("timestamp_ntz").alias("start"),
        (after - F.expr("INTERVAL 0.000001 SECOND")).alias("end"))


def rolling_top_products(spark: SparkSession, data_dir: str, days: int = 90, n: int = 10) -> DataFrame:
    """The best-selling products of the last `days` days, for every day with sales.

    Shows when a product enters or leaves the products that stock planning should watch most.
    """
    inp = Inputs(spark, data_dir)
    inp.keep_sales("row_id", "sku", "sale_ts", "units_sold", "total", "product_name")
    top = periods.top_products(_windows(inp.sales, (days,)), inp.sales, n)
    return top.select("period_id.day", "rank", "sku", "product_name", "units", "revenue").orderBy("day", "rank")


def rolling_product_counts(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """How many different products were sold in the last 30, 90 and 365 days, for every day with sales.

    A falling count warns of a shrinking assortment; the gap between the lengths shows how many products sell rarely.
    """
    # Repeated lines do not change which products were sold, so each product's sale times are enough.
    sold = materialize(Inputs(spark, data_dir).lines_between(None, None).select("sku", "sale_ts").distinct())
    counts = periods.product_counts(_windows(sold, lengths), sold)
    return counts.select("period_id.day", "period_id.days", "products").orderBy("day", "days")


def trailing_sales_summary(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (1, 3, 12),
                           out_dir: str | None = None) -> DataFrame:
    """Units, revenue and invoices of the month, quarter and year up to each month with sales.

    Writes the monthly figures and invoice sets once; the periods are added up from these tables alone.
    """
    sales = Inputs(spark, data_dir).sales
    out_dir = out_dir or new_run_dir(spark, "trailing_sales_summary")
    tables = {"monthly_totals": rollups.monthly_totals(sales), "monthly_invoices": rollups.monthly_invoices(sales)}
    for name, table in tables.items():
        write_table(table, os.path.join(out_dir, name))
    totals, invoices = (spark.read.parquet(os.path.join(out_dir, name)) for name in tables)
    parts = [rollups.trailing_figures(totals, invoices, n).select(F.lit(n).alias("months"), "*") for n in lengths]
    return reduce(DataFrame.union, parts).orderBy("months", "period_end")


def forecast_by_period(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE) -> DataFrame:
    """Product-by-month matrix of moving-average forecast units, 0 in empty cells."""
    matrix = agg.forecast_by_period(Inputs(spark, data_dir).moving_average(as_of))
    return matrix.orderBy(sku_order(), "period_end")


def forecast_preview(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, n: int = 5) -> DataFrame:
    """All periods of the first products of the forecast matrix in code order."""
    matrix = agg.forecast_by_period(Inputs(spark, data_dir).moving_average(as_of))
    return ranking.forecast_preview(matrix, n)


def inventory_report(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE,
                     out_dir: str | None = None) -> DataFrame:
    """Write the inventory report datasets and return stock with status.

    Datasets: inventory with status, key figures, risk distribution, risk
    and replenishment.  Fails before writing when the inventory is empty.
    """
    inp = Inputs(spark, data_dir)
    base = out_dir or new_run_dir(spark, "inventory_report")
    inventory = inp.inventory
    stocked = ranking.with_stock_status(inventory)
    if stocked.isEmpty():
        raise ValueError("inventory is empty; no report written")
    write_table(stocked, os.path.join(base, "inventory"))
    stored = spark.read.parquet(os.path.join(base, "inventory"))
    write_table(agg.inventory_kpis(stored), os.path.join(base, "inventory_kpis"))
    risk_rows = risk_table(inp, as_of)
    write_table(risk_rows, os.path.join(base, "risk"))
    stored_risk = spark.read.parquet(os.path.join(base, "risk"))
    write_table(agg.risk_distribution(stored_risk), os.path.join(base, "risk_distribution"))
    lr = risk.low_rotation(inp.recent(as_of), as_of)
    write_table(risk.replenishment(stored_risk, lr, sort=False), os.path.join(base, "replenishment"))
    return stored.orderBy("row_id")


def sales_report(spark: SparkSession, data_dir: str, start: str | None = REPORT_START, end: str | None = REPORT_END,
                 out_dir: str | None = None) -> DataFrame:
    """Write the sales report datasets for an inclusive date range and return its lines.

    The detail is written once, partitioned by year and month; the summary,
    monthly, trend, product and customer tables are computed from the
    written detail, so the cleaning runs once.  Fails before writing when
    no line falls in the range.
    """
    base = out_dir or new_run_dir(spark, "sales_report")
    lines = Inputs(spark, data_dir).lines_between(start, end).where(F.col("sale_ts").isNotNull())
    if lines.isEmpty():
        raise ValueError("no sales in the requested range; no report written")
    detail = clean.dedupe_lines(lines)
    path = os.path.join(base, "detail")
    write_table(detail, path, ["year", "month"])
    stored = spark.read.parquet(path).select(*detail.columns)
    for name, table in (("sales_summary", agg.sales_summary(stored)), ("monthly_sales", agg.monthly_sales(stored)),
                        ("monthly_trends", agg.monthly_trends(stored)), ("product_sales", agg.product_sales(stored)),
                        ("customer_sales", agg.customer_sales(stored))):
        write_table(table, os.path.join(base, name))
    return stored.orderBy("row_id")


def forecast_report(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE,
                    out_dir: str | None = None) -> DataFrame:
    """Write the forecast report datasets and return the forecast rows.

    Datasets: forecast rows, the product-by-period matrix and the stock
    coverage of the forecast.  Fails before writing when the forecast is empty.
    """
    inp = Inputs(spark, data_dir)
    base = out_dir or new_run_dir(spark, "forecast_report")
    forecast = inp.moving_average(as_of)
    if forecast.isEmpty():
        raise ValueError("forecast is empty; no report written")
    write_table(forecast, os.path.join(base, "forecast"))
    stored = spark.read.parquet(os.path.join(base, "forecast"))
    write_table(agg.forecast_by_period(stored), os.path.join(base, "forecast_by_period"))
    write_table(risk.forecast_coverage(inp.inventory, stored, sort=False), os.path.join(base, "forecast_coverage"))
    return stored.orderBy(sku_order(), "step")


def write_period_reports(spark: SparkSession, sales: DataFrame, periods: DataFrame, base: str) -> None:
    """Sales report datasets for the periods of many questions, each period once.

    `periods` has question_id, start and end (both NULL for all of time).  The
    table `questions` says which period each question asked for, and every other
    dataset is keyed by `report_period`.  Bounded periods meet their lines through an
    equi-join on the sale month (each lists its months, bounded by the calendar)
    followed by the exact bounds; all of time is the sales table itself.
    """
    keys = ("report_period",)
    stamp = lambda c: F.date_format(c, "yyyyMMddHHmmss")
    named = materialize(periods.withColumn(
        "report_period", F.when(F.col("start").isNull(), "all").otherwise(F.concat_ws("-", stamp("start"), stamp("end")))))
    write_table(named.select("question_id", "report_period"), os.path.join(base, "questions"))
    bounded = named.where("start <= end").select("report_period", "start", "end").distinct().select(
        "*", F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("_month"))
    dated = sales.where(F.col("sale_ts").isNotNull()).withColumn("_month", F.trunc("sale_ts", "month"))
    detail = (bounded.join(dated, "_month")
              .where((F.col("sale_ts") >= F.col("start")) & (F.col("sale_ts") <= F.col("end")))
              .select("report_period", *sales.columns))
    if not named.where("report_period = 'all'").isEmpty():
        detail = detail.unionByName(sales.select(F.lit("all").alias("report_period"), *sales.columns))
    path = os.path.join(base, "detail")
    write_table(detail, path, ["report_period"])
    stored = spark.read.parquet(path)
    for name, table in (("sales_summary", agg.sales_summary(stored, keys)),
                        ("monthly_sales", agg.monthly_sales(stored, keys)),
                        ("monthly_trends", agg.monthly_trends(stored, keys)),
                        ("product_sales", agg.product_sales(stored, keys)),
                        ("customer_sales", agg.customer_sales(stored, keys))):
        write_table(table, os.path.join(base, name))
