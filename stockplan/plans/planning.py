"""Stock planning jobs: loading, risk, replenishment, coverage and alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.functions.labels import PRIORITY_ORDER, RISK_ORDER, rank_of, sku_order
from stockplan.operators import alerts, clean, codes, product_changes, ranking, risk
from stockplan.operators.aggregates import inventory_kpis as _inventory_kpis
from stockplan.operators.aggregates import risk_distribution as _risk_distribution
from stockplan.operators.forecast import MovingAverage, forecast
from stockplan.operators.series import demand_series, monthly_units
from stockplan.operators.series import monthly_demand as _monthly_demand
from stockplan.plans.common import HORIZON, PLANNING_DATE, Inputs
from stockplan.session import materialize, new_run_dir
from stockplan.sources.sinks import write_table
from stockplan.sources.tables import read_csv_exports


def _written(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write `df` and hand back the stored table, so what a job returns is what it published."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def _risk_sorted(df: DataFrame) -> DataFrame:
    return df.orderBy(rank_of("risk", RISK_ORDER), sku_order())


def _replenishment_sorted(df: DataFrame) -> DataFrame:
    return df.orderBy(rank_of("priority", PRIORITY_ORDER), sku_order())


# ---------------------------------------------------------------- loading

def load_stock_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw inventory sheet and write the inventory table.

    Fails before writing anything when a required header is missing.  Also
    writes the data-quality counts (rows kept, duplicates, unreadable dates)
    beside the table.
    """
    inp = Inputs(spark, data_dir)
    raw = inp.raw("stock_sheet")
    inventory = clean.clean_inventory(raw)
    out_dir = out_dir or new_run_dir(spark, "load_stock_sheet")
    stored = _written(spark, inventory, os.path.join(out_dir, "inventory"))
    write_table(_counts_of(stored, raw.count(), "last_update", "inventory"), os.path.join(out_dir, "cleaning_counts"))
    return stored


def load_invoice_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw invoice lines and write sales partitioned by year and month.

    Re-delivered copies of a line count once.  The count of unreadable sale
    dates is written beside the table.
    """
    inp = Inputs(spark, data_dir)
    sales = clean.dedupe_lines(clean.clean_sales(inp.raw("invoice_lines"), dedupe=False), whole=True)
    out_dir = out_dir or new_run_dir(spark, "load_invoice_lines")
    # Each month goes to as many tasks as its size needs, not to all of them.
    stored = _written(spark, sales.hint("rebalance", "year", "month"), os.path.join(out_dir, "sales"), ["year", "month"])
    write_table(_counts_of(stored, inp.raw("invoice_lines").count(), "sale_ts", "sales"),
                os.path.join(out_dir, "cleaning_counts"))
    return stored.select(*sales.columns)


def load_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str | None = None,
                     as_of: str = PLANNING_DATE) -> DataFrame:
    """Load sales sheets exported file by file as CSV into one cleaned sales table.

    Headers may differ between the files (see `read_csv_exports`); a missing
    required one fails the job before it writes.  Monthly demand, computed from
    the written sales, lies beside them.
    """
    sales = clean.dedupe_by_month(clean.clean_sales(read_csv_exports(spark, csv_dir, clean.SALES_REQUIRED), dedupe=False))
    out_dir = out_dir or new_run_dir(spark, "load_csv_exports")
    stored = _written(spark, sales, os.path.join(out_dir, "sales"), ["year", "month"])
    write_table(_monthly_demand(clean.history(stored, as_of)), os.path.join(out_dir, "monthly_demand"))
    return stored.select(*sales.columns)


def quarantine_invoice_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside the invoice lines that cleaning would silently misread.

    Writes `quarantine` (the cells as given, with the reasons) and `sales` (all
    other lines, cleaned); every line is in exactly one of them.  Returns the
    quarantined lines.
    """
    out_dir = out_dir or new_run_dir(spark, "quarantine_invoice_lines")
    checked = clean.with_faults(Inputs(spark, data_dir).raw("invoice_lines"))
    good = clean.dedupe_lines(clean.clean_sales(checked.where(F.size("reasons") == 0), dedupe=False), whole=True)
    write_table(good.hint("rebalance", "year", "month"), os.path.join(out_dir, "sales"), ["year", "month"])
    bad = clean.dedupe_lines(checked.where(F.size("reasons") > 0).select(
        F.col("row_no").alias("row_id"), "reasons", "product_code", "units_sold", "sale_date", "invoice_id", "total",
        "loaded_at"))
    return _written(spark, bad, os.path.join(out_dir, "quarantine")).orderBy("row_id")


def _counts_of(stored: DataFrame, raw_rows: int, date_col: str, source: str) -> DataFrame:
    """Data-quality counts from a written table and the raw row count (no second cleaning pass)."""
    return stored.agg(F.count(F.lit(1)).alias("rows_kept"),
                      F.count_if(F.col(date_col).isNull()).alias("unparsed_dates")).select(
        F.lit(source).alias("source"), F.lit(raw_rows).cast("bigint").alias("raw_rows"), "rows_kept",
        (F.lit(raw_rows) - F.col("rows_kept")).alias("duplicate_rows"), "unparsed_dates")


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept, dropped as duplicates and with unreadable dates, per sheet."""
    inp = Inputs(spark, data_dir)
    return clean.cleaning_counts(inp.raw("stock_sheet"), inp.raw("invoice_lines"))


def filter_sales(spark: SparkSession, data_dir: str, start: str | None = "2023-11-01 00:00:00",
                 end: str | None = "2024-02-29 23:59:59") -> DataFrame:
    """Cleaned sales lines with start <= sale_ts <= end."""
    return (clean.dedupe_lines(Inputs(spark, data_dir).lines_between(start, end))
            .select("row_id", "sku", "units_sold", "sale_ts", "invoice_id", "total"))


def unmatched_sales_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes that sell but are missing from the stock sheet, so planning ignores them.

    Each comes with what it sold and the listed code that differs from it only
    in case or surrounding white space, if there is one.
    """
    inp = Inputs(spark, data_dir)
    plain = codes.plain_code
    sold = inp.sales.where("sku is not null").groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total").cast("decimal(28,2)").alias("revenue"), F.max("sale_ts").alias("last_sale"))
    listed = inp.inventory.where("sku is not null").select("sku", "row_id")
    near = (listed.where(plain("sku") != "").groupBy(plain("sku").alias("_plain"))
            .agg(F.min_by("sku", "row_id").alias("suggested_sku")))
    return (sold.join(listed, "sku", "left_anti").withColumn("_plain", plain("sku")).join(near, "_plain", "left")
            .select("sku", "lines", "units", "revenue", "last_sale", "suggested_sku")
            .orderBy(F.col("revenue").desc(), "sku"))


def sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the figures of each month of sale grew from one month of loading to the next."""
    sales = Inputs(spark, data_dir).sales.where("sale_ts is not null")
    months = sales.groupBy(F.last_day("sale_ts").alias("month_end"), F.last_day("loaded_at").alias("load_month_end")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total").cast("decimal(28,2)").alias("revenue"))
    so_far = Window.partitionBy("month_end").orderBy("load_month_end")
    return (months.withColumn("units_to_date", F.sum("units").over(so_far).cast("bigint"))
            .withColumn("revenue_to_date", F.sum("revenue").over(so_far).cast("decimal(28,2)"))
            .orderBy("month_end", "load_month_end"))


# ---------------------------------------------------------------- risk

def risk_table(inp: Inputs, as_of: str = PLANNING_DATE, safety_stock_factor: float = 1.5) -> DataFrame:
    """Unsorted risk rows from the default moving-average forecast."""
    return risk.stockout_risk(inp.inventory, inp.moving_average(as_of), safety_stock_factor, sort=False)


def stockout_risk_run(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE,
                      out_dir: str | None = None) -> DataFrame:
    """Which products will run short in the next three months.

    Cleaned stock against a three-month moving-average forecast of sales
    history; writes the risk table and returns it in risk order.
    """
    inp = Inputs(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "stockout_risk_run")
    return _risk_sorted(_written(spark, risk_table(inp, as_of), os.path.join(out_dir, "risk")))


def replan_mistyped_codes(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE,
                          out_dir: str | None = None) -> DataFrame:
    """Stockout risk with the sales under mistyped codes counted for the products they mean.

    Demand and risk without these sales stand beside it, and the codes that were
    corrected.  Also writes `corrections` (every unlisted code with its correction) and
    `ambiguous` (codes that could mean several products, which are left alone).
    """
    inp = Inputs(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "replan_mistyped_codes")
    sold = clean.clean_sales(inp.raw("invoice_lines"), dedupe=False).select("sku")
    meanings = _written(spark, codes.code_meanings(sold, inp.inventory), os.path.join(out_dir, "code_meanings"))
    write_table(meanings.select("sku", "corrected_sku"), os.path.join(out_dir, "corrections"))
    write_table(meanings.where(F.size("candidates") > 1).select("sku", "candidates"), os.path.join(out_dir, "ambiguous"))

    monthly = materialize(monthly_units(inp.history(as_of)))
    corrected = codes.with_corrected_codes(monthly, meanings).groupBy("sku", "month_end").agg(F.sum("units").alias("units"))
    before, after = (risk.stockout_risk(inp.inventory, forecast(demand_series(units), MovingAverage(), HORIZON), sort=False)
                     for units in (monthly, corrected))
    before = before.select(F.col("sku").alias("_sku"), F.col("total_demand").alias("total_demand_before"),
                           F.col("risk").alias("risk_before"))
    meant = (meanings.where(F.col("corrected_sku").isNotNull()).groupBy(F.col("corrected_sku").alias("_meant"))
             .agg(F.sort_array(F.collect_list("sku")).alias("corrected_codes")))
    rows = (after.join(before, F.col("sku").eqNullSafe(F.col("_sku"))).join(meant, F.col("sku") == F.col("_meant"), "left")
            .withColumn("corrected_codes", F.coalesce("corrected_codes", F.array().cast("array<string>")))
            .drop("_sku", "_meant"))
    return _risk_sorted(_written(spark, rows, os.path.join(out_dir, "risk")))


def risk_outcomes(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, days: int = 90,
                  out_dir: str | None = None) -> DataFrame:
    """How the stockout risk classes held up against the stock counted afterwards.

    Also writes, per risk class, how many products were counted and how many
    of them ran out.
    """
    inp = Inputs(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "risk_outcomes")
    rows = _written(spark, risk.risk_outcomes(risk_table(inp, as_of), inp.raw("stock_updates"), as_of, days),
                    os.path.join(out_dir, "outcomes"))
    write_table(rows.groupBy("risk").agg(F.count(F.lit(1)).alias("products"),
                                         F.count_if(F.col("counts") > 0).alias("counted"),
                                         F.count_if(F.col("days_to_zero").isNotNull()).alias("ran_out")),
                os.path.join(out_dir, "by_risk"))
    return _risk_sorted(rows)


def inventory_with_demand(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE) -> DataFrame:
    """Cleaned inventory with each SKU's total forecast demand over the horizon."""
    inp = Inputs(spark, data_dir)
    return (risk.inventory_with_demand(inp.inventory, inp.moving_average(as_of))
            .select("row_id", "sku", "current_stock", "minimum_stock", "total_demand"))


def low_rotation(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, months: int = 3,
                 threshold: int = 3) -> DataFrame:
    """Products that sold at most `threshold` units in the `months` before `as_of`."""
    inp = Inputs(spark, data_dir)
    return risk.low_rotation(inp.recent(as_of, months), as_of, months, threshold)


def low_rotation_share(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, months: int = 3,
                       threshold: int = 3) -> DataFrame:
    """Share of products sold in the window that are low rotation."""
    inp = Inputs(spark, data_dir)
    return risk.low_rotation_share(inp.recent(as_of, months), as_of, months, threshold)


def _replenishment(inp: Inputs, as_of: str) -> DataFrame:
    lr = risk.low_rotation(inp.recent(as_of), as_of)
    return risk.replenishment(risk_table(inp, as_of), lr, sort=False)


def replenishment(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE) -> DataFrame:
    """Order recommendation per product: priority, action and quantity."""
    return _replenishment_sorted(_replenishment(Inputs(spark, data_dir), as_of))


def replan_after_changes(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE,
                         out_dir: str | None = None) -> DataFrame:
    """Order recommendations for the inventory after its edits, removals and code changes.

    Each product's sales history follows it to its new code; `sales_skus` names the
    codes under which it was sold.  Writes the replenishment table.
    """
    inp = Inputs(spark, data_dir)
    merged = product_changes.merge_product_changes(inp.inventory, inp.raw("stock_updates"), inp.raw("product_changes"))
    inventory = materialize(merged.fillna(0, ["current_stock", "minimum_stock"]))
    sold = clean.clean_sales(inp.raw("invoice_lines"), dedupe=False).select("sku")
    now = materialize(product_changes.codes_after_changes(sold, inp.raw("product_changes")))

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(now, "sku").withColumn("sku", F.col("current_sku")).select(*rows.columns)

    monthly = moved(monthly_units(inp.history(as_of))).groupBy("sku", "month_end").agg(F.sum("units").alias("units"))
    rows = risk.stockout_risk(inventory, forecast(demand_series(monthly), MovingAverage(), HORIZON), sort=False)
    plan = risk.replenishment(rows, risk.low_rotation(moved(inp.recent(as_of)), as_of), sort=False)
    names = now.groupBy(F.col("current_sku").alias("sku")).agg(F.sort_array(F.collect_list(now["sku"])).alias("sales_skus"))
    plan = plan.join(names, "sku", "left").withColumn("sales_skus", F.coalesce("sales_skus", F.array().cast("array<string>")))
    out_dir = out_dir or new_run_dir(spark, "replan_after_changes")
    return _replenishment_sorted(_written(spark, plan, os.path.join(out_dir, "replenishment")))


def replenishment_run(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE,
                      out_dir: str | None = None) -> DataFrame:
    """Raw sheets to replenishment decisions and alerts.

    Writes the risk table, the replenishment table, the three alert tables
    (20 alerts each at most) and the digest text; returns the replenishment
    table.  Alerts are built from the written risk and replenishment tables,
    so every published table agrees with the others.
    """
    inp = Inputs(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "replenishment_run")
    risk_rows = _written(spark, risk_table(inp, as_of), os.path.join(out_dir, "risk"))
    lr = _written(spark, risk.low_rotation(inp.recent(as_of), as_of), os.path.join(out_dir, "low_rotation"))
    plan = _written(spark, risk.replenishment(risk_rows, lr, sort=False), os.path.join(out_dir, "replenishment"))
    numbered = [_written(spark, table, os.path.join(out_dir, name + "_numbered")) for name, table in (
        ("stockout_alerts", alerts.stockout_alerts(risk_rows, as_of, numbered=True)),
        ("replenishment_alerts", alerts.replenishment_alerts(plan, as_of, numbered=True)),
        ("low_rotation_alerts", alerts.low_rotation_alerts(lr, as_of, numbered=True)))]
    for name, table in zip(("stockout_alerts", "replenishment_alerts", "low_rotation_alerts"), numbered):
        write_table(table.orderBy("alert_no").drop("alert_no"), os.path.join(out_dir, name))
    write_table(alerts.alert_digest(*numbered), os.path.join(out_dir, "alert_digest"))
    return _replenishment_sorted(plan)


def forecast_coverage(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE) -> DataFrame:
    """How far current stock covers each product's forecast demand."""
    inp = Inputs(spark, data_dir)
    return risk.forecast_coverage(inp.inventory, inp.moving_average(as_of))


def critical_coverage(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, n: int = 10) -> DataFrame:
    """The `n` products with insufficient stock and the lowest coverage."""
    inp = Inputs(spark, data_dir)
    return ranking.critical_coverage(risk.forecast_coverage(inp.inventory, inp.moving_average(as_of), sort=False), n)


def top_risks(spark: SparkSession, data_dir: str, level: str | None = None, n: int = 10,
              as_of: str = PLANNING_DATE) -> DataFrame:
    """The first `n` products by risk rank, optionally of one class."""
    return ranking.top_risks(risk_table(Inputs(spark, data_dir), as_of), level, n)


# ---------------------------------------------------------------- alerts

def stockout_alerts(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, limit: int = 20) -> DataFrame:
    """Alert records for the products most at risk of running out."""
    return alerts.stockout_alerts(risk_table(Inputs(spark, data_dir), as_of), as_of, limit)


def replenishment_alerts(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE,
                         limit: int = 20) -> DataFrame:
    """Alert records for the products that need an order, most urgent first."""
    return alerts.replenishment_alerts(_replenishment(Inputs(spark, data_dir), as_of), as_of, limit)


def low_rotation_alerts(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, limit: int = 20) -> DataFrame:
    """Informational alerts for slow-selling products, fewest units first."""
    inp = Inputs(spark, data_dir)
    return alerts.low_rotation_alerts(risk.low_rotation(inp.recent(as_of), as_of), as_of, limit)


def alert_digest(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE, limit: int = 20) -> DataFrame:
    """One digest text of all alerts, by type and severity."""
    inp = Inputs(spark, data_dir)
    risk_rows = risk_table(inp, as_of)
    lr = risk.low_rotation(inp.recent(as_of), as_of)
    plan = risk.replenishment(risk_rows, lr, sort=False)
    return alerts.alert_digest(alerts.stockout_alerts(risk_rows, as_of, limit, numbered=True),
                               alerts.replenishment_alerts(plan, as_of, limit, numbered=True),
                               alerts.low_rotation_alerts(lr, as_of, limit, numbered=True))


# ---------------------------------------------------------------- inventory views

def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock status of every product against its minimum."""
    return ranking.with_stock_status(Inputs(spark, data_dir).inventory).select(
        "row_id", "sku", "product", "current_stock", "minimum_stock", "stock_status")


def lowest_stock(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The `n` products with the least stock on hand."""
    return ranking.lowest_stock(Inputs(spark, data_dir).inventory, n)


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count, total stock and items at or below their minimum."""
    return _inventory_kpis(Inputs(spark, data_dir).inventory)


def risk_distribution(spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE) -> DataFrame:
    """Items per stockout risk class and their shares."""
    inp = Inputs(spark, data_dir)
    return _risk_distribution(risk_table(inp, as_of))
