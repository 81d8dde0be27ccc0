"""Monthly sales figures from which longer periods are added up without the invoice lines.

Units and revenue add up, but invoice counts do not: the lines of one invoice may lie in
several months.  Each month therefore keeps the exact set of its invoice numbers as
bitmaps, which are merged before they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per month of sale; lines without a sale time are left out."""
    return sales.where(F.col("sale_ts").isNotNull()).groupBy(F.last_day("sale_ts").alias("month_end")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total").cast("decimal(28,2)").alias("revenue"))


def monthly_invoices(sales: DataFrame) -> DataFrame:
    """The invoice numbers of each month as bitmaps.

    One row holds 32,768 successive numbers, so no row grows with the sales.
    """
    known = sales.where(F.col("sale_ts").isNotNull() & F.col("invoice_id").isNotNull())
    bucket = F.bitmap_bucket_number("invoice_id").alias("bucket")
    return known.groupBy(F.last_day("sale_ts").alias("month_end"), bucket).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("invoice_id")).alias("bits"))


def trailing_figures(totals: DataFrame, invoices: DataFrame, months: int) -> DataFrame:
    """Lines, units, revenue and invoices of the `months` months up to each month with sales, by `period_end`."""
    back = F.sequence(F.lit(0), F.lit(months - 1))
    windows = F.broadcast(totals.select(F.col("month_end").alias("period_end"), F.explode(
        F.transform(back, lambda k: F.last_day(F.add_months("month_end", -k)))).alias("month_end")))
    sums = totals.join(windows, "month_end").groupBy("period_end").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    counts = (invoices.join(windows, "month_end").groupBy("period_end", "bucket")
              .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n")).groupBy("period_end").agg(F.sum("n").alias("invoices")))
    return sums.join(counts, "period_end", "left").fillna(0, ["invoices"])
