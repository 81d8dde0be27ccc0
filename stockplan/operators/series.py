"""Monthly demand series.

Sales are summed per key and calendar month first.  That aggregation runs
partially on the map side, so a product that owns a large share of all lines
still reaches the shuffle as one row per month and task.  The monthly rows of
each key are then gathered into one array; its length is the number of
months in the key's span, which the calendar bounds, not the data volume.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_units(sales: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Units per key and month, labelled by the month's last day.

    Expects lines with non-NULL keys and sale_ts (see `clean.history`).
    """
    return (sales.groupBy(*keys, F.last_day("sale_ts").alias("month_end"))
            .agg(F.sum("units_sold").cast("bigint").alias("units")))


def demand_series(monthly: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """One row per key: its months from the first to the last month with sales,
    gap months as 0.

    Columns: keys, first_month, last_month, n (months), months (array<date>),
    y (array<bigint>, units in month order).
    """
    per_key = monthly.groupBy(*keys).agg(
        F.min("month_end").alias("first_month"),
        F.max("month_end").alias("last_month"),
        F.map_from_entries(F.collect_list(F.struct("month_end", "units"))).alias("by_month"),
    )
    months = F.transform(
        F.sequence(F.trunc("first_month", "month"), F.trunc("last_month", "month"), F.expr("INTERVAL 1 MONTH")),
        lambda d: F.last_day(d),
    )
    with_months = per_key.withColumn("months", months)
    return with_months.select(
        *keys, "first_month", "last_month",
        F.size("months").alias("n"),
        "months",
        F.transform("months", lambda d: F.coalesce(F.try_element_at(F.col("by_month"), d),
                                                   F.lit(0).cast("bigint"))).alias("y"),
    )


def series_long(series: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Long form of `demand_series`: one row per key and month."""
    return (series.select(*keys, F.explode(F.arrays_zip(F.col("months").alias("month_end"),
                                                         F.col("y").alias("units"))).alias("p"))
            .select(*keys, F.col("p.month_end").alias("month_end"), F.col("p.units").alias("units")))


def monthly_demand(sales: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Monthly units per key over its own active span, gap months as 0."""
    return series_long(demand_series(monthly_units(sales, keys), keys), keys)
