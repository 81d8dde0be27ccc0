"""Sales of many overlapping periods at once, without a row per period and product.

Totals are differences of running totals.  The best products of a period are
found by a threshold search over monthly and daily lists, and its distinct
products by counting the sales that are the first of their product in the period.

Periods have the columns `period_id`, `start` and `end`; both bounds belong to
the period.  One that ends before it starts has no sales.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.labels import sku_order
from stockplan.session import materialize

SUMS = ("units", "revenue", "lines")
# Periods up to this many days are searched in daily lists, longer ones in monthly lists.
DAILY_LISTS = 8
# Gains are looked up by their power of two, from below a cent up to the largest sum of money.
LOWEST_GAIN, HIGHEST_GAIN = -8, 90
# Periods that a grid of counts covers, and grids that a task holds at once.
GRID_PERIODS, GRIDS = 1000, 16


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sale_ts").isNotNull()).select(
        "row_id", "sku", "sale_ts", F.to_date("sale_ts").alias("day"), F.col("units_sold").alias("units"),
        F.col("total").alias("revenue"), F.lit(1).cast("bigint").alias("lines"), "product_name")


def _summed(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(*(F.sum(c).alias(c) for c in SUMS))


def _running(window) -> list[Column]:
    return [F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in SUMS]


def sales_before(points: DataFrame, lines: DataFrame, *by: str) -> DataFrame:
    """Units, revenue and lines sold before each time `t` of `points`, for its key `by`.

    Whole days are added up over the calendar; exact times are read only for the
    days on which a point lies.  Lines of other keys are left out first, as points mostly
    ask for a few of many products.
    """
    if by:
        lines = lines.join(points.select(*by).distinct(), [*by], "left_semi")
    zeros = [F.lit(0).alias(c) for c in SUMS]
    points = points.select(*by, "t", F.to_date("t").alias("day")).distinct()
    days = points.select(*by, "day").distinct()
    by_day = _summed(_summed(lines, *by, "day").union(days.select("*", *zeros)), *by, "day")
    earlier = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sold = _summed(lines.join(days, [*by, "day"], "left_semi"), *by, "day", "sale_ts")
    marked = sold.select(*by, "day", F.col("sale_ts").alias("t"), F.lit(True).alias("sold"), *SUMS).union(
        points.select(*by, "day", "t", F.lit(False), *zeros))
    until = Window.partitionBy(*by, "day").orderBy("t", "sold").rowsBetween(Window.unboundedPreceding, 0)
    parts = marked.select(*by, "day", "t", "sold", *_running(until)).where("not sold").drop("sold")
    whole = by_day.select(*by, "day", *_running(earlier)).toDF(*by, "day", *(f"{c}_ahead" for c in SUMS))
    return parts.join(whole, [*by, "day"]).select(*by, "t", *((F.col(c) + F.col(f"{c}_ahead")).alias(c) for c in SUMS))


def _totals(asked: DataFrame, lines: DataFrame, *by: str) -> DataFrame:
    after = F.col("end") + F.expr("INTERVAL 0.000001 SECOND")
    bounds = F.array(F.struct(F.col("start").alias("t"), F.lit(-1).alias("sign")), F.struct(after.alias("t"), F.lit(1).alias("sign")))
    points = asked.where(F.col("start") <= F.col("end")).select("period_id", *by, F.inline(bounds))
    return (points.join(sales_before(points, lines, *by), [*by, "t"]).groupBy("period_id", *by)
            .agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in SUMS))
            .withColumn("revenue", F.col("revenue").cast("decimal(28,2)")))


def period_totals(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """`period_id`, `units`, `revenue` and `lines` of each period."""
    return _totals(periods, _dated(sales))


def _lists_of(periods: DataFrame) -> DataFrame:
    """The days or months that hold a period: `period_id`, `daily`, `unit`."""
    first, last = F.to_date("start"), F.to_date("end")
    daily = F.date_diff(last, first) < DAILY_LISTS
    units = F.when(daily, F.sequence(first, last)).otherwise(
        F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))
    return periods.select("period_id", daily.alias("daily"), F.explode(units).alias("unit"))


def _size(gain: Column) -> Column:
    power = F.when(gain > 0, F.floor(F.log2(gain.cast("double")))).otherwise(LOWEST_GAIN)
    return F.greatest(F.lit(LOWEST_GAIN), power).cast("int")


def top_products(periods: DataFrame, sales: DataFrame, n: int = 10, depth: int = 20) -> DataFrame:
    """The `n` products with the highest revenue in each period, equal revenues by code.

    Returns `period_id`, `rank`, `sku`, `product_name` (of the period's first line
    with a name), `units` and `revenue`.

    A product's gain in a month, its sales without returns, is at least its revenue in any part of
    that month.  The first `depth` products of each list give a revenue that the last
    product of the answer reaches at least.  Whatever beats it in m lists must
    have an m-th of it in one of them, so only such entries are looked at further.
    """
    periods = periods.where(F.col("start") <= F.col("end")).select("period_id", "start", "end")
    lines = _dated(sales.where(F.col("sku").isNotNull()))
    units = materialize(_lists_of(periods))
    gain = F.sum(F.greatest("revenue", F.lit(0))).alias("gain")
    days = units.where("daily").select(F.col("unit").alias("day")).distinct()
    lists = materialize(
        lines.groupBy(F.lit(False).alias("daily"), F.trunc("day", "month").alias("unit"), "sku").agg(gain)
        .union(lines.join(days, "day", "left_semi").groupBy(F.lit(True), "day", "sku").agg(gain))
        .withColumn("size", _size(F.col("gain"))))

    first_of = Window.partitionBy("daily", "unit").orderBy(F.desc("gain"), "sku")
    heads = lists.withColumn("at", F.row_number().over(first_of)).where(F.col("at") <= depth)
    seen = materialize(units.join(heads, ["daily", "unit"]).select("period_id", "sku").distinct())
    found = materialize(_totals(periods.join(seen, "period_id"), lines, "sku").where("lines > 0"))

    reached = found.groupBy("period_id").agg(F.get(F.sort_array(F.collect_list("revenue"), False), F.lit(n - 1)).alias("bar"))
    bars = (units.groupBy("period_id").agg(F.count("*").alias("m")).join(reached, "period_id", "left")
            .withColumn("bar", F.greatest(F.coalesce("bar", F.lit(0)), F.lit(0))))
    share = F.greatest(_size(F.col("bar") / F.col("m")) - 1, F.lit(LOWEST_GAIN))
    wanted = units.join(bars, "period_id").withColumn("size", F.explode(F.sequence(share, F.lit(HIGHEST_GAIN))))
    # A bar of 0 sets no limit: returns can take any product below it.
    able = (F.col("bar") == 0) | (F.col("gain") * F.col("m") >= F.col("bar"))
    more = (wanted.join(lists, ["daily", "unit", "size"]).where(able).groupBy("period_id", "sku", "m", "bar")
            .agg(F.sum("gain").alias("gain"), F.count("*").alias("k"))
            .where((F.col("bar") == 0) | (F.col("gain") * F.col("m") >= F.col("bar") * F.col("k")))
            .join(seen, ["period_id", "sku"], "left_anti").select("period_id", "sku"))
    found = found.union(_totals(periods.join(materialize(more), "period_id"), lines, "sku").where("lines > 0"))

    best = Window.partitionBy("period_id").orderBy(F.desc("revenue"), sku_order())
    top = materialize(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).join(periods, "period_id"))
    return (top.join(_first_names(top, lines), ["period_id", "sku"], "left")
            .select("period_id", "rank", "sku", "product_name", "units", "revenue"))


def _first_names(asked: DataFrame, lines: DataFrame) -> DataFrame:
    """The name on the first line that has one, for each period and product asked."""
    first = F.min(F.struct("row_id", "product_name")).alias("first")
    asked = asked.select("period_id", "sku", "start", "end", F.to_date("start").alias("from"), F.to_date("end").alias("to"))
    edges = asked.withColumn("day", F.explode(F.array_distinct(F.array("from", "to"))))
    named = lines.where(F.col("product_name").isNotNull()).join(asked.select("sku").distinct(), "sku", "left_semi")
    whole_days = (asked.join(named.groupBy("sku", "day").agg(first), "sku")
                  .where((F.col("day") > F.col("from")) & (F.col("day") < F.col("to"))).select("period_id", "sku", "first"))
    times = named.join(edges.select("sku", "day").distinct(), ["sku", "day"], "left_semi").groupBy("sku", "day", "sale_ts").agg(first)
    parts = (edges.join(times, ["sku", "day"]).where(F.col("sale_ts").between(F.col("start"), F.col("end")))
             .select("period_id", "sku", "first"))
    return (whole_days.union(parts).groupBy("period_id", "sku")
            .agg(F.min("first")["product_name"].alias("product_name")))


def _micros(t: Column) -> Column:
    """Microseconds since 1970, whatever the session's time zone."""
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    return F.unix_date(F.to_date(t)).cast("bigint") * 86_400_000_000 + (seconds * 1_000_000).cast("bigint")


def _first_sales(blocks: list[np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Count, for each period (start, end), the sales in it whose product's previous sale lies before it.

    Sales are put on a grid of the starts after the previous sale and the ends
    from the sale on; sums over the grid answer all periods of a block.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bounds = [(np.unique(b[:, 0]), np.unique(b[:, 1])) for b in blocks]
        grids = [(np.zeros((len(s) + 1, len(e) + 1), np.int32), np.zeros(len(s) + 1, np.int64)) for s, e in bounds]
        for rows in batches:
            t, previous = rows["t"].to_numpy(), rows["previous"].to_numpy()
            for (starts, ends), (grid, before) in zip(bounds, grids):
                np.add.at(grid, (np.searchsorted(starts, previous, "right"), np.searchsorted(ends, t)), 1)
                before += np.bincount(np.searchsorted(starts, t, "right"), minlength=len(before))
        for block, (starts, ends), (grid, before) in zip(blocks, bounds, grids):
            at = np.searchsorted(starts, block[:, 0])
            sums = grid.cumsum(0, dtype=np.int64).cumsum(1)[at, np.searchsorted(ends, block[:, 1])]
            yield pd.DataFrame({"start": block[:, 0], "end": block[:, 1], "products": sums - before.cumsum()[at]})

    return count


def product_counts(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """`period_id` and `products`, the number of different products sold in each period.

    Of a product's sales on one day, the first and the last tell whether it was
    sold in a period that reaches beyond that day; only days with a period of their own need every
    sale.  The periods are few against the sales, so tasks hold them, up to 16,000 in a pass.
    """
    periods = periods.where(F.col("start") <= F.col("end"))
    asked = periods.select(_micros(F.col("start")).alias("start"), _micros(F.col("end")).alias("end")).distinct()
    lines = (sales.where(F.col("sku").isNotNull() & F.col("sale_ts").isNotNull())
             .select("sku", "sale_ts", F.to_date("sale_ts").alias("day")))
    within = periods.where(F.to_date("start") == F.to_date("end")).select(F.to_date("start").alias("day")).distinct()
    edges = lines.groupBy("sku", "day").agg(F.array(F.min("sale_ts"), F.max("sale_ts")).alias("edges"))
    times = (edges.select("sku", F.explode("edges").alias("sale_ts"))
             .union(lines.join(within, "day", "left_semi").select("sku", "sale_ts")).distinct())
    previous = F.lag("t").over(Window.partitionBy("sku").orderBy("t"))
    sold = times.select("sku", _micros(F.col("sale_ts")).alias("t")).select(
        "t", F.coalesce(previous, F.lit(-(1 << 62))).alias("previous"))

    passes = asked.count() // (GRID_PERIODS * GRIDS) + 1
    counts = None
    for k in range(passes):
        own = asked.where(F.pmod(F.xxhash64("start", "end"), F.lit(passes)) == k).orderBy("start", "end").collect()
        own = np.array(own, np.int64).reshape(-1, 2)
        blocks = [own[at:at + GRID_PERIODS] for at in range(0, len(own), GRID_PERIODS)]
        part = materialize(sold.mapInPandas(_first_sales(blocks), "start bigint, end bigint, products bigint")
                           .groupBy("start", "end").agg(F.sum("products").alias("products")))
        counts = part if counts is None else counts.union(part)
    named = periods.select("period_id", _micros(F.col("start")).alias("start"), _micros(F.col("end")).alias("end"))
    return named.join(counts, ["start", "end"], "left").select("period_id", F.coalesce("products", F.lit(0)).alias("products"))
