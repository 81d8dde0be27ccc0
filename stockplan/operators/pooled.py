"""One demand model for all products.

Every month of every product is an example: what its sales looked like up to then,
and what it sold one, two and three months later.  One linear model per lead time
learns from all of them, so products with short or patchy histories borrow from the
rest.  It minimises absolute errors, by least squares repeated with each example
weighted by the inverse of its last error.  A repetition is a single aggregation to
a few dozen sums per lead time; only these reach the driver, whatever the number of
products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.session import materialize

FEATURES = ("constant", "last_month", "quarter", "half_year", "year", "year_ago", "around_year_ago")
ROUNDS = 15
# Errors below half a unit vanish in rounding and weigh alike.
LEAST_ERROR = 0.5


def known_months(series: DataFrame, last_month: Column) -> DataFrame:
    """Running totals of each series up to `last_month`, with zeros for the months after its last sale.

    `totals` begins with 0, so the units of any span of months are a difference of two entries.
    """
    gap = F.months_between(last_month, "last_month").cast("int")
    y = F.concat("y", F.array_repeat(F.lit(0).cast("bigint"), gap))
    totals = F.aggregate(y, F.array(F.lit(0).cast("bigint")), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
    return series.select("sku", totals.alias("totals"))


def _features(month: Column, step: Column) -> list[Column]:
    """What is known after the first `month` months about the month `step` later.

    Spans reach back to the first month at most; a month a year earlier that
    the product did not have yet counts as its yearly mean.
    """
    def mean(first: Column, last: Column) -> Column:
        return (F.element_at("totals", last + 1) - F.element_at("totals", first)) / (last - first + 1)

    def latest(months: int) -> Column:
        return mean(F.greatest(month - months + 1, F.lit(1)), month)

    ago = month + step - 12
    year_ago = F.when(ago >= 1, mean(ago, ago)).otherwise(latest(12))
    around = F.when(ago >= 2, mean(ago - 1, F.least(ago + 1, month))).otherwise(year_ago)
    values = (F.lit(1.0), latest(1), latest(3), latest(6), latest(12), year_ago, around)
    return [value.alias(name) for name, value in zip(FEATURES, values)]


def examples(known: DataFrame, horizon: int = 3) -> DataFrame:
    """One row per product, month and lead time whose outcome is known: step, features, units."""
    months = F.size("totals") - 1
    pairs = (known.where(months > 1).select("totals", F.explode(F.sequence(F.lit(1), months - 1)).alias("month"))
             .select("totals", "month", F.explode(F.sequence(F.lit(1), F.least(F.lit(horizon), months - F.col("month")))).alias("step")))
    month, step = F.col("month"), F.col("step")
    units = F.element_at("totals", month + step + 1) - F.element_at("totals", month + step)
    return pairs.select("step", *_features(month, step), units.cast("double").alias("units"))


def _predicted(weights: Column) -> Column:
    return sum((F.col(name) * weights[k] for k, name in enumerate(FEATURES)), F.lit(0.0))


def _models(df: DataFrame, weights: dict[int, np.ndarray]) -> DataFrame:
    """The weights as a table of one row per lead time."""
    rows = [(step, [float(w) for w in own]) for step, own in sorted(weights.items())]
    return df.sparkSession.createDataFrame(rows, "step int, weights array<double>")


def _solve(squares: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The smallest solution of the normal equations, as features of few or like examples may not differ."""
    scale = np.sqrt(np.maximum(np.diag(squares), 1e-12))
    return np.linalg.lstsq(squares / np.outer(scale, scale), target / scale, rcond=1e-9)[0] / scale


def train(known: DataFrame, horizon: int = 3) -> DataFrame:
    """Learn from all products: one row per lead time with its `weights`, in the order of `FEATURES`.

    Lead times without any example get no row.
    """
    rows = materialize(examples(known, horizon))
    columns = [*FEATURES, "units"]
    products = [(a, b) for a in range(len(columns)) for b in range(a, len(columns))]
    weights: dict[int, np.ndarray] = {}
    for _ in range(ROUNDS):
        weighted = rows.withColumn("w", F.lit(1.0))
        if weights:
            error = F.abs(F.col("units") - _predicted(F.col("weights")))
            weighted = rows.join(F.broadcast(_models(rows, weights)), "step").withColumn(
                "w", 1 / F.greatest(error, F.lit(LEAST_ERROR)))
        sums = weighted.groupBy("step").agg(F.array(*(F.sum(F.col("w") * F.col(columns[a]) * F.col(columns[b]))
                                                      for a, b in products)).alias("sums"))
        for step, found in sums.collect():
            both = np.zeros((len(columns), len(columns)))
            for (a, b), total in zip(products, found):
                both[a, b] = both[b, a] = total
            weights[step] = _solve(both[:-1, :-1], both[:-1, -1])
    return _models(rows, weights)


def predict(known: DataFrame, models: DataFrame, last_month: Column, horizon: int = 3) -> DataFrame:
    """Forecast the months after `last_month`, the end of `known`, in whole units and never below 0."""
    steps = known.select("sku", "totals", F.explode(F.lit(list(range(1, horizon + 1)))).alias("step"))
    ready = steps.join(F.broadcast(models), "step").select("sku", "step", "weights", *_features(F.size("totals") - 1, F.col("step")))
    return ready.select("sku", F.last_day(F.add_months(last_month, F.col("step"))).alias("forecast_date"),
                        F.greatest(F.bround(_predicted(F.col("weights")), 0), F.lit(0.0)).cast("bigint").alias("forecast_units"))
