"""Smoothing weights fitted to each product's own history.

A product's weights are those with the smallest sum of squared one-month-ahead
misses.  All products of an Arrow batch and all candidate weights are folded over
the months together, as NumPy arrays: first a grid over the whole range, then
ever finer steps around each product's best point so far.
"""

from __future__ import annotations

import itertools
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.operators.forecast import FALLBACK_LABEL, ExponentialSmoothing, HoltWinters, mean_units

GRID = [k / 10 for k in range(1, 10)]
# Step widths of the search around the best grid point.
FINER_STEPS = (0.05, 0.025, 0.0125, 0.00625)
# Products folded at once; with a full grid each array then holds about 50,000 numbers.
FOLDED_TOGETHER = 64

_TUNED = "alpha double, beta double, gamma double, fit_error double, default_error double, values array<double>"


def smooth(y: np.ndarray, level: np.ndarray, slope: np.ndarray, season: np.ndarray, weights: np.ndarray):
    """Additive smoothing of several series with several weights each.

    `y` is (series, months), `level` and `slope` (series, 1), `season` (series, m) and
    `weights` (series or 1, candidates, 3).  Returns the sums of squared one-month-ahead
    misses, and the closing level, slope and seasonal parts, each by series and candidate.
    """
    a, b, g = np.moveaxis(weights, -1, 0)
    parts = [season[:, k:k + 1] for k in range(season.shape[1])]
    errors = np.zeros((len(y), weights.shape[1]))
    for month in y.T[:, :, None]:
        base, old = level + slope, parts.pop(0)
        errors += (month - (base + old)) ** 2
        new = a * (month - old) + (1 - a) * base
        slope = b * (new - level) + (1 - b) * slope
        parts.append(g * (month - base) + (1 - g) * old)
        level = new
    return errors, level, slope, parts


def tune(y: np.ndarray, level: np.ndarray, slope: np.ndarray, season: np.ndarray, default: Sequence[float],
         seasonal: bool, horizon: int) -> pd.DataFrame:
    """Best weights, errors and forecast values of series of one length; ties stay with the earlier candidate,
    the `default` weights being the first."""
    free = 3 if seasonal else 1
    grid = [p + (0.0,) * (3 - free) for p in itertools.product(GRID, repeat=free)]
    candidates = np.array([tuple(default), *grid])[None]
    around = np.array([p + (0.0,) * (3 - free) for p in itertools.product((0, -1, 1), repeat=free)])
    series = np.arange(len(y))
    first = None
    for width in (*FINER_STEPS, None):
        errors = smooth(y, level, slope, season, candidates)[0]
        first = errors[:, 0] if first is None else first
        pick = errors.argmin(axis=1)
        best = candidates[series if len(candidates) > 1 else 0, pick]
        if width:
            candidates = np.clip(best[:, None] + width * around, 0, 1).round(6)
    error, l, b, parts = smooth(y, level, slope, season, best[:, None])
    values = np.concatenate([l + h * b + parts[(h - 1) % len(parts)] for h in range(1, horizon + 1)], axis=1)
    return pd.DataFrame({"alpha": best[:, 0], "beta": best[:, 1] if seasonal else np.nan,
                         "gamma": best[:, 2] if seasonal else np.nan, "fit_error": error[:, 0],
                         "default_error": first, "values": list(np.maximum(values, 0))})


def tuned_forecasts(series: DataFrame, horizon: int = 3, seasonal: HoltWinters = HoltWinters(),
                    short: ExponentialSmoothing = ExponentialSmoothing()) -> DataFrame:
    """One row per SKU with its own best weights, their error beside that of the fixed ones, and its forecast.

    Series long enough for `seasonal` (additive trend and season) get three weights,
    shorter ones the level weight of `short`, and those too short for either the mean
    of their months.  Starting states are those of the two models.
    """
    if (seasonal.trend, seasonal.seasonal) != ("add", "add"):
        raise ValueError("weights are tuned for an additive trend and season")
    defaults = {True: (seasonal.smoothing_level, seasonal.smoothing_trend, seasonal.smoothing_seasonal),
                False: (short.smoothing_level, 0.0, 0.0)}

    @F.pandas_udf(_TUNED)
    def tuned(y: pd.Series, level: pd.Series, slope: pd.Series, season: pd.Series) -> pd.DataFrame:
        done = [pd.DataFrame(columns=["alpha", "beta", "gamma", "fit_error", "default_error", "values"])]
        for (months, long), rows in y.groupby([y.map(len), season.notna()]):
            for at in range(0, len(rows) if months >= short.min_months else 0, FOLDED_TOGETHER):
                index = rows.index[at:at + FOLDED_TOGETHER]
                units = np.stack(rows[index]).astype(float)
                if long:
                    start = level[index].to_numpy()[:, None], slope[index].to_numpy()[:, None], np.stack(season[index])
                else:  # the first month is the starting level
                    none = np.zeros((len(index), 1))
                    start, units = (units[:, :1], none, none), units[:, 1:]
                done.append(tune(units, *start, defaults[long], long, horizon).set_index(index))
        out = pd.concat(done[1:] or done).reindex(y.index).astype(object)
        return out.where(out.notna(), None)

    # The search takes far longer than reading its few bytes, so products are dealt over all tasks.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    started = seasonal.start(series.select("sku", "last_month", "n", "y").repartition(tasks, "sku"))
    label = (F.when(F.col("eligible"), seasonal.label).when(F.col("n") >= short.min_months, short.label)
             .otherwise(FALLBACK_LABEL))
    values = F.coalesce("tuned.values", F.array_repeat(mean_units(F.col("y"), F.col("n")), horizon))
    return started.withColumn("tuned", tuned("y", "l0", "b0", "s0")).select(
        "sku", F.col("n").cast("bigint").alias("months"), label.alias("model"), "tuned.alpha", "tuned.beta", "tuned.gamma",
        F.round("tuned.fit_error", 6).alias("fit_error"), F.round("tuned.default_error", 6).alias("default_error"),
        F.transform(values, lambda v: F.bround(v, 0).cast("bigint")).alias("forecast_units"))
