"""Forecast models over monthly demand series.

A model is a frozen parameter object.  `fit` turns a series frame (one row per
key with the month array `y`, see `series.demand_series`) into a state frame
with one row per key:

    keys, last_month, n, fitted, model, values, level, slope, season

`values` holds the forecast of each step (array<double>); rows that a model
cannot fit carry the fallback mean instead, with `fitted` false and model
'Average (fallback)'.  `predict` expands the state into one row per key and
step.  `level`, `slope` and `season` are what the model ends with; they are
enough to forecast again later without the series (`predict_stored`).  Models
given as user code have no such parts.

Smoothing weights are fixed, so every fit is a single left fold over the
month array.  The folds are Spark higher-order functions (`aggregate`,
`transform`), evaluated in the JVM next to the data; no Python worker is
involved.  Only `CustomModel` calls user Python code, batched through Arrow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions.labels import month_period

FALLBACK_LABEL = "Average (fallback)"
_STATE_TYPE = "struct<l:double,b:double,s:array<double>>"


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def mean_units(y: Column, n: Column) -> Column:
    """Mean of all months, summed exactly as integers first."""
    return F.aggregate(y, F.lit(0).cast("bigint"), lambda acc, x: acc + x).cast("double") / n


def _parts(level: Column, slope: Column | None = None, season: Column | None = None) -> list[Column]:
    """The closing state of a model; parts it does not have are NULL."""
    none = F.lit(None)
    return [level.cast("double").alias("level"), (none if slope is None else slope).cast("double").alias("slope"),
            (none if season is None else season).cast("array<double>").alias("season")]


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(math.inf))


@dataclass(frozen=True)
class MovingAverage:
    """Mean of the last `window_size` months (all months if fewer); not clamped."""

    window_size: int = 3
    label = "Moving Average"

    def fit(self, series: DataFrame, horizon: int = 3, keys: Sequence[str] = ("sku",)) -> DataFrame:
        k = F.least(F.lit(self.window_size), F.col("n"))
        last_k = F.slice("y", -k, k)
        value = F.aggregate(last_k, F.lit(0).cast("bigint"), lambda a, x: a + x).cast("double") / k
        return series.select(*keys, "last_month", "n", F.lit(True).alias("fitted"),
                             F.lit(self.label).alias("model"),
                             F.array_repeat(value, horizon).alias("values"), *_parts(value))


@dataclass(frozen=True)
class ExponentialSmoothing:
    """Simple exponential smoothing: l1 = y1, lt = a*yt + (1-a)*l(t-1); flat forecast
    max(0, ln).  Series shorter than `min_months` fall back to the mean."""

    smoothing_level: float = 0.3
    min_months: int = 4
    label = "Exponential Smoothing"

    def fit(self, series: DataFrame, horizon: int = 3, keys: Sequence[str] = ("sku",)) -> DataFrame:
        a, ac = float(self.smoothing_level), 1.0 - float(self.smoothing_level)
        yd = F.transform("y", lambda x: x.cast("double"))
        level = F.aggregate(F.slice(yd, 2, F.col("n") - 1), F.element_at(yd, 1),
                            lambda l, x: F.lit(a) * x + F.lit(ac) * l)
        fitted = F.col("n") >= self.min_months
        staged = series.select(*keys, "last_month", "n", "y", fitted.alias("fitted"),
                               F.when(fitted, level).alias("level"))
        mean = mean_units(F.col("y"), F.col("n"))
        value = F.when(F.col("fitted"), F.greatest(F.col("level"), F.lit(0.0))).otherwise(mean)
        return staged.select(*keys, "last_month", "n", "fitted",
                             F.when(F.col("fitted"), F.lit(self.label)).otherwise(F.lit(FALLBACK_LABEL)).alias("model"),
                             F.array_repeat(value, horizon).alias("values"),
                             *_parts(F.when(F.col("fitted"), F.col("level")).otherwise(mean)))


@dataclass(frozen=True)
class HoltWinters:
    """Holt-Winters with fixed weights; trend and seasonal are 'add', 'mul' or None.

    Starting state (series of at least max(2m, 10) months): the first
    k = max(min(5, n div m), ceil((10 + 2*(m div 2)) / m)) seasons are smoothed by
    a centred moving average (2 x m for even m); the seasonal start is the
    average detrended value per position in the season, normalised to sum 0
    (additive) or mean 1 (multiplicative); level and trend start at the
    intercept and slope of a least-squares line through the first ten
    moving-average values (the first ten months without a season).  A
    multiplicative part needs every month positive.  Forecasts are clamped at
    0; series that cannot be fitted fall back to the mean.
    """

    seasonal_periods: int = 12
    trend: str | None = "add"
    seasonal: str | None = "add"
    smoothing_level: float = 0.3
    smoothing_trend: float = 0.1
    smoothing_seasonal: float = 0.1
    label = "Holt-Winters"

    def __post_init__(self):
        for comp in (self.trend, self.seasonal):
            if comp not in (None, "add", "mul"):
                raise ValueError(f"unknown Holt-Winters component {comp!r}")
        if self.seasonal and self.seasonal_periods < 2:
            raise ValueError("seasonal_periods must be at least 2")

    @property
    def min_months(self) -> int:
        return max(2 * self.seasonal_periods, 10)

    def _eligible(self) -> Column:
        cond = F.col("n") >= self.min_months
        if "mul" in (self.trend, self.seasonal):
            cond = cond & F.forall("yd", lambda x: x > 0)
        return cond

    def _start(self, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Adds l0, b0 and s0 (the starting state) for eligible rows."""
        m = self.seasonal_periods
        yd = F.col("yd")
        base_cols = [*keys, "last_month", "n", "y", "yd", "eligible"]
        if self.seasonal:
            h = m // 2
            min_obs = 10 + 2 * h
            k_lo = -(-min_obs // m)
            k = F.greatest(F.least(F.lit(5), F.floor(F.col("n") / m).cast("int")), F.lit(k_lo))
            span = F.lit(m) * k

            def cma_at(i: Column) -> Column:
                if m % 2 == 0:
                    first = _sum(F.slice(yd, i - h + 1, m)) / m
                    second = _sum(F.slice(yd, i - h + 2, m)) / m
                    return (first + second) / 2.0
                return _sum(F.slice(yd, i - h + 1, m)) / m

            cma = F.transform(F.sequence(F.lit(h), span - h - 1), cma_at)
            staged = staged.select(*base_cols, F.when(F.col("eligible"), cma).alias("cma"))
            if self.seasonal == "add":
                detr = F.transform("cma", lambda c, j: F.try_element_at(yd, j + h + 1) - c)
            else:
                detr = F.transform("cma", lambda c, j: F.try_divide(F.try_element_at(yd, j + h + 1), c))
            pos = F.transform(detr, lambda d, j: F.struct(((j + h) % m).alias("pos"), d.alias("d")))
            staged = staged.select(*base_cols, "cma", pos.alias("dpos"))
            raw_season = F.transform(
                F.sequence(F.lit(0), F.lit(m - 1)),
                lambda p: F.aggregate(
                    F.filter("dpos", lambda e: e["pos"] == p),
                    F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("c")),
                    lambda acc, e: F.struct((acc["s"] + e["d"]).alias("s"), (acc["c"] + 1).alias("c")),
                    lambda acc: acc["s"] / acc["c"]))
            staged = staged.select(*base_cols, "cma", raw_season.alias("raw_season"))
            season_mean = _sum(F.col("raw_season")) / m
            if self.seasonal == "add":
                s0 = F.transform("raw_season", lambda s: s - season_mean)
            else:
                s0 = F.transform("raw_season", lambda s: F.try_divide(s, season_mean))
            first_ten = F.slice("cma", 1, 10)
        else:
            s0 = F.array().cast("array<double>")
            first_ten = F.slice(yd, 1, 10)
            staged = staged.select(*base_cols)
        staged = staged.select(*base_cols, F.when(F.col("eligible"), s0).alias("s0"),
                               F.when(F.col("eligible"), first_ten).alias("first_ten"))
        mean_c = _sum(F.col("first_ten")) / 10.0
        slope = _sum(F.transform("first_ten", lambda c, j: (j + 1 - 5.5) * c)) / 82.5
        staged = staged.select(*base_cols, "s0", mean_c.alias("mean_c"), slope.alias("slope"))
        intercept = F.col("mean_c") - F.col("slope") * 5.5
        if self.trend == "add":
            b0 = F.col("slope")
        elif self.trend == "mul":
            b0 = 1.0 + F.try_divide(F.col("slope"), intercept)
        else:
            b0 = F.lit(0.0)
        return staged.select(*base_cols, "s0", intercept.alias("l0"), b0.alias("b0"))

    def start(self, series: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
        """The series with `eligible` and, where that holds, the starting state l0, b0 and s0."""
        staged = series.select(*keys, "last_month", "n", "y", F.transform("y", lambda x: x.cast("double")).alias("yd"))
        return self._start(staged.withColumn("eligible", self._eligible()), keys)

    def fit(self, series: DataFrame, horizon: int = 3, keys: Sequence[str] = ("sku",)) -> DataFrame:
        m = self.seasonal_periods
        a, b_, g = float(self.smoothing_level), float(self.smoothing_trend or 0.0), float(self.smoothing_seasonal or 0.0)
        trend, seasonal = self.trend, self.seasonal
        staged = self.start(series, keys)

        def step(state: Column, y: Column) -> Column:
            l, b, s = state["l"], state["b"], state["s"]
            s_old = F.element_at(s, 1) if seasonal else None
            base = l + b if trend == "add" else (l * b if trend == "mul" else l)
            if seasonal == "add":
                l_new = F.lit(a) * (y - s_old) + F.lit(1.0 - a) * base
            elif seasonal == "mul":
                l_new = F.lit(a) * F.try_divide(y, s_old) + F.lit(1.0 - a) * base
            else:
                l_new = F.lit(a) * y + F.lit(1.0 - a) * base
            if trend == "add":
                b_new = F.lit(b_) * (l_new - l) + F.lit(1.0 - b_) * b
            elif trend == "mul":
                b_new = F.lit(b_) * F.try_divide(l_new, l) + F.lit(1.0 - b_) * b
            else:
                b_new = b
            if seasonal == "add":
                s_new = F.lit(g) * (y - base) + F.lit(1.0 - g) * s_old
            elif seasonal == "mul":
                s_new = F.lit(g) * F.try_divide(y, base) + F.lit(1.0 - g) * s_old
            else:
                s_new = None
            queue = F.concat(F.slice(s, 2, m - 1), F.array(s_new)) if seasonal else s
            return F.struct(l_new.alias("l"), b_new.alias("b"), queue.alias("s")).cast(_STATE_TYPE)

        zero = F.struct(F.col("l0").alias("l"), F.col("b0").alias("b"), F.col("s0").alias("s")).cast(_STATE_TYPE)
        folded = staged.select(*keys, "last_month", "n", "y", "eligible",
                               F.when(F.col("eligible"), F.aggregate("yd", zero, step)).alias("state"))

        def ahead(step: Column) -> Column:
            l, b, s = F.col("state.l"), F.col("state.b"), F.col("state.s")
            hz = step.cast("double")
            if trend == "add":
                v = l + hz * b
            elif trend == "mul":
                v = l * F.pow(b, hz)
            else:
                v = l
            if seasonal:
                s_h = F.element_at(s, ((step - 1) % m) + 1)
                v = v + s_h if seasonal == "add" else v * s_h
            return v

        raw = F.transform(F.sequence(F.lit(1), F.lit(horizon)), ahead)
        staged = folded.select(*keys, "last_month", "n", "y", "eligible", "state",
                               F.when(F.col("eligible"), raw).alias("raw"))
        fitted = F.col("eligible") & F.forall("raw", _finite)
        fitted = F.coalesce(fitted, F.lit(False))
        staged = staged.select(*keys, "last_month", "n", "y", "raw", "state", fitted.alias("fitted"))
        mean = mean_units(F.col("y"), F.col("n"))
        values = F.when(F.col("fitted"), F.transform("raw", lambda v: F.greatest(v, F.lit(0.0)))).otherwise(
            F.array_repeat(mean, horizon))
        closing = _parts(F.when(F.col("fitted"), F.col("state.l")).otherwise(mean),
                         F.when(F.col("fitted"), F.col("state.b")) if trend else None,
                         F.when(F.col("fitted"), F.col("state.s")) if seasonal else None)
        return staged.select(*keys, "last_month", "n", "fitted",
                             F.when(F.col("fitted"), F.lit(self.label)).otherwise(F.lit(FALLBACK_LABEL)).alias("model"),
                             values.alias("values"), *closing)


@dataclass(frozen=True)
class Fallback:
    """Mean of the whole monthly history; not clamped."""

    label = FALLBACK_LABEL

    def fit(self, series: DataFrame, horizon: int = 3, keys: Sequence[str] = ("sku",)) -> DataFrame:
        mean = mean_units(F.col("y"), F.col("n"))
        return series.select(*keys, "last_month", "n", F.lit(False).alias("fitted"), F.lit(self.label).alias("model"),
                             F.array_repeat(mean, horizon).alias("values"), *_parts(mean))


@dataclass(frozen=True)
class CustomModel:
    """A user's model: `fn(y, horizon)` maps a month array (numpy float64) to
    `horizon` forecast values.

    The function runs in a vectorised pandas UDF, one Arrow batch of series at
    a time, after Spark has grouped and partitioned the series; it is the only
    place where Python touches rows.  A series where `fn` raises or returns
    non-finite values falls back to the mean.
    """

    fn: Callable[[np.ndarray, int], Sequence[float]]
    name: str = "Custom"

    @property
    def label(self) -> str:
        return self.name

    def fit(self, series: DataFrame, horizon: int = 3, keys: Sequence[str] = ("sku",)) -> DataFrame:
        fn = self.fn

        @F.pandas_udf("array<double>")
        def apply(ys: pd.Series) -> pd.Series:
            out = []
            for y in ys:
                try:
                    vals = [float(v) for v in fn(np.asarray(y, dtype="float64"), horizon)]
                    ok = len(vals) == horizon and all(math.isfinite(v) for v in vals)
                except Exception:
                    ok = False
                out.append(vals if ok else None)
            return pd.Series(out)

        staged = series.select(*keys, "last_month", "n", "y", apply(F.col("y")).alias("raw"))
        fitted = F.col("raw").isNotNull()
        return staged.select(*keys, "last_month", "n", fitted.alias("fitted"),
                             F.when(fitted, F.lit(self.name)).otherwise(F.lit(FALLBACK_LABEL)).alias("model"),
                             F.coalesce(F.col("raw"), F.array_repeat(mean_units(F.col("y"), F.col("n")), horizon))
                             .alias("values"))


def predict(state: DataFrame, keys: Sequence[str] = ("sku",), date_mode: str = "month_end",
            extra: Sequence[str] = ()) -> DataFrame:
    """One row per key and step: forecast_date, units rounded half to even,
    period label and model.

    `date_mode='month_end'` dates step h at the last day of the h-th month after
    the series' last month; `'offset'` adds h calendar months to the last
    month's end date, keeping its day where the target month has it.
    """
    if date_mode not in ("month_end", "offset"):
        raise ValueError("date_mode must be 'month_end' or 'offset'")
    # inline(arrays_zip(...)) keeps the fitted array an input of the generator;
    # posexplode over it made Spark evaluate the whole fit once per output row.
    steps = F.sequence(F.lit(1), F.size("values"))
    exploded = state.select(*keys, *extra, "last_month", "model",
                            F.inline(F.arrays_zip(steps.alias("pos"), F.col("values").alias("value"))))
    step = F.col("pos").cast("int")
    shifted = F.add_months("last_month", step)
    date = F.last_day(shifted) if date_mode == "month_end" else shifted
    return exploded.select(
        *keys, *extra,
        step.alias("step"),
        date.alias("forecast_date"),
        F.bround("value", 0).cast("bigint").alias("forecast_units"),
        month_period(date).alias("forecast_period"),
        "model",
    )


def forecast(series: DataFrame, model, horizon: int = 3, keys: Sequence[str] = ("sku",),
             date_mode: str = "month_end") -> DataFrame:
    """Fit `model` on each series and predict `horizon` months."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return predict(model.fit(series, horizon, keys), keys, date_mode)


def model_from_settings(row: dict):
    """The model object for one row of a model grid."""
    def weight(name: str, default: float) -> float:
        v = row.get(name)
        return default if v is None or math.isnan(v) else float(v)

    kind = row["model_type"]
    if kind == "Moving Average":
        return MovingAverage(window_size=int(row.get("window_size") or 3))
    if kind == "Exponential Smoothing":
        return ExponentialSmoothing(smoothing_level=weight("smoothing_level", 0.3))
    if kind == "Holt-Winters":
        return HoltWinters(seasonal_periods=int(row.get("seasonal_periods") or 12),
                           trend=row.get("trend"), seasonal=row.get("seasonal"),
                           smoothing_level=weight("smoothing_level", 0.3),
                           smoothing_trend=weight("smoothing_trend", 0.1),
                           smoothing_seasonal=weight("smoothing_seasonal", 0.1))
    raise ValueError(f"unknown model type {kind!r}")


def fit_grid(series: DataFrame, grid: list[dict], horizon: int = 3, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Fit every model setting; the states of all settings stacked with model_id.

    Each setting is its own projection over the same series plan; Spark
    reuses the series shuffle across the branches of the union.
    """
    if not grid:
        raise ValueError("empty model grid")
    states = [model_from_settings(row).fit(series, horizon, keys)
              .withColumn("model_id", F.lit(int(row["model_id"])).cast("bigint"))
              for row in grid]
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    return out


def forecast_grid(series: DataFrame, grid: list[dict], horizon: int = 3, keys: Sequence[str] = ("sku",),
                  date_mode: str = "month_end") -> DataFrame:
    """Forecast rows of every model setting, tagged by model_id."""
    return predict(fit_grid(series, grid, horizon, keys), keys, date_mode, extra=("model_id",))


def stored_models(state: DataFrame, settings: DataFrame) -> DataFrame:
    """The fitted models of a grid as a table: settings, closing state and span per model_id and SKU."""
    names = ("model_type", "window_size", "smoothing_level", "smoothing_trend", "smoothing_seasonal",
             "seasonal_periods", "trend", "seasonal")
    return (state.join(F.broadcast(settings.select("model_id", *names)), "model_id")
            .select("model_id", "sku", *names, "fitted", F.col("n").cast("bigint").alias("months"), "last_month",
                    "level", "slope", "season"))


def predict_stored(models: DataFrame, horizon: int = 3, date_mode: str = "month_end") -> DataFrame:
    """Forecast rows of a table written from `stored_models`; no sales history is read.

    Smoothed forecasts are floored at 0, means are not, as when the models
    forecast right after fitting.
    """
    def ahead(step: Column) -> Column:
        h = step.cast("double")
        line = (F.when(F.col("slope").isNull(), F.col("level"))
                .when(F.col("trend") == "mul", F.col("level") * F.pow(F.col("slope"), h))
                .otherwise(F.col("level") + h * F.col("slope")))
        part = F.element_at("season", (step - 1) % F.size("season") + 1)
        value = (F.when(F.col("season").isNull(), line).when(F.col("seasonal") == "mul", line * part)
                 .otherwise(line + part))
        smoothed = F.col("fitted") & (F.col("model_type") != MovingAverage.label)
        return F.when(smoothed, F.greatest(value, F.lit(0.0))).otherwise(value)

    state = models.select("model_id", "sku", "last_month",
                          F.when(F.col("fitted"), F.col("model_type")).otherwise(FALLBACK_LABEL).alias("model"),
                          F.transform(F.sequence(F.lit(1), F.lit(horizon)), ahead).alias("values"))
    return predict(state, date_mode=date_mode, extra=("model_id",))


def model_info(state: DataFrame, grid: list[dict]) -> DataFrame:
    """Per setting: products with a series, products fitted by the model itself."""
    types = F.create_map(*[x for row in grid for x in (F.lit(int(row["model_id"])).cast("bigint"),
                                                      F.lit(row["model_type"]))])
    return (state.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("products"), F.count_if("fitted").alias("products_fitted"))
            .select("model_id", types[F.col("model_id")].alias("model_type"), "products",
                    F.col("products_fitted").cast("bigint").alias("products_fitted"), F.lit(True).alias("fitted")))
