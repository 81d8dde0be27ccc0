"""Forecast evaluation: pairing, accuracy, model choice and rolling-origin backtests.

Backtests are one plan: the fold is a key column next to the SKU, so every
fold and every model setting is fitted in the same stages instead of one
refit per fold in sequence.  Sales are reduced to monthly units once; folds
only filter those monthly rows, so the invoice lines are scanned once
whatever the number of folds.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.operators.forecast import fit_grid, predict
from stockplan.operators.series import demand_series, monthly_units
from stockplan.session import materialize


def window_months(forecast: DataFrame, start: Column, end: Column) -> DataFrame:
    """Forecast rows dated inside [start, end)."""
    d = F.col("forecast_date").cast("timestamp_ntz")
    return forecast.where((d >= start) & (d < end))


def pair_monthly(forecast: DataFrame, actual_monthly: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Each forecast row with the units actually sold in its month (0 if none).

    `forecast` must already be restricted to the test window; `actual_monthly`
    holds the test months' units per key and month_end.
    """
    actual = actual_monthly.select(*keys, F.col("month_end").alias("forecast_date"), F.col("units").alias("actual_units"))
    paired = forecast.join(actual, [*keys, "forecast_date"], "left")
    return paired.withColumns({
        "actual_units": F.coalesce("actual_units", F.lit(0).cast("bigint")),
    }).withColumn("error", F.col("forecast_units") - F.col("actual_units"))


def error_metrics(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """MAE, RMSE, MAPE (percent, over non-zero actuals) and pair count per group."""
    e = F.col("error").cast("double")
    ape = F.when(F.col("actual_units") != 0, F.abs(e / F.col("actual_units")))
    return pairs.groupBy(*by).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(100.0) * F.avg(ape)).alias("mape"),
        F.count(F.lit(1)).alias("data_points"))


def past_forecasts(lines: DataFrame, first_date: str, last_date: str, model, horizon: int = 3) -> DataFrame:
    """Forecasts of each month's first day from `first_date` to `last_date`, as planning saw the sales then.

    `forecast_units` uses only lines loaded before the planning date, `hindsight_units`
    all lines sold before it; `actual_units` is what was sold in the forecast month.
    Forecasts for months before the planning date are left out.

    Lines are summed once per product, month of sale and month of loading; all planning dates start from these sums.
    """
    loaded = F.trunc("loaded_at", "month").alias("loaded_month")
    months = materialize(lines.groupBy("sku", F.last_day("sale_ts").alias("month_end"), loaded)
                         .agg(F.sum("units_sold").cast("bigint").alias("units")))
    span = F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"), F.expr("INTERVAL 1 MONTH"))
    dates = F.broadcast(lines.sparkSession.range(1).select(F.explode(span).alias("planning_date")))
    sold = months.join(dates, F.col("month_end") < F.col("planning_date"))
    in_time = F.coalesce(F.col("loaded_month") < F.col("planning_date"), F.lit(False))
    seen = sold.withColumn("hindsight", F.explode(F.when(in_time, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    keys = ("planning_date", "hindsight", "sku")
    series = demand_series(seen.groupBy(*keys, "month_end").agg(F.sum("units").alias("units")), keys)
    made = materialize(predict(model.fit(series, horizon, keys), keys)
                       .where((F.col("forecast_date") >= F.col("planning_date"))
                              & (F.col("forecast_date") < F.add_months("planning_date", horizon))))
    by = ["planning_date", "sku", "forecast_date"]
    known = made.where("not hindsight").select(*by, "forecast_units")
    actual = months.groupBy("sku", F.col("month_end").alias("forecast_date")).agg(F.sum("units").alias("actual_units"))
    return (made.where("hindsight").select(*by, F.col("forecast_units").alias("hindsight_units"))
            .join(known, by, "left").join(actual, ["sku", "forecast_date"], "left")
            .select(*by, "forecast_units", "hindsight_units", F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units")))


def forecast_accuracy(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Accuracy per model setting; settings without pairs get status 'no_pairs'.

    `models` has model_id and model_type (the model grid).
    """
    metrics = error_metrics(pairs, ["model_id"])
    out = models.select("model_id", "model_type").join(metrics, "model_id", "left")
    return out.select("model_id", "model_type", "mae", "rmse", "mape",
                      F.coalesce("data_points", F.lit(0).cast("bigint")).alias("data_points"),
                      F.when(F.col("data_points") > 0, "ok").otherwise("no_pairs").alias("status"))


def accuracy_by_sku(pairs: DataFrame) -> DataFrame:
    """MAE and pair count per model setting and SKU."""
    return (pairs.groupBy("model_id", "sku")
            .agg(F.avg(F.abs(F.col("error").cast("double"))).alias("mae"), F.count(F.lit(1)).alias("data_points")))


def compare_models(accuracy: DataFrame) -> DataFrame:
    """One row: the setting with the lowest MAE (ties to the lower model_id); the
    lowest model_id with NULL MAE when none is scored."""
    scored = F.when(F.col("mae").isNotNull(), F.struct("mae", "model_id"))
    best = accuracy.agg(
        F.min_by(F.struct("model_id", "model_type", "mae"), scored).alias("best"),
        F.min_by(F.struct("model_id", "model_type"), F.col("model_id")).alias("first"),
        F.count("mae").alias("models_scored"))
    return best.select(
        F.coalesce(F.col("best.model_id"), F.col("first.model_id")).alias("best_model_id"),
        F.coalesce(F.col("best.model_type"), F.col("first.model_type")).alias("best_model_type"),
        F.col("best.mae").alias("best_mae"),
        F.col("models_scored"))


def best_per_key(by_sku: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Per key, the model with the lowest MAE, ties to the lower model_id."""
    order = F.when(F.col("mae").isNotNull(), F.struct("mae", "model_id"))
    return (by_sku.groupBy(*keys)
            .agg(F.min_by(F.struct("model_id", "mae", "data_points"), order).alias("b"))
            .where(F.col("b").isNotNull())
            .select(*keys, F.col("b.model_id").alias("best_model_id"), F.col("b.mae").alias("mae"),
                    F.col("b.data_points").alias("pairs")))


def best_model_per_sku(test_skus: DataFrame, by_sku: DataFrame, overall_model_id: int | None) -> DataFrame:
    """Each test SKU's best model from its own pairs, else the overall winner."""
    best = best_per_key(by_sku).select("sku", "best_model_id", "mae")
    joined = test_skus.select("sku").distinct().join(best, "sku", "left")
    return joined.select(
        "sku",
        F.coalesce(F.col("best_model_id"), F.lit(overall_model_id).cast("bigint")).alias("best_model_id"),
        F.when(F.col("best_model_id").isNotNull(), "sku").otherwise("overall").alias("source"),
        F.col("mae"))


def cv_folds(history: DataFrame, num_folds: int = 3, horizon: int = 3) -> DataFrame:
    """Rolling-origin cuts: fold i takes the (i * size)-th latest distinct sale
    time, size = distinct times div (num_folds + 1), moved to the first of its
    month; repeated cuts are dropped; no folds when size < horizon.

    Distinct sale times are counted per month (a distributed exact distinct
    count); only the per-month counts, bounded by the calendar, are ordered
    to locate each cut's month.
    """
    per_month = (history.select(F.trunc("sale_ts", "month").alias("m"), "sale_ts").distinct()
                 .groupBy("m").agg(F.count(F.lit(1)).alias("c")))
    w = Window.orderBy(F.col("m").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_month.select("m", "c", F.sum("c").over(w).alias("upto"), F.sum("c").over(Window.partitionBy()).alias("d"))
    size = F.floor(F.col("d") / (num_folds + 1))
    folds = cum.select("m", "c", "upto", size.alias("size"),
                       F.explode(F.sequence(F.lit(1), F.lit(num_folds))).alias("fold"))
    hit = folds.where((F.col("size") >= horizon) & (F.col("fold") * F.col("size") <= F.col("upto"))
                      & (F.col("fold") * F.col("size") > F.col("upto") - F.col("c")))
    first = hit.groupBy("m").agg(F.min("fold").alias("fold"))
    cut = F.col("m").cast("timestamp_ntz")
    return first.select(F.col("fold").cast("int").alias("fold"), cut.alias("train_cutoff"),
                        (cut + F.make_interval(months=F.lit(horizon))).alias("test_end")).orderBy("fold")


def fold_monthly(monthly: DataFrame, folds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test monthly rows per fold: train before the cut, test in
    [cut, test_end).  The fold table has one row per fold, so it is broadcast."""
    f = F.broadcast(folds.select("fold", "train_cutoff", "test_end"))
    me = F.col("month_end").cast("timestamp_ntz")
    train = monthly.join(f, me < F.col("train_cutoff")).select("fold", "sku", "month_end", "units")
    test = (monthly.join(f, (me >= F.col("train_cutoff")) & (me < F.col("test_end")))
            .select("fold", "sku", "month_end", "units"))
    return train, test


def cross_validate_pairs(monthly: DataFrame, folds: DataFrame, grid: list[dict], horizon: int = 3
                         ) -> tuple[DataFrame, DataFrame]:
    """Scored pairs of every model setting and fold, and the folds kept.

    A fold without train or test rows is skipped for all models.
    """
    train, test = fold_monthly(monthly, folds)
    kept = (folds.join(train.select("fold").distinct(), "fold", "left_semi")
            .join(test.select("fold").distinct(), "fold", "left_semi"))
    series = materialize(demand_series(train, keys=("fold", "sku")))
    state = fit_grid(series, grid, horizon, keys=("fold", "sku"))
    forecast = predict(state, keys=("fold", "sku"), extra=("model_id",))
    windows = F.broadcast(kept.select("fold", "train_cutoff", "test_end"))
    in_window = (forecast.join(windows, "fold")
                 .where((F.col("forecast_date").cast("timestamp_ntz") >= F.col("train_cutoff"))
                        & (F.col("forecast_date").cast("timestamp_ntz") < F.col("test_end"))))
    pairs = pair_monthly(in_window, test, keys=("fold", "sku"))
    return pairs, kept


def cross_validate(pairs: DataFrame, kept_folds: DataFrame, grid: list[dict]) -> DataFrame:
    """Metrics per model setting and kept fold; NULL metrics and 0 points when
    no forecast falls in the fold's window."""
    ids = F.array(*[F.lit(int(r["model_id"])).cast("bigint") for r in grid])
    slots = kept_folds.select("fold", "train_cutoff", F.explode(ids).alias("model_id"))
    metrics = error_metrics(pairs, ["model_id", "fold"])
    out = slots.join(metrics, ["model_id", "fold"], "left")
    return out.select("model_id", "fold", "train_cutoff", "mae", "rmse", "mape",
                      F.coalesce("data_points", F.lit(0).cast("bigint")).alias("data_points"))


def cv_summary(cv: DataFrame) -> DataFrame:
    """Unweighted mean of each metric over a model's scored folds, with fold counts."""
    return cv.groupBy("model_id").agg(
        F.avg("mae").alias("avg_mae"), F.avg("rmse").alias("avg_rmse"), F.avg("mape").alias("avg_mape"),
        F.count(F.lit(1)).alias("num_folds"), F.count("mae").alias("scored_folds"))


def match_rows(forecast: DataFrame, test_lines: DataFrame, last_n: int = 3) -> DataFrame:
    """Pairs each SKU's last `last_n` test lines (by sale time, then row) with a
    forecast of the same SKU dated exactly at the line's timestamp.

    The per-SKU top-n is a row_number filter, which Spark evaluates as a
    group limit before the shuffle, so a busy SKU sends only n rows per task.
    """
    w = Window.partitionBy("sku").orderBy(F.col("sale_ts").desc(), F.col("row_id").desc())
    last = (test_lines.select("row_id", "sku", "sale_ts", "units_sold")
            .withColumn("back", F.row_number().over(w)).where(F.col("back") <= last_n))
    fc = forecast.select("sku", "forecast_date", "forecast_units",
                         F.col("forecast_date").cast("timestamp_ntz").alias("sale_ts"))
    return last.join(fc, ["sku", "sale_ts"]).select(
        "row_id", "sku", "forecast_date", "forecast_units", F.col("units_sold").alias("actual_units"))


def test_monthly(history: DataFrame, start: str, end: str) -> DataFrame:
    """Monthly units of history lines in [start, end)."""
    lines = history.where((F.col("sale_ts") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("sale_ts") < F.lit(end).cast("timestamp_ntz")))
    return monthly_units(lines)
