"""Backtesting jobs: held-out accuracy, model choice and rolling-origin cross-validation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.labels import PRIORITY_ORDER, RISK_ORDER, rank_of, sku_order
from stockplan.operators import evaluate as ev
from stockplan.operators import pooled, risk
from stockplan.operators.forecast import MovingAverage, forecast, forecast_grid
from stockplan.operators.series import demand_series, monthly_units
from stockplan.plans.common import HORIZON, PLANNING_DATE, TEST_START, Inputs
from stockplan.session import materialize, new_run_dir
from stockplan.sources.sinks import write_table


class HoldOut:
    """Train before `start`, test on history lines in [start, end)."""

    def __init__(self, inp: Inputs, start: str = TEST_START, end: str = PLANNING_DATE):
        self.inp, self.start, self.end = inp, start, end
        held_out = F.col("sale_ts") >= F.lit(start).cast("timestamp_ntz")
        monthly = materialize(monthly_units(inp.history(end).withColumn("held_out", held_out), ("sku", "held_out")))
        self.train_series = materialize(demand_series(monthly.where("not held_out")))
        self.test_monthly = monthly.where("held_out")

    def test_lines(self) -> DataFrame:
        return self.inp.history(self.end, self.start)

    def in_window(self, fc: DataFrame) -> DataFrame:
        return ev.window_months(fc, F.lit(self.start).cast("timestamp_ntz"), F.lit(self.end).cast("timestamp_ntz"))

    def ma_pairs(self, window: int = 3) -> DataFrame:
        fc = forecast(self.train_series, MovingAverage(window), HORIZON)
        return ev.pair_monthly(self.in_window(fc), self.test_monthly)

    def grid_pairs(self) -> DataFrame:
        fc = forecast_grid(self.train_series, self.inp.grid, HORIZON)
        return ev.pair_monthly(self.in_window(fc), self.test_monthly)

    def models(self) -> DataFrame:
        return self.inp.raw("model_grid").select("model_id", "model_type")


def match_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each moving-average forecast month inside the test window with the units sold that month."""
    pairs = HoldOut(Inputs(spark, data_dir)).ma_pairs()
    return (pairs.select("sku", "forecast_date", "forecast_units", "actual_units", "error")
            .orderBy(sku_order(), "forecast_date"))


def match_actuals_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's last three test lines paired with forecasts on identical timestamps."""
    h = HoldOut(Inputs(spark, data_dir))
    fc = forecast(h.train_series, MovingAverage(3), HORIZON)
    return ev.match_rows(fc, h.test_lines()).orderBy("row_id")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, MAPE and pair count of every grid model over the test window."""
    h = HoldOut(Inputs(spark, data_dir))
    return ev.forecast_accuracy(h.grid_pairs(), h.models()).orderBy("model_id")


def accuracy_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE per grid model and product over the test window."""
    h = HoldOut(Inputs(spark, data_dir))
    return ev.accuracy_by_sku(h.grid_pairs()).orderBy("model_id", sku_order())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid model with the lowest overall MAE on the test window."""
    h = HoldOut(Inputs(spark, data_dir))
    return ev.compare_models(ev.forecast_accuracy(h.grid_pairs(), h.models()))


def best_model_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product sold in the test window, its best grid model, else the overall best."""
    h = HoldOut(Inputs(spark, data_dir))
    pairs = materialize(h.grid_pairs())
    overall = ev.compare_models(ev.forecast_accuracy(pairs, h.models())).first()
    return (ev.best_model_per_sku(h.test_monthly, ev.accuracy_by_sku(pairs), overall["best_model_id"])
            .orderBy(sku_order()))


def replay_past_forecasts(spark: SparkSession, data_dir: str, first_date: str = "2023-10-01", last_date: str = "2024-07-01",
                          out_dir: str | None = None) -> DataFrame:
    """The monthly demand forecasts of the past year, made again with only the lines loaded by then.

    Beside them stand the forecasts with all lines, so that the error of planning splits into
    what the model missed and what late lines hid.  Also writes the accuracy of both per planning date.
    """
    out_dir = out_dir or new_run_dir(spark, "replay_past_forecasts")
    write_table(ev.past_forecasts(Inputs(spark, data_dir).history(None), first_date, last_date, MovingAverage(3), HORIZON),
                os.path.join(out_dir, "forecasts"))
    rows = spark.read.parquet(os.path.join(out_dir, "forecasts"))
    kinds = F.inline(F.array(*[F.struct(F.lit(kind).alias("forecast"), F.col(units).alias("units"))
                               for kind, units in (("known", "forecast_units"), ("hindsight", "hindsight_units"))]))
    pairs = rows.select("planning_date", "actual_units", kinds).where("units is not null").withColumn(
        "error", F.col("units") - F.col("actual_units"))
    write_table(ev.error_metrics(pairs, ["planning_date", "forecast"]), os.path.join(out_dir, "accuracy"))
    return rows.orderBy("planning_date", "sku", "forecast_date")


def train_pooled_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-window forecasts of one model that learnt from all products, beside each product's moving average.

    Writes `model`, the `forecasts` made from the written model, and `accuracy`
    with the mean absolute error of both.
    """
    held = HoldOut(Inputs(spark, data_dir))
    out_dir = out_dir or new_run_dir(spark, "train_pooled_forecast")
    last_month = F.last_day(F.add_months(F.lit(held.start).cast("date"), -1))
    known = materialize(pooled.known_months(held.train_series, last_month))
    write_table(pooled.train(known, HORIZON), os.path.join(out_dir, "model"))
    model = spark.read.parquet(os.path.join(out_dir, "model"))
    baseline = held.ma_pairs().select("sku", "forecast_date", F.col("forecast_units").alias("baseline_units"), "actual_units")
    write_table(baseline.join(pooled.predict(known, model, last_month, HORIZON), ["sku", "forecast_date"], "left")
                .select("sku", "forecast_date", F.coalesce("forecast_units", F.lit(0).cast("bigint")).alias("forecast_units"),
                        "baseline_units", "actual_units"), os.path.join(out_dir, "forecasts"))
    rows = spark.read.parquet(os.path.join(out_dir, "forecasts"))
    write_table(rows.agg(*(F.avg(F.abs(F.col(f"{kind}_units") - F.col("actual_units"))).alias(f"{kind}_mae")
                           for kind in ("forecast", "baseline")), F.count(F.lit(1)).alias("data_points")),
                os.path.join(out_dir, "accuracy"))
    return rows.orderBy(sku_order(), "forecast_date")


def cv_folds(spark: SparkSession, data_dir: str, num_folds: int = 3, horizon: int = HORIZON) -> DataFrame:
    """Rolling-origin fold cuts over sales history."""
    return ev.cv_folds(Inputs(spark, data_dir).history(PLANNING_DATE), num_folds, horizon)


def months_and_times(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly units per SKU, and the distinct sale times, from one pass over the lines.

    Both are bounded by the calendar and the catalogue, not by the number of
    lines, so they are stored once and everything else in a backtest reads them.
    """
    rows = lines.select("sku", F.last_day("sale_ts").alias("month_end"), "sale_ts", "units_sold")
    both = materialize(rows.groupingSets([["sku", "month_end"], ["sale_ts"]], "sku", "month_end", "sale_ts")
                       .agg(F.sum("units_sold").cast("bigint").alias("units")))
    return (both.where("sale_ts is null").select("sku", "month_end", "units"),
            both.where("sale_ts is not null").select("sale_ts"))


def _cv(inp: Inputs, num_folds: int = 3, horizon: int = HORIZON, as_of: str = PLANNING_DATE):
    monthly, times = months_and_times(inp.history(as_of))
    inp.keep_series(monthly, as_of)
    folds = materialize(ev.cv_folds(times, num_folds, horizon))
    return ev.cross_validate_pairs(monthly, folds, inp.grid, horizon)


def cross_validate(spark: SparkSession, data_dir: str, num_folds: int = 3) -> DataFrame:
    """Every grid model refitted and scored on each rolling fold."""
    inp = Inputs(spark, data_dir)
    pairs, kept = _cv(inp, num_folds)
    return ev.cross_validate(pairs, kept, inp.grid).orderBy("model_id", "fold")


def cv_summary(spark: SparkSession, data_dir: str, num_folds: int = 3) -> DataFrame:
    """Average backtest error per grid model across folds."""
    inp = Inputs(spark, data_dir)
    pairs, kept = _cv(inp, num_folds)
    return ev.cv_summary(ev.cross_validate(pairs, kept, inp.grid)).orderBy("model_id")


def backtest_run(spark: SparkSession, data_dir: str, num_folds: int = 3, out_dir: str | None = None) -> DataFrame:
    """Backtest every grid setting over rolling folds and pick each product's best model.

    The scored pairs are written once and every published table is derived
    from the stored pairs: per-fold accuracy, the summary per model, and the
    best model per product by MAE pooled over all folds (ties to the lower
    model_id).
    """
    inp = Inputs(spark, data_dir)
    base = out_dir or new_run_dir(spark, "backtest_run")
    pairs, kept = _cv(inp, num_folds)
    write_table(pairs, os.path.join(base, "pairs"))
    write_table(kept, os.path.join(base, "folds"))
    stored = spark.read.parquet(os.path.join(base, "pairs"))
    folds = spark.read.parquet(os.path.join(base, "folds"))
    cv = ev.cross_validate(stored, folds, inp.grid)
    write_table(cv, os.path.join(base, "cross_validate"))
    write_table(ev.cv_summary(cv), os.path.join(base, "cv_summary"))
    best = _best_pooled(stored, inp)
    write_table(best, os.path.join(base, "best_model"))
    return spark.read.parquet(os.path.join(base, "best_model")).orderBy(sku_order())


def _best_pooled(pairs: DataFrame, inp: Inputs) -> DataFrame:
    types = inp.raw("model_grid").select("model_id", F.col("model_type").alias("best_model_type"))
    best = ev.best_per_key(ev.accuracy_by_sku(pairs))
    return (best.join(F.broadcast(types), best["best_model_id"] == types["model_id"], "left")
            .select("sku", "best_model_id", "best_model_type", "mae", "pairs"))


def _best_model_risk(inp: Inputs, num_folds: int, as_of: str, default_model_id: int) -> DataFrame:
    """Risk rows whose demand comes from each product's best backtested model."""
    pairs, _ = _cv(inp, num_folds, as_of=as_of)
    best = ev.best_per_key(ev.accuracy_by_sku(pairs)).select("sku", "best_model_id")
    chosen = (inp.inventory.select("sku", "row_id", "product", "current_stock", "minimum_stock")
              .join(best, "sku", "left")
              .withColumn("model_id", F.coalesce("best_model_id", F.lit(default_model_id).cast("bigint"))))
    fc = forecast_grid(inp.series(as_of), inp.grid, HORIZON)
    demand = fc.groupBy("sku", "model_id").agg(F.sum("forecast_units").cast("bigint").alias("total_demand"))
    return risk.classify_risk(chosen.join(demand, ["sku", "model_id"], "left")
                              .withColumn("total_demand", F.coalesce("total_demand", F.lit(0).cast("bigint"))))


def stockout_risk_best_model(spark: SparkSession, data_dir: str, num_folds: int = 3,
                             as_of: str = PLANNING_DATE, default_model_id: int = 1) -> DataFrame:
    """Stockout risk where each product's demand comes from its best backtested model
    (`default_model_id` when it has none)."""
    return (_best_model_risk(Inputs(spark, data_dir), num_folds, as_of, default_model_id)
            .select("sku", "model_id", "current_stock", "minimum_stock", "total_demand", "projected_stock",
                    "risk", "days_until_stockout")
            .orderBy(rank_of("risk", RISK_ORDER), sku_order()))


def replenishment_best_model(spark: SparkSession, data_dir: str, num_folds: int = 3,
                             as_of: str = PLANNING_DATE, default_model_id: int = 1) -> DataFrame:
    """Order recommendations on the demand of each product's best backtested model."""
    inp = Inputs(spark, data_dir)
    scored = _best_model_risk(inp, num_folds, as_of, default_model_id)
    plan = risk.replenishment(scored, risk.low_rotation(inp.recent(as_of), as_of), sort=False, extra=("model_id",))
    return (plan.select("sku", "model_id", *[c for c in risk.REPLENISHMENT_COLUMNS if c != "sku"])
            .orderBy(rank_of("priority", PRIORITY_ORDER), sku_order()))


def forecast_intervals(spark: SparkSession, data_dir: str, num_folds: int = 3, as_of: str = PLANNING_DATE,
                       z: float = 1.645, default_model_id: int = 1) -> DataFrame:
    """Every grid forecast with a band from the product's own backtest errors.

    `z` is the normal quantile of the band (1.645: 90 %).  The safety stock
    covers the summed error of the whole horizon.  A product and model without
    scored months has no band; errors of others never stand in.  `best` marks
    the product's best backtested model.
    """
    inp = Inputs(spark, data_dir)
    pairs, _ = _cv(inp, num_folds, as_of=as_of)
    errors = materialize(ev.error_metrics(pairs, ["model_id", "sku"]))
    best = ev.best_per_key(errors).select("sku", "best_model_id")
    fc = forecast_grid(inp.series(as_of), inp.grid, HORIZON)
    spread = F.lit(z) * F.col("rmse")
    return (fc.join(errors.select("model_id", "sku", "rmse", "data_points"), ["model_id", "sku"], "left")
            .join(best, "sku", "left")
            .select("model_id", "sku", "step", "forecast_date", "forecast_units",
                    F.coalesce("data_points", F.lit(0).cast("bigint")).alias("pairs"), "rmse",
                    (F.col("forecast_units") - spread).alias("lower"), (F.col("forecast_units") + spread).alias("upper"),
                    (spread * F.sqrt(F.lit(float(HORIZON)))).alias("safety_stock"),
                    (F.col("model_id") == F.coalesce("best_model_id", F.lit(default_model_id))).alias("best"))
            .orderBy("model_id", sku_order(), "step"))
