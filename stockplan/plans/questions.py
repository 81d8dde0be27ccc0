"""Question jobs: parsing a question log and answering it from the result tables."""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions import text as T
from stockplan.operators import aggregates as agg
from stockplan.operators import answers as A
from stockplan.operators import questions as Q
from stockplan.operators import clean, ranking, risk
from stockplan.plans.common import PLANNING_DATE, Inputs
from stockplan.plans.reporting import write_period_reports
from stockplan.session import checkpoint_dir, materialize, new_run_dir
from stockplan.sources.tables import read_csv_exports


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).raw("questions")


def _norm(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _questions(spark, data_dir)
    return q.select("question_id", F.col("asked_at").cast("timestamp_ntz").alias("asked_at"),
                    T.normalize_text("text").alias("n"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's text normalised for matching."""
    return _norm(spark, data_dir).select("question_id", F.col("n").alias("normalized"))


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's intent and confidence by keyword share."""
    c = T.classify_intent("n")
    return _norm(spark, data_dir).select("question_id", c["intent"].alias("intent"), c["confidence"].alias("confidence"))


def extract_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product code each question refers to, if any."""
    return _norm(spark, data_dir).select("question_id", T.extract_sku("n").alias("sku"))


def extract_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product name each question refers to, if any."""
    return _norm(spark, data_dir).select("question_id", T.extract_product_name("n").alias("product_name"))


def extract_time_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative time phrases as a start and end time relative to when each question was asked."""
    return _norm(spark, data_dir).select("question_id", T.extract_time_frame("n", "asked_at").alias("time_frame"))


def extract_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit dates, month mentions, month spans or years as a date range."""
    return _norm(spark, data_dir).select("question_id", T.extract_date_range("n", "asked_at").alias("date_range"))


def extract_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many items each question asks for."""
    return _norm(spark, data_dir).select("question_id", T.extract_quantity("n").alias("quantity"))


def extract_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stockout risk level each question asks about."""
    return _norm(spark, data_dir).select("question_id", T.extract_risk_level("n").alias("risk_level"))


def extract_report_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kind of sales report each question asks for."""
    return _norm(spark, data_dir).select("question_id", T.extract_report_type("n").alias("report_type"))


def annotate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged question with intent, confidence and all parameters."""
    return Q.annotate_questions(_questions(spark, data_dir)).orderBy("question_id")


def lookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory item each question names, by exact code first, else by name."""
    inp = Inputs(spark, data_dir)
    return Q.lookup_product(inp.raw("questions"), inp.inventory).orderBy("question_id")


class Answering:
    """The parsed log and the result tables the answers are drawn from."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str = PLANNING_DATE):
        self.inp = Inputs(spark, data_dir)
        self.as_of = as_of
        # The parsed log feeds every answer; a reliable checkpoint (in the
        # session's shared checkpoint folder) parses it once and keeps the
        # answer plans small.
        checkpoint_dir(spark)
        self.q = Q.annotate_questions(self.inp.raw("questions")).checkpoint()

    # The tables below hold one row per product at most; each is checkpointed
    # once so the answer plans read it instead of re-planning its lineage.

    @cached_property
    def inventory_table(self) -> DataFrame:
        return materialize(self.inp.inventory)

    @cached_property
    def forecast_table(self) -> DataFrame:
        return materialize(self.inp.moving_average(self.as_of))

    def inventory(self) -> DataFrame:
        return A.answer_inventory(self.q, ranking.with_stock_status(self.inventory_table))

    def risk(self) -> DataFrame:
        scored = materialize(risk.classify_risk(risk.inventory_with_demand(self.inventory_table,
                                                                          self.forecast_table)))
        return A.answer_risk(self.q, scored)

    def sales(self) -> DataFrame:
        return A.answer_sales(self.q, self.inp.sales)

    def product(self) -> DataFrame:
        totals = materialize(agg.inventory_with_sales(self.inventory_table, self.inp.sales))
        return A.answer_product(self.q, totals)

    def forecast(self) -> DataFrame:
        return A.answer_forecast(self.q, self.forecast_table, self.inventory_table)

    def low_rotation(self) -> DataFrame:
        slow = materialize(risk.low_rotation(self.inp.recent(self.as_of), self.as_of))
        return A.answer_low_rotation(self.q, slow)


def answer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock questions: one product's stock and status, or the products with least stock."""
    return Answering(spark, data_dir).inventory()


def answer_from_exports(spark: SparkSession, stock_dir: str, questions_dir: str, name: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Answer stock questions from a stock sheet and a question log that were exported as CSV files.

    Saves the cleaned inventory and the annotated questions as the catalogue tables
    `<name>_inventory` and `<name>_questions` (a new name by default) and answers from
    these alone.  Both exports are checked for missing headers before anything is
    written.  Of repeated codes the first counts, by file name and then by row.
    """
    stock = read_csv_exports(spark, stock_dir, clean.INVENTORY_REQUIRED, numbered=True)
    log = read_csv_exports(spark, questions_dir, ("question_id", "text", "asked_at"))
    log = log.select(F.col("question_id").cast("bigint").alias("question_id"), "text",
                     F.col("asked_at").cast("timestamp_ntz").alias("asked_at"))
    out_dir = out_dir or new_run_dir(spark, "answer_from_exports")
    name = name or f"exports_{uuid.uuid4().hex}"
    for part, rows in (("inventory", clean.clean_inventory(stock)), ("questions", Q.annotate_questions(log))):
        rows.write.option("path", os.path.join(out_dir, part)).saveAsTable(f"{name}_{part}")
    return A.answer_inventory(spark.table(f"{name}_questions"), ranking.with_stock_status(spark.table(f"{name}_inventory")))


def answer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout-risk questions: one product's risk with advice, or a ranked list."""
    return Answering(spark, data_dir).risk()


def answer_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales questions: units and revenue for the asked period, top products or an export.

    The report datasets of every export question's period are written in
    one job under `out_dir`, keyed by question_id.
    """
    a = Answering(spark, data_dir)
    a.inp.keep_sales()
    answers = materialize(a.sales())
    exports = answers.where(F.col("export") & (F.col("status") == "ok")).select(
        "question_id", F.col("period_start").alias("start"), F.col("period_end").alias("end"))
    if not exports.isEmpty():
        write_period_reports(spark, a.inp.sales, exports, out_dir or new_run_dir(spark, "answer_sales"))
    return answers.orderBy("question_id")


def answer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product questions: the item's stock, minimum, last update and sales totals."""
    return Answering(spark, data_dir).product()


def answer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast questions: a product's first forecast month, or the first forecast rows."""
    return Answering(spark, data_dir).forecast()


def answer_low_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow-mover questions: the first low-rotation products and their units."""
    return Answering(spark, data_dir).low_rotation()


def _line(kind: str):
    c = F.col
    txt = lambda col: F.coalesce(c(col).cast("string"), F.lit(""))
    if kind == "inventory":
        return F.concat(txt("product"), F.lit(" ("), txt("sku"), F.lit("): "), txt("current_stock"),
                        F.lit(" units in stock, minimum "), txt("minimum_stock"), F.lit(", "), txt("stock_status"),
                        F.lit("."))
    if kind == "risk":
        return F.concat(txt("product"), F.lit(" ("), txt("sku"), F.lit("): "), txt("risk"), F.lit(" risk, "),
                        txt("current_stock"), F.lit(" in stock against a demand of "), txt("total_demand"),
                        F.when(c("advice").isNotNull(), F.concat(F.lit("; "), c("advice"))).otherwise(F.lit("")),
                        F.lit("."))
    if kind == "product":
        return F.concat(txt("product"), F.lit(" ("), txt("sku"), F.lit("): "), txt("current_stock"),
                        F.lit(" in stock, minimum "), txt("minimum_stock"), F.lit(", last updated "),
                        txt("last_update"), F.lit(", "), txt("total_units_sold"), F.lit(" units sold for "),
                        txt("total_sales_value"), F.lit("."))
    if kind == "forecast":
        return F.concat(txt("product"), F.lit(" ("), txt("sku"), F.lit("): "), txt("forecast_units"),
                        F.lit(" units forecast for "), txt("forecast_period"), F.lit("."))
    if kind == "low_rotation":
        return F.concat(txt("product_name"), F.lit(" ("), txt("sku"), F.lit("): only "), txt("units_sold"),
                        F.lit(" units sold in "), txt("analysis_period"), F.lit("."))
    return F.concat(F.lit("Sold "), txt("units"), F.lit(" units for a revenue of "), txt("revenue"),
                    F.when(c("period_start").isNotNull(),
                           F.concat(F.lit(" between "), txt("period_start"), F.lit(" and "), txt("period_end")))
                    .otherwise(F.lit(" in all recorded sales")),
                    F.when(c("export"), F.concat(F.lit("; "), txt("products"), F.lit(" products, report exported")))
                    .otherwise(F.lit("")),
                    F.when(c("top_products").isNotNull(),
                           F.concat(F.lit("; top products: "),
                                    F.array_join(F.transform("top_products", lambda e: e["sku"]), ", ")))
                    .otherwise(F.lit("")), F.lit("."))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one answer per logged question: intent, status, rows and text."""
    return _all_answers(Answering(spark, data_dir))


def _all_answers(a: Answering) -> DataFrame:
    a.inp.keep_sales()
    parts = [
        A.answer_text(a.inventory(), _line("inventory"), "inventory_status"),
        A.answer_text(a.risk(), _line("risk"), "stockout_risk"),
        A.answer_text(a.sales().withColumn("rank", F.lit(1)), _line("sales"), "sales_report"),
        A.answer_text(a.product().withColumn("rank", F.lit(1)), _line("product"), "product_info"),
        A.answer_text(a.forecast(), _line("forecast"), "forecast"),
        A.answer_text(a.low_rotation(), _line("low_rotation"), "low_rotation"),
    ]
    answered = parts[0]
    for p in parts[1:]:
        answered = answered.unionByName(p)
    q = a.q.select("question_id", "intent")
    out = q.join(answered.drop("intent"), "question_id", "left")
    unknown = F.col("intent") == "unknown"
    return out.select(
        "question_id", "intent",
        F.when(unknown, "unknown_intent").otherwise(F.coalesce("status", F.lit("no_data"))).alias("status"),
        F.when(unknown, F.lit(0)).otherwise(F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows"),
        F.when(unknown, F.lit("Sorry, I could not tell what the question asks about."))
        .otherwise(F.coalesce("answer", F.lit("No matching data was found."))).alias("answer"),
    ).orderBy("question_id")


def question_answering_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotate every logged question, answer each one, and write both tables."""
    base = out_dir or new_run_dir(spark, "question_answering_run")
    a = Answering(spark, data_dir)
    a.q.write.mode("overwrite").parquet(os.path.join(base, "annotated"))
    answers = _all_answers(a)
    answers.write.mode("overwrite").parquet(os.path.join(base, "answers"))
    return spark.read.parquet(os.path.join(base, "answers")).orderBy("question_id")
