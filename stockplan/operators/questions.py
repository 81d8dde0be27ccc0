"""Annotating a question log and resolving the products questions name.

Annotation is one projection over the log.  Product lookup is an exact SKU
join first; a name is matched as a case-insensitive part of product names,
through a sorted index (see `name_index`), so that no question is compared with
every product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions import text as T
from stockplan.operators.name_index import first_with_text
from stockplan.session import materialize


def annotate_questions(questions: DataFrame) -> DataFrame:
    """Intent, confidence and every parameter of each question, relative to its own
    asked_at.  NULL or empty text is 'unknown' with all parameters NULL; the
    risk level is kept for stockout-risk questions and the report type for
    sales-report questions only."""
    base = questions.select("question_id", "text", F.col("asked_at").cast("timestamp_ntz").alias("asked_at"))
    norm = base.withColumn("normalized", T.normalize_text("text"))
    n = F.col("normalized")
    empty = n.isNull() | (n == "")
    parsed = norm.withColumn("_intent", T.classify_intent(n))
    intent = F.col("_intent.intent")

    def param(c: Column) -> Column:
        return F.when(~empty, c)

    return parsed.select(
        "question_id", "text", "asked_at", "normalized",
        intent.alias("intent"), F.col("_intent.confidence").alias("confidence"),
        param(T.extract_sku(n)).alias("sku"),
        param(T.extract_product_name(n)).alias("product_name"),
        param(T.extract_time_frame(n, "asked_at")).alias("time_frame"),
        param(T.extract_date_range(n, "asked_at")).alias("date_range"),
        param(T.extract_quantity(n)).alias("quantity"),
        F.when(~empty & (intent == "stockout_risk"), T.extract_risk_level(n)).alias("risk_level"),
        F.when(~empty & (intent == "sales_report"), T.extract_report_type(n)).alias("report_type"),
    )


def _name_matches(names: DataFrame, items: DataFrame, id_col: str, name_col: str, key: str | None = None) -> DataFrame:
    """(question_id, item id) of the first item whose name contains the asked name.

    `names` has question_id and needle (lower-cased, non-empty); with a `key`, only
    items of the same key count.
    """
    keys = [key] if key else []
    listed = items.where(F.col(name_col).isNotNull()).select(*keys, F.col(id_col).alias("id"), F.lower(name_col).alias("name"))
    found = first_with_text(listed, names.select(*keys, F.col("needle").alias("text")), key)
    return names.join(found.withColumnRenamed("text", "needle"), [*keys, "needle"]).select("question_id", F.col("id").alias("_id"))


def lookup_items(asked: DataFrame, items: DataFrame, id_col: str = "row_id", sku_col: str = "sku",
                 name_col: str = "product", key: str | None = None) -> DataFrame:
    """For each question with a sku or product_name: the item with exactly that
    SKU (match 'sku'), else the item with the smallest id whose name contains
    the product name ignoring case (match 'name'), else no hit.

    `asked` has question_id, sku, product_name; `items` has one row per SKU.
    With `key`, each question only sees the items of its own key value (both
    tables carry the column).
    Returns question_id, match and the item id (NULL without a hit).
    """
    keys = [key] if key else []
    q = asked.select("question_id", *keys, "sku", "product_name").where(
        F.col("sku").isNotNull() | F.col("product_name").isNotNull())
    by_sku = (q.where(F.col("sku").isNotNull())
              .join(items.select(*keys, F.col(sku_col).alias("sku"), F.col(id_col).alias("_sku_id")), [*keys, "sku"])
              .groupBy("question_id").agg(F.min("_sku_id").alias("_sku_id")))
    names = (q.join(by_sku, "question_id", "left_anti")
             .where(F.col("product_name").isNotNull() & (F.col("product_name") != ""))
             .select("question_id", *keys, F.lower("product_name").alias("needle")))
    by_name = _name_matches(names, items, id_col, name_col, key).withColumnRenamed("_id", "_name_id")
    joined = q.join(by_sku, "question_id", "left").join(by_name, "question_id", "left")
    hit = F.coalesce("_sku_id", "_name_id")
    match = F.when(F.col("_sku_id").isNotNull(), "sku").when(F.col("_name_id").isNotNull(), "name")
    return joined.select("question_id", match.alias("match"), hit.alias(id_col))


def lookup_product(questions: DataFrame, inventory: DataFrame) -> DataFrame:
    """The inventory item each question names: question_id, match, row_id,
    item_sku and product."""
    # Parsed once: the lookup reads the log several times.
    parsed = materialize(annotate_questions(questions).select("question_id", "sku", "product_name"))
    hits = lookup_items(parsed, inventory)
    items = inventory.select("row_id", F.col("sku").alias("item_sku"), "product")
    return hits.join(items, "row_id", "left").select("question_id", "match", "row_id", "item_sku", "product")
