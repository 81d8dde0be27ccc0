"""Product codes that were mistyped: which listed code each one means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions.parsing import strip_text


def plain_code(sku: Column | str) -> Column:
    """A code without case and surrounding white space."""
    return F.lower(strip_text(F.col(sku) if isinstance(sku, str) else sku))


def _shortened(code: Column) -> Column:
    """Hashes of the code and of all codes that one deleted character leaves of it."""
    cuts = F.transform(F.sequence(F.lit(1), F.length(code)), lambda at: F.xxhash64(
        F.concat(code.substr(F.lit(1), at - 1), code.substr(at + 1, F.length(code)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(code)), cuts))


def code_meanings(codes: DataFrame, inventory: DataFrame) -> DataFrame:
    """What each unlisted code of `codes` (`sku`) could mean: `sku`, `candidates`, `corrected_sku`.

    A listed code that differs only in case or surrounding white space comes first,
    else all that are one inserted, deleted or replaced character away in this
    plain form; of listed codes with one plain form, the first in the sheet stands for
    them.  `corrected_sku` is NULL unless there is exactly one candidate.

    Two codes one edit apart have a form in common once at most one character of each is
    deleted.  They meet on these forms, so no code is compared with every product.
    """
    listed = (inventory.where(F.col("sku").isNotNull()).select("sku", "row_id", plain_code("sku").alias("listed"))
              .where("listed <> ''").groupBy("listed").agg(F.min_by("sku", "row_id").alias("meant")))
    unknown = (codes.where(F.col("sku").isNotNull()).select("sku").distinct()
               .join(inventory.select("sku"), "sku", "left_anti").withColumn("plain", plain_code("sku")))
    same = unknown.join(listed, F.col("plain") == F.col("listed")).select("sku", F.array("meant").alias("candidates"))
    typed = unknown.where("plain <> ''").join(same, "sku", "left_anti")
    near = (typed.withColumn("form", F.explode(_shortened(F.col("plain"))))
            .join(listed.withColumn("form", F.explode(_shortened(F.col("listed")))), "form")
            .where(F.levenshtein("plain", "listed") == 1)
            .groupBy("sku").agg(F.sort_array(F.collect_set("meant")).alias("candidates")))
    found = unknown.select("sku").join(same.union(near), "sku", "left")
    return found.select("sku", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"),
                        F.when(F.size("candidates") == 1, F.get("candidates", F.lit(0))).alias("corrected_sku"))


def with_corrected_codes(rows: DataFrame, meanings: DataFrame) -> DataFrame:
    """`rows` with every correctable `sku` replaced by the code it means."""
    corrected = meanings.where(F.col("corrected_sku").isNotNull()).select("sku", "corrected_sku")
    out = rows.join(corrected, "sku", "left").withColumn("sku", F.coalesce("corrected_sku", "sku"))
    return out.select(*rows.columns)
