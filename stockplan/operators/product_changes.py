"""Removed and renamed products, applied to the inventory and its edits.

Every inventory row and every edit is an entry under its product code.  It
stays there until the next change of that code: a removal ends it, a rename
hands it on to the new code, where the next change of that code awaits it.
Where a rename leads in the end is the same for all entries it moves, so the
chains are followed once among the changes, in steps that double each time,
and every entry then needs only the first change it meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.operators import clean, upsert
from stockplan.session import materialize


def effective_changes(changes: DataFrame) -> DataFrame:
    """Changes that do something, each once; `new_sku` is NULL for removals."""
    renames = (F.col("action") == "rename") & F.col("new_sku").isNotNull()
    return (changes.where(F.col("sku").isNotNull() & ((F.col("action") == "remove") | renames))
            .dropDuplicates(["change_id"])
            .select("change_id", "sku", F.when(renames, F.col("new_sku")).alias("new_sku"),
                    F.col("changed_at").cast("timestamp_ntz").alias("changed_at")))


def _moment(is_change: bool) -> Column:
    """Sorts entries and changes by time; at equal times edits come before changes."""
    return F.struct("changed_at", F.lit(is_change).alias("is_change"), "change_id")


def with_next_change(entries: DataFrame, changes: DataFrame, slices: int = 16) -> DataFrame:
    """`entries` (sku, at, ...) with `next_change`, the first change of their code after `at`.

    The entries of a code are spread over `slices` tasks, each with all changes
    of the code, so that a product edited very often does not fill one task.
    """
    names = entries.columns
    spread = entries.withColumns({"_slice": F.pmod(F.xxhash64("at"), F.lit(slices)).cast("int"),
                                  "_change": F.lit(None).cast("bigint")})
    targets = changes.select("sku", _moment(True).alias("at"), F.col("change_id").alias("_change"),
                             F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice"))
    later = (Window.partitionBy("sku", "_slice").orderBy(F.col("at").desc(), F.col("_change").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, -1))
    return (spread.unionByName(targets, allowMissingColumns=True)
            .withColumn("next_change", F.last("_change", ignorenulls=True).over(later))
            .where("_change is null").select(*names, "next_change"))


def final_codes(changes: DataFrame) -> DataFrame:
    """Per change the code under which the entries it moves end up (NULL when they are removed)."""
    moves = changes.select("change_id", F.col("new_sku").alias("sku"), _moment(True).alias("at"))
    links = materialize(with_next_change(moves.where("sku is not null"), changes).drop("at")
                        .unionByName(moves.where("sku is null").drop("at"), allowMissingColumns=True))
    while not links.where("next_change is not null").isEmpty():
        ahead = links.select(F.col("change_id").alias("next_change"), F.col("sku").alias("_sku"),
                             F.col("next_change").alias("_next"))
        moved = F.col("next_change").isNotNull()
        links = materialize(links.join(ahead, "next_change", "left").select(
            "change_id", F.when(moved, F.col("_sku")).otherwise(F.col("sku")).alias("sku"),
            F.col("_next").alias("next_change")))
    return links.select(F.col("change_id").alias("next_change"), F.col("sku").alias("final_sku"))


def _recode(entries: DataFrame, changes: DataFrame, finals: DataFrame) -> DataFrame:
    """Entries under their final code; removed ones are gone."""
    names = [c for c in entries.columns if c != "at"]
    met = with_next_change(entries, changes).join(finals, "next_change", "left")
    return (met.where("next_change is null or final_sku is not null")
            .withColumn("sku", F.coalesce("final_sku", "sku")).select(*names))


def codes_after_changes(codes: DataFrame, changes: DataFrame) -> DataFrame:
    """Where the sales under each code of `codes` (`sku`) belong now: `sku`, `current_sku`.

    Sales are older than every change.  They follow renames and are left out once their product was removed.
    """
    effective = materialize(effective_changes(changes))
    start = F.struct(F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(False).alias("is_change"),
                     F.lit(None).cast("bigint").alias("change_id"))
    entries = codes.where("sku is not null").select("sku", F.col("sku").alias("sold_as"), start.alias("at")).distinct()
    moved = _recode(entries, effective, final_codes(effective))
    return moved.select(F.col("sold_as").alias("sku"), F.col("sku").alias("current_sku"))


def merge_product_changes(inventory: DataFrame, edits: DataFrame, changes: DataFrame) -> DataFrame:
    """The inventory after all edits, removals and renames, whatever order they arrive in.

    `inventory` is cleaned, `edits` and `changes` are raw feeds.  Of several
    inventory rows that end under one code the one with the smallest row_id
    counts; edits then apply by the rules of `upsert.merge_edits`.
    """
    effective = materialize(effective_changes(changes))
    finals = final_codes(effective)
    # Inventory rows are older than every edit and change.
    start = F.struct(F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(False).alias("is_change"),
                     F.col("row_id").alias("change_id"))
    listed = _recode(inventory.withColumn("at", start), effective, finals)
    edited = edits.where("sku is not null").withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
    return upsert.public(upsert.merge_edits(upsert.start_state(clean.dedupe_inventory(listed)),
                                            _recode(edited.withColumn("at", _moment(False)), effective, finals)))
