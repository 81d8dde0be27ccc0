"""Merging stock-sheet edits into the cleaned inventory.

Every field is a last-writer-wins register versioned by the edit's
(changed_at, change_id).  Merging keeps, per SKU and field, the value with
the highest version, which is commutative, associative and idempotent: the
same edits give the same table whatever the batch boundaries, the arrival
order or the number of replays.  Edits are reduced to one row per SKU
before they meet the table, so a product edited very often costs one row in
the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions.parsing import coerce_long, parse_timestamp

INVENTORY_COLUMNS = ("row_id", "sku", "product", "current_stock", "minimum_stock", "last_update", "location",
                     "notes", "changed_at")
VALUE_FIELDS = ("product", "current_stock", "minimum_stock")
_VERSION_TYPE = "struct<changed_at:timestamp_ntz,change_id:bigint>"


def _ver(field: str) -> str:
    return f"_{field}_ver"


def start_state(inventory: DataFrame) -> DataFrame:
    """A cleaned inventory as a mergeable state: every field at the lowest version."""
    none = F.lit(None).cast(_VERSION_TYPE)
    return inventory.select(
        "row_id", "sku", "product", "current_stock", "minimum_stock", "last_update",
        F.col("location") if "location" in inventory.columns else F.lit(None).cast("string").alias("location"),
        F.col("notes") if "notes" in inventory.columns else F.lit(None).cast("string").alias("notes"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        *[none.alias(_ver(f)) for f in VALUE_FIELDS], none.alias("_last_ver"))


def reduce_edits(edits: DataFrame) -> DataFrame:
    """One row per SKU with each field's latest non-NULL edit and its version.

    Edits without a SKU are ignored; copies of a change count once (they
    carry the same version, so they cannot change a maximum).  Values are
    cleaned like the sheet; a NULL cell means the field is unchanged.
    """
    e = edits.where(F.col("sku").isNotNull()).select(
        "sku",
        F.struct(F.col("changed_at").cast("timestamp_ntz").alias("changed_at"),
                 F.col("change_id").cast("bigint").alias("change_id")).alias("ver"),
        F.col("product").cast("string").alias("product"),
        F.col("product").isNotNull().alias("has_product"),
        coerce_long("current_stock").alias("current_stock"),
        F.col("current_stock").isNotNull().alias("has_current_stock"),
        coerce_long("minimum_stock").alias("minimum_stock"),
        F.col("minimum_stock").isNotNull().alias("has_minimum_stock"),
        parse_timestamp("last_update_date").alias("last_update"))

    def latest(field: str) -> list[Column]:
        order = F.when(F.col(f"has_{field}"), F.col("ver"))
        return [F.max_by(F.col(field), order).alias(field), F.max(order).alias(_ver(field))]

    return e.groupBy("sku").agg(
        *latest("product"), *latest("current_stock"), *latest("minimum_stock"),
        F.max_by("last_update", "ver").alias("last_update"), F.max("ver").alias("_last_ver"))


def _newer(edit_ver: Column, state_ver: Column) -> Column:
    """True when the edit's version beats the state's (a missing state version is oldest)."""
    return edit_ver.isNotNull() & (state_ver.isNull() | (edit_ver > state_ver))


def merge_edits(state: DataFrame, edits: DataFrame) -> DataFrame:
    """The state after applying `edits` (raw stock_updates rows)."""
    reduced = reduce_edits(edits)
    s = state.alias("s")
    e = reduced.alias("e")
    joined = s.join(e, (F.col("s.sku") == F.col("e.sku")), "full_outer")
    out = [F.col("s.row_id").alias("row_id"), F.coalesce(F.col("s.sku"), F.col("e.sku")).alias("sku")]
    for f in VALUE_FIELDS:
        newer = _newer(F.col(f"e.{_ver(f)}"), F.col(f"s.{_ver(f)}"))
        out.append(F.when(newer, F.col(f"e.{f}")).otherwise(F.col(f"s.{f}")).alias(f))
    newer_last = _newer(F.col("e._last_ver"), F.col("s._last_ver"))
    out += [F.when(newer_last, F.col("e.last_update")).otherwise(F.col("s.last_update")).alias("last_update"),
            F.col("s.location").alias("location"), F.col("s.notes").alias("notes"),
            F.when(newer_last, F.col("e._last_ver.changed_at")).otherwise(F.col("s.changed_at")).alias("changed_at")]
    for f in VALUE_FIELDS:
        newer = _newer(F.col(f"e.{_ver(f)}"), F.col(f"s.{_ver(f)}"))
        out.append(F.when(newer, F.col(f"e.{_ver(f)}")).otherwise(F.col(f"s.{_ver(f)}")).alias(_ver(f)))
    out.append(F.when(newer_last, F.col("e._last_ver")).otherwise(F.col("s._last_ver")).alias("_last_ver"))
    return joined.select(*out)


def public(state: DataFrame) -> DataFrame:
    """The inventory columns of a state (version columns dropped)."""
    return state.select(*INVENTORY_COLUMNS)
