"""Removals and renames against a replay of all events in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockplan.operators.product_changes import codes_after_changes, merge_product_changes
from stockplan.plans import planning

START = dt.datetime(2024, 10, 1)
INVENTORY = ("row_id bigint, sku string, product string, current_stock bigint, minimum_stock bigint, "
             "last_update timestamp_ntz, location string, notes string")
EDITS = ("change_id bigint, sku string, product string, current_stock string, minimum_stock string, "
         "last_update_date string, changed_at timestamp_ntz")
CHANGES = "change_id bigint, action string, sku string, new_sku string, changed_at timestamp_ntz"


def replay(inventory, edits, changes):
    """Each code's product, stock and row number after applying one event at a time."""
    held = {row[1]: [("row", row)] for row in inventory}
    events = [((e[6], 0, e[0]), e) for e in set(edits)] + [((c[4], 1, c[0]), c) for c in set(changes)]
    for (_, is_change, _), event in sorted(events, key=lambda x: x[0]):
        if not is_change:
            if event[1] is not None:
                held.setdefault(event[1], []).append(("edit", event))
            continue
        _, action, sku, new_sku, _ = event
        if sku is None or action not in ("remove", "rename") or (action == "rename" and new_sku is None):
            continue
        entries = held.pop(sku, [])
        if action == "rename" and entries:
            held[new_sku] = held.get(new_sku, []) + entries
    out = {}
    for sku, entries in held.items():
        rows = sorted(e for kind, e in entries if kind == "row")
        row_id, _, product, stock, *_ = rows[0] if rows else (None,) * 8
        changed_at = None
        for edit in sorted((e for kind, e in entries if kind == "edit"), key=lambda e: (e[6], e[0])):
            product = edit[2] if edit[2] is not None else product
            stock = int(edit[3]) if edit[3] is not None else stock
            changed_at = edit[6]
        out[sku] = (row_id, product, stock, changed_at)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_replay(spark, seed):
    rnd = random.Random(seed)
    codes = [f"P{i}" for i in range(12)]
    inventory = [(i, sku, f"name {i}", i, 1, None, None, None) for i, sku in enumerate([None, *codes[:9]])]
    at = lambda: START + dt.timedelta(hours=rnd.randrange(40))
    edits = [(i, rnd.choice([*codes, codes[0], None]), rnd.choice([None, f"edited {i}"]),
              rnd.choice([None, str(rnd.randrange(50))]), None, None, at()) for i in range(120)]
    changes = [(i, rnd.choice(["rename"] * 4 + ["remove", "note"]), rnd.choice([*codes, None]),
                rnd.choice([*codes, None]), at()) for i in range(40)]
    edits, changes = edits + edits[:10], changes + changes[:10]
    want = replay(inventory, edits, changes)
    rnd.shuffle(edits)
    rnd.shuffle(changes)
    rows = merge_product_changes(spark.createDataFrame(inventory, INVENTORY), spark.createDataFrame(edits, EDITS),
                                 spark.createDataFrame(changes, CHANGES)).collect()
    assert len(rows) == len(want)
    assert {r["sku"]: (r["row_id"], r["product"], r["current_stock"], r["changed_at"]) for r in rows} == want


def test_without_changes_or_edits(spark):
    inventory = spark.createDataFrame([(1, "A", "a", 5, 1, None, None, None)], INVENTORY)
    rows = merge_product_changes(inventory, spark.createDataFrame([], EDITS), spark.createDataFrame([], CHANGES)).collect()
    assert [(r["sku"], r["current_stock"], r["changed_at"]) for r in rows] == [("A", 5, None)]


def test_sales_follow_their_products(spark):
    rnd = random.Random(7)
    codes = [f"P{i}" for i in range(15)]
    changes = [(i, rnd.choice(["rename"] * 5 + ["remove"]), rnd.choice(codes), rnd.choice([*codes, "new"]),
                START + dt.timedelta(hours=rnd.randrange(20))) for i in range(40)]
    now = {c: c for c in codes}
    for _, action, sku, new_sku, _ in sorted(changes, key=lambda c: (c[4], c[0])):
        now = {c: (new_sku if action == "rename" else None) if held == sku else held for c, held in now.items()}
    rows = codes_after_changes(spark.createDataFrame([(c,) for c in [*codes, *codes, None]], "sku string"),
                               spark.createDataFrame(changes, CHANGES)).collect()
    assert {r["sku"]: r["current_sku"] for r in rows} == {c: held for c, held in now.items() if held} and len(rows) < 15


def test_replanning_equals_the_batch_job_on_moved_tables(spark, sf0001, tmp_path):
    """Without changes all orders stay; a rename moves a product's sales, a removal takes them away."""
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("stock_sheet", "invoice_lines", "stock_updates", "product_changes")}
    top = [r["product_code"] for r in tables["invoice_lines"].join(tables["stock_sheet"].select("sku"), tables["invoice_lines"].product_code == F.col("sku"))
           .groupBy("product_code").count().orderBy(F.desc("count")).limit(3).collect()]
    for name, changes in (("same", []), ("moved", [(1, "rename", top[0], "NEW", START), (2, "remove", top[1], None, START)])):
        folder = tmp_path / name
        for table in ("stock_sheet", "invoice_lines"):
            tables[table].write.parquet(str(folder / f"{table}.parquet"))
        tables["stock_updates"].limit(0).write.parquet(str(folder / "stock_updates.parquet"))
        spark.createDataFrame(changes, CHANGES).write.parquet(str(folder / "product_changes.parquet"))
    before = {r["sku"]: r for r in planning.replenishment(spark, sf0001).collect()}
    same = planning.replan_after_changes(spark, str(tmp_path / "same"), out_dir=str(tmp_path / "a")).collect()
    assert {r["sku"]: tuple(r)[:-1] for r in same} == {sku: tuple(r) for sku, r in before.items()}
    moved = {r["sku"]: r for r in planning.replan_after_changes(spark, str(tmp_path / "moved"), out_dir=str(tmp_path / "b")).collect()}
    assert set(moved) == set(before) - set(top[:2]) | {"NEW"} and moved["NEW"]["sales_skus"] == [top[0]]
    assert tuple(moved["NEW"])[1:-1] == tuple(before[top[0]])[1:]
