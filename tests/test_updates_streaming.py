"""Stock-edit merges and streaming jobs: replays, batch splits and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stockplan.operators import clean, questions, upsert
from stockplan.operators.series import monthly_demand
from stockplan.sources.versioned import SplitTable
from stockplan.streaming import jobs

INV = "row_no bigint, sku string, product string, current_stock string, minimum_stock string, " \
      "last_update_date string, location string, notes string"
EDITS = "change_id bigint, sku string, product string, current_stock string, minimum_stock string, " \
        "last_update_date string, changed_at timestamp_ntz"
LINES = "row_no bigint, product_code string, units_sold string, sale_date string, invoice_id string, " \
        "total string, product_name string, loaded_at timestamp_ntz"


def _inventory(spark):
    return clean.clean_inventory(spark.createDataFrame([
        (1, "A", "Anvil", "5", "2", "2024-01-01", "L1", None), (2, "B", "Bolt", "7", "1", "2024-01-02", None, "n"),
        (3, None, "Nameless", "1", "1", "2024-01-03", None, None),
    ], INV))


def _edits(spark):
    t = dt.datetime
    return spark.createDataFrame([
        (3, "A", None, "9", None, "2024-11-02", t(2024, 11, 2, 8)),
        (1, "A", "Anvil XL", "6", None, "2024-10-05", t(2024, 10, 5, 8)),
        (2, "A", None, None, "4", "junk", t(2024, 10, 9, 8)),
        (4, "C", None, "$3", None, "2024-12-01", t(2024, 12, 1, 9)),
        (5, "C", None, "11", None, "2024-12-01", t(2024, 12, 1, 9)),
        (5, "C", None, "11", None, "2024-12-01", t(2024, 12, 1, 9)),
        (6, None, "ignored", "1", "1", "2024-12-02", t(2024, 12, 2, 9)),
    ], EDITS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_merge_rules(spark):
    merged = {r["sku"]: r for r in upsert.public(upsert.merge_edits(upsert.start_state(_inventory(spark)),
                                                                    _edits(spark))).collect()}
    a = merged["A"]
    assert (a["row_id"], a["product"], a["current_stock"], a["minimum_stock"]) == (1, "Anvil XL", 9, 4)
    assert a["last_update"] == dt.datetime(2024, 11, 2) and a["location"] == "L1"
    assert a["changed_at"] == dt.datetime(2024, 11, 2, 8)
    c = merged["C"]
    assert (c["row_id"], c["product"], c["current_stock"], c["minimum_stock"], c["location"]) == \
           (None, None, 11, None, None)
    b = merged["B"]
    assert (b["current_stock"], b["changed_at"]) == (7, None)
    assert None in merged and len(merged) == 4


def test_merge_is_idempotent_and_split_anywhere(spark):
    start = upsert.start_state(_inventory(spark))
    edits = _edits(spark)
    once = upsert.merge_edits(start, edits)
    twice = upsert.merge_edits(once, edits)
    assert _rows(upsert.public(once)) == _rows(upsert.public(twice))
    first, second = edits.where("change_id in (2, 5)"), edits.where("change_id not in (2, 5)")
    split = upsert.merge_edits(upsert.merge_edits(start, second), first)
    assert _rows(upsert.public(split)) == _rows(upsert.public(once))


def _landing(spark, df, parts, order_col):
    """Write rows as numbered landing files in `order_col` order (made-up feed for the test)."""
    folder = tempfile.mkdtemp(prefix="stockplan-landing-")
    rows = df.orderBy(order_col).collect()
    size = max(1, -(-len(rows) // parts))
    paths = []
    for i in range(0, len(rows), size):
        path = os.path.join(folder, f"part-{i:06d}")
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def _feed(folder, paths, upto):
    """A landing folder view holding the first `upto` files (symlinks, made for the test)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(folder, os.path.basename(p) + "-" + name)
                if not os.path.exists(target):
                    os.symlink(os.path.join(p, name), target)


def _lines(spark):
    t = dt.datetime
    base = [(i, f"S{i % 3}", str(i % 4 + 1), f"2024-0{i % 5 + 1}-1{i % 9}", str(100 + i), "1.50", "Item",
             t(2024, 6, 1) + dt.timedelta(hours=i)) for i in range(1, 40)]
    base.append((90, "S1", "2", "junk", "7", "2.00", None, t(2024, 6, 2, 20)))
    copies = [r for r in base if r[0] in (5, 6, 7, 8, 9)]
    return spark.createDataFrame(base + copies, LINES)


def test_stream_invoice_lines_restart_and_copies(spark):
    raw = _lines(spark)
    _, paths = _landing(spark, raw, 6, "loaded_at")
    feed = tempfile.mkdtemp(prefix="stockplan-feed-")
    out = tempfile.mkdtemp(prefix="stockplan-stream-")
    table, ckpt = os.path.join(out, "sales"), os.path.join(out, "_ckpt")
    _feed(feed, paths, 2)
    jobs.stream_invoice_lines(spark, feed, table, ckpt, max_files=1)
    _feed(feed, paths, len(paths))
    got = jobs.stream_invoice_lines(spark, feed, table, ckpt, max_files=1)
    want = clean.clean_sales(raw)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_monthly_demand_stream_matches_batch(spark):
    raw = _lines(spark)
    _, paths = _landing(spark, raw, 5, "loaded_at")
    feed = tempfile.mkdtemp(prefix="stockplan-feed-")
    out = tempfile.mkdtemp(prefix="stockplan-stream-")
    _feed(feed, paths, 3)
    jobs.monthly_demand_stream(spark, feed, os.path.join(out, "m"), os.path.join(out, "_c"), "2024-10-01 00:00:00",
                               max_files=2)
    _feed(feed, paths, len(paths))
    got = jobs.monthly_demand_stream(spark, feed, os.path.join(out, "m"), os.path.join(out, "_c"),
                                     "2024-10-01 00:00:00", max_files=2)
    hist = clean.history(clean.clean_sales(raw), "2024-10-01 00:00:00")
    want = monthly_demand(hist).join(hist.select("sku", F.last_day("sale_ts").alias("month_end")).distinct(),
                                     ["sku", "month_end"], "left_semi")
    assert _rows(got.select("sku", "month_end", "units")) == _rows(want.select("sku", "month_end", "units"))


def test_stream_stock_updates_matches_batch(spark):
    edits = _edits(spark)
    _, paths = _landing(spark, edits, 4, "change_id")
    feed = tempfile.mkdtemp(prefix="stockplan-feed-")
    out = tempfile.mkdtemp(prefix="stockplan-stream-")
    inventory = _inventory(spark)
    _feed(feed, paths, 2)
    jobs.stream_stock_updates(spark, feed, inventory, os.path.join(out, "inv"), os.path.join(out, "_c"), max_files=1)
    _feed(feed, paths, len(paths))
    got = jobs.stream_stock_updates(spark, feed, inventory, os.path.join(out, "inv"), os.path.join(out, "_c"),
                                    max_files=1)
    want = upsert.public(upsert.merge_edits(upsert.start_state(inventory), edits))
    assert _rows(got) == _rows(want)


def test_late_lines_and_late_copies_count_once(spark):
    """A line and a copy of another line that arrive days after newer ones."""
    raw = _lines(spark)
    t = dt.datetime(2024, 5, 20)
    late = spark.createDataFrame([(500, "S1", "3", "2024-02-02", "9", "1.00", "Item", t)], LINES)
    copy = raw.where("row_no = 1")
    base = tempfile.mkdtemp(prefix="stockplan-late-")
    feed = os.path.join(base, "feed")
    sales, ckpt = os.path.join(base, "sales"), os.path.join(base, "_c")
    raw.coalesce(1).write.parquet(feed)
    jobs.stream_invoice_lines(spark, feed, sales, ckpt)
    late.union(copy).coalesce(1).write.mode("append").parquet(feed)
    got = jobs.stream_invoice_lines(spark, feed, sales, ckpt)
    want = clean.clean_sales(raw.union(late))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stockout_watch_follows_the_batch_job(spark):
    raw, inventory = _lines(spark), _inventory(spark)
    _, paths = _landing(spark, raw, 4, "loaded_at")
    base, feed = tempfile.mkdtemp(prefix="stockplan-watch-"), tempfile.mkdtemp(prefix="stockplan-feed-")
    as_of = "2024-10-01 00:00:00"
    for upto in (2, len(paths)):
        _feed(feed, paths, upto)
        got = jobs.stockout_watch_stream(spark, feed, inventory, base, os.path.join(base, "_c"), as_of, max_files=1)
    monthly = clean.history(clean.clean_sales(raw), as_of).groupBy("sku", F.last_day("sale_ts").alias("month_end")).agg(
        F.sum("units_sold").cast("bigint").alias("units"))
    assert _rows(got) == _rows(jobs.risk_from_monthly(inventory, monthly))


def test_a_batch_rewrites_only_its_products(spark):
    """Parts without new lines keep their files, and a batch that is replayed changes nothing."""
    inventory, as_of = _inventory(spark), "2024-10-01 00:00:00"
    base = tempfile.mkdtemp(prefix="stockplan-parts-")
    table = SplitTable(spark, os.path.join(base, "t"), jobs.MONTHLY)
    lines = clean.clean_sales(_lines(spark))
    jobs._add_months(table, lines, 0, as_of)
    before = table.versions()
    jobs._add_months(table, lines.where("sku = 'S1'"), 1, as_of)
    changed = {part for part, version in table.versions().items() if version == 1}
    assert changed == set(table.parts_of(lines.where("sku = 'S1'"))) and set(table.versions()) == set(before)
    once = _rows(table.read())
    jobs._add_months(table, lines.where("sku = 'S1'"), 1, as_of)
    assert _rows(table.read()) == once
    units = {r["sku"]: r["u"] for r in table.read().groupBy("sku").agg(F.sum("units").alias("u")).collect()}
    first = {r["sku"]: r["u"] for r in table.read(before=1).groupBy("sku").agg(F.sum("units").alias("u")).collect()}
    assert units == first | {"S1": 2 * first["S1"]}
    assert table.read(parts=[]).count() == 0 and inventory.count() == 3


def test_questions_are_parsed_once_after_a_restart(spark):
    """Made-up questions; the stream stops between its files."""
    asked = dt.datetime(2024, 7, 1, 9)
    qs = spark.createDataFrame([(i, ["top 5 high risk items", "stock of KT-0000012", None, "", "sales in may"][i % 5], asked)
                                for i in range(20)], "question_id bigint, text string, asked_at timestamp_ntz")
    _, paths = _landing(spark, qs, 4, "question_id")
    feed, out = tempfile.mkdtemp(prefix="stockplan-feed-"), tempfile.mkdtemp(prefix="stockplan-parsed-")
    for upto in (1, 3, 3, 4):
        _feed(feed, paths, upto)
        got = jobs.annotate_questions_stream(spark, feed, os.path.join(out, "t"), os.path.join(out, "_c"), max_files=1)
    assert _rows(got) == _rows(questions.annotate_questions(qs).select(*got.columns))
