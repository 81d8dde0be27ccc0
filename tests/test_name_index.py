"""The index of name endings against a scan of all names."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stockplan.operators import name_index


@pytest.mark.parametrize("entries", [200, 500_000])
def test_equals_a_scan_of_all_names(spark, monkeypatch, entries):
    monkeypatch.setattr(name_index, "PART_ENTRIES", entries)  # few entries: ranges run over several parts
    rnd = random.Random(3)
    some = lambda n: "".join(rnd.choices("ab é🙂\uffff", weights=[9, 5, 3, 1, 1, 1], k=n))
    names = [(i, rnd.choice(["x", "y"]), some(rnd.randint(0, 15))) for i in range(400)] + [(900, "x", "aaaa"), (901, "y", None)]
    asked = [(rnd.choice(["x", "y"]), some(rnd.randint(1, 5))) for _ in range(300)] + [("x", "a"), ("y", "not there"), ("x", "a" * 40)]
    stock = spark.createDataFrame(names, "id bigint, kind string, name string")
    texts = spark.createDataFrame(asked, "kind string, text string")
    got = {r["text"]: r["id"] for r in name_index.first_with_text(stock, texts).collect()}
    scan = lambda t, kinds: min((i for i, k, n in names if n and k in kinds and t in n), default=None)
    assert got == {t: scan(t, "xy") for _, t in asked if scan(t, "xy") is not None}
    got = {(r["kind"], r["text"]): r["id"] for r in name_index.first_with_text(stock, texts, "kind").collect()}
    assert got == {(k, t): scan(t, k) for k, t in asked if scan(t, k) is not None}


def test_range_minima():
    rng = np.random.default_rng(4)
    ids = rng.integers(0, 1 << 40, 5000)
    low = rng.integers(0, 4999, 500)
    high = np.minimum(5000, low + rng.integers(1, 3000, 500))
    assert name_index.range_minima(ids, low, high).tolist() == [ids[a:b].min() for a, b in zip(low, high)]


def test_nothing_asked_or_listed(spark):
    names = spark.createDataFrame([(1, "bolt")], "id bigint, name string")
    asked = spark.createDataFrame([("bo",)], "text string")
    assert name_index.first_with_text(names, asked.limit(0)).count() == 0
    assert name_index.first_with_text(names.limit(0), asked).count() == 0


def test_a_part_that_holds_no_asked_text(spark):
    names = spark.createDataFrame([(1, "bolt"), (2, "nut")], "id bigint, name string")
    asked = spark.createDataFrame([("bz",), ("oz",)], "text string")
    assert name_index.first_with_text(names, asked).count() == 0
