"""Mistyped product codes against an edit distance computed for every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockplan.operators import codes
from stockplan.plans import planning


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1:] or (len(a) == len(b) and a[k + 1:] == b[k + 1:])


def meanings(sold, listed):
    """`listed` in sheet order; each unlisted code with all it could mean."""
    first = {}
    for sku in listed:
        if sku is not None and sku.strip():
            first.setdefault(sku.strip().lower(), sku)
    out = {}
    for sku in set(sold) - set(listed) - {None}:
        plain = sku.strip().lower()
        near = [first[plain]] if plain in first else [s for p, s in first.items() if plain and one_edit(plain, p)]
        out[sku] = sorted(near)
    return out


def test_meanings_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(2)
    some = lambda: "".join(rnd.choices("Aab1é", k=rnd.randint(0, 5)))
    listed = [None, "", " ", *dict.fromkeys(some() for _ in range(60))]
    sold = [None, " ", *(some() + rnd.choice(["", " ", "x"]) for _ in range(600))]
    stock = spark.createDataFrame(list(enumerate(dict.fromkeys(listed))), "row_id bigint, sku string")
    got = codes.code_meanings(spark.createDataFrame([(s,) for s in sold], "sku string"), stock).collect()
    want = meanings(sold, list(dict.fromkeys(listed)))
    assert {r["sku"]: r["candidates"] for r in got} == want and len(got) == len(want)
    assert all(r["corrected_sku"] == (r["candidates"][0] if len(r["candidates"]) == 1 else None) for r in got)
    assert {len(c) for c in want.values()} >= {0, 1, 2}


def test_replanning_equals_the_risk_job_on_corrected_lines(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    stock = spark.read.parquet(f"{sf0001}/stock_sheet.parquet")
    listed = list(dict.fromkeys(r["sku"] for r in stock.orderBy("row_no").collect()))
    lost = [s for s in listed if s][:3]  # lines of these products are mistyped here
    typed = F.when(F.col("product_code").isin(lost) & (F.col("row_no") % 2 == 0), F.concat("product_code", F.lit("7")))
    raw = raw.withColumn("product_code", F.coalesce(typed, "product_code"))
    found = {k: c[0] for k, c in meanings([r[0] for r in raw.select("product_code").distinct().collect()], listed).items() if len(c) == 1}
    for name, lines in (("given", raw), ("mended", raw.replace(found, subset=["product_code"]))):
        lines.write.parquet(str(tmp_path / name / "invoice_lines.parquet"))
        stock.write.parquet(str(tmp_path / name / "stock_sheet.parquet"))
    got = planning.replan_mistyped_codes(spark, str(tmp_path / "given"), out_dir=str(tmp_path / "out")).collect()
    before, after = (planning.stockout_risk_run(spark, str(tmp_path / name), out_dir=str(tmp_path / name / "out")).collect()
                     for name in ("given", "mended"))
    assert [tuple(r)[:9] for r in got] == [tuple(r) for r in after]
    assert {r["sku"]: (r["total_demand_before"], r["risk_before"]) for r in got} == {
        r["sku"]: (r["total_demand"], r["risk"]) for r in before}
    assert {k: r["sku"] for r in got for k in r["corrected_codes"]} == found
