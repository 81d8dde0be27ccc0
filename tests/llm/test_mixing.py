"""The mix against a plain walk over the documents of each source."""

import re
from collections import defaultdict

import pytest

from stockplan.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def rows():
    """Made-up documents of uneven sources, with null texts and a null source."""
    out = [(i, " ".join(["word"] * (i % 9)), "big", "x") for i in range(300)]
    out += [(1000 + i, "one two\tthree", ["a", "b", None, "Z"][i % 4], "x") for i in range(40)]
    return [*out, (5000, None, "a", "x"), (5001, "", "empty", "x"), (5002, "  ", None, "x")]


def targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > repeats * sizes[s]}
        if not above:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: repeats * sizes[s] for s in above}
        left -= sum(repeats * sizes[s] for s in above)
        free -= above
    return out


@pytest.mark.parametrize("range_rows", [7, 100_000])
def test_mix_meets_every_target(spark, range_rows):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = mixing.mix(docs, range_rows=range_rows).collect()
    assert len(got) == len(rows())
    source = {r[0]: r[2] for r in rows()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
    for s in sizes:
        assert abs(taken[s] - want[s]) < 1
    again = mixing.mix(docs.repartition(5), range_rows=range_rows).collect()
    assert sorted(again) == sorted(got)


def test_mixed_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    plan = {r["doc_id"]: r["taken"] for r in mixing.mix(docs).collect()}
    words, original = defaultdict(int), {r[0]: r[1] for r in rows()}
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == [*docs.columns, "epoch"]
    for r in mixed.collect():
        words[r["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
        assert original[r["doc_id"]].startswith(r["text"])
    assert words == {i: n for i, n in plan.items() if n}


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
