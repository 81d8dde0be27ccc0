"""Fill-in-the-middle against a direct split by regular expression."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockplan.llm import infill

TEXTS = [None, "", "word", "two words", "  \n\t", "ab1cd,EF é ß中文 x", "a<S>b", "<", "<<P", "🙂 emoji 🙂a", "x" * 70_000 + " end",
         "1 2 3 " * 9000, *(f"Text {i}, with {'more ' * (i % 7)}words." for i in range(200))]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    if not text or any(m in text for m in infill.MARKS) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_direct_split_and_can_be_undone(spark):
    rows = [(i if i != 3 else None, t, "x", -1) for i, t in enumerate(TEXTS)]
    rows.append(((1 << 60) + 1, "an id that a float cannot hold", "x", -1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    got = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert tuple(r)[1:6] == expected(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == texts[r["doc_id"]]
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_repeated_rows_agree_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(5, "the same text twice")] * 2, "doc_id long, text string")
    assert infill.fill_in_middle(docs).distinct().count() == 1
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_wavelet_matrix_counts_symbols():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix = infill.WaveletMatrix(symbols, 2)
    ends = np.arange(1001)
    for c in range(4):
        assert (matrix.rank(c, ends) == np.concatenate([[0], (symbols == c).cumsum()])).all()


@pytest.mark.parametrize("wanted", range(4))
def test_cuts_between_words(wanted):
    text = "- one, two  three!"
    n, first, second = infill.find_cuts([text], np.array([[wanted], [3]]), "word")[0]
    assert (n, second) == (3, len(text))
    assert text[first:] == ["- one, two  three!", "two  three!", "three!", ""][wanted]
