"""The stages on small made-up documents, repeated rows and shared or missing ids included."""

import random

import pytest

import corpus_pipeline
from stockplan.llm import exact_dedup, mixing, simhash

SCHEMA = "doc_id long, text string, lang string, source string, tag int, row string"


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_exact_copies_go_and_nothing_else(spark):
    a, b, c = (sentence(k) for k in range(3))
    rows = [(1, a), (2, a + " \n"), (3, b), (3, b), (3, a), (None, c), (None, c), (4, c), (5, None), (6, ""), (7, "x")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "r") for i, t in rows], SCHEMA)
    got = exact_dedup.without_copies(docs)
    assert got.columns == docs.columns
    texts = sorted("".join((r["text"] or "").split()) for r in got.collect())
    assert texts == sorted("".join(t.split()) for t in (a, b, c, "", "x"))
    assert {(2, a + " \n"), (3, b)} <= set(kept(got))


def test_one_document_of_each_near_group_stays(spark):
    a, b = sentence(1, 400), sentence(2, 400)
    near = a + " end"
    assert (simhash.fingerprint(a.encode()) ^ simhash.fingerprint(near.encode())).bit_count() <= 2
    rows = [(9, a), (2, near), (2, b), (2, b), (None, a), (7, sentence(3))]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "r") for i, t in rows], SCHEMA)
    got = simhash.without_near_copies(docs)
    assert got.columns == docs.columns
    assert kept(got) == sorted([(2, near), (2, b), (7, sentence(3))], key=str)


def test_texts_that_share_an_id_are_mixed_each_by_its_own_size(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "s", 1, "r"), (1, "d", "en", "t", 1, "r"), (None, "e f", "en", None, 1, "r")],
                                 SCHEMA)
    got = mixing.mixed_texts(docs, share=2.0)
    assert sorted((r["text"], r["epoch"]) for r in got.collect()) == [(t, e) for t in ("a b c", "d", "e f") for e in (1, 2)]
    again = mixing.mixed_texts(got, share=1.0)
    assert again.columns == got.columns


@pytest.fixture
def corpus(spark, tmp_path):
    """Good texts are sentences, bad ones shout; two copies, one near copy and one leaked item are planted."""
    rng = random.Random(5)
    common = ["the", "river", "runs", "through", "green", "valleys", "and", "old", "towns", "where", "people", "trade"]
    names = [f"{x}{y}" for x in ("mar", "tol", "ben", "sil", "dor", "kep") for y in ("an", "ova", "ic", "ulen", "ost", "ery")]
    good = {k: " ".join(rng.choice(common + names) for _ in range(300)) + "." for k in range(0, 240, 2)}
    bad = {k: "BUY NOW!!! $$$ " * 20 + str(k) for k in range(1, 240, 2)}
    item = " ".join(f"question{k}" for k in range(20))
    planted = {1000: good[0], 1001: good[2].replace(" ", "  "), 1002: good[4] + " end", 1003: good[6][:900] + " " + item}
    docs = [(i, t, "en", "web" if i % 3 else "books") for i, t in (good | bad | planted).items()]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string"),
              "labels": ([(k, 1, 0) for k in good] + [(k, 0, 0) for k in bad], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), good


def test_pipeline_keeps_clean_documents_only(spark, corpus):
    folder, good = corpus
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == ["doc_id", "text", "lang", "source", "epoch"]
    before_mixing = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before_mixing = stage(spark, before_mixing, folder)
    ids = {r["doc_id"] for r in before_mixing.collect()}
    # The copy with wider gaps is the longer text, so it stands for its group.
    assert ids == set(good) - {2} | {1001}
    assert {r["doc_id"] for r in mix.collect()} <= ids


def test_pipeline_of_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
