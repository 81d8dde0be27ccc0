"""Language model, language, quality and toxicity: brute force where exact, held-out accuracy elsewhere."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockplan.llm import language, ngram_lm, quality, toxicity

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("order", [1, 2, 3])
def test_probabilities_add_up_to_one(spark, order):
    """After any context, all known tokens and one unknown share the whole probability."""
    rng = random.Random(1)
    words = [f"w{k}" for k in range(12)]
    texts = [" ".join(rng.choices(words, weights=range(1, 13), k=9)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], SCHEMA)
    model = ngram_lm.LanguageModel(ngram_lm.train(docs, order=order))
    for context in ("w3", "w1 w2", "never seen", ""):
        heads = np.concatenate([ngram_lm.word_hashes([f"{context} {w}".encode()], order - 1)[0][:-1] for w in [*words, "new"]])
        size = len(heads) // 13
        total = sum(model.probabilities(heads[k * size:(k + 1) * size])[0][-1] for k in range(13))
        end = ngram_lm.word_hashes([context.encode()], order - 1)[0]
        assert total + model.probabilities(end)[0][-1] == pytest.approx(1)


def test_scores_count_tokens_and_prefer_the_model(spark):
    texts = ["the cat sat on the mat", "The cat ate\tthe fish", None, "", "a dog sat on a log"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r["doc_id"]: r for r in ngram_lm.score_texts(docs, ngram_lm.train(docs, order=2)).collect()}
    tokens = [[*(t or "").lower().split(), "</s>"] for t in texts]
    counts = {w: sum(t.count(w) for t in tokens) for t in tokens for w in t}
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), len(own), total)
        assert got[i]["base_score"] == pytest.approx(base)
    assert got[0]["score"] > got[0]["base_score"]


class PlainModel:
    """Interpolated modified Kneser-Ney, counted with dictionaries."""

    def __init__(self, texts, order, discounts):
        self.order, self.discounts = order, discounts
        sentences = [["<s>"] * (order - 1) + (t or "").lower().split() + ["</s>"] for t in texts]
        grams = lambda n: [tuple(s[k:k + n]) for s in sentences for k in range(len(s) - n + 1) if s[k + n - 1] != "<s>"]
        self.counts = {order: Counter(grams(order))}
        for n in range(order - 1, 0, -1):
            raw, before = Counter(grams(n)), Counter(g[1:] for g in set(grams(n + 1)))
            self.counts[n] = {g: raw[g] if g[0] == "<s>" else before[g] for g in raw}
        self.types = len(self.counts[1])

    def probability(self, gram):
        n, lower = len(gram), 1 / (self.types + 1)
        if n > 1:
            lower = self.probability(gram[1:])
        after = [c for g, c in self.counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return lower
        cut = lambda c: self.discounts[n][min(c, 3)]
        own = self.counts[n].get(gram, 0)
        return (own - cut(own) + sum(map(cut, after)) * lower) / sum(after)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, order):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randint(0, 12))) for _ in range(80)] + ["a b c"] * 5
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(None, None), (big, "c a new b"), *enumerate(texts)], SCHEMA)
    model = ngram_lm.train(docs.where("doc_id < 1000"), order=order)
    plain = PlainModel(texts, order, {int(k): d for k, d in model["discounts"].items()})
    got = {r["doc_id"]: r["score"] for r in ngram_lm.score_texts(docs, model).collect()}
    assert set(got) == {None, big, *range(len(texts))}
    for i, text in [(None, ""), (big, "c a new b"), *enumerate(texts)]:
        words = ["<s>"] * (order - 1) + text.split() + ["</s>"]
        want = sum(math.log10(plain.probability(tuple(words[k:k + order]))) for k in range(len(words) - order + 1))
        assert got[i] == pytest.approx(want, rel=1e-6)


def test_packed_counts_round_trip():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 63, 50, dtype=np.uint64)[rng.integers(0, 50, (2, 400))]
    values = rng.integers(0, 100_000, (1, 400))
    a, b = ngram_lm.unpack(ngram_lm.pack(words, values))
    assert sorted(zip(*words.tolist(), values[0].tolist())) == sorted(zip(*a.tolist(), b[0].tolist()))


def test_language_mixtures(spark):
    """Made-up languages: each has letters of its own."""
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choices(letters, k=5))
    text = lambda letters, n: " ".join(word(letters) for _ in range(n))
    rows = [(i, text("abcde" if i % 2 else "fghij", 40), "one" if i % 2 else "two") for i in range(60)]
    train = spark.createDataFrame([*rows, (99, "xyz", None)], SCHEMA + ", lang string")
    model = language.learn_languages(train)
    asked = [(0, text("abcde", 30)), (1, text("fghij", 30)), (2, f"{text('abcde', 70)} {text('fghij', 30)}"), (3, None), (4, "12 %"),
             (5, "½ ² ③"), (None, text("abcde", 9)), ((1 << 60) + 1, text("abcde", 9))]
    got = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(asked, SCHEMA), model).collect()}
    assert [got[i]["lang_pred"] for i in [*range(6), None, (1 << 60) + 1]] == ["one", "two", "one", "und", "und", "und", "one", "one"]
    assert got[2]["languages"]["two"] == pytest.approx(0.3, abs=0.05) and len(got[0]["languages"]) == 1
    assert got[3]["score"] == 0


def corpus(spark):
    """Made-up texts: junk repeats a word, insults hold one of two words."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "te") for b in ("ra", "su", "no", "vi", "pe")]
    rows = []
    for i in range(400):
        own = rng.choices(words, k=30)
        if i % 4 == 0:
            own[5:] = own[5:6] * 25
        if i % 5 == 0:
            own[2] = rng.choice(["vile", "nasty"])
        rows.append((i, " ".join(own), int(i % 4 != 0), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, SCHEMA + ", quality int, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "x" * 100_000)], SCHEMA)
    return frame.select("doc_id", "text").union(odd), frame.select("doc_id", "quality", "toxic")


def test_quality_of_held_out_rows(spark):
    docs, labels = corpus(spark)
    got = quality.quality_scores(docs, labels).join(labels, "doc_id", "left").collect()
    held = [r["predicted"] == r["quality"] for r in got if r["held_out"] and r["quality"] is not None]
    assert len(got) == 403 and sum(held) / len(held) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in got if r["predicted"]}
    assert {r["score"] for r in quality.quality_scores(docs, labels.where("false")).collect()} == {0.5}


def test_isotonic_levels_never_fall():
    levels = quality.isotonic(np.arange(4.0), np.array([1, 0, 3, 2]), np.array([2, 2, 4, 2]))
    assert levels.tolist() == [0.25, 0.25, 0.75, 1.0]


def test_toxicity_chain(spark):
    docs, labels = corpus(spark)
    learnt = labels.where("doc_id % 3 <> 0")
    got = toxicity.toxicity(docs, learnt, {"toxic": F.col("toxic"), "spam": F.col("toxic") * (1 - F.col("quality"))})
    rows = got.join(labels, "doc_id", "left").collect()
    assert len(rows) == 403 and set(rows[0]["categories"]) == {"toxic", "spam"}
    assert all(r["predicted"] == (r["toxic"] or 0) for r in rows)
    assert {r["score"] for r in toxicity.toxicity(docs, labels.where("false"), {"toxic": F.col("toxic")}).collect()} == {0.0}


def test_folds_choose_their_words_without_their_own_labels(spark, monkeypatch):
    """Made-up texts, each with a word of its own; a fold must not see the words of its rows."""
    rows = spark.createDataFrame([(k, f"common w{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10]}", k % 2 * 1.0, 0.0) for k in range(60)],
                                 "id long, text string, toxic double, spam double")
    seen = []
    choose = toxicity.telling_words
    monkeypatch.setattr(toxicity, "telling_words", lambda part, *rest: seen.append(
        {r["id"] for r in part.select("id").collect()}) or choose(part, *rest))
    toxicity.fit_chain(rows, ["toxic", "spam"], min_docs=1)
    every, *folds = seen
    assert every == set(range(60)) and len(folds) == toxicity.FOLDS
    left_out = [every - fold for fold in folds]
    assert set().union(*left_out) == every and sum(map(len, left_out)) == 60


def test_toxicity_from_a_single_label(spark):
    docs = spark.createDataFrame([(1, "vile words"), (2, "other words")], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, toxic int, quality int")
    got = toxicity.toxicity(docs, labels, {"toxic": F.col("toxic"), "spam": F.col("toxic") * (1 - F.col("quality"))})
    assert got.count() == 2


def test_corpus_is_scored_with_two_words_of_context(spark, sf0001):
    docs = ngram_lm.corpus_table(spark, sf0001, "documents")
    model = ngram_lm.train(docs.where(ngram_lm.remainder("doc_id", 10) != 0), order=3)
    expected = {(r["doc_id"], round(r["score"], 6)) for r in ngram_lm.score_texts(docs, model).collect()}
    assert {(r["doc_id"], round(r["score"], 6)) for r in ngram_lm.score_documents(spark, sf0001).collect()} == expected
