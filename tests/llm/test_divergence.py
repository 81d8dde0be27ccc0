"""The vocabulary comparison against a direct count in plain Python."""

import re
from collections import Counter, defaultdict

from stockplan.llm import divergence

SCHEMA = "text string, lang string, source string, term string, value int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, min_docs, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([x or "" for x in r[:3]] for r in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text)]
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    kept = {lang: sorted(w for w, n in own.items() if n >= min_docs) for lang, own in documents.items()}
    everything = defaultdict(Counter)
    for (lang, _), own in counts.items():
        everything[lang].update(own)

    def share(own, lang):
        total = sum(own[w] for w in kept[lang])
        return {w: 1 + 10**9 * (own[w] + 2) // (total + 2 * len(kept[lang])) for w in kept[lang]}

    shares = {g: share(own, g[0]) for g, own in counts.items()}
    out = set()
    for (lang, source), p in shares.items():
        q = share(everything[lang], lang)
        used = [(w, (p[w] - q[w]) ** 2 // (p[w] + q[w])) for w in kept[lang] if counts[lang, source][w] and p[w] > q[w]]
        pairs = [(s, sum((p[w] - r[w]) ** 2 // (p[w] + r[w]) for w in kept[lang]))
                 for (other, s), r in shares.items() if other == lang and s != source]
        for part, items, last in (("term", used, top), ("pair", pairs, None)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(items[:last])}
    return out


def rows():
    """Made-up texts of several languages and sources, one of them without any kept term."""
    words = ["Alpha", "beta", "GAMMA", "élan", "Élan", "naïve-test", "x1y", "中文", "it's", "_", "42"]
    out = [(" ".join(words[(i * k) % 11] for k in range(1, i % 13)), ["en", "de", None][i % 3], f"s{i % 5}", "t", 1)
           for i in range(400)]
    return [*out, (None, "en", "empty", "t", 1), ("", "xx", "a", "t", 1), ("rare", "xx", "b", "t", 1), ("alpha " * 50_000, "en", None, "t", 1)]


def test_equals_direct_counts(spark, monkeypatch):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    got = divergence.source_divergence(docs).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == expected(rows(), 10, 10)


def test_sums_passed_on_early_add_up(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(divergence, "HELD_TERMS", 3)
    batch = pd.DataFrame({"lang": "en", "source": ["a", "b"] * 20, "text": [b"One two", b"two three FOUR"] * 20})
    parts = pd.concat(divergence._count_terms(iter([batch])))
    sums = parts[parts["term"].notna()].groupby(["source", "term"])[["n", "docs"]].sum()
    assert (sums == 20).all().all() and len(sums) == 5 and len(parts) > 20


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
