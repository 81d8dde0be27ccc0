"""Language identification as a mixture of languages.

Every language is a distribution over hashed letter trigrams.  A document is a
mixture of them: expectation-maximisation finds the proportions, and languages
join the mixture only while they raise the likelihood by more than a penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table, id_text, remainder

NOT_LETTERS = re.compile(r"[\W\d_]+")
BUCKETS = 1 << 16
# Distributions are held by every task; this bounds them to about 500 MB.
MAX_LANGUAGES = 1000
UNKNOWN = "und"


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the letter trigrams of a text; a gap counts as one character, case is ignored."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, letters)):  # signs such as ² or ③ are no letters
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4")
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1]) * np.uint32(0x85EBCA77) ^ codes[2:]
    return mixed * np.uint32(0xC2B2AE3D) >> np.uint32(16)


class LanguageMixtures:
    """Trigram distributions of the known languages."""

    def __init__(self, languages: list[str], counts: np.ndarray, penalty: float):
        self.languages, self.penalty = languages, penalty
        self.shares = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * BUCKETS)
        self.logs = np.log(self.shares)

    def proportions(self, text: str | None) -> dict[str, float]:
        """Languages of a text with their proportions; empty if it has no letter."""
        buckets, seen = np.unique(trigrams(text), return_counts=True)
        if not len(buckets) or not self.languages:
            return {}
        total, p = seen.sum(), self.shares[:, buckets]
        fits = self.logs[:, buckets] @ seen
        chosen, weights, best = [int(fits.argmax())], np.ones(1), fits.max()
        while len(chosen) < len(self.languages):
            # What a first small share of each language would add to the likelihood.
            slope = (p / (weights @ p[chosen])) @ seen / total
            slope[chosen] = 0
            if slope.max() <= 1:
                break
            trial = [*chosen, int(slope.argmax())]
            shares, likelihood = _expectation_maximisation(p[trial], seen)
            if likelihood - best <= self.penalty * total + np.log(total):
                break
            chosen, weights, best = trial, shares, likelihood
        return {self.languages[k]: float(w) for k, w in zip(chosen, weights)}


def _expectation_maximisation(p: np.ndarray, seen: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, float]:
    weights = np.full(len(p), 1 / len(p))
    for _ in range(rounds):
        mixed = weights @ p
        weights = weights * (p @ (seen / mixed)) / seen.sum()
    return weights, float(np.log(weights @ p) @ seen)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *,
                    penalty: float = 0.02) -> LanguageMixtures:
    """Count the trigrams of every labelled text; rows without a language are ignored.

    `penalty` is the gain in log-likelihood per trigram that a further language must bring.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, text in zip(rows["lang"], rows["text"]):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                own += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, own in counts.items():
            at = np.nonzero(own)[0]
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": own[at]})

    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    languages = [r["lang"] for r in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages.sort()
    sums = (labelled.mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, sums["lang"].tolist()) if len(sums) else [], sums["bucket"].astype(int)] = sums["n"]
    return LanguageMixtures(languages, table, penalty)


def identify_languages(docs: DataFrame, model: LanguageMixtures, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Languages of every whole text: `doc_id`, `lang_pred`, `score` and `languages`.

    `languages` maps each language found to its proportion; `lang_pred` has the
    largest, which is `score`.  Null texts and texts without a letter are `und`
    with score 0.  Repeated rows get equal results.
    """
    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [model.proportions(t) for t in rows["text"]]
            top = [max(f.items(), key=lambda x: x[1], default=(UNKNOWN, 0.0)) for f in found]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": [t[0] for t in top],
                                "score": [min(1.0, t[1]) for t in top], "languages": found})

    found = docs.select(id_text(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        identify, "doc_id string, lang_pred string, score double, languages map<string,double>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the corpus, learnt from four fifths of it; `held_out` marks the rest."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    return identify_languages(docs, learn_languages(docs.where(~held_out))).withColumn("held_out", held_out)
