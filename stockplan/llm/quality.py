"""Text quality scores: kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel over a few statistics of each
text into a linear model.  Its normal equations are sums over rows, so every
partition adds up its own share and the driver solves one small system.  An
isotonic step then maps raw scores to probabilities.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table, remainder, stored

# Kinds of characters: 0 white space, 1 lower case, 2 upper case, 3 digit, 4 text punctuation, 5 symbol, 6 not ASCII.
_KIND = np.array([0 if chr(c).isspace() else 1 if chr(c).islower() else 2 if chr(c).isupper() else
                  3 if chr(c).isdigit() else 4 if chr(c) in ".,;:'\"?()-" else 5 for c in range(128)] + [6])
N_STATISTICS = 13
SEED = 11
# Partial sums of the normal equations that reach the driver, whatever the size of the input.
PARTIAL_SUMS = 16
BINS = 1000


def statistics(text: str | None) -> np.ndarray:
    """What the score looks at: length, kinds of characters, word lengths and repetition."""
    out = np.zeros(N_STATISTICS)
    words = text.split() if text else []
    if not words:
        return out
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kinds = np.bincount(_KIND[np.minimum(codes, 128)], minlength=7) / len(codes)
    lines = [line for line in text.split("\n") if line]
    out[:2] = np.log1p(len(words)), len(text) / len(words)
    out[2:8] = kinds[[0, 2, 3, 4, 5, 6]]
    out[8] = sum(map(operator.eq, words, words[1:])) / len(words)
    out[9] = len(set(words)) / len(words) ** 0.75
    out[10] = 1 - len(set(lines)) / len(lines)
    out[11] = np.log1p(len(text) / len(lines))
    out[12] = text.count("!") / len(words)
    return out


def document_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(`id`, `x`): the statistics of every whole text."""
    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts])

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("x"))


@dataclass
class QualityModel:
    """A fitted scorer; small, and independent of how much text it was fitted on."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        angles = np.clip((x - self.center) / self.scale, -8, 8) @ self.waves + self.phases
        return np.column_stack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good label for rows of statistics."""
        return np.interp(self.raw(x), self.steps, self.levels)


def isotonic(at: np.ndarray, good: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing levels nearest to the shares `good` / `rows` in the order of `at`."""
    pools: list[list[float]] = []
    for k in np.argsort(at):
        pools.append([good[k], rows[k], 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(n), g / r) for g, r, n in pools])


def fit_quality(labelled: DataFrame, *, features: int = 256, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on rows of (`id`, `x`, `y`) with y 0 or 1; a quarter of them, by id, calibrates the scores.

    Rows without a label are ignored.  Without any labelled row every score is one half.
    """
    labelled = labelled.where("y is not null and x is not null")
    at = [F.element_at("x", i + 1) for i in range(N_STATISTICS)]
    moments = labelled.agg(*map(F.avg, at), *map(F.stddev_pop, at)).first()
    moments = np.array([m or 0.0 for m in moments])
    scale = np.where(moments[N_STATISTICS:] > 1e-9, moments[N_STATISTICS:], 1.0)
    rng = np.random.default_rng(SEED)
    model = QualityModel(moments[:N_STATISTICS], scale, rng.normal(0, 1 / width, (N_STATISTICS, features)),
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1),
                         np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for rows in batches:
            if len(rows):
                z = model.features(np.stack(rows["x"]))
                total += z.T @ np.column_stack([z, rows["y"]])
        yield pd.DataFrame({"total": [total.ravel()]})

    calibrates = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    parts = labelled.where(~calibrates).coalesce(PARTIAL_SUMS).mapInPandas(sums, "total array<double>").collect()
    total = sum((np.array(p["total"]) for p in parts), np.zeros((features + 1) * (features + 2)))
    total = total.reshape(features + 1, features + 2)
    seen = total[-1, -2]
    if not seen:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + ridge * seen / features * np.eye(features + 1), total[:, -1])

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                raw = np.clip(model.raw(np.stack(rows["x"])), -0.5, 1.5)
                yield pd.DataFrame({"bin": np.round(raw * BINS).astype(int), "y": rows["y"]})

    bins = (labelled.where(calibrates).mapInPandas(binned, "bin long, y double")
            .groupBy("bin").agg(F.sum("y").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas())
    if len(bins):
        model.steps = bins["bin"].to_numpy() / BINS
        model.levels = isotonic(model.steps, bins["good"].to_numpy(), bins["n"].to_numpy())
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Score every text for quality, learning from the labelled ones.

    Returns `doc_id`, `held_out` (rows whose labels are never learnt from: id
    remainder 1 of 3), `score` from 0 to 1 and `predicted`.  Null and empty texts
    are scored too, as texts without words.  Repeated rows get equal scores.
    Documents without a label are scored like others; an empty table gives an
    empty result.
    """
    model, measured = _fitted(docs, labels, id_col, text_col, label_col)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

    return (measured.select(F.col("id").alias("doc_id"), (remainder("id", 3) == 1).alias("held_out"),
                            score("x").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality") -> DataFrame:
    """The rows of `docs` that score one half or more, with their columns as they are."""
    learnt = docs.where(remainder(id_col, 3) != 1)  # the others' statistics are only needed once, below
    model, _ = _fitted(learnt, labels, id_col, text_col, label_col)

    @F.pandas_udf("boolean")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.stack([statistics(t) for t in texts]) if len(texts) else np.zeros((0, N_STATISTICS))
            yield pd.Series(model.score(x) >= 0.5)

    return docs.where(good(F.col(text_col)))


def _fitted(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
            label_col: str) -> tuple[QualityModel, DataFrame]:
    measured = stored(document_statistics(docs, id_col, text_col), "statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).where("y is not null")
    learnt = measured.where(remainder("id", 3) != 1).join(known, "id")
    return fit_quality(stored(learnt.select("id", "x", "y"), "labelled")), measured


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the corpus, learnt from its `labels`."""
    return quality_scores(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
