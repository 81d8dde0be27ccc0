"""Toxicity categories predicted by a classifier chain.

The categories are predicted one after the other by linear models over the
words of a text, and each later model also sees the probabilities of the
categories before it.  In training these come from models that have not seen
the row (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table, stored

# Labelled documents that the chain is fitted on at most, chosen by a hash of their ids.
FIT_ROWS = 40_000
FOLDS = 3


@dataclass
class ToxicityChain:
    """Fitted models, in the order of the categories."""

    words: PipelineModel
    models: dict[str, LogisticRegressionModel]

    def transform(self, texts: DataFrame) -> DataFrame:
        """Add a probability for each category to rows with a `text`."""
        rows = self.words.transform(texts)
        earlier: list[str] = []
        for category, model in self.models.items():
            rows = _with_probability(model, _assembled(rows, earlier), category)
            earlier.append(category)
        return rows


def _assembled(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["words", *(f"p_{c}" for c in earlier)], outputCol="inputs").transform(rows)


def _with_probability(model: LogisticRegressionModel, rows: DataFrame, category: str) -> DataFrame:
    scored = model.transform(rows).withColumn(f"p_{category}", vector_to_array("probability")[1])
    return scored.drop("rawPrediction", "probability", "prediction", "inputs")


def telling_words(tokenized: DataFrame, categories: list[str], min_docs: int, vocabulary: int) -> list[str]:
    """Words whose documents differ most from all others in the share of some category."""
    shares = tokenized.agg(*(F.avg(c) for c in categories)).first()
    words = (tokenized.select(F.explode(F.array_distinct("tokens")).alias("word"), *categories)
             .groupBy("word").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)))
    deviations = [F.abs(F.col(c) - F.col("n") * p) / F.sqrt(F.col("n") * max(p * (1 - p), 1e-9))
                  for c, p in zip(categories, shares)]
    top = words.where(F.col("n") >= min_docs).orderBy(F.greatest(F.lit(0.0), *deviations).desc(), "word").limit(vocabulary)
    return [r["word"] for r in top.select("word").collect()]


def fit_chain(labelled: DataFrame, categories: list[str], *, min_docs: int = 5, vocabulary: int = 300,
              strength: float = 3e-3) -> ToxicityChain:
    """Fit on rows of `id`, `text` and a 0/1 column for each category.

    The models see the `vocabulary` words that tell most, out of those in `min_docs` documents or more.
    """
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}]+", toLowercase=True)
    rows = stored(tokenizer.transform(labelled).select("id", "tokens", *categories), "tokens")

    def counter(part: DataFrame) -> CountVectorizerModel:
        telling = telling_words(part, categories, min_docs, vocabulary) or ["-"]
        return CountVectorizerModel.from_vocabulary(telling, "tokens", "words").setBinary(True)

    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS))

    def others(k: int) -> DataFrame:
        """All rows outside a fold; very few rows may all lie in one, and then there is nothing else to learn from."""
        outside = rows.where(fold != k)
        return rows if outside.isEmpty() else outside

    words = counter(rows)
    # The labels of a fold have no say in the words that its own probabilities come from.
    fold_words = [counter(others(k)) for k in range(FOLDS)] if len(categories) > 1 else []
    models: dict[str, LogisticRegressionModel] = {}
    for at, category in enumerate(categories):
        learner = LogisticRegression(featuresCol="inputs", labelCol=category, regParam=strength,
                                     maxIter=20, family="binomial")

        def inputs(own: CountVectorizerModel, part: DataFrame) -> DataFrame:
            return _assembled(own.transform(part), categories[:at]).coalesce(part.sparkSession.sparkContext.defaultParallelism)

        models[category] = learner.fit(inputs(words, rows))
        if at + 1 < len(categories):
            held = [_with_probability(learner.fit(inputs(own, others(k))), inputs(own, rows.where(fold == k)), category).drop("words")
                    for k, own in enumerate(fold_words)]
            rows = stored(reduce(DataFrame.union, held), "out-of-fold")
    return ToxicityChain(PipelineModel([tokenizer, words]), models)


def toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id_col: str = "doc_id",
             text_col: str = "text", *, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every whole text for each category, learning from labelled documents.

    `categories` names the columns of `labels` (or expressions over them) to
    predict, in the order of the chain.  Returns `doc_id`, `score` and `predicted`
    (1 from one half) for the first category, and `categories` with the
    probability of each.  Null texts count as empty.  Rows whose label is null are
    not learnt from.  Without labelled rows every score is 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = list(categories)
    known = labels.select(F.col(id_col).alias("id"), *(c.cast("double").alias(n) for n, c in categories.items())).dropna()
    share = min(1.0, fit_rows / max(1, known.count()))
    order = F.xxhash64(F.lit(5), "id")
    chosen = known.where(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000).orderBy(order, *known.columns).limit(fit_rows)
    labelled = stored(texts.join(F.broadcast(chosen), "id"), "labelled")
    if labelled.isEmpty():
        scored = texts.select("id", *(F.lit(0.0).alias(f"p_{n}") for n in names))
    else:
        scored = fit_chain(labelled, names).transform(texts)
    pairs = [x for n in names for x in (F.lit(n), F.col(f"p_{n}"))]
    first = F.col(f"p_{names[0]}")
    return scored.select(F.col("id").alias("doc_id"), first.alias("score"), (first >= 0.5).cast("int").alias("predicted"),
                         F.create_map(*pairs).alias("categories"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the corpus: any toxic text, then toxic text of low quality (abusive spam)."""
    return toxicity(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"),
                    {"toxic": F.col("toxic"), "abusive_spam": F.col("toxic") * (1 - F.col("quality"))})
