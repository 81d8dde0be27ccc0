"""From raw documents to a training mix, stage by stage.

Each stage is a function of (spark, docs, data_dir) and returns a DataFrame;
`run` writes the result of every stage as Parquet into the shared checkpoint
folder and hands the written table to the next, so a failed job loses one stage
at most.  Every stage but the last keeps the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.llm import decontaminate, exact_dedup, mixing, quality, simhash
from stockplan.llm.tables import corpus_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, corpus_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal apart from white space."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_copies(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return decontaminate.without_leaks(docs, corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its share of the mix; `epoch` counts the times a document is taken."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of `data_dir`."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
