"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.session import checkpoint_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table `name` of the corpus in `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder in the shared checkpoint folder, for one intermediate result."""
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as a shared table and read it back.

    Every later use reads the table, so a lost executor costs a re-read and not
    a new pass over the texts, and random choices cannot differ between uses.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_once(docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str, tag: Column) -> DataFrame:
    """The rows of `docs` that `decisions` keep, with their columns as they are.

    `decisions` has `id`, `tag` and `kept` for each document; `tag`, computed from
    the text, tells apart documents that share an id.  Rows alike in both stay
    once, with their longest text.  Texts are only compared with the decisions
    that remove something.
    """
    named = decisions.withColumn("tag", F.xxhash64("tag")).groupBy("id", "tag").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    removed = stored(named.where("n > 1 or not kept"), "removed").alias("removed")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(tag).alias("tag")).alias("rows")
    same = F.col("rows.id").eqNullSafe(F.col("removed.id")) & (F.col("rows.tag") == F.col("removed.tag"))
    kept = rows.join(removed, same, "left_anti").select("row")
    repeated = removed.where("kept")
    if not repeated.isEmpty():
        length = F.coalesce(F.length(F.col("row")[text_col]), F.lit(0))
        kept = kept.union(rows.join(repeated, same, "left_semi").groupBy("id", "tag")
                          .agg(F.max_by("row", length).alias("row")).select("row"))
    return kept.select("row.*")


def id_text(id_col: str) -> Column:
    """The id as text: pandas would round whole numbers beside a null."""
    return F.col(id_col).cast("string")


def remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo `divisor`: a split of the rows that never changes.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor
