"""Mix sources to target weights with an exact word budget per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"
# Where a word ends and white space begins: cutting here loses no character.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# Documents that one range of keys holds on average.
RANGE_ROWS = 20_000
SEED = 7


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source: (`source`, `source_size`, `target`).

    Sources in code-point order, null last, take the `weights` in turn and share
    `share` times all words.  None gets more than `max_repeats` times its size;
    what is above goes to the others by weight.  With the sources sorted by the
    weight at which each fills up, the common level is the highest that is left
    after giving the ones before their limit.
    """
    in_turn = F.element_at(F.array(*map(F.lit, weights)),
                           (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                                   F.lit(len(weights))) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * F.lit(float(max_repeats))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", in_turn).withColumn("limit", limit))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (sources.withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
        range_rows: int = RANGE_ROWS) -> DataFrame:
    """Decide how many words the mix takes of every document.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` and `source`, one row
    per document.  Every document has a hash-random key.  A source is taken whole as
    often as its target allows; the rest is taken in the order of the keys up to
    the exact word at which the target is met, so the last document may be taken
    in part.  The keys are sorted range by range, and sums of whole ranges carry
    the running total from one to the next; no source is ever sorted in one
    task, however large.  Reruns and any partitioning give the same mix.

    Null texts have size zero and are never taken.  A null source is a source of
    its own.  Repeated rows are separate documents.  An empty table gives an
    empty result.
    """
    key = F.xxhash64(F.lit(SEED), F.col(id_col)) / F.lit(2.0 ** 64) + F.lit(0.5)
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), key.alias("key")), "sizes")
    ranges = sized.count() // range_rows + 1
    ranged = sized.withColumn("range", F.floor(F.col("key") * ranges))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
            .withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .select(F.col("source").alias("s"), F.col("range").alias("r"), "ahead"))
    targets = source_targets(sized, weights, share, max_repeats)
    plan = sums.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")

    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("ahead") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.col("s").alias("source"))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **settings) -> DataFrame:
    """The mix itself: the columns of `docs` and `epoch`, one row for each time a document is taken.

    A document that is taken in part keeps its first words, white space included.
    Of repeated rows at the end of a budget, each is taken as far as the first.
    A column `epoch` in `docs` is replaced.
    """
    docs = docs.drop("epoch")
    plan = (mix(docs, id_col, text_col, source_col, **settings).where("taken > 0")
            .groupBy("doc_id", "source", "size").agg(F.max("taken").alias("taken")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("from"),
                       word_count(F.col(text_col)).alias("words"))
    taken = rows.join(plan, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("from").eqNullSafe(F.col("source"))
                      & (F.col("words") == F.col("size")))
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    repeated = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1), times)))
    words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    text = F.col("row")[text_col]
    start = F.array_join(F.slice(F.split(text, WORD_END, words + 1), F.lit(1), words), "")
    text = F.when(words < F.col("size"), start).otherwise(text)
    return repeated.select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns), "epoch")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the corpus: source weights 3, 1, 2 in turn, 150 % of all words, no source more than twice."""
    return mix(corpus_table(spark, data_dir, "documents"))
