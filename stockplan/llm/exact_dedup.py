"""Exact deduplication by a stream with disk-backed keyed state.

Documents enter as a narrow feed: digest of the text without white space,
length, id and the file that holds the content.  A stateful stream keeps, for
every digest ever seen, the number of copies and the copy to keep.  The state
lives on disk in the stream's checkpoint and never expires, so later deliveries
are matched against everything before them, and a restarted job goes on where
the last one ended.  Equal digests are only candidates: the whole texts are
compared before a row counts as a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table, kept_once, scratch_path, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every partition of the state reserves megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FEED = "id long, n_chars long, digest string, locator string"


def sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def normalized(text_col: str) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")


def _best() -> Column:
    """Of equal texts the longest original stays, then the smallest id."""
    return F.max(F.struct("n_chars", F.bitwise_not("id").alias("order"), "id", "locator"))


class DuplicateIndex:
    """Every distinct text seen so far, kept in a shared folder between deliveries."""

    def __init__(self, spark: SparkSession, folder: str, digest: Callable[[Column], Column] = sha256):
        self.spark, self.digest = spark, digest
        self.feed, self.state = f"{folder}/feed", f"{folder}/state"

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Append a delivery of documents to the feed and fold it into the state."""
        (docs.select(F.col(id_col).cast("long").alias("id"),
                     F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
                     self.digest(normalized(text_col)).alias("digest"),
                     F.input_file_name().alias("locator"))
         .write.mode("append").parquet(self.feed))
        before = {key: self.spark.conf.get(key, None) for key in STATE_STORE}
        for key, value in STATE_STORE.items():
            self.spark.conf.set(key, value)
        try:
            query = (self.spark.readStream.schema(FEED).parquet(self.feed)
                     .groupBy("digest").agg(F.count("*").alias("size"), _best().alias("best"))
                     .writeStream.outputMode("update").format("noop")
                     .option("checkpointLocation", self.state).trigger(availableNow=True).start())
            query.awaitTermination()
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)

    def rows(self) -> DataFrame:
        """The feed: one row per document of any delivery."""
        return self.spark.read.schema(FEED).parquet(self.feed)

    def groups(self) -> DataFrame:
        """The state: (`digest`, `size`, `keep_id`, `locator`) per distinct digest."""
        state = self.spark.read.format("statestore").load(self.state)
        size, best = (f"value.`{name}`" for name in state.schema["value"].dataType.names)
        return state.select("key.digest", F.col(size).alias("size"), F.col(f"{best}.id").alias("keep_id"),
                            F.col(f"{best}.locator").alias("locator"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find documents whose texts are equal apart from ASCII white space.

    Returns one row per document, dropped ones too: `doc_id`, `keep_id` (the row
    of its group that stays), `group_size`, `kept` and `text_sha256`.  Null texts
    count as empty and empty texts are equal.  Repeated rows count as copies of
    one another and share `kept`, since their id is the same.  An empty table
    gives an empty result.  `digest` may be any text hash: texts that differ
    in spite of equal digests are told apart by their bytes.
    """
    spark = docs.sparkSession
    index = DuplicateIndex(spark, scratch_path(spark, "duplicates"), digest)
    index.add(docs, id_col, text_col)
    groups = index.groups().select("digest", "size", "keep_id")
    copies = _repeated_texts(docs, id_col, text_col, groups, digest)
    clashes = _clashes(copies)
    rows = index.rows().select("id", "digest").join(groups, "digest", "left")
    if not clashes.isEmpty():
        exact = _regrouped(copies.join(clashes, "digest", "left_semi"))
        rows = rows.join(clashes, "digest", "left_anti").select("id", "digest", "size", "keep_id").union(exact)
    if digest is not sha256:
        hashes = docs.select(F.col(id_col).alias("id"), sha256(normalized(text_col)).alias("sha")).distinct()
        rows = rows.join(hashes, "id", "left").withColumn("digest", F.col("sha"))
    return rows.select(F.col("id").alias("doc_id"), "keep_id", F.col("size").alias("group_size"),
                       F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` without exact duplicates: one of each group, with its columns as they are.

    Repeated rows stay once, and different texts under one id are judged each by itself.
    """
    rows = exact_duplicates(docs, id_col, text_col).select(
        F.col("doc_id").alias("id"), F.col("text_sha256").alias("tag"), "kept")
    return kept_once(docs, rows, id_col, text_col, sha256(normalized(text_col)))


def _repeated_texts(docs: DataFrame, id_col: str, text_col: str, groups: DataFrame,
                    digest: Callable[[Column], Column]) -> DataFrame:
    """Whole texts of the documents that share a digest."""
    text = normalized(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), digest(text).alias("digest"), text.alias("text"),
                        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"))
    return stored(texts.join(groups.where("size > 1").select("digest", "keep_id"), "digest"), "repeated")


def _clashes(copies: DataFrame) -> DataFrame:
    """Digests under which some text differs from the one that was kept."""
    kept = copies.where("id <=> keep_id").select("digest", F.col("text").alias("kept_text"))
    kept = stored(kept.dropDuplicates(["digest"]), "kept")
    return stored(copies.join(kept, "digest").where("text <> kept_text")
                  .select("digest"), "clashes").distinct()


def _regrouped(copies: DataFrame) -> DataFrame:
    """Groups by whole text, for digests that do not tell texts apart."""
    best = copies.withColumn("locator", F.lit("")).groupBy("digest", "text").agg(
        F.count("*").alias("size"), _best().alias("best"))
    return (copies.select("id", "digest", "text").join(best, ["digest", "text"])
            .select("id", "digest", "size", F.col("best.id").alias("keep_id")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the corpus, with the row of each group that stays."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
