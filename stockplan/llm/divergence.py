"""How far the sources of a language differ in their vocabulary, and by which terms.

One pass of `bytes.translate` lowers the letters A to Z and turns separators into
blanks, so that `bytes.split` yields the terms.  Tasks count them in memory and
send only sums to the shuffle.  Shares are whole billionths, and all arithmetic is
exact, so results do not depend on how the rows are split among tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table, stored

# Letters are lowered, bytes of other scripts stay, and everything else separates terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Distinct terms that a task holds before it passes its sums on.
HELD_TERMS = 300_000
# Shares that are compared at once.
BLOCK_SHARES = 1_000_000
COUNTS = "lang string, source string, term binary, n long, docs long"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text."""
    return text.translate(TERM_BYTES).split()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by group; a null term stands for the group itself."""
    counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def sums() -> Iterator[pd.DataFrame]:
        for (lang, source), own in counts.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": [None, *own], "n": [0, *own.values()],
                                "docs": [0, *map(documents[lang, source].__getitem__, own)]})

    for rows in batches:
        for lang, source, text in zip(rows["lang"], rows["source"], rows["text"]):
            found, own = Counter(terms(text)), counts[lang, source]
            held -= len(own)
            own.update(found)
            documents[lang, source].update(found.keys())
            held += len(own)
            if held > HELD_TERMS:
                yield from sums()
                counts.clear()
                documents.clear()
                held = 0
    yield from sums()


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", scaled, (total + 2 * n_terms).cast("decimal(19,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Differences between all sources of a language, summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for rows in batches:
        for lang, own in rows.groupby("lang"):
            size = len(own["shares"].iloc[0])
            total = sums.setdefault(lang, np.zeros((size, size), np.int64))
            step = max(1, BLOCK_SHARES // size)
            for at in range(0, len(own), step):
                shares = np.stack(own["shares"].iloc[at:at + step]).astype(np.int64).T.copy()
                for k in range(size - 1):
                    gap = shares[k + 1:] - shares[k]
                    total[k, k + 1:] += (gap * gap // (shares[k + 1:] + shares[k])).sum(axis=1)
    for lang, total in sums.items():
        one, two = np.nonzero(total)
        yield pd.DataFrame({"lang": lang, "one": one, "two": two, "value": total[one, two]})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", *,
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the vocabularies of the sources within each language.

    Terms in at least `min_docs` documents of a language count.  A term's share in
    a source or language is smoothed, and two shares p and q differ by
    (p - q)² / (p + q), rounded down.  Returns `lang`, `source`, `part`, `item`, `value`
    and `rank`, from 1 for each source and part, by falling value and then by item:

    - `pair`: every other source of the language, with the differences of all terms added up;
    - `term`: the terms that a source uses more than its language does, up to `top_terms`.

    Null texts, languages and sources count as empty text.  A source without terms
    has pairs but no terms.  Repeated rows are documents of their own.  Texts are
    read whole, and an empty table gives an empty result.
    """
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = named.withColumn("text", F.col("text").cast("binary")).mapInPandas(_count_terms, COUNTS)
    by_source = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    vocabulary = stored(by_source.groupBy("lang", "term")
                        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                             F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
                        .where(F.col("term").isNull() | (F.col("docs") >= min_docs))
                        .withColumn("term", F.col("term").cast("string")), "vocabulary")

    totals = (vocabulary.select("lang", F.explode("counts").alias("source", "n"))
              .groupBy("lang", "source").agg(F.sum("n").alias("total")))
    sizes = vocabulary.groupBy("lang").agg(F.count("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    members = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("members"))
    languages = stored(members.join(sizes, "lang"), "languages")

    shares = (vocabulary.where("term is not null").join(languages, "lang").select(
        "lang", "term", "members", "counts", _share(F.col("n"), F.col("lang_total"), F.col("n_terms")).alias("q"),
        F.transform("members", lambda m: _share(F.coalesce(F.try_element_at("counts", m["source"]), F.lit(0)),
                                                m["total"], F.col("n_terms"))).alias("shares")))

    used = (shares.select("lang", "term", "q", "counts", F.explode(F.arrays_zip("members", "shares")).alias("m"))
            .select("lang", F.col("m.members.source").alias("source"), F.col("term").alias("item"), "q", "counts",
                    F.col("m.shares").alias("p"))
            .where((F.col("p") > F.col("q")) & (F.try_element_at("counts", F.col("source")) > 0))
            .select("lang", "source", F.lit("term").alias("part"), "item", _difference(F.col("p"), F.col("q")).alias("value")))

    sums = (shares.select("lang", "shares").mapInPandas(_pair_sums, "lang string, one int, two int, value long")
            .groupBy("lang", "one", "two").agg(F.sum("value").alias("value")))
    numbered = languages.select("lang", F.posexplode("members.source").alias("at", "source"))
    other = numbered.select("lang", F.col("at").alias("other"), F.col("source").alias("item"))
    pairs = (numbered.join(other, "lang").where("at <> other")
             .withColumns({"one": F.least("at", "other"), "two": F.greatest("at", "other")})
             .join(sums, ["lang", "one", "two"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order)
    return pairs.withColumn("rank", ranked).union(used.withColumn("rank", ranked).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of the corpus within each of its languages."""
    return source_divergence(corpus_table(spark, data_dir, "documents"))
