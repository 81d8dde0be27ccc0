"""Find benchmark items that leaked into training documents, edited copies included.

Pairs of successive words are seeds, without the most common ones: a passage that
shares as many with an item as every copy must is aligned with the item word by
word (Smith-Waterman), which scores copies with changed, missing or added words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table

WORDS = re.compile(r"\w+")
SEED_WORDS = 2
# Characters of benchmark text that tasks hold at once; a larger benchmark is searched in several blocks.
BLOCK_CHARS = 8_000_000
# Words that a copy has in common with its item at least, whatever the item's length.
LEAST_WORDS = 7
MATCHES = "array<struct<item_id:long,score:double,start:int,end:int>>"


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: (score, start, end) with start and end in `passage`.

    Equal words count 1; changed, missing and added words cost 1.
    """
    n = len(passage)
    steps = np.arange(n + 1)
    row, begin = np.zeros(n + 1, int), steps.copy()
    best = (0, 0, 0)
    for word in item:
        paired = np.zeros(n + 1, int)
        paired[1:] = row[:-1] + np.where(passage == word, 1, -1)
        dropped = row - 1
        from_pair = paired >= dropped
        value = np.where(from_pair, paired, dropped)
        origin = np.where(from_pair, np.concatenate([[0], begin[:-1]]), begin)
        origin = np.where(value > 0, origin, steps)
        value = np.maximum(value, 0)
        # An added word carries the value on from the left: a running maximum of value + position.
        lifted = value + steps
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), steps, 0))
        row, begin = lifted[source] - steps, origin[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), int(begin[end]), end)
    return best


class ItemBlock:
    """Some benchmark items with their words numbered and their seeds, pairs of successive words, indexed.

    In an alignment every changed, missing or added word costs 1 and parts one run of equal
    words at most, so a score of s takes s - 1 common pairs.  A passage with fewer is no copy.
    """

    def __init__(self, items: list[tuple[int | None, str]], least: float, least_words: int):
        texts = [(i, WORDS.findall(t.lower())) for i, t in items if t]
        self.number = {w: k for k, w in enumerate(dict.fromkeys(w for _, ws in texts for w in ws), 1)}
        texts = [(i, ws) for i, ws in texts if len(ws) >= max(1, least_words)]
        self.items = [(i, np.array([self.number[w] for w in ws])) for i, ws in texts]
        grams = [(g, k) for k, (_, ws) in enumerate(self.items) for g in self.grams(ws, min(SEED_WORDS, len(ws)))]
        self.gram, self.item = (np.array([g[c] for g in grams], np.int64) for c in range(2))
        order = np.argsort(self.gram, kind="stable")
        self.gram, self.item = self.gram[order], self.item[order]
        sizes = np.array([len(ws) for _, ws in self.items], np.int64)
        self.widths = sorted(set(np.minimum(sizes, SEED_WORDS).tolist()))
        self.goal = np.maximum(max(1, least_words), np.ceil(sizes * least)).astype(np.int64)
        self.need = np.maximum(1, self.goal - 1)
        # The longest passage that can reach the goal: each added word takes back a match.
        self.reach = 2 * sizes - self.goal

    def grams(self, words: np.ndarray, width: int) -> np.ndarray:
        """A number for each n-gram; -1 where a word is in no item."""
        size = max(0, len(words) - width + 1)
        code, known = np.full(size, width, np.int64), np.ones(size, bool)
        for k in range(width):
            part = words[k:k + size]
            code, known = code * (len(self.number) + 1) + part, known & (part > 0)
        return np.where(known, code, -1)

    def numbered(self, text: str | None) -> np.ndarray:
        get = self.number.get
        return np.array([get(w, 0) for w in WORDS.findall(text.lower())] if text else [], np.int64)

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in `words` and in the sorted n-grams that agree, the first of equal n-grams."""
        for width in self.widths:
            grams = self.grams(words, width)
            at = np.nonzero(grams >= 0)[0]
            where = np.searchsorted(self.gram, grams[at])
            same = self.gram[np.minimum(where, len(self.gram) - 1)] == grams[at]
            yield at[same], where[same]

    def keep_rare(self, counts: dict[int, int], share: float) -> None:
        """Drop the most common seeds of each item, but keep `share` of them and half of those that a copy must have.

        A copy can lack no more seeds than were dropped, so the number it needs falls by as many.
        """
        seen = np.array([counts.get(g, 0) for g in self.gram.tolist()])
        keep = np.ones(len(seen), bool)
        order = np.lexsort((seen, self.item))
        for own in np.split(order, np.nonzero(np.diff(self.item[order]))[0] + 1):
            k = self.item[own[0]]
            dropped = min(int(self.need[k]) // 2, int(len(own) * (1 - share)))
            keep[own[len(own) - dropped:]] = False
            self.need[k] -= dropped
        self.gram, self.item = np.unique(np.stack([self.gram[keep], self.item[keep]]), axis=1)

    def passages(self, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Items with the ranges of `words` that share enough seeds with them."""
        places, items = [], []
        for at, where in self.hits(words):
            several = np.searchsorted(self.gram, self.gram[where], "right") - where
            first = np.repeat(where - np.cumsum(several) + several, several)
            places.append(np.repeat(at, several))
            items.append(self.item[first + np.arange(len(first))])
        place, item = np.concatenate(places), np.concatenate(items)
        order = np.lexsort((place, item))
        place, item = place[order], item[order]
        last = np.arange(len(item)) + self.need[item] - 1
        inside = np.minimum(last, len(item) - 1)
        enough = (last == inside) & (item[inside] == item) & (place[inside] - place < self.reach[item])
        found: dict[int, list[tuple[int, int]]] = {}
        for k, low, high in zip(item[enough].tolist(), place[enough].tolist(), place[inside[enough]].tolist()):
            reach, ranges = int(self.reach[k]), found.setdefault(k, [])
            low, high = max(0, low - reach), high + reach
            if ranges and low <= ranges[-1][1]:
                low = ranges.pop()[0]
            ranges.append((low, high))
        return found

    def matches(self, text: str | None) -> list[dict]:
        """Items whose best alignment in the text reaches their goal."""
        words, found = self.numbered(text), []
        for k, ranges in self.passages(words).items():
            item_id, item = self.items[k]
            best = (0, 0, 0)
            for low, high in ranges:
                score, start, end = align(words[low:high], item)
                best = max(best, (score, low + start, low + end), key=lambda b: b[0])
            if best[0] >= self.goal[k]:
                found.append({"item_id": item_id, "score": best[0] / len(item), "start": best[1], "end": best[2]})
        return sorted(found, key=lambda m: (m["item_id"] is None, m["item_id"]))


def leak_finder(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                item_text_col: str = "text", *, least: float = 0.5, least_words: int = LEAST_WORDS,
                seed_share: float = 0.5) -> Column:
    """A column of the items found in `text_col`: array of (item_id, score, start, end).

    score is the alignment's share of the item's words, `least` or more and at least
    `least_words` of them, so that no ordinary phrase counts as a copy; items that are
    shorter are never found.  start and end count words of the document.  Every such passage is found that has two
    successive words of the item, or its only word.  How common a word pair is
    follows from all documents; `seed_share` of an item's pairs are searched at
    least.  The benchmark is read in blocks of bounded size, each of which goes to
    the tasks.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("t"))
    items = items.where("t is not null")
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = [F.array().cast(MATCHES)]
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).orderBy("id", "t").collect()
        block = ItemBlock([(r["id"], r["t"]) for r in rows], least, least_words)
        if not block.items:
            continue
        block.keep_rare(_frequencies(docs, text_col, block), seed_share)
        found.append(_matcher(block)(F.col(text_col)))
    return reduce(F.concat, found)


def _frequencies(docs: DataFrame, text_col: str, block: ItemBlock) -> dict[int, int]:
    """How often the block's n-grams occur in all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(block.gram), np.int64)
        for rows in batches:
            for text in rows["text"]:
                for _, where in block.hits(block.numbered(text)):
                    np.add.at(seen, where, 1)
        yield pd.DataFrame({"gram": block.gram[seen > 0], "n": seen[seen > 0]})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "gram long, n long")
    return {r["gram"]: r["n"] for r in counted.groupBy("gram").agg(F.sum("n").alias("n")).collect()}


def _matcher(block: ItemBlock):
    @F.pandas_udf(MATCHES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([block.matches(t) for t in texts], dtype=object)

    return of


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row per document and benchmark item found in it: `doc_id`, `item_id`, `score`, `start`, `end`.

    Null and empty texts and items match nothing.  With `least_words=1` short items,
    such as a question's single-word answer, are reported too.  Repeated documents give
    repeated rows; items with equal text are all named, and items without an id
    are reported with a null `item_id`.  An empty table on either side gives an
    empty result.
    """
    found = leak_finder(docs, benchmark, text_col, **settings)
    return docs.select(F.col(id_col).alias("doc_id"), F.inline(found))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The rows of `docs` in which no benchmark item is found, with their columns as they are."""
    return docs.where(F.size(leak_finder(docs, benchmark, text_col, **settings)) == 0)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the corpus, exact or edited."""
    return leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
