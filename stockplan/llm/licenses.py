"""Find licence notices in texts by conditional compression.

A passage that a licence's known wording helps to compress is probably that
notice.  Passages that share enough word pairs with a wording are cut out of the
text, across line breaks, and compared with it word by word; each is compressed
alone and with the wording as a raw dictionary.  Of notices that overlap, the one
whose wording saves most bytes stays; where licences differ only in a version and
save equally, the exact differences in wording decide.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.license_texts import NOTICES
from stockplan.llm.tables import corpus_table, id_text

# Every wording has one of these; texts without any are no candidates.
CUE = r"(?i)licen[sc]e|permission|redistribution|CC\s+BY|CC0|creative\s+commons|public\s+domain|copyright"
WORDS = re.compile(r"[\w.-]*\w")
MARKS = re.compile(r"[^\w\s]*")
FOUND = ("doc_id string, line int, license string, notice string, saved double, missing array<string>, "
         "added array<string>")


class Notice(NamedTuple):
    """A notice found: its licence, its range of words, and how it differs from the wording."""

    license: str
    start: int
    end: int
    saved: float
    missing: list[str]
    added: list[str]
    bytes_saved: int

    def rank(self) -> tuple[int, int]:
        return self.bytes_saved, -len(self.missing) - len(self.added)


class NoticeMatcher:
    """Finds the known wordings in texts."""

    def __init__(self, notices: list[tuple[str, str]], least_saved: float, most_changed: float):
        self.notices = [(name, WORDS.findall(text.lower())) for name, text in notices]
        self.changes = [int(most_changed * len(wording)) for _, wording in self.notices]
        self.having = defaultdict(list)
        for k, (_, wording) in enumerate(self.notices):
            for pair in set(zip(wording, wording[1:])):
                self.having[pair].append(k)
        plain = {"level": 3, "write_content_size": False, "write_checksum": False}
        self.alone = zstandard.ZstdCompressor(**plain)
        self.given = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            " ".join(wording).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **plain) for _, wording in self.notices]
        self.least_saved = least_saved

    def find(self, text: str) -> list[tuple[int, str, str, float, list[str], list[str]]]:
        """(line, licence, passage, share of bytes saved, missing words, added words) of each notice in the text."""
        spans = [m.span() for m in WORDS.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        found = [n for k, low, high in self.candidates(words) for n in self.notices_in(k, words, low, high)]
        kept, taken = [], bytearray(len(words))
        for n in sorted(found, key=Notice.rank, reverse=True):
            if not any(taken[n.start:n.end]):
                kept.append(n)
                taken[n.start:n.end] = b"\1" * (n.end - n.start)
        rows = []
        for n in sorted(kept, key=lambda n: n.start):
            start, end = spans[n.start][0], MARKS.match(text, spans[n.end - 1][1]).end()
            rows.append((text.count("\n", 0, start), n.license, text[start:end], n.saved, n.missing, n.added))
        return rows

    def candidates(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Wordings and the ranges of words that can hold them.

        A missing word parts two word pairs of the wording and an added one parts
        one, so a notice keeps all pairs but two for each change.
        """
        places = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            for k in self.having.get(pair, ()):
                places[k].append(at)
        for k, at in places.items():
            size, changes = len(self.notices[k][1]), self.changes[k]
            need, reach, low, high = max(1, size - 1 - 2 * changes), size + changes, 0, -1
            for first, last in zip(at, at[need - 1:]):
                if last - first >= reach:
                    continue
                if first - reach > high:
                    if high >= 0:
                        yield k, low, high
                    low = max(0, first - reach)
                high = min(len(words), last + reach)
            if high >= 0:
                yield k, low, high

    def notices_in(self, k: int, words: list[str], low: int, high: int) -> Iterator[Notice]:
        """Every place in the range where the wording stands, searched in overlapping blocks of twice its length."""
        name, wording = self.notices[k]
        size, changes = len(wording), self.changes[k]
        while high - low >= size - changes:
            # A notice that begins later may be cut off by the end of this block; the next one has it whole.
            following = later = low + size + changes
            parts = [(low, min(high, following + size + changes))]
            while parts:
                start, end = parts.pop()
                if end - start < size - changes:
                    continue
                same = SequenceMatcher(None, wording, words[start:end], autojunk=False).find_longest_match()
                if not same.size:
                    continue
                begin = start + same.b - same.a
                left = max(start, begin - changes)
                first, last, missing, added = wording_differences(wording, words[left:min(end, begin + size + changes)])
                first, last = left + first, left + last
                if len(missing) + len(added) <= changes:
                    before, after = self.compressed(k, words[first:last])
                    if first < later:
                        following = max(following, last)
                        if 1 - after / before >= self.least_saved:
                            yield Notice(name, first, last, 1 - after / before, missing, added, before - after)
                else:
                    first, last = start + same.b, start + same.b + same.size
                parts += [(start, first), (last, end)]
            low = following

    def compressed(self, k: int, words: list[str]) -> tuple[int, int]:
        """Bytes of the compressed words, alone and given wording `k`."""
        data = " ".join(words).encode("utf-8", "replace")
        return len(self.alone.compress(data)), len(self.given[k].compress(data))


def wording_differences(wording: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]]:
    """The range of `words` that has the wording, the wording's words it lacks, and the words added to it."""
    blocks = [b for b in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if b.size]
    # A word far from the rest that happens to be the same is no part of the notice.
    while len(blocks) > 1 and blocks[1].b - blocks[0].b - blocks[0].size > blocks[0].size:
        del blocks[0]
    while len(blocks) > 1 and blocks[-1].b - blocks[-2].b - blocks[-2].size > blocks[-1].size:
        del blocks[-1]
    kept = {i for b in blocks for i in range(b.a, b.a + b.size)}
    missing = [w for i, w in enumerate(wording) if i not in kept]
    added = [w for b, c in zip(blocks, blocks[1:]) for w in words[b.b + b.size:c.b]]
    return blocks[0].b, blocks[-1].b + blocks[-1].size, missing, added


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    notices: list[tuple[str, str]] | None = None, cue: str = CUE,
                    least_saved: float = 0.2, most_changed: float = 0.25) -> DataFrame:
    """One row per licence notice found in the whole texts.

    Returns `doc_id`, `line` (where it begins, from 0), `license`, `notice` (the
    passage), `saved` (the share of bytes that the wording saves), and the `missing`
    and `added` words, both empty for an exact notice.  Notices may stand within
    other text and run over several lines.  Null and empty texts have no notice;
    a notice that occurs twice gives two rows, as do repeated documents.
    `cue` is a regular expression that finds every wording in `notices`.
    """
    wordings = notices or NOTICES

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = NoticeMatcher(wordings, least_saved, most_changed)
        for rows in batches:
            found = [(i, *notice) for i, t in zip(rows["doc_id"], rows["text"]) for notice in matcher.find(t)]
            yield pd.DataFrame(found, columns=["doc_id", "line", "license", "notice", "saved", "missing", "added"])

    texts = docs.select(id_text(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = texts.where(F.col("text").rlike(cue)).mapInPandas(scan, FOUND)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the corpus."""
    return license_notices(corpus_table(spark, data_dir, "documents"))
