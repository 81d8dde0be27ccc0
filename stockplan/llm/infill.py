"""Fill-in-the-middle: move a part of each text to its end, so that a model learns to fill gaps.

A text is cut in two places between units (words and single other characters, by
default).  The cuts are found in a wavelet matrix over the classes of the
characters: counts of the classes that open a unit add up to the number of units
before any position, and bisection on these counts gives the position of a unit.
One matrix serves many texts at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import corpus_table

# Classes of characters: a letter after a letter, the first letter of a word, white space, anything else.
INSIDE, WORD, SPACE, OTHER = range(4)
CLASS_BITS = 2
# Classes that open a unit; what comes before the first one belongs to the first unit.
UNITS = {"token": (WORD, SPACE, OTHER), "word": (WORD,)}
# Characters that one wavelet matrix covers, unless a single text is longer.
MATRIX_CHARS = 1_000_000
MARKS = ("<P>", "<S>", "<M>")


class BitVector:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = np.concatenate([[0], np.bitwise_count(self.words).cumsum(dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        word = ends >> 6
        below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of every symbol before any position, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often the symbol stands before each of the positions `ends`."""
        first = np.zeros(1, np.int64)
        for bit, level in self.levels:
            if symbol >> bit & 1:
                first, ends = level.zeros + level.ones(first), level.zeros + level.ones(ends)
            else:
                first, ends = first - level.ones(first), ends - level.ones(ends)
        return ends - first


def character_classes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each character of the joined texts that begin at `starts`."""
    letter = ((codes | 32) - np.uint32(97)) < 26
    follows = np.concatenate([[False], letter[:-1]])[:len(letter)]
    follows[starts[starts < len(codes)]] = False
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return np.select([letter & follows, letter, space], [INSIDE, WORD, SPACE], OTHER).astype(np.uint8)


def find_cuts(texts: list[str | None], draws: np.ndarray, unit: str = "token") -> np.ndarray:
    """Per text: its number of units n, and the characters before the smaller and the larger cut.

    `draws` has two whole numbers for each text; each is taken modulo n + 1 and
    gives the units before a cut.
    """
    texts = [t or "" for t in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = sizes.cumsum()
    starts = ends - sizes
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    matrix = WaveletMatrix(character_classes(codes, starts), CLASS_BITS)

    def opened(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in UNITS[unit])

    before = opened(starts)
    n = opened(ends) - before
    out = [n]
    for wanted in np.sort(draws % (n + 1), axis=0):
        low, high = starts.copy(), np.where(wanted > 0, ends, starts)
        while (low < high).any():
            middle = (low + high) // 2
            reached = opened(np.minimum(middle + 1, ends)) - before > wanted
            high = np.where(reached & (low < high), middle, high)
            low = np.where(~reached & (low < high), middle + 1, low)
        out.append(low - starts)
    return np.stack(out, axis=1)


def _cuts(unit: str):
    @F.pandas_udf("n long, first int, second int")
    def cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        sizes = texts.map(lambda t: len(t) if t else 0).to_numpy(np.int64)
        part = sizes.cumsum() // MATRIX_CHARS
        bounds = [0, *(np.nonzero(np.diff(part))[0] + 1), len(texts)]
        draws = np.stack([one, two]).astype(np.int64)
        found = [find_cuts(texts.iloc[a:b].tolist(), draws[:, a:b], unit) for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame(np.concatenate(found), columns=["n", "first", "second"])

    return cuts


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, unit: str = "token",
                   changed_percent: int = 90, suffix_first_percent: int = 20, marks: tuple[str, str, str] = MARKS,
                   seed: int = 1) -> DataFrame:
    """Cut whole texts into prefix, middle and suffix and put the middle last.

    Returns `doc_id`, `n` (units of the text), `form`, `prefix_chars`,
    `middle_chars` and `output`, one row per document.  With the marks P, S, M the
    form `psm` reads P prefix S suffix M middle, and `spm` S suffix P prefix M
    middle.  The rest stays `plain`: a share of the texts, empty texts and those that hold
    a mark.  Cuts and forms are drawn from a hash of `seed` and the id, so reruns
    agree and repeated rows get equal results.

    Null texts count as empty, null ids as the empty text.  Texts of any length
    are cut as a whole.  Other columns are ignored; an empty table gives an empty result.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains(text, F.lit(mark))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= changed_percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), form.alias("form"),
                       _cuts(unit)(text, draw[0], draw[1]).alias("cut"))
    changed = F.col("form") != "plain"
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.col("text").substr(F.lit(1), first)
    middle = F.col("text").substr(first + 1, second - first)
    suffix = F.col("text").substr(second + 1, F.length("text") - second)
    p, s, m = map(F.lit, marks)
    output = (F.when(~changed, F.col("text")).when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .otherwise(F.concat(s, suffix, p, prefix, m, middle)))
    return rows.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(changed, first).cast("long").alias("prefix_chars"),
                       F.when(changed, second - first).cast("long").alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which `fill_in_middle` made `output`."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    before, after = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(before, F.get(parts, F.lit(3)), after))
            .otherwise(F.concat(after, F.get(parts, F.lit(3)), before)))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange the corpus; digests of each output and of the text rebuilt from it stand for the texts."""
    rows = fill_in_middle(corpus_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
