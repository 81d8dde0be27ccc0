"""Interpolated modified Kneser-Ney n-gram model over a corpus of any size.

Tasks count the n-grams of their documents and send packed partial counts to
shards, which are cut by the n-grams' hashes and so are all of one size.  Each
shard adds up its counts and writes them as sorted arrays of 64-bit hashes into
a shared folder.  Workers memory-map these files to score texts, so the model
may be far larger than their memory.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from itertools import repeat
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockplan.llm.tables import corpus_table, id_text, remainder, scratch_path

START, END = np.uint64(1), np.uint64(2)
# Tokens that a task counts, and scores, at once.
COUNT_TOKENS = 2_000_000
SCORE_TOKENS = 400_000
# Characters of training text for each shard of the counts.
SHARD_CHARS = 32_000_000
PARTS = "kind string, shard int, packed binary, sums array<double>"


def word_hashes(texts: list[bytes | None], pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with `pad` starts before and an end after each text, and the tokens per text."""
    pieces, lengths = [], np.empty(len(texts), np.int64)
    start = np.full(pad, START)
    for k, text in enumerate(texts):
        words = text.lower().split() if text else []
        pieces += [start, np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words)), [END]]
        lengths[k] = len(words) + 1
    return np.concatenate(pieces).astype(np.uint64) if pieces else np.zeros(0, np.uint64), lengths


def fold(words: np.ndarray) -> np.ndarray:
    """One hash for each n-gram; `words` has a row for each of its positions."""
    out = np.zeros(words.shape[1], np.uint64)
    for column in words:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(32)
    return out


def windows(tokens: np.ndarray, order: int) -> np.ndarray:
    """The n-grams that end in each token, one row for each position; starts end none."""
    size = max(0, len(tokens) - order + 1)
    grams = np.stack([tokens[k:k + size] for k in range(order)])
    return grams[:, grams[-1] != START]


def added(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum `values` over equal n-grams: (hashes in order, n-grams, sums)."""
    keys = fold(words)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.nonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[0] if len(keys) else np.zeros(0, int)
    sums = np.add.reduceat(values[:, order], first, axis=1) if len(keys) else values
    return keys[first], words[:, order[first]], sums


def _byte_planes(numbers: np.ndarray) -> np.ndarray:
    """All first bytes, then all second ones, and so on: alike bytes lie together and compress well."""
    split = np.ascontiguousarray(numbers).view(np.uint8).reshape(*numbers.shape, numbers.itemsize)
    return np.ascontiguousarray(np.moveaxis(split, -1, 0))


def _from_planes(planes: np.ndarray, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.moveaxis(planes, 0, -1)).view(kind)[..., 0]


def pack(words: np.ndarray, values: np.ndarray) -> bytes:
    """N-grams and their values as compressed bytes.

    Words are numbered from the most frequent on, so that most numbers are small, and the
    n-grams are put in the order of their first two words, which leaves small steps.
    """
    names, number, often = np.unique(words, return_inverse=True, return_counts=True)
    ranked = np.argsort(-often, kind="stable")
    rank = np.empty(len(names), np.int64)
    rank[ranked] = np.arange(len(names))
    number = rank[number.reshape(words.shape)]
    order = np.argsort(number[0] * len(names) + number[1] if len(words) > 1 else number[0], kind="stable")
    number, values = number[:, order], values[:, order]
    number[0, 1:] -= number[0, :-1].copy()
    out = io.BytesIO()
    np.savez(out, names=_byte_planes(names[ranked].astype("<u8")), number=_byte_planes(number.astype("<u4")),
             values=values.astype(np.min_scalar_type(int(values.max(initial=0)))))
    return zstandard.ZstdCompressor(level=1).compress(out.getbuffer())


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    with np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(packed))) as parts:
        number = _from_planes(parts["number"], "<u4").astype(np.int64)
        number[0] = number[0].cumsum()
        return _from_planes(parts["names"], "<u8")[number], parts["values"].astype(np.int64)


def _sharded(kind: str, keys: np.ndarray, words: np.ndarray, values: np.ndarray, bits: int) -> Iterator[dict]:
    """Packed parts of sorted n-grams, cut by the upper `bits` of their hashes."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    bounds = [0, *cuts, len(keys)]
    for shard, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            yield {"kind": kind, "shard": shard, "packed": pack(words[:, a:b], values[:, a:b]), "sums": None}


def _partial_counts(order: int, bits: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _slices(batches, COUNT_TOKENS):
            tokens, _ = word_hashes(texts["text"].tolist(), order - 1)
            grams = windows(tokens, order)
            keys, grams, sums = added(grams, np.ones((1, grams.shape[1]), np.int64))
            yield pd.DataFrame(_sharded("grams", keys, grams, sums, bits), columns=["kind", "shard", "packed", "sums"])

    return count


def _slices(batches: Iterator[pd.DataFrame], tokens: int) -> Iterator[pd.DataFrame]:
    """Rows in slices of about so many tokens, taking six bytes for a token."""
    held, size = [], 0
    for rows in batches:
        sizes = rows["text"].map(lambda t: len(t) if t else 0)
        for _, part in rows.groupby((size + sizes.cumsum()) // (6 * tokens)):
            if held and size + sizes[part.index].sum() > 6 * tokens:
                yield pd.concat(held)
                held, size = [], 0
            held.append(part)
            size += sizes[part.index].sum()
    if held:
        yield pd.concat(held)


def _save(folder: str, name: str, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Write hashes and their rows of values so that a repeated task leaves the same complete files.

    Few different rows of values occur, so each hash has the number of its row.
    """
    marks = fold(values.T.astype(np.uint64))
    names = np.unique(marks)
    number = np.searchsorted(names, marks)
    one = np.empty(len(names), np.int64)
    one[number] = np.arange(len(number))
    arrays = {"keys": keys, "number": number.astype(np.min_scalar_type(len(names))), "values": values[one].astype(np.float64)}
    for part, values in arrays.items():
        path = f"{folder}/{name}-{part}-{shard:07d}.npy"
        own = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
        with open(own, "wb") as out:
            np.save(out, values)
        os.replace(own, path)


def _merge_shard(level: int, order: int, bits: int, folder: str):
    """Add up one shard and save it; pass on what the next lower order needs.

    An n-gram's own count and what followed it are saved in one row: first the count
    (at level 1 also the raw one), then, but for the highest order, the sum of the
    counts that follow it and how many of these are 1, 2 and more.
    """
    def total(rows: pd.DataFrame, kind: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [unpack(p) for p in rows["packed"][rows["kind"] == kind]]
        if not parts:
            return np.zeros(0, np.uint64), np.zeros((level, 0), np.uint64), np.zeros((width, 0), np.int64)
        return added(np.concatenate([w for w, _ in parts], axis=1), np.concatenate([v for _, v in parts], axis=1))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        done, shard = rows["kind"].str.startswith("sums"), int(rows["shard"].iloc[0])
        if done.all():
            return rows
        heads, _, followed = total(rows, "contexts", 4)
        keys, words, sums = total(rows, "grams", 2)
        count, raw = sums[0], sums[-1]
        own = np.stack([count, raw] if level == 1 else [count])
        if level == order:
            _save(folder, f"grams{level}", shard, keys, own.T)
        else:
            names = np.union1d(keys, heads)
            both = np.zeros((len(names), len(own) + 4), np.int64)
            both[np.searchsorted(names, keys), :-4] = own.T
            both[np.searchsorted(names, heads), -4:] = followed.T
            _save(folder, f"grams{level}", shard, names, both)
            del names, both, heads, followed
        ones = [count == k for k in (1, 2, 3, 4)]
        out = [{"kind": f"sums{level}", "shard": shard, "packed": None, "sums": [
            *(float(x.sum()) for x in ones), float(len(keys)), float(count.sum()), float(raw.sum())]}]
        if level > 1:
            kinds = np.stack([count, ones[0], ones[1], count >= 3]).astype(np.int64)
            out += _sharded("contexts", *added(words[:-1], kinds), bits)
            # An n-gram at the start of a text has nothing before it to tell apart, so all its occurrences count.
            before = np.where(words[1] == START, raw, 1)
            out += _sharded("grams", *added(words[1:], np.stack([before, raw])), bits)
        return pd.concat([rows[done], pd.DataFrame(out, columns=["kind", "shard", "packed", "sums"])])

    return merge


def _discounts(seen: np.ndarray) -> list[float]:
    """Discounts for counts of 0, 1, 2 and more, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = seen[:4]
    if not (n1 and n2 and n3):
        return [0.0, 0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    return [0.0, *(float(np.clip(d, 0.05, k)) for k, d in
                   ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))]


def train(docs: DataFrame, text_col: str = "text", *, order: int = 3, folder: str | None = None) -> dict:
    """Count a model of the given order and save it in `folder`, which all machines must mount.

    Returns the small description that `LanguageModel` opens: folder, order,
    discounts and totals.  By default the folder lies in the checkpoint folder.
    """
    spark = docs.sparkSession
    place = urlparse(folder or scratch_path(spark, "ngrams"))
    if place.scheme not in ("", "file"):
        raise ValueError("the model's files are memory-mapped: name a folder that all machines mount")
    os.makedirs(place.path, exist_ok=True)
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = int(chars // SHARD_CHARS).bit_length()
    model = {"folder": place.path, "order": order, "bits": bits, "discounts": {}, "sums": {}}
    parts = texts.mapInPandas(_partial_counts(order, bits), PARTS)
    for level in range(order, 0, -1):
        parts = parts.groupBy("shard").applyInPandas(_merge_shard(level, order, bits, place.path), PARTS)
    sums = parts.groupBy("kind").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(7))).alias("sums"))
    found = {r["kind"]: r["sums"] for r in sums.collect()}
    for level in range(order, 0, -1):
        model["sums"][level] = found.get(f"sums{level}", [0.0] * 7)
        model["discounts"][level] = _discounts(np.array(model["sums"][level]))
    return model


class LanguageModel:
    """A trained model, memory-mapped."""

    def __init__(self, model: dict):
        self.order, self.bits = model["order"], model["bits"]
        self.discounts = {int(k): np.array(d) for k, d in model["discounts"].items()}
        self.sums, self.folder = model["sums"], model["folder"]
        self.types, self.tokens = self.sums[1][4], self.sums[1][6]
        self.files: dict[str, list] = {}

    def find(self, words: np.ndarray) -> np.ndarray:
        """Values saved for the n-grams, zero where there are none."""
        level, keys = len(words), fold(words)
        name, width = f"grams{level}", (2 if level == 1 else 1) + (4 if level < self.order else 0)
        if name not in self.files:
            paths = [[f"{self.folder}/{name}-{part}-{k:07d}.npy" for part in ("keys", "number", "values")] for k in range(1 << self.bits)]
            self.files[name] = [[np.load(p, mmap_mode="r") for p in own] if os.path.exists(own[-1]) else None for own in paths]
        asked, back = np.unique(keys, return_inverse=True)
        out = np.zeros((len(asked), width))
        shards = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits) if self.bits else []
        bounds = [0, *np.searchsorted(asked, shards), len(asked)]
        for files, a, b in zip(self.files[name], bounds, bounds[1:]):
            if files and b > a:
                at = np.minimum(np.searchsorted(files[0], asked[a:b]), len(files[0]) - 1)
                same = files[0][at] == asked[a:b]
                out[a:b][same] = files[2][files[1][at[same]]]
        return out[back]

    def discounted(self, level: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.discounts[level][np.minimum(counts, 3).astype(int)]

    def probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token but starts: its probability after the tokens before, and its training count."""
        grams = windows(tokens, self.order)
        used, raw = self.find(grams[-1:])[:, :2].T
        n1, n2, _, _, types, total, _ = self.sums[1]
        unseen = self.discounts[1][1:] @ [n1, n2, types - n1 - n2]
        p = np.full(grams.shape[1], 1 / (self.types + 1))
        if total:
            p = self.discounted(1, used) / total + unseen / total * p
        for level in range(2, self.order + 1):
            words = grams[-level:]
            total, *kinds = self.find(words[:-1])[:, -4:].T
            known = np.maximum(total, 1)
            found = self.discounted(level, self.find(words)[:, 0])
            p = np.where(total > 0, found / known + self.discounts[level][1:] @ np.array(kinds) / known * p, p)
        return p, raw

    def score(self, texts: list[bytes | None]) -> pd.DataFrame:
        """Per text: n_tokens, n_known, base_score and score, both as log10 probabilities."""
        tokens, lengths = word_hashes(texts, self.order - 1)
        p, raw = self.probabilities(tokens)
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        base = np.log10((raw + 0.1) / (self.tokens + 0.1 * (self.types + 1)))
        return pd.DataFrame({"n_tokens": lengths, "n_known": np.add.reduceat((raw > 0).astype(np.int64), first),
                             "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(np.log10(p), first)})


def score_texts(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`, `perplexity`.

    Null texts count as empty and consist of the end alone.  `base_score` is that
    of smoothed single-word counts, for comparison.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(model)
        for rows in _slices(batches, SCORE_TOKENS):
            out = own.score(rows["text"].tolist())
            yield out.assign(doc_id=rows["doc_id"].to_numpy(), train_tokens=int(own.tokens),
                             perplexity=10 ** (-out["score"] / out["n_tokens"]))

    texts = docs.select(id_text(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    scored = texts.mapInPandas(score, "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, "
                                      "score double, perplexity double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus with a model of nine tenths of it; `held_out` marks the rest."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 10) == 0
    model = train(docs.where(~held_out))
    return score_texts(docs, model).withColumn("held_out", held_out)
