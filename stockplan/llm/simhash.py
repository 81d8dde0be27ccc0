"""Near-duplicate documents by SimHash fingerprints compared bit-sliced.

A fingerprint condenses a text's word shingles to 64 bits; texts that share
most shingles differ in few bits.  Candidate fingerprints meet in buckets on
which every close pair must agree, and each bucket is compared at once: its
fingerprints are stored as 64 vertical bit planes, so that one machine word
holds the same bit of 64 fingerprints and a binary counter kept in such words
adds up 64 distances together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockplan.llm.graph import connected_components
from stockplan.llm.tables import corpus_table, kept_once, stored

BITS = 64
HASH_SEED = 42
# Fingerprints compared in one block; buckets with more are split by further bits.
BLOCK = 4096
# Pieces of a fingerprint in the second, finer split: 4 bits each.
FINE_PIECES = 16

_BYTE_SLOT = np.arange(8) * 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned number.

    A-Z count as a-z and words end at ASCII white space.  A bit is set if more
    than half of the shingles' hashes have it.  Fewer words than a shingle make
    one shingle; no words at all (or null) give zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    by_value = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT).ravel(), minlength=2048)
    ones = by_value.reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(ones.ravel() * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(`id`, `text_hash`, `print`): one row per document, the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       of(F.col(text_col).cast("binary")).alias("print"))


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the fingerprints, the lowest position that links of up to `radius` bits lead to."""
    n, groups = len(prints), np.arange(len(prints))
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    lanes = -(-n // BITS)
    padded = np.ascontiguousarray(np.pad(bits, ((0, 0), (0, lanes * BITS - n))))
    planes = np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view("<u8")
    flips = np.where(bits, _ALL, np.uint64(0))
    for start in range(0, n, 256):
        stop = min(start + 256, n)
        # A cell holds the distances of one fingerprint to the 64 in one word of the planes.
        row = np.repeat(np.arange(start, stop), lanes)
        lane = np.tile(np.arange(lanes), stop - start)
        digits = np.zeros((max(1, radius.bit_length()), len(row)), np.uint64)
        far = np.zeros(len(row), np.uint64)
        for p in range(BITS):
            carry = planes[p][lane] ^ flips[p][row]
            for d in digits:
                d ^= carry
                carry &= ~d
            far |= carry
            if p % 8 == 7:
                far |= _above(digits, radius)
                near = far != _ALL
                if not near.all():  # abandon the cells in which every distance is too large
                    row, lane, far, digits = row[near], lane[near], far[near], digits[:, near]
        hit = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cell, bit = np.nonzero(hit)
        other = lane[cell] * BITS + bit
        real = other < n
        _unite(groups, row[cell][real], other[real])
    return groups


def _above(digits: np.ndarray, limit: int) -> np.ndarray:
    """Which of the counters, whose binary digits stand in `digits`, exceed `limit`."""
    above, equal = np.zeros_like(digits[0]), np.full_like(digits[0], _ALL)
    for k in reversed(range(len(digits))):
        if not limit >> k & 1:
            above |= equal & digits[k]
        equal &= digits[k] if limit >> k & 1 else ~digits[k]
    return above


def _unite(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked positions in place; a group is named by its lowest member."""
    while True:
        x, y = groups[a], groups[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(groups, np.maximum(x, y), np.minimum(x, y))
        while (groups[groups] != groups).any():
            groups[:] = groups[groups]


def _with_buckets(nodes: DataFrame, pieces: int, radius: int) -> DataFrame:
    """Each fingerprint with its buckets.

    Cut into `pieces`, two fingerprints that differ in up to `radius` bits agree
    in all but `radius` pieces, so they share the bucket of those.
    """
    edges = [BITS * i // pieces for i in range(pieces + 1)]
    keys = []
    for number, left_out in enumerate(combinations(range(pieces), radius)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in range(pieces) if i not in left_out)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("part"), F.col("print").bitwiseAND(F.lit(signed)).alias("bits")))
    return nodes.select("print", F.explode(F.array(*keys)).alias("bucket"))


def _links(keyed: DataFrame, radius: int) -> DataFrame:
    """Links that keep connected what is close within the buckets, each of up to about BLOCK rows."""
    blocks = max(1, keyed.count() * 4 // BLOCK)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].unique()
        groups = close_groups(prints, radius)
        moved = groups != np.arange(len(groups))
        return pd.DataFrame({"a": prints[moved], "b": prints[groups[moved]]})

    return (keyed.select("print", F.pmod(F.xxhash64("bucket"), F.lit(blocks)).alias("block"))
            .groupBy("block").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 3, max_bits: int = 2, block: int = BLOCK) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of up to `max_bits` differing bits.

    Returns `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the
    smallest id of the group, for every row, repeated rows included; `kept` marks
    the document that stands for its group, and `text_hash` tells apart texts
    that share an id.  Empty and null texts have fingerprint zero and are linked
    like others.  A null id never names a group unless the group has no other id.
    Texts that share an id are separate documents; repeated rows share `kept`.

    Equal fingerprints are one node from the start, so copies cost nothing more.
    A bucket with over `block` nodes is split by further bits into buckets that
    hold at most 16 ** `max_bits` by construction, so no group is too large for a
    task and no link is lost.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    nodes = stored(prints.groupBy("print").agg(F.min(first).alias("first")), "nodes")
    keyed = _with_buckets(nodes, max_bits + 2, max_bits)
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    shared = stored(keyed.join(sizes, "bucket"), "buckets")
    crowded = shared.where(F.col("count") > block).select("print").distinct()
    fine = _with_buckets(crowded, FINE_PIECES, max_bits)
    links = (_links(shared.where(F.col("count") <= block), max_bits)
             .union(_links(fine.join(fine.groupBy("bucket").count().where("count > 1"), "bucket"), max_bits)))
    reached = connected_components(links)
    grouped = (nodes.join(reached.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("component", F.coalesce("component", "print")))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.drop("first").join(lowest, "component")
    stands = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return prints.join(named, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"), stands.alias("kept"), "text_hash")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One document of each near-duplicate group, with its columns as they are; repeated rows stay once."""
    rows = near_duplicates(docs, id_col, text_col, **settings).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("tag"), "kept")
    return kept_once(docs, rows, id_col, text_col, F.xxhash64(text_col))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: 3-word shingles, links of up to 2 bits."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
