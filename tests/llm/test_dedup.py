"""SimHash groups and exact duplicates against brute force, odd rows included."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockplan.llm import exact_dedup, simhash

SCHEMA = "doc_id long, text string, component_id string, size int"


def texts():
    """Made-up texts: copies, near copies, odd white space, empty and null ones."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 3, 40, 200, 400)]
    out = [None, "", " \t\n", "Über ÄRGER a B", "über ärger a b", *base, *base, base[4].replace(" ", "\n"), base[3].upper()]
    for k in range(12):
        near = base[5].split()
        near[k * 7] = "changed"
        out.append(" ".join(near))
    return [(i * 3 + 1, t, "x", 1) for i, t in enumerate(out)]


def reference_print(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reached(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("block", [simhash.BLOCK, 1])
def test_near_duplicates_equal_brute_force(spark, block):
    rows = texts()
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), block=block).collect()}
    prints = {r[0]: reference_print(r[1]) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = reached(prints, links)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_planes_find_what_plain_counting_finds(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    prints[300:600] = prints[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ np.uint64(6)
    close = np.bitwise_count(prints[:, None] ^ prints) <= radius
    want = reached(range(700), np.argwhere(close).tolist())
    assert simhash.close_groups(prints, radius).tolist() == [want[i] for i in range(700)]


def test_near_duplicates_of_odd_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b", "x", 1), (5, "a b", "x", 1), (5, "a b", "x", 1)], SCHEMA)
    assert [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(rows).orderBy("doc_id").collect()] == [
        (None, 5), (5, 5), (5, 5)]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: (F.crc32(text) % 3).cast("string")])
def test_exact_duplicates_equal_brute_force(spark, digest):
    """A digest with three values makes nearly all texts clash, so only their bytes tell them apart."""
    rows, groups = texts(), defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), digest=digest).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


def test_later_deliveries_meet_what_is_kept(spark, tmp_path):
    first = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "ab  "), (4, "d")], "doc_id long, text string")
    exact_dedup.DuplicateIndex(spark, str(tmp_path)).add(first)
    index = exact_dedup.DuplicateIndex(spark, str(tmp_path))
    index.add(second)
    assert sorted((r["keep_id"], r["size"]) for r in index.groups().collect()) == [(2, 1), (3, 2), (4, 1)]
    assert all(r["locator"] is not None for r in index.groups().collect())


def test_exact_duplicates_of_an_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
