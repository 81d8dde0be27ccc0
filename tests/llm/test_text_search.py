"""Benchmark leaks, licence notices and WARC derivatives."""

import gzip
import random
import zlib

import numpy as np
import pytest

from stockplan.llm import decontaminate, license_texts, licenses, warc

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "te", "zu") for b in ("ra", "su", "no", "vi", "pe", "do", "gi")]


def plain_alignment(passage, item):
    """Smith-Waterman, cell by cell."""
    rows = [[0] * (len(passage) + 1)]
    for w in item:
        row = [0]
        for j, p in enumerate(passage, 1):
            row.append(max(0, rows[-1][j - 1] + (1 if p == w else -1), rows[-1][j] - 1, row[-1] - 1))
        rows.append(row)
    return max(map(max, rows))


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(5)
    for _ in range(200):
        passage, item = rng.integers(0, 4, rng.integers(0, 25)), rng.integers(0, 4, rng.integers(1, 12))
        score, start, end = decontaminate.align(passage, item)
        assert score == plain_alignment(passage.tolist(), item.tolist())
        assert score == plain_alignment(passage[start:end].tolist(), item.tolist())


def test_leaks_exact_and_edited(spark):
    rng = random.Random(6)
    some = lambda n: rng.choices(WORDS, k=n)
    items = [some(30) for _ in range(4)]
    edited = items[1].copy()
    edited[7], edited[21] = "changed", "too"
    del edited[15]
    docs = [(0, " ".join(some(50) + items[0] + some(20))), (1, " ".join(some(9) + edited)), (2, " ".join(some(400))),
            (3, None), (4, ""), (5, " ".join(items[2]).upper() + "!"), (6, "solo"), (7, " ".join(items[3][:8] + some(60)))]
    benchmark = [*((k, " ".join(i)) for k, i in enumerate(items)), (8, None), (9, ""), (10, "solo"), (11, " ".join(items[0]))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontaminate.leaks(docs, benchmark, least_words=1).collect()}
    assert set(got) == {(0, 0), (0, 11), (1, 1), (5, 2), (6, 10)}
    assert (got[0, 0]["start"], got[0, 0]["end"], got[0, 0]["score"]) == (50, 80, 1.0)
    assert 0.7 < got[1, 1]["score"] < 1
    clean = decontaminate.without_leaks(docs, benchmark, least_words=1)
    assert {r["doc_id"] for r in clean.collect()} == {2, 3, 4, 7} and clean.columns == docs.columns
    assert decontaminate.leaks(docs, benchmark.where("false")).count() == 0
    assert decontaminate.leaks(docs.where("false"), benchmark).count() == 0


def test_leaks_with_many_edits_and_fragments(spark):
    rng = random.Random(8)
    items = [[f"{w}{k}" for w in rng.sample(WORDS, 20)] for k in range(5)]
    sixth = [w if at % 6 != 5 else "changed" for at, w in enumerate(items[0])]
    fragment = items[1][4:15]
    pairs = [w for at, word in enumerate(items[2]) for w in ([word] if at % 2 or not at else ["added", word])]
    other = [w if at % 4 != 3 else "changed" for at, w in enumerate(items[3])]
    short = items[4][4:13]
    docs = [sixth, fragment, pairs, items[3], other, short]
    docs = spark.createDataFrame([(k, " ".join(["before"] * 9 + d + ["after"] * 9)) for k, d in enumerate(docs)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.leaks(docs, benchmark, least_words=1).collect()}
    assert got == {(0, 0): 0.7, (1, 1): 0.55, (2, 2): 0.55, (3, 3): 1.0, (4, 3): 0.55}


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(0, "one two three four"), (1, "something else")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one two three"), (5, "two three four"), (None, "three four")],
                                      "item_id long, text string")
    got = [(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, benchmark, least_words=1).collect()]
    assert got == [(0, 5), (0, None), (0, None)]
    assert [r["doc_id"] for r in decontaminate.without_leaks(docs, benchmark, least_words=1).collect()] == [1]


def test_leaks_equal_a_search_of_every_text(spark):
    rng = random.Random(9)
    items = [rng.choices(WORDS[:12], k=rng.randint(3, 14)) for _ in range(12)]
    docs = [rng.choices(WORDS[:12], k=rng.randint(0, 40)) for _ in range(150)]
    best = {(d, i): plain_alignment(doc, item) / len(item) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    docs = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    for least in (0.5, 0.7):
        got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.leaks(docs, benchmark, least=least, least_words=1).collect()}
        assert got == {pair: score for pair, score in best.items() if score >= least}


def test_every_wording_is_found_in_a_text(spark):
    docs = [(k, f"first line\n{text}\nlast line") for k, (_, text) in enumerate(licenses.NOTICES)]
    docs += [(100, None), (101, ""), (102, "A licence to talk about nothing at all"),
             (103, "this work is licensed under the GNU general public license version 3")]
    got = {r["doc_id"]: r for r in licenses.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {i: r["license"] for i, r in got.items()} == {**{k: n for k, (n, _) in enumerate(licenses.NOTICES)}, 103: "GPL-3.0-only"}
    assert all(r["line"] == 1 and not r["missing"] and not r["added"] for i, r in got.items() if i < 100)


def test_notices_within_other_text(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    prose = "The tool reads tables of any size and writes a short report about each of them. " * 4
    docs = [(0, f"{prose}{mit} {prose}"), (1, f"{prose}\n{prose}{apache} {mit} {prose}"), (2, f"{mit}\n{mit} {mit}"),
            (3, "# Licensed under the Apache\n# License, Version 2.0."), (4, prose + "A license is needed.")]
    got = licenses.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["line"], r["license"], r["notice"]) for r in sorted(got, key=lambda r: r["doc_id"])] == [
        (0, 0, "MIT", mit), (1, 1, "Apache-2.0", apache), (1, 1, "MIT", mit), (2, 0, "MIT", mit), (2, 1, "MIT", mit),
        (2, 1, "MIT", mit), (3, 0, "Apache-2.0", "Licensed under the Apache\n# License, Version 2.0.")]
    assert not any(r["missing"] or r["added"] for r in got)


def test_file_headers_and_licence_texts(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}\n"
           "# Public License as published by the Free Software Foundation, either\n# version {} of the License, or (at your "
           "option) any later version.\n#\n# This program is distributed in the hope that it will be useful.")
    texts = dict(license_texts.FULL_TEXTS[:-1])
    docs = {"GPL-2.0-or-later": gnu.format("General", 2), "GPL-3.0-or-later": gnu.format("General", 3),
            "AGPL-3.0-or-later": gnu.format("Affero General", 3), **texts}
    rows = [(k, "import os\n" * 90 + text + "\nimport sys" * 90) for k, text in enumerate(docs.values())]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["license"] for r in sorted(got, key=lambda r: r["doc_id"])] == list(docs)
    assert not any(r["missing"] or r["added"] for r in got)
    changed = texts["BSD-2-Clause"].replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS")
    [notice] = licenses.license_notices(spark.createDataFrame([(0, changed)], "doc_id long, text string")).collect()
    assert (notice["license"], notice["added"]) == ("BSD-2-Clause", ["regents"])
    assert notice["missing"] == ["copyright", "holders", "and", "contributors"]


def test_derived_records(spark, tmp_path):
    page = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>Café <b>one</b></p>"
            "<script>no()</script><a href='/x'>two</a></body></html>").encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + page
    rows = [(1, "<urn:1>", "http://a/", "2024-01-01T00:00:00Z", bytearray(block)), (2, None, None, None, None)]
    made = warc.derivatives(spark.createDataFrame(
        rows, "key long, record_id string, target_uri string, date string, block binary"))
    got = {(r["key"], r["record_type"]): r for r in made.collect()}
    assert got[1, "conversion"]["content"] == "Café one\ntwo"
    assert got[1, "metadata"]["content"] == "title: A & B\r\noutlink: /x\r\n"
    for r in (got[1, "conversion"], got[1, "metadata"]):
        assert (r["refers_to"], r["source_headers"]["x-a"], r["source_digest"]) == ("<urn:1>", "1, 2", warc.digest(block))
    assert got[2, "conversion"]["content"] == "" and got[2, "conversion"]["refers_to"] is None
    assert got[1, "conversion"]["source_headers"]["content-type"] == "text/html; charset=latin-1"
    warc.write_warc(made.where("key = 1").coalesce(1), str(tmp_path / "out"))
    data = gzip.decompress(next((tmp_path / "out").glob("part-*")).read_bytes())
    for _ in range(2):
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(next(line for line in head.split(b"\r\n") if line.startswith(b"Content-Length")).split()[1])
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert (fields["X-Source-x-a"], fields["X-Source-Block-Digest"]) == ("1, 2", warc.digest(block))
        assert head.startswith(b"WARC/1.1") and fields["WARC-Block-Digest"] == warc.digest(rest[:size])
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]
    assert not data


def test_ordinary_phrases_are_no_copies_of_short_items(spark):
    docs = spark.createDataFrame([(0, "He asked what is the best way to cook rice in Paris"), (1, "so ka ra su no vi pe do gi lo")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "What is the capital of France?"), (1, "Paris"), (2, "ka ra su no vi pe do gi")],
                                      "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, benchmark).collect()] == [(1, 2)]
    assert [r["doc_id"] for r in decontaminate.without_leaks(docs, benchmark).collect()] == [0]


def test_compression_decides_between_licences(spark, monkeypatch):
    """Made-up wordings that share their opening; without the saved bytes the shorter one would win."""
    start = "licensed under terms that were agreed upon by all of the authors"
    rest = " and may be copied changed sold and passed on as long as this notice stays in place"
    docs = spark.createDataFrame([(None, start + rest), ((1 << 60) + 1, start + rest)], "doc_id long, text string")
    scan = lambda: [(r["doc_id"], r["license"]) for r in licenses.license_notices(
        docs, notices=[("short", start), ("long", start + rest)]).collect()]
    assert scan() == [(None, "long"), ((1 << 60) + 1, "long")]
    matcher = licenses.NoticeMatcher([("short", start), ("long", start + rest)], 0.2, 0.25)
    assert matcher.find(start + rest)[0][1] == "long"
    matcher.compressed = lambda k, words: (100, 50)
    assert matcher.find(start + rest)[0][1] == "short"


def test_ids_beside_a_null_stay_exact(spark):
    ids = [None, (1 << 60) + 1]
    pages = spark.createDataFrame([(i, "<urn:1>", None, None, bytearray(b"text")) for i in ids],
                                  "key long, record_id string, target_uri string, date string, block binary")
    assert {r["key"] for r in warc.derivatives(pages).collect()} == set(ids)


def test_packed_bodies_and_images(spark):
    page = "<p>Grüße</p>".encode()
    packed = gzip.compress(page)
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (packed[:7], packed[7:])) + b"0\r\n\r\n"
    blocks = {1: (b"Content-Encoding: gzip", packed), 2: (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked),
              3: (b"Content-Encoding: deflate", zlib.compress(page)), 4: (b"Content-Encoding: gzip", page),
              5: (b"Content-Type: image/png", page), 6: (b"Content-Type: application/xhtml+xml", page)}
    rows = [(k, bytearray(b"HTTP/1.1 200 OK\r\n" + head + b"\r\n\r\n" + body)) for k, (head, body) in blocks.items()]
    pages = spark.createDataFrame(rows, "key long, block binary").selectExpr("*", "'r' record_id", "'u' target_uri", "'d' date")
    got = {r["key"]: r["content"] for r in warc.derivatives(pages).where("record_type = 'conversion'").collect()}
    assert got == dict.fromkeys(blocks, "Grüße") | {5: ""}
