"""Formatted conversations are read back in plain Python; every chat turn here is made up for the test."""

import hashlib
import re
from collections import defaultdict
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from stockplan.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, tokens string, window int"
ODD = ["</turn>", r"<\/turn> <\\turn a>", "<turn user>", "<<turn", "<", "\\", "### Assistant:", "a\nb</turn>\n", "ü🙂", "", None]


def rows():
    out = [(1, 0, "system", "Answer briefly.")]
    out += [(1, k, ["user", "assistant"][k % 2 == 0], "word " * (k * 37 % 120) + str(k)) for k in range(1, 300)]
    out += [(2, k, ["user", "assistant", "odd role>\n", None][k % 4], text) for k, text in enumerate(ODD * 2)]
    out += [(3, 0, "user", "long " * 5000), (3, 1, "assistant", "short"), (3, 1, "assistant", "short"), (3, None, "user", "last")]
    out += [(4, 0, "system", "Be kind."), *((4, k, "assistant", f"t{k}") for k in range(4090, 4103))]
    out += [(5, 0, "system", "rules " * 900), (5, 1, "user", "x"), (5, 2, "assistant", "y " * 900), (5, 3, "assistant", "z " * 900)]
    return [(*r, "x", 1) for r in out]


def plain(text):
    return re.sub(r"<\\(?=\\*/?turn)", "<", text)


def test_windows_hold_every_turn_once(spark):
    budget, history = 1000, 250
    windows = chat.chat_windows(spark.createDataFrame(rows(), SCHEMA), budget=budget, history=history)
    said, learnt, previous, seen = defaultdict(list), defaultdict(list), {}, defaultdict(int)
    for w in windows.orderBy("conv_id", "section", "window").collect():
        pieces = w["text"].split("</turn>\n")
        assert pieces.pop() == ""
        turns = [re.fullmatch(r"(?s)<turn ([^>]*)>(.*)", p).groups() for p in pieces]
        turns = [(unquote_plus(role), plain(text)) for role, text in turns]
        context, new = turns[:w["repeated"]], turns[w["repeated"]:]
        assert new and (w["tokens"] <= budget or len(new) == 1)
        if w["conv_id"] in (1, 4) and seen[w["conv_id"]]:
            assert context[0][0] == "system"
        before = previous.get((w["conv_id"], w["section"]), [])
        shown = [t for t in context if t[0] != "system"]
        assert shown == before[len(before) - len(shown):]
        previous[w["conv_id"], w["section"]] = new
        seen[w["conv_id"]] += 1
        said[w["conv_id"]] += new
        learnt[w["conv_id"]] += [plain(w["text"][s["start"]:s["start"] + s["length"]]) for s in w["loss"]]
    want = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows(), key=lambda r: (r[0], r[1] is None, r[1])):
        want[conv].append((role or "", text or ""))
    assert said == want
    assert learnt == {c: [t for role, t in turns if role == "assistant"] for c, turns in want.items()}
    assert seen[1] > 10 and seen[4] == 2


def test_read_back_gives_the_digests_of_the_source(spark):
    got = chat.read_back(chat.chat_windows(spark.createDataFrame(rows(), SCHEMA), budget=1000, history=250)).collect()
    for r in got:
        turns = sorted((x for x in rows() if x[0] == r["conv_id"]), key=lambda x: (x[1] is None, x[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text, *_ in turns)
        loss = "".join(text or "" for _, _, role, text, *_ in turns if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(loss))
        assert r["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert len(got) == 5


def test_empty_table_and_no_python_workers(spark):
    docs = spark.createDataFrame([], SCHEMA)
    windows = chat.read_back(chat.chat_windows(docs))
    assert windows.count() == 0
    assert "Python" not in windows._jdf.queryExecution().toString()
    texts = spark.createDataFrame([(t,) for t in ODD if t is not None], "t string")
    assert texts.where(chat.unescaped(chat.escaped(F.col("t"))) != F.col("t")).count() == 0
