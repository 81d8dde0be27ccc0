"""Chat conversations as training texts of a limited length.

Running sums of the turns' tokens cut a conversation into windows at the ends of turns.
Every window opens with the system turn and with the last turns of the window
before it, as context.  Only new assistant turns are learnt from: the loss mask
leaves out everything that is repeated.

A turn reads `<turn ROLE>TEXT</turn>` and a line feed.  Where a text itself holds such a
mark, a backslash after its `<` breaks it; one that stands there already gets another,
so that every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
# Turn numbers that one task puts in order; longer conversations go on in a further section.
SECTION_TURNS = 4096
# Tokens of the marks around a turn.
MARK_TOKENS = 8


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*/?turn)", r"<\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*/?turn)", "<")


def estimated_tokens(text: Column) -> Column:
    """About four bytes to a token."""
    return F.ceil(F.octet_length(text) / 4)


def _with_system_turn(turns: DataFrame, role: str, most_tokens: int) -> DataFrame:
    """Give the later sections of long conversations a copy of the first system turn."""
    later = turns.where("section > 0").select(F.col("conv_id").alias("conv"), F.col("section").alias("to")).distinct()
    systems = (turns.where(F.col("role") == role).groupBy("conv_id")
               .agg(F.min(F.struct("section", "turn", "text", "tokens")).alias("first")))
    copies = (systems.join(later, F.col("conv_id").eqNullSafe(F.col("conv")))
              .where((F.col("to") > F.col("first.section")) & (F.col("first.tokens") <= most_tokens))
              .select("conv_id", F.col("to").alias("section"), "first.turn", F.lit(role).alias("role"), "first.text",
                      "first.tokens", F.lit(True).alias("carried")))
    return turns.withColumn("carried", F.lit(False)).unionByName(copies)


def _placed(turns: DataFrame, role: str, budget: int, history: int) -> DataFrame:
    """Every turn with its `place` in the section, the window it is new in and all windows that hold it."""
    section = Window.partitionBy("conv_id", "section")
    in_turn = section.orderBy(F.col("turn").asc_nulls_last(), F.col("carried").desc(), "role", "text")
    until, before = (in_turn.rowsBetween(Window.unboundedPreceding, k) for k in (0, -1))
    turns = turns.withColumn("place", F.row_number().over(in_turn))
    turns = turns.withColumn("first_system", F.min(F.when(F.col("role") == role, F.struct("place", "tokens"))).over(section))
    kept = F.col("first_system.tokens") <= budget // 4
    room = F.lit(budget - history) - F.when(kept, F.col("first_system.tokens")).otherwise(0)
    turns = turns.withColumns({"room": room, "short": ~F.col("carried") & (F.col("tokens") <= room / 2)})
    # Short turns are cut by their running sum.  A step leaves room for the longest of them, which may begin at its end.
    short = F.when(F.col("short"), F.col("tokens")).otherwise(0)
    turns = turns.withColumns({
        "step": F.floor((F.coalesce(F.sum(short).over(before), F.lit(0))) / (F.col("room") - F.max(short).over(section))),
        "long_turns": F.sum(F.when(F.col("short") | F.col("carried"), 0).otherwise(1)).over(until)})
    span = F.when(~F.col("carried"), F.struct("short", "step", "long_turns"))
    opens = ~F.col("carried") & ~span.eqNullSafe(F.lag(span).over(in_turn))
    turns = turns.withColumn("own", F.sum(opens.cast("int")).over(until))
    turns = turns.withColumn("last", F.max("own").over(section))
    to_end = Window.partitionBy("conv_id", "section", "own").orderBy("place").rowsBetween(0, Window.unboundedFollowing)
    repeated = (F.sum("tokens").over(to_end) <= history) & (F.col("own") < F.col("last"))
    always = kept & (F.col("place") == F.col("first_system.place"))
    return turns.withColumn("windows", F.when(always, F.sequence(F.greatest("own", F.lit(1)), "last"))
                            .when(repeated, F.array(F.col("own"), F.col("own") + 1)).otherwise(F.array("own")))


def _loss(turns: Column, learnt_role: str) -> Column:
    """Where the texts of new turns of the role stand in the window."""
    def add(state: Column, turn: Column) -> Column:
        start, length = state["at"] + F.length(turn["head"]), F.length(turn["body"])
        learnt = turn["new"] & (turn["role"] == learnt_role)
        here = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(learnt, F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(turns, nothing, add, lambda state: state["spans"])


def chat_windows(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", *, budget: int = 4096, history: int = 1024, system_role: str = "system",
                 learnt_role: str = "assistant", tokens: Column | None = None) -> DataFrame:
    """Format conversations as training texts of at most `budget` tokens.

    Returns one row per window: `conv_id`, `section` and `window` (its order), `text`,
    `loss` (start, from 0, and length in characters of what is learnt), `repeated` (turns
    at its start that only give context) and `tokens`.  Each turn is new in exactly one window.
    Up to `history` tokens of the window before are repeated, and the first system turn
    always is, unless it takes over a quarter of the budget.

    Turns are never cut: one that is too long has a window of its own, which may
    exceed the budget.  `tokens` gives the tokens of a turn, by default an estimate.
    Turns are ordered by number, missing numbers last, equal ones by role and
    text; repeated rows are turns of their own.  Null texts and roles count as empty.
    After every 4096 turn numbers a conversation begins a new section without
    history, so that no task has to hold a whole one.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    if not 0 <= history <= budget // 2:
        raise ValueError("the history may take at most half of the budget")
    text = F.coalesce(F.col(text_col), F.lit(""))
    number = F.col(turn_col)
    rows = turns.select(
        F.col(id_col).alias("conv_id"), number.alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        text.alias("text"), (F.coalesce(estimated_tokens(text) if tokens is None else tokens, F.lit(0)) + MARK_TOKENS)
        .cast("long").alias("tokens"),
        F.coalesce(F.greatest(F.floor(number / SECTION_TURNS), F.lit(0)), F.lit(1 << 62)).alias("section"))
    placed = _placed(_with_system_turn(rows, system_role, budget // 4), system_role, budget, history)
    parts = (placed.withColumn("window", F.explode("windows")).select(
        "conv_id", "section", "window", F.struct(
            "place", (F.col("window") == F.col("own")).alias("new"), "role", "tokens",
            F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">")).alias("head"), escaped(F.col("text")).alias("body"))
        .alias("part")))
    grouped = parts.groupBy("conv_id", "section", "window").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return grouped.select(
        "conv_id", "section", "window",
        F.array_join(F.transform("parts", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        _loss(F.col("parts"), learnt_role).alias("loss"), F.size(F.filter("parts", lambda t: ~t["new"])).alias("repeated"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("tokens"))


def parsed_turns(text: Column) -> Column:
    """Role and text of every turn in a window."""
    pieces = F.split(text, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        F.url_decode(F.substring(F.substring_index(piece, ">", 1), 7, 1 << 30)).alias("role"),
        unescaped(piece.substr(F.length(F.substring_index(piece, ">", 1)) + 2, F.length(piece))).alias("text")))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of the conversations that formatted windows hold, to compare with their source.

    Returns for each conversation `n_turns`, `turns_sha256` (of role, line feed, text
    and line feed of every turn), `loss_chars` and `loss_sha256` (of the texts
    under the loss mask) and `formatted_chars`.
    """
    said = F.transform(F.slice("turns", F.col("repeated") + 1, F.size("turns")),
                       lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform("loss", lambda s: unescaped(F.col("text").substr(s["start"] + 1, s["length"])))
    parts = windows.withColumn("turns", parsed_turns(F.col("text"))).select(
        "conv_id", F.length("text").alias("chars"), F.size("turns").alias("n") - F.col("repeated"),
        F.struct("section", "window", F.array_join(said, "").alias("said"), F.array_join(learnt, "").alias("learnt")).alias("part"))
    whole = parts.toDF("conv_id", "chars", "n", "part").groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
    turns, loss = F.array_join("parts.said", ""), F.array_join("parts.learnt", "")
    return whole.select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
