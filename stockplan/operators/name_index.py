"""Search of product names by any part of them, through a sorted index of their endings.

Every name is listed under each of its endings, from the whole name to its last
character.  A name that holds an asked text has an ending that begins with it, and
sorted endings with one beginning stand side by side.  An asked text is thus one range of
the index, and its answer the smallest id in that range, which the minima of blocks
give without a look at every entry.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.session import materialize

# Endings that one task searches, and entries under one minimum.
PART_ENTRIES = 500_000
BLOCK = 512
# Sorts after every text that begins like the one before it.
LAST = "\U0010FFFF"


def range_minima(ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of `ids[low:high]` for each range; ranges are not empty."""
    blocks = np.minimum.reduceat(ids, np.arange(0, len(ids), BLOCK))
    first, last = -(-low // BLOCK), high // BLOCK  # whole blocks within the range
    out = []
    for a, b, x, y in zip(low, high, first, last):
        parts = (ids[a:b],) if x >= y else (ids[a:x * BLOCK], blocks[x:y], ids[y * BLOCK:b])
        out.append(min(p.min() for p in parts if len(p)))
    return np.array(out, ids.dtype)


def _search(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """The smallest id under each asked text in one part of the index."""
    entries = entries.sort_values("ending")
    endings, ids = entries["ending"].tolist(), entries["id"].to_numpy()
    low = np.array([bisect_left(endings, t) for t in asked["sought"]], int)
    high = np.array([bisect_left(endings, t + LAST) for t in asked["sought"]], int)
    found = high > low
    if not found.any():
        return asked[["sought"]][:0].assign(id=ids[:0])
    return pd.DataFrame({"sought": asked["sought"][found], "id": range_minima(ids, low[found], high[found])})


def first_with_text(names: DataFrame, asked: DataFrame, within: str | None = None) -> DataFrame:
    """For each `text` of `asked` the smallest `id` of `names` whose `name` holds it.

    With `within`, a text column of both, only names of the same value count.  Texts
    that no name holds are left out.  Names and texts compare as they are.
    """
    # The value of `within` stands before endings and asked texts alike.
    head = F.lit("") if within is None else F.concat(F.col(within), F.lit("\x1f"))
    asked = materialize(asked.select(head.alias("head"), "text").distinct())
    longest = asked.agg(F.max(F.length("text"))).first()[0] or 0
    starts = F.sequence(F.lit(1), F.length("name"))
    endings = F.transform(starts, lambda at: F.concat(head, F.substring("name", at, F.lit(longest))))
    # Of names with the same ending, only the first can be an answer.
    entries = (names.where("name <> ''").select("id", F.explode(endings).alias("ending"))
               .groupBy("ending").agg(F.min("id").alias("id")))
    size = names.agg(F.sum(F.length("name"))).first()[0] or 0
    placed = materialize(entries.repartitionByRange(size // PART_ENTRIES + 1, "ending").withColumn("part", F.spark_partition_id()))
    bounds = F.broadcast(placed.groupBy("part").agg(F.min("ending").alias("low"), F.max("ending").alias("high"))
                         .agg(F.collect_list(F.struct("part", "low", "high")).alias("bounds")))
    sought = asked.select("*", F.concat("head", "text").alias("sought")).crossJoin(bounds)
    holding = F.filter("bounds", lambda b: (b["high"] >= F.col("sought")) & (b["low"] < F.concat("sought", F.lit(LAST))))
    sent = sought.select("sought", F.explode(F.transform(holding, lambda b: b["part"])).alias("part"))
    found = (placed.groupBy("part").cogroup(sent.groupBy("part")).applyInPandas(_search, "sought string, id bigint")
             .groupBy("sought").agg(F.min("id").alias("id")))
    own = [] if within is None else [F.substring_index("head", "\x1f", 1).alias(within)]
    return asked.join(found, F.concat("head", "text") == F.col("sought")).select(*own, "text", "id")
