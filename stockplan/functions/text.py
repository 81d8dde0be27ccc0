"""Parsing of plain-English questions about stock, sales, risk and forecasts.

Every function returns a Column over a table of questions, so a whole
question log is parsed by one projection that never shuffles.  Regular
expressions run in the JVM; `(?U)` makes word and space classes cover every
script, as the questions come in several languages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intent keywords in tie-break order; an intent's score is the share of its list found
# as substrings of the normalised text ('revenue' is listed twice on purpose).
INTENT_KEYWORDS = (
    ("inventory_status", ("inventory", "stock", "available", "current", "on hand", "how many",
                          "do we have", "in stock", "remaining")),
    ("stockout_risk", ("stockout", "risk", "running out", "low stock", "need to order",
                       "reorder", "replenish", "about to run out", "out of stock")),
    ("sales_report", ("sales", "sold", "revenue", "income", "profit", "selling",
                      "performance", "how much", "how many sold", "revenue", "report")),
    ("product_info", ("product", "item", "sku", "description", "details", "tell me about",
                      "information about", "specs", "specification")),
    ("forecast", ("forecast", "predict", "projection", "future sales", "expected",
                  "anticipated", "demand", "trending", "estimate")),
    ("low_rotation", ("low rotation", "slow moving", "not selling", "obsolete", "dead stock",
                      "slow seller", "poor performance", "inactive")),
)
MIN_CONFIDENCE = 0.2

# Relative time phrases in priority order, with how far back each one starts.
TIME_FRAMES = (
    ("today", "day_start"), ("yesterday", "days:1"), ("this week", "week_start"), ("last week", "days:7"),
    ("this month", "month_start"), ("last month", "months:1"), ("this year", "year_start"),
    ("last year", "years:1"), ("past week", "days:7"), ("past month", "months:1"),
    ("past 30 days", "days:30"), ("past 60 days", "days:60"), ("past 90 days", "days:90"),
    ("past quarter", "months:3"), ("past 6 months", "months:6"), ("past year", "years:1"),
)

# Month names and abbreviations with their month numbers.
MONTHS = (
    ("january", 1), ("february", 2), ("march", 3), ("april", 4), ("may", 5), ("june", 6),
    ("july", 7), ("august", 8), ("september", 9), ("october", 10), ("november", 11), ("december", 12),
    ("jan", 1), ("feb", 2), ("mar", 3), ("apr", 4), ("jun", 6), ("jul", 7), ("aug", 8), ("sep", 9),
    ("sept", 9), ("oct", 10), ("nov", 11), ("dec", 12),
)
_MONTH_ALT = "|".join(name for name, _ in MONTHS)

# Patterns that give how many items a question asks for, tried in this order.
QUANTITY_PATTERNS = (r"top\s+(\d+)", r"(\d+)\s+most", r"limit\s+(\d+)", r"(\d+)\s+items",
                     r"show\s+(\d+)", r"list\s+(\d+)")

# Leading words dropped from an extracted product name, each checked once in this order.
NAME_PREFIXES = ("the ", "a ", "an ", "product ", "item ")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(text: Column | str) -> Column:
    """Lower case; anything but letters, digits, underscore, white space, '/', '%',
    '-' and '.' becomes a space; runs of white space collapse; trimmed."""
    lowered = F.lower(_c(text))
    cleaned = F.regexp_replace(lowered, r"(?U)[^\w\s/%\-.]", " ")
    return F.trim(F.regexp_replace(cleaned, r"(?U)\s+", " "))


def classify_intent(norm: Column | str) -> Column:
    """struct<intent, confidence>: the intent whose keywords cover the largest share,
    earlier intents winning ties; below 0.2, or empty text, is 'unknown' with 0."""
    n = _c(norm)
    scored = []
    for pos, (intent, words) in enumerate(INTENT_KEYWORDS):
        hits = None
        for w in words:
            flag = n.contains(w).cast("int")
            hits = flag if hits is None else hits + flag
        scored.append(F.struct((hits / F.lit(float(len(words)))).alias("score"), F.lit(-pos).alias("neg_pos"),
                               F.lit(intent).alias("intent")))
    best = F.greatest(*scored)
    known = n.isNotNull() & (n != "") & (best["score"] >= MIN_CONFIDENCE)
    return F.struct(F.when(known, best["intent"]).otherwise(F.lit("unknown")).alias("intent"),
                    F.when(known, best["score"]).otherwise(F.lit(0.0)).alias("confidence"))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def extract_sku(norm: Column | str) -> Column:
    """Product code a question refers to, upper-cased, or NULL.

    The word 'sku' followed by a code; else the word 'product' or 'item'
    followed by a code with a digit; else the first stand-alone token of 3 to
    11 letters, digits and hyphens that starts with a letter and has a digit.
    """
    n = _c(norm)
    rules = (r"(?U)(?<!\w)sku(?!\w)[:#-]?\s*([a-z0-9-]+)",
             r"(?U)(?<!\w)(?:product|item)(?!\w)[:#-]?\s*([a-z0-9-]*[0-9][a-z0-9-]*)",
             r"(?<![a-z0-9-])([a-z](?=[a-z0-9-]*[0-9])[a-z0-9-]{2,10})(?![a-z0-9-])")
    return F.upper(F.coalesce(*[_nonempty(F.regexp_extract(n, r, 1)) for r in rules]))


def extract_product_name(norm: Column | str) -> Column:
    """Product name after 'product name', else 'for product', else 'for', in title case."""
    n = _c(norm)
    rules = (r"product name[:#]?([a-z0-9 ]+)", r"for product ([a-z0-9 ]+)", r"for ([a-z0-9 ]{3,30})(?U:\b)")
    found = F.trim(F.coalesce(*[_nonempty(F.regexp_extract(n, r, 1)) for r in rules]))
    for prefix in NAME_PREFIXES:
        found = F.regexp_replace(found, "^" + prefix, "")
    return F.initcap(_nonempty(F.trim(found)))


def extract_time_frame(norm: Column | str, asked_at: Column | str) -> Column:
    """struct<name, start, end> for the first relative time phrase found; end is the
    time of asking."""
    n, at = _c(norm), _c(asked_at).cast("timestamp_ntz")
    day = F.to_date(at)

    def start_of(rule: str) -> Column:
        if rule == "day_start":
            return day.cast("timestamp_ntz")
        if rule == "week_start":
            return F.trunc(day, "week").cast("timestamp_ntz")
        if rule == "month_start":
            return F.trunc(day, "month").cast("timestamp_ntz")
        if rule == "year_start":
            return F.trunc(day, "year").cast("timestamp_ntz")
        unit, amount = rule.split(":")
        if unit == "days":
            return at - F.make_interval(days=F.lit(int(amount)))
        if unit == "months":
            return F.add_months(F.trunc(day, "month"), -int(amount)).cast("timestamp_ntz")
        return F.make_date(F.year(day) - int(amount), F.lit(1), F.lit(1)).cast("timestamp_ntz")

    out = F.lit(None).cast("struct<name:string,start:timestamp_ntz,end:timestamp_ntz>")
    for phrase, rule in reversed(TIME_FRAMES):
        out = F.when(n.contains(phrase), F.struct(F.lit(phrase).alias("name"), start_of(rule).alias("start"),
                                                   at.alias("end"))).otherwise(out)
    return out


def _month_number(name: Column) -> Column:
    return F.create_map(*[x for m, num in MONTHS for x in (F.lit(m), F.lit(num))])[name]


def _last_moment(day: Column) -> Column:
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59))


def extract_date_range(norm: Column | str, asked_at: Column | str) -> Column:
    """struct<start, end> from explicit dates.

    Mentions are M/D/YYYY or M-D-YYYY (years 2000-2099, impossible dates
    skipped), covering their day, and a month name followed by a year,
    covering the month; the range runs from the first covered day at 00:00:00
    to the last at 23:59:59.  Without mentions, 'between <month> and <month>'
    spans the first month's first day to the second month's last day (years
    from each part, else the year of asking).  Else a bare year 20YY covers
    that year.  Else NULL.
    """
    n, at = _c(norm), _c(asked_at).cast("timestamp_ntz")
    num = r"(\d{1,2})[/-](\d{1,2})[/-](20\d{2})"
    days = F.filter(
        F.transform(F.arrays_zip(F.regexp_extract_all(n, F.lit(num), 1).alias("m"),
                                 F.regexp_extract_all(n, F.lit(num), 2).alias("d"),
                                 F.regexp_extract_all(n, F.lit(num), 3).alias("y")),
                    lambda e: F.try_make_timestamp_ntz(e["y"].cast("int"), e["m"].cast("int"), e["d"].cast("int"),
                                                       F.lit(0), F.lit(0), F.lit(0)).cast("date")),
        lambda d: d.isNotNull())
    mon = rf"(?U:\b)({_MONTH_ALT})\s+(20\d{{2}})"
    month_starts = F.transform(
        F.arrays_zip(F.regexp_extract_all(n, F.lit(mon), 1).alias("name"),
                     F.regexp_extract_all(n, F.lit(mon), 2).alias("y")),
        lambda e: F.make_date(e["y"].cast("int"), _month_number(e["name"]), F.lit(1)))
    firsts = F.concat(days, month_starts)
    lasts = F.concat(days, F.transform(month_starts, lambda d: F.last_day(d)))
    mentioned = F.struct(F.array_min(firsts).cast("timestamp_ntz").alias("start"),
                         _last_moment(F.array_max(lasts)).alias("end"))

    # 'between A and B': A runs to the next ' and ', B is the word after it.
    rest = F.when(F.locate("between ", n) > 0, F.substring(n, F.locate("between ", n) + 8, F.length(n)))
    cut = F.locate(" and ", rest)
    first_part = F.when(cut > 0, F.substring(rest, F.lit(1), cut))
    second_part = F.element_at(F.split(F.ltrim(F.substring(rest, cut + 5, F.length(n))), r"\s"), 1)

    def month_of(part: Column) -> Column:
        """First of the month that `part` names, in its own year or else the year of asking."""
        named = _nonempty(F.regexp_extract(part, rf"(?U:\b)({_MONTH_ALT})(?U:\b)", 1))
        year = F.coalesce(_nonempty(F.regexp_extract(part, r"20\d{2}", 0)).cast("int"), F.year(at))
        return F.make_date(year, _month_number(named), F.lit(1))

    from_month, to_month = month_of(first_part), month_of(second_part)
    span = F.struct(from_month.cast("timestamp_ntz").alias("start"), _last_moment(F.last_day(to_month)).alias("end"))
    year = _nonempty(F.regexp_extract(n, r"(?U:\b)(20\d{2})(?U:\b)", 1)).cast("int")
    whole_year = F.struct(F.make_date(year, F.lit(1), F.lit(1)).cast("timestamp_ntz").alias("start"),
                          F.make_timestamp_ntz(year, F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(59))
                          .alias("end"))
    kind = "struct<start:timestamp_ntz,end:timestamp_ntz>"
    return (F.when(F.size(firsts) > 0, mentioned.cast(kind))
            .when(from_month.isNotNull() & to_month.isNotNull(), span.cast(kind))
            .when(year.isNotNull(), whole_year.cast(kind)))


def extract_quantity(norm: Column | str) -> Column:
    """How many items are asked for: the number of the first pattern that matches;
    NULL for 0, for numbers beyond bigint and when nothing matches."""
    n = _c(norm)
    digits = F.coalesce(*[F.when(n.rlike(p), F.regexp_extract(n, p, 1)) for p in QUANTITY_PATTERNS])
    q = digits.try_cast("bigint")
    return F.when(q != 0, q)


def extract_risk_level(norm: Column | str) -> Column:
    """'high', 'medium' or 'low' from risk wording, else NULL."""
    n = _c(norm)
    return (F.when(n.contains("high risk") | n.contains("critical"), "high")
            .when(n.contains("medium risk") | n.contains("moderate"), "medium")
            .when(n.contains("low risk") | n.contains("minimal"), "low"))


def extract_report_type(norm: Column | str) -> Column:
    """'summary' when named, else 'detailed' for 'detail', else 'excel' for an
    export, else 'summary'."""
    n = F.coalesce(_c(norm), F.lit(""))
    return (F.when(n.contains("summary"), "summary")
            .when(n.contains("detail"), "detailed")
            .when(n.contains("excel") | n.contains("download") | n.contains("export"), "excel")
            .otherwise("summary"))
