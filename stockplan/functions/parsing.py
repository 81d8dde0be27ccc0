"""Typing of sheet text: numbers and dates.

Sheets hand every cell over as text typed by people.  These expressions stay
inside the JVM (no Python UDF), so they vectorise and take part in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date formats tried in this order; the first that yields a real calendar date wins.
DATE_FORMATS = (
    "yyyy-M-d",
    "d/M/yyyy",
    "M/d/yyyy",
    "d-M-yyyy",
    "yyyy/M/d",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
    "yyyy-M-d H:m:s",
)
# English month names, for the formats that spell the month out.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december")
# Per format: the shape of text it reads, and the order of its parts that gives year, month and day.
_NUMERIC = {
    "yyyy-M-d": (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "$1-$2-$3"),
    "d/M/yyyy": (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$2-$1"),
    "M/d/yyyy": (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2"),
    "d-M-yyyy": (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "$3-$2-$1"),
    "yyyy/M/d": (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3"),
    "d.M.yyyy": (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", "$3-$2-$1"),
}
_WORDS = {
    "MMMM d, yyyy": r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$",
    "d MMMM yyyy": r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$",
}
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]$"
_WHITESPACE = " \t\n\r\x0b\x0c"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feeds)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_WHITESPACE))


def parse_decimal(col: Column | str, trimmed: bool = False) -> Column:
    """The trimmed text as decimal(38,10), NULL when it is not a plain number."""
    text = (F.col(col) if isinstance(col, str) else col) if trimmed else strip_text(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,10)"))


# Common shapes that cast directly without the wide decimal path.
PLAIN_INTEGER = r"^[+-]?[0-9]{1,18}$"
PLAIN_MONEY = r"^[+-]?[0-9]{1,15}(\.[0-9]{1,2})?$"


def _text(col: Column | str, trimmed: bool) -> Column:
    return (F.col(col) if isinstance(col, str) else col) if trimmed else strip_text(col)


def coerce_long(col: Column | str, default: int | None = 0, trimmed: bool = False) -> Column:
    """Whole units: the number truncated toward zero; unreadable text gives `default`."""
    text = _text(col, trimmed)
    whole = F.split_part(text, F.lit("."), F.lit(1))
    value = (F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))
             .when(text.rlike("[eE]"), parse_decimal(text, True).try_cast("bigint"))
             .when(text.rlike(NUMBER_PATTERN), F.when(whole.isin("", "+", "-"), 0).otherwise(whole.try_cast("bigint"))))
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def coerce_money(col: Column | str, default: int | None = 0, trimmed: bool = False) -> Column:
    """Money to the cent as decimal(18,2); unreadable text gives `default`."""
    text = _text(col, trimmed)
    value = F.when(text.rlike(PLAIN_MONEY), text.try_cast("decimal(18,2)")).otherwise(
        parse_decimal(text, True).try_cast("decimal(18,2)"))
    return value if default is None else F.coalesce(value, F.lit(default).cast("decimal(18,2)"))


def _date_from(text: Column, fmt: str) -> Column:
    """The timestamp of `text` read by `fmt`, or NULL.

    Text is only read by formats of its shape: a failed parse is costly and most
    values fit exactly one shape.  Dates in digits are put in the order year, month, day
    and cast, which takes a fraction of the time that a format's parser needs.
    """
    if fmt in _NUMERIC:
        shape, order = _NUMERIC[fmt]
        return F.when(text.rlike(shape), (text if fmt == "yyyy-M-d" else F.regexp_replace(text, shape, order))
                      .try_cast("date").cast("timestamp_ntz"))
    if fmt in _WORDS:
        # Spark fuses a projection into one method, which the JVM leaves uncompiled when it is as long as all
        # formats make it.  A projection with a lambda isn't fused but split into short methods.
        read = F.transform(F.array(text), lambda t: F.try_to_date(t, fmt).cast("timestamp_ntz"))[0]
        return F.when(text.rlike(_WORDS[fmt]), read)
    if fmt == "yyyy-M-d H:m:s":
        return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported date format {fmt!r}")


def parse_timestamp(col: Column | str, formats: tuple[str, ...] = DATE_FORMATS, trimmed: bool = False) -> Column:
    """Zone-free timestamp from the first format that fits a real calendar date, else NULL.

    Nothing here depends on the session time zone, so wall-clock times inside a
    daylight-saving gap stay as typed.  Pass `trimmed=True` for a column that is already
    trimmed (cleaning trims each text column once in its own projection).
    """
    text = F.col(col) if isinstance(col, str) else col
    text = text if trimmed else strip_text(text)
    return F.coalesce(*[_date_from(text, fmt) for fmt in formats])
