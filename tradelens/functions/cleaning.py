"""Column expressions for cleaning raw text and numbers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around labels and date texts: every character that
# Python's str.isspace() accepts (all lie below U+3001): tab, line feed,
# vertical tab, form feed, carriage return, 0x1C-0x1F, space, next line,
# no-break space and the other Unicode space separators.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Date texts accepted in the trade log: a date, or a date and time with an
# optional fraction of a second.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (no regex)."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_label(col: Column) -> Column:
    """Strip surrounding white space and upper-case; other text is kept."""
    return F.upper(strip_whitespace(col))


def is_missing_number(col: Column) -> Column:
    """True for null or NaN."""
    return col.isNull() | F.isnan(col)


def is_positive(col: Column) -> Column:
    """True only for a number above zero; null and NaN are not positive.

    Spark orders NaN above every number, so the NaN test is explicit.
    """
    return col.isNotNull() & (col > 0) & ~F.isnan(col)


def is_blank_text(col: Column) -> Column:
    """True for null text or text holding only white space."""
    return col.isNull() | (F.length(strip_whitespace(col)) == 0)


def parse_time_text(col: Column) -> Column:
    """Parse a trade-log date text into a naive timestamp.

    Accepts ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss[.fraction]`` naming a
    real calendar time. Digits below the microsecond are dropped, never
    rounded. Anything else, blank text included, gives null.
    """
    # A matching text's first 26 characters hold at most six fraction digits,
    # so cutting there drops sub-microsecond digits without rounding.
    return F.when(col.rlike(DATE_TEXT_PATTERN),
                  F.substring(col, 1, 26).try_cast("timestamp_ntz"))


def is_bad_time_text(col: Column) -> Column:
    """True when a date text is neither blank nor a parseable time."""
    return (F.when(col.rlike(DATE_TEXT_PATTERN),
                   F.substring(col, 1, 26).try_cast("timestamp_ntz").isNull())
            .otherwise(~is_blank_text(col)))


def nan_to_null(col: Column) -> Column:
    """Map NaN to null, keeping other values."""
    return F.when(~F.isnan(col), col)


def whole_second(col: Column) -> Column:
    """A naive timestamp cut to the whole second, without any time zone.

    ``date_trunc`` would read a naive time in the session's zone, which
    shifts times that fall in a daylight-saving gap; rebuilding from the
    fields keeps the wall-clock value whatever the session zone.
    """
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.minute(col), F.second(col))
