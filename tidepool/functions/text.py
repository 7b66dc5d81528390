"""Column expressions for text fields: years, tokens, hashtags, log times.

All are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of a message: comma, full stop, or a run of the six ASCII
# whitespace characters space, tab, line feed, vertical tab, form feed and
# carriage return (a no-break space is not one).
TOKEN_SEPARATORS = r"[ \t\n\x0B\f\r,.]+"

HASHTAG_PREFIX = "#"

# A log time must look exactly like 2026-03-02 18:00:05.
LOG_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digits(c: Column | str) -> Column:
    """First run of ASCII digits as text; '' when there is none, null for null input."""
    return F.regexp_extract(_col(c), r"[0-9]+", 0)


def tokens(c: Column | str) -> Column:
    """Array of the text's tokens between separators (empty tokens included)."""
    return F.split(_col(c), TOKEN_SEPARATORS)


def hashtags(c: Column | str, prefix: str = HASHTAG_PREFIX) -> Column:
    """Array of the tokens that start with ``prefix``, in text order, kept whole."""
    return F.filter(tokens(c), lambda t: t.startswith(prefix))


def last_field(c: Column | str, sep: str = ",") -> Column:
    """Last ``sep``-separated field after dropping trailing separators (whole text if none)."""
    trimmed = F.regexp_replace(_col(c), F.lit(f"(?:{_quote(sep)})+\\z"), F.lit(""))
    return F.substring_index(trimmed, sep, -1)


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def parse_log_time(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse in the session time zone; null when invalid.

    Jobs pin the session to UTC, so the result is the UTC instant written.
    """
    field = _col(c)
    parsed = F.try_to_timestamp(field, F.lit(LOG_TIME_FORMAT))
    return F.when(field.rlike(LOG_TIME_PATTERN), parsed)


def parse_report_time(c: Column | str) -> Column:
    """Time written as 2013-05-01T14:22:00.000Z or 5/1/2013 2:22:00 PM, in the session time zone; else null."""
    field = _col(c)
    digits = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
    month_first = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M\z"
    return F.when(
        field.rlike(digits), F.try_to_timestamp(field, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    ).when(field.rlike(month_first), F.try_to_timestamp(field, F.lit("M/d/yyyy h:mm:ss a")))


def millis_between(earlier: Column | str, later: Column | str) -> Column:
    """Signed 64-bit difference of two timestamps in milliseconds."""
    return F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))
