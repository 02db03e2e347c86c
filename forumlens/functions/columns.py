"""Small column expressions used across the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_question_id(col: Column | str) -> Column:
    """The question id named by a textual parent id, or NULL.

    Blanks at both ends are removed; what is left must be a string of
    decimal digits.  Empty, NULL, ``n/a`` and out-of-range values name no
    question.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def percent(part: Column | str, whole: Column | str, truncate: bool = False) -> Column:
    """``100 * part / whole``: a double, or truncated to a whole number.

    A zero or NULL ``whole`` gives NULL rather than an error.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    if truncate:
        return F.floor(F.try_divide(p * 100, w)).cast("bigint")
    return F.try_divide(p.cast("double") * 100, w.cast("double"))


def keyed_bucket(key: Column | str, seed: int = 100, buckets: int = 100) -> Column:
    """Repeatable bucket of a key: md5 of ``'<seed>:<key>'``, first 8 hex digits, mod ``buckets``.

    The bucket depends only on the key, never on partitioning or row order.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_day(ts), "month")
