"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, other_rows) -> None:
    a, b = rows_of(spark_rows), rows_of(other_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(b.values())}; only ours {only_a}; only expected {only_b}"
        )
