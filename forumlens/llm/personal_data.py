"""Personal data: where it stands in a text, and the text without it.

Regular expressions propose spans.  Checks confirm them: Luhn's for card numbers,
the remainder by 97 for bank accounts, ranges for the rest.  Words near a span, such
as "tel" or "account", raise its score.  Kinds whose form alone proves little
(``local_phone``, ``national_id``) count only with such a word.

Everything is built from Spark's own column functions.  A pattern's matches run from
left to right without overlap; spans of different kinds may overlap.  Positions are
code points from 0, the end exclusive.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5
PLACEHOLDER = "[REDACTED]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))


def _is_iban(match: Column) -> Column:
    """Four leading characters moved to the end and letters read as 10 to 35, the remainder by 97 is 1."""
    bare = F.replace(match, F.lit(" "))
    turned = F.split(F.concat(F.substr(bare, F.lit(5)), F.left(bare, F.lit(4))), "")
    value = F.transform(turned, lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    remainder = F.aggregate(value, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(bare).between(15, 34) & (remainder == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``score`` is that of a confirmed match without any of ``context`` near it."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# Possessive quantifiers (++) match the same text as plain ones here, but never try a long run again.
_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind(
        "email",
        # A run that follows a match begins anew; within a run only its first character can begin a match.
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        1.0,
        "mail|contact",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        0.6,
        "ip|host|server|address",
    ),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card, 0.7, "card|visa|credit|payment"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.7,
        "tel|phone|call|mobile|fax",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        0.9,
        "iban|account|bank",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-]|\.[0-9])",
        lambda m: F.lit(True),
        0.3,
        "tel|phone|call|mobile|fax",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|national id",
    ),
)
BASE_KINDS = tuple(k.name for k in KINDS[:4])

_SPANS = "array<struct<start: int, rank: int, end: int, score: double>>"
_BLOCK = 256
_NEIGHBOURS = CONTEXT_CHARS // 2  # matches that can lie within the context, as each has at least two characters


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` over the array from the left, every intermediate result kept."""

    def add(so_far: Column, value: Column) -> Column:
        return _let(
            step(so_far["last"], value),
            lambda now: F.struct(now.alias("last"), F.concat(so_far["all"], F.array(now)).alias("all")),
        )

    return F.aggregate(values, F.struct(start.alias("last"), F.slice(F.array(start), 1, 0).alias("all")), add)["all"]


def running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Like ``_running`` for an associative ``step``, in blocks, as growing an array copies it each time."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
        lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)),
    )

    def joined(blocks: Column) -> Column:
        ends = _running(F.transform(blocks, lambda b: F.aggregate(b, start, step)), start, step)
        begins = F.concat(F.array(start), ends)
        return _let(begins, lambda at: F.flatten(F.transform(blocks, lambda b, i: _running(b, at[i], step))))

    return F.when(F.size(values) == 0, F.slice(F.array(start), 1, 0)).otherwise(_let(blocks, joined))


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind.  Positions follow from the lengths of matches and of the text between them."""
    pattern = F.lit(kind.pattern)

    def located(found: Column) -> Column:
        return _let(F.split(text, kind.pattern, -1), lambda gaps: _let(
            running(
                F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.length(m) + F.length(g)),
                F.lit(0),
                lambda a, b: a + b,
            ),
            lambda ends: F.transform(found, lambda m, i: F.struct(
                (ends[i] - F.length(m)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
                F.when(kind.confirm(m), score(found, gaps, i)).otherwise(0.0).alias("score"),
            )),
        ))

    def score(found: Column, gaps: Column, i: Column) -> Column:
        first = F.greatest(i - _NEIGHBOURS, F.lit(0))
        earlier = F.zip_with(
            F.slice(gaps, first + 1, i - first),
            F.slice(found, first + 1, i - first),
            lambda g, m: F.concat(F.right(g, F.lit(CONTEXT_CHARS)), m),
        )
        later = F.zip_with(
            F.slice(found, i + 2, F.lit(_NEIGHBOURS)),
            F.slice(gaps, i + 3, F.lit(_NEIGHBOURS)),
            lambda m, g: F.concat(m, F.left(g, F.lit(CONTEXT_CHARS))),
        )
        before = F.right(F.concat(F.array_join(earlier, ""), gaps[i]), F.lit(CONTEXT_CHARS))
        after = F.left(F.concat(gaps[i + 1], F.array_join(later, "")), F.lit(CONTEXT_CHARS))
        near = F.concat_ws(" ", before, after)
        bonus = F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.least(F.lit(kind.score) + bonus, F.lit(1.0))

    kept = lambda spans: F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)
    return _let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda found: F.when(F.size(found) == 0, F.array().cast(_SPANS)).otherwise(kept(located(found))),
    )


def personal_data(text: Column) -> Column:
    """array<struct<start, rank, end, score>>: spans by start, then kind; ``rank`` is the kind's place in ``KINDS``."""
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(whole, i, kind) for i, kind in enumerate(KINDS)]))


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each stretch covered by ``spans`` (sorted by start) replaced by ``PLACEHOLDER``."""

    def rebuilt(parts: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            begin = F.when(i == 0, F.lit(0)).otherwise(parts["covered"][F.greatest(i - 1, F.lit(0))])
            between = F.slice(parts["chars"], begin + 1, F.greatest(span["start"] - begin, F.lit(0)))
            mark = F.when((i == 0) | (span["start"] >= begin), F.lit(PLACEHOLDER)).otherwise("")
            return F.concat(F.array_join(between, ""), mark)

        end = F.element_at(parts["covered"], -1)
        rest = F.slice(parts["chars"], end + 1, F.greatest(F.size(parts["chars"]) - end, F.lit(0)))
        return F.concat(F.array_join(F.transform(parts["spans"], piece), ""), F.array_join(rest, ""))

    covered = running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
    parts = F.struct(spans.alias("spans"), covered.alias("covered"), F.split(text, "").alias("chars"))
    return F.when(F.size(spans) > 0, _let(parts, rebuilt)).otherwise(text)
