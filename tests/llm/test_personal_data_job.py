"""Personal data in whole documents against a plain version.  All names, numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from forumlens.llm import jobs

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    return {"email": True, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_counts_and_base_spans(spark, scratch):
    rnd = random.Random(10)
    parts = ["a.b@c.org", "x@y", "10.0.0.255", "10.0.0.256", "4111 1111 1111 1111", "4111 1111 1111 1112", "+49 (30) 123-4567",
             "+1 2", "汉", "é", " ", ", ", "\n", "7", "-", ".", "@", "call ", "card "]
    texts = [None, "", "a@b.co " * 3, *["".join(rnd.choices(parts, k=rnd.choice([3, 12, 40]))) for _ in range(300)]]
    texts.append("nothing to see " * 300_000 + "a.b@c.org")
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, scratch).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text or "")
            if confirmed(kind, m[0])
        ]
        base = [name for *_, name in sorted(spans)]
        row = found[i]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(r == rank for _, r, _ in spans) for rank in range(4)], text
        assert row.base_sha256 == sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(","))
