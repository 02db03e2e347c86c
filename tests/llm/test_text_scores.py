"""Quality rules, classifiers, language identification and personal data, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumlens.llm import language_id, personal_data, quality_classifier, quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "word", "é " * 40, "a b\n" * 30, "x\x0by\x1cz", "long " * 50_000, "### $$$ <b> | &", "😀 " * 25]


def texts(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_measures_equal_a_plain_count(spark):
    rnd = random.Random(1)
    rows = ODD_TEXTS + [" ".join(rnd.choice("ab") for _ in range(rnd.randrange(60))) for _ in range(40)]
    verdict = quality_rules.quality_verdict((), measures=quality_rules.MEASURES)
    found = texts(spark, rows).select("doc_id", verdict.alias("v")).orderBy("doc_id").collect()
    assert [tuple(r.v)[:5] for r in found] == [measured(t) for t in rows]


def test_rule_order_never_changes_what_is_kept(spark):
    rows = texts(spark, ODD_TEXTS + ["An ordinary line of prose with enough different words in it to pass, number %d." % i for i in range(9)])
    rows = rows.withColumn("broken", F.lit("a column with a name that the rules use"))
    rules = quality_rules.BASE_RULES + quality_rules.RULES
    kept = []
    for order in (rules, rules[::-1]):
        kept.append({r.doc_id for r in rows.where(quality_rules.quality_verdict(order)["broken"].isNull()).collect()})
    applied = quality_rules.apply_quality_rules(rows)
    assert kept[0] == kept[1] == {r.doc_id for r in applied.collect()} and applied.columns == rows.columns
    assert quality_rules.apply_quality_rules(rows.limit(0)).count() == 0


def test_rules_are_ordered_by_rejections_per_second(spark):
    slow = quality_rules.Rule("slow", lambda t: [sum(range(200_000)) < 0 for _ in range(len(t))] and t.n_words < 5)
    never = quality_rules.Rule("never", lambda t: t.n_words < 0)
    quick = quality_rules.Rule("quick", lambda t: t.n_words < 5)
    order = quality_rules.order_rules(texts(spark, ["a few", "words"] * 20), [never, slow, quick])
    assert [r.name for r in order] == ["quick", "slow", "never"]


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randrange(2, 8))) for _ in range(300)]
    rows = []
    for i in range(900):
        text = [rnd.choice(words) for _ in range(rnd.randrange(10, 60))]
        if i % 3 == 0:  # an insult made up for the test, anywhere in the text
            text[rnd.randrange(len(text))] = rnd.choice(["zonk", "blargh"])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int").cache()


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_on_texts_that_they_never_saw(spark, labelled, kind):
    fit, score = {
        "toxicity": (toxicity.fit_toxicity_model, toxicity.toxicity),
        "quality": (quality_classifier.fit_quality_classifier, quality_classifier.quality_score),
    }[kind]
    docs = labelled.drop("label")
    labels = labelled.select("doc_id", "label")
    model = fit(docs, labels.where("doc_id % 5 != 0"))
    held = labelled.where("doc_id % 5 = 0").select("label", score(docs, model).alias("score")).collect()
    ranks = sorted(held, key=lambda r: r.score)
    positives = [i for i, r in enumerate(ranks) if r.label]
    n = len(positives)
    area = (sum(positives) - n * (n - 1) / 2) / (n * (len(ranks) - n))
    assert area > (0.98 if kind == "toxicity" else 0.8)
    odd = texts(spark, ODD_TEXTS)
    scores = [r.score for r in odd.select(score(odd, model).alias("score")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert odd.limit(0).select(score(odd, model)).count() == 0


def test_word_pairs_count_every_different_word_before_them(spark):
    rows = [(f"w{i} so it", i % 2) for i in range(200)] * 2 + [("so it", 1), ("so it so it", 1)]
    pairs = toxicity._counted_pairs(spark.createDataFrame(rows, "text string, label int"))
    most = pairs.groupBy("label").agg(F.max("n")).collect()
    # In class 1 a text's start and "it" stand before the pair too.
    assert {tuple(r) for r in most} == {(0, 100), (1, 102)}


def test_classifiers_without_labels_are_undecided(spark, labelled):
    none = labelled.select("doc_id", "label").limit(0)
    docs = labelled.drop("label")
    for fit, score in (
        (toxicity.fit_toxicity_model, toxicity.toxicity),
        (quality_classifier.fit_quality_classifier, quality_classifier.quality_score),
    ):
        assert {r[0] for r in docs.select(score(docs, fit(docs, none))).collect()} == {0.5}


def test_languages(spark):
    rnd = random.Random(3)
    sound = {"xa": "aeklmn", "xb": "iouprst", "xc": "äöüßghz"}
    word = lambda lang: "".join(rnd.choice(sound[lang]) for _ in range(rnd.randrange(2, 7)))
    rows = [(i, " ".join(word(lang) for _ in range(20)), lang) for i, lang in enumerate(list(sound) * 40)]
    docs = spark.createDataFrame([*rows, (None, None, "xa"), (500, "no language", None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs)
    assert model.languages == ["xa", "xb", "xc"]
    fresh = [(lang, " ".join(word(lang) for _ in range(9))) for lang in sound]
    fresh += [("und", t) for t in (None, "", "12 ½ ² --", "😀")]
    found = spark.createDataFrame(fresh, "want string, text string")
    found = found.select("want", language_id.language(found, model).alias("f")).collect()
    assert [r.f.lang for r in found] == [r.want for r in found]
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = language_id.fit_language_model(docs.limit(0))
    assert {r[0].lang for r in docs.select(language_id.language(docs, nothing)).collect()} == {"und"}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((match.start(), rank, match.end()))
    return sorted(found)


def test_personal_data_equals_plain_regular_expressions(spark):
    rnd = random.Random(4)  # all addresses and numbers here are made up for the test
    pieces = ["a@b.c", "_d@e.f", "x%y@z", "1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 20 7946 0958", " ", "é", "😀", "@", "."]
    rows = [None, "", "a@b.c " * 3_000, "7" * 3_000] + ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(12))) for _ in range(300)]
    spans = personal_data.personal_data(F.col("text"))
    found = texts(spark, rows).select("doc_id", F.filter(spans, lambda s: s["rank"] < 4).alias("s")).orderBy("doc_id").collect()
    assert [[(s.start, s.rank, s.end) for s in r.s] for r in found] == [plain_spans(t) for t in rows]


def test_checksums_and_context_confirm_further_kinds(spark):
    rows = {  # numbers made up for the test or published as examples
        "pay to DE89 3704 0044 0532 0130 00 today": "iban:7:34",
        "pay to DE88 3704 0044 0532 0130 00 today": "",
        "call 555-123-4567": "local_phone:5:17",
        "part 555-123-4567": "",
        "SSN 123-45-6789": "national_id:4:15",
        "lot 123-45-6789": "",
    }
    found = texts(spark, rows).select("text", personal_data.spans_text(personal_data.personal_data(F.col("text")))).collect()
    assert {r[0]: r[1] for r in found} == rows


def test_context_reaches_over_other_numbers_and_numbers_end_sentences(spark):
    rows = {  # numbers made up for the test
        "Phone: 555-123-4567, 555-765-4321": "local_phone:7:19,local_phone:21:33",
        "555-123-4567, 555-765-4321 (mobile)": "local_phone:0:12,local_phone:14:26",
        "SSN 123-45-6789, 123-45-6780": "national_id:4:15,national_id:17:28",
        "call 555-123-4567.": "local_phone:5:17",
        "call 555-123-4567.8": "",
        "Phone: 555-123-4567" + " " * 40 + "555-765-4321": "local_phone:7:19",
    }
    found = texts(spark, rows).select("text", personal_data.spans_text(personal_data.personal_data(F.col("text")))).collect()
    assert {r[0]: r[1] for r in found} == rows


def test_redaction_leaves_nothing_of_overlapping_spans(spark):
    rows = ["ring +44 20 10.20.30.40 now", "é a@b.c", "none", ""]  # made up for the test
    spans = personal_data.personal_data(F.col("text"))
    found = texts(spark, rows).select(personal_data.redact(F.col("text"), spans)).collect()
    assert [r[0] for r in found] == ["ring [REDACTED] now", "é [REDACTED]", "none", ""]
