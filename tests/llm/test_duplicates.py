"""Near-duplicates, repeated passages, benchmark leaks, archives and the source mix, against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forumlens.llm import decontamination, graph, repeated_passages, simhash_dedup, source_mixing, warc


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def components(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= (name[a], name[b]) != (low, low)
            name[a] = name[b] = low
    return name


def test_components_of_chains_stars_and_rings(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    rnd.shuffle(links)
    found = {r.node: r.component for r in graph.connected_components(table(spark, links, "a long, b long")).collect()}
    assert found == components({n for link in links for n in link}, links)


def simhash(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), seed=42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    rows = [None, "", "One", "one TWO", "a\tb\n c  a b c", "É é x y", "w " * 20_000]
    found = table(spark, list(enumerate(rows))).select("doc_id", simhash_dedup.fingerprint().alias("f")).orderBy("doc_id").collect()
    assert [r.f % (1 << 64) for r in found] == [simhash(t) for t in rows]


@pytest.mark.parametrize("shard_rows", [20_000, 40])
def test_every_link_within_reach_is_found(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(simhash_dedup, "LEAF_ROWS", 16)
    rnd = random.Random(2)
    points = {rnd.getrandbits(64) for _ in range(150)}
    for p in list(points)[:60]:
        for _ in range(6):
            p ^= 1 << rnd.randrange(64)
            points.add(p)
    points = sorted(points)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = [(signed(a), signed(b)) for i, a in enumerate(points) for b in points[:i] if (a ^ b).bit_count() <= 2]
    groups = simhash_dedup.fingerprint_groups(table(spark, [(signed(p),) for p in points], "fingerprint long"))
    found = {r.fingerprint: r.component for r in groups.collect()}
    assert found == components({n for link in links for n in link}, links)


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text, 1), (1, text, 2), (1, text, 2), (None, text, 3), (4, "something else altogether here", 4), (5, None, 5), (None, "", 6)]
    docs = table(spark, rows, "doc_id long, text string, place int")
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.place for r in kept.collect()) == [2, 4, 5]
    assert simhash_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("max_segments", [20_000, 1])
def test_repeated_passages_equal_a_count_of_all_windows(spark, max_segments):
    rnd = random.Random(3)
    stock = ["".join(rnd.choice("ab é") for _ in range(300)) for _ in range(3)]
    rows = [None, "", "a" * 150, "xyz" * 40, "short"]
    for _ in range(50):
        cuts = [(rnd.choice(stock), rnd.randrange(250), rnd.randrange(10, 90)) for _ in range(rnd.randrange(1, 7))]
        rows.append("".join(s[a : a + n] for s, a, n in cuts))
    rows += rows[8:11]
    cut = repeated_passages.remove_repeated_passages(table(spark, list(enumerate(rows))), 40, max_segments)
    names = [F.col(f"cut.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    assert [tuple(r)[1:] for r in cut.select("doc.doc_id", *names).orderBy("doc_id").collect()] == without_repeats(rows, 40)


def test_crowded_anchors_are_never_gathered(spark, monkeypatch):
    by_suffix_array = repeated_passages._repeats_by_suffix_array

    def guarded(length):
        scan = by_suffix_array(length)

        def check(batches):
            for batch in batches:
                assert max(map(len, batch["segments"].to_pylist()), default=0) <= 5
                yield from scan([batch])

        return check

    monkeypatch.setattr(repeated_passages, "_repeats_by_suffix_array", guarded)
    # Every anchor has the mark of another one.
    marks = np.full((1 << repeated_passages.MARK_BITS) // 8, 255, dtype=np.uint8)
    monkeypatch.setattr(repeated_passages, "_marks", lambda anchors: marks)
    rnd = random.Random(7)
    noise = lambda: "".join(rnd.choice("abcdefgh") for _ in range(60))
    common, rare = noise(), noise()
    rows = [noise() + common + noise() for _ in range(30)] + [noise() + rare + noise() for _ in range(3)]
    cut = repeated_passages.remove_repeated_passages(table(spark, list(enumerate(rows))), 40, 5)
    names = [F.col(f"cut.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    assert [tuple(r)[1:] for r in cut.select("doc.doc_id", *names).orderBy("doc_id").collect()] == without_repeats(rows, 40)


def test_benchmark_items_are_found_as_they_are_and_edited(spark):
    rnd = random.Random(4)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(4)) for _ in range(500)]
    prose = lambda n: [rnd.choice(words) for _ in range(n)]
    items = [prose(rnd.randrange(12, 50)) for _ in range(20)]
    docs, want = [(-1, None), (-2, ""), (-3, "two words")], {(-3, 99)}
    for i, item in enumerate(items):
        for edits in (0, len(item) // 5, len(item) // 2):
            copy = list(item)
            for at in rnd.sample(range(len(copy)), edits):
                copy[at] = "changed"
            docs.append((len(docs), " ".join(prose(60) + [copy[0].upper() + ","] + copy[1:] + prose(60))))
            if edits <= len(item) // 5:
                want.add((docs[-1][0], i))
    benchmark = table(spark, [(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "two words")], "item_id long, text string")
    docs = table(spark, docs)
    found = decontamination.contaminated_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in want}
    assert decontamination.contaminated_passages(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated_passages(docs.limit(0), benchmark).count() == 0


def test_items_in_any_script_of_any_length_and_without_an_id(spark):
    items = [
        (1, "水的沸点是多少度？在海平面上是一百度。"),
        (2, "Photosynthesis"),
        (3, "blue whale"),
        (None, "which planet has the most moons"),
        (5, "。！ ..."),
        (6, "BLUE, whale!"),
        (7, "東京"),
        (8, "who wrote “the old sea” and why"),
    ]
    docs = {
        "他问：水的沸点是多少度？在海平面上是一百度。然后走了": {1},
        "他问水的沸点是多少度,在海平面上是九十度然后走了": {1},  # one character changed
        "水在海平面上": set(),
        "on photosynthesis, and photosynthesis again": {2},
        "photosynthesise": set(),
        "a blue whale; a whale, blue": {3, 6},
        "a whale that is blue": set(),
        "say which planet has the most moons now": {None},
        "私は東京、京都に行く": {7},
        "東の京": set(),
        'tell who wrote "the old sea" and why': {8},
        "。！ ...": set(),
    }
    benchmark = table(spark, items, "item_id long, text string")
    docs_table = table(spark, list(enumerate(docs)))
    found = decontamination.contaminated_passages(docs_table, benchmark).collect()
    want = {(i, item) for i, own in enumerate(docs.values()) for item in own}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs_table, benchmark).collect()}
    assert kept == {i for i, own in enumerate(docs.values()) if not own}


def test_merging_sorted_runs():
    rnd = random.Random(5)
    for count in range(12):
        runs = [sorted(rnd.randrange(9) for _ in range(rnd.randrange(6))) for _ in range(count)]
        assert [runs[r][p] for r, p in warc.merge_sorted_runs(runs)] == sorted(sum(runs, []))


def test_archives_give_back_every_page(spark, scratch):
    border = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"  # a page that quotes an archive, made up for the test
    same = "é" * 60
    pages = [(5, "http://b.org/1", same), (2, "http://b.org/1", same), (9, None, same), (2, "http://b.org/1", same), (None, "u", same)]
    pages += [(3, "https://www.a.org/x#y", border * 3), (4, "a b\r\nc", "short"), (6, "http://a.org/", "short"), (7, "http://a.org/", None)]
    df = table(spark, pages, "page_id long, url string, html string")
    warc.write_archives(df, scratch, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    records = warc.read_archives(spark, scratch)
    got = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records.collect())
    want = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        again = html == same and page not in (2, None)
        want[(page, "revisit" if again else "response", 2 if again else None, len(data), hashlib.sha256(data).hexdigest())] += 1
    assert got == want
    index = warc.capture_index(records).collect()
    assert len(index) == len(pages)
    order = [(r.url_key, r.captured) for r in index]
    assert order == sorted(order) and order[-1][0] == "org,b)/1"


def test_capture_times_are_utc_in_any_time_zone(spark, scratch):
    # The second and third fall into the hour that New York's clocks repeat in November 2024.
    seconds = [0, 1_730_611_800, 1_730_615_400, 1_710_054_000]
    pages = table(spark, [(s, "http://a.org/", "page") for s in seconds], "page_id long, url string, html string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_archives(pages, scratch, F.timestamp_seconds("page_id"))
        records = warc.read_archives(spark, scratch).select("page_id", F.unix_seconds("captured").alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(r.at for r in records) == sorted(seconds) and all(r.at == r.page_id for r in records)
    assert "WARC-Date: 2024-11-03T05:30:00Z" in "".join(r.value for r in spark.read.text(scratch).collect())


def test_mix_meets_its_targets(spark):
    rnd = random.Random(6)
    sizes = {"a": 40, "b": 4, None: 9, "": 3, "c": 0}  # documents per source
    rows = [(i, s, "w " * rnd.randrange(200)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(1, "a", None), (0, *rows[0][1:])]
    docs = table(spark, rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    mixed = source_mixing.words_taken(docs, docs.columns, block_words=16).collect()
    assert len(mixed) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in mixed)

    total = defaultdict(int)
    for r in mixed:
        total[r.source] += r.size
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in full)
        level = left / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in total if s not in full and 3 * total[s] < level * weight[s]}
        if not more:
            break
        full |= more
    for source in total:
        target = min(3 * total[source], level * weight[source])
        own = [r for r in mixed if r.source == source]
        assert all(abs(r.target - target) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert source_mixing.words_taken(docs.limit(0), docs.columns).count() == 0


def test_every_stretch_of_the_mix_is_close_to_the_weights(spark):
    streams = table(spark, [(0, "=a", 6_000, 0), (1, "=b", 3_000, 0)], "row long, key string, size long, begin long")
    targets = table(spark, [("=a", 6_000, 6_000.0), ("=b", 3_000, 3_000.0)], "key string, source_size long, target double")
    slots = sorted((r.slot, r.key) for r in source_mixing.mixing_schedule(streams, targets, 10).collect())
    for start in range(0, 800, 50):
        assert abs(sum(k == "=a" for _, k in slots[start : start + 60]) - 40) <= 3


def test_the_mix_holds_the_scheduled_texts_in_order(spark):
    rnd = random.Random(8)
    text = lambda: "".join(rnd.choice(["w", "é", "語", " ", " ", "\n"]) for _ in range(rnd.randrange(300)))
    rows = [(i, "ab"[i % 10 == 0], text()) for i in range(60)] + [(60, "a", None), (61, "b", " ")]
    docs = table(spark, rows, "doc_id long, source string, text string")
    mix = source_mixing.mix_sources(docs, block_words=16)
    assert mix.columns == ["slot", "place", "first_word", "words", *docs.columns]
    mix = mix.collect()
    assert [(r.slot, r.place) for r in mix] == sorted((r.slot, r.place) for r in mix)
    words = lambda t: (t or "").split()
    texts = {i: t for i, _, t in rows}
    assert all(words(r.text) == words(texts[r.doc_id])[r.first_word : r.first_word + r.words] for r in mix)
    taken = {r.doc_id: r.taken for r in source_mixing.words_taken(docs, ["doc_id"], block_words=16).collect()}
    found = Counter()
    for r in mix:
        found[r.doc_id] += len(words(r.text))
    assert taken == {i: found[i] for i in texts} and 0 in {taken[i] for i in texts if words(texts[i])}
    # "b" is repeated whole, so its pieces give its texts back, with all whitespace.
    for i in range(0, 60, 10):
        assert "".join(r.text for r in sorted((r for r in mix if r.doc_id == i), key=lambda r: r.place)) == texts[i] * 3
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
