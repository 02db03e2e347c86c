"""Tag communities, answerer circles and question search against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import forumlens.jobs as jobs
from forumlens.operators import circles
from forumlens.operators.circles import answerer_circles
from forumlens.operators.communities import communities
from forumlens.operators.network import answer_links
from forumlens.operators.search import build_index, search
from forumlens.sources.tables import read_export
from tests.conftest import data_dir


def quality(links, community):
    """Modularity of a division; ``links`` is {(a, b): weight} in both directions."""
    everything = sum(links.values())
    inside, total = Counter(), Counter()
    for (a, b), weight in links.items():
        total[community[a]] += weight
        inside[community[a]] += weight * (community[a] == community[b])
    return sum(inside[c] / everything - (total[c] / everything) ** 2 for c in total)


def settled(links, seed):
    """A division that no move of one member improves, found one move at a time from random communities."""
    rnd = random.Random(seed)
    near = defaultdict(dict)
    for (a, b), weight in links.items():
        near[a][b] = weight
    everything, degree = sum(links.values()), {a: sum(n.values()) for a, n in near.items()}
    community = {a: rnd.randrange(12) for a in near}
    total = Counter()
    for a in near:
        total[community[a]] += degree[a]
    moved = True
    while moved:
        moved = False
        for a in rnd.sample(sorted(near), len(near)):
            total[community[a]] -= degree[a]
            to = Counter({community[a]: 0})
            for b, weight in near[a].items():
                to[community[b]] += weight * (a != b)
            value = {c: w - degree[a] * total[c] / everything for c, w in to.items()}
            best = max(value, key=value.get)
            if value[best] > value[community[a]] + 1e-9:
                community[a], moved = best, True
            total[community[a]] += degree[a]
    return community


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_tag_communities_are_nearly_as_good_as_any_known(spark, scale):
    links = {(r.tag, r.related_tag): r.questions for r in jobs.related_tags(spark, data_dir(scale)).collect()}
    rows = jobs.tag_communities(spark, data_dir(scale)).collect()
    community = {r.tag: r.community for r in rows}
    assert len(rows) == len(community) and set(community) == {a for a, _ in links}
    members = defaultdict(list)
    for r in rows:
        members[r.community].append(r.tag)
    assert all(c == min(m) for c, m in members.items()) and all(r.size == len(members[r.community]) for r in rows)
    best = max(quality(links, settled(links, seed)) for seed in range(40))
    assert quality(links, community) >= 0.9 * best


def test_separate_groups_are_communities(spark):
    groups = ["abcd", "efg", "hi"]
    links = [(a, b, 5) for g in groups for a in g for b in g if a != b] + [("a", "e", 1), ("e", "a", 1)]
    found = communities(spark.createDataFrame(links, "member string, other string, weight long")).collect()
    assert {(r.member, r.community, r.size) for r in found} == {(m, g[0], len(g)) for g in groups for m in g}
    assert communities(spark.createDataFrame([], "member string, other string, weight long")).collect() == []


def plain_circles(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    triangles = {a: sum(c in near[b] for b, c in combinations(n, 2)) for a, n in near.items()}
    core, left, k = {}, {a: set(n) for a, n in near.items()}, 1
    while left:
        weak = [a for a, n in left.items() if len(n) <= k]
        for a in weak:
            core[a] = k
            for b in left.pop(a):
                left.get(b, set()).discard(a)
        k += not weak
    return {(a, len(near[a]), triangles[a], core[a]) for a in near}


def test_circles_of_any_shape(spark):
    rnd = random.Random(7)
    pairs = [(0, i) for i in range(1, 200)]  # one user knows everybody
    pairs += [(i, i + 1) for i in range(300, 330)]  # a chain
    pairs += list(combinations(range(50, 62), 2))  # everybody knows everybody
    pairs += [tuple(rnd.sample(range(1, 120), 2)) for _ in range(400)]
    both_ways = pairs + [(b, a) for a, b in pairs[::5]]
    found = answerer_circles(spark.createDataFrame(both_ways, "asker long, answerer long")).collect()
    assert {tuple(r) for r in found} == plain_circles(pairs) and len(found) == len({u for p in pairs for u in p})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_circles_of_answerers(spark, scale):
    answers, questions = [read_export(spark, data_dir(scale), t) for t in ("post_answers", "post_questions")]
    pairs = [(r.asker, r.answerer) for r in answer_links(answers, questions).collect()]
    assert {tuple(r) for r in jobs.answerer_circles(spark, data_dir(scale)).collect()} == plain_circles(pairs)


def matches(documents, words, phrase):
    """(score, id) of every document with the phrase, best first."""
    mean = sum(map(len, documents.values())) / len(documents)
    counts = {i: Counter(d) for i, d in documents.items()}
    rarity = {}
    for w in set(words):
        df = sum(w in c for c in counts.values())
        rarity[w] = math.log(1 + (len(documents) - df + 0.5) / (df + 0.5))
    found = []
    for i, d in documents.items():
        if any(d[p : p + len(phrase)] == phrase for p in range(len(d))):
            score = sum(r * 2.2 * counts[i][w] / (counts[i][w] + 0.3 + 0.9 * len(d) / mean) for w, r in rarity.items())
            found.append((score, i))
    return sorted(found, key=lambda m: (-m[0], m[1]))


def test_phrases_of_any_length_and_ranking(spark, scratch):
    rnd = random.Random(8)
    documents = {i: rnd.choices("abcde", [9, 5, 3, 2, 1], k=rnd.choice([0, 1, 3, 20, 60])) for i in range(120)}
    searches = [(k, rnd.choices("abcdex", k=4), rnd.choices("abcde", k=n)) for k, n in enumerate([1, 1, 2, 2, 3, 3, 4])]
    searches += [(90, ["a"], ["x"]), (91, [], ["a", "a"]), (92, ["a", "a", "b"], ["a", "b"])]
    build_index(spark.createDataFrame(list(documents.items()), "question_id long, tokens array<string>"), f"{scratch}/index")
    table = spark.createDataFrame(searches, "key int, words array<string>, phrase array<string>")
    found = defaultdict(list)
    for r in search(spark, f"{scratch}/index", table, k=200).orderBy("key", "rank").collect():
        found[r.key].append((r.score, r.question_id))
    for key, words, phrase in searches:
        expected = matches(documents, words, phrase)
        assert sorted(i for _, i in found[key]) == sorted(i for _, i in expected)
        assert [s for s, _ in found[key]] == pytest.approx([s for s, _ in expected])


def test_index_reads_every_text_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def tokens(i):
        read.add(1)
        return ["a", "b", "a"][: i % 4]

    build_index(spark.range(40).select(F.col("id").alias("question_id"), tokens("id").alias("tokens")), scratch)
    assert read.value == 40
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/size").collect()] == [(40, 1.5)]


def test_circles_broadcast_no_users(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, name)

    keep = circles.stored
    monkeypatch.setattr(circles, "stored", stored)
    found = answerer_circles(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "asker long, answerer long")).collect()
    assert {tuple(r) for r in found} == {(1, 2, 1, 2), (2, 2, 1, 2), (3, 3, 1, 2), (4, 1, 0, 1)}
    assert len(plans) > 1 and not any("BroadcastHashJoin" in plan for plan in plans)
