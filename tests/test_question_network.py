"""Related questions, question threads and the answerer network, against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

import forumlens.jobs as jobs
from forumlens.operators.network import network_rank
from forumlens.sources.tables import read_export
from tests.conftest import data_dir


def plain_similarities(titles):
    """{id: {other: cosine}} over all pairs."""
    words = {i: Counter(w for w in re.split(r"[^0-9a-z#+_]+", (t or "").lower()) if w) for i, t in titles.items()}
    seen = Counter(w for own in words.values() for w in own)
    weights = {}
    for i, own in words.items():
        own = {w: n * math.log((len(titles) + 1) / (seen[w] + 1)) for w, n in own.items()}
        size = math.sqrt(sum(v * v for v in own.values()))
        weights[i] = {w: v / size for w, v in own.items()} if size else {}
    lists = defaultdict(list)
    for i, own in weights.items():
        for w, v in own.items():
            lists[w].append((i, v))
    out = {i: defaultdict(float) for i in titles}
    for i, own in weights.items():
        for w, v in own.items():
            for other, value in lists[w]:
                if other != i:
                    out[i][other] += v * value
    return out


def share_found(found, similarities, k=5):
    """Share of the k best partners found; every similarity must be the true one."""
    by_question = defaultdict(list)
    for r in found:
        by_question[r.question_id].append(r)
    hits = wanted = 0
    for i, others in similarities.items():
        best = sorted((s for s in others.values() if s > 1e-12), reverse=True)[:k]
        own = by_question[i]
        assert len(own) <= k and len({r.related_id for r in own}) == len(own)
        assert all(abs(r.similarity - others[r.related_id]) < 1e-9 and r.similarity > 0 for r in own)
        wanted += len(best)
        hits += sum(r.similarity >= best[-1] - 1e-9 for r in own)
    return hits / wanted


def test_network_rank_solves_its_equation(spark):
    for scale in ("sf0.01", "odd"):
        links = jobs.network.answer_links(*[read_export(spark, data_dir(scale), t) for t in ("post_answers", "post_questions")])
        check_rank(links)


def test_network_rank_of_small_networks(spark):
    rnd = random.Random(1)
    networks = [
        [(1, 2, 3)],
        [(1, 2, 1), (2, 1, 1)],
        [(i, i + 1, 1) for i in range(12)],
        [(i, (i + 1) % 5, 1) for i in range(5)] + [(7, 0, 9)],
        [(a, b, rnd.randrange(1, 5)) for a in range(20) for b in {rnd.randrange(30) for _ in range(3)} - {a}],
    ]
    for links in networks:
        check_rank(spark.createDataFrame(links, "asker long, answerer long, answers long"))
    assert network_rank(spark.createDataFrame([], "asker long, answerer long, answers long")).count() == 0


def check_rank(links):
    rows = [tuple(r) for r in links.collect()]
    users = sorted({u for a, b, _ in rows for u in (a, b)})
    given = Counter()
    for a, _, n in rows:
        given[a] += n
    standing = dict.fromkeys(users, 1 / len(users))
    for _ in range(300):
        lost = sum(s for u, s in standing.items() if not given[u])
        new = dict.fromkeys(users, 0.15 / len(users) + 0.85 * lost / len(users))
        for a, b, n in rows:
            new[b] += 0.85 * standing[a] * n / given[a]
        standing = new
    found = {r.user_id: r.standing for r in network_rank(links).collect()}
    assert found.keys() == standing.keys()
    assert all(abs(found[u] / s - 1) < 5e-4 for u, s in standing.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_threads_hold_every_answer_and_comment(spark, scale):
    tables = {t: read_export(spark, data_dir(scale), t).collect() for t in ("post_questions", "post_answers", "post_comments")}
    comments = defaultdict(dict)
    for c in tables["post_comments"]:
        comments[c.post_id][c.id] = (c.creation_date, c.id, c.user_id, c.text)
    of_post = lambda post: [c[1:] for c in sorted(comments[post].values(), key=lambda c: c[:2])]
    answers = {}
    for a in sorted(tables["post_answers"], key=lambda a: (a.score is not None, a.score or 0)):
        answers[a.id] = a
    by_question = defaultdict(list)
    for a in sorted(answers.values(), key=lambda a: (a.creation_date, a.id)):
        parent = (a.parent_id or "").strip(" ")
        if re.fullmatch("[0-9]+", parent):
            by_question[int(parent)].append(a)
    want = {
        q.id: (q.title, q.tags, of_post(q.id), [(a.id, a.owner_user_id, a.score, a.id == q.accepted_answer_id, of_post(a.id)) for a in by_question[q.id]])
        for q in tables["post_questions"]
    }
    plain = lambda items: [tuple(i) for i in items]
    records = jobs.question_threads(spark, data_dir(scale)).collect()
    found = {r.question_id: (r.title, r.tags, plain(r.comments), [(*a[:4], plain(a.comments)) for a in r.answers]) for r in records}
    assert len(records) == len(found) and found == want
