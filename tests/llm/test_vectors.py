"""Vector codes and clusters against plain versions that compare everything with everything."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from forumlens.llm import jobs
from forumlens.llm.centroid_clusters import CentroidTree
from forumlens.llm.vector_codes import FAR, followed, ranked
from forumlens.llm.vectors import squared_distances


def nearest(vector, points):
    return min((sum((a - b) ** 2 for a, b in zip(vector, p)), k) for k, p in enumerate(points))


def moved(vectors, points, rounds):
    """``points`` after so many rounds of k-means in whole numbers."""
    for _ in range(rounds):
        own = defaultdict(list)
        for v in vectors:
            own[nearest(v, points)[1]].append(v)
        points = [[sum(c) // len(own[k]) for c in zip(*own[k])] if k in own else p for k, p in enumerate(points)]
    return points


def digest(numbers):
    return sha256(",".join(map(str, numbers)).encode()).hexdigest()


def made_up_vectors(n, seed, width=64):
    """Clustered vectors for the test, with copies, ties and unusable ones between them."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 0.1) for _ in range(width)] for _ in range(12)]
    rows = []
    for i in range(n):
        vector = [c + rnd.gauss(0, 0.03) for c in rnd.choice(centres)]
        if i % 7 == 0:  # coarse values, so that distances tie
            vector = [rnd.choice([-0.25, 0.0, 0.25]) for _ in range(width)]
        if i % 11 == 0 and rows:
            vector = rows[rnd.randrange(len(rows))][1]
        rows.append((i * 3, vector, rnd.choice([None, 1, 1, 2])))
    odd = [None, [], [None] * width, [nan] + [0.0] * (width - 1), [0.1] * (width - 1) + [-inf]]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    rnd.shuffle(rows)
    return rows


def exported(spark, scratch, rows):
    # A column with a name that the results use as well.
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, cluster string")
    table.repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    return table


def usable(table, width=64):
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    return sorted((r for r in rows if r[1] and len(r[1]) == width and all(x is not None and isfinite(x) for x in r[1])), key=lambda r: r[0])


@pytest.mark.parametrize("n", [400, 9])
def test_clusters(spark, scratch, n):
    rows = usable(exported(spark, scratch, made_up_vectors(n, 1)))
    vectors = {i: [floor(256 * x) for x in v] for i, v, _ in rows}
    first = sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:40]
    points = moved(vectors.values(), [vectors[i] for i in first], 5)
    found = {i: nearest(v, points) for i, v in vectors.items()}
    sums = defaultdict(int)
    for distance, k in found.values():
        sums[k] += distance
    expected = {i: (k, d, sums[k], sum(sums.values()), digest(points[k])) for i, (d, k) in found.items()}
    result = jobs.vector_clusters(spark, scratch).collect()
    assert {r.vec_id: tuple(r)[1:] for r in result} == expected and len(result) == len(expected)


@pytest.mark.parametrize("n", [400, 9])
def test_codes(spark, scratch, n):
    rows = usable(exported(spark, scratch, made_up_vectors(n, 2)))
    vectors = {i: [floor(4096 * x) for x in v] for i, v, _ in rows}
    codebooks, codes, errors = [], defaultdict(str), defaultdict(int)
    for p in range(8):
        parts = {i: v[8 * p : 8 * p + 8] for i, v in vectors.items()}
        points = moved(parts.values(), [parts[i] for i in sorted(parts)[:16]], 6)
        codebooks += [x for point in points for x in point]
        for i, part in parts.items():
            distance, k = nearest(part, points)
            codes[i] += f"{k:02x}"
            errors[i] += distance
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += errors[i]
    expected = {i: (codes[i], errors[i], by_label[label], digest(codebooks)) for i, _, label in rows}
    result = jobs.vector_codes(spark, scratch).collect()
    assert {r.vec_id: tuple(r)[1:] for r in result} == expected and len(result) == len(expected)


@pytest.mark.parametrize("job", [jobs.vector_clusters, jobs.vector_codes])
@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [0.5] * 64, None), (1, [0.5] * 64, None)], [(2, [3e38] * 64, 1)]])
def test_few_or_extreme_vectors(spark, scratch, job, rows):
    table = exported(spark, scratch, rows)
    assert [r.vec_id for r in job(spark, scratch).collect()] == [r[0] for r in usable(table)]


def test_tree_opens_every_branch_that_can_hold_the_nearest():
    rng = np.random.default_rng(3)
    for spread in (2, 5, 1000):
        centroids, vectors = rng.integers(-spread, spread, (100, 6)), rng.integers(-spread, spread, (500, 6))
        which, distance = CentroidTree(centroids).nearest(vectors)
        all_distances = np.stack([squared_distances(vectors, c) for c in centroids], axis=1)
        assert (which == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


@pytest.mark.parametrize("spread", [3, 30, 3000])
def test_bounds_hold_however_entries_move(spread):
    rng = np.random.default_rng(4)
    parts, codebook = rng.integers(-spread, spread, (800, 8)), rng.integers(-spread, spread, (16, 8))
    lists = ranked(parts, codebook, 8)
    for size in (8, 8, 5, 5, 3, 2, 1, 1):
        after = codebook + rng.integers(-spread // 3, spread // 3 + 1, codebook.shape) * rng.integers(0, 2, (16, 1))
        moves = np.ceil(np.sqrt(((after - codebook) ** 2).sum(axis=1))).astype(int)
        codebook = after
        lists = followed(parts, codebook, moves, lists, size)
        distances = np.stack([squared_distances(parts, c) for c in codebook], axis=1)
        assert (lists.entries[:, 0] == distances.argmin(axis=1)).all() and (lists.distance == distances.min(axis=1)).all()
        for i, (entries, bounds) in enumerate(zip(lists.entries, lists.bounds)):
            for z in range(size):
                later = np.delete(distances[i], entries[: z + 1])
                assert bounds[z] <= min(np.sqrt(later), default=FAR)
