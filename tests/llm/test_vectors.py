"""Clusters and codes of small, made-up vectors against plain Python integers."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from crowdlens.llm import centroid_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, distance string"


def made_up(n, spread=1.0, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(np.float32(v)) for v in rng.normal(0, spread, 64)], int(i % 5) if i % 7 else None, "x")
            for i in range(n)]
    rows += [(n + i, rows[3][1], 1, "x") for i in range(n // 3)]  # one vector of many rows
    odd = [None, [], [1.0] * 63, [math.nan] + [0.0] * 63, [math.inf] + [0.0] * 63, [None] + [0.0] * 63]
    return rows + [(2 * n + i, v, None, "x") for i, v in enumerate(odd)]


def whole(rows, scale):
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label, _ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]


def gap(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(x, entries):
    return min(range(len(entries)), key=lambda c: (gap(x, entries[c]), c))


def moved(entries, xs):
    held = defaultdict(list)
    for x in xs:
        held[nearest(x, entries)].append(x)
    return [[sum(c) // len(held[i]) for c in zip(*held[i])] if i in held else e for i, e in enumerate(entries)]


def sha(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


TABLES = [made_up(300), made_up(90, 0.01), made_up(60, 50_000.0), made_up(5), made_up(0), []]


@pytest.mark.parametrize("rows", TABLES)
def test_clusters_equal_plain_k_means(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    xs = whole(rows, 64)
    order = sorted(xs, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [x for _, x, _ in order[:16]]
    for _ in range(3):
        centroids = moved(centroids, [x for _, x, _ in xs])
    found = {i: nearest(x, centroids) for i, x, _ in xs}
    far = {i: gap(x, centroids[found[i]]) for i, x, _ in xs}
    inertia = defaultdict(int)
    for i, c in found.items():
        inertia[c] += far[i]
    want = sorted((i, c, far[i], inertia[c], sum(far.values()), sha(centroids[c])) for i, c in found.items())
    assert sorted(map(tuple, centroid_clusters.cluster_report(spark, str(tmp_path)).collect())) == want


@pytest.mark.parametrize("rows", [made_up(400), made_up(300, 0.004), made_up(40, 3_000.0), made_up(0), []])
def test_codes_equal_plain_search(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    xs = sorted(whole(rows, 1024))
    parts = [[(i, x[p * 16:p * 16 + 16]) for i, x, _ in xs] for p in range(4)]
    code, error, numbers = defaultdict(str), defaultdict(int), []
    for part in parts:
        book = [x for _, x in part[:256]]
        for _ in range(4):
            book = moved(book, [x for _, x in part])
        numbers += [v for e in book for v in e]
        for i, x in part:
            entry = nearest(x, book)
            code[i] += f"{entry:02x}"
            error[i] += gap(x, book[entry])
    by_label = defaultdict(int)
    for i, _, label in xs:
        by_label[label] += error[i]
    want = sorted((i, code[i], error[i], by_label[label], sha(numbers)) for i, _, label in xs)
    assert sorted(map(tuple, vector_codes.code_report(spark, str(tmp_path)).collect())) == want


def test_search_skips_strides_whose_sums_are_too_far():
    rng = random.Random(2)
    entries = np.array([[rng.randrange(9) + 1000 * (i // 32)] * 16 for i in range(256)])
    book = vector_codes.Codebook(entries)
    book.strides = [s if i < 2 else None for i, s in enumerate(book.strides)]  # opening a far stride would fail
    parts = entries[:32] + 1
    code, error = book.nearest(parts)
    assert [(nearest(p, entries.tolist())) for p in parts.tolist()] == code.tolist()
    assert error.max() <= 16
