"""Nearest neighbours against all distances, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm.vector_search import search_neighbours


def all_distances(ids, vectors, query, k=10):
    apart = np.sqrt(((vectors.astype(float) - vectors[ids.index(query)].astype(float)) ** 2).sum(axis=1))
    return sorted((s, i) for i, s in zip(ids, apart) if i != query)[:k]


@pytest.fixture(scope="module")
def clustered(spark):
    chance = np.random.default_rng(1)
    vectors = (chance.normal(size=(12, 16))[chance.integers(0, 12, 6000)] + 0.5 * chance.normal(size=(6000, 16))).astype(np.float32)
    vectors[3000:3200] = vectors[3000]  # a group of equal vectors: ties go to smaller ids
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    return table, vectors


def test_recall_and_exact_scores(clustered):
    table, vectors = clustered
    ids, found = list(range(len(vectors))), {}
    for r in search_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert sorted(found) == list(range(0, 6000, 50))
    hits = 0
    for query, ranked in found.items():
        assert sorted(ranked) == list(range(1, 11)) and [ranked[i] for i in range(1, 11)] == sorted(ranked.values())
        expected = all_distances(ids, vectors, query)
        scores = dict((i, s) for s, i in all_distances(ids, vectors, query, len(ids)))
        assert all(scores[i] == s for s, i in ranked.values())
        hits += len({i for _, i in expected} & {i for _, i in ranked.values()})
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i in sorted(found[3050].values())] == [*range(3000, 3010)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x"), (2, None, "x"), (3, [0.0, 0.0], "x"), (4, [nan, 1.0], "x"), (5, [inf, 1.0], "x"),
            (6, [None, 1.0], "x"), (7, [1.0, 2.0], "x"), (7, [9.0, 9.0], "x"), (None, [1.0, 0.0], "x"), (8, [1.0], "x"), (0, [5.0, 0.0], "x")]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, score string")
    found = [tuple(r) for r in search_neighbours(table, F.col("vec_id") == 1).collect()]
    assert sorted(found) == [(1, 1, 0, 1.0), (1, 2, 7, 1.0)]
    assert search_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert search_neighbours(table.where("vec_id = 3"), F.lit(True)).count() == 0
