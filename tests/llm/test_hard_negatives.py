"""Hard negatives against a search through all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows: list[tuple], picked, positives: int = 5, negatives: int = 3) -> set[tuple]:
    """The same search, pair by pair."""
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows]
    out = set()
    for i, v, label in rows:
        if not picked(i):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            near = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near[:negatives], 1)}
    return out


def made_up(count: int, size: int, repeat: bool = False) -> list[tuple]:
    chance = np.random.default_rng(3)
    vectors = np.round(chance.normal(0.2, 0.4, (count, size)), 2)
    if repeat:  # many equal rows, so that ties decide
        vectors[::3] = vectors[0]
    return [(i, v.tolist(), int(chance.integers(0, 3)), "kept") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("count, size, repeat", [(150, 13, False), (120, 8, True)])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, count, size, repeat):
    for name, value in (("ANCHORS", 9), ("CANDIDATES", 40), ("AT_ONCE", 7)):
        monkeypatch.setattr(H, name, value)
    rows = made_up(count, size, repeat)
    found = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in found.collect()]
    assert set(found) == plain_negatives(rows, lambda i: i % 10 == 0) and len(found) == len(set(found)) > 30


def test_lookups_give_inner_products():
    chance = np.random.default_rng(4)
    a, b = chance.integers(-300, 300, (20, 11)), chance.integers(-512, 512, (30, 11))
    assert (H.inner_products(H.subset_sums(a), H.bit_planes(b, 10)) == b @ a.T).all()


def test_odd_rows_take_no_part(spark):
    rows = made_up(60, 8)
    odd = [
        (None, rows[0][1], 1, ""), (100, None, 1, ""), (110, rows[0][1], None, ""), (120, [], 1, ""), (130, [1.0], 1, ""),
        (140, [None] * 8, 1, ""), (150, [float("nan")] * 8, 1, ""), (160, [float("inf")] * 8, 1, ""), rows[10], rows[7],
    ]
    found = H.mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, lambda i: i % 10 == 0))


def test_empty_tables_and_too_large_components(spark):
    table = spark.createDataFrame(made_up(5, 3), SCHEMA)
    picked = F.col("vec_id") == 0
    assert H.mine_hard_negatives(table.limit(0), picked).collect() == []
    assert H.mine_hard_negatives(table, F.lit(None).cast("boolean")).collect() == []
    with pytest.raises(ValueError):
        H.mine_hard_negatives(table, picked, scale=2**40)
