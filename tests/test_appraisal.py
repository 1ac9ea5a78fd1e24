"""Appraisals of made-up listings: useful, blind to the listing's own prices, and repeatable."""

from __future__ import annotations

import statistics

import pytest

from tasador.plans import appraisal as A

SCHEMA = "row_id long, listing_id string, price_per_m2 double, " + ", ".join(f"{c} double" for c in A.APPRAISAL_FEATURES)


def made_up(count: int) -> list[tuple]:
    """Prices follow the neighborhood and the surface; every third row is a second capture."""
    rows = []
    for i in range(count):
        listing = i - i % 3 // 2
        surface, hood = 30.0 + listing * 37 % 90, float(listing * 13 % 6)
        rows.append((i, f"ZP-{listing}", 1500 + 400 * hood + 3 * surface + i % 7, surface, surface, 1.0, 2.0, 0.0, 2 / surface, hood, 1.0))
    return rows


@pytest.fixture(autouse=True)
def small_forest(monkeypatch):
    monkeypatch.setattr(A, "TREES", 5)
    monkeypatch.setattr(A, "LEAF_ROWS", 5)


def appraised(spark, rows, partitions=3):
    found = A.appraise_listings(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()
    return {r.row_id: r for r in found}


def test_estimates_are_close_and_do_not_depend_on_partitions(spark):
    rows = made_up(600)
    found = appraised(spark, rows)
    errors = [found[r[0]].expected_price_per_m2 - r[2] for r in rows]
    assert statistics.fmean(e * e for e in errors) ** 0.5 < 0.5 * statistics.pstdev(r[2] for r in rows)
    assert all(r.gap == r.price_per_m2 / r.expected_price_per_m2 - 1 and r.expected_price_per_m2 > 0 for r in found.values())
    assert appraised(spark, rows, 7) == found


def test_a_listings_own_prices_do_not_matter(spark):
    rows = made_up(300)
    before = appraised(spark, rows)
    changed = [(*r[:2], r[2] * 1.7, *r[3:]) if r[1] == "ZP-1" else r for r in rows]
    after = appraised(spark, changed)
    own = [r[0] for r in rows if r[1] == "ZP-1"]
    assert len(own) == 2 and all(before[i].expected_price_per_m2 == after[i].expected_price_per_m2 for i in own)


def test_one_and_two_listings(spark):
    rows = made_up(3)
    one = appraised(spark, rows[1:])
    assert [(r.expected_price_per_m2, r.gap) for r in one.values()] == [(None, None)] * 2
    two = appraised(spark, rows)
    assert all(r.expected_price_per_m2 > 0 for r in two.values())
