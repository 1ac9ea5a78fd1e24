"""The price index on made-up listings whose price level is known."""

from __future__ import annotations

import math
import random

import pytest

from tasador.operators.price_index import price_index

SCHEMA = "month string, neighborhood string, property_type string, surface_covered double, rooms double, price double"


def test_known_levels_are_found_whatever_the_mix(spark):
    chance, rows = random.Random(1), []
    for month, level in (("2024-01", 1.0), ("2024-02", 1.1), ("2024-03", 0.9)):
        for _ in range(80):
            place = chance.choices(["Palermo", " palermo", "Flores", None], [level, 1, 2, 1])[0]
            worth = {"Palermo": 3000, " palermo": 3000, "Flores": 1500, None: 1000}[place]
            surface, rooms = chance.uniform(20, 200), float(chance.randint(1, 6))
            value = level * worth * surface ** -0.2 * math.exp(0.05 * rooms)
            rows.append((month, place, chance.choice(["PH", "ph ", "Casa"]), surface, rooms, value * surface))
    rows.append(("2024-04", "Only here", "PH", 50.0, 2.0, 1e5))  # neighborhood and month can't be told apart
    found = {r.month: r for r in price_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[m].listings for m in sorted(found)] == [80, 80, 80, 1]
    assert [found[f"2024-0{m}"].price_index for m in (1, 2, 3)] == pytest.approx([100, 110, 90], rel=1e-8)
    assert found["2024-04"].price_index is None and found["2024-04"].mean_index > 0 and found["2024-01"].mean_index == 100


def test_no_listings(spark):
    assert price_index(spark.createDataFrame([], SCHEMA)).collect() == []
