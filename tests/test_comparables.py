"""Comparable listings against a search through all listings; the rows are made up for the test."""

from __future__ import annotations

import random
import unicodedata

from tasador.plans.comparables import comparable_listings

REQUEST = "source string, position long, neighborhood string, property_type string, surface_covered double, rooms double"
LISTING = (
    "row_id long, listing_id string, scraped_at long, price double, surface_covered double, rooms double, "
    "neighborhood string, property_type string"
)


def form(text):
    return unicodedata.normalize("NFC", (text or "").strip()).lower()


def plain_comparables(requests, listings, most=5):
    newest = {}
    for row in listings:
        newest[row[1]] = max(newest.get(row[1], row), row, key=lambda r: (r[2], r[0]))
    out = []
    for source, position, hood, kind, surface, rooms in requests:
        if form(hood) and form(kind):
            near = [r for r in newest.values() if (form(r[6]), form(r[7])) == (form(hood), form(kind))]
            near.sort(key=lambda r: (abs(r[4] - surface), abs(r[5] - rooms), r[0]))
            out += [(source, position, n, r[0], r[1], r[3], r[4], r[3] / r[4]) for n, r in enumerate(near[:most], 1)]
    return sorted(out)


def found(spark, requests, listings):
    result = comparable_listings(spark.createDataFrame(requests, REQUEST), spark.createDataFrame(listings, LISTING))
    return sorted(map(tuple, result.collect()))


def test_equals_a_search_through_all_listings(spark):
    chance = random.Random(2)
    hoods = ["Núñez", "NÚÑEZ", " núñez\t", "Nunez", None, "", "  ", "Palermo"]
    kinds = ["house", "House ", "PH", None]
    surface = lambda: chance.choice([40.0, 41.0, 42.5, 45.0, 50.0, 50.0, 80.0, 81.0, 200.0])
    listings = [
        (i, f"ZP-{i * 7 % 300}", chance.randrange(5), 1000.0 + i, surface(), float(chance.randint(1, 4)), chance.choice(hoods), chance.choice(kinds))
        for i in range(400)
    ]
    requests = [("a", i, chance.choice(hoods), chance.choice(kinds), surface() + chance.choice([0, 0.5, -39, 500]), 2.0) for i in range(80)]
    expected = plain_comparables(requests, listings)
    assert found(spark, requests, listings) == expected and len(expected) > 100


def test_few_or_no_listings(spark):
    listing = (7, "ZP-1", 1, 100.0, 50.0, 1.0, "Palermo", "house")
    requests = [("a", 1, "palermo", "house", 10.0, 9.0), ("a", 1, "palermo", "house", 10.0, 9.0), ("b", 1, "Retiro", "house", 50.0, 1.0)]
    assert found(spark, requests, [listing]) == [("a", 1, 1, 7, "ZP-1", 100.0, 50.0, 2.0)] * 2
    assert found(spark, requests, []) == [] and found(spark, [], [listing]) == []


def test_requests_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("a", i, "Palermo", "house", 50.0 + i % 3, 2.0) for i in range(9)]
    requests = spark.createDataFrame(rows, REQUEST).mapInArrow(counted, REQUEST)
    listings = spark.createDataFrame([(7, "ZP-1", 1, 100.0, 50.0, 1.0, "Palermo", "house")], LISTING)
    assert comparable_listings(requests, listings).count() == 9 and read.value == 9
