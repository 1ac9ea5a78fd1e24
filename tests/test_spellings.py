"""Merged spellings and compared exports on a few made-up listings."""

from __future__ import annotations

import datetime as dt
import unicodedata

from tasador.operators.spellings import merge_category_spellings, reconcile_exports

NFD = unicodedata.normalize("NFD", "Núñez")


def test_spellings_take_the_most_common_form(spark):
    values = ["Núñez"] * 2 + [NFD] * 2 + [" NÚÑEZ"] * 3 + ["Nunez", "palermo ", "Palermo", None, "", " \t"]
    table = spark.createDataFrame([(v, "PH") for v in values], "neighborhood string, property_type string")
    found = {(r.column, r.value): (r.canonical, r.rows) for r in merge_category_spellings(table).collect()}
    assert found == {
        ("neighborhood", "Núñez"): ("Núñez", 2), ("neighborhood", NFD): ("Núñez", 2), ("neighborhood", " NÚÑEZ"): ("Núñez", 3),
        ("neighborhood", "Nunez"): ("Nunez", 1), ("neighborhood", "palermo "): ("Palermo", 1),
        ("neighborhood", "Palermo"): ("Palermo", 1), ("property_type", "PH"): ("PH", len(values)),
    }
    assert merge_category_spellings(table.limit(0)).collect() == []


def test_newest_states_are_compared(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, n)

    values = "price double, surface_covered double, surface_total double, floor double, rooms double, expenses double, neighborhood string, property_type string"
    same = (50.0, 60.0, None, 2.0, 0.0)
    captures = [
        ("a", day(2), 1, 100.0, *same, "Núñez", "PH"), ("a", day(1), 9, 5.0, *same, "old", "old"),
        ("b", day(1), 2, 7.0, *same, "x", "x"), ("b", day(1), 3, None, *same, None, "house"), ("c", day(1), 4, 1.0, *same, "x", "x"),
    ]
    feed = [
        ("a", day(3), 100.0, *same, f" {NFD.upper()} ", "ph"), ("a", day(3), 100.0, *same, f" {NFD.upper()} ", "ph"),
        ("b", day(1), 8.0, 50.0, 61.0, None, 2.0, 0.0, " ", "flat"), ("A", day(1), 1.0, *same, "x", "x"),
    ]
    found = reconcile_exports(
        spark.createDataFrame(captures, f"listing_id string, scraped_at timestamp, row_id long, {values}"),
        spark.createDataFrame(feed, f"listing_id string, exported_at timestamp, {values}"),
    )
    assert {r.listing_id: tuple(r)[1:] for r in found.collect()} == {
        "a": (day(2), day(3), 0.0, []), "b": (day(1), day(1), None, ["price", "surface_total", "property_type"]),
        "c": (day(1), None, None, None), "A": (None, day(1), None, None),
    }
