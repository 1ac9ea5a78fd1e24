"""Details recovered from other captures of a listing. All listings here are made up."""

from __future__ import annotations

import datetime as dt

from tasador.operators.recovery import recover_missing_values

VALUES = (
    "price double, surface_covered double, surface_total double, floor double, rooms double, expenses double, "
    "neighborhood string, property_type string"
)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_latest_earlier_value_then_earliest_later_one(spark):
    captures = [
        (1, "a", at(3, 5), None, None, 0.0, None, None, None, " \t", "PH"),
        (2, "a", at(1), 9.0, 50.0, 60.0, 1.0, None, None, "Old", None),
        (3, "a", at(3, 5), 9.0, -1.0, 70.0, 2.0, None, None, " Same Time ", None),
        (4, "a", at(3, 9), 9.0, None, None, None, 4.0, None, None, None),
        (5, "a", at(8), 9.0, 80.0, None, None, 5.0, 7.0, None, None),
        (6, None, at(1), 1.0, None, None, None, None, None, None, None),
        (7, None, at(1), 1.0, 5.0, 5.0, 5.0, 5.0, 5.0, "x", "y"),
    ]
    feed = [("a", at(3, 5), 1.0, None, None, 99.0, None, 3.0, "Feed", None)] * 2
    found = recover_missing_values(
        spark.createDataFrame(captures, f"row_id long, listing_id string, captured_at timestamp, {VALUES}"),
        spark.createDataFrame(feed, f"listing_id string, captured_at timestamp, {VALUES}"),
    )
    rows = {r.row_id: tuple(r)[2:] for r in found.collect()}
    assert len(rows) == 7
    assert rows[1] == (None, 50.0, 0.0, 2.0, 4.0, 3.0, " Same Time ", "PH", ["surface_covered", "floor", "rooms", "expenses", "neighborhood"])
    assert rows[2] == (9.0, 50.0, 60.0, 1.0, 4.0, 3.0, "Old", "PH", ["rooms", "expenses", "property_type"])
    assert rows[4] == (9.0, 50.0, 70.0, 2.0, 4.0, 3.0, " Same Time ", "PH", ["surface_covered", "surface_total", "floor", "expenses", "neighborhood", "property_type"])
    assert rows[6] == (1.0, None, None, None, None, None, None, None, [])
