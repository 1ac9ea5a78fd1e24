"""Price periods against a plain recomputation, with late, repeated and odd exports in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from tasador.streaming.price_history import PRICE_SCHEMA, read_price_history, track_arrived_exports

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def plain_periods(rows: list[tuple]) -> list[tuple]:
    """Periods of all exports at once."""
    out = []
    known = {(i, t): p if p is not None and abs(p) < float("inf") else None for i, t, p in rows}
    for listing, exports in itertools.groupby(sorted(known, key=lambda k: k), key=lambda k: k[0]):
        periods = []
        for key in exports:
            if periods and periods[-1][3] == known[key]:
                periods[-1][4] += 1
            else:
                periods.append([listing, key[1], None, known[key], 1])
        for one, following in itertools.pairwise(periods):
            one[2] = following[1]
        out += map(tuple, periods)
    return out


def plain(rows) -> list[tuple]:
    return sorted((tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows), key=repr)


def arrive(spark, folder, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, PRICE_SCHEMA).coalesce(1).write.parquet(str(folder / "inbox" / name))


def tracked(spark, folder) -> list[tuple]:
    return plain(track_arrived_exports(spark, str(folder / "inbox"), str(folder / "table"), str(folder / "progress")).collect())


def test_a_late_export_corrects_periods_already_written(spark, tmp_path):
    arrive(spark, tmp_path, "first", [("a", at(1), 10.0), ("a", at(3), 10.0), ("a", at(5), 20.0), ("b", at(1), None)])
    assert tracked(spark, tmp_path) == plain(
        [("a", at(1), at(5), 10.0, 2), ("a", at(5), None, 20.0, 1), ("b", at(1), None, None, 1)])
    # One export splits the first period, another takes the start of the last one.
    arrive(spark, tmp_path, "late", [("a", at(2), 15.0), ("a", at(4), 20.0), ("a", at(4), 20.0)])
    assert tracked(spark, tmp_path) == plain(
        [("a", at(1), at(2), 10.0, 1), ("a", at(2), at(3), 15.0, 1), ("a", at(3), at(4), 10.0, 1),
         ("a", at(4), None, 20.0, 2), ("b", at(1), None, None, 1)])


def test_any_order_and_restarts_give_the_same_table(spark, tmp_path):
    chance = random.Random(5)
    prices = [None, float("nan"), float("inf"), 0.0, -5.0, 100.0, 100.0, 120.5]
    rows = [(f"ZP-{chance.randrange(6)}", at(hour / 2), chance.choice(prices)) for hour in range(120)]
    arrived = rows + rows[::9]  # some are delivered twice
    chance.shuffle(arrived)
    for part in range(3):
        arrive(spark, tmp_path, f"part{part}", arrived[part::3])
        if part != 1:
            found = tracked(spark, tmp_path)
    assert found == plain(plain_periods(rows))
    assert tracked(spark, tmp_path) == found  # a restart without new files changes nothing
    assert plain(read_price_history(spark, str(tmp_path / "table")).collect()) == found


def test_no_exports_give_no_periods(spark, tmp_path):
    arrive(spark, tmp_path, "none", [])
    assert tracked(spark, tmp_path) == []
