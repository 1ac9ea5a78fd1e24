"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def normalize(value, digits: int = 6):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(df: DataFrame, digits: int = 6) -> list[tuple]:
    return sorted(
        (tuple(normalize(v, digits) for v in row) for row in df.collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def tuples(rows, digits: int = 6) -> list[tuple]:
    return sorted(
        (tuple(normalize(v, digits) for v in row) for row in rows),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def relative_close(a: float, b: float, rel: float = 1e-9) -> bool:
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
