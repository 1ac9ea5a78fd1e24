"""Column expressions shared by the listing and request jobs.

Everything here is a native Spark expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.config import LISTING_MISSING_TOKENS, MISSING_CATEGORY, PLAIN_DECIMAL_REGEX


# Characters removed around numeric text: space, tab, line feed, carriage return, form
# feed and vertical tab (plain ``trim`` only removes spaces).
WHITESPACE = " \t\n\r\f\u000b"


def strip_whitespace(col: Column) -> Column:
    """Remove surrounding white space characters."""
    return F.trim(col, F.lit(WHITESPACE))


def finite_or_null(value: Column) -> Column:
    """Turn NaN and infinite doubles into null (NaN sorts above infinity in Spark, so one
    comparison rejects both; NaN would otherwise pass ``> 0``)."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_number(text: Column) -> Column:
    """Parse a text cell as a double; anything but a plain finite decimal is null."""
    trimmed = strip_whitespace(text)
    # The pattern admits no NaN or infinity words; only an overflowing exponent could
    # give infinity, and that is treated as junk too.
    return F.when(trimmed.rlike(PLAIN_DECIMAL_REGEX), finite_or_null(trimmed.try_cast("double")))


def null_if_missing_token(text: Column, tokens: Iterable[str] = LISTING_MISSING_TOKENS) -> Column:
    """Null when a text cell is empty or exactly one of the missing tokens, else unchanged."""
    tokens = list(tokens)
    return F.when((text == F.lit("")) | text.isin(tokens), F.lit(None).cast("string")).otherwise(text)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that gives null instead of failing on a zero or null operand."""
    return F.try_divide(numerator, denominator)


def zero_if_not_finite(value: Column) -> Column:
    """Null, NaN and infinite values become 0."""
    return F.coalesce(finite_or_null(value), F.lit(0.0))


def price_per_m2(price: Column, surface_covered: Column, surface_total: Column) -> Column:
    """Price over covered surface when it is positive, else over total surface."""
    ratio = F.when(surface_covered > 0, safe_divide(price, surface_covered)).otherwise(
        safe_divide(price, surface_total)
    )
    return zero_if_not_finite(ratio)


def room_density(rooms: Column, surface_total: Column) -> Column:
    """Rooms per square metre of total surface, 0 when the surface is not positive."""
    return zero_if_not_finite(F.when(surface_total > 0, safe_divide(rooms, surface_total)).otherwise(0.0))


def expenses_ratio(expenses: Column, price: Column) -> Column:
    """Monthly expenses relative to price, 0 when the price is not positive."""
    return zero_if_not_finite(F.when(price > 0, safe_divide(expenses, price)).otherwise(0.0))


def category_text(value: Column) -> Column:
    """Category value as vocabulary text: a missing value is the text ``nan``."""
    return F.coalesce(value, F.lit(MISSING_CATEGORY))


def computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst substitutes a projected expression into every later filter and projection
    that references it. For heavy expressions (JSON parsing, regex extraction) used by
    several later steps that multiplies the work and bloats generated code. Computing them
    in a one-element generator (``inline`` of a one-struct array) makes them plain
    attributes for everything above.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(row)))
