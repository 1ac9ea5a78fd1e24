"""Cleaning steps for canonical listings, applied in this order.

Each step is a ``DataFrame -> DataFrame`` function over the typed canonical table of
``tasador.sources.listings.canonical_listings``; chain them with ``DataFrame.transform``.
Only the outlier trim needs a global statistic (the exact 0.99 price quantile); every
other step is a per-row projection or filter that Catalyst fuses into one stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.config import OUTLIER_QUANTILE, SURFACE_PER_ROOM
from tasador.operators.quantiles import exact_quantile_values


def filter_valid_price(df: DataFrame) -> DataFrame:
    """Keep listings with a known, positive price."""
    return df.where(F.col("price").isNotNull() & (F.col("price") > 0))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing floor and expenses become 0, missing rooms 1; other values are unchanged."""
    return df.withColumns(
        {
            "floor": F.coalesce("floor", F.lit(0.0)),
            "rooms": F.coalesce("rooms", F.lit(1.0)),
            "expenses": F.coalesce("expenses", F.lit(0.0)),
        }
    )


def clip_rooms(df: DataFrame) -> DataFrame:
    """Raise a room count below one to one; fractions of at least one stay."""
    return df.withColumn("rooms", F.greatest(F.col("rooms"), F.lit(1.0)))


def cross_fill_surfaces(df: DataFrame) -> DataFrame:
    """A missing covered surface takes the total one, then a missing total takes the covered."""
    return df.withColumns(
        {
            "surface_covered": F.coalesce("surface_covered", "surface_total"),
            "surface_total": F.coalesce("surface_total", "surface_covered"),
        }
    )


def estimate_surfaces(df: DataFrame, per_room: float = SURFACE_PER_ROOM) -> DataFrame:
    """Where both surfaces are missing, both become ``rooms * per_room``."""
    both_missing = F.col("surface_covered").isNull() & F.col("surface_total").isNull()
    estimate = F.col("rooms") * F.lit(per_room)
    return df.withColumns(
        {
            "surface_covered": F.when(both_missing, estimate).otherwise(F.col("surface_covered")),
            "surface_total": F.when(both_missing, estimate).otherwise(F.col("surface_total")),
        }
    )


def reconcile_surfaces(df: DataFrame) -> DataFrame:
    """Raise the total surface to at least the covered surface."""
    return df.withColumn("surface_total", F.greatest("surface_total", "surface_covered"))


def filter_valid_surface(df: DataFrame) -> DataFrame:
    """Keep listings whose covered and total surfaces are both positive."""
    return df.where((F.col("surface_covered") > 0) & (F.col("surface_total") > 0))


def repaired_values(per_room: float = SURFACE_PER_ROOM) -> dict[str, Column]:
    """The fill, clip, cross-fill, estimate and reconcile steps as one flat projection.

    Equal to applying the five steps in order, but each input column is referenced only
    a few times, so pushed-down filters stay small.
    """
    rooms = F.greatest(F.coalesce("rooms", F.lit(1.0)), F.lit(1.0))
    estimate = rooms * F.lit(per_room)
    covered = F.coalesce("surface_covered", "surface_total", estimate)
    total = F.coalesce("surface_total", "surface_covered", estimate)
    return {
        "floor": F.coalesce("floor", F.lit(0.0)),
        "rooms": rooms,
        "expenses": F.coalesce("expenses", F.lit(0.0)),
        "surface_covered": covered,
        "surface_total": F.greatest(total, covered),
    }


def repair_listings(df: DataFrame) -> DataFrame:
    """All per-row steps up to the surface filter: the input of the outlier trim."""
    valid = filter_valid_price(df)
    return filter_valid_surface(valid.withColumns(repaired_values()))


@dataclass(frozen=True)
class TrimmedListings:
    """Listings after the outlier trim, with the cutoff that was used."""

    rows: DataFrame
    price_cutoff: float | None


def price_cutoff(df: DataFrame, quantile: float = OUTLIER_QUANTILE) -> float | None:
    """Exact linearly interpolated price quantile; None for an empty table."""
    values = exact_quantile_values(df, "price", [quantile])
    return None if values is None else values[0]


def trim_price_outliers(df: DataFrame, quantile: float = OUTLIER_QUANTILE) -> TrimmedListings:
    """Drop listings priced above the exact ``quantile`` of price; only the upper tail goes.

    The cutoff is computed once (a small distributed selection, see ``quantiles``) and
    applied as a literal, so the filter is a plain predicate in the final plan.
    """
    cutoff = price_cutoff(df, quantile)
    if cutoff is None:
        return TrimmedListings(df.where(F.lit(False)), None)
    return TrimmedListings(df.where(F.col("price") <= F.lit(cutoff)), cutoff)
