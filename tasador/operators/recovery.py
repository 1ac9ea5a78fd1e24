"""Missing details of a capture, taken from other captures of the same listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import CANONICAL_COLUMNS, CATEGORICAL_COLUMNS

#: Columns that other captures may fill, in the order in which they are reported.
RECOVERABLE = tuple(c for c in CANONICAL_COLUMNS if c != "price")


def passed_on(name: str) -> Column:
    """Whether a row's value may fill other rows: not null, and no surface of zero or less."""
    return F.col(name) > 0 if name.startswith("surface") else F.col(name).isNotNull()


def recover_missing_values(captures: DataFrame, feed: DataFrame) -> DataFrame:
    """Captures with nulls filled by other rows of the listing, and ``recovered``, the filled columns.

    Both inputs have listing_id, captured_at and the canonical columns, ``captures`` also row_id. A
    null takes the latest value known at its time, else the earliest later one; at equal times
    captures go before the feed, then the lowest row_id. Rows without a listing_id stay as they are,
    and an unknown time counts as the earliest. Values are first reduced to one per listing and day,
    so a listing with very many captures is spread over its days.
    """
    own = captures.withColumn("_first", F.lit(0))
    others = feed.withColumns({"_first": F.lit(1), "row_id": F.lit(None).cast("long")})
    rows = own.unionByName(others.select(own.columns)).withColumns(
        {c: F.when(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")) != "", F.col(c)) for c in CATEGORICAL_COLUMNS}
    )
    time = F.coalesce(F.unix_micros("captured_at"), F.lit(-(2**62)))
    rows = rows.withColumns({"_time": time, "_day": F.floor(time / F.lit(86_400_000_000))})

    def latest(c: str) -> Column:
        return F.max(F.when(passed_on(c), F.struct("_time", -F.col("_first"), -F.col("row_id"), F.col(c).alias("value"))))

    def earliest(c: str) -> Column:
        return F.min(F.when(passed_on(c), F.struct("_time", "_first", "row_id", F.col(c).alias("value"))))

    days = rows.where("listing_id is not null").groupBy("listing_id", "_day").agg(
        *(latest(c).alias(f"_last_{c}") for c in RECOVERABLE), *(earliest(c).alias(f"_next_{c}") for c in RECOVERABLE)
    )
    listing = Window.partitionBy("listing_id")
    before = listing.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    after = listing.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "listing_id", "_day",
        *(F.max(f"_last_{c}").over(before)["value"].alias(f"_before_{c}") for c in RECOVERABLE),
        *(F.min(f"_next_{c}").over(after)["value"].alias(f"_after_{c}") for c in RECOVERABLE),
    )
    day = Window.partitionBy("listing_id", "_day")
    until, since = day.orderBy("_time"), day.orderBy(F.desc("_time"))  # both take in rows of the same time
    near = rows.select(
        "*",
        *(latest(c).over(until)["value"].alias(f"_until_{c}") for c in RECOVERABLE),
        *(earliest(c).over(since)["value"].alias(f"_since_{c}") for c in RECOVERABLE),
    )
    joined = near.where("_first = 0").join(days, ["listing_id", "_day"], "left")
    known = F.col("listing_id").isNotNull()
    found = {c: F.when(known, F.coalesce(*(f"_{side}_{c}" for side in ("until", "before", "since", "after")))) for c in RECOVERABLE}
    filled = [F.when(F.col(c).isNull() & found[c].isNotNull(), F.lit(c)) for c in RECOVERABLE]
    return joined.select(
        "row_id", "listing_id", "price", *(F.coalesce(F.col(c), found[c]).alias(c) for c in RECOVERABLE),
        F.array_compact(F.array(*filled)).alias("recovered"),
    )
