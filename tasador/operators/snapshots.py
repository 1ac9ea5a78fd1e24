"""Latest state of each listing across captures and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import CANONICAL_COLUMNS


def latest_listing_snapshot(canonical: DataFrame) -> DataFrame:
    """One row per listing id: its most recent capture, and how many captures it has.

    Input: the canonical union of both exports (``source``, ``listing_id``,
    ``captured_at`` and the eight canonical columns). The latest capture is the greatest
    ``(captured_at, source, values...)`` struct, a partial aggregation, so a listing
    captured very many times is reduced on the map side instead of in one task. Equal
    capture times break toward ``listing_rows`` over ``listing_feed`` by name order.
    """
    latest = F.max(F.struct("captured_at", "source", *CANONICAL_COLUMNS)).alias("_latest")
    grouped = canonical.groupBy("listing_id").agg(latest, F.count(F.lit(1)).alias("captures"))
    return grouped.select(
        "listing_id",
        F.col("_latest.source").alias("source"),
        F.col("_latest.captured_at").alias("captured_at"),
        *[F.col(f"_latest.{c}").alias(c) for c in CANONICAL_COLUMNS],
        "captures",
    )


def recapture_price_changes(captures: DataFrame) -> DataFrame:
    """Listings captured more than once with a known price that changed between the first
    and the last capture: first and last price, the change and the capture count.

    Input: canonical captures with ``listing_id``, ``scraped_at`` and a parsed ``price``.
    First and last come from min/max of ``(scraped_at, price)`` structs, a partial
    aggregation that stays cheap for listings captured very often.
    """
    priced = captures.where(F.col("price").isNotNull())
    grouped = priced.groupBy("listing_id").agg(
        F.min(F.struct("scraped_at", "price")).alias("_first"),
        F.max(F.struct("scraped_at", "price")).alias("_last"),
        F.count(F.lit(1)).alias("captures"),
    )
    changed = grouped.where((F.col("captures") > 1) & (F.col("_first.price") != F.col("_last.price")))
    return changed.select(
        "listing_id",
        F.col("_first.scraped_at").alias("first_captured_at"),
        F.col("_first.price").alias("first_price"),
        F.col("_last.scraped_at").alias("last_captured_at"),
        F.col("_last.price").alias("last_price"),
        (F.col("_last.price") - F.col("_first.price")).alias("price_change"),
        "captures",
    )
