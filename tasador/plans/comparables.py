"""The listings most similar to each scoring request, with their prices.

Requests and listings meet where neighborhood and property type are the same, whatever their
spelling. A popular neighborhood has very many of both, so they are not paired there: per covered
surface and room count only a few listings can ever be among the nearest, these are grouped by
surface, and each surface asked for looks up the few surfaces next to it. Requests with the same place,
surface and rooms share one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.spelling import same_spelling
from tasador.session import checkpoint_table

PLACE = ["_hood", "_kind"]


def placed(df: DataFrame, neighborhood: Column, property_type: Column) -> DataFrame:
    """Rows with both categories known, in a form that ignores case, outer space and accent encoding."""
    keyed = df.withColumns({"_hood": same_spelling(neighborhood), "_kind": same_spelling(property_type)})
    return keyed.where(F.col("_hood").isNotNull() & F.col("_kind").isNotNull())


def newest_captures(cleaned: DataFrame) -> DataFrame:
    """The latest cleaned capture of each listing; of several at once, the one with the highest row id."""
    details = ["price", "surface_covered", "rooms", "neighborhood", "property_type"]
    newest = F.max(F.struct("scraped_at", "row_id", *details)).alias("newest")
    return cleaned.groupBy("listing_id").agg(newest).select("listing_id", "newest.*")


def surface_levels(listings: DataFrame, most: int) -> DataFrame:
    """Per place and covered surface: its rank among the place's surfaces and the listings that count.

    Of listings with equal surface and rooms, only the ``most`` with the lowest row ids do.
    """
    alike = Window.partitionBy(*PLACE, "surface_covered", "rooms").orderBy("row_id")
    few = listings.withColumn("_rank", F.row_number().over(alike)).where(F.col("_rank") <= most)
    listing = F.struct("row_id", "listing_id", "price", "surface_covered", "rooms")
    levels = few.groupBy(*PLACE, "surface_covered").agg(F.collect_list(listing).alias("listings"))
    return levels.withColumn("level", F.row_number().over(Window.partitionBy(*PLACE).orderBy("surface_covered")))


def comparable_listings(requests: DataFrame, cleaned: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` listings nearest to each request by covered surface, then rooms, then row id.

    ``requests`` has source, position, neighborhood, property_type, surface_covered and rooms;
    ``cleaned`` the cleaned captures with listing_id and scraped_at. A missing or blank category
    matches nothing, and a request without a match gives no row.
    """
    listings = placed(newest_captures(cleaned), F.col("neighborhood"), F.col("property_type"))
    # Both are read several times below, and are costly to compute.
    levels = checkpoint_table(surface_levels(listings, most))
    asked = checkpoint_table(placed(requests, F.col("neighborhood"), F.col("property_type")).select(
        "source", "position", F.struct(*PLACE, F.col("surface_covered").alias("_surface"), F.col("rooms").alias("_rooms")).alias("_wish")
    ))
    wishes = asked.select("_wish").distinct().select("_wish", "_wish.*")
    # Each level holds a listing at least, so the nearest ones lie in ``most`` levels on either side.
    surfaces = wishes.select(*PLACE, "_surface").distinct()
    marks = levels.select(*PLACE, F.col("surface_covered").alias("_surface"), "level", F.lit(False).alias("_asked"))
    marks = marks.unionByName(surfaces.withColumns({"level": F.lit(None).cast("int"), "_asked": F.lit(True)}))
    below = F.coalesce(F.max("level").over(Window.partitionBy(*PLACE).orderBy("_surface")), F.lit(0))
    beside = F.explode(F.sequence(F.col("_below") - most + 1, F.col("_below") + most))
    sought = marks.withColumn("_below", below).where("_asked").select(*PLACE, "_surface", beside.alias("level"))
    near = sought.join(levels.drop("surface_covered"), [*PLACE, "level"]).groupBy(*PLACE, "_surface").agg(
        F.flatten(F.collect_list("listings")).alias("_near")
    )
    apart = F.transform("_near", lambda near: F.struct(
        F.abs(near.surface_covered - F.col("_surface")).alias("surface_apart"),
        F.abs(near.rooms - F.col("_rooms")).alias("rooms_apart"), near.row_id.alias("row_id"), near.alias("listing"),
    ))
    lists = wishes.join(near, [*PLACE, "_surface"]).select("_wish", F.slice(F.array_sort(apart), 1, most).alias("_list"))
    nearest = asked.join(lists, "_wish").select("source", "position", F.posexplode("_list").alias("_place", "_found"))
    listing = F.col("_found.listing")
    return nearest.select(
        "source", "position", (F.col("_place") + 1).alias("rank"), listing.row_id.alias("row_id"),
        listing.listing_id.alias("listing_id"), listing.price.alias("price"), listing.surface_covered.alias("surface_covered"),
        (listing.price / listing.surface_covered).alias("price_per_m2"),
    )
