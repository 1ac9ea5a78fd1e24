"""Comparing listings whose text is spelled in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import CANONICAL_COLUMNS, CATEGORICAL_COLUMNS
from tasador.functions.spelling import same_spelling, spelling_form


def merge_category_spellings(listings: DataFrame, columns: tuple[str, ...] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows column, value, canonical, rows: the one name that each spelling of a category stands for.

    Spellings that differ in case, outer white space or accent encoding belong together. Their name
    is the form most rows have, ties to the first by code point. Rows are counted per value first,
    so the texts are compared once per distinct value. Null and blank values are left out.
    """
    entries = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns)))
    values = listings.select(entries.alias("entry")).groupBy("entry.column", "entry.value").agg(F.count("*").alias("rows"))
    formed = values.where(F.col("value").isNotNull()).withColumn("form", spelling_form(F.col("value")))
    formed = formed.where(F.col("form").isNotNull()).withColumn("shared", F.lower("form"))
    alike = Window.partitionBy("column", "shared")
    formed = formed.withColumn("form_rows", F.sum("rows").over(Window.partitionBy("column", "shared", "form")))
    canonical = F.min(F.struct(-F.col("form_rows"), "form")).over(alike)["form"]
    return formed.select("column", "value", canonical.alias("canonical"), "rows")


def reconcile_exports(captures: DataFrame, feed: DataFrame) -> DataFrame:
    """Each listing's newest state in both exports, and the columns in which these differ.

    ``captures`` has listing_id, scraped_at, row_id and the canonical columns, ``feed`` has
    exported_at instead of the capture's time and row. Texts are compared whatever their spelling,
    null equals null, and a listing that one export lacks has no difference.
    """

    def newest(df: DataFrame, side: str, *order: str) -> DataFrame:
        latest = df.groupBy("listing_id").agg(F.max(F.struct(*order, *CANONICAL_COLUMNS)).alias("_latest"))
        values = {c: F.col(f"_latest.{c}") for c in CANONICAL_COLUMNS}
        values |= {c: same_spelling(values[c]) for c in CATEGORICAL_COLUMNS}
        return latest.select("listing_id", f"_latest.{order[0]}", F.struct(*(v.alias(c) for c, v in values.items())).alias(side))

    both = newest(captures, "_one", "scraped_at", "row_id").join(newest(feed, "_two", "exported_at"), "listing_id", "full")
    different = [F.when(~F.col(f"_one.{c}").eqNullSafe(F.col(f"_two.{c}")), F.lit(c)) for c in CANONICAL_COLUMNS]
    complete = F.col("_one").isNotNull() & F.col("_two").isNotNull()
    return both.select(
        "listing_id", "scraped_at", "exported_at", (F.col("_two.price") - F.col("_one.price")).alias("price_difference"),
        F.when(complete, F.array_compact(F.array(*different))).alias("differing"),
    )
