"""Data-quality tables: the cleaning funnel, repair counts, column profiles and band mixes.

Each table is one aggregation pass (partial aggregation on the map side), with column
statistics unpivoted afterwards from a single wide row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import CANONICAL_COLUMNS, SURFACE_PER_ROOM
from tasador.operators.cleaning import price_cutoff, repair_listings, repaired_values
from tasador.operators.quantiles import exact_quantiles
from tasador.sources.listings import canonical_listings


def cleaning_funnel(canonical: DataFrame) -> DataFrame:
    """Rows at the start and after each cleaning filter, with the outlier price cutoff.

    The per-row repairs are applied to every row without filtering so that all counts come
    from one aggregation; the cutoff is the exact 0.99 price quantile of the rows that pass
    the surface filter.
    """
    cutoff = price_cutoff(repair_listings(canonical))
    repaired = canonical.withColumns(repaired_values())
    price_known = F.col("price").isNotNull()
    price_positive = price_known & (F.col("price") > 0)
    surface_ok = price_positive & (F.col("surface_covered") > 0) & (F.col("surface_total") > 0)
    kept = surface_ok & (F.col("price") <= F.lit(cutoff)) if cutoff is not None else F.lit(False)
    return repaired.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(price_known).alias("after_price_known"),
        F.count_if(price_positive).alias("after_price_positive"),
        F.count_if(surface_ok).alias("after_surface"),
        F.count_if(kept).alias("after_outliers"),
    ).withColumn("price_cutoff", F.lit(cutoff).cast("double"))


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Every raw capture that cleaning drops, with the first filter it fails and its raw cells.

    ``raw`` has row_id, listing_id and the original header names. The reasons follow the order of
    the filters, so their rows add up to the drops of ``cleaning_funnel``.
    """
    cells = ("price_aprox_usd", "surface_covered_in_m2", "surface_total_in_m2")
    kept_cells = raw.withColumns({f"_{c}": F.col(c) for c in cells})
    canonical = canonical_listings(kept_cells, ("row_id", "listing_id", *(f"_{c}" for c in cells)))
    cutoff = price_cutoff(repair_listings(canonical))
    surfaces = F.coalesce((F.col("surface_covered") > 0) & (F.col("surface_total") > 0), F.lit(False))
    reason = (
        F.when(F.col("price").isNull(), "price_missing")
        .when(F.col("price") <= 0, "price_not_positive")
        .when(~surfaces, "surface_not_positive")
        .when(F.col("price") > F.lit(cutoff), "price_outlier")
    )
    judged = canonical.withColumns(repaired_values()).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return judged.select("row_id", "listing_id", "reason", *(F.col(f"_{c}").alias(c) for c in cells))


def repair_counts(canonical: DataFrame, per_room: float = SURFACE_PER_ROOM) -> DataFrame:
    """How many values each repair changed among listings with a valid price."""
    valid = canonical.where(F.col("price").isNotNull() & (F.col("price") > 0))
    rooms_filled = F.coalesce("rooms", F.lit(1.0))
    both_null = F.col("surface_covered").isNull() & F.col("surface_total").isNull()
    covered = F.coalesce("surface_covered", "surface_total")
    total = F.coalesce("surface_total", "surface_covered")
    estimate = F.greatest(rooms_filled, F.lit(1.0)) * F.lit(per_room)
    covered_final = F.when(both_null, estimate).otherwise(covered)
    total_before = F.when(both_null, estimate).otherwise(total)
    return valid.agg(
        F.count_if(F.col("floor").isNull()).alias("floor_filled"),
        F.count_if(F.col("rooms").isNull()).alias("rooms_filled"),
        F.count_if(F.col("expenses").isNull()).alias("expenses_filled"),
        F.count_if(rooms_filled < 1).alias("rooms_clipped"),
        F.count_if(both_null).alias("surfaces_estimated"),
        F.count_if(F.col("surface_covered").isNull() & F.col("surface_total").isNotNull()).alias(
            "covered_from_total"
        ),
        F.count_if(total_before < covered_final).alias("total_raised"),
    )


def column_profile(canonical: DataFrame, columns: tuple[str, ...] = CANONICAL_COLUMNS) -> DataFrame:
    """Null count, exact distinct non-null count and an all-null flag per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_distinct(c).alias(f"{c}__distinct")]
    wide = canonical.agg(*aggs)
    return _unpivot_profile(wide, columns, "distinct_count").withColumn(
        "all_null", F.col("null_count") == F.col("_rows")
    ).drop("_rows")


def approx_column_profile(
    canonical: DataFrame, columns: tuple[str, ...] = CANONICAL_COLUMNS, rsd: float = 0.01
) -> DataFrame:
    """Exact null counts and HyperLogLog++ distinct estimates per column, for huge inputs."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.approx_count_distinct(c, rsd).cast("double").alias(f"{c}__distinct"),
        ]
    wide = canonical.agg(*aggs)
    return _unpivot_profile(wide, columns, "approx_distinct").drop("_rows")


def _unpivot_profile(wide: DataFrame, columns: tuple[str, ...], distinct_name: str) -> DataFrame:
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__nulls").alias("null_count"),
            F.col(f"{c}__distinct").alias(distinct_name),
        )
        for c in columns
    ]
    return wide.select("_rows", F.explode(F.array(*entries)).alias("e")).select("_rows", "e.*")


def class_distribution(features: DataFrame) -> DataFrame:
    """Count and percentage of rows per label, largest first, ties by label."""
    counts = features.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (F.lit(100.0) * F.col("rows") / total).alias("pct")).orderBy(
        F.desc("rows"), "label"
    )


def neighborhood_band_mix(labelled_text: DataFrame) -> DataFrame:
    """Per neighborhood text (null as ``nan``): listings and their split across the bands."""
    hood = F.coalesce("neighborhood", F.lit("nan")).alias("neighborhood")
    counts = labelled_text.groupBy(hood).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == "BARATO").alias("barato"),
        F.count_if(F.col("label") == "REGULAR").alias("regular"),
        F.count_if(F.col("label") == "CARO").alias("caro"),
    )
    return counts.withColumn("caro_share", F.col("caro") / F.col("rows"))


def neighborhood_price_per_m2(labelled_text: DataFrame) -> DataFrame:
    """Per neighborhood text: listings, exact median and mean price per m2.

    The median uses the bracketed exact quantile, so a neighborhood holding a large share
    of all rows is narrowed with sketches instead of being sorted in one task.
    """
    data = labelled_text.select(F.coalesce("neighborhood", F.lit("nan")).alias("neighborhood"), "price_per_m2")
    medians = exact_quantiles(data, "price_per_m2", [0.5], group_cols=["neighborhood"])
    means = data.groupBy("neighborhood").agg(F.avg("price_per_m2").alias("mean_price_per_m2"))
    return medians.join(means, on="neighborhood", how="inner").select(
        "neighborhood",
        F.col("rows").cast("long").alias("rows"),
        F.col("q0").alias("median_price_per_m2"),
        "mean_price_per_m2",
    )


def data_quality_report(funnel: DataFrame, repairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Funnel, repair and profile numbers as one ``(metric, value)`` table."""

    def as_metrics(df: DataFrame, prefix: str) -> DataFrame:
        entries = [F.struct(F.lit(f"{prefix}.{c}").alias("metric"), F.col(c).cast("double").alias("value"))
                   for c in df.columns]
        return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    profile_rows = profile.select(
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("profile."), "column", F.lit(".null_count")).alias("metric"),
                         F.col("null_count").cast("double").alias("value")),
                F.struct(F.concat(F.lit("profile."), "column", F.lit(".distinct_count")).alias("metric"),
                         F.col("distinct_count").cast("double").alias("value")),
            )
        ).alias("e")
    ).select("e.*")
    return as_metrics(funnel, "funnel").unionByName(as_metrics(repairs, "repair")).unionByName(profile_rows)
