"""Derived ratios, category vocabularies, price bands and scaling.

Fitting returns small state (vocabulary table, two thresholds, nine means and
deviations); applying it is a projection or a join with a broadcast of checked size, so
training and scoring share the same expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import (
    BAND_QUANTILES,
    CATEGORICAL_COLUMNS,
    CLASS_LABELS,
    FEATURE_COLUMNS,
    SCALED_COLUMNS,
    UNKNOWN_CATEGORY,
)
from tasador.functions import expressions as X
from tasador.operators.quantiles import exact_quantile_values
from tasador.session import checkpoint_table

# A vocabulary larger than this is joined with a shuffle instead of a broadcast.
VOCABULARY_BROADCAST_LIMIT = 1_000_000


def add_ratios(df: DataFrame) -> DataFrame:
    """Add price_per_m2, room_density and expenses_ratio; null, NaN and infinity give 0."""
    return df.withColumns(
        {
            "price_per_m2": X.price_per_m2(F.col("price"), F.col("surface_covered"), F.col("surface_total")),
            "room_density": X.room_density(F.col("rooms"), F.col("surface_total")),
            "expenses_ratio": X.expenses_ratio(F.col("expenses"), F.col("price")),
        }
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Code table ``(column, value, code)`` for each categorical column.

    Distinct values (null as the text ``nan``) sorted by Unicode code point are coded
    0..K-1; ``Unknown`` is appended as K unless it is already a value. The distinct step is
    a partial aggregation, and the distinct values are ranked in ranges.
    """
    stacked = None
    for c in columns:
        part = df.select(F.lit(c).alias("column"), X.category_text(F.col(c)).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    distinct = stacked.distinct()
    real = distinct.select("column", "value", F.lit(0).alias("appended"))
    extra = (
        distinct.select("column").distinct()
        .select("column", F.lit(UNKNOWN_CATEGORY).alias("value"))
        .join(distinct, on=["column", "value"], how="left_anti")
        .select("column", "value", F.lit(1).alias("appended"))
    )
    # Ranges of sorted values are ranked on their own; running totals of their sizes join them.
    binary = F.col("value").cast("binary")
    ranged = checkpoint_table(
        real.unionByName(extra).repartitionByRange("column", "appended", binary).withColumn("_part", F.spark_partition_id())
    )
    sizes = ranged.groupBy("column", "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("column").orderBy("_part")) - F.col("_size")
    offsets = sizes.select("column", "_part", before.alias("_before"))
    order = Window.partitionBy("column", "_part").orderBy("appended", binary)
    return ranged.join(offsets, ["column", "_part"]).select(
        "column", "value", (F.col("_before") + F.row_number().over(order) - 1).cast("int").alias("code")
    )


def encode_categories(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    text_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """Replace each categorical column by its integer code; unseen values get ``Unknown``'s.

    ``text_columns`` may give the text to look up per column (default: the column itself,
    null as ``nan``). Matching is exact: case, white space and accents matter.
    """
    size = vocabulary.count()
    # The Unknown code of each column is one number of a small table: use it as a literal.
    unknown_codes = {
        r["column"]: r["code"]
        for r in vocabulary.where(F.col("value") == UNKNOWN_CATEGORY).select("column", "code").collect()
    }
    out = df
    for c in columns:
        text = (text_columns or {}).get(c, X.category_text(F.col(c)))
        codes = vocabulary.where(F.col("column") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(f"_{c}_code")
        )
        side = F.broadcast(codes) if size <= VOCABULARY_BROADCAST_LIMIT else codes
        out = (
            out.withColumn(f"_{c}_text", text)
            .join(side, F.col(f"_{c}_text") == F.col(f"_{c}_value"), "left")
            .withColumn(c, F.coalesce(F.col(f"_{c}_code"), F.lit(unknown_codes.get(c))).cast("int"))
            .drop(f"_{c}_text", f"_{c}_value", f"_{c}_code")
        )
    return out


@dataclass(frozen=True)
class BandThresholds:
    """Price-per-m2 cutoffs: at most p33 is BARATO, at most p66 REGULAR, above is CARO."""

    p33: float
    p66: float


class EmptyInputError(ValueError):
    """No listing survived cleaning, so nothing can be fitted."""


def band_thresholds(df: DataFrame, quantiles: Sequence[float] = BAND_QUANTILES) -> BandThresholds:
    """Exact linearly interpolated 0.33 and 0.66 quantiles of price_per_m2."""
    values = exact_quantile_values(df, "price_per_m2", quantiles)
    if values is None:
        raise EmptyInputError("No listing left to compute price band thresholds")
    return BandThresholds(values[0], values[1])


def price_band(value: Column, thresholds: BandThresholds) -> Column:
    """Band label of a price per m2; a value equal to a cutoff goes to the lower band."""
    return (
        F.when(value <= F.lit(thresholds.p33), F.lit("BARATO"))
        .when(value <= F.lit(thresholds.p66), F.lit("REGULAR"))
        .otherwise(F.lit("CARO"))
    )


def assign_price_band(df: DataFrame, thresholds: BandThresholds) -> DataFrame:
    """Add the ``label`` column from price_per_m2."""
    return df.withColumn("label", price_band(F.col("price_per_m2"), thresholds))


def class_index(label: Column) -> Column:
    """Position of a label in class order (BARATO, CARO, REGULAR) as a double."""
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(CLASS_LABELS))):
        expr = F.when(label == name, F.lit(float(i))).otherwise(expr)
    return expr


@dataclass(frozen=True)
class ScalerStats:
    """Mean and population deviation per scaled column; a constant column has deviation 1."""

    mean: dict[str, float]
    scale: dict[str, float]

    def as_rows(self) -> list[tuple[str, float, float]]:
        return [(c, self.mean[c], self.scale[c]) for c in self.mean]


def fit_scaler(df: DataFrame, columns: Sequence[str] = SCALED_COLUMNS) -> ScalerStats:
    """Mean and population standard deviation of each column in one aggregation pass."""
    aggs = []
    for c in columns:
        aggs += [
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_pop(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs).first()
    mean, scale = {}, {}
    for c in columns:
        mean[c] = float(row[f"{c}__mean"]) if row[f"{c}__mean"] is not None else 0.0
        std = row[f"{c}__std"]
        constant = row[f"{c}__min"] == row[f"{c}__max"] or std is None or std == 0.0
        scale[c] = 1.0 if constant else float(std)
    return ScalerStats(mean, scale)


def standardize(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """Replace each scaled column by ``(value - mean) / deviation``."""
    return df.withColumns(
        {c: (F.col(c) - F.lit(stats.mean[c])) / F.lit(stats.scale[c]) for c in stats.mean}
    )


def feature_array(columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """The model features as one ``array<double>`` in vector order."""
    return F.array(*[F.col(c).cast("double") for c in columns])
