"""Monthly price level of listings, with the changing mix of listings taken out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.functions.spelling import same_spelling

#: Directions of the scaled equations weaker than this are not determined by the rows.
UNDETERMINED = 1e-10


def normal_equations(rows: DataFrame) -> DataFrame:
    """Rows i, j, total: sums of products of the regression's columns, each pair of columns once.

    ``rows`` has month, neighborhood, property_type, size, rooms and y. Equal categories are summed up
    first, so the number of sums depends on the categories, not on the listings.
    """
    numbers = ["size", "rooms", "y"]
    products = [(a, b) for i, a in enumerate(numbers) for b in numbers[i:]]
    cells = rows.groupBy("month", "neighborhood", "property_type").agg(
        F.count("*").cast("double").alias("one"), *(F.sum(c).alias(c) for c in numbers),
        *(F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products),
    )
    effects = [F.concat(F.lit(f"{c}:"), F.col(c)) for c in ("month", "neighborhood", "property_type")]
    sums = [(a, b, "one") for i, a in enumerate(effects) for b in effects[i:]]
    sums += [(a, F.lit(c), c) for a in effects for c in numbers] + [(F.lit(a), F.lit(b), f"{a}_{b}") for a, b in products]
    entries = F.array(*(F.struct(a.alias("i"), b.alias("j"), F.col(total).alias("total")) for a, b, total in sums))
    return cells.select(F.inline(entries)).groupBy("i", "j").agg(F.sum("total").alias("total"))


def month_effects(equations: DataFrame, months: list[str]) -> list[float | None]:
    """Each month's effect less the first one's by least squares; None if the rows don't determine it."""
    table = equations.toPandas()
    names = sorted({*table["i"], *table["j"]} - {"y"}) + ["y"]
    place = {name: i for i, name in enumerate(names)}
    sums = np.zeros((len(names), len(names)))
    i, j = table["i"].map(place).to_numpy(), table["j"].map(place).to_numpy()
    sums[i, j] = sums[j, i] = table["total"]
    scale = np.sqrt(np.maximum(np.diag(sums)[:-1], 1e-300))
    strength, axes = np.linalg.eigh(sums[:-1, :-1] / np.outer(scale, scale))
    known = strength > UNDETERMINED * strength.max()
    effects = axes[:, known] @ ((axes[:, known].T @ (sums[:-1, -1] / scale)) / strength[known])
    result = []
    for month in months:
        contrast = np.zeros(len(scale))
        contrast[place[f"month:{month}"]] += 1
        contrast[place[f"month:{months[0]}"]] -= 1
        contrast /= scale
        free = np.linalg.norm(axes[:, ~known].T @ contrast) > 1e-5 * np.linalg.norm(contrast)
        result.append(None if free else float(contrast @ effects))
    return result


def price_index(cleaned: DataFrame) -> DataFrame:
    """Rows month, listings, price_index, mean_index; the first month has 100 in both indices.

    ``cleaned`` has month and the canonical columns after cleaning. ``price_index`` compares listings of
    equal size, rooms, neighborhood and type, ``mean_index`` takes the months' means as they are. Spellings
    of one category count as the same, missing ones as a category of their own. Rows without a month are left out.
    """
    categories = {c: F.coalesce(same_spelling(F.col(c)), F.lit("")) for c in ("neighborhood", "property_type")}
    rows = cleaned.where("month is not null").select(
        "month", *(value.alias(c) for c, value in categories.items()), F.ln("surface_covered").alias("size"),
        F.col("rooms").cast("double").alias("rooms"), F.ln(F.col("price") / F.col("surface_covered")).alias("y"),
    )
    means = rows.groupBy("month").agg(F.count("*").alias("listings"), F.avg("y").alias("y")).orderBy("month").collect()
    effects = month_effects(normal_equations(rows), [m.month for m in means]) if means else []
    values = [
        (m.month, m.listings, None if e is None else 100 * float(np.exp(e)), 100 * float(np.exp(m.y - means[0].y)))
        for m, e in zip(means, effects)
    ]
    return cleaned.sparkSession.createDataFrame(values, "month string, listings long, price_index double, mean_index double")
