"""Exact and approximate quantiles that scale past one aggregation buffer.

Spark's ``percentile`` is exact but keeps every value of a group in one buffer, which
does not hold for a 100 TB table or for one neighborhood that carries a tenth of all rows.
``exact_quantiles`` finds the same order statistics, at every size in the same way:

1. count each distinct value of every group (partial aggregation, so ties collapse before
   the shuffle);
2. spread the counted values over partitions by range and add up each partition;
3. running totals of these few sums tell which partitions hold the wanted positions, and
   only their values are ranked, each partition on its own.

The input is read once, and no task holds more than one range of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import checkpoint_table

_GROUP = "_qgroup"


def _interpolate(low: Column, high: Column, share: Column) -> Column:
    """Linear interpolation, anchored at the nearer of the two values."""
    gap = high - low
    return (
        F.when((low == high) | (share == 0), low)
        .when(share >= 0.5, high - gap * (F.lit(1.0) - share))
        .otherwise(low + gap * share)
    )


def exact_quantiles(
    df: DataFrame, value_col: str, quantiles: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col``, per group.

    A quantile ``q`` of ``n`` values lies at position ``q * (n - 1)``, counting from 0.
    Returns one row per group with the group columns, ``rows`` (non-null values) and one
    column ``q0, q1, ...`` per requested quantile. Null and NaN values are ignored; a null
    group is a group, and a group is present only if it has a value.
    """
    keys = list(group_cols) or [_GROUP]
    value = F.col(value_col).cast("double").alias("_v")
    values = df.select(*(group_cols or [F.lit(0).alias(_GROUP)]), value).where("_v is not null and not isnan(_v)")
    counted = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranged = checkpoint_table(counted.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()))

    group = Window.partitionBy(*keys)
    upto = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ranged.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size")).select(
        *keys, "_part", "_size", (F.sum("_size").over(upto) - F.col("_size")).alias("_before"),
        F.sum("_size").over(group).alias("rows"),
    )
    places = [F.lit(float(q)) * (F.col("rows") - 1) for q in quantiles]
    lower = [F.floor(place) for place in places]
    upper = [F.least(low + 1, F.col("rows") - 1) for low in lower]

    def holds(first: Column, size: Column, position: Column) -> Column:
        return (first <= position) & (position < first + size)

    wanted = F.array_contains(
        F.array(*[holds(F.col("_before"), F.col("_size"), p) for p in lower + upper]), True
    )
    found = parts.where(wanted).select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_part").alias("_in"), "_before", "rows")
    same = F.col("_part") == F.col("_in")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    inside = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.join(found, same).withColumn("_first", F.col("_before") + F.sum("_n").over(inside) - F.col("_n"))

    def value_at(position: Column) -> Column:
        return F.max(F.when(holds(F.col("_first"), F.col("_n"), position), F.col("_v")))

    ends = [value_at(p).alias(f"_{side}{i}") for side, ps in (("low", lower), ("high", upper)) for i, p in enumerate(ps)]
    result = ranked.groupBy(*keys).agg(F.first("rows").alias("rows"), *ends)
    return result.select(
        *group_cols, "rows",
        *[
            _interpolate(F.col(f"_low{i}"), F.col(f"_high{i}"), places[i] - lower[i]).alias(f"q{i}")
            for i in range(len(quantiles))
        ],
    )


def exact_quantile_values(df: DataFrame, value_col: str, quantiles: Sequence[float]) -> list[float] | None:
    """Exact quantiles of a whole column as Python floats; None when it has no value."""
    row = exact_quantiles(df, value_col, quantiles).first()
    if row is None:
        return None
    return [float(row[f"q{i}"]) for i in range(len(quantiles))]


def approx_quantile_values(
    df: DataFrame, value_col: str, quantiles: Sequence[float], accuracy: int = 100_000
) -> list[float] | None:
    """Approximate quantiles from a mergeable sketch: each is an input value whose rank
    is within ``1 / accuracy`` of the wanted share."""
    row = df.agg(F.percentile_approx(F.col(value_col).cast("double"), list(quantiles), accuracy).alias("v")).first()
    if row is None or row["v"] is None:
        return None
    return [float(v) for v in row["v"]]
