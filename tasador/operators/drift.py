"""Distribution drift between a reference and a current set of rows.

Numeric drift is the standardized mean shift ``|mean_ref - mean_cur| / std_pop_ref``
(a zero deviation counts as 1); categorical drift is the total variation distance
``0.5 * sum |p - q|`` over the categories of either side. All columns of a table are
measured in one conditional aggregation, so the rows are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import CATEGORICAL_DRIFT_LIMIT, NUMERIC_DRIFT_LIMIT


def numeric_drift(
    df: DataFrame, is_current: Column, columns: Sequence[str], limit: float = NUMERIC_DRIFT_LIMIT
) -> DataFrame:
    """One row per column: ``column, drift, flagged`` (reference rows are ``~is_current``)."""
    aggs = []
    for c in columns:
        ref = F.when(~is_current, F.col(c))
        cur = F.when(is_current, F.col(c))
        aggs += [
            F.avg(ref).alias(f"{c}__ref_mean"),
            F.stddev_pop(ref).alias(f"{c}__ref_std"),
            F.avg(cur).alias(f"{c}__cur_mean"),
        ]
    wide = df.agg(*aggs)
    entries = []
    for c in columns:
        std = F.col(f"{c}__ref_std")
        scale = F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std)
        drift = F.abs(F.col(f"{c}__ref_mean") - F.col(f"{c}__cur_mean")) / scale
        entries.append(F.struct(F.lit(c).alias("column"), drift.alias("drift")))
    out = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.withColumn("flagged", F.coalesce(F.col("drift") > F.lit(limit), F.lit(False)))


def categorical_drift(
    df: DataFrame, is_current: Column, columns: Sequence[str], limit: float = CATEGORICAL_DRIFT_LIMIT
) -> DataFrame:
    """One row per column: total variation distance between reference and current shares.

    Categories seen on one side only have share 0 on the other. The counting is a
    partial aggregation by ``(column, value)``, and only that small table is windowed.
    """
    stacked = df.select(
        is_current.alias("_cur"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("e"),
    ).select("_cur", "e.column", "e.value")
    counts = stacked.groupBy("column", "value").agg(
        F.count_if(~F.col("_cur")).alias("n_ref"), F.count_if(F.col("_cur")).alias("n_cur")
    )
    per_column = Window.partitionBy("column")
    shares = counts.select(
        "column",
        F.try_divide("n_ref", F.sum("n_ref").over(per_column)).alias("p"),
        F.try_divide("n_cur", F.sum("n_cur").over(per_column)).alias("q"),
    )
    drift = shares.groupBy("column").agg((F.lit(0.5) * F.sum(F.abs(F.col("p") - F.col("q")))).alias("drift"))
    present = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _i int")
    out = present.join(drift, on="column", how="left").orderBy("_i").drop("_i")
    return out.withColumn("flagged", F.coalesce(F.col("drift") > F.lit(limit), F.lit(False)))


def drift_report(numeric: DataFrame, categorical: DataFrame, target: DataFrame) -> DataFrame:
    """Union of numeric, categorical and target drift with the limit each one used."""
    return (
        numeric.select(F.lit("numeric").alias("kind"), "column", "drift",
                       F.lit(NUMERIC_DRIFT_LIMIT).alias("threshold"), "flagged")
        .unionByName(categorical.select(F.lit("categorical").alias("kind"), "column", "drift",
                                        F.lit(CATEGORICAL_DRIFT_LIMIT).alias("threshold"), "flagged"))
        .unionByName(target.select(F.lit("target").alias("kind"), F.lit("label").alias("column"), "drift",
                                   F.lit(CATEGORICAL_DRIFT_LIMIT).alias("threshold"), "flagged"))
    )


def utc_month(ts: Column, session_time_zone: str) -> Column:
    """Calendar month ``YYYY-MM`` of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_time_zone), "yyyy-MM")


def monthly_drift(
    df: DataFrame,
    month: Column,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Drift of every month against the previous calendar month.

    One row per (month with rows, column). Numeric columns use the previous month as the
    reference of ``numeric_drift``; categorical columns use total variation of shares. The
    drift is null, and not flagged, when the previous month has no rows.
    """
    data = df.withColumn("_month", month)
    prev_of = F.date_format(F.add_months(F.to_date(F.concat(F.col("_month"), F.lit("-01"))), -1), "yyyy-MM")
    # Numeric: per-month mean and population deviation, then a join with the month before.
    stats = data.groupBy("_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(c).alias(f"{c}__mean") for c in numeric_columns],
        *[F.stddev_pop(c).alias(f"{c}__std") for c in numeric_columns],
    )
    prev = stats.select(
        F.col("_month").alias("_prev"),
        *[F.col(f"{c}__mean").alias(f"{c}__pmean") for c in numeric_columns],
        *[F.col(f"{c}__std").alias(f"{c}__pstd") for c in numeric_columns],
    )
    paired = stats.withColumn("_prev", prev_of).join(prev, on="_prev", how="left")
    numeric_entries = []
    for c in numeric_columns:
        std = F.col(f"{c}__pstd")
        scale = F.when(std == 0, F.lit(1.0)).otherwise(std)
        drift = F.abs(F.col(f"{c}__pmean") - F.col(f"{c}__mean")) / scale
        numeric_entries.append(
            F.struct(F.lit(c).alias("column"), F.lit("numeric").alias("kind"), drift.alias("drift"),
                     F.lit(NUMERIC_DRIFT_LIMIT).alias("_limit"))
        )
    numeric = paired.select(F.col("_month").alias("month"), F.explode(F.array(*numeric_entries)).alias("e")).select(
        "month", "e.*"
    )
    # Categorical: shares per (month, column, value), compared with the month before.
    stacked = data.select(
        "_month",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in categorical_columns])
        ).alias("e"),
    ).select("_month", "e.column", "e.value")
    counts = stacked.groupBy("_month", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("_month", "column")))
    cur = shares.select(F.col("_month").alias("month"), "column", "value", F.col("share").alias("q"))
    nxt = F.date_format(F.add_months(F.to_date(F.concat(F.col("_month"), F.lit("-01"))), 1), "yyyy-MM")
    before = shares.select(nxt.alias("month"), "column", "value", F.col("share").alias("p"))
    # Null is a category of its own, so the values are matched null-safely.
    c, b = cur.alias("c"), before.alias("b")
    paired_shares = c.join(
        b,
        (F.col("c.month") == F.col("b.month"))
        & (F.col("c.column") == F.col("b.column"))
        & F.col("c.value").eqNullSafe(F.col("b.value")),
        "full",
    ).select(
        F.coalesce("c.month", "b.month").alias("month"),
        F.coalesce("c.column", "b.column").alias("column"),
        F.col("b.p").alias("p"),
        F.col("c.q").alias("q"),
    )
    tv = (
        paired_shares
        .groupBy("month", "column")
        .agg((F.lit(0.5) * F.sum(F.abs(F.coalesce("p", F.lit(0.0)) - F.coalesce("q", F.lit(0.0))))).alias("tv"))
    )
    months = stats.select(F.col("_month").alias("month"), F.col("_rows"))
    has_prev = stats.select(F.col("_month").alias("_p"), F.lit(True).alias("_has_prev"))
    month_pairs = months.withColumn("_p", F.date_format(
        F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM"
    )).join(has_prev, on="_p", how="left")
    cat_grid = month_pairs.withColumn("column", F.explode(F.array(*[F.lit(c) for c in categorical_columns])))
    categorical = cat_grid.join(tv, on=["month", "column"], how="left").select(
        "month", "column", F.lit("categorical").alias("kind"),
        F.when(F.col("_has_prev"), F.col("tv")).alias("drift"),
        F.lit(CATEGORICAL_DRIFT_LIMIT).alias("_limit"),
    )
    out = numeric.unionByName(categorical)
    return out.select(
        "month", "column", "kind", "drift",
        F.coalesce(F.col("drift") > F.col("_limit"), F.lit(False)).alias("flagged"),
    )
