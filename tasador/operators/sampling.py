"""Seeded, exact, class-stratified train/test splits and cross-validation folds.

Rows are ordered within their class by ``md5("<seed>:<salt>:<row_id>")`` (ties by row id),
so membership depends only on the seed and the row, never on partitioning. The first
``quota`` rows of each class are the test side; folds deal positions round-robin.

A window partitioned by class alone would have three partitions. Instead the hash prefix
buckets each class; the counts per ``(class, bucket)`` are a small table whose running
totals give each bucket's offset, and ranking happens inside the buckets in parallel.
Ordering by bucket then by full hash equals ordering by the full hash, so the ranks are
the same as a single global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.config import CLASS_LABELS, N_FOLDS, SEED, TEST_FRACTION
from tasador.session import checkpoint_table

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_DIGITS = 5
OFFSETS_BROADCAST_LIMIT = 1_000_000


class EmptySplitError(ValueError):
    """A split side would be empty."""


def _bucket_digits(n: int) -> int:
    if n <= ROWS_PER_BUCKET:
        return 1
    return min(MAX_BUCKET_DIGITS, max(1, math.ceil(math.log(n / ROWS_PER_BUCKET, 16))))


def class_counts(df: DataFrame, label_col: str = "label") -> dict[str, int]:
    """Rows per class (a three-row aggregate)."""
    return {r[label_col]: int(r["n"]) for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def rank_within_class(
    df: DataFrame, salt: str, seed: int = SEED, label_col: str = "label", key_col: str = "row_id",
    total_rows: int | None = None, counted_in: DataFrame | None = None,
) -> DataFrame:
    """Add ``class_rank``: the 1-based position of each row in its class's seeded order.

    ``counted_in`` may give a table with the same keys and labels that takes less work to read.
    """
    n = total_rows if total_rows is not None else df.count()
    digits = _bucket_digits(n)
    h = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col(key_col).cast("string")))
    bucket = F.conv(F.substring("_h", 1, digits), 16, 10).cast("long")
    hashed, counted = (
        rows.withColumn("_h", h).withColumn("_bucket", bucket) for rows in (df, df if counted_in is None else counted_in)
    )
    counts = counted.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    running = Window.partitionBy(label_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpoint_table(
        counts.select(label_col, "_bucket", F.coalesce(F.sum("_bn").over(running), F.lit(0)).alias("_boff"))
    )
    side = F.broadcast(offsets) if 3 * 16 ** digits <= OFFSETS_BROADCAST_LIMIT else offsets
    within = Window.partitionBy(label_col, "_bucket").orderBy("_h", key_col)
    return (
        hashed.join(side, on=[label_col, "_bucket"], how="inner")
        .withColumn("class_rank", F.col("_boff") + F.row_number().over(within))
        .drop("_h", "_bucket", "_boff")
    )


def split_quotas(counts: dict[str, int], fraction: float = TEST_FRACTION) -> dict[str, int]:
    """Test rows per class: ``ceil(fraction * n)`` in total, shared by largest remainder.

    Each class gets ``floor(test * n_c / n)``; the rows still missing go one each to the
    classes with the largest fractional remainders, ties to the earlier class.
    """
    n = sum(counts.values())
    test = math.ceil(fraction * n - 1e-9)
    order = [c for c in CLASS_LABELS if c in counts] + sorted(c for c in counts if c not in CLASS_LABELS)
    base = {c: (test * counts[c]) // n for c in order}
    remainders = sorted(order, key=lambda c: (-((test * counts[c]) % n), order.index(c)))
    for c in remainders[: test - sum(base.values())]:
        base[c] += 1
    return base


def with_row_id(df: DataFrame) -> DataFrame:
    """Adds ``row_id`` to rows without a key: a digest of their values, and a number for exact copies.

    Equal tables get equal ids however they are partitioned. Copies are counted before they are
    numbered, so a row that is repeated very often does not have to pass through one task.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    digest = F.md5(F.to_json(F.struct(*df.columns)))
    return numbered.select(F.concat_ws("-", digest, F.col("_copy").cast("string")).alias("row_id"), *df.columns)


def stratified_split(
    df: DataFrame, seed: int = SEED, salt: str = "split", fraction: float = TEST_FRACTION,
    label_col: str = "label", counts: dict[str, int] | None = None,
) -> DataFrame:
    """Add ``is_test``: an exact, seeded, class-stratified test side of ``ceil(fraction*n)`` rows.

    ``counts`` may give the rows per class if they are known.
    """
    counts = counts or class_counts(df, label_col)
    ranked = rank_within_class(df, salt, seed, label_col, total_rows=sum(counts.values()))
    return ranked.withColumn("is_test", within_quota(counts, fraction, label_col)).drop("class_rank")


def within_quota(counts: dict[str, int], fraction: float = TEST_FRACTION, label_col: str = "label") -> Column:
    """Whether ``class_rank`` lies within the test quota of the row's class; false for other classes."""
    n, quotas = sum(counts.values()), split_quotas(counts, fraction) if counts else {}
    if n == 0 or sum(quotas.values()) in (0, n):
        raise EmptySplitError(f"Split of {n} rows leaves one side empty")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label_col) == c, F.lit(q)).otherwise(quota)
    return F.col("class_rank") <= quota


def stratified_folds(
    df: DataFrame, seed: int = SEED, salt: str = "folds", n_folds: int = N_FOLDS, label_col: str = "label",
    counts: dict[str, int] | None = None, counted_in: DataFrame | None = None,
) -> DataFrame:
    """Add ``fold`` in 0..n_folds-1: class-balanced folds whose sizes differ by at most 1.

    Positions run over the classes in class order, so both per-class and total fold
    sizes are balanced. ``counts`` may give the rows per class if they are known, and ``counted_in`` a
    table with the same keys and labels that takes less work to read.
    """
    counts = counts or class_counts(df, label_col)
    order = [c for c in CLASS_LABELS if c in counts] + sorted(c for c in counts if c not in CLASS_LABELS)
    offset = F.lit(0)
    running = 0
    for c in order:
        offset = F.when(F.col(label_col) == c, F.lit(running)).otherwise(offset)
        running += counts[c]
    ranked = rank_within_class(df, salt, seed, label_col, total_rows=running, counted_in=counted_in)
    return ranked.withColumn(
        "fold", F.pmod(F.col("class_rank") - 1 + offset, F.lit(n_folds)).cast("int")
    ).drop("class_rank")
