"""Preparation: raw listings to the labelled feature table.

One lazy plan per stage with three global statistics, computed in order: the 0.99
price cutoff, then the vocabularies and the band thresholds over the trimmed rows. The
statistics are small and come back to the driver as literals; row data never does.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import CANONICAL_COLUMNS, CATEGORICAL_COLUMNS, FEATURE_COLUMNS, SCALED_COLUMNS
from tasador.functions.expressions import computed
from tasador.operators.cleaning import TrimmedListings, repair_listings, trim_price_outliers
from tasador.operators.features import (
    BandThresholds,
    EmptyInputError,
    add_ratios,
    assign_price_band,
    band_thresholds,
    encode_categories,
    fit_vocabulary,
)
from tasador.operators.sampling import with_row_id
from tasador.session import checkpoint_table
from tasador.sources.listings import canonical_listings

#: What identifies a row of the canonical export, which has no row id.
FEED_KEYS = ("listing_id", "exported_at")


def clean_listings(raw: DataFrame, key_columns: tuple[str, ...] = ("row_id",)) -> TrimmedListings:
    """Canonical, repaired and outlier-trimmed listings, one row per surviving input row."""
    typed = canonical_listings(raw, key_columns)
    # Every cell is parsed once; otherwise each filter and repair that needs a number parses it again.
    parsed = computed(typed, {c: F.col(c) for c in CANONICAL_COLUMNS})
    repaired = repair_listings(parsed)
    return trim_price_outliers(repaired)


@dataclass(frozen=True)
class PreparedListings:
    """The labelled feature table and the state fitted while building it.

    One that was read back from files has no cleaned and no labelled rows.
    """

    features: DataFrame
    cleaned: DataFrame | None
    labelled_text: DataFrame | None
    vocabulary: DataFrame
    thresholds: BandThresholds
    price_cutoff: float


def prepare_from_clean(
    cleaned: DataFrame,
    price_cutoff_value: float | None,
    key_columns: tuple[str, ...] = ("row_id",),
    materialize: bool = True,
    feature_keys: tuple[str, ...] | None = None,
) -> PreparedListings:
    """Ratios, vocabularies, thresholds and labels over already cleaned listings.

    An empty cleaned table is an error. With ``materialize`` the cleaned rows are
    checkpointed once, since three global statistics and every later job read them.
    ``feature_keys`` (default: ``key_columns``) are the key columns kept in the feature
    table; the cleaned and labelled tables keep all of ``key_columns``.
    """
    if price_cutoff_value is None:
        raise EmptyInputError("No listing survived cleaning")
    if materialize:
        cleaned = checkpoint_table(cleaned)
    with_ratios = add_ratios(cleaned)
    vocabulary = checkpoint_table(fit_vocabulary(with_ratios))
    thresholds = band_thresholds(with_ratios)
    labelled = assign_price_band(with_ratios, thresholds)
    encoded = encode_categories(labelled, vocabulary)
    features = encoded.select(*(feature_keys or key_columns), *FEATURE_COLUMNS, "label")
    return PreparedListings(features, cleaned, labelled, vocabulary, thresholds, price_cutoff_value)


def prepare_listings(raw: DataFrame) -> PreparedListings:
    """Build the labelled feature table from raw listing captures keyed by ``row_id``."""
    trimmed = clean_listings(raw)
    return prepare_from_clean(trimmed.rows, trimmed.price_cutoff)


def prepare_listing_feed(feed: DataFrame) -> PreparedListings:
    """Build the labelled feature table from the canonical export, fitted on it alone.

    The export has no row id, so its rows are keyed by ``(listing_id, exported_at)``;
    identical input rows give identical output rows.
    """
    trimmed = clean_listings(feed, key_columns=FEED_KEYS)
    return prepare_from_clean(trimmed.rows, trimmed.price_cutoff, key_columns=FEED_KEYS)


def write_feature_table(
    spark: SparkSession, prepared: PreparedListings, path: str, key_columns: tuple[str, ...] = ("row_id",)
) -> DataFrame:
    """Persist the feature table, its column order, vocabularies and thresholds; read it back.

    Layout under ``path``: ``features/`` (Parquet, replaced on every write),
    ``vocabulary/`` (Parquet) and ``meta/`` (one JSON record with the feature order, label
    column, p33, p66 and the price cutoff). Writing twice gives the same content.
    """
    base = path.rstrip("/")
    prepared.features.select(*key_columns, *FEATURE_COLUMNS, "label").write.mode("overwrite").parquet(f"{base}/features")
    prepared.vocabulary.write.mode("overwrite").parquet(f"{base}/vocabulary")
    meta = {
        "key_columns": list(key_columns),
        "feature_columns": list(FEATURE_COLUMNS),
        "scaled_columns": list(SCALED_COLUMNS),
        "categorical_columns": list(CATEGORICAL_COLUMNS),
        "label_column": "label",
        "p33": prepared.thresholds.p33,
        "p66": prepared.thresholds.p66,
        "price_cutoff": prepared.price_cutoff,
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{base}/meta"
    )
    return read_feature_table(spark, base)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written feature table with its columns in the recorded order."""
    base = path.rstrip("/")
    meta = json.loads(spark.read.text(f"{base}/meta").first()["value"])
    return spark.read.parquet(f"{base}/features").select(*meta["key_columns"], *meta["feature_columns"], meta["label_column"])


def read_feature_table_meta(spark: SparkSession, path: str) -> dict:
    """The recorded feature order and thresholds of a written feature table."""
    return json.loads(spark.read.text(f"{path.rstrip('/')}/meta").first()["value"])


def read_prepared(spark: SparkSession, path: str) -> PreparedListings:
    """A written feature table with its vocabularies and thresholds, ready for training.

    Rows without a row id get one from their values.
    """
    features, meta = read_feature_table(spark, path), read_feature_table_meta(spark, path)
    if "row_id" not in features.columns:
        features = checkpoint_table(with_row_id(features))
    vocabulary = spark.read.parquet(f"{path.rstrip('/')}/vocabulary")
    thresholds = BandThresholds(meta["p33"], meta["p66"])
    return PreparedListings(features, None, None, vocabulary, thresholds, meta["price_cutoff"])
