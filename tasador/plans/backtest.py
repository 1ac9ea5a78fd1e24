"""How well a model trained on earlier captures bands the listings of the next quarter."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tasador.operators.features import encode_categories, fit_scaler, price_band
from tasador.plans.prepare import PreparedListings, clean_listings, prepare_from_clean
from tasador.plans.training import fit_partitions, forests_of, predict

SCHEMA = (
    "quarter string, train_rows bigint, test_rows bigint, train_p33 double, train_p66 double, test_p33 double, "
    "test_p66 double, agreement double, accuracy double"
)
TREES = 50
#: Quarters that are prepared and fitted side by side; results do not depend on it.
CONCURRENT_QUARTERS = 3


def prepared_side(captures: DataFrame) -> PreparedListings | None:
    """One side of a backtest, prepared from its own rows alone; None if cleaning keeps none."""
    trimmed = clean_listings(captures)
    return None if trimmed.price_cutoff is None else prepare_from_clean(trimmed.rows, trimmed.price_cutoff)


def backtest_quarter(captures: DataFrame, quarter: str, n_trees: int = TREES) -> Row | None:
    """The result for one quarter; ``captures`` has each row's own quarter as text."""
    train = prepared_side(captures.where(F.col("quarter") < quarter))
    test = prepared_side(captures.where(F.col("quarter") == quarter)) if train else None
    if test is None:
        return None
    rows = train.features.count()
    fitted = train.features.repartition(fit_partitions(rows), "row_id").sortWithinPartitions("row_id")
    scaler = fit_scaler(fitted)
    forest = forests_of(fitted, scaler, rows)(n_trees)
    coded = encode_categories(test.labelled_text, train.vocabulary)
    agrees = price_band(F.col("price_per_m2"), train.thresholds) == F.col("label")
    right = predict(forest, coded.withColumn("agrees", agrees), scaler).agg(
        F.count("*"), F.avg(F.col("agrees").cast("int")), F.avg((F.col("prediction") == F.col("label")).cast("int"))
    ).first()
    cuts = (train.thresholds.p33, train.thresholds.p66, test.thresholds.p33, test.thresholds.p66)
    return Row(quarter, rows, right[0], *cuts, right[1], right[2])


def backtest_by_quarter(captures: DataFrame, n_trees: int = TREES) -> DataFrame:
    """One row per UTC quarter of ``scraped_at`` that has listings of its own and earlier ones.

    Both sides are cleaned, cut into bands and labelled from their own rows. ``agreement`` is the
    share of the quarter's listings whose band is the same under the earlier cutoffs, ``accuracy``
    the share for which the model predicts it.
    """
    spark = captures.sparkSession
    utc = F.to_utc_timestamp("scraped_at", spark.conf.get("spark.sql.session.timeZone"))
    dated = captures.withColumn("quarter", F.concat(F.year(utc).cast("string"), F.lit("Q"), F.quarter(utc).cast("string")))
    quarters = sorted(r["quarter"] for r in dated.select("quarter").distinct().collect())
    with ThreadPoolExecutor(max_workers=CONCURRENT_QUARTERS) as pool:
        results = list(pool.map(lambda quarter: backtest_quarter(dated, quarter, n_trees), quarters[1:]))
    return spark.createDataFrame([r for r in results if r], SCHEMA)
