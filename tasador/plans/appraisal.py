"""Expected prices per square metre, from models that never saw the listing they appraise.

Listings are dealt into folds by their id, all captures of a listing into one, and the rows of each
fold are appraised by a forest fitted on the other folds. Prices are only the target of the fit.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import MAX_BINS, N_FOLDS, SEED
from tasador.plans.training import CONCURRENT_FITS, VECTOR, fit_partitions
from tasador.session import checkpoint_partitions

#: What the models see of a listing.
APPRAISAL_FEATURES = (
    "surface_covered", "surface_total", "floor", "rooms", "expenses", "room_density", "neighborhood", "property_type",
)
#: Large leaves and shallow trees, since asking prices vary a lot between similar listings.
TREES = 50
DEPTH = 8
LEAF_ROWS = 20
#: Bound on the rows each model is fitted on, chosen by a hash of their listing. All rows are appraised.
MAX_FIT_ROWS = 400_000
#: The target is rounded to whole units of which the highest price has at most this many digits. Sums
#: of whole numbers are exact, so the trees do not depend on the order in which Spark adds them up.
TARGET_DIGITS = 5


def appraisal_folds(rows: DataFrame) -> DataFrame:
    """Adds ``fold`` by a hash of the listing; with two listings or more, at least two folds have rows."""
    ends = rows.agg(F.min("listing_id").alias("first"), F.max("listing_id").alias("last")).first()
    for salt in itertools.count():
        dealt = rows.withColumn("fold", F.pmod(F.xxhash64("listing_id", F.lit(salt)), F.lit(N_FOLDS)).cast("int"))
        if ends["first"] == ends["last"] or dealt.agg(F.min("fold") < F.max("fold")).first()[0]:
            return dealt


def appraise_listings(rows: DataFrame) -> DataFrame:
    """Rows row_id, listing_id, price_per_m2, expected_price_per_m2 and gap, one per row.

    ``rows`` has the ids, the actual price_per_m2 and the features, categories as codes. The gap is
    the actual over the expected price, less one. Without any other listing both are null.
    """
    keep = ["row_id", "listing_id", "price_per_m2", "fold"]
    vectors = VectorAssembler(inputCols=list(APPRAISAL_FEATURES), outputCol=VECTOR).transform(appraisal_folds(rows))
    size = rows.count()
    table = checkpoint_partitions(
        vectors.select(*keep, VECTOR).repartition(fit_partitions(size), "row_id").sortWithinPartitions("row_id")
    )
    folds = {r["fold"]: r["highest"] for r in table.groupBy("fold").agg(F.max("price_per_m2").alias("highest")).collect()}
    if len(folds) < 2:
        return with_gap(table.withColumn("prediction", F.lit(None).cast("double")))
    chosen = F.pmod(F.xxhash64("listing_id", F.lit("fit")), F.lit(size)) < MAX_FIT_ROWS

    def appraised(fold: int) -> DataFrame:
        forest = RandomForestRegressor(
            featuresCol=VECTOR, labelCol="target", numTrees=TREES, maxDepth=DEPTH, maxBins=MAX_BINS,
            minInstancesPerNode=LEAF_ROWS, featureSubsetStrategy="onethird", seed=SEED,
        )
        highest = max(price for other, price in folds.items() if other != fold)
        unit = 10.0 ** (math.floor(math.log10(highest)) + 1 - TARGET_DIGITS)
        target = F.greatest(F.round(F.col("price_per_m2") / unit), F.lit(1.0))
        others = table.where(F.col("fold") != fold)
        sample = others.where(chosen) if size > MAX_FIT_ROWS else others
        model = forest.fit(sample.select("row_id", VECTOR, target.alias("target")))
        return model.transform(table.where(F.col("fold") == fold)).withColumn("prediction", F.col("prediction") * unit)

    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        parts = list(pool.map(appraised, sorted(folds)))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return with_gap(whole)


def with_gap(rows: DataFrame) -> DataFrame:
    expected = F.col("prediction")
    return rows.select(
        "row_id", "listing_id", "price_per_m2", expected.alias("expected_price_per_m2"),
        (F.col("price_per_m2") / expected - 1).alias("gap"),
    )
