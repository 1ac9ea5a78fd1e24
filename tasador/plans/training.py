"""Training run: split, scale, check drift, choose the tree count, fit, evaluate,
cross-validate and save the model bundle with its run metadata.

The feature table is prepared and checkpointed once; every fit reads that table. The
driver sequences the fits (up to four search fits, the final fit and five fold fits)
and only collects statistics: counts, accuracies, importances and the fitted trees.

Forest inputs are hash-partitioned by ``row_id`` into a partition count that depends
only on the row count and sorted within partitions, so bootstrap samples, and with
them the trees, are the same on every run with the same data and seed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.config import (
    CATEGORICAL_COLUMNS,
    CLASS_LABELS,
    EARLY_STOP_MIN_GAIN,
    EARLY_STOP_PATIENCE,
    FEATURE_COLUMNS,
    FEATURES_PER_SPLIT,
    MAX_BINS,
    MAX_DEPTH,
    MIN_SAMPLES_LEAF,
    MIN_SAMPLES_SPLIT,
    MODEL_VERSION,
    N_FOLDS,
    SCALED_COLUMNS,
    SEED,
    TREE_CANDIDATES,
)
from tasador.operators import evaluation as E
from tasador.operators.drift import categorical_drift, drift_report, numeric_drift
from tasador.operators.features import BandThresholds, ScalerStats, class_index, fit_scaler, standardize
from tasador.operators.forest import ForestGrower
from tasador.operators.sampling import (
    class_counts,
    rank_within_class,
    split_quotas,
    stratified_folds,
    stratified_split,
    within_quota,
)
from tasador.plans.prepare import PreparedListings
from tasador.session import checkpoint_partitions, checkpoint_table

ROWS_PER_FIT_PARTITION = 1_000_000
MIN_FIT_PARTITIONS = 8
# Independent fits submitted together from driver threads (Spark schedules their jobs
# side by side); the results do not depend on this number.
CONCURRENT_FITS = 6
# Each concurrent fit keeps its own copy of its rows, so fits of many rows take turns.
CONCURRENT_FIT_ROWS = 6_000_000
# From this many rows on, a fit remembers the node that each row has reached in every tree. Without that,
# each level sends all rows through the levels above it again; few rows take longer with it.
REMEMBER_NODES_ROWS = 100_000
# MLlib's time grows faster than the rows. Above this many, trees are grown by ``ForestGrower``, whose jobs take
# longer on few rows.
MLLIB_ROWS = 1_000_000

VECTOR = "features_vector"
LABEL_INDEX = "label_index"


# ----------------------------------------------------------------------------- forest

def forest_estimator(n_trees: int, seed: int = SEED, n_rows: int = 0) -> RandomForestClassifier:
    """The price-band forest: depth 15, 5 rows per leaf, 3 features per split, bootstrap.

    ``n_rows``, the rows to fit, only affects the time that it takes; the trees are the same.
    """
    return RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=LABEL_INDEX,
        numTrees=n_trees,
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=MIN_SAMPLES_LEAF,
        featureSubsetStrategy=str(FEATURES_PER_SPLIT),
        bootstrap=True,
        subsamplingRate=1.0,
        maxBins=MAX_BINS,
        seed=seed,
        maxMemoryInMB=512,
        cacheNodeIds=n_rows >= REMEMBER_NODES_ROWS,
        # Lost nodes follow from the few levels above, so they need no copy in the shared folder.
        checkpointInterval=-1,
    )


def assemble(df: DataFrame, scaler: ScalerStats) -> DataFrame:
    """Standardize the nine numeric columns and assemble the eleven features as a vector."""
    scaled = standardize(df, scaler)
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol=VECTOR).transform(scaled)


def _label_column(df: DataFrame) -> DataFrame:
    meta = {"ml_attr": {"type": "nominal", "name": LABEL_INDEX, "vals": list(CLASS_LABELS)}}
    return df.withColumn(LABEL_INDEX, class_index(F.col("label")).alias(LABEL_INDEX, metadata=meta))


def fit_partitions(n_rows: int) -> int:
    """Partitions of the training table: a function of the row count only."""
    return max(MIN_FIT_PARTITIONS, math.ceil(n_rows / ROWS_PER_FIT_PARTITION))


def fits_at_once(n_rows: int) -> int:
    """How many fits of ``n_rows`` rows may run side by side."""
    return min(CONCURRENT_FITS, max(1, CONCURRENT_FIT_ROWS // max(1, n_rows)))


def fit_forest(train: DataFrame, scaler: ScalerStats, n_trees: int, n_rows: int) -> RandomForestClassificationModel:
    """Fit a forest on all rows of ``train``, a part of the training table.

    It is a filter over the table built by ``split_state``, which is hash-partitioned
    by row id and sorted within partitions; a filter keeps that layout, so each fit sees
    the same partitions in the same order on every run and needs no shuffle of its own.
    """
    rows = _label_column(assemble(train, scaler)).select(VECTOR, LABEL_INDEX)
    return forest_estimator(n_trees, n_rows=n_rows).fit(rows)


def forests_of(train: DataFrame, scaler: ScalerStats, n_rows: int) -> Callable[[int], RandomForestClassificationModel]:
    """Fits forests of any number of trees on all rows of ``train``, a part of the training table."""
    if n_rows <= MLLIB_ROWS:
        return lambda n_trees: fit_forest(train, scaler, n_trees, n_rows)
    grower = ForestGrower(_label_column(standardize(train, scaler)), FEATURE_COLUMNS, LABEL_INDEX, n_rows)
    return lambda n_trees: grower.fit(forest_estimator(n_trees, n_rows=n_rows))


def predict(model: RandomForestClassificationModel, df: DataFrame, scaler: ScalerStats) -> DataFrame:
    """Add ``probabilities`` (struct per class), ``prediction`` and ``confidence``.

    The prediction is the most probable class; a tie goes to the first class in
    BARATO, CARO, REGULAR order.
    """
    scored = model.transform(assemble(df, scaler))
    probs = vector_to_array(F.col("probability"))
    labels = F.array(*[F.lit(c) for c in CLASS_LABELS])
    out = scored.withColumn("_p", probs).withColumns(
        {
            "probabilities": F.struct(*[F.col("_p")[i].alias(c) for i, c in enumerate(CLASS_LABELS)]),
            "prediction": F.element_at(labels, F.array_position(F.col("_p"), F.array_max(F.col("_p"))).cast("int")),
            "confidence": F.array_max(F.col("_p")),
        }
    )
    return out.drop("_p", "probability", "rawPrediction", VECTOR, "prediction_index")


def _accuracy_of(predictions: DataFrame) -> float:
    row = E.accuracy(predictions).first()
    return float(row["accuracy"]) if row["accuracy"] is not None else 0.0


# ----------------------------------------------------------------------------- search

@dataclass(frozen=True)
class SearchResult:
    history: list[tuple[int, float]]
    chosen: int


def search_tree_count(
    train: DataFrame, scaler: ScalerStats, candidates: tuple[int, ...] = TREE_CANDIDATES
) -> SearchResult:
    """Early-stopping search over tree counts on the inner stratified 80/20 split of the
    training rows (``inner_is_test``, drawn apart from the outer split).

    The first candidate is best; a later one becomes best only if its validation accuracy
    beats the best by more than 0.001, which also resets the miss counter; two misses in a
    row stop the search. The best is not necessarily the most accurate candidate.
    """
    inner_train = train.where(~F.col("inner_is_test"))
    inner_val = train.where(F.col("inner_is_test"))
    n_inner = inner_train.count()
    fit = forests_of(inner_train, scaler, n_inner)

    def score(n_trees: int) -> float:
        return _accuracy_of(predict(fit(n_trees), inner_val, scaler))

    # The rule always needs the first 1 + patience candidates, so those are fitted together;
    # later ones only when the search has not stopped.
    # Large ones take turns, since each begins with the trees of the one before.
    first = list(candidates[: 1 + EARLY_STOP_PATIENCE])
    at_once = min(fits_at_once(n_inner), len(first)) if n_inner <= MLLIB_ROWS else 1
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        scores = dict(zip(first, pool.map(score, first)))
    history: list[tuple[int, float]] = []
    best_acc, best_n, misses = None, None, 0
    for n_trees in candidates:
        acc = scores[n_trees] if n_trees in scores else score(n_trees)
        history.append((n_trees, acc))
        if best_acc is None or acc > best_acc + EARLY_STOP_MIN_GAIN:
            best_acc, best_n, misses = acc, n_trees, 0
        else:
            misses += 1
            if misses >= EARLY_STOP_PATIENCE:
                break
    return SearchResult(history, best_n)


# ----------------------------------------------------------------------------- run

@dataclass
class SplitState:
    """The prepared table split into training and test rows, with the training scaler."""

    prepared: PreparedListings
    split_features: DataFrame
    scaler: ScalerStats
    total_rows: int
    train_rows: int
    test_rows: int


@dataclass
class TrainingRun:
    """Everything one training run produced."""

    split: SplitState
    search: SearchResult
    model: RandomForestClassificationModel
    test_predictions: DataFrame
    cv: list[tuple[int, int, float]]
    drift: list[tuple[str, str, float, float, bool]]
    importances: list[tuple[str, float]]
    trained_at: dt.datetime
    extras: dict = field(default_factory=dict)

    @property
    def thresholds(self) -> BandThresholds:
        return self.split.prepared.thresholds

    @property
    def scaler(self) -> ScalerStats:
        return self.split.scaler

    @property
    def split_features(self) -> DataFrame:
        return self.split.split_features

    @property
    def cv_mean(self) -> float:
        return sum(a for _, _, a in self.cv) / len(self.cv)


def split_state(prepared: PreparedListings) -> SplitState:
    """One training table with every split flag, laid out once for all fits.

    Columns added to the feature table: ``is_test`` (outer split), ``inner_is_test``
    (inner split of the training rows, null on test rows) and ``fold`` (cross-validation
    fold). The table is hash-partitioned by row id into a count that depends only on the
    row count, sorted within partitions and checkpointed, so every later fit is a filter
    over it. The scaler is fitted on the training rows.
    """
    base = prepared.features
    counts = class_counts(base)
    n_rows = sum(counts.values())
    # Kept, since the inner split reads it twice and would rank all rows again each time.
    flagged = checkpoint_table(stratified_folds(stratified_split(base, counts=counts), counts=counts, counted_in=base))
    # Test rows go along as a class of their own, so that the table is never joined with itself.
    quotas = split_quotas(counts)
    inner = within_quota({c: n - quotas[c] for c, n in counts.items()}, label_col="_class")
    classes = flagged.withColumn("_class", F.when(~F.col("is_test"), F.col("label")).otherwise(F.lit("")))
    ranked = rank_within_class(classes, "inner-split", label_col="_class", total_rows=n_rows)
    flagged = ranked.withColumn("inner_is_test", F.when(~F.col("is_test"), inner)).drop("_class", "class_rank")
    table = checkpoint_partitions(
        flagged.repartition(fit_partitions(n_rows), "row_id").sortWithinPartitions("row_id")
    )
    counts = table.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).first()
    scaler = fit_scaler(table.where(~F.col("is_test")))
    return SplitState(prepared, table, scaler, int(counts["n"]), int(counts["n"] - counts["t"]), int(counts["t"]))


def cross_validate(table: DataFrame, n_trees: int) -> list[tuple[int, int, float]]:
    """Accuracy per fold, refitting the scaler and the forest on the other folds."""
    sizes = {r["fold"]: int(r["n"]) for r in table.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())

    def fold_accuracy(k: int) -> tuple[int, int, float]:
        train = table.where(F.col("fold") != k)
        held = table.where(F.col("fold") == k)
        scaler = fit_scaler(train)
        model = forests_of(train, scaler, total - sizes.get(k, 0))(n_trees)
        return (k, sizes.get(k, 0), _accuracy_of(predict(model, held, scaler)))

    with ThreadPoolExecutor(max_workers=fits_at_once(total)) as pool:
        return list(pool.map(fold_accuracy, range(N_FOLDS)))


def run_training(prepared: PreparedListings) -> TrainingRun:
    """The whole training run over a prepared feature table."""
    trained_at = dt.datetime.now(dt.timezone.utc)
    state = split_state(prepared)
    features = state.split_features
    train = features.where(~F.col("is_test"))
    test = features.where(F.col("is_test"))
    is_test = F.col("is_test")
    drift = drift_report(
        numeric_drift(features, is_test, SCALED_COLUMNS),
        categorical_drift(features, is_test, CATEGORICAL_COLUMNS),
        categorical_drift(features, is_test, ["label"]),
    ).collect()
    search = search_tree_count(train, state.scaler)
    # The final fit and the fold fits only depend on the chosen size: run them together if they are small.
    with ThreadPoolExecutor(max_workers=min(2, fits_at_once(state.total_rows))) as pool:
        final = pool.submit(lambda: forests_of(train, state.scaler, state.train_rows)(search.chosen))
        folds = pool.submit(cross_validate, features, search.chosen)
        model, cv = final.result(), folds.result()
    test_predictions = checkpoint_table(
        predict(model, test, state.scaler).select("row_id", "label", "prediction", "probabilities", "confidence")
    )
    importances = list(zip(FEATURE_COLUMNS, [float(v) for v in model.featureImportances.toArray()]))
    return TrainingRun(
        split=state,
        search=search,
        model=model,
        test_predictions=test_predictions,
        cv=cv,
        drift=[(r["kind"], r["column"], r["drift"], r["threshold"], r["flagged"]) for r in drift],
        importances=importances,
        trained_at=trained_at,
    )


_RUNS: dict[tuple, TrainingRun] = {}
_SPLITS: dict[tuple, SplitState] = {}


def prepared_listings(spark: SparkSession, data_dir: str) -> PreparedListings:
    """The prepared feature table of a folder (shared with the listing jobs)."""
    from tasador import jobs

    return jobs.prepared(spark, data_dir)


def listings_key(spark: SparkSession, data_dir: str) -> tuple:
    """Changes with the session and with the files of the listings table."""
    from tasador import jobs

    return jobs.listings_key(spark, data_dir)


def training_split(spark: SparkSession, data_dir: str) -> SplitState:
    """The split and training scaler of a folder, computed once per session."""
    key = listings_key(spark, data_dir)
    if key in _RUNS:
        return _RUNS[key].split
    if key not in _SPLITS:
        _SPLITS[key] = split_state(prepared_listings(spark, data_dir))
    return _SPLITS[key]


def training_run(spark: SparkSession, data_dir: str, fit_models: bool = True) -> TrainingRun | SplitState:
    """The training run of a folder, computed once per session and shared by all jobs.

    With ``fit_models=False`` only the split and scaler are returned.
    """
    if not fit_models:
        return training_split(spark, data_dir)
    key = listings_key(spark, data_dir)
    if key not in _RUNS:
        run = run_training(prepared_listings(spark, data_dir))
        _RUNS[key] = run
    return _RUNS[key]


# ----------------------------------------------------------------------------- metadata

def run_metadata(run: TrainingRun) -> dict:
    """The run record: version, time, parameters, counts, thresholds, metrics, the holdout's
    confusion matrix and classification report, drift and importances."""
    matrix = E.confusion_matrix(run.test_predictions)
    report = [row.asDict() for row in E.classification_report(matrix).collect()]
    return {
        "holdout_accuracy": next(row["precision"] for row in report if row["name"] == "accuracy"),
        "confusion_matrix": [row.asDict() for row in matrix.collect()],
        "classification_report": report,
        "model_version": MODEL_VERSION,
        "trained_at": run.trained_at.isoformat(),
        "n_estimators": run.search.chosen,
        "max_depth": MAX_DEPTH,
        "min_samples_leaf": MIN_SAMPLES_LEAF,
        "min_samples_split": MIN_SAMPLES_SPLIT,
        "seed": SEED,
        "total_samples": run.split.total_rows,
        "train_samples": run.split.train_rows,
        "test_samples": run.split.test_rows,
        "feature_columns": list(FEATURE_COLUMNS),
        "p33": run.thresholds.p33,
        "p66": run.thresholds.p66,
        "search_history": [{"n_trees": n, "validation_accuracy": a} for n, a in run.search.history],
        "cv_scores": [a for _, _, a in run.cv],
        "cv_mean": run.cv_mean,
        "drift": {column: value for _, column, value, _, _ in run.drift},
        "importances": dict(run.importances),
    }


METADATA_SCHEMA = (
    "model_version string, trained_at timestamp, n_estimators int, max_depth int, min_samples_leaf int, "
    "min_samples_split int, seed int, total_samples bigint, train_samples bigint, test_samples bigint, "
    "feature_columns array<string>, p33 double, p66 double, "
    "search_history array<struct<n_trees:int,validation_accuracy:double>>, cv_scores array<double>, "
    "cv_mean double, drift map<string,double>, importances map<string,double>"
)


def metadata_frame(spark: SparkSession, meta: dict) -> DataFrame:
    """The run record as a one-row DataFrame parsed from its JSON document."""
    doc = spark.createDataFrame([(json.dumps(meta),)], "doc string")
    return doc.select(F.from_json("doc", METADATA_SCHEMA).alias("m")).select("m.*")
