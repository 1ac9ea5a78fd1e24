"""Runnable jobs: each takes a Spark session and a folder of Parquet tables and returns
its result as a DataFrame.

The folder holds ``listing_rows.parquet`` (raw listing captures), ``listing_feed.parquet``
(the canonical export) and ``request_files.parquet`` (uploaded scoring-request files).
Jobs that need the fitted model share one training run per input folder in a process
(see ``tasador.plans.training.training_run``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.config import CATEGORICAL_COLUMNS, SCALED_COLUMNS
from tasador.operators import cleaning as C
from tasador.operators import quality as Q
from tasador.operators.drift import categorical_drift, monthly_drift as month_drift, numeric_drift, utc_month
from tasador.operators.features import add_ratios, feature_array, standardize
from tasador.operators.quantiles import approx_quantile_values
from tasador.operators.sampling import stratified_folds as folds_of, stratified_split as split_of
from tasador.plans import prepare as P
from tasador.session import session_key
from tasador.sources import listings as L


# ----------------------------------------------------------------------------- inputs

def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listing capture table."""
    return L.read_table(spark, data_dir, "listing_rows")


def listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second listing export, with canonical headers."""
    return L.read_table(spark, data_dir, "listing_feed")


def canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw captures renamed, projected and parsed (the typed input of cleaning)."""
    return L.canonical_listings(listing_rows(spark, data_dir))


def listings_key(spark: SparkSession, data_dir: str) -> tuple:
    """Names what was built from a folder's listings; changes when the table's files do."""
    return (session_key(spark), data_dir, L.table_version(spark, data_dir, "listing_rows"))


_PREPARED: dict[tuple, P.PreparedListings] = {}


def prepared(spark: SparkSession, data_dir: str) -> P.PreparedListings:
    """The labelled feature table of a folder, built once per session and state of its files.

    The cleaned and labelled tables also keep the listing and the capture time.
    """
    key = listings_key(spark, data_dir)
    if key not in _PREPARED:
        keys = ("row_id", "listing_id", "scraped_at")
        trimmed = P.clean_listings(listing_rows(spark, data_dir), key_columns=keys)
        _PREPARED[key] = P.prepare_from_clean(
            trimmed.rows, trimmed.price_cutoff, key_columns=keys, feature_keys=("row_id",)
        )
    return _PREPARED[key]


# ----------------------------------------------------------------------------- cleaning

def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw captures with original header names renamed to canonical ones."""
    return L.normalize_columns(listing_rows(spark, data_dir))


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row id and the eight canonical columns, values still raw text."""
    return L.select_required(L.normalize_columns(listing_rows(spark, data_dir)))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical columns with numbers parsed and missing text markers nulled."""
    return canonical(spark, data_dir)


def filter_valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a known, positive price."""
    return C.filter_valid_price(canonical(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-price listings with default floor, rooms and expenses filled in."""
    return C.fill_defaults(C.filter_valid_price(canonical(spark, data_dir)))


def clip_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counts raised to at least one."""
    return C.clip_rooms(fill_defaults(spark, data_dir))


def cross_fill_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing surfaces filled from the other surface of the listing."""
    return C.cross_fill_surfaces(clip_rooms(spark, data_dir))


def estimate_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both surfaces estimated from rooms when a listing has neither."""
    return C.estimate_surfaces(cross_fill_surfaces(spark, data_dir))


def reconcile_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total surface raised to at least the covered surface."""
    return C.reconcile_surfaces(estimate_surfaces(spark, data_dir))


def filter_valid_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose two surfaces are positive."""
    return C.filter_valid_surface(reconcile_surfaces(spark, data_dir))


def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings at or below the exact 0.99 price quantile, with that cutoff on every row."""
    trimmed = C.trim_price_outliers(filter_valid_surface(spark, data_dir))
    return trimmed.rows.withColumn("price_cutoff", F.lit(trimmed.price_cutoff).cast("double"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical, repaired, outlier-trimmed listings."""
    return P.clean_listings(listing_rows(spark, data_dir)).rows


def union_listing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both listing exports as one canonical table, copies included."""
    return L.union_listing_sources(listing_rows(spark, data_dir), listing_feed(spark, data_dir))


# ----------------------------------------------------------------------------- features

def _ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_ratios(prepared(spark, data_dir).cleaned)


def price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per square metre of each cleaned listing."""
    return _ratios(spark, data_dir).select("row_id", "price_per_m2")


def room_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms per square metre of total surface of each cleaned listing."""
    return _ratios(spark, data_dir).select("row_id", "room_density")


def expenses_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expenses over price of each cleaned listing."""
    return _ratios(spark, data_dir).select("row_id", "expenses_ratio")


def sanitize_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three ratios over both unrepaired listing sources, with non-finite values as 0."""
    union = L.union_listing_sources(listing_rows(spark, data_dir), listing_feed(spark, data_dir))
    return add_ratios(union).select("source", "listing_id", "captured_at", "price_per_m2", "room_density",
                                    "expenses_ratio")


def fit_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code tables for neighborhood and property type."""
    return prepared(spark, data_dir).vocabulary


def band_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact p33 and p66 price-per-m2 cutoffs."""
    t = prepared(spark, data_dir).thresholds
    return spark.createDataFrame([(t.p33, t.p66)], "p33 double, p66 double")


def assign_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of each cleaned listing."""
    return prepared(spark, data_dir).labelled_text.select("row_id", "price_per_m2", "label")


def prepare_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table, written with column order, vocabularies and thresholds, read back."""
    return write_feature_table(spark, data_dir)


def prepare_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table of the canonical export, fitted on it alone, written and read back."""
    feed = P.prepare_listing_feed(listing_feed(spark, data_dir))
    return P.write_feature_table(spark, feed, work_path_for(spark, "feed-feature-table"), P.FEED_KEYS)


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per price band after cleaning, their share, and the two cutoffs."""
    prep = prepared(spark, data_dir)
    t = prep.thresholds
    bands = spark.createDataFrame([("BARATO",), ("REGULAR",), ("CARO",)], "label string")
    counts = prep.features.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return (
        bands.join(counts, on="label", how="left")
        .fillna(0, ["rows"])
        .select(
            "label",
            F.col("rows").cast("long").alias("rows"),
            (F.col("rows") / total).alias("share"),
            F.lit(t.p33).alias("p33"),
            F.lit(t.p66).alias("p66"),
        )
    )


# ----------------------------------------------------------------------------- quality

def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at the start and after each cleaning filter, with the price cutoff."""
    return Q.cleaning_funnel(canonical(spark, data_dir))


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values changed by each repair among valid-price listings."""
    return Q.repair_counts(canonical(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and an all-null flag per canonical column."""
    return Q.column_profile(canonical(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nulls and approximate distinct counts per canonical column."""
    return Q.approx_column_profile(canonical(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, repair and profile numbers as named metrics."""
    c = canonical(spark, data_dir)
    return Q.data_quality_report(Q.cleaning_funnel(c), Q.repair_counts(c), Q.column_profile(c))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of cleaned listings per price band."""
    return Q.class_distribution(prepared(spark, data_dir).features)


def neighborhood_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood, the split of its listings across the bands."""
    return Q.neighborhood_band_mix(prepared(spark, data_dir).labelled_text)


def neighborhood_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood, listings and exact median and mean price per m2."""
    return Q.neighborhood_price_per_m2(prepared(spark, data_dir).labelled_text)


def approx_band_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based p33 and p66 price-per-m2 cutoffs for very large inputs."""
    values = approx_quantile_values(_ratios(spark, data_dir), "price_per_m2", [0.33, 0.66])
    return spark.createDataFrame([tuple(values)], "p33 double, p66 double")


def approx_price_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 0.99 price cutoff over the surface-filtered listings."""
    values = approx_quantile_values(filter_valid_surface(spark, data_dir), "price", [0.99])
    return spark.createDataFrame([(values[0] if values else None,)], "price_cutoff double")


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each capture month against the month before."""
    labelled = prepared(spark, data_dir).labelled_text
    tz = spark.conf.get("spark.sql.session.timeZone")
    return month_drift(
        labelled, utc_month(F.col("scraped_at"), tz), ["price", "price_per_m2"], ["neighborhood", "label"]
    )


# ----------------------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 80/20 class-stratified split of the labelled listings."""
    return split_of(prepared(spark, data_dir).features.select("row_id", "label")).select(
        "row_id", "label", "is_test"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded class-balanced folds of the labelled listings."""
    return folds_of(prepared(spark, data_dir).features.select("row_id", "label")).select("row_id", "label", "fold")


def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(prepared(spark, data_dir).features)


def numeric_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized mean shift between training and test splits per numeric feature."""
    return numeric_drift(_split_features(spark, data_dir), F.col("is_test"), SCALED_COLUMNS)


def categorical_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total variation between training and test category shares."""
    return categorical_drift(_split_features(spark, data_dir), F.col("is_test"), CATEGORICAL_COLUMNS)


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total variation between training and test label shares."""
    return categorical_drift(_split_features(spark, data_dir), F.col("is_test"), ["label"]).select(
        "drift", "flagged"
    )


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine numeric features scaled with the training split's mean and population deviation."""
    from tasador.plans.training import training_run

    run = training_run(spark, data_dir, fit_models=False)
    return standardize(run.split_features, run.scaler).select("row_id", *SCALED_COLUMNS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven-feature vector and label of each listing."""
    from tasador.plans.training import training_run

    run = training_run(spark, data_dir, fit_models=False)
    return standardize(run.split_features, run.scaler).select("row_id", feature_array().alias("features"), "label")



# ----------------------------------------------------------------------------- training

def _run(spark: SparkSession, data_dir: str):
    from tasador.plans.training import training_run

    return training_run(spark, data_dir)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, categorical and target drift between the training and test splits."""
    rows = _run(spark, data_dir).drift
    return spark.createDataFrame(rows, "kind string, column string, drift double, threshold double, flagged boolean")


def search_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree counts tried by the early-stopping search, their validation accuracy and the pick."""
    search = _run(spark, data_dir).search
    rows = [(n, acc, n == search.chosen) for n, acc in search.history]
    return spark.createDataFrame(rows, "n_trees int, validation_accuracy double, chosen boolean")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted band of every test listing."""
    return _run(spark, data_dir).test_predictions.select("row_id", "label", "prediction", "probabilities")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test listings predicted in their true band."""
    from tasador.operators.evaluation import accuracy as acc

    return acc(_run(spark, data_dir).test_predictions)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test listings by true and predicted band, all nine cells."""
    from tasador.operators.evaluation import confusion_matrix as cm

    return cm(_run(spark, data_dir).test_predictions)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per band, with accuracy and averages."""
    from tasador.operators.evaluation import classification_report as report, confusion_matrix as cm

    return report(cm(_run(spark, data_dir).test_predictions))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true band: support, predicted counts, precision, recall, F1 and accuracy."""
    from tasador.operators.evaluation import holdout_evaluation as holdout

    return holdout(_run(spark, data_dir).test_predictions)


def confidence_when_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean confidence of correct test predictions and the share above 0.6."""
    from tasador.operators.evaluation import confidence_when_correct as confidence

    return confidence(_run(spark, data_dir).test_predictions)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per fold and its mean over the five folds."""
    run = _run(spark, data_dir)
    rows = [(k, n, a) for k, n, a in run.cv] + [(None, sum(n for _, n, _ in run.cv), run.cv_mean)]
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature, ranked largest first."""
    run = _run(spark, data_dir)
    order = {f: i for i, (f, _) in enumerate(run.importances)}
    ranked = sorted(run.importances, key=lambda fi: (-fi[1], order[fi[0]]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def train_price_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row of the whole training run; also saves the bundle and metadata."""
    from tasador.plans.bundle import save_bundle
    from tasador.session import work_path

    run = _run(spark, data_dir)
    save_bundle(spark, run, work_path(spark, "bundle"))
    row = (
        run.split.total_rows, run.split.train_rows, run.split.test_rows, run.thresholds.p33, run.thresholds.p66,
        run.search.chosen, _holdout_accuracy(run), run.cv_mean,
    )
    return spark.createDataFrame(
        [row],
        "total_rows bigint, train_rows bigint, test_rows bigint, p33 double, p66 double, chosen_trees int, "
        "holdout_accuracy double, cv_mean double",
    )


def _holdout_accuracy(run) -> float:
    from tasador.operators.evaluation import accuracy as acc

    return float(acc(run.test_predictions).first()["accuracy"])


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run record, written as one JSON document next to a saved bundle and read back."""
    from tasador.plans.bundle import read_json_document, save_bundle
    from tasador.plans.training import metadata_frame
    from tasador.session import work_path

    base = save_bundle(spark, _run(spark, data_dir), work_path(spark, "bundle"))
    return metadata_frame(spark, read_json_document(spark, f"{base}/metadata"))


def acceptance_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's cross-validated accuracy, per-class precision and recall and confidence
    when correct against the stated goals."""
    from tasador.config import CLASS_LABELS, TARGET_CLASS_PRECISION_RECALL, TARGET_CONFIDENCE, TARGET_CV_ACCURACY
    from tasador.operators.evaluation import confidence_when_correct as confidence, confusion_matrix as cm
    from tasador.operators.evaluation import classification_report as report

    run = _run(spark, data_dir)
    metrics = {r["name"]: r for r in report(cm(run.test_predictions)).collect()}
    conf = confidence(run.test_predictions).first()["mean_confidence"]
    rows = [("cv_accuracy", run.cv_mean, TARGET_CV_ACCURACY)]
    rows += [(f"precision_{c}", float(metrics[c]["precision"]), TARGET_CLASS_PRECISION_RECALL) for c in CLASS_LABELS]
    rows += [(f"recall_{c}", float(metrics[c]["recall"]), TARGET_CLASS_PRECISION_RECALL) for c in CLASS_LABELS]
    rows += [("confidence_when_correct", conf, TARGET_CONFIDENCE)]
    df = spark.createDataFrame(rows, "target string, value double, threshold double")
    return df.withColumn("met", F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)))


# ----------------------------------------------------------------------------- requests

def request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded request files, one row per file."""
    return L.read_table(spark, data_dir, "request_files")


def read_requests_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record or line error per non-blank line of JSON Lines files."""
    from tasador.sources import requests as R

    return R.read_requests_jsonl(request_files(spark, data_dir))


def read_requests_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of JSON documents: JSON Lines, one object or an array."""
    from tasador.sources import requests as R

    return R.read_requests_json(request_files(spark, data_dir))


def read_requests_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of CSV request files."""
    from tasador.sources import requests as R

    return R.read_requests_csv(request_files(spark, data_dir))


def extract_markdown_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of fenced JSON blocks in Markdown files."""
    from tasador.sources import requests as R

    return R.extract_markdown_json(request_files(spark, data_dir))


def extract_markdown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of pipe tables in Markdown files without JSON block records."""
    from tasador.sources import requests as R

    return R.extract_markdown_tables(request_files(spark, data_dir))


def read_requests_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of Markdown files: JSON blocks first, then pipe tables."""
    from tasador.sources import requests as R

    return R.read_requests_markdown(request_files(spark, data_dir))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all request files, the reader chosen by suffix."""
    from tasador.sources import requests as R

    return R.read_requests(request_files(spark, data_dir))


def _scoring_model(spark: SparkSession, data_dir: str):
    from tasador.plans.bundle import scoring_model

    return scoring_model(_run(spark, data_dir))


def _feature_state(spark: SparkSession, data_dir: str):
    """Vocabulary and training scaler without fitting a forest (enough to featurize)."""
    from tasador.plans.scoring import ScoringModel
    from tasador.plans.training import training_split

    split = training_split(spark, data_dir)
    return ScoringModel(None, split.scaler, split.prepared.vocabulary, split.prepared.thresholds)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation result of every parsed request."""
    from tasador.plans import scoring as S

    records = read_requests(spark, data_dir).where(F.col("record").isNotNull())
    return S.validate_requests(records).select(*S.validated_columns())


def encode_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood and property type codes of every parsed request record."""
    from tasador.config import CATEGORICAL_COLUMNS as CATS
    from tasador.operators.features import encode_categories
    from tasador.plans.scoring import request_text

    recs = read_requests(spark, data_dir).where(F.col("record").isNotNull())
    texts = {c: request_text(F.try_element_at(F.col("record"), F.lit(c))) for c in CATS}
    vocab = prepared(spark, data_dir).vocabulary
    coded = encode_categories(recs, vocab, text_columns=texts)
    return coded.select(
        "source", "position",
        *[F.when(F.map_contains_key("record", c), F.col(c)).alias(c) for c in CATS],
    )


def _featurized(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans import scoring as S

    model = _feature_state(spark, data_dir)
    return S.featurize_requests(S.validate_requests(read_requests(spark, data_dir)), model)


def featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-feature vector and unscaled price per m2 of every valid request."""
    model = _feature_state(spark, data_dir)
    scaled = standardize(_featurized(spark, data_dir).where("valid"), model.scaler)
    return scaled.select("source", "position", F.col("price_per_m2_raw").alias("price_per_m2"),
                         feature_array().alias("features"))


def _predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    from tasador.plans import scoring as S

    model = _scoring_model(spark, data_dir)
    featurized = S.featurize_requests(S.validate_requests(read_requests(spark, data_dir)), model)
    return S.predict_requests(featurized, model).where("valid")


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest class probabilities of every valid request."""
    return _predicted(spark, data_dir).select("source", "position", "probabilities")


def pick_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable band, its confidence and the unscaled price per m2 of each valid request."""
    return _predicted(spark, data_dir).select(
        "source", "position", F.lit("success").alias("status"), "prediction", "confidence",
        F.col("price_per_m2_raw").alias("price_per_m2"), "probabilities",
    )


def listing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Spanish analysis report of every successfully scored request."""
    from tasador.plans.scoring import listing_report

    picked = pick_class(spark, data_dir)
    return picked.select(
        "source", "position", "prediction", "confidence", "price_per_m2", "probabilities",
        listing_report(F.col("prediction"), F.col("confidence"), F.col("price_per_m2"), F.col("probabilities"))
        .alias("report"),
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result or error per parsed request."""
    from tasador.plans.scoring import score_requests

    return score_requests(read_requests(spark, data_dir), _scoring_model(spark, data_dir))


def score_jsonl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON Lines files scored line by line, with line-numbered parse errors."""
    from tasador.plans.scoring import score_requests

    return score_requests(read_requests_jsonl(spark, data_dir), _scoring_model(spark, data_dir), key="line")


def score_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing capture scored as a request (or given its validation error)."""
    from tasador.plans.scoring import listing_requests, score_requests

    requests = listing_requests(listing_rows(spark, data_dir))
    return score_requests(requests, _scoring_model(spark, data_dir), key="row_id").drop("source")


def batch_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained bundle, reload it, score every request file and write the results
    as UTF-8 JSON records; returns the written results."""
    from tasador.plans.batch import batch_score_files as run_batch
    from tasador.plans.bundle import save_bundle
    from tasador.session import work_path

    bundle = save_bundle(spark, _run(spark, data_dir), work_path(spark, "bundle"))
    return run_batch(spark, request_files(spark, data_dir), bundle, work_path(spark, "results"))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring results written as UTF-8 JSON records and read back."""
    from tasador.sources.sinks import write_results as write

    return write(spark, score_batch(spark, data_dir), work_path_for(spark, "results"))


def work_path_for(spark: SparkSession, name: str) -> str:
    from tasador.session import work_path

    return work_path(spark, name)


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the in-memory model next to those of the saved and reloaded bundle."""
    from tasador.plans import scoring as S
    from tasador.plans.bundle import load_bundle, save_bundle

    run = _run(spark, data_dir)
    path = save_bundle(spark, run, work_path_for(spark, "bundle"))
    reloaded = load_bundle(spark, path)
    requests = S.validate_requests(read_requests(spark, data_dir))
    model = _scoring_model(spark, data_dir)
    live = S.predict_requests(S.featurize_requests(requests, model), model).where("valid")
    again = S.predict_requests(S.featurize_requests(requests, reloaded), reloaded).where("valid")
    both = live.select("source", "position", "prediction", F.col("probabilities").alias("_p1")).join(
        again.select("source", "position", F.col("prediction").alias("reloaded_prediction"),
                     F.col("probabilities").alias("_p2")),
        on=["source", "position"],
    )
    same = (F.col("prediction") == F.col("reloaded_prediction")) & (F.col("_p1") == F.col("_p2"))
    return both.select("source", "position", "prediction", "reloaded_prediction", same.alias("same"))


def unseen_category_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests whose neighborhood or property type the vocabulary has never seen."""
    from tasador.plans import scoring as S
    from tasador.plans.monitoring import unseen_category_rate as unseen

    return unseen(S.validate_requests(read_requests(spark, data_dir)), prepared(spark, data_dir).vocabulary)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of valid requests against the training split, per feature."""
    from tasador.plans.monitoring import request_drift as drift

    from tasador.plans.training import training_split

    train = training_split(spark, data_dir).split_features.where(~F.col("is_test"))
    return drift(train, _featurized(spark, data_dir).where("valid"))


def request_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request errors by reason, with the rows and files affected."""
    from tasador.plans import scoring as S
    from tasador.plans.monitoring import request_error_counts as counts

    return counts(S.validate_requests(read_requests(spark, data_dir)))


def score_requests_stream(spark: SparkSession, data_dir: str, keep_in: str | None = None) -> DataFrame:
    """The request table read as a stream of arriving files and scored with a fixed bundle;
    the final output equals batch scoring of every file.

    Results and progress stay in the shared folder ``keep_in``: a later call with it scores only
    files that arrived since. Without it the job starts anew in a folder of its own.
    """
    from tasador.plans.bundle import save_bundle
    from tasador.streaming.score_stream import score_arrived_files

    bundle = save_bundle(spark, _run(spark, data_dir), work_path_for(spark, "bundle"))
    keep_in = keep_in or work_path_for(spark, "scored-stream")
    source = L.table_path(data_dir, "request_files")
    return score_arrived_files(spark, source, bundle, f"{keep_in}/results", f"{keep_in}/progress")


def listing_price_history(spark: SparkSession, data_dir: str, keep_in: str | None = None) -> DataFrame:
    """The periods in which each listing of the second export had one asking price.

    The export is read as a stream. The table of periods and the progress stay in the shared folder
    ``keep_in``: a later call with it merges only files that arrived since. Without it the job starts
    anew in a folder of its own.
    """
    from tasador.streaming.price_history import track_arrived_exports

    keep_in = keep_in or work_path_for(spark, "price-history")
    source = L.table_path(data_dir, "listing_feed")
    return track_arrived_exports(spark, source, f"{keep_in}/periods", f"{keep_in}/progress")


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cleaned listings most similar to each valid request, with their prices."""
    from tasador.plans import scoring as S
    from tasador.plans.comparables import comparable_listings as comparables

    valid = S.validate_requests(read_requests(spark, data_dir)).where("valid")
    texts = {c: S.category_value(F.try_element_at("record", F.lit(c))) for c in CATEGORICAL_COLUMNS}
    return comparables(valid.withColumns(texts), prepared(spark, data_dir).cleaned)


def appraise_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing's price per m2 next to the one expected from everything but its price."""
    from tasador.operators.features import encode_categories
    from tasador.plans.appraisal import appraise_listings as appraise

    prep = prepared(spark, data_dir)
    return appraise(encode_categories(prep.labelled_text, prep.vocabulary))


def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table written with its column order and thresholds, read back."""
    return P.write_feature_table(spark, prepared(spark, data_dir), work_path_for(spark, "feature-table"))


def latest_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent capture of each listing across both exports, with its capture count."""
    from tasador.operators.snapshots import latest_listing_snapshot as latest

    return latest(L.union_listing_sources(listing_rows(spark, data_dir), listing_feed(spark, data_dir)))


def recapture_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings re-captured with a changed price: first and last price and the change."""
    from tasador.operators.snapshots import recapture_price_changes as changes

    captures = L.canonical_listings(listing_rows(spark, data_dir), key_columns=("listing_id", "scraped_at"))
    return changes(captures)


def monthly_band_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p33 and p66 price-per-m2 cutoffs of the cleaned listings per UTC capture month."""
    from tasador.operators.quantiles import exact_quantiles

    labelled = prepared(spark, data_dir).labelled_text
    tz = spark.conf.get("spark.sql.session.timeZone")
    by_month = labelled.select(utc_month(F.col("scraped_at"), tz).alias("month"), "price_per_m2")
    cuts = exact_quantiles(by_month, "price_per_m2", [0.33, 0.66], group_cols=["month"])
    return cuts.select("month", F.col("rows").cast("long").alias("rows"), F.col("q0").alias("p33"),
                       F.col("q1").alias("p66"))


def merge_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one name that each spelling of a neighborhood or property type stands for."""
    from tasador.operators.spellings import merge_category_spellings as merged

    return merged(union_listing_sources(spark, data_dir))


def reconcile_listing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's newest state in both exports, and the columns in which these differ."""
    from tasador.operators.spellings import reconcile_exports

    captures = L.canonical_listings(listing_rows(spark, data_dir), ("listing_id", "scraped_at", "row_id"))
    return reconcile_exports(captures, L.canonical_listings(listing_feed(spark, data_dir), P.FEED_KEYS))


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw capture that cleaning drops, with the reason and its raw cells."""
    return Q.rejected_listings(listing_rows(spark, data_dir))


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, how well cutoffs and a model from all earlier captures band its listings."""
    from tasador.plans.backtest import backtest_by_quarter as backtest

    return backtest(listing_rows(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price level with the mix of sizes, neighborhoods and types taken out, and without that."""
    from tasador.operators.price_index import price_index as index

    cleaned = P.clean_listings(listing_rows(spark, data_dir), key_columns=("row_id", "scraped_at")).rows
    month = utc_month(F.col("scraped_at"), spark.conf.get("spark.sql.session.timeZone"))
    return index(cleaned.withColumn("month", month))


def recover_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures whose missing details are taken from other captures of the same listing, in both exports."""
    from tasador.operators.recovery import recover_missing_values as recovered

    captures = listing_rows(spark, data_dir).withColumnRenamed("scraped_at", "captured_at")
    feed = listing_feed(spark, data_dir).withColumnRenamed("exported_at", "captured_at")
    keys = ("listing_id", "captured_at")
    return recovered(L.canonical_listings(captures, ("row_id", *keys)), L.canonical_listings(feed, keys))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved model of each export classes every valid request."""
    from tasador.plans.bundle import load_bundle, save_bundle
    from tasador.plans.comparison import compare_models as compared
    from tasador.plans.scoring import validate_requests as validated

    current = save_bundle(spark, _run(spark, data_dir), work_path_for(spark, "bundle"))
    candidate = _feed_training(spark, data_dir)[1]
    requests = validated(read_requests(spark, data_dir))
    return compared(requests, load_bundle(spark, current), load_bundle(spark, candidate))


def _feed_training(spark: SparkSession, data_dir: str):
    """A training run over the second export's saved feature table, and the path of its model bundle."""
    from tasador.plans.bundle import save_bundle
    from tasador.plans.training import run_training

    path = work_path_for(spark, "feed-training")
    P.write_feature_table(spark, P.prepare_listing_feed(listing_feed(spark, data_dir)), path, P.FEED_KEYS)
    run = run_training(P.read_prepared(spark, path))
    return run, save_bundle(spark, run, f"{path}/bundle")


def train_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row on a training run over the second export's feature table, written and read back first.

    Also saves the model bundle with the run's full record.
    """
    from tasador.operators.evaluation import classification_report as report, confusion_lists, confusion_matrix as cm

    run, _ = _feed_training(spark, data_dir)
    matrix = cm(run.test_predictions)
    cells = confusion_lists(matrix)
    row = (
        run.split.total_rows, run.split.train_rows, run.split.test_rows, run.thresholds.p33, run.thresholds.p66,
        run.search.chosen, sum(line[i] for i, line in enumerate(cells)) / run.split.test_rows, cells,
        [tuple(r) for r in report(matrix).collect()],
    )
    return spark.createDataFrame(
        [row],
        "total_rows bigint, train_rows bigint, test_rows bigint, p33 double, p66 double, chosen_trees int, "
        "holdout_accuracy double, confusion_matrix array<array<bigint>>, "
        "classification_report array<struct<name:string,precision:double,recall:double,f1:double,support:bigint>>",
    )
