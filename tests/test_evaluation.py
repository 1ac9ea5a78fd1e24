"""Evaluation, monitoring and result tables from a few made-up predictions and requests."""

from __future__ import annotations

import pytest

from tasador.operators import evaluation as E
from tasador.operators import quality as Q
from tasador.plans.prepare import prepare_listings, read_prepared, write_feature_table
from tasador.sources.listings import canonical_listings

# Ten predictions: true band, predicted band, confidence.
PREDICTIONS = [
    ("BARATO", "BARATO", 0.9), ("BARATO", "BARATO", 0.5), ("BARATO", "CARO", 0.7), ("BARATO", "REGULAR", 0.4),
    ("CARO", "CARO", 0.8), ("CARO", "CARO", 0.6), ("CARO", "BARATO", 0.9), ("REGULAR", "REGULAR", 1.0),
    ("REGULAR", "REGULAR", 0.7), ("REGULAR", "BARATO", 0.5),
]


@pytest.fixture(scope="module")
def predictions(spark):
    return spark.createDataFrame(PREDICTIONS, "label string, prediction string, confidence double")


def test_accuracy_and_confusion(predictions):
    assert tuple(E.accuracy(predictions).first()) == (10, 6, 0.6)
    matrix = E.confusion_matrix(predictions)
    assert [r["count"] for r in matrix.collect()] == [2, 1, 1, 1, 2, 0, 1, 0, 2]
    assert E.confusion_lists(matrix) == [[2, 1, 1], [1, 2, 0], [1, 0, 2]]


def test_classification_report(predictions):
    # BARATO: 2 of 4 predicted and 2 of 4 true; CARO: 2 of 3 and 2 of 3; REGULAR: 2 of 3 and 2 of 3.
    assert [tuple(r) for r in E.classification_report(E.confusion_matrix(predictions)).collect()] == [
        ("BARATO", 0.5, 0.5, 0.5, 4), ("CARO", 0.6667, 0.6667, 0.6667, 3), ("REGULAR", 0.6667, 0.6667, 0.6667, 3),
        ("accuracy", 0.6, 0.6, 0.6, 10), ("macro avg", 0.6111, 0.6111, 0.6111, 10), ("weighted avg", 0.6, 0.6, 0.6, 10),
    ]


def test_holdout_evaluation_and_confidence(predictions):
    found = {r.label: tuple(r)[1:] for r in E.holdout_evaluation(predictions).collect()}
    assert found["BARATO"] == (4, 2, 1, 1, 0.5, 0.5, 0.5, 0.6)
    assert found["CARO"] == pytest.approx((3, 1, 2, 0, 2 / 3, 2 / 3, 2 / 3, 0.6))
    assert tuple(E.confidence_when_correct(predictions).first()) == pytest.approx((6, 0.75, 4 / 6))


LISTING = "row_id long, price_aprox_usd string, surface_covered_in_m2 string, surface_total_in_m2 string, floor string, rooms string, expenses string, barrio string, property_type string"


def test_quality_report_and_saved_feature_table(spark, tmp_path):
    raw = spark.createDataFrame(
        [(i, str(1000 * i), "10" if i % 2 else None, "20", None, "2", "0", "Palermo", "PH") for i in range(12)], LISTING)
    canonical = canonical_listings(raw)
    report = Q.data_quality_report(Q.cleaning_funnel(canonical), Q.repair_counts(canonical), Q.column_profile(canonical))
    found = {r.metric: r.value for r in report.collect()}
    assert (found["funnel.rows_in"], found["funnel.after_price_positive"], found["funnel.after_outliers"]) == (12, 11, 10)
    assert (found["profile.surface_covered.null_count"], found["profile.price.distinct_count"]) == (6, 12)
    approximate = {r.column: r.null_count for r in Q.approx_column_profile(canonical).collect()}
    assert (approximate["surface_covered"], approximate["floor"], approximate["price"]) == (6, 12, 0)
    prepared = prepare_listings(raw)
    written = write_feature_table(spark, prepared, str(tmp_path / "features"))
    assert written.exceptAll(prepared.features).count() == 0 and written.count() == 10
    again = read_prepared(spark, str(tmp_path / "features"))
    assert again.thresholds == prepared.thresholds and again.features.columns == prepared.features.columns
