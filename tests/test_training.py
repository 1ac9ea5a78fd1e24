"""One training run on the smallest tables: split sizes, forest outputs, bundle reload."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tasador.config import FEATURE_COLUMNS, TREE_CANDIDATES
from tasador.operators.evaluation import accuracy, classification_report, confusion_matrix
from tasador.plans.prepare import prepare_listings
from tasador.plans.scoring import featurize_requests, predict_requests, validate_requests
from tasador.plans import training
from tasador.plans.training import run_training
from tasador.sources.listings import read_table
from tasador.sources.requests import read_requests


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return run_training(prepare_listings(read_table(spark, small_dir, "listing_rows")))


def test_split_sizes(run):
    assert run.split.test_rows == math.ceil(0.2 * run.split.total_rows)
    assert run.split.train_rows + run.split.test_rows == run.split.total_rows


def test_search_and_forest_outputs(run):
    tried = [n for n, _ in run.search.history]
    assert tried == list(TREE_CANDIDATES[: len(tried)]) and run.search.chosen in tried
    preds = run.test_predictions.collect()
    assert len(preds) == run.split.test_rows
    for r in preds:
        total = r.probabilities.BARATO + r.probabilities.CARO + r.probabilities.REGULAR
        assert abs(total - 1.0) < 1e-9
        assert r.confidence == max(r.probabilities)
    assert abs(sum(v for _, v in run.importances) - 1.0) < 1e-9
    assert [f for f, _ in run.importances] == list(FEATURE_COLUMNS)
    acc = accuracy(run.test_predictions).first().accuracy
    assert acc > 0.75
    assert len(run.cv) == 5 and all(0 <= a <= 1 for _, _, a in run.cv)


def test_large_fits_remember_nodes_and_grow_the_same_trees(run, monkeypatch):
    split = run.split
    train = split.split_features.where(~F.col("is_test"))
    estimators = []
    make = training.forest_estimator
    monkeypatch.setattr(training, "forest_estimator", lambda *a, **k: estimators.append(make(*a, **k)) or estimators[-1])
    small = training.fit_forest(train, split.scaler, 5, split.train_rows)
    monkeypatch.setattr(training, "REMEMBER_NODES_ROWS", split.train_rows)
    large = training.fit_forest(train, split.scaler, 5, split.train_rows)
    assert [e.getCacheNodeIds() for e in estimators] == [False, True]
    assert [t.toDebugString.split("\n", 1)[1] for t in small.trees] == [t.toDebugString.split("\n", 1)[1] for t in large.trees]


def test_large_fits_use_all_rows(run):
    split = run.split
    train = split.split_features.where(~F.col("is_test"))
    few, many = (training.fit_forest(train, split.scaler, 3, rows) for rows in (split.train_rows, 20_000_000))
    assert [t.toDebugString.split("\n", 1)[1] for t in few.trees] == [t.toDebugString.split("\n", 1)[1] for t in many.trees]
    assert [training.fits_at_once(rows) for rows in (0, 1_000_000, 3_000_000, 20_000_000)] == [6, 6, 2, 1]


def test_confusion_cells_sum_to_quotas(run):
    cells = confusion_matrix(run.test_predictions).collect()
    assert len(cells) == 9
    assert sum(c["count"] for c in cells) == run.split.test_rows
    report = {r.name: r for r in classification_report(confusion_matrix(run.test_predictions)).collect()}
    assert set(report) == {"BARATO", "CARO", "REGULAR", "accuracy", "macro avg", "weighted avg"}
