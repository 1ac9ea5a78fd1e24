"""Forests grown over large tables, on a small one made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.config import FEATURE_COLUMNS, MIN_SAMPLES_LEAF
from tasador.operators import forest
from tasador.operators.features import fit_scaler
from tasador.plans import training

ROWS = 4_000


@pytest.fixture(scope="module")
def listings(spark):
    values = {c: F.round(F.rand(i) * (10 if i % 2 else 1000), 1) for i, c in enumerate(FEATURE_COLUMNS)}
    rows = spark.range(0, ROWS, 1, 3).withColumns(values)
    value = F.col("price_per_m2")
    label = F.when(value < 300, "BARATO").when(value < 600, "REGULAR").otherwise("CARO")
    return rows.withColumn("label", label).localCheckpoint()


def shapes(model) -> list[str]:
    return [tree.toDebugString.split("\n", 1)[1] for tree in model.trees]


def grower(listings) -> forest.ForestGrower:
    return forest.ForestGrower(training._label_column(listings), FEATURE_COLUMNS, training.LABEL_INDEX, ROWS)


def test_large_fits_do_not_use_mllib(listings, monkeypatch):
    monkeypatch.setattr(training, "MLLIB_ROWS", ROWS - 1)
    monkeypatch.setattr(training, "fit_forest", None)
    scaler = fit_scaler(listings)
    model = training.forests_of(listings, scaler, ROWS)(9)
    assert model.getNumTrees == 9 and model.numFeatures == len(FEATURE_COLUMNS)
    assert training._accuracy_of(training.predict(model, listings, scaler)) > 0.95
    assert FEATURE_COLUMNS[int(model.featureImportances.toArray().argmax())] == "price_per_m2"


def test_trees_do_not_depend_on_where_they_are_grown(listings):
    many_levels, one_level = grower(listings), grower(listings)
    many_levels.subtree_rows, one_level.subtree_rows = 100, ROWS * 2
    estimator = training.forest_estimator(3)
    assert shapes(many_levels.fit(estimator)) == shapes(one_level.fit(estimator))


def test_larger_forests_begin_with_the_trees_of_smaller_ones(listings, monkeypatch):
    monkeypatch.setattr(forest, "TREES_AT_ONCE", 2)
    grown = grower(listings)
    two, five = (shapes(grown.fit(training.forest_estimator(n))) for n in (2, 5))
    assert five[:2] == two and len(set(five)) == 5


def test_leaves_hold_all_sampled_rows(listings):
    grown = grower(listings)
    grown.fit(training.forest_estimator(2))
    nodes = grown.grown[range(2)].withColumn("size", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))
    for tree in range(2):
        of_tree = nodes.where(F.col("tree") == tree)
        leaves = of_tree.where("feature < 0").agg(F.sum("size"), F.min("size")).first()
        assert leaves[0] == of_tree.where("node = 1").first()["size"] and leaves[1] >= MIN_SAMPLES_LEAF
        assert 0.9 * ROWS < leaves[0] < 1.1 * ROWS


def test_rows_are_counted_by_node_from_their_numbers_alone():
    rows = np.array([[7, 1, 0], [7, 2, 1], [9, 2, 1]], np.uint8)  # two features and the class
    codes, tried = forest.coded(rows), np.array([[0], [1]])
    counts = forest.histograms(codes, [np.array([0, 1, 1]), np.array([2])], tried)
    assert counts.shape == (2, 1, 256, 3) and counts.sum() == 4
    assert counts[0, 0, 7].tolist() == [1, 2, 0] and counts[1, 0, 2].tolist() == [0, 1, 0]
    left, right = forest.parted(codes, np.array([0, 1, 2]), 1, 1)
    assert left.tolist() == [0] and right.tolist() == [1, 2]
