"""Exact quantiles equal a sort-based computation, in one range of values and in many."""

from __future__ import annotations

import numpy as np
import pytest

from tasador.operators.quantiles import approx_quantile_values, exact_quantiles


def numpy_quantile(values, q):
    return float(np.quantile(np.array(values, dtype=float), q, method="linear"))


@pytest.fixture(params=["true", "false"], ids=["one range", "many ranges"], autouse=True)
def ranges(request, spark):
    """Small inputs fall into one range unless Spark keeps its small partitions apart."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, before)


def test_global_quantiles_match_sorting(spark):
    rng = np.random.default_rng(7)
    values = list(rng.lognormal(10, 1, 3000)) + [5.0] * 200 + [None] * 10
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "v double")
    row = exact_quantiles(df, "v", [0.0, 0.33, 0.5, 0.66, 0.99, 1.0]).first()
    clean = [v for v in values if v is not None]
    for i, q in enumerate([0.0, 0.33, 0.5, 0.66, 0.99, 1.0]):
        assert row[f"q{i}"] == pytest.approx(numpy_quantile(clean, q), rel=1e-12)
    assert row["rows"] == len(clean)


def test_grouped_median_with_a_hot_group(spark):
    rng = np.random.default_rng(11)
    # One group holds most rows and spans several ranges.
    rows = [("hot", float(v)) for v in rng.normal(100, 15, 4000)]
    rows += [("small", float(v)) for v in (1.0, 2.0, 2.0, 10.0)] + [("one", 3.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.rows, r.q0) for r in exact_quantiles(df, "v", [0.5], ["g"]).collect()}
    for g in ("hot", "small", "one"):
        vals = [v for k, v in rows if k == g]
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(numpy_quantile(vals, 0.5), rel=1e-12)


def test_approximate_quantiles_are_input_values_with_bounded_rank_error(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.exponential(1000, 20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = approx_quantile_values(df, "v", [0.33, 0.66, 0.99])
    arr = np.array(values)
    for q, v in zip([0.33, 0.66, 0.99], got):
        assert v in set(values)
        assert abs((arr <= v).mean() - q) <= 0.001


def test_null_group_is_a_group(spark):
    rows = [(None, float(v)) for v in range(1, 8)] + [("a", 10.0), ("a", 20.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.q0 for r in exact_quantiles(df, "v", [0.5], ["g"]).collect()}
    assert got == {None: 4.0, "a": 15.0}


def test_position_at_the_edge_of_a_tie_block(spark):
    # A thousand equal values followed by distinct ones; the median straddles the edge.
    values = [5.0] * 1000 + [6.0 + i for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    qs = [999.5 / 1999, 0.25, 0.5, 0.75]
    row = exact_quantiles(df, "v", qs).first()
    for i, q in enumerate(qs):
        assert row[f"q{i}"] == pytest.approx(numpy_quantile(values, q), rel=1e-12)


def test_thin_gap_between_two_heavy_ties(spark):
    values = [100.0] * 4000 + [120.0, 130.0, 140.0] + [200.0] * 4000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_quantiles(df, "v", [0.5, 4000.25 / 8002, 0.499]).first()
    assert (row.rows, row.q0, row.q2) == (8003, 130.0, 100.0)
    assert row.q1 == pytest.approx(122.5)


def test_infinite_and_missing_values(spark):
    rows = [(float("inf"),), (float("inf"),), (1.0,), (float("nan"),), (None,)]
    row = exact_quantiles(spark.createDataFrame(rows, "v double"), "v", [0.0, 1.0]).first()
    assert (row.rows, row.q0, row.q1) == (3, 1.0, float("inf"))
    assert exact_quantiles(spark.createDataFrame([], "v double"), "v", [0.5]).first() is None
