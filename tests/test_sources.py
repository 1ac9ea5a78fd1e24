"""Both listing exports, the export's own preparation, and monthly drift."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tasador import jobs
from tasador.sources.listings import MissingColumnsError, union_listing_sources


def test_union_keeps_every_row_and_nulls_non_finite(spark, small_dir):
    rows = jobs.listing_rows(spark, small_dir).count()
    feed = jobs.listing_feed(spark, small_dir)
    union = jobs.union_listing_sources(spark, small_dir)
    assert union.count() == rows + feed.count()
    numeric = ["price", "surface_covered", "surface_total", "floor", "rooms", "expenses"]
    bad = union.where(" OR ".join(f"isnan({c}) OR abs({c}) = double('inf')" for c in numeric))
    assert bad.count() == 0
    expected_nulls = feed.where(F.col("price").isNull() | F.isnan("price")
                                | (F.abs("price") == float("inf"))).count()
    assert union.where("source = 'listing_feed' AND price IS NULL").count() == expected_nulls


def test_union_names_missing_columns(spark):
    rows = spark.createDataFrame([("a", 1)], "listing_id string, scraped_at int")
    feed = spark.createDataFrame([("a", 1)], "listing_id string, exported_at int")
    with pytest.raises(MissingColumnsError):
        union_listing_sources(rows, feed).count()


def test_feed_preparation_gives_identical_rows_for_identical_input(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = jobs.prepare_listing_feed(spark, data_dir)
    assert out.count() > 0
    keyed = out.groupBy("listing_id", "exported_at").agg(F.countDistinct(*out.columns[2:]).alias("variants"))
    assert keyed.where("variants > 1").count() == 0
    assert {r.label for r in out.select("label").distinct().collect()} <= {"BARATO", "REGULAR", "CARO"}


def test_monthly_drift_matches_pandas(spark, small_dir):
    prep = jobs.prepared(spark, small_dir)
    pdf = prep.labelled_text.select("scraped_at", "price", "price_per_m2", "neighborhood", "label").toPandas()
    pdf["month"] = pd.to_datetime(pdf["scraped_at"], utc=True).dt.strftime("%Y-%m")
    got = {(r.month, r.column): r for r in jobs.monthly_drift(spark, small_dir).collect()}
    months = sorted(pdf["month"].unique())
    assert {m for m, _ in got} == set(months)
    for m in months:
        prev = (pd.Period(m, "M") - 1).strftime("%Y-%m")
        cur, ref = pdf[pdf.month == m], pdf[pdf.month == prev]
        for c in ("price", "price_per_m2"):
            r = got[(m, c)]
            if ref.empty:
                assert r.drift is None and r.flagged is False
                continue
            scale = ref[c].std(ddof=0) or 1.0
            assert r.drift == pytest.approx(abs(ref[c].mean() - cur[c].mean()) / scale, rel=1e-9)
        for c in ("neighborhood", "label"):
            r = got[(m, c)]
            if ref.empty:
                assert r.drift is None
                continue
            p = ref[c].fillna("<null>").value_counts(normalize=True)
            q = cur[c].fillna("<null>").value_counts(normalize=True)
            keys = set(p.index) | set(q.index)
            tv = 0.5 * sum(abs(p.get(k, 0.0) - q.get(k, 0.0)) for k in keys)
            assert r.drift == pytest.approx(tv, abs=1e-12)
            assert r.flagged == (tv > 0.2)
    assert not any(math.isnan(r.drift) for r in got.values() if r.drift is not None)
