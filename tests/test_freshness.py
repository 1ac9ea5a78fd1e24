"""Jobs over tables stored as folders: every part is read, and appended rows are seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tasador import jobs
from tasador.operators.drift import categorical_drift
from tasador.plans.prepare import read_feature_table_meta
from tasador.streaming.score_stream import request_file_stream


@pytest.fixture()
def folder(spark, small_dir, tmp_path):
    """A copy of the listing tables in which each table is a folder of parts."""
    for name in ("listing_rows", "listing_feed", "request_files"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_appended_rows_are_counted(spark, folder):
    total = lambda: jobs.price_band_summary(spark, folder).agg(F.sum("rows")).first()[0]
    before = total()
    more = spark.read.parquet(f"{folder}/listing_rows.parquet").withColumn("row_id", F.col("row_id") + 1_000_000)
    more.checkpoint().write.mode("append").parquet(f"{folder}/listing_rows.parquet")
    assert total() == jobs.clean_listings(spark, folder).count() == 2 * before


@pytest.mark.parametrize("stored_as", ["folder", "file"])
def test_stream_reads_every_row(spark, folder, small_dir, tmp_path, stored_as):
    source = f"{folder if stored_as == 'folder' else small_dir}/request_files.parquet"
    seen = request_file_stream(spark, source).writeStream.format("memory").queryName(f"arrived_{stored_as}")
    seen.option("checkpointLocation", str(tmp_path / "offsets")).trigger(availableNow=True).start().awaitTermination()
    assert spark.table(f"arrived_{stored_as}").count() == spark.read.parquet(source).count() > 0


def test_prepared_tables_are_written_with_their_keys(spark, folder):
    feed = jobs.prepare_listing_feed(spark, folder)
    assert feed.columns[:2] == ["listing_id", "exported_at"] and feed.columns[-1] == "label"
    written = feed.inputFiles()[0].rsplit("/features/", 1)[0]
    meta = read_feature_table_meta(spark, written)
    assert meta["p33"] < meta["p66"] and meta["key_columns"] == ["listing_id", "exported_at"]
    assert jobs.prepare_listings(spark, folder).columns[0] == "row_id"


def test_drift_without_any_current_row(spark):
    rows = spark.createDataFrame([("a", False), ("b", False)], "kind string, current boolean")
    found = categorical_drift(rows, F.col("current"), ["kind"]).first()
    assert found.drift is None and found.flagged is False
