"""Continuous scoring of request files as they arrive.

Request files land as Parquet rows ``(file_path, received_at, content)`` in a folder. A
Structured Streaming query picks up new files, scores every request of each micro-batch
with a fixed model bundle and writes the results under ``<output>/batch_id=<n>``.

Exactly-once output: the query's checkpoint records which input files each batch
covered, and a replayed batch overwrites its own folder, so a stop and restart at any
point neither loses nor duplicates a result. No watermark is used, so a late file is
still scored; scoring is per file, so no state is kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tasador.plans.bundle import load_bundle
from tasador.plans.scoring import ScoringModel, score_requests
from tasador.sources.requests import read_requests
from tasador.sources.sinks import RESULT_SCHEMA

REQUEST_FILE_SCHEMA = "file_path string, received_at timestamp, content string"
BATCH_COLUMN = "batch_id"


def request_file_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int = 100
) -> DataFrame:
    """Stream of request-file rows from ``source``: one Parquet file, or a folder where they arrive."""
    reader = (
        spark.readStream.schema(REQUEST_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(source)


def start_scoring_stream(
    files: DataFrame, bundle_path: str, output_path: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Start scoring a stream of request files with the bundle at ``bundle_path``."""
    spark = files.sparkSession
    model = load_bundle(spark, bundle_path)
    out = output_path.rstrip("/")

    def score_micro_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        vocabulary = session.read.parquet(f"{bundle_path.rstrip('/')}/vocabulary")
        fixed = ScoringModel(model.forest, model.scaler, vocabulary, model.thresholds)
        results = score_requests(read_requests(batch), fixed)
        results.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")

    writer = files.writeStream.foreachBatch(score_micro_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_results(spark: SparkSession, output_path: str) -> DataFrame:
    """All results written so far, without the batch column; an error before any batch."""
    return spark.read.schema(f"{RESULT_SCHEMA}, {BATCH_COLUMN} bigint").parquet(output_path).drop(BATCH_COLUMN)


def score_arrived_files(
    spark: SparkSession, source: str, bundle_path: str, output_path: str, checkpoint_path: str
) -> DataFrame:
    """Score every file that has arrived so far (resuming from the checkpoint) and return
    all results written under ``output_path``. It is an error if rows are there but no batch
    was ever scored; without any rows the result is empty."""
    query = start_scoring_stream(
        request_file_stream(spark, source), bundle_path, output_path, checkpoint_path, available_now=True
    )
    query.awaitTermination()
    if query.lastProgress is None and spark.read.schema(REQUEST_FILE_SCHEMA).parquet(source).isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA)
    return read_stream_results(spark, output_path)
