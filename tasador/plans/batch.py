"""Batch scoring of a set of uploaded request files with a saved model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.plans.bundle import load_bundle
from tasador.plans.scoring import score_requests
from tasador.sources.requests import read_requests
from tasador.sources.sinks import write_results


def batch_score_files(spark: SparkSession, files: DataFrame, bundle_path: str, output_path: str) -> DataFrame:
    """Score every request of ``files`` (``file_path``, ``content``) with the bundle at
    ``bundle_path``; write the results as UTF-8 JSON records to ``output_path`` and return
    them as read back.

    Unsupported suffixes and unparsable files give one error row at position 0; every
    request gives exactly one result or error. A missing bundle is an error.
    """
    model = load_bundle(spark, bundle_path)
    results = score_requests(read_requests(files), model)
    return write_results(spark, results, output_path)
