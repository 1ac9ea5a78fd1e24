"""Stored intermediate tables and connected components of a table of links."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.session import work_path

#: Tables of a few short columns are broadcast up to this many rows; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared work folder and read from there.

    It cuts the lineage: a lost executor costs no recomputation, and later jobs read it anew.
    """
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def small_or_shuffled(table: DataFrame) -> DataFrame:
    """A table of few short columns, marked for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps whose tables are no longer in use.

    Spark deletes them when the driver collects its garbage, which may be hours later. The first
    collection frees the plans, the second the shuffles that these held.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)  # Spark's cleaner works in the background


def connected_components(links: DataFrame) -> DataFrame:
    """Rows node, root for every node in ``links`` (long columns a and b) that is not a root.

    The root is the smallest node reachable. Each round ties a node's larger neighbours to its
    smallest one, then its smaller ones; it ends when only stars around the roots are left.
    Minima are aggregated before any shuffle, so a node with very many links is no hot spot.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(pairs.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(smallest).distinct(), "links")
