"""Periods of one asking price per listing, kept up to date while exports arrive.

Every listing has a state with the times and prices of its exports. A micro-batch merges new
exports into the states of the listings it names, and writes the periods that this changes to a
table of changes. A late export may split, join, shorten or remove periods written before. The
newest change of each period is what holds, so the table follows from the exports alone, in
whatever order and batches they came.

The query's checkpoint records the files each batch covered and the states after it. A replayed
batch starts from the same states and overwrites its own changes, so a restart loses and repeats
nothing. States never expire, since no export is too late; they are kept in RocksDB, outside the
executors' heap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tasador.functions.expressions import finite_or_null

PRICE_SCHEMA = "listing_id string, exported_at timestamp, price double"
#: Times are in microseconds; a change without exports removes the period.
CHANGE_SCHEMA = "listing_id string, valid_from long, valid_to long, price double, exports long"
CHANGE_COLUMNS = ["listing_id", "valid_from", "valid_to", "price", "exports"]
EXPORT = np.dtype([("at", "<i8"), ("price", "<f8")])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Periods = dict[int, tuple[int | None, float | None, int]]


def merged_exports(known: np.ndarray, new: np.ndarray) -> np.ndarray:
    """All exports in order of time, each time once; of contradicting prices the highest counts."""
    both = np.concatenate([known, new])
    both = both[np.lexsort([np.nan_to_num(both["price"], nan=-np.inf), both["at"]])]
    return both[np.append(both["at"][1:] != both["at"][:-1], True)]


def price_periods(exports: np.ndarray) -> Periods:
    """Start of each period, with its end, price and number of exports."""
    if not len(exports):
        return {}
    price = exports["price"]
    same = (price[1:] == price[:-1]) | (np.isnan(price[1:]) & np.isnan(price[:-1]))
    starts = np.flatnonzero(np.append(True, ~same))
    times = exports["at"][starts].tolist()
    prices = (None if np.isnan(p) else p for p in price[starts].tolist())
    return dict(zip(times, zip([*times[1:], None], prices, np.diff(starts, append=len(exports)).tolist())))


def merge_listing(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merges a listing's new exports into its state and gives the periods that changed."""
    known = np.frombuffer(bytes(state.get[0]), EXPORT) if state.exists else np.zeros(0, EXPORT)
    new = [(frame["at"].to_numpy(), frame["price"].to_numpy(float)) for frame in frames]
    rows = np.zeros(sum(len(at) for at, _ in new), EXPORT)
    rows["at"], rows["price"] = (np.concatenate(column) for column in zip(*new))
    exports = merged_exports(known, rows)
    state.update((exports.tobytes(),))
    before, after = price_periods(known), price_periods(exports)
    changed = [(key[0], start, *period) for start, period in after.items() if before.get(start) != period]
    changed += [(key[0], start, None, None, 0) for start in before.keys() - after.keys()]
    # Most listings have few exports, so typed columns would take longer to build than the periods.
    yield pd.DataFrame(changed, columns=CHANGE_COLUMNS, dtype=object)


def price_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream of exported prices from ``source``: one Parquet file, or a folder where they arrive."""
    reader = spark.readStream.schema(PRICE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", True).parquet(source)


def start_price_history(
    exports: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Starts keeping the price periods of a stream of exports in the table at ``table_path``.

    NaN and infinite prices count as unknown. Both paths must be shared by all executors; with the
    same paths a restarted query goes on where it stopped.
    """
    spark, table = exports.sparkSession, table_path.rstrip("/")
    # An empty first change lets the table be read before any export has arrived.
    spark.createDataFrame([], CHANGE_SCHEMA).write.mode("ignore").parquet(f"{table}/batch_id=-1")
    rows = exports.select("listing_id", F.unix_micros("exported_at").alias("at"), finite_or_null(F.col("price")).alias("price"))
    changes = rows.groupBy("listing_id").applyInPandasWithState(
        merge_listing, CHANGE_SCHEMA, "exports binary", "update", "NoTimeout"
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual)


def read_price_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The periods that hold after all changes written so far."""
    changes = spark.read.schema(f"{CHANGE_SCHEMA}, batch_id long").parquet(table_path)
    newest = F.max(F.struct("batch_id", "valid_to", "price", "exports")).alias("newest")
    held = changes.groupBy("listing_id", "valid_from").agg(newest).where("newest.exports > 0")
    return held.select(
        "listing_id", F.timestamp_micros("valid_from").alias("valid_from"),
        F.timestamp_micros("newest.valid_to").alias("valid_to"), "newest.price", "newest.exports",
    )


def track_arrived_exports(spark: SparkSession, source: str, table_path: str, checkpoint_path: str) -> DataFrame:
    """Merges every export that has arrived so far, resuming from the checkpoint, and returns all periods."""
    start_price_history(price_stream(spark, source), table_path, checkpoint_path, available_now=True).awaitTermination()
    return read_price_history(spark, table_path)
