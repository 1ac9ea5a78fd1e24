"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Scores are exact integer inner products, found by the Four Russians' method. For every eight
dimensions of an anchor block a table holds the sums of all 256 subsets of their values. A
candidate is kept as bit planes: one byte holds one bit of eight of its components. That byte
looks up its share of the score, and the planes are added with a shift from the highest down.

Anchors and candidates are packed in blocks, and every pair of blocks is scored in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.components import stored

#: Average rows of a block of anchors and of candidates, and candidates scored at once.
ANCHORS = 1024
CANDIDATES = 8192
AT_ONCE = 256
#: Marks a place that no candidate has taken.
NONE = np.iinfo(np.int64).min


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Rows of bytes: per plane, from the sign down, one byte for each eight components."""
    planes = [np.packbits((vectors >> plane) & 1 != 0, axis=1, bitorder="little") for plane in range(bits - 1, -1, -1)]
    return np.hstack(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the values it picks, per anchor."""
    values = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(values), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + values[:, bit, None]
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores of each candidate (rows) with each anchor (columns)."""
    planes = planes.reshape(len(planes), -1, len(sums))
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group, table in enumerate(sums):
            found = table[planes[:, plane, group]]
            if plane:
                total += found
            else:  # the sign's plane counts negatively
                total -= found
    return total


def flat(block: pa.Table, column: str) -> dict[str, np.ndarray]:
    """The packed rows of a block as one array per field, the first row of each id only."""
    rows = block[column].combine_chunks().flatten()
    fields = dict(zip((f.name for f in rows.type), rows.flatten()))
    ids = fields["id"].to_numpy(zero_copy_only=False)
    first = pa.array(np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)))
    fields = {name: values.take(first) for name, values in fields.items()}
    out = {name: fields[name].to_numpy(zero_copy_only=False) for name in ("id", "label")}
    for name in fields.keys() - out.keys():
        out[name] = np.vstack([np.frombuffer(v, np.uint8) for v in fields[name].to_pylist()])
    return out


def best_rows(
    anchors: dict[str, np.ndarray], candidates: dict[str, np.ndarray], integers: type, most: int,
    admitted: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (choice, anchors' rows, candidates' rows, scores): the ``most`` best of each choice.

    ``admitted`` gives, from scores and from whether label and id are the anchor's, a mask per choice.
    """
    sums = subset_sums(anchors["values"].view(np.int64).astype(integers))
    count, best = len(candidates["id"]), {}
    for first in range(0, count, AT_ONCE):
        at = slice(first, first + AT_ONCE)
        scores = inner_products(sums, candidates["planes"][at]).astype(np.int64)
        label, own = (candidates[name][at, None] == anchors[name] for name in ("label", "id"))
        # Score and place in one number: the higher is better, ties go to the smaller id.
        keys = scores * count + (count - 1 - np.arange(first, first + len(scores)))[:, None]
        for choice, mask in enumerate(admitted(scores, label, own)):
            found = np.vstack([np.where(mask, keys, NONE), best.get(choice, np.full((most, mask.shape[1]), NONE))])
            best[choice] = np.partition(found, len(found) - most, axis=0)[-most:]
    for choice, keys in best.items():
        place, row = np.nonzero(keys != NONE)
        keys = keys[place, row]
        yield choice, row, count - 1 - keys % count, keys // count


def in_blocks(rows: DataFrame, size: int, *columns: str) -> tuple[DataFrame, int]:
    """The rows packed by a hash of their ids: one row (block, rows) for about ``size`` of them."""
    blocks = max(1, -(-rows.count() // size))
    packed = F.array_sort(F.collect_list(F.struct("id", "label", *columns))).alias("rows")
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(packed), blocks


def every_pair(anchors: DataFrame, candidates: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Applies ``compare`` to each block of anchors with each block of candidates."""
    (left, lefts), (right, rights) = in_blocks(anchors, ANCHORS, "planes", "values", "bounds"), in_blocks(candidates, CANDIDATES, "planes")

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    left = left.select(F.col("block").alias("of"), numbers(rights).alias("in"), "rows")
    right = right.select(numbers(lefts).alias("of"), F.col("block").alias("in"), "rows")

    def pair(a: pa.Table, b: pa.Table) -> pa.Table:
        parts = compare(flat(a, "rows"), flat(b, "rows")) if len(a) and len(b) else []
        return pa.concat_tables([empty, *parts])

    empty = pa.schema([(field.split()[0], pa.int64()) for field in schema.split(", ")]).empty_table()
    return left.groupBy("of", "in").cogroup(right.groupBy("of", "in")).applyInArrow(pair, schema)


def first_rows(found: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    """The ``most`` rows with the highest score of each key, with their rank; ties to the smaller id."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def usable_rows(vectors: DataFrame, anchors: Column, scale: int, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """Rows id, label, asks, v: whole numbers of all vectors that have an id, a label and finite components."""
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("asks"), F.col(vector_column).cast("array<double>").alias("v"),
    )
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite)
    return rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    scale: int = 256, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """Rows anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    For each row that ``anchors`` picks, the positives are the best-scoring other rows of its label.
    The negatives of a positive are the best rows of other labels whose score lies between ``least``
    and ``most`` per cent of the positive's. A score is the inner product of components times
    ``scale``, rounded down; ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that is not finite, take no part, nor
    do vectors of another length than most. Each id counts once, with its smallest label. Anchors
    without a positive or a negative give no row, and neither does an empty table. Components so
    large that scores exceed 64 bits are an error.
    """
    spark, schema = vectors.sparkSession, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = usable_rows(vectors, anchors, scale, id_column, label_column, vector_column)
    lengths = rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("count"), F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias("high")
    )
    usual = lengths.orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    size, reach = usual["size"], max(abs(usual["low"]), abs(usual["high"]))
    bits = max(usual["high"], -usual["low"] - 1).bit_length() + 1
    bound = size * reach * reach
    if bound * max(CANDIDATES * 4, 100) >= 2**63:
        raise ValueError(f"components up to {reach} are too large for exact scores; use a smaller scale")
    integers = np.int32 if bound < 2**31 else np.int64

    @F.arrow_udf("binary")
    def planes(v: pa.Array) -> pa.Array:
        numbers = v.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        return pa.array([row.tobytes() for row in bit_planes(numbers, bits)], pa.binary())

    @F.arrow_udf("binary")
    def as_bytes(v: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in v.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)], pa.binary())

    rows = stored(rows.where(F.size("v") == size).select("id", "label", "asks", planes("v").alias("planes"), F.when(F.col("asks"), F.col("v")).alias("v")), "bit-planes")
    asked = rows.where("asks").withColumn("values", as_bytes("v"))

    def alike(a: dict, b: dict) -> Iterator[pa.Table]:
        for _, row, place, score in best_rows(a, b, integers, positives, lambda scores, label, own: [label & ~own]):
            yield pa.table({"anchor_id": a["id"][row], "positive_id": b["id"][place], "positive_score": score})

    found = every_pair(asked.withColumn("bounds", F.lit(b"")), rows, alike, "anchor_id long, positive_id long, positive_score long")
    close = stored(first_rows(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    # The positives of each anchor go along as (id, score) pairs; unused places have no score to meet.
    @F.arrow_udf("binary")
    def pairs(met: pa.Array) -> pa.Array:
        lists = ([(1, p["positive_id"], p["positive_score"]) for p in row] for row in met.to_pylist())
        return pa.array([np.array(row + [(0, 0, 0)] * (positives - len(row)), np.int64).tobytes() for row in lists], pa.binary())

    met = close.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("met"))

    def near(a: dict, b: dict) -> Iterator[pa.Table]:
        used, ids, limits = a["bounds"].view(np.int64).reshape(-1, positives, 3).transpose(2, 1, 0)

        def between(scores: np.ndarray, label: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
            hundred = 100 * scores
            return [(u == 1) & ~label & ~own & (hundred >= least * p) & (hundred <= most * p) for u, p in zip(used, limits)]

        for choice, row, place, score in best_rows(a, b, integers, negatives, between):
            yield pa.table({
                "anchor_id": a["id"][row], "positive_id": ids[choice, row], "negative_id": b["id"][place],
                "positive_score": limits[choice, row], "negative_score": score,
            })

    asked = asked.join(met, "id").withColumn("bounds", pairs("met"))
    found = every_pair(asked, rows, near, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = first_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
