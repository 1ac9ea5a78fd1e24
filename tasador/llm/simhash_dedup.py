"""Near-duplicate documents by SimHash fingerprints, joined through vantage-point trees.

The 64 bits are cut into segments so that two fingerprints within the wanted distance agree in
one segment up to a single bit. Every segment has a vantage-point tree that parts its values by
their Hamming distance from a vantage point. Its leaves are the shards: a fingerprint lives in
one leaf and visits each leaf that the triangle bound leaves possible, so every pair meets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import connected_components, stored

HASH_SEED = 42
#: Fingerprints that live in a shard on average.
SHARD_HOMES = 2000
#: A shard with more rows than this is compared in several blocks of rows.
SHARD_ROWS = 20_000
#: Most fingerprints that place the vantage points of a tree.
SAMPLE = 65_536
SHINGLES_AT_ONCE = 100_000


def fingerprint_text(text: str, shingle_words: int) -> int:
    """Signed 64-bit SimHash: a bit is set if over half of the shingle hashes have it."""
    words = text.encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    votes = np.zeros(64, np.int64)
    for first in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans[first : first + SHINGLES_AT_ONCE]]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(spans), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of each text; 0 for null and for texts without a word."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(text.as_py() or "", shingle_words) for text in texts], pa.int64())

    return simhash(text)


@dataclass(frozen=True)
class VantageTree:
    """A binary tree over one segment of the bits, its nodes numbered level by level."""

    shift: int
    width: int
    depth: int
    vantage: np.ndarray
    radius: np.ndarray

    def segment(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint64) >> np.uint64(self.shift) & np.uint64((1 << self.width) - 1)

    def visits(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, leaf and whether the row lives there, for each leaf within one bit of each row."""
        value = self.segment(fingerprints)
        row, node, home = np.arange(len(value)), np.zeros(len(value), np.int64), np.ones(len(value), bool)
        for _ in range(self.depth):
            distance = np.bitwise_count(value[row] ^ self.vantage[node]).astype(np.int64)
            outer = distance > self.radius[node]
            edge = np.flatnonzero((distance == self.radius[node]) | (distance == self.radius[node] + 1))
            across = 2 * node[edge] + 1 + ~outer[edge]
            node = np.concatenate([2 * node + 1 + outer, across])
            row, home = np.concatenate([row, row[edge]]), np.concatenate([home, np.zeros(len(edge), bool)])
        return row, node - ((1 << self.depth) - 1), home


def build_tree(sample: np.ndarray, shift: int, width: int, depth: int, seed: int) -> VantageTree:
    """Picks each node's vantage point and the median distance of the sample that reaches it."""
    chance = np.random.default_rng(seed)
    nodes = (1 << depth) - 1
    tree = VantageTree(shift, width, depth, np.zeros(nodes, np.uint64), np.zeros(nodes, np.int64))
    here = {0: tree.segment(sample)}
    for node in range(nodes):
        values = here.pop(node)
        if len(values) < 8:  # too few to tell: a random point parts values near the middle
            tree.vantage[node], tree.radius[node] = chance.integers(0, 1 << width), width // 2
        else:
            tree.vantage[node] = values[chance.integers(len(values))]
            tree.radius[node] = int(np.median(np.bitwise_count(values ^ tree.vantage[node])))
        outer = np.bitwise_count(values ^ tree.vantage[node]) > tree.radius[node]
        here[2 * node + 1], here[2 * node + 2] = values[~outer], values[outer]
    return tree


def shard_links(values: np.ndarray, homes: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all pairs within ``distance`` of which one is among the first ``homes``.

    Each open fingerprint in turn is the vantage point of the rest. What lies within the distance
    is joined to it and done: by the triangle bound its other partners lie within twice the
    distance, and they are joined to the vantage point too. Every joined fingerprint then has one
    link, to the smallest one of its group.
    """
    done, group = np.zeros(len(values), bool), np.arange(len(values))
    for i in range(homes):
        if done[i]:
            continue
        apart = np.bitwise_count(values ^ values[i])
        near = np.flatnonzero(apart <= distance)
        if len(near) == 1:
            continue
        ring = np.flatnonzero((apart > distance) & (apart <= 2 * distance))
        tied = np.zeros(len(ring), bool)
        for first in range(0, len(near), 256):
            open_ = ring[~tied]
            if not len(open_):
                break
            block = values[near[first : first + 256], None] ^ values[None, open_]
            tied[~tied] = (np.bitwise_count(block) <= distance).any(axis=0)
        done[near] = True
        joined = np.unique(group[np.concatenate([near, ring[tied]])])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    order = np.lexsort((values, group))
    first = np.concatenate([[True], group[order][1:] != group[order][:-1]])[: len(order)]
    smallest = values[order][first][np.cumsum(first) - 1] if len(order) else values
    return values[order][~first], smallest[~first]


def link_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all within ``max_distance`` bits."""
    count = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(1, count) / SHARD_HOMES))))
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(min(SAMPLE, 16 << depth)).collect()
    sampled = np.array([row.fingerprint for row in sample], np.int64)
    parts = max_distance // 2 + 1  # one of so many segments differs in at most one bit
    edges = np.linspace(0, 64, parts + 1).astype(int)
    trees = [build_tree(sampled, int(a), int(b - a), depth, i) for i, (a, b) in enumerate(zip(edges, edges[1:]))]

    def place(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for number, tree in enumerate(trees):
                row, leaf, home = tree.visits(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((number << depth) + leaf), pa.array(values[row]), pa.array(home)],
                    ["shard", "fingerprint", "home"],
                )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("home", ascending=False, kind="stable")
        values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        a, b = shard_links(values, int(rows["home"].sum()), max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed = stored(distinct.mapInArrow(place, "shard long, fingerprint long, home boolean"), "shards")
    # Every two blocks of a large shard meet in one cell.
    blocks = placed.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("long").alias("blocks"))
    block, other = F.pmod(F.xxhash64("fingerprint"), "blocks"), F.col("other")
    cells = (
        placed.join(blocks, "shard")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("shard", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"), "fingerprint", "home")
    )
    return cells.groupBy("shard", "i", "j").applyInPandas(search, "a long, b long")


def with_groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """Adds root to stored rows: the smallest fingerprint that links reach from each fingerprint."""
    links = link_fingerprints(stored(rows.select("fingerprint").distinct(), "distinct-fingerprints"), max_distance)
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    return rows.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Rows of id, fingerprint (long) and component_id: the smallest id that links reach.

    Two documents link if their fingerprints differ in at most ``max_distance`` bits. Null texts
    and texts without a word have fingerprint 0 and link like any other. There is a row for each
    input row, repeated ones included; the component of rows with only null ids is null.
    """
    rows = documents.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint"))
    grouped = stored(with_groups(stored(rows, "fingerprints"), max_distance), "fingerprint-groups")
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "root").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_of_each_group(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Of several with that id one stays, and a null id stays only if the group has no other.
    """
    keys = {
        "__no_id": F.col(id_column).isNull(),
        "__id": F.coalesce(F.col(id_column).cast("long"), F.lit(0)),
        "__text": F.xxhash64(text_column),
    }
    rows = documents.select(*(key.alias(name) for name, key in keys.items()), fingerprint(F.col(text_column), shingle_words).alias("fingerprint"))
    grouped = with_groups(stored(rows, "fingerprints"), max_distance)
    first = grouped.groupBy("root").agg(F.min(F.struct(*keys)).alias("first")).select("first.*")
    return documents.withColumns(keys).join(first, list(keys), "left_semi").dropDuplicates(list(keys)).drop(*keys)
