"""Random forests over many rows.

MLlib sends a histogram of every node from every partition, which outgrows the rows once a level has
thousands of nodes. Here each feature takes one byte. Only nodes with many rows are split by histograms
summed over all partitions; the rows of a smaller node then meet in one task, which grows the tree below it.
The result is an MLlib model. Trees depend on the seed, their number and the layout of the rows alone.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import CLASS_LABELS, FEATURES_PER_SPLIT, MAX_BINS, MAX_DEPTH, MIN_SAMPLES_LEAF, MIN_SAMPLES_SPLIT, SEED
from tasador.session import checkpoint_table, work_path

#: A node of at most this many sampled rows, at 12 bytes each, is grown to its leaves by one task.
SUBTREE_ROWS = 1_000_000
#: Trees grown side by side; bounds the rows that are shuffled at a time.
TREES_AT_ONCE = 50
#: Nodes whose histograms are held together.
NODES_AT_ONCE = 16

CLASSES = len(CLASS_LABELS)
#: How often a row is drawn, by a random number below 65,536: Poisson with mean 1, as for samples with replacement.
TIMES_DRAWN = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * 65536, np.arange(65536), side="right"
)
NODE = "tree int, node int, feature int, cut int, gain double, counts array<long>"


# ----------------------------------------------------------------------------- bins

def bin_edges(rows: DataFrame, columns: Sequence[str]) -> list[np.ndarray]:
    """The values at which each column may be split: between all its values if they are few, else quantiles.

    Every partition gives evenly spaced values of its sorted column, which stand for equally many of its rows;
    ranks are thus off by a quarter of a bin at most.
    """
    shares = (np.arange(4 * MAX_BINS) + 0.5) / (4 * MAX_BINS)

    def spaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        for i in range(len(columns) if parts else 0):
            values = np.sort(np.concatenate([part.column(i).to_numpy(zero_copy_only=False) for part in parts]))
            few = values[np.flatnonzero(np.diff(values, prepend=np.nan) != 0)]
            if not len(values):
                continue
            kept = few if len(few) <= MAX_BINS else values[(shares * len(values)).astype(np.int64)]
            standing = np.diff(np.searchsorted(values, few), append=len(values)) if kept is few else np.full(len(kept), len(values) / len(kept))
            yield pa.record_batch({"column": pa.array(np.full(len(kept), i), pa.int32()), "value": pa.array(kept, pa.float64()),
                                   "weight": pa.array(standing, pa.float64())})

    doubles = rows.select(*[F.col(c).cast("double") for c in columns])
    found = doubles.mapInArrow(spaced, "column int, value double, weight double").toPandas()
    edges = []
    for i in range(len(columns)):
        values = found[found["column"] == i].groupby("value")["weight"].sum()
        points = values.index.to_numpy()
        if len(points) > MAX_BINS:
            ranks = values.cumsum().to_numpy()
            edges.append(np.unique(points[np.searchsorted(ranks, ranks[-1] * np.arange(1, MAX_BINS) / MAX_BINS)]))
        else:
            edges.append((points[1:] + points[:-1]) / 2)
    return edges


def binned_rows(rows: DataFrame, columns: Sequence[str], label: str, edges: list[np.ndarray]) -> DataFrame:
    """One row per partition with the bytes of its rows: the bin of each column, then the class."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = []
        for batch in batches:
            block = np.empty((batch.num_rows, len(edges) + 1), np.uint8)
            for i, cuts in enumerate(edges):
                block[:, i] = np.searchsorted(cuts, batch.column(i).to_numpy(zero_copy_only=False))
            block[:, -1] = batch.column(len(edges)).to_numpy(zero_copy_only=False)
            packed.append(block.tobytes())
        if packed:
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                   "rows": pa.array([b"".join(packed)], pa.binary())})

    return checkpoint_table(rows.select(*columns, label).mapInArrow(pack, "part int, rows binary"))


# ----------------------------------------------------------------------------- splits

@lru_cache(maxsize=2 * TREES_AT_ONCE)
def tried_features(tree: int, n_features: int) -> np.ndarray:
    """The features that each node of a tree may be split by; node n has the children 2n and 2n + 1."""
    order = np.random.default_rng([SEED, tree]).random((2**MAX_DEPTH, n_features), np.float32)
    return np.argpartition(order, FEATURES_PER_SPLIT, axis=1)[:, :FEATURES_PER_SPLIT].astype(np.int16)


def coded(rows: np.ndarray) -> np.ndarray:
    """An array for each feature with the bin and the class of every row as one number."""
    return np.ascontiguousarray(rows[:, :-1].T).astype(np.uint16) * CLASSES + rows[:, -1]


def histograms(codes: np.ndarray, groups: Sequence[np.ndarray], tried: np.ndarray) -> np.ndarray:
    """Rows by node, tried feature, bin and class, from the row numbers of each node."""
    counts = [np.bincount(codes[f].take(drawn), minlength=MAX_BINS * CLASSES) for drawn, of in zip(groups, tried) for f in of]
    return np.stack(counts).reshape(len(groups), -1, MAX_BINS, CLASSES)


def parted(codes: np.ndarray, drawn: np.ndarray, feature: int, cut: int) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers on the left and on the right of a split."""
    right = codes[feature].take(drawn) >= (int(cut) + 1) * CLASSES
    return drawn[~right], drawn[right]


def best_splits(nodes: np.ndarray, tried: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """For each node the split that lowers the Gini impurity most; feature -1 where none does."""
    left = counts.cumsum(axis=2, dtype=np.float64)
    total = left[:, 0, -1]
    right = total[:, None, None] - left
    n_left, n = left @ np.ones(CLASSES), total.sum(-1)
    n_right = n[:, None, None] - n_left
    purity = np.einsum("...c,...c", left, left) / np.maximum(n_left, 1)
    purity += np.einsum("...c,...c", right, right) / np.maximum(n_right, 1)
    purity[np.minimum(n_left, n_right) < MIN_SAMPLES_LEAF] = -1
    best, every = purity.reshape(len(nodes), -1).argmax(axis=1), np.arange(len(nodes))
    which, cut = best // MAX_BINS, best % MAX_BINS
    gain = (purity[every, which, cut] - (total**2).sum(-1) / n) / n
    splits = gain > 1e-12
    return {"node": nodes, "feature": np.where(splits, tried[every, which], -1), "cut": cut,
            "gain": np.where(splits, gain, -1.0), "counts": total, "left": left[every, which, cut]}


def children(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes below the splits found, their rows by class, and whether they may be split again."""
    on = found["feature"] >= 0
    nodes = np.concatenate([2 * found["node"][on], 2 * found["node"][on] + 1])
    counts = np.concatenate([found["left"][on], (found["counts"] - found["left"])[on]])
    size = counts.sum(-1)
    return nodes, counts, (nodes < 2**MAX_DEPTH) & (size >= MIN_SAMPLES_SPLIT) & (counts.max(-1, initial=0) < size)


def leaves(nodes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    none = np.full(len(nodes), -1)
    return {"node": nodes, "feature": none, "cut": none, "gain": none.astype(float), "counts": counts}


def node_batch(tree: int, parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    """Nodes as rows of ``NODE``."""
    of = {name: np.concatenate([part[name] for part in parts]) for name in ("node", "feature", "cut", "gain", "counts")}
    ends = pa.array(np.arange(len(of["node"]) + 1) * CLASSES, pa.int32())
    return pa.record_batch({
        "tree": pa.array(np.full(len(of["node"]), tree), pa.int32()),
        **{name: pa.array(of[name], pa.int32()) for name in ("node", "feature", "cut")},
        "gain": pa.array(of["gain"], pa.float64()),
        "counts": pa.ListArray.from_arrays(ends, pa.array(of["counts"].reshape(-1).astype(np.int64))),
    })


def grow_below(tree: int, node: int, rows: np.ndarray) -> pa.RecordBatch:
    """All nodes from ``node`` down to the leaves, from the rows that reach it."""
    codes, tried = coded(rows), tried_features(tree, rows.shape[1] - 1)
    level, grown = [(node, np.arange(len(rows)))], []
    while level:
        below = []
        for first in range(0, len(level), NODES_AT_ONCE):
            some, groups = zip(*level[first : first + NODES_AT_ONCE])
            nodes = np.array(some)
            found = best_splits(nodes, tried[nodes], histograms(codes, groups, tried[nodes]))
            new, counts, again = children(found)
            grown += [found, leaves(new[~again], counts[~again])]
            open_nodes = set(new[again].tolist())
            for at, drawn, feature, cut in zip(some, groups, found["feature"], found["cut"]):
                if not open_nodes.isdisjoint((2 * at, 2 * at + 1)):
                    sides = zip((2 * at, 2 * at + 1), parted(codes, drawn, feature, cut))
                    below += [side for side in sides if side[0] in open_nodes]
        level = below
    return node_batch(tree, grown)


# ----------------------------------------------------------------------------- trees

class TreeTop:
    """The upper part of a tree while it grows: its splits, and the nodes whose rows are wanted next."""

    def __init__(self) -> None:
        self.feature, self.cut = np.full(2, -1, np.int8), np.zeros(2, np.uint8)
        self.large, self.small = np.array([1]), np.array([], np.int64)

    def add(self, found: dict[str, np.ndarray], subtree_rows: int) -> dict[str, np.ndarray]:
        """Takes in the splits of the large nodes; returns the leaves below them."""
        size = 2 * len(self.feature)
        self.feature = np.concatenate([self.feature, np.full(size - len(self.feature), -1, np.int8)])
        self.cut = np.concatenate([self.cut, np.zeros(size - len(self.cut), np.uint8)])
        self.feature[found["node"]], self.cut[found["node"]] = found["feature"], found["cut"]
        below, counts, again = children(found)
        small = counts.sum(-1) <= subtree_rows
        self.large = np.sort(below[again & ~small])
        self.small = np.concatenate([self.small, below[again & small]])
        return leaves(below[~again], counts[~again])

    def arrivals(self, codes: np.ndarray, drawn: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """The drawn rows that reach each wanted node."""
        above = {node >> up for node in wanted.tolist() for up in range(node.bit_length())}
        waiting, found = [(1, drawn)], {}
        while waiting:
            node, drawn = waiting.pop()
            if self.feature[node] < 0:
                found[node] = drawn
            else:
                sides = zip((2 * node, 2 * node + 1), parted(codes, drawn, self.feature[node], self.cut[node]))
                waiting += [side for side in sides if side[0] in above]
        return [found[node] for node in wanted.tolist()]


def sampled(batches: Iterator[pa.RecordBatch], trees: Sequence[int], width: int):
    """Yields (tree, rows of a partition, the same ``coded``, row numbers drawn for the tree)."""
    for batch in batches:
        for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, width)
            codes = coded(rows)
            for tree in trees:
                dice = np.random.default_rng([SEED, tree, part]).integers(0, 65536, len(rows), np.uint16)
                yield tree, rows, codes, np.repeat(np.arange(len(rows)), TIMES_DRAWN[dice])


def grow_trees(binned: DataFrame, n_features: int, trees: Sequence[int], subtree_rows: int) -> DataFrame:
    """The nodes of some trees, as rows of ``NODE``."""
    spark, width = binned.sparkSession, n_features + 1
    tops, upper = {tree: TreeTop() for tree in trees}, []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, _, codes, drawn in sampled(batches, [t for t in trees if len(tops[t].large)], width):
            nodes = tops[tree].large
            groups, tried = tops[tree].arrivals(codes, drawn, nodes), tried_features(tree, n_features)[nodes]
            for first in range(0, len(nodes), NODES_AT_ONCE):
                some = slice(first, first + NODES_AT_ONCE)
                counts = histograms(codes, groups[some], tried[some]).astype(np.uint32)
                yield pa.record_batch({"tree": pa.array([tree], pa.int32()), "first": pa.array([first], pa.int32()),
                                       "counts": pa.array([counts.tobytes()], pa.binary())})

    def split(table: pa.Table) -> pa.Table:
        tree, first = table["tree"][0].as_py(), table["first"][0].as_py()
        nodes = tops[tree].large[first : first + NODES_AT_ONCE]
        counts = sum(np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64) for c in table["counts"])
        counts = counts.reshape(len(nodes), FEATURES_PER_SPLIT, MAX_BINS, CLASSES)
        found = best_splits(nodes, tried_features(tree, n_features)[nodes], counts)
        batch = pa.Table.from_batches([node_batch(tree, [found])])
        return batch.append_column("left", node_batch(tree, [found | {"counts": found["left"]}])["counts"])

    while any(len(top.large) for top in tops.values()):
        counted = binned.mapInArrow(count, "tree int, first int, counts binary")
        splits = counted.groupBy("tree", "first").applyInArrow(split, f"{NODE}, left array<long>").toPandas()
        for tree, rows in splits.groupby("tree"):
            found = {name: rows[name].to_numpy() for name in ("node", "feature", "cut", "gain")}
            found |= {name: np.stack(rows[name]).astype(float) for name in ("counts", "left")}
            upper.append(node_batch(tree, [found, tops[tree].add(found, subtree_rows)]))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, rows, codes, drawn in sampled(batches, [t for t in trees if len(tops[t].small)], width):
            nodes = tops[tree].small
            groups = tops[tree].arrivals(codes, drawn, nodes)
            yield pa.record_batch({"tree": pa.array(np.full(len(nodes), tree), pa.int32()), "node": pa.array(nodes, pa.int32()),
                                   "rows": pa.array([rows[group].tobytes() for group in groups], pa.binary())})

    def grow(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["rows"].to_pylist()), np.uint8).reshape(-1, width)
        return pa.Table.from_batches([grow_below(table["tree"][0].as_py(), table["node"][0].as_py(), rows)])

    lower = binned.mapInArrow(gather, "tree int, node int, rows binary").groupBy("tree", "node").applyInArrow(grow, NODE)
    # The splits of a tree's top replace none of the nodes below, so both parts together are the tree.
    return spark.createDataFrame(pa.Table.from_batches(upper)).unionByName(lower)


# ----------------------------------------------------------------------------- model

def model_nodes(nodes: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Nodes in the form in which MLlib stores them, numbered from 0 within each tree."""

    def number(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, feature, cut = (table[name].to_numpy() for name in ("node", "feature", "cut"))
        left, right = (np.where(feature >= 0, np.searchsorted(node, 2 * node + side), -1) for side in (0, 1))
        at = [edges[f][c] if f >= 0 else 0.0 for f, c in zip(feature, cut)]
        added = {"id": np.arange(len(node)), "left": left, "right": right}
        for name, values in added.items():
            table = table.append_column(name, pa.array(values, pa.int32()))
        return table.append_column("at", pa.array(at, pa.float64()))

    rows = nodes.groupBy("tree").applyInArrow(number, f"{NODE}, id int, left int, right int, at double")
    inner, counts = F.col("feature") >= 0, F.col("counts").cast("array<double>")
    size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    squares = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b * b)
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(inner, F.array("at")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    return rows.select(F.col("tree").alias("treeID"), F.struct(
        "id", (F.array_position(counts, F.array_max(counts)) - 1).cast("double").alias("prediction"),
        (1 - squares / (size * size)).alias("impurity"), counts.alias("impurityStats"), size.cast("long").alias("rawCount"),
        "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"),
    ).alias("nodeData"))


def mllib_model(nodes: DataFrame, estimator: RandomForestClassifier, n_features: int) -> RandomForestClassificationModel:
    """The MLlib forest with these nodes and the settings of the estimator."""
    spark, n_trees, path = nodes.sparkSession, estimator.getNumTrees(), work_path(nodes.sparkSession, "forest")

    def settings(of, name: str, **more) -> str:
        of.save(f"{path}-{name}")
        saved = json.loads(spark.read.text(f"{path}-{name}/metadata").first()["value"])
        return json.dumps(saved | {"class": saved["class"].replace("Classifier", "ClassificationModel")} | more)

    sizes = {"numFeatures": n_features, "numClasses": CLASSES}
    tree = settings(DecisionTreeClassifier(maxDepth=MAX_DEPTH, maxBins=MAX_BINS), "tree", **sizes)
    forest = settings(estimator, "settings", numTrees=n_trees, **sizes)
    nodes.write.parquet(f"{path}/data")
    spark.createDataFrame([(forest,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.range(n_trees).select(F.col("id").cast("int").alias("_1"), F.lit(tree).alias("_2"), F.lit(1.0).alias("_3")).write.parquet(
        f"{path}/treesMetadata"
    )
    return RandomForestClassificationModel.load(path)


class ForestGrower:
    """Fits forests on all of the given rows; a larger forest begins with the trees of a smaller one.

    ``label`` holds positions in ``CLASS_LABELS``.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], label: str, n_rows: int) -> None:
        self.n_features, self.edges = len(columns), bin_edges(rows, columns)
        self.binned = binned_rows(rows, columns, label, self.edges)
        # An eighth of the rows at most, so that no task ever gets most of them.
        self.subtree_rows = min(SUBTREE_ROWS, n_rows // 8)
        self.grown: dict[range, DataFrame] = {}

    def fit(self, estimator: RandomForestClassifier) -> RandomForestClassificationModel:
        """The forest of the estimator's size."""
        every = range(estimator.getNumTrees())
        groups = [every[i : i + TREES_AT_ONCE] for i in every[::TREES_AT_ONCE]]
        for trees in groups:
            if trees not in self.grown:
                self.grown[trees] = checkpoint_table(grow_trees(self.binned, self.n_features, trees, self.subtree_rows))
        nodes = reduce(DataFrame.unionByName, [self.grown[trees] for trees in groups])
        return mllib_model(model_nodes(nodes, self.edges), estimator, self.n_features)
