"""Approximate nearest neighbours through balanced posting lists.

Centroids of a size-balanced clustering head the lists. A vector joins the list of its nearest
centroid and those of nearly as close ones, so that it is found from both sides of a border.
Centroids are searched through a neighbour graph in memory. A query visits the lists whose
centroids are close compared with its nearest one, and is compared exactly with all vectors there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.components import stored

#: Vectors a list has on average, up to MAX_LISTS lists.
LIST_VECTORS = 200
MAX_LISTS = 16_384
#: Bound on the vectors that place the centroids; all vectors are indexed.
SAMPLE_PER_LIST = 32
#: A list with more rows is searched in parts of about this size.
PART_ROWS = 20_000
#: Links of a centroid in the graph, and how many close centroids a search keeps.
GRAPH_LINKS = 24
BEAM = 48


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray  # for each centroid, its nearest ones and some far ones

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The BEAM nearest centroids found for each vector, and their distances."""
        rows, count = np.arange(len(vectors))[:, None], len(self.centroids)
        beam = min(BEAM, count)
        at = np.tile(np.linspace(0, count - 1, beam).astype(int), (len(vectors), 1))
        met = np.zeros((len(vectors), count), bool)
        met[rows, at] = True
        apart = self.distance(vectors, at)
        order = np.argsort(apart, axis=1)
        at, apart = np.take_along_axis(at, order, 1), np.take_along_axis(apart, order, 1)
        followed = np.zeros(at.shape, bool)
        active = np.arange(len(vectors))
        while len(active):
            nearest = np.argmin(followed[active], axis=1)  # the closest one not followed yet
            followed[active, nearest] = True
            found = self.links[at[active, nearest]]
            fresh = ~met[active[:, None], found]
            met[active[:, None], found] = True
            gap = np.where(fresh, self.distance(vectors[active], found), np.inf)
            all_at, all_apart = np.hstack([at[active], found]), np.hstack([apart[active], gap])
            done = np.hstack([followed[active], ~fresh])
            order = np.argsort(all_apart, axis=1, kind="stable")[:, :beam]
            at[active] = np.take_along_axis(all_at, order, 1)
            apart[active] = np.take_along_axis(all_apart, order, 1)
            followed[active] = np.take_along_axis(done, order, 1)
            active = active[~followed[active].all(axis=1)]
        return at, apart

    def distance(self, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.centroids[at] - vectors[:, None, :]) ** 2).sum(axis=2))

    def near_lists(self, vectors: np.ndarray, ratio: float, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of the centroids within ``ratio`` times the nearest distance, ``least`` to ``most``."""
        rows, lists = [np.zeros(0, int)], [np.zeros(0, int)]
        for first in range(0, len(vectors), 1000):
            at, apart = self.search(vectors[first : first + 1000])
            close = apart <= ratio * apart[:, :1]
            close[:, :least], close[:, most:] = True, False
            row, place = np.nonzero(close)
            rows.append(row + first)
            lists.append(at[row, place])
        return np.concatenate(rows), np.concatenate(lists)


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means in which joining a large cluster costs extra, so that sizes even out."""
    chance = np.random.default_rng(11)
    centroids = sample[chance.choice(len(sample), count, replace=False)].astype(np.float32)
    extra = np.zeros(count, np.float32)
    for _ in range(rounds):
        own = np.empty(len(sample), int)
        spread = 0.0
        for first in range(0, len(sample), 4096):
            block = sample[first : first + 4096]
            apart = (block**2).sum(1)[:, None] - 2 * block @ centroids.T + (centroids**2).sum(1)
            own[first : first + 4096] = (apart + extra).argmin(axis=1)
            spread += float(apart.min(axis=1).sum())
        sizes = np.bincount(own, minlength=count)
        extra = (0.2 * spread / len(sample) * (sizes * count / len(sample) - 1)).astype(np.float32)
        sums = np.zeros((count, sample.shape[1]))
        np.add.at(sums, own, sample)
        filled = sizes > 0
        centroids[filled] = (sums[filled] / sizes[filled, None]).astype(np.float32)
    return centroids


def build_graph(sample: np.ndarray, count: int) -> CentroidGraph:
    centroids = balanced_centroids(sample, count)
    links = []
    far = np.random.default_rng(12).integers(0, count, (count, 4))
    for first in range(0, count, 1024):
        block = centroids[first : first + 1024]
        apart = (block**2).sum(1)[:, None] - 2 * block @ centroids.T + (centroids**2).sum(1)
        links.append(np.argsort(apart, axis=1)[:, 1 : GRAPH_LINKS + 1])
    return CentroidGraph(centroids, np.hstack([np.concatenate(links), far]))


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def matrix(vectors: pa.Array | pd.Series, size: int) -> np.ndarray:
    """Rows of equal length as one array."""
    if isinstance(vectors, pd.Series):
        return np.concatenate(vectors.to_list()).reshape(-1, size) if len(vectors) else np.zeros((0, size))
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def nearest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int):
    """Query row, id and Euclidean distance of the k nearest vectors of each query, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(np.float64)
    for row, query in enumerate(queries.astype(np.float64)):
        apart = np.sqrt(((vectors - query) ** 2).sum(axis=1))
        apart[ids == own[row]] = np.inf
        for i in np.argsort(apart, kind="stable")[:k]:
            if apart[i] < np.inf:
                yield row, ids[i], apart[i]


def search_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, replicas: int = 6, copy_ratio: float = 1.1,
    probes: int = 24, probe_ratio: float = 1.35, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Rows query_id, rank, id, score: the k nearest vectors found for each row that ``queries`` picks.

    The score is the Euclidean distance in double precision. A query's own id is no candidate, and
    each id counts once, at its nearest. Vectors that are null, all zero, of another length than
    most, or with a null or non-finite component take no part, nor do rows without an id. A vector
    joins up to ``replicas`` lists whose centroids lie within ``copy_ratio`` times the distance of
    its nearest one; a query visits up to ``probes`` lists within ``probe_ratio`` times.
    """
    spark, schema = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    sizes = rows.where("size(v) > 0").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    size = sizes["size"]
    rows = rows.where(usable(F.col("v"), size) & F.col("id").isNotNull())
    total = rows.count()
    lists = int(min(MAX_LISTS, max(1, total // LIST_VECTORS)))
    share = min(1.0, lists * SAMPLE_PER_LIST / max(1, total))
    sample = matrix(rows.where(F.rand(seed=5) < share).select("v").toArrow()["v"].combine_chunks(), size).astype(np.float32) if total else np.zeros((0, size))
    if len(sample) < 2 * lists:  # too few vectors for more than one list
        lists, sample = 1, np.zeros((1, size), np.float32)
    graph = build_graph(sample, lists)

    def place(ratio: float, least: int, most: int):
        def to_lists(batches):
            for batch in batches:
                row, found = graph.near_lists(matrix(batch.column("v"), size).astype(np.float32), ratio, least, most)
                for first in range(0, len(row), 10_000):
                    part = batch.select(["id", "v"]).take(pa.array(row[first : first + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(found[first : first + 10_000]), *part.columns], ["list", "id", "v"])

        return to_lists

    kind = dict(rows.dtypes)["v"]
    postings = stored(rows.mapInArrow(place(copy_ratio, 1, replicas), f"list long, id long, v {kind}"), "posting-lists")
    asked = rows.where("asks").mapInArrow(place(probe_ratio, 4, probes), f"list long, id long, v {kind}")
    # A long list is cut into parts by a hash of the ids; its queries visit them all.
    parts = stored(postings.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("long").alias("parts")), "list-parts")
    postings = postings.join(parts, "list").select("list", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "v")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    asked = asked.join(parts.select("list", "parts"), "list").select("list", every.alias("part"), "id", "v")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        ids, own = right["id"].to_numpy(), left["id"].to_numpy()
        found = list(nearest(matrix(left["v"], size), ids, matrix(right["v"], size), own, k)) if len(left) else []
        return pd.DataFrame({"query_id": [own[r] for r, _, _ in found], "vec_id": [i for _, i, _ in found], "score": [s for _, _, s in found]})

    near = asked.groupBy("list", "part").cogroup(postings.groupBy("list", "part")).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    best = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
