"""Nearest neighbours by inner product, with an index of balanced posting lists.

Centroids come from halving a sample again and again, so that their lists are about
equally long.  A vector near the border between lists stands in several of them.
The centroids form a graph that each task holds in memory: a search walks along it to
the nearest centroid and from there over all that are not much farther.  That distance ratio
alone decides how many lists a query reads: few in dense regions, more between clusters,
and nearly all where all centroids are about as far.

Centroids are learned from a sample of SAMPLE vectors; every vector is listed.
A list with many vectors or many queries is split, so no task holds a whole
region however large it is.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.llm.batches import map_frames
from lakecheck.sources.tables import read_input, run_folder

SAMPLE = 50_000
MAX_CENTROIDS = 2_048
# A vector also stands in lists whose centroids are up to this many times as far as its nearest, in COPIES lists at most.
COPIED_RATIO = 1.04
COPIES = 2
# The nearest lists with this many entries for each neighbour asked for are always read ...
LEAST_ENTRIES = 20
# ... and all others up to this many times as far as these.
SEARCHED_RATIO = 1.12
# Links of each centroid to its nearest ones, and to others anywhere.
NEAR_LINKS, FAR_LINKS = 24, 8
# Most vectors or queries of a list in one task.
PART = 5_000


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` groups of about equal size, from halving the largest group until there are as many."""
    rng = np.random.default_rng(5)
    groups = [(-len(sample), 0, sample)]
    while len(groups) < min(count, len(sample)):
        _, _, own = heapq.heappop(groups)
        one, two = own[rng.choice(len(own), 2, replace=False)]
        for _ in range(4):
            order = np.argpartition(own @ (two - one), len(own) // 2)
            halves = own[order[: len(own) // 2]], own[order[len(own) // 2 :]]
            one, two = (half.mean(axis=0) for half in halves)
        for half in halves:
            heapq.heappush(groups, (-len(half), rng.integers(1 << 62), half))
    return np.stack([own.mean(axis=0) for *_, own in groups])


class CentroidGraph:
    """Centroids linked with their nearest ones and a few others, searched by walking along the links."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squared = (centroids**2).sum(axis=1)
        apart = squared[:, None] + squared - 2 * centroids @ centroids.T
        near = np.argsort(apart, axis=1)[:, 1 : NEAR_LINKS + 1]
        far = np.random.default_rng(6).integers(0, len(centroids), (len(centroids), FAR_LINKS))
        self.links = np.concatenate([near, far], axis=1)

    @staticmethod
    def _reach(distance: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """How far away the nearest lists with ``least`` entries are, of those seen; infinite if they hold fewer."""
        if least <= 1:
            return distance.min(axis=1)[:, None]
        order = np.argsort(distance, axis=1)
        ranked = np.take_along_axis(distance, order, axis=1)
        enough = np.cumsum(np.where(np.isinf(ranked), 0, sizes[order]), axis=1) >= least
        reach = np.take_along_axis(ranked, enough.argmax(axis=1)[:, None], axis=1)
        return np.where(enough.any(axis=1)[:, None], reach, np.inf)

    def within(self, points: np.ndarray, ratio: float, sizes: np.ndarray, least: int) -> np.ndarray:
        """Distances of ``points`` to the centroids up to ``ratio`` times as far as needed; others are infinite.

        Needed are the nearest lists that hold ``least`` entries together.
        """
        shape = len(points), len(self.centroids)
        distance, opened = np.full(shape, np.inf), np.zeros(shape, dtype=bool)
        least = min(least, int(sizes.sum()))

        def visit(new: np.ndarray) -> None:
            row, column = np.nonzero(new & np.isinf(distance))
            distance[row, column] = np.linalg.norm(points[row] - self.centroids[column], axis=1)

        def follow(rows: np.ndarray, columns: np.ndarray) -> None:
            opened[rows, columns] = True
            new = np.zeros(shape, dtype=bool)
            new[np.repeat(rows, self.links.shape[1]), self.links[columns].ravel()] = True
            visit(new)

        first = np.zeros(shape, dtype=bool)
        first[:, 0] = True
        visit(first)
        # Down to a centroid that has no nearer one among its links ...
        rows = np.arange(len(points))
        while len(rows):
            nearest = distance[rows].argmin(axis=1)
            unopened = ~opened[rows, nearest]
            rows, nearest = rows[unopened], nearest[unopened]
            follow(rows, nearest)
        # ... and from there over all that are near enough.
        while True:
            limit = ratio * self._reach(distance, sizes, least) + 1e-9
            rows, columns = np.nonzero(~opened & np.isfinite(distance) & (distance <= limit))
            if not len(rows):
                return np.where(distance <= limit, distance, np.inf)
            follow(rows, columns)


def lists_of_vectors(vectors: np.ndarray, graph: CentroidGraph) -> tuple[np.ndarray, np.ndarray]:
    """Rows and lists of all entries: each vector in its nearest list, and in others about as near."""
    distance = graph.within(vectors, COPIED_RATIO, np.ones(len(graph.centroids), dtype=int), 1)
    nearest = np.argsort(distance, axis=1)[:, :COPIES]
    row, place = np.nonzero(np.isfinite(np.take_along_axis(distance, nearest, axis=1)))
    return row, nearest[row, place]


def lists_of_queries(queries: np.ndarray, graph: CentroidGraph, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and lists that each query reads; ``least`` is the number of entries that it reads at least."""
    return np.nonzero(np.isfinite(graph.within(queries, SEARCHED_RATIO, sizes, least)) & (sizes > 0))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles) without null, zero, non-finite or odd-sized vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query, itself left out: (query_id, rank, vec_id, score).

    Both tables have (vec_id, embedding).  The score is the inner product in
    double precision; equal scores are ranked by vec_id.  Vectors that are null,
    zero, hold null or non-finite values or have another size than most take no
    part.  Rows that repeat a vec_id with the same vector count once.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    # Of equal vectors, only those with the k + 1 smallest ids can be among the k nearest of any query.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = (
        vectors.dropDuplicates().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    )
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    measured = vectors.agg(F.count("*").alias("n"), F.max(squared).alias("longest")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not measured["n"]:
        return vectors.sparkSession.createDataFrame([], result)
    longest = measured["longest"]

    def raised(batch: pd.Series) -> np.ndarray:
        """One more dimension gives all vectors the same length; the nearest then have the largest inner product."""
        own = np.stack(batch)
        return np.column_stack([own, np.sqrt(np.maximum(longest - (own**2).sum(axis=1), 0))])

    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    # Half the root of the table's size: lists and their number grow alike.
    graph = CentroidGraph(balanced_centroids(raised(rows["embedding"]), min(MAX_CENTROIDS, math.isqrt(measured["n"]) // 2 + 1)))

    folder = run_folder(vectors.sparkSession, "neighbours")

    def listed(df: DataFrame, name: str, sizes: np.ndarray | None = None) -> DataFrame:
        """Vectors once for each list they stand in; or, given the ``sizes`` of the lists, queries once for each they read."""

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for begin in range(0, len(batch), 128):
                    part = batch.iloc[begin : begin + 128]
                    own = raised(part["embedding"])
                    if sizes is None:
                        row, column = lists_of_vectors(own, graph)
                    else:
                        own[:, -1] = 0
                        own *= np.sqrt(longest) / np.linalg.norm(own, axis=1)[:, None]
                        row, column = lists_of_queries(own, graph, sizes, LEAST_ENTRIES * k)
                    yield part.iloc[row].assign(list=column)

        map_frames(df, assign, "vec_id long, embedding array<double>, list int").write.parquet(path := os.path.join(folder, name))
        return df.sparkSession.read.parquet(path)

    entries = listed(vectors, "entries")
    # One number for each centroid.
    counts = entries.groupBy("list").agg(F.count("*").alias("entries"))
    sizes = np.zeros(len(graph.centroids), dtype=np.int64)
    for r in counts.collect():
        sizes[r.list] = r.entries
    asked = listed(queries.dropDuplicates(["vec_id"]), "queries", sizes)
    parts = (
        counts.select("list", F.ceil(F.col("entries") / PART).cast("int").alias("parts"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("shares")), "list")
    )
    split = F.broadcast(parts)
    own_part, all_parts = F.pmod(F.xxhash64("vec_id"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    own_share, all_shares = F.pmod(F.xxhash64("vec_id"), "shares").cast("int"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    left = entries.join(split, "list").withColumn("part", own_part).withColumn("share", all_shares).drop("parts", "shares")
    right = asked.join(split, "list").withColumn("part", all_parts).withColumn("share", own_share).drop("parts", "shares")

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(vectors) and len(queries):
            ids, matrix = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"])
            for begin in range(0, len(queries), 256):
                asked = queries.iloc[begin : begin + 256]
                points, own = np.stack(asked["embedding"]), asked["vec_id"].to_numpy()
                score = points @ matrix.T
                score[own[:, None] == ids[None, :]] = -np.inf
                kth = np.partition(score, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                # Scores are summed anew in one fixed order, so that equal vectors have equal ones.
                row, column = np.nonzero((score >= kth[:, None] - 1e-9 * longest) & np.isfinite(score))
                exact = (points[row] * matrix[column]).sum(axis=1)
                found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": exact}))
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})

    keys = ["list", "part", "share"]
    scored = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one (by vec_id) in ``folder``."""
    vectors = read_input(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
