"""Exact search for the vectors with the largest inner products, by branch and bound.

Vectors stay where they are: each task builds ball trees over shards of its
vectors.  No vector in a ball has a larger inner product with a query q than
``q . centre + |q| * radius``, so balls are opened from the highest bound down, and
all below a query's kth score so far are skipped with everything in them.

That score is shared.  Within a task it is carried from shard to shard; between
tasks, the table is searched in steps: the few vectors of the first steps give each
query a kth score from which all tasks of the next one start.

Queries are held against the vectors in blocks of bounded size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.llm.best import BestRows
from lakecheck.sources.tables import read_input, run_folder

# Numbers in the vectors of one shard, and in those of one block of queries (32 MB each).
SHARD_NUMBERS = 4_000_000
BLOCK_NUMBERS = 4_000_000
# The steps end after these parts of 256 of all vectors.
STEPS = (1, 16, 256)
LEAF = 128
# Queries that go down a tree together.
_TOGETHER = 1_024


class BallTree:
    """A balanced tree of balls; the children of ball ``i`` are ``2 * i`` and ``2 * i + 1``."""

    def __init__(self, points: np.ndarray) -> None:
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / LEAF))))
        count = 2 << self.depth
        self.order = np.arange(len(points))
        self.begin, self.end = np.zeros(count, dtype=int), np.zeros(count, dtype=int)
        self.centre, self.radius = np.zeros((count, points.shape[1])), np.zeros(count)
        self.end[1] = len(points)
        start = np.random.default_rng(7).normal(size=points.shape[1])
        for ball in range(1, count):
            begin, end = self.begin[ball], self.end[ball]
            own = points[self.order[begin:end]]
            self.centre[ball] = own.mean(axis=0)
            own = own - self.centre[ball]
            self.radius[ball] = np.linalg.norm(own, axis=1).max()
            if ball < count // 2:
                # Halve it across a direction in which its points lie far apart.
                along = start
                for _ in range(3):
                    along = own.T @ (own @ along)
                    along = along / max(np.linalg.norm(along), 1e-300)
                middle = (end - begin) // 2
                self.order[begin:end] = self.order[begin:end][np.argpartition(own @ along, middle)]
                self.begin[2 * ball : 2 * ball + 2] = begin, begin + middle
                self.end[2 * ball : 2 * ball + 2] = begin + middle, end

    def leaf_bounds(self, queries: np.ndarray, kth: np.ndarray) -> np.ndarray:
        """The bound of each query (row) in each leaf, and minus infinity where a ball around it ends below ``kth``."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        balls, bounds = np.array([1]), None
        alive = np.ones((len(queries), 1), dtype=bool)
        for level in range(self.depth + 1):
            if level:
                some = alive.any(axis=0)
                balls = (2 * balls[some, None] + [0, 1]).ravel()
                alive = np.repeat(alive[:, some], 2, axis=1)
            reach = length * self.radius[balls]
            bounds = queries @ self.centre[balls].T + reach
            # Rounding must not rule out a ball that just reaches the score.
            slack = 1e-9 * (length * np.linalg.norm(self.centre[balls], axis=1) + reach) + 1e-6
            alive = alive & (bounds + slack >= kth[:, None])
        leaves = np.full((len(queries), 1 << self.depth), -np.inf)
        leaves[:, balls - (1 << self.depth)] = np.where(alive, bounds + slack, -np.inf)
        return leaves


def search_shard(best: BestRows, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
    """Offer ``best`` (one group for each query) all vectors of a shard that can be among its rows."""
    tree = BallTree(points.astype(np.float64))
    points, ids = points[tree.order], ids[tree.order]
    for low in range(0, len(queries), _TOGETHER):
        own = np.arange(low, min(low + _TOGETHER, len(queries)))
        bounds = tree.leaf_bounds(queries[own].astype(np.float64), best.kth()[own])
        ranked = np.argsort(-bounds, axis=1)
        begin = 0
        while begin < ranked.shape[1]:
            # The best leaf of each query first, then twice as many each time.
            end = min(2 * begin + 1, ranked.shape[1])
            leaf = ranked[:, begin:end]
            row, place = np.nonzero(np.take_along_axis(bounds, leaf, axis=1) >= best.kth()[own][:, None])
            if not len(row):
                break
            leaf = leaf[row, place]
            order = np.argsort(leaf, kind="stable")
            for rows in np.split(row[order], np.flatnonzero(np.diff(leaf[order])) + 1):
                ball = (1 << tree.depth) + leaf[order[0]]
                order = order[len(rows) :]
                inside = slice(tree.begin[ball], tree.end[ball])
                scores = (queries[own[rows]] @ points[inside].T).astype(np.int64)
                fits = (scores >= best.kth()[own[rows]][:, None]) & (query_ids[own[rows]][:, None] != ids[inside])
                query, point = np.nonzero(fits)
                best.add(own[rows][query], ids[inside][point], scores[query, point])
            begin = end


def _shards(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a task's rows, up to SHARD_NUMBERS numbers at a time."""
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), dimension)
        if rows and (sum(len(i) for i, _ in rows) + len(ids)) * dimension > SHARD_NUMBERS:
            yield tuple(map(np.concatenate, zip(*rows, strict=True)))
            rows = []
        rows.append((ids, vectors))
    if rows and sum(len(i) for i, _ in rows):
        yield tuple(map(np.concatenate, zip(*rows, strict=True)))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) with whole vectors whose products fit in 64 bits."""
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    return rows.withColumn("squared", squared).where(F.col("vec_id").isNotNull() & (F.col("squared") < 2.0**62))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: (query_id, rank, vec_id, score).

    Both tables have (vec_id, vector) with whole numbers.  A query's own vec_id is
    left out, and equal scores are ranked by vec_id.  Null vectors, those that hold
    nulls, those of another size than most and those of length 2**31 or more, whose
    products need not fit in 64 bits, take no part.  Rows that repeat a vec_id are
    ranked one by one; a repeated query is asked once, with its smallest vector.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "exact-search")
    usable = _usable(vectors)
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("squared").alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    result = "query_id long, rank int, vec_id long, score long"
    if most is None or not most.size:
        return spark.createDataFrame([], result)
    dimension = most.size

    step = F.lit(0)
    for end in STEPS[:-1]:
        step = step + (F.pmod(F.xxhash64("vec_id"), F.lit(256)) >= end).cast("int")
    entries = os.path.join(folder, "vectors")
    usable.where(F.size("vector") == dimension).select("vec_id", "vector", step.alias("step")).write.partitionBy("step").parquet(entries)

    asked = _usable(queries).where(F.size("vector") == dimension).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("squared").alias("squared"))
    measured = asked.agg(F.count("*").alias("n"), F.max("squared").alias("longest")).first()
    blocks = -(-measured.n * dimension // BLOCK_NUMBERS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int")
    asked.select("vec_id", "vector", block.alias("block")).write.partitionBy("block").parquet(path := os.path.join(folder, "queries"))
    # Products of doubles are exact up to 2**53, and no sum on the way is larger than both lengths multiplied.
    kind = np.float64 if most.longest * (measured.longest or 0) < 2.0**106 else np.int64

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = []
    for number in range(blocks):
        rows = spark.read.schema("vec_id long, vector array<long>, block int").parquet(path).where(F.col("block") == number)
        own = rows.select("vec_id", "vector").orderBy("vec_id").toPandas()
        if own.empty:
            continue
        query_ids, points = own["vec_id"].to_numpy(), np.stack(own["vector"]).astype(kind)
        least = np.full(len(query_ids), np.iinfo(np.int64).min)
        found = None
        for at in range(len(STEPS)):

            def search(batches: Iterator[pa.RecordBatch], least: np.ndarray = least, points: np.ndarray = points, query_ids: np.ndarray = query_ids) -> Iterator[pa.RecordBatch]:
                kept = BestRows(k, least)
                for ids, shard in _shards(batches, dimension):
                    search_shard(kept, points, query_ids, shard.astype(kind), ids)
                query, vec_id, score = kept.rows()
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(vec_id), pa.array(score)], names=["query_id", "vec_id", "score"])

            stored = spark.read.schema("vec_id long, vector array<long>, step int").parquet(entries).where(F.col("step") == at)
            hits = stored.select("vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
            hits = hits if found is None else hits.union(found.select(hits.columns))
            ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
            ranked.write.parquet(answer := os.path.join(folder, f"found-{number}-{at}"))
            found = spark.read.schema(result).parquet(answer)
            if at < len(STEPS) - 1:
                # One score for each query of the block.
                shared = found.where(F.col("rank") == k).select("query_id", "score").toPandas()
                least = least.copy()
                least[np.searchsorted(query_ids, shared["query_id"].to_numpy())] = shared["score"].to_numpy()
        answers.append(answer)
    return spark.read.schema(result).parquet(*answers) if answers else spark.createDataFrame([], result)


def exact_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th embedding (by vec_id) in ``folder``, in steps of 1/256.

    Embeddings that are null or hold null or non-finite values take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_input(spark, folder, "embeddings").select("vec_id", F.when(finite, whole).alias("vector"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
