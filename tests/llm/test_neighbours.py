import numpy as np
import pandas as pd

from lakecheck.llm.neighbours import CentroidGraph, balanced_centroids, lists_of_vectors, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def _exact(vectors, queries, k):
    """Neighbours by comparing each query with every vector."""
    found = {}
    for q in queries:
        scored = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found[q] = [i for _, i in scored[:k]]
    return found


def _recall(spark, vectors, k=20):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], SCHEMA)
    rows = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k).collect()
    exact = _exact(vectors, [i for i in vectors if i % 20 == 0], k)
    found = {q: [] for q in exact}
    for r in sorted(rows, key=lambda r: r.rank):
        found[r.query_id].append(r.vec_id)
        assert r.score == np.float64(sum(np.multiply(vectors[r.query_id], vectors[r.vec_id]))) or abs(
            r.score - np.dot(vectors[r.query_id], vectors[r.vec_id])
        ) < 1e-12 * max(1, abs(r.score))
    assert all(len(found[q]) == len(exact[q]) for q in exact)
    return np.mean([len(set(found[q]) & set(exact[q])) / len(exact[q]) for q in exact])


def _float32(x):
    return x.astype(np.float32).astype(np.float64)


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    points = _float32(centres[rng.integers(0, 30, 4_000)] + 0.6 * rng.normal(size=(4_000, 24)))
    assert _recall(spark, dict(enumerate(points))) >= 0.9
    lengths = _float32(points * rng.uniform(0.2, 3, (4_000, 1)))
    assert _recall(spark, dict(enumerate(lengths))) >= 0.9


def test_as_many_lists_are_read_as_the_distances_ask_for(spark):
    # Clusters along 110 axes, all as far from the queries, whose neighbours are spread over them.
    rng = np.random.default_rng(2)
    points = np.repeat(np.eye(110), 200, axis=0) * rng.uniform(0.95, 1.05, (22_000, 1))
    points[::2_200] = 1 + 0.01 * rng.normal(size=(10, 110))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(22_000), "embedding": points.tolist()}), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 2200 = 0"), 40).collect()
    for q in range(0, 22_000, 2_200):
        scores = points @ points[q]
        scores[q] = -np.inf
        best = set(np.argsort(-scores)[:40].tolist())
        assert len(best & {r.vec_id for r in found if r.query_id == q}) >= 0.95 * 40


def test_equal_vectors_are_ranked_by_id(spark):
    rows = [(i, [1.0, 2.0]) for i in range(100)] + [(200 + i, [0.5, float(i)]) for i in range(-3, 2)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id in (5, 99)"), 20).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found[:20]] == [i for i in range(21) if i != 5]
    assert [r.vec_id for r in found[20:]] == list(range(20))


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    rows += [(6, []), (7, [1.0, 2.0, 3.0]), (8, [0.5, 1.0]), (8, [0.5, 1.0]), (None, [9.0, 9.0]), (9, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as list", "2 as part")
    found = nearest_neighbours(table, table).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 8), (0, 2, 9), (8, 1, 0), (8, 2, 9), (9, 1, 8), (9, 2, 0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_graph_search_finds_the_lists_within_the_ratio():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 4
    points = centres[rng.integers(0, 12, 6_000)] + rng.normal(size=(6_000, 16))
    centroids = balanced_centroids(points, 60)
    sizes = np.bincount(((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1), minlength=60)
    assert len(centroids) == 60 and sizes.max() < 3 * sizes.mean()
    graph = CentroidGraph(centroids)
    distance = np.linalg.norm(points[:300, None] - centroids, axis=2)
    wanted = distance <= 1.3 * distance.min(axis=1)[:, None]
    found = np.isfinite(graph.within(points[:300], 1.3, np.ones(60, dtype=int), 1))
    assert (found & ~wanted).mean() < 0.01
    assert (found & wanted).sum() > 0.98 * wanted.sum()
    row, column = lists_of_vectors(points[:300], graph)
    assert set(row) == set(range(300)) and len(row) > 300
    assert np.bincount(row).max() <= 2
