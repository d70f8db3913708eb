import numpy as np
import pytest

from lakecheck.llm import exact_search
from lakecheck.llm.exact_search import BallTree, largest_products

SCHEMA = "vec_id long, vector array<long>"


def _expected(rows, queries, k):
    """The best by comparing each query with every row."""
    found = []
    for q, own in queries:
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i) for i, v in rows if i != q)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def _found(spark, rows, queries, k, parts=3):
    table = spark.createDataFrame(rows, SCHEMA).repartition(parts).selectExpr("*", "1 as step", "'x' as score", "2 as block")
    return sorted(map(tuple, largest_products(table, spark.createDataFrame(queries, SCHEMA), k).collect()))


@pytest.mark.parametrize("clustered", [True, False])
def test_equals_comparing_all_pairs(spark, monkeypatch, clustered):
    # Many shards, blocks and leaves, with vectors that repeat and scores that tie.
    monkeypatch.setattr(exact_search, "LEAF", 8)
    monkeypatch.setattr(exact_search, "SHARD_NUMBERS", 1_200)
    monkeypatch.setattr(exact_search, "BLOCK_NUMBERS", 100)
    rng = np.random.default_rng(3)
    points = rng.integers(-9, 10, (700, 6)) + (100 * rng.integers(-3, 4, (9, 6)))[rng.integers(0, 9, 700)] * clustered
    points[100:330] = points[100]
    rows = [(int(i), p.tolist()) for i, p in enumerate(points)]
    queries = rows[::19] + [(105, rows[105][1])]
    assert _found(spark, rows, queries, 5) == _expected(rows, queries, 5)


def test_far_balls_are_not_opened():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(1_000, 8)) + 50 * np.eye(8)[i] for i in range(8)])
    tree = BallTree(points)
    queries = 10 * np.eye(8)
    scores = queries @ points.T
    bounds = tree.leaf_bounds(queries, np.sort(scores, axis=1)[:, -5])
    assert np.isfinite(bounds).mean() < 0.2
    for query in range(8):
        for leaf in range(1 << tree.depth):
            ball = (1 << tree.depth) + leaf
            inside = scores[query, tree.order[tree.begin[ball] : tree.end[ball]]]
            assert inside.max() <= max(bounds[query, leaf], np.sort(scores[query])[-5])


def test_large_numbers_stay_exact(spark):
    rows = [(i, [2**29 + i, 2**29 - 7 * i, 3]) for i in range(300)]
    assert _found(spark, rows, rows[:3], 4) == _expected(rows, rows[:3], 4)


def test_odd_vectors(spark):
    rows = [(0, [1, 0]), (1, None), (2, [0, 0]), (3, [1, None]), (4, []), (5, [1, 2, 3]), (6, [2**40, 0]), (7, [5, 5]), (7, [5, 5]), (None, [9, 9])]
    assert _found(spark, rows, rows, 5) == [(0, 1, 7, 5), (0, 2, 7, 5), (0, 3, 2, 0), (2, 1, 0, 0), (2, 2, 7, 0), (2, 3, 7, 0), (7, 1, 0, 5), (7, 2, 2, 0)]
    assert _found(spark, rows[:1], rows[:1], 5) == []
    table = spark.createDataFrame(rows, SCHEMA)
    assert largest_products(table.limit(0), table).count() == 0
    assert largest_products(table, table.limit(0)).count() == 0
