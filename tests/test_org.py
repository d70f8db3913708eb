"""Organisation structure queries against expected-result SQL, and the hierarchy operators on built graphs."""

import pytest

from lakecheck.operators.hierarchy import ancestor_pairs, find_cycles, resolve_chains
from lakecheck.plans import org
from tests.oracle import check_against_sql

CASES = [
    (org.reporting_chain, org.REPORTING_CHAIN_SQL),
    (org.manager_cycle_report, org.MANAGER_CYCLE_SQL),
    (org.span_of_control, org.SPAN_OF_CONTROL_SQL),
    (org.orphan_manager_report, org.ORPHAN_MANAGER_SQL),
    (org.department_rollup_headcount, org.DEPARTMENT_ROLLUP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    check_against_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, fn, sql):
    check_against_sql(fn(spark, odd), odd, sql)


def _brute_chains(parent):
    out = {}
    for n in parent:
        seen, cur, depth = set(), n, 0
        while parent.get(cur) is not None and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[n] = (None, None, True) if parent.get(cur) is not None else (depth, cur, False)
    return out


def _brute_cycles(parent):
    out = {}
    for n in parent:
        path, cur = [n], parent.get(n)
        while cur is not None and cur != n and len(path) <= len(parent):
            path.append(cur)
            cur = parent.get(cur)
        if cur == n:
            out[n] = (min(path), len(path))
    return out


GRAPH = {
    1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9,  # a chain of depth 9
    20: 20,  # self link
    30: 31, 31: 30, 32: 30, 33: 32,  # two-person cycle with a tail
    40: 41, 41: 42, 42: 40, 43: 41,  # three-person cycle with a tail
    50: None, 51: 50, 52: 50,
}


def test_resolve_chains_brute_force(spark):
    df = spark.createDataFrame(list(GRAPH.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["depth"], r["top"], r["in_cycle"]) for r in resolve_chains(df).collect()}
    assert got == _brute_chains(GRAPH)


def test_find_cycles_brute_force(spark):
    df = spark.createDataFrame(list(GRAPH.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["cycle_id"], r["cycle_length"]) for r in find_cycles(df).collect()}
    assert got == _brute_cycles(GRAPH)


def test_find_cycles_none(spark):
    df = spark.createDataFrame([(1, None), (2, 1)], "node bigint, parent bigint")
    assert find_cycles(df).count() == 0


def test_ancestor_pairs(spark):
    df = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "a")], "node string, parent string")
    got = {(r["ancestor"], r["node"], r["distance"]) for r in ancestor_pairs(df).collect()}
    assert got == {("a", "a", 0), ("b", "b", 0), ("c", "c", 0), ("d", "d", 0), ("a", "b", 1), ("b", "c", 1), ("a", "c", 2), ("a", "d", 1)}


def test_deep_hierarchies_have_all_ancestors(spark):
    df = spark.createDataFrame([(i, i - 1 if i else None) for i in range(75)], "node bigint, parent bigint")
    pairs = ancestor_pairs(df)
    assert pairs.count() == 75 * 76 // 2
    assert pairs.where("node = 74").agg({"distance": "max"}).first()[0] == 74


def test_a_cycle_has_no_ancestor_closure(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "node bigint, parent bigint")
    with pytest.raises(ValueError, match="cycle"):
        ancestor_pairs(df)


def test_chains_and_cycles_with_hot_keys(spark):
    graph = dict(GRAPH)
    graph.update({1000 + i: 10 for i in range(300)})  # one manager with many reports
    graph.update({2000 + i: 31 for i in range(200)})  # many employees leading into a cycle
    df = spark.createDataFrame(list(graph.items()), "node bigint, parent bigint")
    got = {r["node"]: (r["depth"], r["top"], r["in_cycle"]) for r in resolve_chains(df).collect()}
    assert got == _brute_chains(graph)
    cyc = {r["node"]: (r["cycle_id"], r["cycle_length"]) for r in find_cycles(df).collect()}
    assert cyc == _brute_cycles(graph)
