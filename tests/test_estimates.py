"""Estimates checked against exact values computed by expected-result SQL."""

from lakecheck.plans import estimates as e
from lakecheck.plans.quality import STRICT_VALID_SQL
from lakecheck.plans.workforce import EMPLOYEE_KEY_SQL
from tests.oracle import duck

MANAGER_KEY_SQL = EMPLOYEE_KEY_SQL.replace("employee_id", "manager_id")


def test_approx_distinct_within_bound(spark, sf001):
    got = {r["department"]: r["distinct_employees"] for r in e.approx_distinct_employees(spark, sf001).collect()}
    exact = dict(
        duck(sf001).execute(
            f"SELECT department, count(DISTINCT {EMPLOYEE_KEY_SQL}) FROM employee_rows WHERE {STRICT_VALID_SQL} "
            f"AND {EMPLOYEE_KEY_SQL} IS NOT NULL GROUP BY department"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(2, 0.05 * v), k


def test_heavy_hitters(spark, sf001):
    got = {r["manager_key"]: r["rows_estimate"] for r in e.approx_top_managers(spark, sf001).collect()}
    rows = duck(sf001).execute(
        f"SELECT {MANAGER_KEY_SQL} AS m, count(*) FROM employee_rows WHERE {STRICT_VALID_SQL} AND {MANAGER_KEY_SQL} IS NOT NULL GROUP BY m"
    ).fetchall()
    total = sum(c for _, c in rows)
    exact = dict(rows)
    for m, c in exact.items():
        if c >= 0.01 * total:
            assert m in got
    for m, est in got.items():
        assert exact[m] >= 0.005 * total
        assert abs(est - exact[m]) <= 0.0025 * total
    assert got, "the executives head the chains, so some manager is a heavy hitter"


def test_sampled_pass_rate(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = duck(folder).execute(f"SELECT avg(CASE WHEN {STRICT_VALID_SQL} THEN 1.0 ELSE 0.0 END) FROM employee_rows").fetchone()[0]
    for seed in range(3):
        r = e.sampled_pass_rate(spark, folder, seed=seed).collect()[0]
        assert r["sampled_rows"] > 10_000
        assert abs(r["pass_rate"] - exact) <= 0.01
