"""Current-employee reports against their expected-result SQL."""

import math

import pytest

from lakecheck.plans import workforce as w
from tests.oracle import check_against_sql, duck

CASES = [
    (w.salary_stats_by_department, w.SALARY_STATS_SQL),
    (w.salary_median_by_department, w.SALARY_MEDIAN_SQL),
    (w.headcount_by_department_status, w.HEADCOUNT_BY_STATUS_SQL),
    (w.headcount_rollup_location, w.HEADCOUNT_ROLLUP_SQL),
    (w.headcount_pivot_level, w.HEADCOUNT_PIVOT_SQL),
    (w.salary_rank_in_department, w.SALARY_RANK_SQL),
    (w.top_paid_per_department, w.TOP_PAID_SQL),
    (w.attrition_by_department, w.ATTRITION_SQL),
    (w.tenure_bands, w.TENURE_BANDS_SQL),
    (w.salary_outlier_zscore, w.SALARY_OUTLIER_SQL),
    (w.department_enrichment, w.DEPARTMENT_ENRICHMENT_SQL),
    (w.duplicate_email_report, w.DUPLICATE_EMAIL_SQL),
    (w.latest_row_per_employee, w.LATEST_ROW_SQL),
    (w.headcount_vs_budget, w.HEADCOUNT_VS_BUDGET_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    check_against_sql(fn(spark, sf001), sf001, sql, rel=1e-9)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, fn, sql):
    check_against_sql(fn(spark, odd), odd, sql, rel=1e-9)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = {r["department"]: r for r in w.approx_salary_quantiles(spark, sf001).collect()}
    sql = f"WITH {w.CURRENT_EMPLOYEES_SQL} SELECT department, list_sort(list({w.FINITE_SALARY_SQL})) AS v FROM cur WHERE {w.FINITE_SALARY_SQL} IS NOT NULL GROUP BY department"
    exact = dict(duck(sf001).execute(sql).fetchall())
    assert set(got) == set(exact)
    for dept, values in exact.items():
        n = len(values)
        assert got[dept]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got[dept][col] in values[lo - 1 : hi], (dept, q)
