"""Audit and history reports against their expected-result SQL."""

import pytest

from lakecheck.plans import audit as a
from tests.oracle import check_against_sql

CASES = [
    (a.id_normalization_report, a.ID_NORMALIZATION_SQL),
    (a.conflicting_rows_report, a.CONFLICTING_ROWS_SQL),
    (a.date_consistency_report, a.DATE_CONSISTENCY_SQL),
    (a.file_arrival_summary, a.FILE_ARRIVAL_SQL),
    (a.late_row_report, a.LATE_ROW_SQL),
    (a.exact_duplicate_removal, a.EXACT_DUPLICATE_SQL),
    (a.column_profile, a.COLUMN_PROFILE_SQL),
    (a.unknown_department_report, a.UNKNOWN_DEPARTMENT_SQL),
    (a.gold_by_department_code, a.GOLD_BY_DEPARTMENT_CODE_SQL),
    (a.monthly_salary_trend, a.MONTHLY_SALARY_TREND_SQL),
    (a.headcount_month_end, a.HEADCOUNT_MONTH_END_SQL),
    (a.salary_change_between_extracts, a.SALARY_CHANGE_SQL),
    (a.name_variants_report, a.NAME_VARIANTS_SQL),
    (a.closed_department_rows, a.CLOSED_DEPARTMENT_ROWS_SQL),
    (a.workforce_flow_monthly, a.WORKFORCE_FLOW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    check_against_sql(fn(spark, sf001), sf001, sql, rel=1e-9)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, fn, sql):
    check_against_sql(fn(spark, odd), odd, sql, rel=1e-9)


def test_month_ends_do_not_copy_rows_before_the_latest_is_known(spark, sf0001):
    plan = a.headcount_month_end(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # One partial and one final step find the latest rows; months are filled up only afterwards.
    assert plan.count("SortAggregate") == 2


def test_only_differing_records_are_counted(spark, sf0001):
    plan = a.conflicting_rows_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("LeftSemi")
