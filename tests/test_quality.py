"""Validation queries against their expected-result SQL on the sf0.01 tables."""

import pytest

from lakecheck.plans import quality as q
from tests.oracle import check_against_sql

CASES = [
    (q.silver_strict, q.SILVER_STRICT_SQL),
    (q.silver_basic, q.SILVER_BASIC_SQL),
    (q.error_by_key, q.ERROR_BY_KEY_SQL),
    (q.quarantine_by_row_query, q.QUARANTINE_BY_ROW_SQL),
    (q.gold_curate, q.GOLD_CURATE_SQL),
    (q.gold_basic, q.GOLD_BASIC_SQL),
    (q.gold_avg_salary_decimal, q.GOLD_DECIMAL_AVERAGE_SQL),
    (q.rule_failure_counts, q.RULE_FAILURE_COUNTS_SQL),
    (q.stage_counts, q.STAGE_COUNTS_SQL),
    (q.validation_pass_rate_by_file, q.VALIDATION_PASS_RATE_BY_FILE_SQL),
    (q.quarantine_loss_report, q.QUARANTINE_LOSS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    check_against_sql(fn(spark, sf001), sf001, sql, rel=1e-9)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, fn, sql):
    check_against_sql(fn(spark, odd), odd, sql, rel=1e-9)
