"""Single-operator queries against their expected-result SQL."""

import pytest

from lakecheck.plans import building_blocks as b
from lakecheck.plans.quality import GOLD_CURATE_SQL
from tests.oracle import check_against_sql

CASES = [(getattr(b, f"rule_{k}"), sql) for k, sql in b.RULE_REJECTS_SQL.items()]
CASES += [
    (b.contract_mandatory, b.CONTRACT_CHECK_SQL["mandatory"]),
    (b.contract_type, b.CONTRACT_CHECK_SQL["type"]),
    (b.contract_length, b.CONTRACT_CHECK_SQL["length"]),
    (b.contract_date_format, b.CONTRACT_CHECK_SQL["format"]),
    (b.contract_allowed_values, b.CONTRACT_CHECK_SQL["allowed_values"]),
    (b.contract_no_html, b.CONTRACT_CHECK_SQL["no_html"]),
    (b.contract_no_colon, b.CONTRACT_CHECK_SQL["no_colon"]),
    (b.parse_date_in_place, b.PARSE_DATE_IN_PLACE_SQL),
    (b.parse_date_append, b.PARSE_DATE_APPEND_SQL),
    (b.table_overwrite, b.ALL_ROWS_SQL),
    (b.table_scan, b.TABLE_SCAN_SQL),
    (b.avg_by_group, GOLD_CURATE_SQL),
    (b.row_count, b.ROW_COUNT_SQL),
    (b.distinct_keys, b.DISTINCT_KEYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    check_against_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, fn, sql):
    check_against_sql(fn(spark, odd), odd, sql)
