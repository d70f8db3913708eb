"""Contract checks against expected-result SQL, and the partition law between valid rows and rejects."""

import pytest

from lakecheck.operators.contract import conform, load_contract, validate
from lakecheck.plans import contract_queries as cc
from lakecheck.sources.tables import EMPLOYEE_ROWS, FIELD_RULES, read_input
from tests.oracle import check_against_sql

CASES = [
    (cc.contract_conform, cc.CONTRACT_CONFORM_SQL),
    (cc.contract_validate, cc.CONTRACT_VALIDATE_SQL),
    (cc.contract_rejects, cc.CONTRACT_REJECTS_SQL),
    (cc.contract_violation_counts, cc.CONTRACT_VIOLATION_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    check_against_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_tables(spark, odd, fn, sql):
    check_against_sql(fn(spark, odd), odd, sql)


def test_valid_and_rejects_partition_input(spark, sf001):
    rows = read_input(spark, sf001, EMPLOYEE_ROWS)
    contract = load_contract(read_input(spark, sf001, FIELD_RULES))
    valid, rejects = validate(rows, contract)
    assert valid.count() + rejects.count() == rows.count()


def test_missing_field_is_an_error(spark, sf001):
    rows = read_input(spark, sf001, EMPLOYEE_ROWS).drop("zip")
    contract = load_contract(read_input(spark, sf001, FIELD_RULES))
    with pytest.raises(ValueError, match="zip"):
        conform(rows, contract)
