"""Best records, reconciliation, misfiled rows, erasure and the anonymous export against expected-result SQL."""

import pytest

from lakecheck.plans import privacy, records
from lakecheck.sources.tables import EMPLOYEE_CHANGES, EMPLOYEE_ROWS, read_input
from tests.oracle import assert_same_rows, check_against_sql, sql_rows

CASES = [
    (records.golden_employee_record, records.GOLDEN_RECORD_SQL),
    (records.extract_feed_reconciliation, records.RECONCILIATION_SQL),
    (records.misfiled_row_report, records.MISFILED_ROWS_SQL),
    (privacy.erase_deleted_employees, privacy.ERASED_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, request, folder, fn, sql):
    folder = request.getfixturevalue(folder)
    check_against_sql(fn(spark, folder), folder, sql)


def test_erasing_again_changes_nothing(spark, sf001):
    erased = privacy.erased_ids(read_input(spark, sf001, EMPLOYEE_CHANGES))
    once = privacy.without_erased(read_input(spark, sf001, EMPLOYEE_ROWS), erased)
    again = privacy.without_erased(once, erased)
    assert once.count() == again.count() and once.exceptAll(again).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_anonymous_export(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = privacy.anonymous_staff_export(spark, folder, "made-up secret")
    assert_same_rows(found.drop("person_token"), sql_rows(folder, privacy.ANONYMOUS_STAFF_SQL))
    tokens = {r.person_token for r in found.collect()}
    assert len(tokens) == found.count()
    assert tokens == {r.person_token for r in privacy.anonymous_staff_export(spark, folder, "made-up secret").collect()}
    assert not tokens & {r.person_token for r in privacy.anonymous_staff_export(spark, folder, "another").collect()}


def test_tokens_are_keyed_hashes(spark, sf0001):
    import hashlib
    import hmac

    rows = read_input(spark, sf0001, EMPLOYEE_ROWS)
    keys = [r.employee_key for r in privacy.current_employees(rows, []).collect()]
    expected = {hmac.new(b"k", str(k).encode(), hashlib.sha256).hexdigest() for k in keys}
    found = {r.person_token for r in privacy.anonymous_staff(rows, "k").collect()}
    assert found and found <= expected
