"""Change-feed queries against expected-result SQL, and order independence of the CDC operators."""

import pytest
from pyspark.sql import functions as F

from lakecheck.operators.cdc import final_state, history_intervals
from lakecheck.plans import changes as c
from lakecheck.sources.tables import EMPLOYEE_CHANGES, read_input
from tests.oracle import assert_same_rows, check_against_sql

CASES = [
    (c.cdc_dedupe_replays, c.CDC_DEDUPE_SQL),
    (c.cdc_apply_current_state, c.CDC_APPLY_SQL),
    (c.scd2_employee_history, c.SCD2_SQL),
    (c.asof_salary_on_date, c.ASOF_SALARY_SQL),
    (c.late_change_report, c.LATE_CHANGE_SQL),
    (c.change_feed_validate, c.CHANGE_FEED_VALIDATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    check_against_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_tables(spark, odd, fn, sql):
    check_against_sql(fn(spark, odd), odd, sql)


def test_apply_is_independent_of_batching(spark, sf001):
    ev = read_input(spark, sf001, EMPLOYEE_CHANGES)
    whole = final_state(ev)
    # Re-applying a batch (the whole feed twice) and shuffling arrival order change nothing.
    replayed = final_state(ev.unionByName(ev).orderBy(F.rand(7)))
    cols = whole.columns
    assert_same_rows(replayed, (cols, [tuple(r) for r in whole.collect()]))


def test_history_versions_chain(spark, sf001):
    h = history_intervals(read_input(spark, sf001, EMPLOYEE_CHANGES))
    bad = h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))).count()
    assert bad == 0
    assert h.groupBy("employee_id").agg(F.sum(F.col("is_current").cast("int")).alias("n")).where("n > 1").count() == 0


def test_batched_merge_equals_one_shot(spark, sf001):
    from lakecheck.plans.incremental import apply_change_batch, current_records
    from lakecheck.sources.tables import run_folder

    ev = read_input(spark, sf001, EMPLOYEE_CHANGES)
    root = f"{run_folder(spark, 'merge_test')}/state"
    # Batches applied newest first, and one batch applied twice.
    for part in (2, 0, 1, 0):
        apply_change_batch(spark, root, ev.where(F.abs(F.hash("change_id")) % 3 == part))
    merged = current_records(spark, root)
    whole = final_state(ev)
    assert_same_rows(merged, (whole.columns, [tuple(r) for r in whole.collect()]))
