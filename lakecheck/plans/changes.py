"""Queries over the employee change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.rules import failed_names, strict_rules
from lakecheck.functions.values import MICROS_PER_HOUR, utc_date
from lakecheck.operators.cdc import AFTER_FIELDS, dedupe_events, final_state, flatten_after, history_intervals
from lakecheck.plans.quality import STRICT_RULES_SQL
from lakecheck.plans.incremental import apply_change_batch, current_records
from lakecheck.sources.tables import EMPLOYEE_CHANGES, read_input, read_table, run_folder, write_table

# The default instant for the as-of query.
DEFAULT_AS_OF = "2026-07-01T00:00:00Z"

_AFTER_COLS_SQL = ", ".join(f"after.{f} AS after_{f}" for f in AFTER_FIELDS)
_AFTER_PLAIN_SQL = ", ".join(f"after.{f} AS {f}" for f in AFTER_FIELDS)

DEDUPED_EVENTS_SQL = "SELECT DISTINCT ON (change_id) * FROM employee_changes"

CDC_DEDUPE_SQL = f"""
SELECT change_id, employee_id, op, changed_at, received_at, source_system, {_AFTER_COLS_SQL}
FROM ({DEDUPED_EVENTS_SQL})
"""

_USABLE_SQL = f"SELECT * REPLACE (upper(op) AS op) FROM ({DEDUPED_EVENTS_SQL}) WHERE employee_id IS NOT NULL"

CDC_APPLY_SQL = f"""
WITH e AS ({_USABLE_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM e)
SELECT employee_id, {_AFTER_PLAIN_SQL}, changed_at, change_id FROM l WHERE rn = 1 AND op <> 'D'
"""

SCD2_SQL = f"""
WITH e AS ({_USABLE_SQL}),
n AS (SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at, change_id) AS nxt FROM e)
SELECT employee_id, change_id, changed_at AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current,
       after.salary AS salary, after.department AS department, after.status AS status,
       after.job_level AS job_level, after.manager_id AS manager_id
FROM n WHERE op IN ('I', 'U')
"""

ASOF_SALARY_SQL = f"""
WITH e AS ({_USABLE_SQL} AND changed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
l AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM e)
SELECT employee_id, change_id, after.salary AS salary, after.department AS department FROM l WHERE rn = 1 AND op <> 'D'
"""

LATE_CHANGE_SQL = f"""
WITH e AS ({DEDUPED_EVENTS_SQL})
SELECT source_system, CAST(timezone('UTC', changed_at) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > {MICROS_PER_HOUR}) AS BIGINT) AS late_events,
       CAST(floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1, 2
"""

_CHANGE_RULES_SQL = {k: v for k, v in STRICT_RULES_SQL.items()}
CHANGE_FEED_VALIDATE_SQL = f"""
WITH e AS (
  SELECT change_id, employee_id, {_AFTER_PLAIN_SQL}
  FROM ({DEDUPED_EVENTS_SQL}) WHERE upper(op) IN ('I', 'U')
),
f AS (
  SELECT change_id, employee_id,
         concat_ws(',', {", ".join(f"CASE WHEN NOT ({v}) THEN '{k}' END" for k, v in _CHANGE_RULES_SQL.items())}) AS failed_rules
  FROM e
)
SELECT * FROM f WHERE failed_rules <> ''
"""


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, EMPLOYEE_CHANGES)


def cdc_dedupe_replays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per change_id with the after record flattened."""
    return flatten_after(dedupe_events(_events(spark, sf_dir)))


def cdc_apply_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current record of every employee after applying inserts, updates and deletes.

    The events are merged into a current-state table keyed by employee_id
    (deletes kept as tombstones, so a late older event cannot revive an
    employee); the table holds each employee's final event.  Re-applying the
    same events gives the same table because the state is a function of the
    event set, not of arrival order or batching.
    """
    root = f"{run_folder(spark, 'cdc_current')}/state"
    apply_change_batch(spark, root, _events(spark, sf_dir))
    return current_records(spark, root)


def scd2_employee_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-employee validity intervals, one version per insert or update."""
    path = f"{run_folder(spark, 'scd2')}/history"
    write_table(history_intervals(_events(spark, sf_dir)), path, label="history")
    return read_table(spark, path)


def asof_salary_on_date(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Salary and department of each employee as of an instant."""
    cut = F.to_timestamp(F.lit(as_of))
    return final_state(_events(spark, sf_dir), cut, ("salary", "department")).select("employee_id", "change_id", "salary", "department")


def late_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily arrival-delay summary of change events per source system."""
    ev = dedupe_events(_events(spark, sf_dir).select("change_id", "source_system", "changed_at", "received_at"))
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return ev.groupBy("source_system", utc_date("changed_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > MICROS_PER_HOUR, F.lit(1))).alias("late_events"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def change_feed_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert and update events whose after record fails a strict rule, written to a quarantine."""
    ev = dedupe_events(_events(spark, sf_dir)).where(F.upper("op").isin("I", "U"))
    flat = ev.select("change_id", "employee_id", *[F.col(f"after.{f}").alias(f) for f in AFTER_FIELDS])
    bad = flat.select("change_id", "employee_id", failed_names(strict_rules()).alias("failed_rules")).where(
        F.col("failed_rules") != ""
    )
    path = f"{run_folder(spark, 'change_quarantine')}/quarantine"
    write_table(bad, path, label="change_quarantine")
    return read_table(spark, path)
