"""Monthly timesheets held against other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.values import employee_key, name_key, trim_spaces
from lakecheck.operators.cdc import normalised_op
from lakecheck.operators.lookup import join_dimension
from lakecheck.operators.segments import level_spans
from lakecheck.operators.spells import spells, whole_months
from lakecheck.plans.workforce import EMPLOYEE_KEY_SQL, department_dimension
from lakecheck.sources.tables import EMPLOYEE_CHANGES, TIMESHEETS, read_input

OUTSIDE_EMPLOYMENT_SQL = f"""
WITH ev AS (
  SELECT {EMPLOYEE_KEY_SQL} AS k, changed_at, arg_max(upper(op) <> 'D' AND coalesce(lower(trim(after.status, ' ')), '') <> 'inactive', change_id) AS employed
  FROM employee_changes GROUP BY ALL
),
t AS (SELECT *, {EMPLOYEE_KEY_SQL} AS k, month::TIMESTAMP AT TIME ZONE 'UTC' AS begins, (month + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS ends FROM timesheets),
l AS (SELECT t.timesheet_id, max(ev.changed_at) AS employed_at FROM t JOIN ev ON ev.k = t.k AND ev.employed AND ev.changed_at < t.ends GROUP BY ALL)
SELECT t.timesheet_id, t.k AS employee_key, t.month, min(ev.changed_at) AS not_employed_since, t.absence_days, t.overtime_hours
FROM t LEFT JOIN l USING (timesheet_id) JOIN ev ON ev.k = t.k AND NOT ev.employed AND (l.employed_at IS NULL OR ev.changed_at > l.employed_at)
GROUP BY ALL HAVING min(ev.changed_at) <= any_value(t.begins)
"""


def outside_employment(sheets: DataFrame, changes: DataFrame) -> DataFrame:
    """Timesheets for months throughout which the change feed has the person as not employed.

    Spells without employment are cut into the months they fill, so sheets find theirs
    by an ordinary join on employee and month.
    """
    employed = (normalised_op() != "D") & (F.coalesce(F.lower(trim_spaces("after.status")), F.lit("")) != "inactive")
    events = changes.withColumn("employee_key", employee_key("employee_id")).where("employee_key is not null")
    left = spells(events, "employee_key", "changed_at", "change_id", employed).where(~F.col("state"))
    sheets = sheets.withColumn("employee_key", employee_key("employee_id")).where("employee_key is not null")
    latest = sheets.agg(F.max("month").alias("month")).first().month
    months = whole_months(left, F.lit(latest).cast("date")).select("employee_key", "month", F.col("since").alias("not_employed_since"))
    return sheets.join(months, ["employee_key", "month"]).select(
        "timesheet_id", "employee_key", "month", "not_employed_since", "absence_days", "overtime_hours"
    )


def timesheets_outside_employment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Timesheets of people whom the HR system had as gone or inactive for the whole month."""
    return outside_employment(read_input(spark, sf_dir, TIMESHEETS), read_input(spark, sf_dir, EMPLOYEE_CHANGES))


def absence_level_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each department's months in spans of one level of absence; every row but its first starts with a shift."""
    sheets = read_input(spark, sf_dir, TIMESHEETS).where("absence_days is not null").withColumn("_dkey", name_key("department"))
    known = join_dimension(sheets, department_dimension(spark, sf_dir).select("_dkey", "dept_code"), "_dkey", "inner")
    return level_spans(known.select("dept_code", "month", "absence_days"), "dept_code", "month", "absence_days").select(
        "dept_code", F.col("first").alias("from_month"), F.col("last").alias("to_month"), F.col("values").alias("sheets"), F.col("mean").alias("mean_absence_days")
    )
