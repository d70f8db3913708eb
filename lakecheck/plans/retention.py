"""How long staff stays, allowing for people who have not left yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions.values import iso_date, name_key, utc_date
from lakecheck.operators.current import current_employees
from lakecheck.operators.lookup import join_dimension
from lakecheck.plans.workforce import CURRENT_EMPLOYEES_SQL, NAME_KEY_DEPT_SQL, department_dimension
from lakecheck.sources.tables import EMPLOYEE_ROWS, read_input

STAYING_CURVE_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
s AS (
  SELECT d.dept_code, status = 'Inactive' AS has_left, CAST(hire_date AS DATE) AS h,
         CASE WHEN status = 'Active' THEN CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)
              WHEN regexp_full_match(termination_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(termination_date, '%Y-%m-%d')::DATE END AS e
  FROM cur JOIN (SELECT dept_code, {NAME_KEY_DEPT_SQL} AS k FROM departments) d ON d.k = {NAME_KEY_DEPT_SQL}
),
y AS (SELECT *, CAST(year(e) - year(h) - CASE WHEN e < h + to_years(CAST(year(e) - year(h) AS INTEGER)) THEN 1 ELSE 0 END AS INTEGER) AS years FROM s WHERE e >= h),
c AS (
  SELECT dept_code, years, count(*) FILTER (has_left) AS leavers,
         (SELECT count(*) FROM y o WHERE o.dept_code = y.dept_code AND o.years >= y.years) AS at_risk
  FROM y GROUP BY dept_code, years
)
SELECT dept_code, years, at_risk, leavers, product(1 - leavers / at_risk) OVER (PARTITION BY dept_code ORDER BY years) AS staying_share FROM c
"""


def staying_curves(careers: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier curves of ``careers`` (``group``, years, has_left): (``group``, years, at_risk, leavers, staying_share).

    Careers are counted by group and whole years first, so that the running sums and
    products see a few rows for each group.
    """
    ended = F.count(F.when(F.col("has_left"), 1)).alias("leavers")
    counts = careers.groupBy(group, "years").agg(F.count("*").alias("people"), ended)
    onwards = Window.partitionBy(group).orderBy("years").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy(group).orderBy("years").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("people").over(onwards))
    staying = F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far)
    return at_risk.select(group, "years", "at_risk", "leavers", staying.alias("staying_share"))


def staying_curve_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each department's staff that stays beyond each completed year of service."""
    columns = ["department", "status", "hire_date", "termination_date", "extracted_at"]
    people = current_employees(read_input(spark, sf_dir, EMPLOYEE_ROWS), columns).withColumn("_dkey", name_key("department"))
    known = join_dimension(people, department_dimension(spark, sf_dir).select("_dkey", "dept_code"), "_dkey", "inner")
    has_left = F.col("status") == "Inactive"
    hired, end = iso_date("hire_date"), F.when(has_left, iso_date("termination_date")).otherwise(utc_date("extracted_at"))
    # Months are whole from one month's last day to another's, which settles 29 February.
    years = F.floor(F.months_between(end, hired) / 12).cast("int")
    careers = known.where(end >= hired).select("dept_code", years.alias("years"), has_left.alias("has_left"))
    return staying_curves(careers, "dept_code")
