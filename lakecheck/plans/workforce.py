"""Workforce reports over the current-employee snapshot.

The snapshot is each employee's latest strict-valid row (see
:mod:`lakecheck.operators.current`).  Every report projects only the columns it
needs into the snapshot aggregate, so the shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.values import email_key, finite_number_value, iso_date, name_key
from lakecheck.operators.current import current_employees, latest_raw_rows
from lakecheck.operators.curate import exact_median, finite_salary_stats
from lakecheck.operators.lookup import checked_broadcast
from lakecheck.operators.ranking import rank_desc_within, top_n_within
from lakecheck.plans.quality import EMPLOYEE_ROW_COLUMNS_SQL, STRICT_VALID_SQL
from lakecheck.sources.tables import DEPARTMENTS, EMPLOYEE_ROWS, read_input

# The reporting year: tenure is measured at its last day.
REPORT_YEAR_END = "2026-12-31"
JOB_LEVELS = tuple(f"Level {i}" for i in range(1, 8))

# --- shared SQL ------------------------------------------------------------------

EMPLOYEE_KEY_SQL = (
    "CASE WHEN regexp_full_match(trim(employee_id, ' '), '[0-9]{1,12}') "
    "THEN CAST(trim(employee_id, ' ') AS BIGINT) END"
)
FINITE_SALARY_SQL = (
    "CASE WHEN regexp_full_match(trim(salary, ' '), '[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)') "
    "THEN CAST(trim(salary, ' ') AS DOUBLE) END"
)
NAME_KEY_DEPT_SQL = "lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g'))"

CURRENT_EMPLOYEES_SQL = f"""
v AS (
  SELECT *, {EMPLOYEE_KEY_SQL} AS employee_key FROM employee_rows WHERE {STRICT_VALID_SQL}
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_key
                                 ORDER BY extracted_at DESC, source_file DESC, line_no DESC) AS rn
    FROM v WHERE employee_key IS NOT NULL)
  WHERE rn = 1
)
"""

SALARY_STATS_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT department, CAST(count(*) AS BIGINT) AS employees,
       min({FINITE_SALARY_SQL}) AS min_salary, max({FINITE_SALARY_SQL}) AS max_salary,
       avg({FINITE_SALARY_SQL}) AS mean_salary, stddev_samp({FINITE_SALARY_SQL}) AS stddev_salary
FROM cur GROUP BY department
"""

SALARY_MEDIAN_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT department, median({FINITE_SALARY_SQL}) AS median_salary
FROM cur WHERE {FINITE_SALARY_SQL} IS NOT NULL GROUP BY department
"""

HEADCOUNT_BY_STATUS_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT department, status, CAST(count(*) AS BIGINT) AS employees FROM cur GROUP BY department, status
"""

HEADCOUNT_ROLLUP_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT CASE grouping(department, work_location) WHEN 0 THEN 'detail' WHEN 1 THEN 'subtotal' ELSE 'total' END AS level,
       department, work_location, CAST(count(*) AS BIGINT) AS employees
FROM cur WHERE status = 'Active'
GROUP BY ROLLUP (department, work_location)
"""

HEADCOUNT_PIVOT_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT department,
{", ".join(f"CAST(count(*) FILTER (WHERE job_level = 'Level {i}') AS BIGINT) AS level_{i}" for i in range(1, 8))},
CAST(count(*) FILTER (WHERE job_level IS NULL OR job_level NOT IN ({", ".join(f"'Level {i}'" for i in range(1, 8))})) AS BIGINT) AS other_level
FROM cur GROUP BY department
"""

SALARY_RANK_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT employee_key, department, {FINITE_SALARY_SQL} AS salary,
       CAST(rank() OVER (PARTITION BY department ORDER BY {FINITE_SALARY_SQL} DESC) AS INTEGER) AS salary_rank
FROM cur WHERE status = 'Active' AND {FINITE_SALARY_SQL} IS NOT NULL
"""

TOP_PAID_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
r AS (
  SELECT employee_key, department, {FINITE_SALARY_SQL} AS salary,
         CAST(row_number() OVER (PARTITION BY department ORDER BY {FINITE_SALARY_SQL} DESC, employee_key) AS INTEGER) AS position
  FROM cur WHERE status = 'Active' AND {FINITE_SALARY_SQL} IS NOT NULL
)
SELECT * FROM r WHERE position <= 3
"""

ATTRITION_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT department,
       CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE status = 'Inactive') AS BIGINT) AS inactive,
       count(*) FILTER (WHERE status = 'Inactive') / count(*) AS attrition_rate
FROM cur GROUP BY department
"""

TENURE_BANDS_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
t AS (
  SELECT department, CAST(hire_date AS DATE) AS h FROM cur WHERE status = 'Active'
),
b AS (
  SELECT department,
    CASE WHEN h > DATE '2026-12-31' THEN 'future'
         ELSE CASE
           WHEN date_sub('year', h, DATE '2026-12-31') < 1 THEN '<1'
           WHEN date_sub('year', h, DATE '2026-12-31') <= 2 THEN '1-2'
           WHEN date_sub('year', h, DATE '2026-12-31') <= 4 THEN '3-4'
           WHEN date_sub('year', h, DATE '2026-12-31') <= 9 THEN '5-9'
           ELSE '10+' END END AS band
  FROM t
)
SELECT department, band, CAST(count(*) AS BIGINT) AS employees FROM b GROUP BY department, band
"""

SALARY_OUTLIER_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
s AS (SELECT employee_key, department, {FINITE_SALARY_SQL} AS salary FROM cur),
d AS (SELECT department, avg(salary) AS m, stddev_pop(salary) AS sd FROM s GROUP BY department)
SELECT employee_key, s.department, salary, (salary - m) / sd AS z_score
FROM s JOIN d ON s.department = d.department
WHERE salary IS NOT NULL AND sd > 0 AND abs((salary - m) / sd) > 3
"""

DEPARTMENT_ENRICHMENT_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
dk AS (SELECT lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) AS k, dept_code, parent_code, cost_center FROM departments)
SELECT employee_key, cur.department, dk.dept_code, dk.parent_code, dk.cost_center
FROM cur LEFT JOIN dk ON {NAME_KEY_DEPT_SQL.replace('department', 'cur.department')} = dk.k
"""

DUPLICATE_EMAIL_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
e AS (
  SELECT employee_key, regexp_replace(lower(trim(email, ' ')), '^mailto:', '') AS email_norm FROM cur
)
SELECT email_norm, CAST(count(*) AS BIGINT) AS employees, list_sort(list(employee_key)) AS employee_keys
FROM e WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm HAVING count(*) >= 2
"""

LATEST_ROW_SQL = f"""
WITH k AS (SELECT {EMPLOYEE_KEY_SQL} AS employee_key, * FROM employee_rows)
SELECT employee_key, {EMPLOYEE_ROW_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_key
                               ORDER BY extracted_at DESC, source_file DESC, line_no DESC) AS rn
  FROM k WHERE employee_key IS NOT NULL)
WHERE rn = 1
"""


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, EMPLOYEE_ROWS)


def _current(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    return current_employees(_rows(spark, sf_dir), columns)


def salary_stats_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headcount and finite-salary min, max, mean and sample stddev per department."""
    return finite_salary_stats(_current(spark, sf_dir, ["department", "salary"]), "department")


def salary_median_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact median of finite salaries per department, from a value histogram (see ``exact_median``)."""
    cur = _current(spark, sf_dir, ["department", "salary"]).select("department", finite_number_value("salary").alias("v"))
    return exact_median(cur, "department", "v", "median_salary")


def headcount_by_department_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    cur = _current(spark, sf_dir, ["department", "status"])
    return cur.groupBy("department", "status").agg(F.count(F.lit(1)).alias("employees"))


def headcount_rollup_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active headcount per (department, work location) with department subtotals and a total."""
    cur = _current(spark, sf_dir, ["department", "work_location", "status"]).where(F.col("status") == "Active")
    g = cur.rollup("department", "work_location").agg(
        F.count(F.lit(1)).alias("employees"), F.grouping_id("department", "work_location").alias("_g")
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "subtotal").otherwise("total")
    return g.select(level.alias("level"), "department", "work_location", "employees")


def headcount_pivot_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headcount per department spread over job levels, as conditional counts in one pass."""
    cur = _current(spark, sf_dir, ["department", "job_level"])
    lv = F.col("job_level")
    cols = [F.count(F.when(lv == name, F.lit(1))).alias(f"level_{i}") for i, name in enumerate(JOB_LEVELS, 1)]
    other = F.count(F.when(lv.isNull() | ~lv.isin(list(JOB_LEVELS)), F.lit(1))).alias("other_level")
    return cur.groupBy("department").agg(*cols, other)


def _active_finite(spark: SparkSession, sf_dir: str) -> DataFrame:
    cur = _current(spark, sf_dir, ["department", "status", "salary"])
    return cur.where(F.col("status") == "Active").select(
        "employee_key", "department", finite_number_value("salary").alias("salary")
    ).where(F.col("salary").isNotNull())


def salary_rank_in_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salary rank (1 = highest, ties share) of current Active employees within the department."""
    ranked = rank_desc_within(_active_finite(spark, sf_dir), "department", "salary", "salary_rank")
    return ranked.select("employee_key", "department", "salary", "salary_rank")


def top_paid_per_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three highest-paid current Active employees per department (ties by key)."""
    top = top_n_within(
        _active_finite(spark, sf_dir), "department", [F.col("salary").desc(), F.col("employee_key").asc()], 3
    )
    return top.select("employee_key", "department", "salary", "position")


def attrition_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    cur = _current(spark, sf_dir, ["department", "status"])
    agg = cur.groupBy("department").agg(
        F.count(F.when(F.col("status") == "Active", F.lit(1))).alias("active"),
        F.count(F.when(F.col("status") == "Inactive", F.lit(1))).alias("inactive"),
    )
    return agg.withColumn("attrition_rate", F.col("inactive") / (F.col("active") + F.col("inactive")))


def completed_years(start: F.Column, end: F.Column) -> F.Column:
    """Whole years from ``start`` to ``end`` (anniversary reached counts)."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)


def tenure_band(hire: F.Column, end: F.Column) -> F.Column:
    years = completed_years(hire, end)
    return (
        F.when(hire > end, "future")
        .when(years < 1, "<1")
        .when(years <= 2, "1-2")
        .when(years <= 4, "3-4")
        .when(years <= 9, "5-9")
        .otherwise("10+")
    )


def tenure_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current Active employees per department by completed years of service at year end."""
    cur = _current(spark, sf_dir, ["department", "status", "hire_date"]).where(F.col("status") == "Active")
    band = tenure_band(iso_date("hire_date"), F.lit(REPORT_YEAR_END).cast("date"))
    return cur.groupBy("department", band.alias("band")).agg(F.count(F.lit(1)).alias("employees"))


def approx_salary_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of finite salaries per department (rank error about 1e-4 of n)."""
    cur = _current(spark, sf_dir, ["department", "salary"]).withColumn("v", finite_number_value("salary"))
    agg = cur.where(F.col("v").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return agg.select("department", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def salary_outlier_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees more than three population standard deviations from the department mean.

    Department moments come from a partial aggregate and are joined back; no
    window collects a department's rows into one task.
    """
    cur = _current(spark, sf_dir, ["department", "salary"]).select(
        "employee_key", "department", finite_number_value("salary").alias("salary")
    )
    moments = cur.groupBy("department").agg(F.avg("salary").alias("_m"), F.stddev_pop("salary").alias("_sd"))
    z = (F.col("salary") - F.col("_m")) / F.col("_sd")
    return (
        cur.where(F.col("salary").isNotNull())
        .join(moments, "department")
        .where((F.col("_sd") > 0) & (F.abs(z) > 3))
        .select("employee_key", "department", "salary", z.alias("z_score"))
    )


def department_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known departments keyed by their match key (trimmed, spaces collapsed, lower case)."""
    d = read_input(spark, sf_dir, DEPARTMENTS)
    return d.select(name_key("department").alias("_dkey"), "dept_code", "parent_code", "cost_center")


def department_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees with department code, parent and cost center (NULL when unknown)."""
    cur = _current(spark, sf_dir, ["department"]).withColumn("_dkey", name_key("department"))
    dims = checked_broadcast(department_dimension(spark, sf_dir))
    return cur.join(dims, "_dkey", "left").select("employee_key", "department", "dept_code", "parent_code", "cost_center")


def duplicate_email_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised email addresses held by two or more current employees."""
    cur = _current(spark, sf_dir, ["email"]).select("employee_key", email_key("email").alias("email_norm"))
    agg = cur.where(F.col("email_norm").isNotNull()).groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("employees"), F.sort_array(F.collect_list("employee_key")).alias("employee_keys")
    )
    return agg.where(F.col("employees") >= 2)


def latest_row_per_employee(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each employee's most recent raw row, valid or not."""
    return latest_raw_rows(_rows(spark, sf_dir))


HEADCOUNT_VS_BUDGET_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
d AS (SELECT *, lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) AS k FROM departments),
a AS (
  SELECT d.dept_code, count(*) AS n FROM cur JOIN d ON {NAME_KEY_DEPT_SQL.replace('department', 'cur.department')} = d.k
  WHERE cur.status = 'Active' GROUP BY d.dept_code
)
SELECT d.dept_code, d.department, d.budget_headcount, CAST(coalesce(a.n, 0) AS BIGINT) AS active_employees,
       CASE WHEN d.budget_headcount > 0 THEN coalesce(a.n, 0) / d.budget_headcount END AS budget_utilization,
       d.closed_on IS NULL AS is_open
FROM d LEFT JOIN a ON a.dept_code = d.dept_code
"""


def headcount_vs_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current Active headcount of each known department against its budgeted headcount.

    Employees are matched to departments by the department-name key; the
    per-department counts come from one aggregate and meet the small
    departments table in a size-checked broadcast join.
    """
    depts = read_input(spark, sf_dir, DEPARTMENTS)
    cur = _current(spark, sf_dir, ["department", "status"]).where(F.col("status") == "Active")
    dims = checked_broadcast(depts.select(name_key("department").alias("_dkey"), "dept_code"))
    active = (
        cur.select(name_key("department").alias("_dkey"))
        .join(dims, "_dkey")
        .groupBy("dept_code")
        .agg(F.count(F.lit(1)).alias("active_employees"))
    )
    out = depts.join(active, "dept_code", "left").withColumn("active_employees", F.coalesce("active_employees", F.lit(0)))
    return out.select(
        "dept_code",
        "department",
        "budget_headcount",
        "active_employees",
        F.when(F.col("budget_headcount") > 0, F.col("active_employees") / F.col("budget_headcount")).alias("budget_utilization"),
        F.col("closed_on").isNull().alias("is_open"),
    )
