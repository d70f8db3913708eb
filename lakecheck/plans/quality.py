"""Validation queries over landed extract rows: Silver, quarantines, Gold and rule counts.

Each query is a function of a session and the folder holding the input
tables.  Queries that the jobs define as writing a table write it below the
cluster's shared folder and return the stored table.  The ``*_SQL``
constants state the same results in portable SQL over tables registered under
their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.rules import STRICT_RULE_NAMES, all_pass, strict_rules
from lakecheck.operators.curate import group_avg, group_avg_decimal
from lakecheck.operators.validate import (
    basic_silver,
    quarantine_by_key,
    quarantine_by_row,
    quarantine_losses,
    strict_silver,
    strict_valid,
)
from lakecheck.plans.staged import run_strict_from_bronze
from lakecheck.sources.tables import EMPLOYEE_ROWS, read_input, read_table, run_folder, write_table

# --- shared SQL fragments -------------------------------------------------

NUMBER_REGEX_SQL = "'[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'"
DATE_REGEX_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _iso_date_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {DATE_REGEX_SQL}) THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


ISO_HIRE_DATE_SQL = _iso_date_sql("hire_date")
ISO_BIRTH_DATE_SQL = _iso_date_sql("date_of_birth")
SALARY_IS_NUMBER_SQL = f"coalesce(regexp_full_match(trim(salary, ' '), {NUMBER_REGEX_SQL}), false)"
SALARY_DOUBLE_SQL = f"CASE WHEN {SALARY_IS_NUMBER_SQL} THEN TRY_CAST(trim(salary, ' ') AS DOUBLE) END"

# One boolean per strict rule, in reporting order.
STRICT_RULES_SQL = {
    "name_not_null": "name IS NOT NULL",
    "salary_numeric": SALARY_IS_NUMBER_SQL,
    "hire_date_valid": f"({ISO_HIRE_DATE_SQL}) IS NOT NULL",
    "department_not_null": "department IS NOT NULL",
    "status_allowed": "coalesce(status IN ('Active', 'Inactive'), false)",
    "gender_allowed": "(gender IS NULL OR gender IN ('Male', 'Female', 'Other'))",
    "birth_date_valid": f"(date_of_birth IS NULL OR ({ISO_BIRTH_DATE_SQL}) IS NOT NULL)",
    "employment_type_allowed": "(employment_type IS NULL OR employment_type IN ('Full-Time', 'Part-Time', 'Contract'))",
}
BASIC_RULES_SQL = {k: STRICT_RULES_SQL[k] for k in ("name_not_null", "salary_numeric", "hire_date_valid")}
STRICT_VALID_SQL = " AND ".join(f"({v})" for v in STRICT_RULES_SQL.values())
BASIC_VALID_SQL = " AND ".join(f"({v})" for v in BASIC_RULES_SQL.values())

EMPLOYEE_ROW_COLUMNS_SQL = (
    "employee_id, name, salary, hire_date, department, email, phone, address, city, state, zip, "
    "country, manager_id, status, termination_date, gender, date_of_birth, job_level, "
    "work_location, employment_type, source_file, line_no, extracted_at, landed_at"
)

# --- expected-result SQL ----------------------------------------------------------

SILVER_STRICT_SQL = f"""
SELECT employee_id, name, salary, ({ISO_HIRE_DATE_SQL}) AS hire_date, department, email, phone,
       address, city, state, zip, country, manager_id, status, termination_date, gender,
       date_of_birth, job_level, work_location, employment_type, source_file, line_no,
       extracted_at, landed_at, ({ISO_BIRTH_DATE_SQL}) AS date_of_birth_parsed
FROM employee_rows WHERE {STRICT_VALID_SQL}
"""

SILVER_BASIC_SQL = f"""
SELECT employee_id, name, salary, ({ISO_HIRE_DATE_SQL}) AS hire_date, department, email, phone,
       address, city, state, zip, country, manager_id, status, termination_date, gender,
       date_of_birth, job_level, work_location, employment_type, source_file, line_no,
       extracted_at, landed_at
FROM employee_rows WHERE {BASIC_VALID_SQL}
"""

ERROR_BY_KEY_SQL = f"""
WITH v AS (SELECT employee_id FROM employee_rows WHERE {STRICT_VALID_SQL})
SELECT {EMPLOYEE_ROW_COLUMNS_SQL} FROM employee_rows
WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM v WHERE v.employee_id = employee_rows.employee_id)
  AND NOT EXISTS (SELECT 1 FROM v WHERE v.employee_id IS NULL)
"""

_FAILED_RULES_SQL = (
    "concat_ws(',', "
    + ", ".join(f"CASE WHEN NOT ({v}) THEN '{k}' END" for k, v in STRICT_RULES_SQL.items())
    + ")"
)

QUARANTINE_BY_ROW_SQL = f"""
SELECT {EMPLOYEE_ROW_COLUMNS_SQL}, {_FAILED_RULES_SQL} AS failed_rules
FROM employee_rows WHERE NOT ({STRICT_VALID_SQL})
"""

GOLD_CURATE_SQL = f"""
SELECT department, avg({SALARY_DOUBLE_SQL}) AS avg_salary
FROM employee_rows WHERE {STRICT_VALID_SQL} GROUP BY department
"""

GOLD_BASIC_SQL = f"""
SELECT department, avg({SALARY_DOUBLE_SQL}) AS avg_salary
FROM employee_rows WHERE {BASIC_VALID_SQL} GROUP BY department
"""

GOLD_DECIMAL_AVERAGE_SQL = f"""
WITH v AS (
  SELECT department,
         CASE WHEN {SALARY_IS_NUMBER_SQL} THEN TRY_CAST(trim(salary, ' ') AS DECIMAL(38, 2)) END AS d
  FROM employee_rows WHERE {STRICT_VALID_SQL}
)
SELECT department,
       CASE WHEN count(d) > 0 THEN CAST(sum(d) AS DOUBLE) / CAST(count(d) AS DOUBLE) END AS avg_salary
FROM v GROUP BY department
"""

RULE_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS rule, CAST(count(*) FILTER (WHERE NOT ({v})) AS BIGINT) AS failing_rows FROM employee_rows"
    for k, v in STRICT_RULES_SQL.items()
)

STAGE_COUNTS_SQL = f"""
WITH v AS (SELECT * FROM employee_rows WHERE {STRICT_VALID_SQL}),
err AS (
  SELECT * FROM employee_rows
  WHERE employee_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM v WHERE v.employee_id = employee_rows.employee_id)
    AND NOT EXISTS (SELECT 1 FROM v WHERE v.employee_id IS NULL)
)
SELECT 'bronze' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM employee_rows
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM v
UNION ALL SELECT 'error', CAST(count(*) AS BIGINT) FROM err
UNION ALL SELECT 'gold', CAST(count(DISTINCT department) AS BIGINT) FROM v
"""

VALIDATION_PASS_RATE_BY_FILE_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {STRICT_VALID_SQL}) AS BIGINT) AS valid_rows,
       count(*) FILTER (WHERE {STRICT_VALID_SQL}) / count(*) AS pass_rate
FROM employee_rows GROUP BY source_file
"""

QUARANTINE_LOSS_SQL = f"""
WITH v AS (SELECT employee_id FROM employee_rows WHERE {STRICT_VALID_SQL}),
inv AS (SELECT * FROM employee_rows WHERE NOT ({STRICT_VALID_SQL})),
r AS (
  SELECT inv.*,
    CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.employee_id IS NULL) THEN 'null_id_in_silver'
         WHEN inv.employee_id IS NULL THEN 'null_id'
         WHEN EXISTS (SELECT 1 FROM v WHERE v.employee_id = inv.employee_id) THEN 'shares_valid_id'
    END AS reason
  FROM inv
)
SELECT {EMPLOYEE_ROW_COLUMNS_SQL}, reason FROM r WHERE reason IS NOT NULL
"""


# --- queries ------------------------------------------------------------------


def _bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, EMPLOYEE_ROWS)


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, label: str) -> DataFrame:
    path = f"{run_folder(spark, job)}/{label}"
    write_table(df, path, label=label)
    return read_table(spark, path)


def silver_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict Silver: valid rows, hire_date parsed in place, parsed birth date appended."""
    return _write_and_read(spark, strict_silver(_bronze(spark, sf_dir)), "silver_strict", "silver")


def silver_basic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Basic Silver of the single-script job; rejected rows are discarded."""
    return _write_and_read(spark, basic_silver(_bronze(spark, sf_dir)), "silver_basic", "silver")


def error_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error table chosen by key: rows whose id is not among strict-valid ids."""
    bronze = _bronze(spark, sf_dir)
    return _write_and_read(spark, quarantine_by_key(bronze, strict_valid(bronze)), "error_by_key", "error")


def quarantine_by_row_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every invalid row with the names of the strict rules it fails."""
    return _write_and_read(spark, quarantine_by_row(_bronze(spark, sf_dir)), "quarantine_by_row", "quarantine")


def gold_curate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold of the staged job, curated from the stored strict Silver."""
    folder = run_folder(spark, "gold_curate")
    write_table(strict_silver(_bronze(spark, sf_dir)), f"{folder}/silver", label="silver")
    gold = group_avg(read_table(spark, f"{folder}/silver"), "department")
    write_table(gold, f"{folder}/gold", label="gold")
    return read_table(spark, f"{folder}/gold")


def gold_basic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold of the single-script job, over basic-valid rows (a NULL department is a group)."""
    return _write_and_read(spark, group_avg(basic_silver(_bronze(spark, sf_dir)), "department"), "gold_basic", "gold")


def gold_avg_salary_decimal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold mean salary from exact two-place decimal sums (order independent)."""
    return group_avg_decimal(strict_valid(_bronze(spark, sf_dir)), "department")


def rule_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows failing each strict rule: one pass, eight conditional counts, unpivoted."""
    rules = strict_rules()
    counts = _bronze(spark, sf_dir).agg(
        *[F.count(F.when(~r.passes(), F.lit(1))).alias(r.name) for r in rules]
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in STRICT_RULE_NAMES)
    return counts.selectExpr(f"stack({len(STRICT_RULE_NAMES)}, {stack}) AS (rule, failing_rows)")


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts observed while a strict run writes Bronze, Silver, Error and Gold."""
    res = run_strict_from_bronze(spark, _bronze(spark, sf_dir), run_folder(spark, "stage_counts"))
    rows = [(s, int(res.counts[s])) for s in ("bronze", "silver", "error", "gold")]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def validation_pass_rate_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of strict-valid rows per extract file."""
    ok = all_pass(strict_rules())
    agg = _bronze(spark, sf_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(ok, F.lit(1))).alias("valid_rows"),
    )
    return agg.withColumn("pass_rate", F.col("valid_rows") / F.col("total_rows"))


def quarantine_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invalid rows that the key quarantine silently loses, with the reason."""
    return quarantine_losses(_bronze(spark, sf_dir))
