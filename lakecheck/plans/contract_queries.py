"""Queries that check raw employee rows against the declared column contract (``field_rules``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import contract as c
from lakecheck.sources.tables import EMPLOYEE_FIELDS, EMPLOYEE_ROWS, FIELD_RULES, read_input, read_table, run_folder, write_table

# --- expected-result SQL ------------------------------------------------------------------
# The contract is read from field_rules by unpivoting the raw fields, so the SQL
# states the checks once for all fields.

_NUM = "'[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'"
_ISO = "CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({v}, '%Y-%m-%d')::DATE END"
_INT_OK = "(regexp_full_match(trim({v}, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim({v}, ' ') AS BIGINT) IS NOT NULL)"

# Every (row, field, check) with whether the raw value fails the check.
CHECKED_VALUES_SQL = f"""
r AS (SELECT row_number() OVER () AS rid, * FROM employee_rows),
rr AS (SELECT rid, source_file, line_no, {", ".join(EMPLOYEE_FIELDS)} FROM r),
u AS (SELECT * FROM rr UNPIVOT INCLUDE NULLS (value FOR field_name IN ({", ".join(EMPLOYEE_FIELDS)}))),
j AS (SELECT u.*, f.position, f.declared_type, f.max_length, f.mandatory, f.date_format, f.allowed_values,
                f.special_checks FROM u JOIN field_rules f ON f.field_name = u.field_name),
x AS (
  SELECT rid, source_file, line_no, position, field_name, 1 AS i, 'mandatory' AS check_name,
         mandatory AND value IS NULL AS failed FROM j
  UNION ALL
  SELECT rid, source_file, line_no, position, field_name, 2, 'type',
         value IS NOT NULL AND NOT CASE declared_type
           WHEN 'int' THEN {_INT_OK.format(v="value")}
           WHEN 'float' THEN coalesce(regexp_full_match(trim(value, ' '), {_NUM}), false)
           WHEN 'date' THEN ({_ISO.format(v="value")}) IS NOT NULL
           ELSE true END FROM j
  UNION ALL
  SELECT rid, source_file, line_no, position, field_name, 3, 'length',
         value IS NOT NULL AND max_length IS NOT NULL AND length(value) > max_length FROM j
  UNION ALL
  SELECT rid, source_file, line_no, position, field_name, 4, 'format',
         value IS NOT NULL AND date_format IS NOT NULL AND ({_ISO.format(v="value")}) IS NULL FROM j
  UNION ALL
  SELECT rid, source_file, line_no, position, field_name, 5, 'allowed_values',
         value IS NOT NULL AND allowed_values IS NOT NULL AND NOT list_contains(allowed_values, value) FROM j
  UNION ALL
  SELECT rid, source_file, line_no, position, field_name, 6, 'no_html',
         value IS NOT NULL AND coalesce(list_contains(special_checks, 'no_html'), false)
         AND regexp_matches(value, '<[A-Za-z/!][^>]*>') FROM j
  UNION ALL
  SELECT rid, source_file, line_no, position, field_name, 7, 'no_colon',
         value IS NOT NULL AND coalesce(list_contains(special_checks, 'no_colon'), false) AND contains(value, ':') FROM j
)
"""

CONTRACT_VIOLATION_COUNTS_SQL = f"""
WITH {CHECKED_VALUES_SQL}
SELECT field_name, check_name AS "check", CAST(count(*) AS BIGINT) AS violations
FROM x WHERE failed GROUP BY field_name, check_name
"""

CONTRACT_REJECTS_SQL = f"""
WITH {CHECKED_VALUES_SQL},
bad AS (SELECT DISTINCT source_file, line_no, position, i, field_name || ':' || check_name AS label FROM x WHERE failed)
SELECT source_file, line_no, string_agg(label, ',' ORDER BY position, i) AS failed_checks
FROM bad GROUP BY source_file, line_no
"""

# The declared type of each field, for the typed projections below.
DECLARED_TYPES = {
    "employee_id": "int", "name": "str", "salary": "float", "hire_date": "date", "department": "str",
    "email": "str", "phone": "str", "address": "str", "city": "str", "state": "str", "zip": "str",
    "country": "str", "manager_id": "int", "status": "str", "termination_date": "date", "gender": "str",
    "date_of_birth": "date", "job_level": "str", "work_location": "str", "employment_type": "str",
}


def _typed_sql(field: str) -> str:
    t = DECLARED_TYPES[field]
    if t == "int":
        return f"CASE WHEN {_INT_OK.format(v=field)} THEN TRY_CAST(trim({field}, ' ') AS BIGINT) END AS {field}"
    if t == "float":
        return f"CASE WHEN regexp_full_match(trim({field}, ' '), {_NUM}) THEN TRY_CAST(trim({field}, ' ') AS DOUBLE) END AS {field}"
    if t == "date":
        return f"{_ISO.format(v=field)} AS {field}"
    return field


_TYPED_COLUMNS_SQL = ", ".join(_typed_sql(f) for f in EMPLOYEE_FIELDS)

CONTRACT_CONFORM_SQL = f"SELECT {_TYPED_COLUMNS_SQL} FROM employee_rows"

CONTRACT_VALIDATE_SQL = f"""
WITH {CHECKED_VALUES_SQL},
failing AS (SELECT DISTINCT rid FROM x WHERE failed)
SELECT {_TYPED_COLUMNS_SQL} FROM r WHERE rid NOT IN (SELECT rid FROM failing)
"""


def _inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[c.FieldRule]]:
    rows = read_input(spark, sf_dir, EMPLOYEE_ROWS)
    return rows, c.load_contract(read_input(spark, sf_dir, FIELD_RULES))


def contract_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw row projected onto the contract and typed; values that do not convert are NULL."""
    rows, contract = _inputs(spark, sf_dir)
    return c.conform(rows, contract)


def contract_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows passing every contract check, typed; the failing rows go to a rejects table."""
    rows, contract = _inputs(spark, sf_dir)
    folder = run_folder(spark, "contract")
    # One pass runs all checks; its table holds the rejects in a partition of their own.
    write_table(c.checked(rows, contract), f"{folder}/checked", label="contract_checked", partition_by="rejected")
    return c.conform(read_table(spark, f"{folder}/checked").where(~F.col("rejected")), contract)


def contract_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each raw line breaking the contract, with every failing ``field:check``."""
    rows, contract = _inputs(spark, sf_dir)
    _, rejects = c.validate(rows, contract)
    return rejects.select("source_file", "line_no", "failed_checks").distinct()


def contract_violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failing rows per contract field and check."""
    rows, contract = _inputs(spark, sf_dir)
    return c.violation_counts(rows, contract)
