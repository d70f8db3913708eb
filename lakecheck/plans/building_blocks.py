"""Single-operator queries: each validation rule, each contract check, parsing, scans, sinks and basic aggregates.

These expose the building blocks of the jobs one at a time over the landed
extract rows, so each can be checked and timed on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.rules import strict_rules
from lakecheck.operators import contract as c
from lakecheck.operators.curate import distinct_keys as distinct_key_values
from lakecheck.operators.curate import group_avg, row_count as count_rows
from lakecheck.operators.validate import parse_date_append as append_parsed, parse_date_in_place as parse_in_place, strict_valid
from lakecheck.plans.contract_queries import CHECKED_VALUES_SQL
from lakecheck.plans.quality import (
    EMPLOYEE_ROW_COLUMNS_SQL,
    ISO_BIRTH_DATE_SQL,
    ISO_HIRE_DATE_SQL,
    STRICT_RULES_SQL,
    STRICT_VALID_SQL,
)
from lakecheck.sources.tables import EMPLOYEE_FIELDS, EMPLOYEE_ROWS, FIELD_RULES, read_input, read_table, run_folder, write_table

Query = Callable[[SparkSession, str], DataFrame]


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, EMPLOYEE_ROWS)


# --- one strict rule at a time ---------------------------------------------------------


def _rule_rejects(name: str) -> Query:
    def query(spark: SparkSession, sf_dir: str) -> DataFrame:
        rule = next(r for r in strict_rules() if r.name == name)
        return _rows(spark, sf_dir).where(~rule.passes())

    query.__name__ = f"rule_{name}"
    query.__doc__ = f"Rows rejected by the strict rule {name}, all columns unchanged."
    return query


rule_name_not_null = _rule_rejects("name_not_null")
rule_salary_numeric = _rule_rejects("salary_numeric")
rule_hire_date_valid = _rule_rejects("hire_date_valid")
rule_department_not_null = _rule_rejects("department_not_null")
rule_status_allowed = _rule_rejects("status_allowed")
rule_gender_allowed = _rule_rejects("gender_allowed")
rule_birth_date_valid = _rule_rejects("birth_date_valid")
rule_employment_type_allowed = _rule_rejects("employment_type_allowed")

RULE_REJECTS_SQL = {
    name: f"SELECT {EMPLOYEE_ROW_COLUMNS_SQL} FROM employee_rows WHERE NOT ({sql})" for name, sql in STRICT_RULES_SQL.items()
}


# --- one contract check at a time ------------------------------------------------------


def _check_failures(check: str) -> Query:
    def query(spark: SparkSession, sf_dir: str) -> DataFrame:
        rows = _rows(spark, sf_dir)
        contract = c.load_contract(read_input(spark, sf_dir, FIELD_RULES))
        c.require_fields(rows, contract)
        # One pass: the names of the fields failing the check on each row, exploded.
        failing = F.array_compact(
            F.array(
                F.lit(None).cast("string"),
                *[
                    F.when(failed, F.lit(rule.field_name))
                    for rule in contract
                    for name, failed in c.field_failures(rule)
                    if name == check
                ],
            )
        )
        return rows.select("source_file", "line_no", F.explode(failing).alias("field_name")).distinct()

    query.__name__ = f"contract_{check}"
    query.__doc__ = f"Distinct (source_file, line_no, field_name) whose raw value fails the contract check {check}."
    return query


contract_mandatory = _check_failures("mandatory")
contract_type = _check_failures("type")
contract_length = _check_failures("length")
contract_date_format = _check_failures("format")
contract_allowed_values = _check_failures("allowed_values")
contract_no_html = _check_failures("no_html")
contract_no_colon = _check_failures("no_colon")

CONTRACT_CHECK_SQL = {
    check: f"WITH {CHECKED_VALUES_SQL} SELECT DISTINCT source_file, line_no, field_name FROM x WHERE failed AND check_name = '{check}'"
    for check in ("mandatory", "type", "length", "format", "allowed_values", "no_html", "no_colon")
}


# --- parsing, scans, sinks, basic aggregates -------------------------------------------------


def parse_date_in_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with hire_date replaced by its parsed date (NULL when not exactly yyyy-MM-dd and real)."""
    return parse_in_place(_rows(spark, sf_dir), "hire_date")


def parse_date_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with the parsed birth date appended as date_of_birth_parsed; the text is kept."""
    return append_parsed(_rows(spark, sf_dir), "date_of_birth", "date_of_birth_parsed")


PARSE_DATE_IN_PLACE_SQL = f"""
SELECT employee_id, name, salary, ({ISO_HIRE_DATE_SQL}) AS hire_date, department, email, phone, address, city, state,
       zip, country, manager_id, status, termination_date, gender, date_of_birth, job_level, work_location,
       employment_type, source_file, line_no, extracted_at, landed_at
FROM employee_rows
"""

PARSE_DATE_APPEND_SQL = f"SELECT {EMPLOYEE_ROW_COLUMNS_SQL}, ({ISO_BIRTH_DATE_SQL}) AS date_of_birth_parsed FROM employee_rows"


def table_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rows as a table twice at one path; the second write replaces the first."""
    path = f"{run_folder(spark, 'overwrite')}/table"
    rows = _rows(spark, sf_dir)
    write_table(rows, path, label="table")
    write_table(rows, path, label="table")
    return read_table(spark, path)


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the rows as a table, then scan the 20 record fields and source_file of it."""
    path = f"{run_folder(spark, 'scan')}/table"
    write_table(_rows(spark, sf_dir), path, label="table")
    return read_table(spark, path).select(*EMPLOYEE_FIELDS, "source_file")


ALL_ROWS_SQL = f"SELECT {EMPLOYEE_ROW_COLUMNS_SQL} FROM employee_rows"
TABLE_SCAN_SQL = f"SELECT {', '.join(EMPLOYEE_FIELDS)}, source_file FROM employee_rows"


def avg_by_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean salary per department over strict-valid rows (the Gold aggregate on its own)."""
    return group_avg(strict_valid(_rows(spark, sf_dir)), "department")


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row: the number of landed rows."""
    return count_rows(_rows(spark, sf_dir))


def distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct employee_id values of strict-valid rows, NULL included as a value."""
    return distinct_key_values(strict_valid(_rows(spark, sf_dir)), "employee_id")


ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM employee_rows"
DISTINCT_KEYS_SQL = f"SELECT DISTINCT employee_id FROM employee_rows WHERE {STRICT_VALID_SQL}"
