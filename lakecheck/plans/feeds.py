"""Queries over raw extract lines: header-driven parsing, header drift and malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecheck.sources.feed import header_drift, malformed_lines, parse_records
from lakecheck.sources.tables import FEED_LINES, read_input, read_table, run_folder, write_table

HEADER_DRIFT_SQL = r"""
WITH h AS (
  SELECT DISTINCT ON (file_name) file_name, starts_with(line, chr(65279)) AS has_bom,
         string_split(regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, '\r$', ''), ',') AS names
  FROM feed_lines WHERE line_no = 1
),
c AS (SELECT ['employee_id', 'name', 'salary', 'hire_date', 'department', 'email', 'phone', 'address', 'city',
              'state', 'zip', 'country', 'manager_id', 'status', 'termination_date', 'gender', 'date_of_birth',
              'job_level', 'work_location', 'employment_type'] AS fields)
SELECT file_name, has_bom, CAST(len(names) AS INTEGER) AS field_count,
       array_to_string(list_filter(fields, lambda f: NOT list_contains(list_transform(names, lambda n: lower(n)), f)), ',') AS missing_fields,
       array_to_string(list_filter(names, lambda n: NOT list_contains(fields, lower(n))), ',') AS extra_fields,
       list_filter(list_transform(names, lambda n: lower(n)), lambda n: list_contains(fields, n)) = fields AS in_contract_order,
       list_bool_and(list_transform(names, lambda n: NOT list_contains(fields, lower(n)) OR list_contains(fields, n))) AS exact_case
FROM h, c
"""


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, FEED_LINES)


def csv_extract_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw lines into employee records by each file's header, into Bronze.

    Files whose header names no contract field and lines with unbalanced
    quotes are set aside in their own tables.
    """
    records, bad_files, bad_lines = parse_records(_lines(spark, sf_dir))
    folder = run_folder(spark, "feed_ingest")
    write_table(bad_files, f"{folder}/unusable_files", label="unusable_files")
    write_table(bad_lines, f"{folder}/unbalanced_lines", label="unbalanced_lines")
    write_table(records, f"{folder}/bronze", label="bronze")
    return read_table(spark, f"{folder}/bronze")


def header_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each file's header against the contract field list."""
    return header_drift(_lines(spark, sf_dir))


def malformed_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw line that is not a clean record, with the first reason."""
    return malformed_lines(_lines(spark, sf_dir))
