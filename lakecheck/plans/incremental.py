"""Incremental jobs: load only new extract files, and merge batches into current-state tables.

A merge adds the batch's own latest rows to the table and leaves the rest
alone; readers take the latest row per key over all of them, in one scan.  Since that
is a maximum, applying a batch twice, or batches out of order, gives the same table.
After COMPACT_AFTER batches on plain files, the table is replaced by its latest rows.
One job at a time may merge into a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.rules import strict_rules, where_all_pass
from lakecheck.functions.values import iso_date
from lakecheck.operators.cdc import AFTER_FIELDS, governing_events
from lakecheck.operators.current import ORDER_COLUMNS, latest_per_key, with_employee_key
from lakecheck.operators.lookup import join_dimension
from lakecheck.sources.runs import add_to_table, complete_runs, replace_table, stored_table
from lakecheck.sources.tables import EMPLOYEE_FIELDS, LANDING_COLUMNS

COMPACT_AFTER = 24

# --- loading new files only -------------------------------------------------------


def append_new_files(spark: SparkSession, arrived: DataFrame, bronze: str, fmt: str = "parquet") -> int:
    """Append the rows of every arrived file whose name Bronze does not hold yet; returns their number.

    ``arrived`` holds extract rows with ``source_file`` and an ``arrival``
    column naming the delivery; a file delivered more than once is taken from
    its first delivery only.  A load is added whole or not at all, so one that is repeated
    after a crash or a restart adds nothing twice.
    """
    table = stored_table(spark, bronze, fmt)
    first = arrived.groupBy("source_file").agg(F.min("arrival").alias("arrival"))
    if table is not None:
        first = first.join(table.select("source_file").distinct(), "source_file", "left_anti")
    # Only file names are compared; the rows themselves stay where they are.
    rows = join_dimension(arrived, first, ["source_file", "arrival"], "left_semi").select(*EMPLOYEE_FIELDS, *LANDING_COLUMNS)
    return add_to_table(rows, bronze, fmt, label="bronze load")


# --- current-employee Silver kept by merging extracts --------------------------------

SILVER_STATE_COLUMNS = ("employee_key", *EMPLOYEE_FIELDS, "source_file", "line_no", "extracted_at")


def silver_rows(batch: DataFrame) -> DataFrame:
    """Strict-valid rows with a usable id, in the shape of the Silver state."""
    valid = with_employee_key(batch.where(where_all_pass(strict_rules()))).where(F.col("employee_key").isNotNull())
    return valid.withColumn("hire_date", iso_date("hire_date")).select(*SILVER_STATE_COLUMNS)


def latest_silver(rows: DataFrame) -> DataFrame:
    """Latest row per employee among rows in the shape of the Silver state."""
    payload = [c for c in SILVER_STATE_COLUMNS if c != "employee_key"]
    return latest_per_key(rows, "employee_key", ORDER_COLUMNS, payload).select(*SILVER_STATE_COLUMNS)


def merge_extracts(spark: SparkSession, silver_root: str, batch: DataFrame, fmt: str = "parquet") -> None:
    """Merge one delivery of extract rows into the current-employee Silver."""
    add_to_table(latest_silver(silver_rows(batch)), silver_root, fmt, label="merged extracts")
    if len(complete_runs(spark, silver_root)) > COMPACT_AFTER:
        replace_table(latest_silver(stored_table(spark, silver_root, fmt)), silver_root, fmt, label="silver")


def silver_current(spark: SparkSession, silver_root: str, fmt: str = "parquet") -> DataFrame:
    state = stored_table(spark, silver_root, fmt)
    if state is None:
        raise ValueError(f"no Silver has been merged at {silver_root}")
    return latest_silver(state).select(*[c for c in SILVER_STATE_COLUMNS if c != "line_no"])


# --- change feed merged batch by batch ----------------------------------------------------


def apply_change_batch(spark: SparkSession, state_root: str, batch: DataFrame, fmt: str = "parquet") -> None:
    """Merge a batch of change events into the current-state table.

    The table holds each employee's final event.  Deletes stay in it, so an older
    insert that arrives later loses against them.
    """
    add_to_table(governing_events(batch), state_root, fmt, label="merged changes")
    if len(complete_runs(spark, state_root)) > COMPACT_AFTER:
        replace_table(governing_events(stored_table(spark, state_root, fmt)), state_root, fmt, label="changes")


def current_records(spark: SparkSession, state_root: str, fmt: str = "parquet") -> DataFrame:
    """Present employees of a change state: the after record, with the final event's time and id."""
    state = stored_table(spark, state_root, fmt)
    if state is None:
        raise ValueError(f"no changes have been merged at {state_root}")
    return governing_events(state).where(F.col("op") != "D").select(
        "employee_id", *[F.col(f"after.{f}").alias(f) for f in AFTER_FIELDS], "changed_at", "change_id"
    )
