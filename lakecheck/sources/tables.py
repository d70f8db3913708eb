"""Table scans and sinks.

Tables are addressed by path and format.  Parquet is the default; any format
the cluster provides (for example ``delta``) can be passed through.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("lakecheck")

# The input tables of the employee jobs.
EMPLOYEE_ROWS = "employee_rows"
FEED_LINES = "feed_lines"
EMPLOYEE_CHANGES = "employee_changes"
DEPARTMENTS = "departments"
FIELD_RULES = "field_rules"
TIMESHEETS = "timesheets"

# The 20 fields of an employee record, in record order.
EMPLOYEE_FIELDS = (
    "employee_id", "name", "salary", "hire_date", "department", "email", "phone",
    "address", "city", "state", "zip", "country", "manager_id", "status",
    "termination_date", "gender", "date_of_birth", "job_level", "work_location",
    "employment_type",
)
# Landing columns that follow the 20 fields in an extract row.
LANDING_COLUMNS = ("source_file", "line_no", "extracted_at", "landed_at")


def table_path(folder: str, name: str) -> str:
    """Location of a named input table (one Parquet file or folder) in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the current contents of a table."""
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", label: str | None = None, partition_by: str | None = None) -> int:
    """Replace the table at ``path`` with ``df`` and return the number of rows written.

    The count is gathered by an :class:`Observation` during the single write
    action, so the data is not scanned a second time.
    """
    obs = Observation(f"write_{uuid.uuid4().hex}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("overwrite")
    (counted.partitionBy(partition_by) if partition_by else counted).save(path)
    rows = int(obs.get.get("rows", 0) or 0)
    log.info("%s: wrote %d rows to %s", label or "table", rows, path)
    return rows


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Append ``df`` to the table at ``path``; returns the rows appended."""
    obs = Observation(f"append_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("append").save(path)
    return int(obs.get.get("rows", 0) or 0)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and streaming checkpoints (``spark.checkpoint.dir``).

    A session without that setting uses a folder in its warehouse, which all
    executors share as well; nothing goes to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        sc.setCheckpointDir(os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
        found = sc.getCheckpointDir()
    return found


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return os.path.join(shared_dir(spark), "lakecheck", f"{job}-{uuid.uuid4().hex[:12]}")
