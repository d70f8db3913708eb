"""Published monthly averages that late rows correct.

The table keeps one partition for each month: per department what was published at
the month's end, and the average over all rows known now.  A month is written once when it
ends, and rewritten only when rows of it have landed since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecheck.functions.values import date_start_micros, finite_number_value, utc_month
from lakecheck.operators.validate import strict_valid
from lakecheck.plans.quality import SALARY_DOUBLE_SQL, STRICT_VALID_SQL
from lakecheck.sources.tables import EMPLOYEE_ROWS, read_input, run_folder, write_table

_STORED = "department string, published_avg double, published_rows bigint, current_avg double, current_rows bigint, month date"

LATE_CORRECTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (source_file, line_no) *, {SALARY_DOUBLE_SQL} AS s FROM employee_rows WHERE {STRICT_VALID_SQL}),
m AS (
  SELECT date_trunc('month', extracted_at AT TIME ZONE 'UTC')::DATE AS month, department, s,
         landed_at AT TIME ZONE 'UTC' >= date_trunc('month', extracted_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS late
  FROM r WHERE isfinite(s)
)
SELECT month, department, count(*) FILTER (late) AS late_rows, avg(s) FILTER (NOT late) AS published_avg, avg(s) AS corrected_avg
FROM m GROUP BY month, department HAVING count(*) FILTER (late) > 0
"""


def _averages(rows: DataFrame) -> DataFrame:
    """Each month's averages by department: over the rows that had landed when the month ended, and over all."""
    salary = finite_number_value("salary").alias("salary")
    once = strict_valid(rows).dropDuplicates(["source_file", "line_no"]).select(utc_month("extracted_at").alias("month"), "department", "landed_at", salary)
    in_time = F.unix_micros("landed_at") < date_start_micros(F.add_months("month", 1))
    timely = F.when(in_time, F.col("salary"))
    return once.where("salary is not null").groupBy("month", "department").agg(
        F.avg(timely).alias("published_avg"), F.count(timely).alias("published_rows"), F.avg("salary").alias("current_avg"), F.count("*").alias("current_rows")
    )


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """The table of monthly averages at ``path``."""
    return spark.read.schema(StructType.fromDDL(_STORED)).parquet(path)


def _write_months(months: DataFrame, path: str) -> None:
    """Replace the partitions of the months given and leave all others as they are."""
    columns = StructType.fromDDL(_STORED).names
    months.select(*columns).repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def publish_months(rows: DataFrame, path: str) -> None:
    """Publish all months of ``rows`` as their last day saw them."""
    published = _averages(rows).where("published_rows > 0")
    _write_months(published.withColumns({"current_avg": F.col("published_avg"), "current_rows": F.col("published_rows")}), path)


def correct_months(rows: DataFrame, path: str) -> int:
    """Rewrite the published months that rows landed later have changed; returns their number.

    ``rows`` are all rows known now.  Without new rows nothing is written.
    """
    spark = rows.sparkSession
    known = _averages(rows)
    write_table(known, staged := os.path.join(run_folder(spark, "month_corrections"), "averages"))
    known = spark.read.parquet(staged)
    stored = stored_months(spark, path).select("month", "department", "current_rows")
    touched = known.join(stored, ["month", "department", "current_rows"], "left_anti").select("month").distinct()
    months = [r.month for r in touched.collect()]
    if months:
        _write_months(known.where(F.col("month").isin(months)), path)
    return len(months)


def corrections(stored: DataFrame) -> DataFrame:
    """What late rows have changed so far: (month, department, late_rows, published_avg, corrected_avg)."""
    late = F.col("current_rows") - F.col("published_rows")
    return stored.where(late > 0).select("month", "department", late.alias("late_rows"), "published_avg", F.col("current_avg").alias("corrected_avg"))


def gold_late_row_correction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly averages published at each month's end, then corrected by the rows that landed afterwards."""
    rows = read_input(spark, sf_dir, EMPLOYEE_ROWS)
    path = os.path.join(run_folder(spark, "monthly_gold"), "months")
    publish_months(rows, path)
    correct_months(rows, path)
    return corrections(stored_months(spark, path))
