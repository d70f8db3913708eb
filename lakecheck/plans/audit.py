"""Audit and history reports over landed extract rows.

Identity checks (id spellings, name variants, conflicting rows), delivery
checks (file arrival, late rows, exact copies), field profiles, department
matching and time series built from the extract history.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.rules import strict_rules, where_all_pass
from lakecheck.functions.values import (
    MICROS_PER_HOUR,
    employee_key,
    finite_number_value,
    iso_date,
    name_key,
    utc_date,
    utc_hour_start,
    utc_month,
)
from lakecheck.operators.current import with_employee_key
from lakecheck.operators.lookup import checked_broadcast
from lakecheck.operators.sequence import neighbour_within
from lakecheck.plans.quality import EMPLOYEE_ROW_COLUMNS_SQL, STRICT_VALID_SQL
from lakecheck.plans.workforce import (
    EMPLOYEE_KEY_SQL,
    FINITE_SALARY_SQL,
    department_dimension,
)
from lakecheck.sources.tables import DEPARTMENTS, EMPLOYEE_FIELDS, EMPLOYEE_ROWS, read_input

# --- expected-result SQL ------------------------------------------------------------

ID_NORMALIZATION_SQL = f"""
SELECT employee_id AS raw_id, {EMPLOYEE_KEY_SQL} AS employee_key, CAST(count(*) AS BIGINT) AS rows
FROM employee_rows
WHERE employee_id IS NOT NULL
  AND ({EMPLOYEE_KEY_SQL} IS NULL OR employee_id <> CAST({EMPLOYEE_KEY_SQL} AS VARCHAR))
GROUP BY employee_id
"""

CONFLICTING_ROWS_SQL = f"""
WITH k AS (SELECT {EMPLOYEE_KEY_SQL} AS employee_key, * FROM employee_rows)
SELECT employee_key, source_file, CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
       CAST(count(DISTINCT ({", ".join(EMPLOYEE_FIELDS)})) AS BIGINT) AS versions
FROM k WHERE employee_key IS NOT NULL
GROUP BY employee_key, source_file
HAVING count(DISTINCT ({", ".join(EMPLOYEE_FIELDS)})) >= 2
"""

_ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"

DATE_CONSISTENCY_SQL = f"""
WITH v AS (
  SELECT DISTINCT source_file, line_no, {_ISO.format(c="hire_date")} AS h,
         {_ISO.format(c="termination_date")} AS t, {_ISO.format(c="date_of_birth")} AS b,
         termination_date, status, CAST(timezone('UTC', extracted_at) AS DATE) AS xd
  FROM employee_rows WHERE {STRICT_VALID_SQL}
)
SELECT source_file, line_no, 'termination_before_hire' AS issue FROM v WHERE t < h
UNION ALL SELECT source_file, line_no, 'birth_not_before_hire' FROM v WHERE b >= h
UNION ALL SELECT source_file, line_no, 'hire_after_extract' FROM v WHERE h > xd
UNION ALL SELECT source_file, line_no, 'inactive_without_termination' FROM v WHERE status = 'Inactive' AND termination_date IS NULL
UNION ALL SELECT source_file, line_no, 'active_with_termination' FROM v WHERE status = 'Active' AND termination_date IS NOT NULL
"""

FILE_ARRIVAL_SQL = """
SELECT source_file, CAST(count(DISTINCT line_no) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS distinct_ids, min(extracted_at) AS extracted_at,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM employee_rows GROUP BY source_file
"""

LATE_ROW_SQL = """
SELECT DISTINCT source_file, line_no, extracted_at, landed_at,
       (epoch_us(landed_at) - epoch_us(extracted_at)) / 3600000000.0 AS delay_hours
FROM employee_rows WHERE epoch_us(landed_at) - epoch_us(extracted_at) > 86400000000
"""

EXACT_DUPLICATE_SQL = f"SELECT DISTINCT {EMPLOYEE_ROW_COLUMNS_SQL} FROM employee_rows"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field_name, CAST(count({f}) AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE trim({f}, ' ') = '') AS BIGINT) AS blank,
       CAST(count(DISTINCT {f}) AS BIGINT) AS distinct_values,
       CAST(min(length({f})) AS INTEGER) AS min_length, CAST(max(length({f})) AS INTEGER) AS max_length
FROM employee_rows"""
    for f in EMPLOYEE_FIELDS
)

UNKNOWN_DEPARTMENT_SQL = f"""
WITH v AS (SELECT DISTINCT source_file, line_no, department FROM employee_rows WHERE {STRICT_VALID_SQL})
SELECT department, CAST(count(*) AS BIGINT) AS rows FROM v
WHERE lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) NOT IN
      (SELECT lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) FROM departments)
GROUP BY department
"""

GOLD_BY_DEPARTMENT_CODE_SQL = f"""
WITH v AS (SELECT department, {FINITE_SALARY_SQL} AS s FROM employee_rows WHERE {STRICT_VALID_SQL}),
d AS (SELECT lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) AS k, dept_code FROM departments)
SELECT dept_code, CAST(count(*) AS BIGINT) AS valid_rows, avg(s) AS avg_salary
FROM v JOIN d ON lower(regexp_replace(trim(v.department, ' '), ' +', ' ', 'g')) = d.k
GROUP BY dept_code HAVING count(s) > 0
"""

MONTHLY_SALARY_TREND_SQL = f"""
WITH v AS (
  SELECT DISTINCT source_file, line_no, department, extracted_at, {FINITE_SALARY_SQL} AS s
  FROM employee_rows WHERE {STRICT_VALID_SQL}
)
SELECT department, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS rows, avg(s) AS avg_salary
FROM v WHERE s IS NOT NULL GROUP BY 1, 2
"""

HEADCOUNT_MONTH_END_SQL = f"""
WITH v AS (
  SELECT {EMPLOYEE_KEY_SQL} AS k, department, status, extracted_at, source_file, line_no
  FROM employee_rows WHERE {STRICT_VALID_SQL}
),
m AS (
  SELECT CAST(last_day(make_date(2026, i, 1)) AS DATE) AS month_end,
         make_timestamptz(2026, i, 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS cut
  FROM range(1, 13) r(i)
),
a AS (
  SELECT m.month_end, v.*, row_number() OVER (PARTITION BY m.month_end, v.k
         ORDER BY v.extracted_at DESC, v.source_file DESC, v.line_no DESC) AS rn
  FROM m JOIN v ON v.extracted_at <= m.cut WHERE v.k IS NOT NULL
)
SELECT month_end, department, CAST(count(*) FILTER (WHERE status = 'Active') AS BIGINT) AS active,
       CAST(count(*) AS BIGINT) AS total
FROM a WHERE rn = 1 GROUP BY month_end, department
"""

SALARY_CHANGE_SQL = f"""
WITH v AS (
  SELECT DISTINCT {EMPLOYEE_KEY_SQL} AS employee_key, source_file, line_no, extracted_at, {FINITE_SALARY_SQL} AS salary
  FROM employee_rows WHERE {STRICT_VALID_SQL}
),
l AS (
  SELECT *, lag(salary) OVER (PARTITION BY employee_key ORDER BY extracted_at, source_file, line_no) AS previous_salary
  FROM v WHERE employee_key IS NOT NULL AND salary IS NOT NULL
)
SELECT employee_key, extracted_at, source_file, line_no, previous_salary, salary,
       CASE WHEN previous_salary <> 0 THEN 100 * (salary - previous_salary) / previous_salary END AS change_pct
FROM l WHERE previous_salary IS NOT NULL AND salary <> previous_salary
"""

NAME_VARIANTS_SQL = f"""
WITH k AS (
  SELECT {EMPLOYEE_KEY_SQL} AS employee_key, name,
         lower(trim(regexp_replace(nfc_normalize(name), '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g'), ' ')) AS canon
  FROM employee_rows WHERE name IS NOT NULL
)
SELECT employee_key, CAST(count(DISTINCT name) AS BIGINT) AS raw_names,
       CAST(count(DISTINCT canon) AS BIGINT) AS canonical_names
FROM k WHERE employee_key IS NOT NULL GROUP BY employee_key
HAVING count(DISTINCT name) > count(DISTINCT canon)
"""


# --- queries ----------------------------------------------------------------------


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, EMPLOYEE_ROWS)


def _valid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _rows(spark, sf_dir).where(where_all_pass(strict_rules()))


def id_normalization_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw id spellings that are not the canonical decimal form of their key."""
    rows = _rows(spark, sf_dir).select("employee_id").where(F.col("employee_id").isNotNull())
    key = employee_key("employee_id")
    odd = rows.where(key.isNull() | (F.col("employee_id") != key.cast("string")))
    return odd.groupBy(F.col("employee_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_id", employee_key("raw_id").alias("employee_key"), "rows"
    )


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (vectorised over an Arrow batch)."""
    return s.str.normalize("NFC")


def canonical_name(c: Column) -> Column:
    """NFC, trimmed, white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(c, r"[ \t\n\r\f\x0B]+", " ")))


def with_canonical_name(df: DataFrame, source: str = "name", into: str = "canonical_name") -> DataFrame:
    """Append the canonical name; only non-ASCII values take the Python NFC path."""
    ascii_only = F.col(source).rlike(r"^[\x00-\x7F]*$")
    plain = df.where(ascii_only).withColumn(into, canonical_name(F.col(source)))
    wide = df.where(~ascii_only).withColumn(into, canonical_name(nfc(F.col(source))))
    return plain.unionByName(wide)


def name_variants_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees whose name is written several ways that differ only in Unicode form, case or spacing."""
    rows = with_employee_key(_rows(spark, sf_dir).select("employee_id", "name"))
    rows = rows.where(F.col("employee_key").isNotNull() & F.col("name").isNotNull())
    # One row per distinct (employee, raw name) before the Python step.
    names = with_canonical_name(rows.select("employee_key", "name").distinct())
    agg = names.groupBy("employee_key").agg(
        F.count(F.lit(1)).alias("raw_names"), F.count_distinct("canonical_name").alias("canonical_names")
    )
    return agg.where(F.col("raw_names") > F.col("canonical_names"))


def conflicting_rows_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees listed more than once in one file with differing field values.

    Records are told apart by 128 bits of hash, so tasks hold numbers instead of whole records.
    """
    # Hashes pass over nulls, so each value comes with a mark that tells whether it is one.
    marked = [x for f in EMPLOYEE_FIELDS for x in (F.col(f).isNull(), F.col(f))]
    record = F.struct(F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit("record"), *marked).alias("b"))
    rows = with_employee_key(_rows(spark, sf_dir)).where(F.col("employee_key").isNotNull())
    rows = rows.select("employee_key", "source_file", "line_no", record.alias("record"))
    pair = ["employee_key", "source_file"]
    # Most employees stand in a file once.  Only those with differing records are counted further.
    spread = rows.groupBy(*pair).agg(*[f(f"record.{x}").alias(f"{f.__name__}_{x}") for x in "ab" for f in (F.min, F.max)])
    differing = spread.where("min_a <> max_a or min_b <> max_b").select(F.col("employee_key").alias("_key"), F.col("source_file").alias("_file"))
    same = (F.col("employee_key") == F.col("_key")) & F.col("source_file").eqNullSafe(F.col("_file"))
    return rows.join(differing, same, "left_semi").groupBy(*pair).agg(
        F.count_distinct("line_no").alias("lines"), F.count_distinct("record").alias("versions")
    )


def date_consistency_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid rows whose dates contradict each other or the status, one row per issue."""
    v = _valid(spark, sf_dir)
    hire, term, birth = iso_date("hire_date"), iso_date("termination_date"), iso_date("date_of_birth")
    issues = F.array_compact(
        F.array(
            F.when(term < hire, F.lit("termination_before_hire")),
            F.when(birth >= hire, F.lit("birth_not_before_hire")),
            F.when(hire > utc_date("extracted_at"), F.lit("hire_after_extract")),
            F.when((F.col("status") == "Inactive") & F.col("termination_date").isNull(), F.lit("inactive_without_termination")),
            F.when((F.col("status") == "Active") & F.col("termination_date").isNotNull(), F.lit("active_with_termination")),
        )
    )
    found = v.select("source_file", "line_no", F.explode(issues).alias("issue"))
    return found.distinct()


def file_arrival_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per extract file: distinct lines, rows, distinct ids, cut time and arrival spread."""
    return _rows(spark, sf_dir).groupBy("source_file").agg(
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_id").alias("distinct_ids"),
        F.min("extracted_at").alias("extracted_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def late_row_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that landed more than 24 hours after their file was cut."""
    delay = F.unix_micros("landed_at") - F.unix_micros("extracted_at")
    late = _rows(spark, sf_dir).where(delay > 24 * MICROS_PER_HOUR)
    return late.select(
        "source_file", "line_no", "extracted_at", "landed_at", (delay / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours")
    ).distinct()


def exact_duplicate_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One copy of each row repeated in every column."""
    return _rows(spark, sf_dir).distinct()


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filled, blank and distinct counts and value lengths of each raw field.

    The fields are unpivoted into ``(field_name, value)`` so one aggregate
    covers all of them; the distinct count runs as a two-phase aggregate on
    ``(field_name, value)``, so no field's values gather in one task.
    """
    rows = _rows(spark, sf_dir).select(*EMPLOYEE_FIELDS)
    stack = ", ".join(f"'{f}', `{f}`" for f in EMPLOYEE_FIELDS)
    long = rows.selectExpr(f"stack({len(EMPLOYEE_FIELDS)}, {stack}) AS (field_name, value)")
    return long.groupBy("field_name").agg(
        F.count("value").alias("non_null"),
        F.count(F.when(F.trim("value") == "", F.lit(1))).alias("blank"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )


def unknown_department_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Department values on valid rows that match no known department."""
    v = _valid(spark, sf_dir).select("source_file", "line_no", "department").distinct()
    known = checked_broadcast(department_dimension(spark, sf_dir).select("_dkey"))
    unknown = v.withColumn("_dkey", name_key("department")).join(known, "_dkey", "left_anti")
    return unknown.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))


def gold_by_department_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold mean salary keyed by department code, folding case and spacing variants."""
    v = _valid(spark, sf_dir).select(name_key("department").alias("_dkey"), finite_number_value("salary").alias("s"))
    dims = checked_broadcast(department_dimension(spark, sf_dir).select("_dkey", "dept_code"))
    agg = v.join(dims, "_dkey").groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.avg("s").alias("avg_salary"), F.count("s").alias("_n")
    )
    return agg.where(F.col("_n") > 0).drop("_n")


def monthly_salary_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly mean finite salary per department over valid rows (one copy per file line)."""
    v = _valid(spark, sf_dir).select(
        "source_file", "line_no", "department", utc_month("extracted_at").alias("month"), finite_number_value("salary").alias("s")
    ).where(F.col("s").isNotNull()).distinct()
    return v.groupBy("department", "month").agg(F.count(F.lit(1)).alias("rows"), F.avg("s").alias("avg_salary"))


def headcount_month_end(spark: SparkSession, sf_dir: str, year: int = 2026) -> DataFrame:
    """Active and total headcount per department at each month end of ``year``.

    Each row applies from the first month end at or after its cut time.  The
    latest row per (employee, first month end) comes from a partial
    aggregate, which leaves at most 12 rows for each employee.  Each of them
    holds until the month end before the employee's next one.
    """
    v = with_employee_key(_valid(spark, sf_dir).select("employee_id", "department", "status", "extracted_at", "source_file", "line_no"))
    v = v.where(F.col("employee_key").isNotNull())
    d = utc_date("extracted_at")
    first = F.greatest(F.lit(1), (F.year(d) - F.lit(year)) * 12 + F.month(d))
    v = v.withColumn("_m", first).where(F.col("_m") <= 12)
    packed = F.struct("extracted_at", "source_file", "line_no", "department", "status")
    per_month = v.groupBy("employee_key", "_m").agg(F.max(packed).alias("_r"))
    following = F.lead("_m", 1, 13).over(Window.partitionBy("employee_key").orderBy("_m"))
    held = per_month.select("employee_key", "_m", "_r.department", "_r.status").withColumn("_next", following)
    asof = held.select("department", "status", F.explode(F.sequence(F.col("_m"), F.col("_next") - 1)).alias("_me"))
    month_end = F.last_day(F.make_date(F.lit(year), F.col("_me"), F.lit(1)))
    return asof.groupBy(month_end.alias("month_end"), "department").agg(
        F.count(F.when(F.col("status") == "Active", F.lit(1))).alias("active"),
        F.count(F.lit(1)).alias("total"),
    )


def salary_change_between_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each change of an employee's finite salary between consecutive valid rows."""
    v = with_employee_key(_valid(spark, sf_dir).select("employee_id", "source_file", "line_no", "extracted_at", "salary"))
    v = v.select("employee_key", "source_file", "line_no", "extracted_at", finite_number_value("salary").alias("salary"))
    v = v.where(F.col("employee_key").isNotNull() & F.col("salary").isNotNull()).distinct()
    seq = neighbour_within(
        v, "employee_key", ["extracted_at", "source_file", "line_no"], utc_hour_start("extracted_at"), ["salary"], "prev", "previous_"
    )
    change = F.when(F.col("previous_salary") != 0, F.lit(100.0) * (F.col("salary") - F.col("previous_salary")) / F.col("previous_salary"))
    return seq.where(F.col("previous_salary").isNotNull() & (F.col("salary") != F.col("previous_salary"))).select(
        "employee_key", "extracted_at", "source_file", "line_no", "previous_salary", "salary", change.alias("change_pct")
    )


CLOSED_DEPARTMENT_ROWS_SQL = f"""
WITH v AS (
  SELECT DISTINCT source_file, line_no, department, CAST(timezone('UTC', extracted_at) AS DATE) AS extract_date
  FROM employee_rows WHERE {STRICT_VALID_SQL}
),
d AS (SELECT lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) AS k, dept_code, closed_on FROM departments)
SELECT v.source_file, v.line_no, v.department, d.dept_code, d.closed_on, v.extract_date
FROM v JOIN d ON lower(regexp_replace(trim(v.department, ' '), ' +', ' ', 'g')) = d.k
WHERE d.closed_on IS NOT NULL AND d.closed_on < v.extract_date
"""


def closed_department_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid rows that place an employee in a department already closed when the file was cut."""
    v = _valid(spark, sf_dir).select("source_file", "line_no", "department", utc_date("extracted_at").alias("extract_date"))
    closed = read_input(spark, sf_dir, DEPARTMENTS).where(F.col("closed_on").isNotNull())
    dims = checked_broadcast(closed.select(name_key("department").alias("_dkey"), "dept_code", "closed_on"))
    hits = v.withColumn("_dkey", name_key("department")).join(dims, "_dkey").where(F.col("closed_on") < F.col("extract_date"))
    return hits.select("source_file", "line_no", "department", "dept_code", "closed_on", "extract_date").distinct()


WORKFORCE_FLOW_SQL = f"""
WITH v AS (
  SELECT DISTINCT {EMPLOYEE_KEY_SQL} AS k, source_file, line_no, extracted_at,
         lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) AS dept, status
  FROM employee_rows WHERE {STRICT_VALID_SQL}
),
l AS (
  SELECT *, lag(dept) OVER w AS prev_dept, lag(status) OVER w AS prev_status
  FROM v WHERE k IS NOT NULL
  WINDOW w AS (PARTITION BY k ORDER BY extracted_at, source_file, line_no)
),
e AS (
  SELECT dept, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) AS month, 'exit' AS kind
  FROM l WHERE prev_status = 'Active' AND status = 'Inactive'
  UNION ALL
  SELECT dept, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE), 'return'
  FROM l WHERE prev_status = 'Inactive' AND status = 'Active'
  UNION ALL
  SELECT dept, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE), 'transfer_in'
  FROM l WHERE prev_dept IS NOT NULL AND prev_dept <> dept
  UNION ALL
  SELECT prev_dept, CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE), 'transfer_out'
  FROM l WHERE prev_dept IS NOT NULL AND prev_dept <> dept
)
SELECT dept AS department_key, month,
       CAST(count(*) FILTER (WHERE kind = 'exit') AS BIGINT) AS exits,
       CAST(count(*) FILTER (WHERE kind = 'return') AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE kind = 'transfer_in') AS BIGINT) AS transfers_in,
       CAST(count(*) FILTER (WHERE kind = 'transfer_out') AS BIGINT) AS transfers_out
FROM e GROUP BY 1, 2
"""


def workforce_flow_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly exits, returns and transfers per department between consecutive valid rows of an employee.

    Departments are compared by their name key (trimmed, spaces collapsed,
    lower case), so spelling variants are not transfers.  The previous row
    comes from the hour-bucketed previous-row operator, and the events are
    counted per (department key, UTC month of the later row).
    """
    v = with_employee_key(_valid(spark, sf_dir).select("employee_id", "source_file", "line_no", "extracted_at", "department", "status"))
    v = v.select(
        "employee_key", "source_file", "line_no", "extracted_at", name_key("department").alias("dept"), "status"
    ).where(F.col("employee_key").isNotNull()).distinct()
    seq = neighbour_within(
        v, "employee_key", ["extracted_at", "source_file", "line_no"], utc_hour_start("extracted_at"), ["dept", "status"], "prev", "prev_"
    )
    month = utc_month("extracted_at")
    moved = F.col("prev_dept").isNotNull() & (F.col("prev_dept") != F.col("dept"))
    events = F.array_compact(
        F.array(
            F.when((F.col("prev_status") == "Active") & (F.col("status") == "Inactive"), F.struct(F.col("dept").alias("d"), F.lit("exit").alias("kind"))),
            F.when((F.col("prev_status") == "Inactive") & (F.col("status") == "Active"), F.struct(F.col("dept").alias("d"), F.lit("return").alias("kind"))),
            F.when(moved, F.struct(F.col("dept").alias("d"), F.lit("transfer_in").alias("kind"))),
            F.when(moved, F.struct(F.col("prev_dept").alias("d"), F.lit("transfer_out").alias("kind"))),
        )
    )
    ev = seq.select(month.alias("month"), F.explode(events).alias("e")).select(F.col("e.d").alias("department_key"), "month", F.col("e.kind").alias("kind"))
    kind = F.col("kind")
    return ev.groupBy("department_key", "month").agg(
        F.count(F.when(kind == "exit", 1)).alias("exits"),
        F.count(F.when(kind == "return", 1)).alias("returns"),
        F.count(F.when(kind == "transfer_in", 1)).alias("transfers_in"),
        F.count(F.when(kind == "transfer_out", 1)).alias("transfers_out"),
    )
