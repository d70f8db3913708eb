"""Jobs that protect people: erasure of deleted employees, an export without personal data, and counts with noise."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.values import email_key, employee_key, finite_number_value, iso_date, name_key
from lakecheck.operators.cdc import normalised_op
from lakecheck.operators.current import current_employees
from lakecheck.operators.lookup import join_dimension
from lakecheck.operators.noise import noisy_count
from lakecheck.plans.workforce import CURRENT_EMPLOYEES_SQL, NAME_KEY_DEPT_SQL, department_dimension
from lakecheck.sources.runs import replace_table, stored_table
from lakecheck.sources.tables import EMPLOYEE_CHANGES, EMPLOYEE_ROWS, read_input, run_folder

# Fewest people who must share their traits for any of them to be published.
MIN_GROUP = 5

_KEY_SQL = "CASE WHEN regexp_full_match(trim({v}, ' '), '[0-9]{{1,12}}') THEN CAST(trim({v}, ' ') AS BIGINT) END"
_EMAIL_SQL = "nullif(regexp_replace(lower(trim(email, ' ')), '^mailto:', ''), '')"

ERASED_ROWS_SQL = f"""
WITH e AS (
  SELECT {_KEY_SQL.format(v="employee_id")} AS k, arg_max(upper(op), (changed_at, change_id)) AS op FROM employee_changes GROUP BY 1
),
gone AS (SELECT k FROM e WHERE k IS NOT NULL AND op = 'D'),
r AS (SELECT *, {_KEY_SQL.format(v="employee_id")} AS k, {_KEY_SQL.format(v="manager_id")} AS mk, {_EMAIL_SQL} AS mail FROM employee_rows),
mails AS (SELECT mail FROM r WHERE k IS NOT NULL AND mail IS NOT NULL GROUP BY mail HAVING bool_and(k IN (SELECT k FROM gone)))
SELECT * EXCLUDE (k, mk, mail) REPLACE (CASE WHEN mk IN (SELECT k FROM gone) THEN NULL ELSE manager_id END AS manager_id) FROM r
WHERE NOT coalesce(k IN (SELECT k FROM gone), false) AND NOT (k IS NULL AND coalesce(mail IN (SELECT mail FROM mails), false))
"""

# Everything in the export but the token, which depends on the secret.
ANONYMOUS_STAFF_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL},
p AS (
  SELECT department, gender, CAST(floor(year(try_strptime(date_of_birth, '%Y-%m-%d')) / 10) * 10 AS INTEGER) AS birth_decade, job_level, status,
         CASE WHEN isfinite(TRY_CAST(trim(salary, ' ') AS DOUBLE)) THEN round(TRY_CAST(trim(salary, ' ') AS DOUBLE) / 1000) * 1000 END AS salary
  FROM cur
)
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY department, gender, birth_decade) >= {MIN_GROUP}
"""


# The counts before noise, one row for each department and status.
EXACT_HEADCOUNTS_SQL = f"""
WITH {CURRENT_EMPLOYEES_SQL}
SELECT d.dept_code, s.status, count(cur.employee_key) AS employees
FROM (SELECT dept_code, {NAME_KEY_DEPT_SQL} AS k FROM departments) d CROSS JOIN (VALUES ('Active'), ('Inactive')) s(status)
LEFT JOIN cur ON {NAME_KEY_DEPT_SQL.replace("department", "cur.department")} = d.k AND cur.status = s.status GROUP BY ALL
"""


def erased_ids(changes: DataFrame) -> DataFrame:
    """Ids (column ``erased``) whose latest event is a delete."""
    last = F.max(F.struct("changed_at", "change_id", normalised_op().alias("op"))).alias("last")
    events = changes.select(employee_key("employee_id").alias("erased"), "changed_at", "change_id", "op").where("erased is not null")
    return events.groupBy("erased").agg(last).where("last.op = 'D'").select("erased")


def without_erased(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` without those of erased employees; references to them as managers become NULL.

    A row without a usable id goes too where its email occurs with erased ids
    only.  Running it again on the result changes nothing.
    """
    keyed = rows.select("*", employee_key("employee_id").alias("_key"), employee_key("manager_id").alias("_manager"), email_key("email").alias("_mail"))
    known = keyed.where("_key is not null")
    kept = known.join(erased, F.col("_key") == F.col("erased"), "left_anti")
    theirs = known.where("_mail is not null").join(erased, F.col("_key") == F.col("erased"), "left_semi").select("_mail").distinct()
    mails = theirs.join(kept.select("_mail"), "_mail", "left_anti")
    unknown = keyed.where("_key is null").join(mails, "_mail", "left_anti").select(keyed.columns)
    managers = erased.withColumnRenamed("erased", "_gone")
    return (
        kept.unionByName(unknown)
        .join(managers, F.col("_manager") == F.col("_gone"), "left")
        .withColumn("manager_id", F.when(F.col("_gone").isNull(), F.col("manager_id")))
        .select(rows.columns)
    )


def erase_deleted_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite Bronze and the stored change feed without the employees deleted in the HR system.

    Their deletes stay in the feed, so that a later run erases the same people.
    """
    folder = run_folder(spark, "erasure")
    changes = read_input(spark, sf_dir, EMPLOYEE_CHANGES)
    erased = erased_ids(changes).checkpoint(eager=True)
    replace_table(without_erased(read_input(spark, sf_dir, EMPLOYEE_ROWS), erased), f"{folder}/bronze", label="bronze")
    is_delete = normalised_op() == "D"
    others = changes.where(~is_delete).withColumn("_key", employee_key("employee_id"))
    left = others.join(erased, F.col("_key") == F.col("erased"), "left_anti").select(changes.columns)
    replace_table(changes.where(is_delete).unionByName(left), f"{folder}/changes", label="changes")
    return stored_table(spark, f"{folder}/bronze")


def anonymous_staff(rows: DataFrame, secret: str) -> DataFrame:
    """Current employees without personal data, but for people whom rare traits would reveal.

    ``person_token`` is a keyed hash (HMAC with SHA-256) of the id: the same for
    one secret in every run, and not to be worked out without it.  The secret is
    used in the plan only and stored nowhere.
    """
    key = secret.encode().ljust(64, b"\0") if len(secret.encode()) <= 64 else None
    if not secret or key is None:
        raise ValueError("the secret must have 1 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.col("employee_key").cast("string").cast("binary")), 256))
    traits = ["department", "gender", "birth_decade"]
    people = current_employees(rows, ["department", "gender", "date_of_birth", "job_level", "status", "salary"]).select(
        F.sha2(F.concat(outer, digest), 256).alias("person_token"),
        "department",
        "gender",
        (F.floor(F.year(iso_date("date_of_birth")) / 10) * 10).cast("int").alias("birth_decade"),
        "job_level",
        "status",
        (F.round(finite_number_value("salary") / 1000) * 1000).alias("salary"),
    )
    rare = people.groupBy(*traits).agg(F.count("*").alias("people")).where(F.col("people") < MIN_GROUP)
    same = [people[t].eqNullSafe(rare[t]) for t in traits]
    return people.join(rare, same, "left_anti")


def anonymous_staff_export(spark: SparkSession, sf_dir: str, secret: str | None = None) -> DataFrame:
    """Current employees for analysts; without a ``secret`` the tokens hold for this run only."""
    return anonymous_staff(read_input(spark, sf_dir, EMPLOYEE_ROWS), secret or secrets.token_hex(32))


def private_headcounts(spark: SparkSession, sf_dir: str, epsilon: float = 1.0) -> DataFrame:
    """Current employees by department and status, with noise that hides whether anybody is among them.

    Each person counts in one department and status at most, so the whole table keeps
    the privacy that ``epsilon`` stands for; smaller values hide more.  Only the noisy
    table is written.  Reading it again shows the same numbers, since new noise
    for the same people would give them away bit by bit.
    """
    people = current_employees(read_input(spark, sf_dir, EMPLOYEE_ROWS), ["department", "status"]).withColumn("_dkey", name_key("department"))
    departments = department_dimension(spark, sf_dir).select("_dkey", "dept_code")
    counts = join_dimension(people, departments, "_dkey", "inner").groupBy("dept_code", "status").agg(F.count("*").alias("employees"))
    cells = departments.select("dept_code", F.explode(F.array(F.lit("Active"), F.lit("Inactive"))).alias("status"))
    counted = cells.join(counts, ["dept_code", "status"], "left").select("dept_code", "status", F.coalesce("employees", F.lit(0)).alias("employees"))
    published = counted.select("dept_code", "status", noisy_count(F.col("employees"), epsilon).alias("noisy_employees"))
    replace_table(published, path := f"{run_folder(spark, 'private_headcounts')}/published", label="noisy headcounts")
    return stored_table(spark, path)
