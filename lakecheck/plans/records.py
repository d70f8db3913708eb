"""One truth about each employee: best records, contradictions between sources, misfiled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.values import email_key, employee_key, number_value, trim_spaces
from lakecheck.operators.cdc import AFTER_FIELDS, normalised_op
from lakecheck.operators.contract import field_failures, load_contract
from lakecheck.operators.validate import strict_valid
from lakecheck.plans.contract_queries import CHECKED_VALUES_SQL
from lakecheck.plans.quality import STRICT_VALID_SQL
from lakecheck.sources.runs import replace_table, stored_table
from lakecheck.sources.tables import EMPLOYEE_CHANGES, EMPLOYEE_ROWS, FIELD_RULES, read_input, run_folder

# Fields in which an extract row and the change feed are compared.
COMPARED_FIELDS = ("salary", "department", "status", "job_level", "manager_id")

_KEY_SQL = "CASE WHEN regexp_full_match(trim({v}, ' '), '[0-9]{{1,12}}') THEN CAST(trim({v}, ' ') AS BIGINT) END"
_EMAIL_SQL = "nullif(regexp_replace(lower(trim(email, ' ')), '^mailto:', ''), '')"
_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({v}, ' '), '[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') "
    "THEN TRY_CAST(trim({v}, ' ') AS DOUBLE) END"
)

GOLDEN_RECORD_SQL = f"""
WITH o AS (
  SELECT {_KEY_SQL.format(v="employee_id")} AS k, extracted_at AS seen_at, 0 AS feed, 0::BIGINT AS change_id, source_file, line_no, false AS gone,
         {", ".join(AFTER_FIELDS)} FROM employee_rows
  UNION ALL
  SELECT {_KEY_SQL.format(v="employee_id")}, changed_at, 1, change_id, '', 0, upper(op) = 'D',
         {", ".join(f"CASE WHEN upper(op) <> 'D' THEN after.{f} END" for f in AFTER_FIELDS)} FROM employee_changes
),
employee_observations AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seen_at DESC, feed DESC, change_id DESC, source_file DESC, line_no DESC) AS n
      FROM o WHERE k IS NOT NULL),
present AS (SELECT k FROM employee_observations WHERE n = 1 AND NOT gone),
{CHECKED_VALUES_SQL.strip().replace("* FROM employee_rows", "NULL AS employee_id, * EXCLUDE (source_file, line_no), k::VARCHAR AS source_file, n AS line_no FROM employee_observations")},
good AS (
  SELECT source_file::BIGINT AS k, line_no AS n, field_name, any_value(value) AS value
  FROM (SELECT j.source_file, j.line_no, j.field_name, j.value, x.failed FROM j JOIN x USING (rid, field_name)) GROUP BY ALL
  HAVING NOT bool_or(failed) AND any_value(value) IS NOT NULL AND trim(any_value(value), ' ') <> ''
),
best AS (SELECT k, field_name, arg_min(value, n) AS value FROM good GROUP BY k, field_name)
SELECT present.k AS employee_key, {", ".join(f"max(value) FILTER (field_name = '{f}') AS {f}" for f in AFTER_FIELDS)}
FROM present LEFT JOIN best USING (k) GROUP BY present.k
"""

RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (source_file, line_no) *, {_KEY_SQL.format(v="employee_id")} AS k FROM employee_rows
  WHERE {STRICT_VALID_SQL} AND {_KEY_SQL.format(v="employee_id")} IS NOT NULL
),
e AS (SELECT DISTINCT ON (change_id) *, {_KEY_SQL.format(v="employee_id")} AS k FROM employee_changes),
g AS (
  SELECT r.*, e.change_id, upper(e.op) AS op, e.after,
         row_number() OVER (PARTITION BY r.source_file, r.line_no ORDER BY e.changed_at DESC, e.change_id DESC) AS n
  FROM r JOIN e ON e.k = r.k AND e.changed_at <= r.extracted_at
),
c AS (
  SELECT source_file, line_no, 'employee_id' AS field_name, employee_id AS extract_value, NULL AS feed_value, change_id, true AS differs
  FROM g WHERE n = 1 AND op = 'D'
  {" ".join(f"UNION ALL SELECT source_file, line_no, '{f}', {f}, after.{f}, change_id, NULL FROM g WHERE n = 1 AND op <> 'D'" for f in COMPARED_FIELDS)}
)
SELECT source_file, line_no, field_name, extract_value, feed_value, change_id FROM c
WHERE coalesce(differs, CASE
  WHEN extract_value IS NULL OR feed_value IS NULL THEN extract_value IS DISTINCT FROM feed_value
  WHEN {_NUMBER_SQL.format(v="extract_value")} IS NOT NULL AND {_NUMBER_SQL.format(v="feed_value")} IS NOT NULL
    THEN {_NUMBER_SQL.format(v="extract_value")} <> {_NUMBER_SQL.format(v="feed_value")}
  ELSE lower(trim(extract_value, ' ')) <> lower(trim(feed_value, ' ')) END)
"""

MISFILED_ROWS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, {_KEY_SQL.format(v="employee_id")} AS k, {_EMAIL_SQL} AS mail FROM employee_rows
),
u AS (SELECT * FROM r WHERE k IS NOT NULL AND mail IS NOT NULL)
SELECT source_file, line_no, k AS employee_key,
       (SELECT min(o.k) FROM u o WHERE o.mail = u.mail AND o.k <> u.k) AS likely_key
FROM u WHERE (SELECT count(*) FROM u o WHERE o.mail = u.mail AND o.k = u.k) = 1
  AND (SELECT count(*) FROM u o WHERE o.mail = u.mail AND o.k <> u.k) >= 2
  AND (SELECT count(DISTINCT o.k) FROM u o WHERE o.mail = u.mail AND o.k <> u.k) = 1
"""


def golden_records(rows: DataFrame, changes: DataFrame, field_rules: DataFrame) -> DataFrame:
    """One record per employee: each field's newest value that is filled and keeps the column contract.

    Extract rows and change events are observations of an employee in time.  An
    employee whose newest observation is a delete is left out.  Everything is one
    aggregate of maxima, so repeats and arrival order change nothing and a much
    observed employee is reduced before the shuffle.
    """
    rules = {r.field_name: r for r in load_contract(field_rules)}

    def trusted(field: str, value: Column) -> Column:
        ok = value.isNotNull() & (trim_spaces(value) != "")
        if field in rules:
            for _, failed in field_failures(rules[field], value):
                ok &= ~failed
        return F.when(ok, value).alias(field)

    def observed(df: DataFrame, when: Column, value) -> DataFrame:
        return df.select(
            employee_key("employee_id").alias("employee_key"), when.alias("seen"), *[trusted(f, value(f)) for f in AFTER_FIELDS]
        ).where("employee_key is not null")

    nothing = F.lit(0).cast("bigint")
    from_rows = observed(
        rows,
        F.struct(F.col("extracted_at").alias("at"), F.lit(0).alias("feed"), nothing.alias("change_id"), "source_file", "line_no", F.lit(False).alias("gone")),
        F.col,
    )
    gone = normalised_op() == "D"
    from_changes = observed(
        changes,
        F.struct(F.col("changed_at").alias("at"), F.lit(1).alias("feed"), "change_id", F.lit("").alias("source_file"), nothing.alias("line_no"), gone.alias("gone")),
        lambda f: F.when(~gone, F.col(f"after.{f}")),
    )
    newest = from_rows.unionByName(from_changes).groupBy("employee_key").agg(
        F.max("seen").alias("last"),
        *[F.max(F.when(F.col(f).isNotNull(), F.struct("seen", F.col(f).alias("value")))).alias(f) for f in AFTER_FIELDS],
    )
    return newest.where(~F.col("last.gone")).select("employee_key", *[F.col(f"{f}.value").alias(f) for f in AFTER_FIELDS])


def golden_employee_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best record of every employee, stored as a table that replaces the earlier one."""
    best = golden_records(*(read_input(spark, sf_dir, t) for t in (EMPLOYEE_ROWS, EMPLOYEE_CHANGES, FIELD_RULES)))
    root = f"{run_folder(spark, 'golden_record')}/records"
    replace_table(best, root, label="golden records")
    return stored_table(spark, root)


def _differs(one: Column, two: Column) -> Column:
    numbers = number_value(one).isNotNull() & number_value(two).isNotNull()
    text = F.lower(trim_spaces(one)) != F.lower(trim_spaces(two))
    return F.when(one.isNull() | two.isNull(), ~one.eqNullSafe(two)).when(numbers, number_value(one) != number_value(two)).otherwise(text)


def extract_feed_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fields in which valid extract rows contradict the change feed as it stood when their file was cut."""
    rows = strict_valid(read_input(spark, sf_dir, EMPLOYEE_ROWS)).dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", "extracted_at", "employee_id", employee_key("employee_id").alias("k"), *COMPARED_FIELDS
    ).where("k is not null")
    event = F.struct("changed_at", "change_id", normalised_op().alias("op"), *[F.col(f"after.{f}").alias(f) for f in COMPARED_FIELDS])
    events = read_input(spark, sf_dir, EMPLOYEE_CHANGES).select(employee_key("employee_id").alias("k"), event.alias("event")).where("k is not null")
    # The instants at which some extract of the employee was cut are few, so each is governed once.
    cuts = rows.select("k", "extracted_at").distinct()
    governing = (
        cuts.join(events, "k")
        .where(F.col("event.changed_at") <= F.col("extracted_at"))
        .groupBy("k", "extracted_at")
        .agg(F.max("event").alias("event"))
    )
    compared = F.array(
        F.when(
            F.col("event.op") == "D",
            F.struct(F.lit("employee_id").alias("field_name"), F.col("employee_id").alias("extract_value"), F.lit(None).cast("string").alias("feed_value")),
        ),
        *[
            F.when(
                (F.col("event.op") != "D") & _differs(F.col(f), F.col(f"event.{f}")),
                F.struct(F.lit(f).alias("field_name"), F.col(f).alias("extract_value"), F.col(f"event.{f}").alias("feed_value")),
            )
            for f in COMPARED_FIELDS
        ],
    )
    return rows.join(governing, ["k", "extracted_at"]).select(
        "source_file", "line_no", F.inline(F.array_compact(compared)), F.col("event.change_id").alias("change_id")
    )


def misfiled_row_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows filed under an id that never else has their email, while the email clearly belongs to one other id."""
    rows = (
        read_input(spark, sf_dir, EMPLOYEE_ROWS)
        .select("source_file", "line_no", employee_key("employee_id").alias("employee_key"), email_key("email").alias("mail"))
        .dropDuplicates(["source_file", "line_no"])
        .where("employee_key is not null and mail is not null")
    )
    # A misfiled row is the only one with its id and email, so the pair's summary holds the row itself.
    pairs = rows.groupBy("mail", "employee_key").agg(F.count("*").alias("n"), F.min(F.struct("source_file", "line_no")).alias("line"))
    mails = pairs.groupBy("mail").agg(
        F.count("*").alias("ids"), F.min(F.struct("n", "employee_key", "line")).alias("rare"), F.max(F.struct("n", "employee_key")).alias("usual")
    )
    return mails.where("ids = 2 and rare.n = 1 and usual.n >= 2").select(
        "rare.line.source_file", "rare.line.line_no", "rare.employee_key", F.col("usual.employee_key").alias("likely_key")
    )
