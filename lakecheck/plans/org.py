"""Organisation structure: manager links, reporting chains, cycles and department roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.values import employee_key, name_key
from lakecheck.operators.current import current_employees
from lakecheck.operators.hierarchy import ancestor_pairs, find_cycles, resolve_chains
from lakecheck.operators.lookup import checked_broadcast
from lakecheck.plans.workforce import CURRENT_EMPLOYEES_SQL
from lakecheck.sources.tables import DEPARTMENTS, EMPLOYEE_ROWS, read_input

MANAGER_KEY_SQL = (
    "CASE WHEN regexp_full_match(trim(manager_id, ' '), '[0-9]{1,12}') "
    "THEN CAST(trim(manager_id, ' ') AS BIGINT) END"
)

# Current employees with their manager link (NULL unless it names a current employee).
LINKS_SQL = f"""
{CURRENT_EMPLOYEES_SQL},
raw AS (SELECT employee_key, manager_id, {MANAGER_KEY_SQL} AS mk FROM cur),
links AS (
  SELECT raw.employee_key, raw.manager_id, raw.mk,
         CASE WHEN EXISTS (SELECT 1 FROM cur c WHERE c.employee_key = raw.mk) THEN raw.mk END AS manager_key
  FROM raw
)
"""

REPORTING_CHAIN_SQL = f"""
WITH RECURSIVE {LINKS_SQL.strip()},
chain(employee_key, depth, top_key) AS (
  SELECT employee_key, 0, employee_key FROM links WHERE manager_key IS NULL
  UNION ALL
  SELECT l.employee_key, chain.depth + 1, chain.top_key FROM links l JOIN chain ON l.manager_key = chain.employee_key
)
SELECT l.employee_key, l.manager_key, CAST(c.depth AS INTEGER) AS depth, c.top_key, c.employee_key IS NULL AS in_cycle
FROM links l LEFT JOIN chain c ON c.employee_key = l.employee_key
"""

# Nodes that never reach a top node, walked |stuck| steps to find the ones that return to themselves.
MANAGER_CYCLE_SQL = f"""
WITH RECURSIVE {LINKS_SQL.strip()},
chain(employee_key) AS (
  SELECT employee_key FROM links WHERE manager_key IS NULL
  UNION ALL
  SELECT l.employee_key FROM links l JOIN chain ON l.manager_key = chain.employee_key
),
stuck AS (SELECT * FROM links WHERE employee_key NOT IN (SELECT employee_key FROM chain)),
walk(start, node, steps, mn) AS (
  SELECT employee_key, manager_key, 1, employee_key FROM stuck
  UNION ALL
  SELECT w.start, s.manager_key, w.steps + 1, least(w.mn, w.node)
  FROM walk w JOIN stuck s ON s.employee_key = w.node
  WHERE w.node <> w.start AND w.steps < (SELECT count(*) FROM stuck)
),
back AS (SELECT start, min(mn) AS cycle_id, min(steps) AS cycle_length FROM walk WHERE node = start GROUP BY start)
SELECT start AS employee_key, cycle_id, CAST(cycle_length AS INTEGER) AS cycle_length FROM back
"""

SPAN_OF_CONTROL_SQL = f"""
WITH {LINKS_SQL.strip()}
SELECT mk AS manager_key, CAST(count(*) AS BIGINT) AS direct_reports,
       EXISTS (SELECT 1 FROM cur c WHERE c.employee_key = links.mk) AS manager_is_current
FROM links WHERE mk IS NOT NULL AND mk <> employee_key GROUP BY mk
"""

ORPHAN_MANAGER_SQL = f"""
WITH {LINKS_SQL.strip()}
SELECT employee_key, manager_id,
       CASE WHEN mk IS NULL THEN 'unusable' WHEN mk = employee_key THEN 'self'
            WHEN manager_key IS NULL THEN 'not_found' END AS reason
FROM links WHERE manager_id IS NOT NULL AND (mk IS NULL OR mk = employee_key OR manager_key IS NULL)
"""

DEPARTMENT_ROLLUP_SQL = f"""
WITH RECURSIVE {CURRENT_EMPLOYEES_SQL.strip()},
d AS (SELECT dept_code, parent_code, lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) AS k FROM departments),
direct AS (
  SELECT d.dept_code, count(*) AS n FROM cur JOIN d ON lower(regexp_replace(trim(cur.department, ' '), ' +', ' ', 'g')) = d.k
  WHERE cur.status = 'Active' GROUP BY d.dept_code
),
tree(anc, node, depth_from_anc) AS (
  SELECT dept_code, dept_code, 0 FROM d
  UNION ALL
  SELECT tree.anc, d.dept_code, tree.depth_from_anc + 1 FROM tree JOIN d ON d.parent_code = tree.node
),
depths AS (SELECT node AS dept_code, count(*) AS depth FROM tree GROUP BY node)
SELECT d.dept_code, CAST(depths.depth AS INTEGER) AS depth,
       CAST(coalesce(dr.n, 0) AS BIGINT) AS direct_employees,
       CAST(coalesce((SELECT sum(x.n) FROM tree t JOIN direct x ON x.dept_code = t.node WHERE t.anc = d.dept_code), 0) AS BIGINT) AS total_employees
FROM d JOIN depths ON depths.dept_code = d.dept_code LEFT JOIN direct dr ON dr.dept_code = d.dept_code
"""


def manager_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees with ``manager_id`` as written, its key ``mk`` and ``manager_key``.

    ``manager_key`` is ``mk`` when it names a current employee, else NULL.
    A manager named by many employees is a hot join key, whose rows adaptive
    execution splits over tasks.
    """
    cur = current_employees(read_input(spark, sf_dir, EMPLOYEE_ROWS), ["manager_id"])
    # Materialised once, because the join reads it twice.
    raw = cur.select("employee_key", "manager_id", employee_key("manager_id").alias("mk")).checkpoint(eager=True)
    keys = raw.select(F.col("employee_key").alias("_k"), F.lit(True).alias("_is_current"))
    joined = raw.join(keys, F.col("mk") == F.col("_k"), "left")
    return joined.select(
        "employee_key", "manager_id", "mk", F.when(F.col("_is_current"), F.col("mk")).alias("manager_key")
    )


def reporting_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Depth and top manager of every current employee's chain; cycles flagged."""
    links = manager_links(spark, sf_dir)
    chains = resolve_chains(links.select("employee_key", "manager_key"), "employee_key", "manager_key")
    return links.select("employee_key", "manager_key").join(chains, "employee_key").select(
        "employee_key", "manager_key", "depth", F.col("top").alias("top_key"), "in_cycle"
    )


def manager_cycle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees on a cycle of manager links, with the cycle's least key and length."""
    links = manager_links(spark, sf_dir)
    return find_cycles(links.select("employee_key", "manager_key"), "employee_key", "manager_key")


def span_of_control(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Direct reports per manager key named by current employees (self-links excluded)."""
    cur = current_employees(read_input(spark, sf_dir, EMPLOYEE_ROWS), ["manager_id"])
    links = cur.select("employee_key", employee_key("manager_id").alias("manager_key")).checkpoint(eager=True)
    # Counted first, so the join sees one row for each manager.
    reports = links.where("manager_key <> employee_key").groupBy("manager_key").agg(F.count(F.lit(1)).alias("direct_reports"))
    present = links.select(F.col("employee_key").alias("_k"))
    return reports.join(present, F.col("manager_key") == F.col("_k"), "left").select(
        "manager_key", "direct_reports", F.col("_k").isNotNull().alias("manager_is_current")
    )


def orphan_manager_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current employees whose recorded manager is unusable, themselves, or not a current employee."""
    links = manager_links(spark, sf_dir).where(F.col("manager_id").isNotNull())
    reason = (
        F.when(F.col("mk").isNull(), "unusable")
        .when(F.col("mk") == F.col("employee_key"), "self")
        .when(F.col("manager_key").isNull(), "not_found")
    )
    return links.select("employee_key", "manager_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def department_rollup_headcount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active headcount per department, direct and including every sub-department."""
    depts = read_input(spark, sf_dir, DEPARTMENTS)
    cur = current_employees(read_input(spark, sf_dir, EMPLOYEE_ROWS), ["department", "status"]).where(F.col("status") == "Active")
    dims = checked_broadcast(depts.select(name_key("department").alias("_dkey"), "dept_code"))
    direct = cur.select(name_key("department").alias("_dkey")).join(dims, "_dkey").groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("direct_employees")
    )
    pairs = ancestor_pairs(depts.select("dept_code", "parent_code"), "dept_code", "parent_code")
    depth = pairs.groupBy(F.col("node").alias("dept_code")).agg(F.count(F.lit(1)).cast("int").alias("depth"))
    total = (
        pairs.join(direct, pairs["node"] == direct["dept_code"])
        .groupBy(F.col("ancestor").alias("dept_code"))
        .agg(F.sum("direct_employees").alias("total_employees"))
    )
    return (
        depts.select("dept_code")
        .join(depth, "dept_code", "left")
        .join(direct, "dept_code", "left")
        .join(total, "dept_code", "left")
        .select(
            "dept_code",
            "depth",
            F.coalesce("direct_employees", F.lit(0)).cast("bigint").alias("direct_employees"),
            F.coalesce("total_employees", F.lit(0)).cast("bigint").alias("total_employees"),
        )
    )
