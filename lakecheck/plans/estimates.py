"""Estimates: approximate distinct counts, heavy hitters and sampled quality rates.

These trade exactness for bounded state: a HyperLogLog++ sketch per group
instead of a set of ids, and a fixed-size Bernoulli sample instead of a full
validation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.rules import all_pass, strict_rules, where_all_pass
from lakecheck.functions.values import employee_key
from lakecheck.sources.tables import EMPLOYEE_ROWS, read_input

# Relative standard deviation of the distinct-count sketch (about 16 KB per group).
DISTINCT_RSD = 0.01
# Share of rows at which a manager counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
# Rows to examine for a pass rate within 0.01 of the truth with 99% confidence:
# 2.576 * sqrt(0.25 / n) <= 0.01 needs n >= 16,590.
SAMPLE_TARGET_ROWS = 20_000


def approx_distinct_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct employees per department over valid rows (HyperLogLog++)."""
    rows = read_input(spark, sf_dir, EMPLOYEE_ROWS).where(where_all_pass(strict_rules()))
    keyed = rows.select("department", employee_key("employee_id").alias("k")).where(F.col("k").isNotNull())
    return keyed.groupBy("department").agg(F.approx_count_distinct("k", DISTINCT_RSD).alias("distinct_employees"))


def approx_top_managers(spark: SparkSession, sf_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Managers named on at least ``share`` of the valid rows that name a usable manager.

    The per-manager count is a partial aggregate (one row per manager per
    map task), so a manager named on a third of all rows costs no more than
    any other; the total comes from a scalar subquery over the same rows.
    The reported counts are exact, which satisfies any error bound.
    """
    rows = read_input(spark, sf_dir, EMPLOYEE_ROWS).where(where_all_pass(strict_rules()))
    named = rows.select(employee_key("manager_id").alias("manager_key")).where(F.col("manager_key").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("manager_key").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)


def sampled_pass_rate(spark: SparkSession, sf_dir: str, target_rows: int = SAMPLE_TARGET_ROWS, seed: int | None = None) -> DataFrame:
    """Share of rows passing the strict rules, estimated from a Bernoulli sample.

    The sampling fraction aims at ``target_rows`` examined rows; the table's
    row count comes from Parquet metadata, so only the sample is validated.
    """
    rows = read_input(spark, sf_dir, EMPLOYEE_ROWS)
    total = rows.count()
    fraction = 1.0 if total <= target_rows else target_rows / total
    sample = rows if fraction >= 1.0 else rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    ok = all_pass(strict_rules())
    return sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count(F.when(ok, F.lit(1))) / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("pass_rate"),
    )
