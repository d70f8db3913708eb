"""Gold aggregates: grouped means, exact decimal means and row counts.

Every aggregate here is algebraic (sum / count / min / max), so Spark runs a
partial aggregate before the shuffle and a hot group costs one row per map
task, not one task holding the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.values import decimal_value, finite_number_value, number_value
from lakecheck.operators.ranking import value_counts_before


def group_avg(df: DataFrame, by: str | Sequence[str], value: str = "salary", alias: str = "avg_salary") -> DataFrame:
    """Mean of the numeric reading of ``value`` per group (NaN/Infinity propagate)."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.avg(number_value(value)).alias(alias))


def group_avg_decimal(df: DataFrame, by: str, value: str = "salary", alias: str = "avg_salary") -> DataFrame:
    """Mean computed from an exact two-place decimal sum, independent of summation order.

    Values are rounded half away from zero to two places; NaN and the
    infinities have no decimal value and are left out of sum and count.
    """
    d = decimal_value(value, 2)
    agg = df.groupBy(by).agg(F.sum(d).alias("_s"), F.count(d).alias("_n"))
    avg = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n").cast("double"))
    return agg.select(by, avg.alias(alias))


def finite_salary_stats(df: DataFrame, by: str | Sequence[str], value: str = "salary") -> DataFrame:
    """Count of rows plus min/max/mean/sample stddev over finite numeric values per group."""
    keys = [by] if isinstance(by, str) else list(by)
    v = finite_number_value(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("employees"),
        F.min(v).alias("min_salary"),
        F.max(v).alias("max_salary"),
        F.avg(v).alias("mean_salary"),
        F.stddev_samp(v).alias("stddev_salary"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One-row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct key values (NULL is a value); never collected."""
    return df.select(key).distinct()


def exact_median(df: DataFrame, by: str, value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    The values at the middle rank(s) are picked from a running count over the
    distinct values (:func:`lakecheck.operators.ranking.value_counts_before`),
    which neither holds nor sorts a group in one task.
    """
    counts = value_counts_before(df, by, value)
    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1

    def at(rank):
        return F.max(F.when((F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_n")), F.col(value)))

    return counts.groupBy(by).agg(((at(lower) + at(upper)) / 2).alias(alias))
