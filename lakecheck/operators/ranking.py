"""Ranking within groups without sorting a hot group's rows in one task.

``rank()`` over ``Window.partitionBy(group)`` sends every row of a group to a
single task and sorts it there; one department holding a large share of the
employees then becomes the whole job.  Instead the rank of a value is
``1 + (rows of the group with a greater value)``: a value histogram per group
is built with a partial aggregate (one row per distinct value), the running
count runs over that histogram, and the rank is joined back on
``(group, value)``.  The running count first adds up ranges of values and then
runs within each range, so a group with very many distinct values is spread
over tasks too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts_before(df: DataFrame, group: str, value: str, descending: bool = False, width: float = 1_000.0) -> DataFrame:
    """Rows by ``(group, value)`` as ``_n``, rows of the group that sort before the value as ``_before``, and all as ``_all``.

    ``width`` is the size of a range; results do not depend on it.
    """
    sign = -1 if descending else 1
    place = F.col(value).cast("double") * sign
    limit = F.lit(1e15 * width)
    span = F.floor(F.greatest(F.least(place, limit), -limit) / width)
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", span)
    inside = Window.partitionBy(group, "_range").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("_group").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_span")).agg(F.sum("_n").alias("_rows"))
    ranges = ranges.withColumn("_earlier", F.coalesce(F.sum("_rows").over(across), F.lit(0))).withColumn(
        "_all", F.sum("_rows").over(Window.partitionBy("_group"))
    )
    return (
        counts.withColumn("_within", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_span")))
        .select(group, value, "_n", (F.col("_earlier") + F.col("_within")).alias("_before"), "_all")
    )


def rank_desc_within(df: DataFrame, group: str, value: str, into: str = "rank") -> DataFrame:
    """``rank()`` of ``value`` descending within ``group`` (ties share, gaps follow).

    Rows whose ``value`` is NULL get a NULL rank.
    """
    counts = value_counts_before(df, group, value, descending=True)
    ranks = counts.select(group, value, (F.col("_before") + 1).cast("int").alias(into))
    return df.join(ranks, on=[group, value], how="left")


def top_n_within(df: DataFrame, group: str, order: list, n: int, into: str = "position") -> DataFrame:
    """The first ``n`` rows of each group by ``order``.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(into, F.row_number().over(w)).where(F.col(into) <= n)
