"""Previous / next row within a key, with hot keys split into time buckets.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key in one task.
Here each key's rows are cut into buckets that are contiguous in the order
(for example the hour of the event time).  The window runs per
``(key, bucket)``; the first (or last) row of a bucket takes its neighbour
from the bucket summary of the adjacent non-empty bucket, found with a second
window over the much smaller one-row-per-bucket table.  A key that holds a
large share of the rows is thereby spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_within(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    direction: str = "prev",
    prefix: str = "prev_",
) -> DataFrame:
    """Append ``prefix + v`` for each ``v`` in ``values``: the value on the adjacent row of the same key.

    ``order`` must be a total order within the key, and ``bucket`` must be
    non-decreasing along it.  ``direction`` is ``"prev"`` (lag) or ``"next"``
    (lead).  The neighbour columns are NULL on the first / last row of a key.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prev = direction == "prev"
    df = df.withColumn("_bucket", bucket)
    ordered = [F.col(c) for c in order]

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*ordered)
    shift = F.lag if prev else F.lead
    # The first (prev) or last (next) row of its bucket has no neighbour inside it.
    df = df.withColumn("_edge", shift(F.lit(1)).over(in_bucket).isNull())
    for v in values:
        df = df.withColumn(f"{prefix}{v}", shift(v).over(in_bucket))

    # One row per (key, bucket): the bucket's last row (for "prev") or first row (for "next").
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(v).alias(f"_v{j}") for j, v in enumerate(values)],
    )
    summary = df.groupBy(key, "_bucket").agg((F.max(packed) if prev else F.min(packed)).alias("_s"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", shift("_s").over(across).alias("_n"))

    out = df.join(summary, on=[key, "_bucket"], how="left")
    for j, v in enumerate(values):
        out = out.withColumn(f"{prefix}{v}", F.when(F.col("_edge"), F.col(f"_n._v{j}")).otherwise(F.col(f"{prefix}{v}")))
    return out.drop("_bucket", "_edge", "_n")
