"""Unbroken spells of a state, from events in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.values import utc_date, utc_hour_start
from lakecheck.operators.sequence import neighbour_within


def spells(events: DataFrame, key: str, at: str, order: str, state: Column) -> DataFrame:
    """Spells in which ``state`` stays the same: (``key``, state, since, until).

    Of events at one instant the greatest ``order`` decides.  ``until`` is the first instant
    of the next spell, null for the last one.  Copies of events change nothing.
    """
    instants = events.groupBy(key, F.col(at).alias("since")).agg(F.max(F.struct(order, state.alias("state"))).alias("last"))
    instants = instants.select(key, "since", F.col("last.state").alias("state"))
    changes = neighbour_within(instants, key, ["since"], utc_hour_start("since"), ["state"], "prev", "prev_")
    changes = changes.where(~F.col("state").eqNullSafe(F.col("prev_state"))).drop("prev_state")
    return neighbour_within(changes, key, ["since"], utc_hour_start("since"), ["since"], "next", "next_").select(
        key, "state", "since", F.col("next_since").alias("until")
    )


def whole_months(spells: DataFrame, last_month: Column) -> DataFrame:
    """Each spell once for every UTC month that lies wholly inside it, up to ``last_month``: adds ``month``."""
    starts = F.trunc(utc_date("since"), "month")
    # A month whose first instant is the spell's own lies inside it.
    first = F.when(F.unix_micros("since") == F.unix_date(starts).cast("bigint") * 86_400_000_000, starts).otherwise(F.add_months(starts, 1))
    last = F.least(last_month, F.add_months(F.trunc(utc_date("until"), "month"), -1))
    inside = spells.withColumn("first", first).withColumn("last", last).where("first <= last")
    return inside.withColumn("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month")))).drop("first", "last")
