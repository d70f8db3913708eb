"""Change-data-capture operators for the employee change feed.

Events carry ``change_id``, ``employee_id``, ``op`` (I/U/D, any case),
``changed_at``, ``received_at``, ``source_system`` and ``after`` (the full
record after the change, NULL for deletes).  An employee's events are
ordered by ``(changed_at, change_id)``; arrival order never matters, so
every operator here gives the same answer for any batching of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.values import utc_hour_start
from lakecheck.operators.sequence import neighbour_within

# Fields of the after record, in record order.
AFTER_FIELDS = (
    "name", "salary", "hire_date", "department", "email", "phone", "address", "city", "state", "zip",
    "country", "manager_id", "status", "termination_date", "gender", "date_of_birth", "job_level",
    "work_location", "employment_type",
)
EVENT_COLUMNS = ("change_id", "employee_id", "op", "changed_at", "received_at", "source_system")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``change_id``; replays are identical copies, so any copy will do."""
    return events.dropDuplicates(["change_id"])


def flatten_after(events: DataFrame, prefix: str = "after_") -> DataFrame:
    """Event columns followed by the after record as ``after_<field>`` string columns."""
    return events.select(*EVENT_COLUMNS, *[F.col(f"after.{f}").alias(f"{prefix}{f}") for f in AFTER_FIELDS])


def normalised_op() -> Column:
    return F.upper(F.col("op"))


def usable_events(events: DataFrame) -> DataFrame:
    """Deduplicated events with an employee id and an upper-cased op."""
    return dedupe_events(events).where(F.col("employee_id").isNotNull()).withColumn("op", normalised_op())


def governing_events(events: DataFrame, fields: Sequence[str] = AFTER_FIELDS) -> DataFrame:
    """Each employee's event with the greatest ``(changed_at, change_id)``, carrying ``fields`` of the after record.

    Replays are copies and cannot change a maximum, so they need no removal of
    their own: the feed is shuffled once, after a partial aggregate.
    """
    after = F.when(F.col("after").isNotNull(), F.struct(*[F.col(f"after.{f}").alias(f) for f in fields])).alias("after")
    packed = F.struct("changed_at", "change_id", normalised_op().alias("op"), after)
    return events.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.max(packed).alias("_e")).select("employee_id", "_e.*")


def final_state(events: DataFrame, as_of: Column | None = None, fields: Sequence[str] = AFTER_FIELDS) -> DataFrame:
    """Each employee's record after its governing event, deleted employees left out.

    With ``as_of``, only events with ``changed_at <= as_of`` count; the filter
    reaches the scan.
    """
    ev = events if as_of is None else events.where(F.col("changed_at") <= as_of)
    return governing_events(ev, fields).where(F.col("op") != "D").select(
        "employee_id",
        *[F.col(f"after.{f}").alias(f) for f in fields],
        "changed_at",
        "change_id",
    )


def history_intervals(events: DataFrame) -> DataFrame:
    """Validity intervals: one version per insert or update, closed by the employee's next event.

    The next event is found with :func:`neighbour_within`, bucketed by the
    hour of ``changed_at``, so a very active employee is not one task.
    """
    ev = usable_events(events).select("employee_id", "change_id", "op", "changed_at", "after")
    seq = neighbour_within(ev, "employee_id", ["changed_at", "change_id"], utc_hour_start("changed_at"), ["changed_at"], "next", "next_")
    versions = seq.where(F.col("op").isin("I", "U"))
    return versions.select(
        "employee_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_changed_at").isNull().alias("is_current"),
        *[F.col(f"after.{f}").alias(f) for f in ("salary", "department", "status", "job_level", "manager_id")],
    )
