"""Structured Streaming jobs over landed extract rows, raw lines and change events.

Each job reads a folder where files land, keeps its progress in a checkpoint
folder and can be stopped and restarted at any time: the file source
remembers which files it has processed, stateful operators keep their state
in the checkpoint, and sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that rewrites the same folder when a micro-batch id
is replayed.

``run`` drives a job with ``availableNow`` (process what has landed, in
micro-batches, then stop), which is how a scheduled job or a test runs it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lakecheck.functions.rules import failed_names, strict_rules, where_all_pass
from lakecheck.functions.values import employee_key, number_value, trim_spaces, utc_date, utc_hour_start
from lakecheck.operators.cdc import dedupe_events, normalised_op
from lakecheck.operators.validate import parse_date_append, parse_date_in_place
from lakecheck.plans.incremental import apply_change_batch
from lakecheck.sources.feed import distinct_lines, parse_records
from lakecheck.sources.tables import write_table

# How late an event may arrive and still be counted before its hour is published.
CHANGE_LATENESS_HOURS = 72

# Changes and extract rows that arrive later than this are ignored when both are held against each other.
ARRIVAL_DAYS = 15
# An extract confirms a change up to this long after it.
CONFIRMED_WITHIN_DAYS = 40
# A change counts as unconfirmed once extracts cut this long after it are there.
SETTLED_AFTER_DAYS = 60
CONFIRMED_FIELDS = ("salary", "department", "status")


def landing_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in a folder, read as a stream of a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_writer(root: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
    """foreachBatch body writing each named output to ``<root>/<name>/batch_id=<id>``.

    A replayed micro-batch rewrites its own folders, so outputs hold each
    input row once however often a batch is retried.  Each output reads the
    landed files itself: that takes less time than a copy of all rows in memory.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in build(batch).items():
            write_table(df, os.path.join(root, name, f"batch_id={batch_id}"), label=f"{name} batch {batch_id}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Union of the per-batch folders written by a foreachBatch job, without the batch id."""
    return spark.read.parquet(path).drop("batch_id")


# --- extract rows ---------------------------------------------------------------------------


def ingest_extract_rows(rows: DataFrame, bronze: str, checkpoint: str) -> StreamingQuery:
    """Append every landed extract row to Bronze, unchanged (exactly-once file sink)."""
    return (
        rows.writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def validate_extract_rows(rows: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Append valid rows to ``<root>/silver`` and invalid rows with reasons to ``<root>/quarantine``."""

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        flagged = batch.withColumn("_failed", failed_names(strict_rules()))
        silver = parse_date_append(
            parse_date_in_place(flagged.where(F.col("_failed") == "").drop("_failed"), "hire_date"),
            "date_of_birth",
            "date_of_birth_parsed",
        )
        quarantine = flagged.where(F.col("_failed") != "").withColumnRenamed("_failed", "failed_rules")
        return {"silver": silver, "quarantine": quarantine}

    return (
        rows.writeStream.foreachBatch(_batch_writer(root, build))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def running_gold(rows: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep per-department valid-row counts and salary sums in streaming state; publish Gold each batch.

    The state holds one small row per department.  After each micro-batch
    the complete Gold is written to ``<root>/gold/batch_id=<id>``; the
    latest batch folder is the current Gold.
    """
    valid = rows.where(where_all_pass(strict_rules()))
    agg = valid.groupBy("department").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.sum(number_value("salary")).alias("_sum")
    )

    def build(batch: DataFrame) -> dict[str, DataFrame]:
        gold = batch.select("department", "valid_rows", (F.col("_sum") / F.col("valid_rows")).alias("avg_salary"))
        return {"gold": gold}

    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_batch_writer(root, build))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest ``batch_id`` folder below ``path``."""
    df = spark.read.parquet(path)
    top = df.select(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == top).drop("batch_id")


# --- raw lines ----------------------------------------------------------------------------------


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote to a per-batch folder."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


_LINE = "file_name string, line_no bigint, line string"


def parse_raw_lines(lines: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Parse extract files while their lines land: records, unusable files and unbalanced lines.

    A file may land in parts, in any order and with repeats.  Lines are kept in
    ``<root>/lines``; a line becomes a record in the batch in which both it and
    its file's header are there, and a line that landed before is left out.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = os.path.join(root, "lines")
        before = _earlier(spark, kept, batch_id, _LINE)
        files = batch.select("file_name").distinct()
        known = before.join(files, "file_name", "left_semi")
        new = distinct_lines(batch.select("file_name", "line_no", "line")).join(
            known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"
        )
        write_table(new, os.path.join(kept, f"batch_id={batch_id}"), label=f"lines batch {batch_id}")
        new = spark.read.schema(_LINE).parquet(os.path.join(kept, f"batch_id={batch_id}"))
        headers = new.where("line_no = 1")
        # Lines that waited for a header of this batch, and new lines of files whose header came before.
        waited = known.join(headers.select("file_name"), "file_name", "left_semi")
        older_headers = known.where("line_no = 1").join(new.select("file_name"), "file_name", "left_semi")
        records, bad_files, bad_lines = parse_records(new.unionByName(waited).unionByName(older_headers))
        outputs = {
            "records": records,
            "unusable_files": bad_files.join(headers.select("file_name"), "file_name", "left_semi"),
            "unbalanced_lines": bad_lines,
        }
        for name, df in outputs.items():
            write_table(df, os.path.join(root, name, f"batch_id={batch_id}"), label=f"{name} batch {batch_id}")

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# --- change events --------------------------------------------------------------------------------


def _first_seen(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Events of the batch whose ``change_id`` no earlier batch has written to ``path``.

    Replays are copies and share ``changed_at``, so only the written events of
    the days in the batch are looked at, however late a replay comes.
    """
    events = dedupe_events(batch).withColumn("changed_on", utc_date("changed_at").cast("string"))
    days = [r.changed_on for r in events.select("changed_on").distinct().collect()]
    seen = _earlier(batch.sparkSession, path, batch_id, "change_id bigint, changed_on string")
    seen = seen.where(F.col("changed_on").cast("string").isin(days)).select("change_id")
    return events.join(seen, "change_id", "left_anti")


def _write_first_seen(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write the first-seen events of a micro-batch by day and return them; a repeated batch rewrites its own folder."""
    folder = os.path.join(path, f"batch_id={batch_id}")
    _first_seen(batch, batch_id, path).write.mode("overwrite").partitionBy("changed_on").parquet(folder)
    schema = batch.schema.add("changed_on", "string")
    return batch.sparkSession.read.schema(schema).parquet(folder).drop("changed_on")


def write_deduped_changes(events: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the first copy of each change event to ``path``; a replay is recognised at any age."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_first_seen(batch, batch_id, path)

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def deduped_changes(spark: SparkSession, path: str) -> DataFrame:
    """Events written by :func:`write_deduped_changes`."""
    return spark.read.parquet(path).drop("batch_id", "changed_on")


def upsert_changes(events: DataFrame, state_root: str, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch into the current-state table; late older events never win, and a repeated batch changes nothing."""

    def merge(batch: DataFrame, _: int) -> None:
        apply_change_batch(batch.sparkSession, state_root, batch)

    return events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


_COUNTS = "window_start timestamp, op string, events bigint, received_until timestamp"


def hourly_change_counts(events: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Count change events per hour of ``changed_at`` and op, and publish each hour once it is complete.

    First-seen events are counted per micro-batch in ``<root>/partials``.  Once
    events received CHANGE_LATENESS_HOURS after the end of an hour are there,
    that hour's counts are published in ``<root>/closed``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _write_first_seen(batch, batch_id, os.path.join(root, "events"))
        until = batch.agg(F.max("received_at")).first()[0]
        partials = os.path.join(root, "partials")
        counts = new.groupBy(utc_hour_start("changed_at").alias("window_start"), F.upper("op").alias("op")).agg(
            F.count(F.lit(1)).alias("events")
        )
        write_table(counts.withColumn("received_until", F.lit(until).cast("timestamp")), os.path.join(partials, f"batch_id={batch_id}"))
        before = _earlier(spark, partials, batch_id, _COUNTS)
        reached = before.agg(F.max("received_until")).first()[0]
        complete = F.col("window_start") + F.expr(f"INTERVAL {CHANGE_LATENESS_HOURS + 1} HOURS")
        closed = complete <= F.greatest(F.lit(until).cast("timestamp"), F.lit(reached).cast("timestamp"))
        if reached is not None:
            closed &= complete > F.lit(reached)
        rows = _earlier(spark, partials, batch_id + 1, _COUNTS).where(closed)
        write_table(_summed(rows), os.path.join(root, "closed", f"batch_id={batch_id}"), label=f"closed hours of batch {batch_id}")

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "op").agg(F.sum("events").cast("bigint").alias("events"))


def hourly_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all hours so far, complete or not, with every event that has arrived."""
    return _summed(read_batches(spark, os.path.join(root, "partials")))


# --- changes against extracts -----------------------------------------------------------------------


def _as_shown(value: Column) -> Column:
    """One text for all spellings of a value: numbers by value, others trimmed and in lower case, a null as such."""
    number = F.concat(F.lit("n"), (number_value(value) + F.lit(0.0)).cast("string"))
    return F.coalesce(number, F.concat(F.lit("t"), F.lower(trim_spaces(value))), F.lit(""))


def report_unconfirmed_changes(changes: DataFrame, rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append to ``path`` each change that no extract row shows within CONFIRMED_WITHIN_DAYS.

    Both streams keep rows only as long as a partner may still arrive: a change is
    settled once both watermarks have passed its last day, and comes out then if nothing has matched it.
    """
    in_time = lambda arrived, happened: F.col(arrived) <= F.col(happened) + F.expr(f"INTERVAL {ARRIVAL_DAYS} DAYS")
    made = (
        changes.where(in_time("received_at", "changed_at") & normalised_op().isin("I", "U"))
        .select("change_id", employee_key("employee_id").alias("employee_key"), "changed_at", "source_system", *[_as_shown(F.col(f"after.{f}")).alias(f) for f in CONFIRMED_FIELDS])
        .where("employee_key is not null")
        .withWatermark("changed_at", f"{ARRIVAL_DAYS} days")
    )
    shown = (
        rows.where(in_time("landed_at", "extracted_at"))
        .select(employee_key("employee_id").alias("row_key"), "extracted_at", *[_as_shown(F.col(f)).alias(f"row_{f}") for f in CONFIRMED_FIELDS])
        .where("row_key is not null")
        .withWatermark("extracted_at", f"{ARRIVAL_DAYS} days")
    )
    alike = (F.col("employee_key") == F.col("row_key")) & (F.col("extracted_at") >= F.col("changed_at"))
    alike &= F.col("extracted_at") <= F.col("changed_at") + F.expr(f"INTERVAL {CONFIRMED_WITHIN_DAYS} DAYS")
    for field in CONFIRMED_FIELDS:
        alike &= F.col(field) == F.col(f"row_{field}")
    unmatched = made.join(shown, alike, "left_outer").where("row_key is null").select("change_id", "employee_key", "changed_at", "source_system")
    return (
        unmatched.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    )


def unconfirmed_changes(spark: SparkSession, path: str, latest_extract: Column) -> DataFrame:
    """Reported changes made SETTLED_AFTER_DAYS or more before the latest extract, replayed ones once."""
    settled = F.col("changed_at") <= latest_extract - F.expr(f"INTERVAL {SETTLED_AFTER_DAYS} DAYS")
    return spark.read.parquet(path).where(settled).dropDuplicates(["change_id"])
