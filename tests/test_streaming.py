"""Streaming jobs over files that land late, in parts, out of order and twice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakecheck.operators.cdc import AFTER_FIELDS
from lakecheck.sources.feed import parse_records
from lakecheck.streaming import jobs

EVENT = (
    "change_id bigint, employee_id string, op string, changed_at timestamp, received_at timestamp, source_system string, after struct<"
    + ", ".join(f"{f}: string" for f in AFTER_FIELDS)
    + ">"
)
LINE = "file_name string, line_no bigint, line string"


def _event(change_id, day, hour=0, received=None):
    at = dt.datetime(2026, 6, day, hour, 30)
    return (change_id, str(change_id % 5), "u", at, received or at + dt.timedelta(seconds=5), "hris", None)


@pytest.fixture
def land(spark, tmp_path):
    """Land one file of rows and run the job over what has landed since, as after a restart."""

    def run(start, schema, rows):
        landing = str(tmp_path / "landing")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = jobs.landing_stream(spark, landing, spark.createDataFrame([], schema).schema)
        jobs.run(start(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
        return str(tmp_path / "out")

    return run


def test_events_of_an_old_file_are_kept_and_replays_dropped(spark, land):
    for rows in ([_event(1, 1), _event(1, 1)], [_event(2, 20), _event(1, 1)], [_event(3, 21)], [_event(4, 5), _event(2, 20), _event(3, 21)]):
        out = land(jobs.write_deduped_changes, EVENT, rows)
    assert sorted(r.change_id for r in jobs.deduped_changes(spark, out).collect()) == [1, 2, 3, 4]


def test_hours_are_published_once_and_with_late_events(spark, land):
    late = dt.datetime(2026, 6, 3, 23, 0)
    for rows in ([_event(1, 1, 4), _event(2, 1, 4)], [_event(1, 1, 4), _event(3, 1, 4, late)], [_event(4, 5)], [_event(5, 20)]):
        out = land(jobs.hourly_change_counts, EVENT, rows)
    closed = jobs.read_batches(spark, os.path.join(out, "closed")).collect()
    assert sorted((r.window_start, r.op, r.events) for r in closed) == [
        (dt.datetime(2026, 6, 1, 4), "U", 3),
        (dt.datetime(2026, 6, 5, 0), "U", 1),
    ]
    assert sum(r.events for r in jobs.hourly_counts_table(spark, out).collect()) == 5


def test_a_raw_file_may_land_in_parts(spark, land):
    # Made-up lines; the header of one file comes last, one line comes twice and one file is unusable.
    lines = [("a.csv", 1, "name,city"), ("a.csv", 2, "x,1"), ("a.csv", 3, "y,2"), ("a.csv", 4, 'bad"'), ("a.csv", 5, "z,3")]
    lines += [("b.csv", 1, "CITY,name"), ("b.csv", 2, "4,w"), ("b.csv", 3, "5,v"), ("c.csv", 1, "q;r"), ("c.csv", 2, "1;2")]
    parts = [[0, 1, 6, 9], [2, 1, 7], [3, 4, 8, 2], [5, 0]]
    for part in parts:
        out = land(jobs.parse_raw_lines, LINE, [lines[i] for i in part])
    whole = parse_records(spark.createDataFrame(lines, LINE))
    for name, expected in zip(("records", "unusable_files", "unbalanced_lines"), whole):
        got = jobs.read_batches(spark, os.path.join(out, name)).select(expected.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())), name


def test_merged_changes_equal_one_merge(spark, land):
    from lakecheck.plans.incremental import current_records

    for day in (9, 3, 7):
        out = land(jobs.upsert_changes, EVENT, [_event(day * 10 + i, day, i) for i in range(5)])
    assert sorted(r.change_id for r in current_records(spark, out).collect()) == [90, 91, 92, 93, 94]


def test_validation_splits_a_batch_without_a_copy_in_memory(spark, land, monkeypatch):
    # Made-up rows; every third one lacks a valid salary.
    fields = "employee_id name salary hire_date department status gender date_of_birth employment_type".split()
    rows = [(str(i), "x", "n/a" if i % 3 == 0 else "10", "2020-02-29", "Sales", "Active", None, None, None) for i in range(12)]
    copies = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: copies.append(df) or df)
    for part in (rows[:5], rows[5:]):
        out = land(jobs.validate_extract_rows, ", ".join(f"{f} string" for f in fields), part)
    silver, quarantine = (jobs.read_batches(spark, os.path.join(out, name)).collect() for name in ("silver", "quarantine"))
    assert sorted(int(r.employee_id) for r in silver) == [i for i in range(12) if i % 3]
    assert sorted((int(r.employee_id), r.failed_rules) for r in quarantine) == [(i, "salary_numeric") for i in range(0, 12, 3)]
    assert not copies


def test_changes_without_a_matching_extract_come_out_once_settled(spark, tmp_path):
    # Made-up careers: 1 is confirmed in other spelling, 2 is shown with an old salary, 3 too late, 4 is still open.
    utc = dt.timezone.utc
    day = lambda n: dt.datetime(2026, 1, 1, 12, tzinfo=utc) + dt.timedelta(days=n)
    after = lambda salary: (salary, "Sales", "Active")
    changes = [[(i, str(i), "u", day(10 + i), day(10 + i), "hris", after("5000")) for i in (1, 2, 3, 2)], [(4, "4", "U", day(190), day(190), "hris", after("1")), (5, "2", "D", day(200), day(200), "hris", None)]]
    rows = [[("1", "5e3", "SALES ", "Active", day(20), day(21)), ("2", "4000", "Sales", "Active", day(20), day(20))], [("3", "5000", "Sales", "Active", day(60), day(60)), ("9", "1", "x", "Active", day(200), day(200))]]
    schemas = "change_id long, employee_id string, op string, changed_at timestamp, received_at timestamp, source_system string, after struct<salary: string, department: string, status: string>", "employee_id string, salary string, department string, status string, extracted_at timestamp, landed_at timestamp"
    out = str(tmp_path / "out")
    for landed in zip(changes, rows, strict=True):
        streams = []
        for name, schema, part in zip(("changes", "rows"), schemas, landed, strict=True):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            streams.append(jobs.landing_stream(spark, str(tmp_path / name), spark.createDataFrame([], schema).schema))
        jobs.run(jobs.report_unconfirmed_changes(*streams, out, str(tmp_path / "checkpoint")))
    assert sorted(r.change_id for r in jobs.unconfirmed_changes(spark, out, F.lit(day(200))).collect()) == [2, 3]
