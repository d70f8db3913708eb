"""Timesheets against expected-result SQL and made-up careers."""

import datetime as dt
import itertools
import math
import random

import pytest

from lakecheck.operators.segments import best_spans, level_spans
from lakecheck.plans import timesheets
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outside_employment_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = timesheets.timesheets_outside_employment(spark, folder)
    check_against_sql(found, folder, timesheets.OUTSIDE_EMPLOYMENT_SQL)
    assert "odd" in folder or found.count() > 0


def test_months_at_the_edges_of_a_spell(spark):
    # Made up: 1 leaves as April begins and is back as July begins; 2 leaves in the middle of April, twice.
    def at(month, day, hour=0):
        return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)

    events = [
        (1, "1", "I", at(1, 5), ("Active",)),
        (2, "1", "d", at(4, 1), None),
        (3, "1", "U", at(7, 1), ("Active",)),
        (4, " 2", "U", at(4, 15), (" INACTIVE ",)),
        (5, "2", "U", at(5, 15), ("Active",)),
        (6, "2", "D", at(5, 15), None),
        (6, "2", "D", at(5, 15), None),
    ]
    changes = spark.createDataFrame(events, "change_id long, employee_id string, op string, changed_at timestamp, after struct<status: string>")
    sheets = [(10 * person + month, f"{person} ", dt.date(2026, month, 1), 1, 0.5) for person in (1, 2, 3) for month in range(1, 9)]
    sheets = spark.createDataFrame(sheets, "timesheet_id long, employee_id string, month date, absence_days int, overtime_hours double")
    found = {r.timesheet_id: r.not_employed_since for r in timesheets.outside_employment(sheets, changes).collect()}
    assert sorted(found) == [14, 15, 16, 25, 26, 27, 28]
    assert {found[i].astimezone(dt.timezone.utc) for i in (25, 26, 27, 28)} == {at(4, 15)}
    assert timesheets.outside_employment(sheets, changes.limit(0)).count() == 0
    assert timesheets.outside_employment(sheets.limit(0), changes).count() == 0


def _difference(values):
    mean = sum(values) / len(values)
    return sum((x - mean) ** 2 for x in values)


def _best_by_trying_all(periods):
    values = [x for p in periods for x in p]
    usual = sum(map(_difference, periods)) / len(values)
    ways = []
    for size in range(len(periods)):
        for borders in itertools.combinations(range(1, len(periods)), size):
            edges = [0, *borders, len(periods)]
            cost = sum(_difference([x for p in periods[a:b] for x in p]) for a, b in itertools.pairwise(edges)) + size * 3 * math.log(len(values)) * usual
            ways.append((round(cost, 9), size, borders, [(a, b - 1) for a, b in itertools.pairwise(edges)]))
    return min(ways)[-1]


def test_spans_equal_trying_all_ways_to_cut():
    rng = random.Random(8)
    for case in range(60):
        level = [rng.choice([0, 0, 3, 6]) for _ in range(3)]
        periods = [[level[i // 3] + (rng.randrange(3) if case % 4 else 0) for _ in range(rng.randrange(1, 9))] for i in range(rng.randrange(1, 9))]
        columns = [len(p) for p in periods], [sum(p) for p in periods], [sum(x * x for x in p) for p in periods]
        assert best_spans(*columns) == _best_by_trying_all(periods), periods


def test_a_lasting_shift_is_found_in_its_month(spark):
    # Made up: absence doubles in department a from July on; that of b stays.
    rng = random.Random(9)
    rows = [(d, dt.date(2026, m, 1), (4 if d == "a" and m >= 7 else 2) + rng.randrange(-1, 2)) for d in "ab" for m in range(1, 13) for _ in range(50)]
    sheets = spark.createDataFrame([*rows, ("c", dt.date(2026, 3, 1), None)], "dept string, month date, days int")
    found = sorted((r.dept, r["first"].month, r["last"].month, r["values"]) for r in level_spans(sheets, "dept", "month", "days").collect())
    assert found == [("a", 1, 6, 300), ("a", 7, 12, 300), ("b", 1, 12, 600)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_absence_spans_cover_all_months(spark, request, folder):
    rows = timesheets.absence_level_shifts(spark, request.getfixturevalue(folder)).collect()
    by_department = {}
    for r in sorted(rows, key=lambda r: (r.dept_code, r.from_month)):
        assert r.from_month <= r.to_month and r.from_month > by_department.get(r.dept_code, dt.date.min)
        by_department[r.dept_code] = r.to_month
    assert len(by_department) > 30
