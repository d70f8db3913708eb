"""Monthly averages and their corrections against expected-result SQL, and what a run rewrites."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakecheck.plans import corrections
from lakecheck.sources.tables import EMPLOYEE_ROWS, read_input
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrections_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    check_against_sql(corrections.gold_late_row_correction(spark, folder), folder, corrections.LATE_CORRECTIONS_SQL)


def test_only_touched_months_are_rewritten(spark, sf001, tmp_path):
    rows = read_input(spark, sf001, EMPLOYEE_ROWS)
    path = str(tmp_path / "months")
    files = lambda: {os.path.relpath(f, path) for f in glob.glob(f"{path}/month=*/*.parquet")}
    late = F.date_trunc("month", "landed_at") > F.date_trunc("month", "extracted_at")
    corrections.publish_months(rows, path)
    published = files()
    assert corrections.correct_months(rows.where(~late), path) == 0 and files() == published
    march = late & (F.month("extracted_at") == 3)
    assert corrections.correct_months(rows.where(~late | march), path) == 1
    assert {f.split("/")[0] for f in files() ^ published} == {"month=2026-03-01"}
    corrections.correct_months(rows, path)
    corrected = files()
    assert corrections.correct_months(rows, path) == 0 and files() == corrected
    # Corrected in two steps or in one: the same.
    corrections.publish_months(rows, other := str(tmp_path / "other"))
    corrections.correct_months(rows, other)
    one, two = (sorted(map(str, corrections.corrections(corrections.stored_months(spark, p)).select("month", "department", "late_rows").collect())) for p in (path, other))
    assert one == two and one
