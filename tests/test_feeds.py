"""Raw-line parsing checked against a plain Python reading of the same lines."""

import os

import pandas as pd
import pytest

from lakecheck.plans import feeds
from lakecheck.sources.tables import EMPLOYEE_FIELDS
from tests.oracle import assert_same_rows, check_against_sql

BOM = "﻿"


def _split(text):
    out, cur, inq = [], [], False
    for ch in text:
        if ch == '"':
            inq = not inq
        if ch == "," and not inq:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def _unquote(f):
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def _python_model(folder):
    df = pd.read_parquet(os.path.join(folder, "feed_lines.parquet")).drop_duplicates(["file_name", "line_no"])
    heads = {}
    for r in df[df.line_no == 1].itertuples():
        h = (r.line[1:] if r.line.startswith(BOM) else r.line).removesuffix("\r")
        heads[r.file_name] = h.split(",")
    records, malformed = [], []
    for r in df[df.line_no > 1].itertuples():
        names = heads.get(r.file_name)
        lower = [n.lower() for n in names] if names is not None else []
        usable = any(n in EMPLOYEE_FIELDS for n in lower)
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        had_cr = text != r.line
        nq = text.count('"')
        parts = _split(text) if nq % 2 == 0 else None
        reason = None
        if not usable:
            reason = "unusable_header"
        elif text == "":
            reason = "blank"
        elif nq % 2 == 1:
            reason = "unbalanced_quote"
        elif len(parts) < len(names):
            reason = "too_few_fields"
        elif len(parts) > len(names):
            reason = "too_many_fields"
        elif had_cr:
            reason = "carriage_return"
        if reason:
            malformed.append((r.file_name, int(r.line_no), reason))
        if usable and text != "" and nq % 2 == 0:
            vals = [_unquote(p) for p in parts]
            row = [r.file_name, int(r.line_no)]
            for f in EMPLOYEE_FIELDS:
                v = None
                if f in lower:
                    i = lower.index(f)
                    if i < len(vals):
                        v = vals[i] if vals[i] != "" else None
                row.append(v)
            records.append(tuple(row))
    return records, malformed


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_and_malformed_match_python(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    records, malformed = _python_model(folder)
    assert_same_rows(feeds.csv_extract_ingest(spark, folder), (["file_name", "line_no", *EMPLOYEE_FIELDS], records))
    assert_same_rows(feeds.malformed_line_report(spark, folder), (["file_name", "line_no", "reason"], malformed))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_header_drift_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    check_against_sql(feeds.header_drift_report(spark, folder), folder, feeds.HEADER_DRIFT_SQL)


def test_quoted_fields(spark):
    from lakecheck.sources.feed import parse_records

    # Made-up lines for the test: a quoted comma, an escaped quote, a short row and a bad quote.
    rows = [
        ("f.csv", 1, "employee_id,name,salary"),
        ("f.csv", 2, '7,"Doe, Jane","1,000"'),
        ("f.csv", 3, '8,"Say ""hi""",'),
        ("f.csv", 4, "9"),
        ("f.csv", 5, '10,"broken,5'),
        ("g.csv", 1, "a;b;c"),
        ("g.csv", 2, "1;2;3"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    rec, bad_files, bad_lines = parse_records(lines)
    got = {r["line_no"]: (r["employee_id"], r["name"], r["salary"]) for r in rec.collect()}
    assert got == {2: ("7", "Doe, Jane", "1,000"), 3: ("8", 'Say "hi"', None), 4: ("9", None, None)}
    assert [r["file_name"] for r in bad_files.collect()] == ["g.csv"]
    assert [r["line_no"] for r in bad_lines.collect()] == [5]


def test_quoted_line_separators_are_data(spark):
    from lakecheck.sources.feed import parse_records

    # Made-up values with characters that some readers take for line breaks.
    values = ["a\u0085b", "a\u2028b", "a\x0bb", "a\rb", ' "" ']
    rows = [("f.csv", 1, "name,city\r"), *(("f.csv", i + 2, f'"{v}",x\r') for i, v in enumerate(values))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    for _ in range(5):
        got = parse_records(lines)[0].orderBy("line_no").collect()
        assert [(r["name"], r["city"]) for r in got] == [(v.replace('""', '"'), "x") for v in values]


def test_a_large_extract_is_read_by_several_tasks(spark, tmp_path):
    from lakecheck.sources.extracts import read_extracts_as_text

    folder = tmp_path / "source_file=a.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("employee_id,name\n" + "".join(f'{i},"Doe, {i}"\n' for i in range(200_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    try:
        rows = read_extracts_as_text(spark, str(tmp_path), ["employee_id", "name"])
        assert rows.rdd.getNumPartitions() > 4
        assert rows.count() == 200_000 and rows.where("name = concat('Doe, ', employee_id)").count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
