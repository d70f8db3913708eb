"""Rules, quarantine semantics and plan properties on rows built by the tests."""

import pytest
from pyspark.sql import functions as F

from lakecheck.functions.rules import all_pass, basic_rules, strict_rules
from lakecheck.functions.values import employee_key, integer_value, iso_date, number_value
from lakecheck.operators.validate import (
    basic_silver,
    quarantine_by_key,
    quarantine_by_row,
    quarantine_losses,
    strict_silver,
    strict_valid,
)
from lakecheck.sources.tables import EMPLOYEE_FIELDS, read_input

# For each rule: its column, values that pass and values that fail.
RULE_VALUES = {
    "name_not_null": ("name", ["Li", "", " ", "null", "Ō'Neil <b>"], [None]),
    "salary_numeric": ("salary", ["0", " 41.5 ", "-7", "+3.", ".5", "2E4", "NaN", "-1e-3"], [None, "", "4 1", "12k", "1,5", "nan", "5\n", "٣"]),
    "hire_date_valid": ("hire_date", ["2000-02-29", "0001-01-01", "2999-12-31"], [None, "", "1900-02-29", "2020-13-01", "2020-00-10", "20-01-01", "2020-01-01\n", "2020/01/01"]),
    "department_not_null": ("department", ["Tax", "", "TBD"], [None]),
    "status_allowed": ("status", ["Active", "Inactive"], [None, "", "active", "Active ", "On leave"]),
    "gender_allowed": ("gender", [None, "Male", "Female", "Other"], ["", "F", "male", "Other\t"]),
    "birth_date_valid": ("date_of_birth", [None, "1969-12-31", "2030-06-30"], ["", "1969-12-32", "69-12-31", " 1969-12-31"]),
    "employment_type_allowed": ("employment_type", [None, "Full-Time", "Part-Time", "Contract"], ["", "Full Time", "contract", "Intern"]),
}
BASIC = ("name_not_null", "salary_numeric", "hire_date_valid")


def _record(**changes):
    """A row in which every rule's column holds the last value that passes."""
    return {f: f"{f} text" for f in EMPLOYEE_FIELDS} | {column: passing[-1] for column, passing, _ in RULE_VALUES.values()} | changes


def _frame(spark, rows):
    schema = ", ".join(f"{f} string" for f in EMPLOYEE_FIELDS)
    return spark.createDataFrame([tuple(r[f] for f in EMPLOYEE_FIELDS) for r in rows], schema)


@pytest.fixture(scope="module")
def cases(spark):
    """(frame, failing rules by id): single values, pairs of defects and a row that breaks every rule."""
    rows, broken = [], {}

    def add(failing, **changes):
        key = f"case-{len(rows)}"
        rows.append(_record(employee_id=key, **changes))
        broken[key] = failing

    for rule, (column, passing, failing) in RULE_VALUES.items():
        for value in passing:
            add([], **{column: value})
        for value in failing:
            add([rule], **{column: value})
    order = list(RULE_VALUES)
    for one, two in zip(order, order[3:] + order[:3]):
        add(sorted((one, two), key=order.index), **{RULE_VALUES[r][0]: RULE_VALUES[r][2][-1] for r in (one, two)})
    add(order, **{column: failing[0] for column, _, failing in RULE_VALUES.values()})
    return _frame(spark, rows), broken


def test_every_broken_rule_is_named_in_order(cases):
    frame, broken = cases
    got = {r["employee_id"]: r["failed_rules"].split(",") for r in quarantine_by_row(frame).collect()}
    assert got == {key: rules for key, rules in broken.items() if rules}


def test_silver_holds_the_rows_that_break_no_rule(cases):
    frame, broken = cases
    strict, basic = strict_silver(frame), basic_silver(frame)
    assert {r["employee_id"] for r in strict.collect()} == {k for k, rules in broken.items() if not rules}
    assert {r["employee_id"] for r in basic.collect()} == {k for k, rules in broken.items() if not set(rules) & set(BASIC)}
    assert strict.columns == [*EMPLOYEE_FIELDS, "date_of_birth_parsed"] and basic.columns == list(EMPLOYEE_FIELDS)
    assert dict(strict.dtypes)["hire_date"] == dict(basic.dtypes)["hire_date"] == "date"


def test_a_hot_id_is_split_over_tasks(spark):
    # One id on half of the rows; both sides are too large to broadcast at this setting.
    def rows(n, valid):
        key = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
        return spark.range(0, n, 1, 8).select(key.alias("employee_id"), F.repeat(F.lit("x"), 200).alias("name"), F.lit(valid).alias("ok"))

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        valid = spark.range(0, 400, 1, 8).select((F.col("id") * 1_000 + 1).cast("string").alias("employee_id"))
        found = quarantine_by_key(rows(200_000, False), valid)
        assert len(found.collect()) == 200_000 - 200
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


# Key quarantine cases: (id, valid?) -> expected ids of the key quarantine.
KEY_CASES = [
    ([("1", True), ("2", False)], ["2"]),
    ([("1", True), ("1", False)], []),
    ([("1", True), ("1", True)], []),
    ([("1", True), ("2", False), ("2", False)], ["2", "2"]),
    ([("1", True), (None, False)], []),
    ([(None, True), ("2", False)], []),
    ([("2", False), (None, False)], ["2"]),
    ([], []),
]


@pytest.mark.parametrize("rows,expected", KEY_CASES)
def test_key_quarantine_cases(spark, rows, expected):
    built = [_record(employee_id=eid, name=("x" if ok else None)) for eid, ok in rows]
    df = _frame(spark, built) if built else spark.createDataFrame([], ", ".join(f"{f} string" for f in EMPLOYEE_FIELDS))
    got = sorted(r["employee_id"] for r in quarantine_by_key(df, strict_valid(df)).collect())
    assert got == sorted(expected)
    # Every invalid row is in exactly one of: key quarantine, or the loss report.
    lost = quarantine_losses(df).count()
    invalid = sum(1 for _, ok in rows if not ok)
    assert lost + len(got) == invalid


@pytest.mark.parametrize(
    "text,expected",
    [(" 12 ", 12.0), ("1e3", 1000.0), ("-5", -5.0), ("NaN", "nan"), ("Infinity", float("inf")), ("1,000", None),
     ("$5", None), ("", None), ("0x10", None), ("1d", None), ("1f", None), ("1_000", None), ("n/a", None), (None, None)],
)
def test_number_reading(spark, text, expected):
    v = spark.createDataFrame([(text,)], "s string").select(number_value("s").alias("v")).first()["v"]
    if expected == "nan":
        assert v != v
    else:
        assert v == expected


@pytest.mark.parametrize(
    "text,ok",
    [("2020-02-29", True), ("2999-01-01", True), ("2021-02-30", False), ("20200105", False), ("01/05/2020", False),
     ("", False), ("2020-01-05 10:00:00", False), ("2020-01-05x", False), ("2020-1-5", False), (" 2020-01-05", False)],
)
def test_date_reading(spark, text, ok):
    v = spark.createDataFrame([(text,)], "s string").select(iso_date("s").alias("d")).first()["d"]
    assert (v is not None) == ok


@pytest.mark.parametrize(
    "text,key",
    [("1000000021", 1000000021), (" 1000000021 ", 1000000021), ("001000000184", 1000000184), ("1000000178.0", None),
     ("E1000000224", None), ("12\r", None), ("12\n", None), ("1234567890123", None), ("", None), (None, None)],
)
def test_employee_key(spark, text, key):
    v = spark.createDataFrame([(text,)], "s string").select(employee_key("s").alias("k")).first()["k"]
    assert v == key


def test_integer_reading_bounds(spark):
    rows = spark.createDataFrame([("+7",), (" -3 ",), ("9223372036854775808",), ("1.5",)], "s string")
    assert [r["v"] for r in rows.select(integer_value("s").alias("v")).collect()] == [7, -3, None, None]


def test_silver_and_row_quarantine_partition_the_input(spark, sf001):
    rows = read_input(spark, sf001, "employee_rows")
    assert strict_silver(rows).count() + quarantine_by_row(rows).count() == rows.count()


def test_strict_rows_are_basic_rows(spark, sf001):
    rows = read_input(spark, sf001, "employee_rows")
    strict_ids = strict_valid(rows).select("source_file", "line_no")
    basic_ids = rows.where(all_pass(basic_rules())).select("source_file", "line_no")
    assert strict_ids.subtract(basic_ids).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    rows = read_input(spark, sf001, "employee_rows")
    a = sorted(map(tuple, strict_silver(rows).select("source_file", "line_no").collect()))
    b = sorted(map(tuple, strict_silver(rows.repartition(13, F.rand(3))).select("source_file", "line_no").collect()))
    assert a == b


def test_rule_evaluation_is_narrow_and_jvm_side(spark, sf001):
    rows = read_input(spark, sf001, "employee_rows")
    plan = strict_silver(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    flags = rows.select(*[r.passes().alias(r.name) for r in strict_rules()])
    assert "Python" not in flags._jdf.queryExecution().executedPlan().toString()
