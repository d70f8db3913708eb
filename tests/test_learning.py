"""Learned and fuzzy jobs: held-out accuracy, brute-force matching and score sanity."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from lakecheck.operators import anomaly
from lakecheck.operators.anomaly import score_rows, shape_frequencies, with_shapes
from lakecheck.operators.matching import match_names
from lakecheck.plans import contract_queries, learning


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_salary_model_held_out_error(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    out = learning.salary_model_by_level(spark, folder)
    rows = out.collect()
    assert rows and all(r["employee_key"] % 5 == 0 for r in rows)
    assert all(r["predicted_salary"] is not None and r["predicted_salary"] == r["predicted_salary"] for r in rows)
    errs = [abs(r["predicted_salary"] - r["salary"]) / r["salary"] for r in rows if r["salary"] > 0]
    assert statistics.median(errs) <= 0.22


def _auc(label, score):
    """Area under the ROC curve from ranks."""
    ranks, n1 = score.rank(), int(label.sum())
    return (ranks[label].sum() - n1 * (n1 + 1) / 2) / (n1 * (len(label) - n1))


def test_attrition_classifier_ranks_held_out_employees(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = learning.attrition_classifier(spark, folder).where("held_out").toPandas()
    assert out["attrition_probability"].between(0, 1).all() and out["employee_key"].is_unique
    # The simple baseline: the share of leavers in the employee's department.
    share = out["dept_code"].map(out.groupby("dept_code")["left_later"].mean())
    assert _auc(out["left_later"], out["attrition_probability"]) > max(0.8, _auc(out["left_later"], share) + 0.1)


def test_match_names_brute_force(spark):
    known = spark.createDataFrame([("Customer Support", "D19"), ("Field Sales", "D13"), ("Tax", "D31")], "department string, dept_code string")
    # Made-up dirty values for the test.
    values = spark.createDataFrame(
        [("customer  support",), (" Field Sales ",), ("Custmer Suport",), ("TBD",), ("Temp Pool",), ("Taxes",)], "department string"
    )
    got = {r["department"]: (r["dept_code"], r["method"]) for r in match_names(values, "department", known, "department").collect()}
    assert got["customer  support"] == ("D19", "normalized")
    assert got[" Field Sales "] == ("D13", "normalized")
    assert got["Custmer Suport"] == ("D19", "fuzzy")
    assert got["TBD"] == (None, "unmatched")
    assert got["Temp Pool"] == (None, "unmatched")


def test_department_matching_covers_variants(spark, sf001):
    out = {r["department"]: r for r in learning.department_name_matching(spark, sf001).collect()}
    assert out["Customer Support"]["dept_code"] == "D19"
    for value, r in out.items():
        if value.strip().lower() in ("tbd", "temp pool", ""):
            assert r["method"] == "unmatched"


def test_scores_are_the_sums_of_the_surprises(spark, monkeypatch):
    # Made-up rows: ordinary salaries, a few odd spellings and names of two layouts.
    values = [(i, str(50000 + i), "Ann" if i % 3 else "Ann Lee") for i in range(50)] + [(90, "$1,000", "Ann"), (91, "n/a", None)]
    rows = spark.createDataFrame(values, "id int, salary string, name string")
    freq = shape_frequencies(rows, ["salary", "name"])
    surprise = {(r.field_name, r.shape): r.surprise for r in freq.collect()}
    for share in (1, 3, 1_000):  # no common shapes, some, and only common ones
        monkeypatch.setattr(anomaly, "COMMON_SHARE", share)
        scored = {r.id: r for r in score_rows(rows, ["salary", "name"], freq, ["id"]).collect()}
        assert len(scored) == len(values)
        assert scored[90].anomaly_score == pytest.approx(surprise["salary", "$9,9"] + surprise["name", "Aa"])
        assert (scored[90].rarest_field, scored[90].rarest_shape) == ("salary", "$9,9")
        assert scored[1].anomaly_score == pytest.approx(surprise["salary", "9"] + surprise["name", "Aa"])


def test_top_scores_are_bad_records_that_the_rules_miss(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = learning.anomalous_row_detection(spark, folder)
    rejects = contract_queries.contract_rejects(spark, folder).select("source_file", "line_no", F.lit(True).alias("bad"))
    rows = scored.where("passes_rules").join(rejects, ["source_file", "line_no"], "left").select("anomaly_score", "bad").toPandas()
    bad = rows["bad"].notna()
    top = rows["anomaly_score"].rank(ascending=False) <= 1_000
    assert scored.count() == scored.select("source_file", "line_no").distinct().count()
    assert bad[top].mean() > 2 * bad.mean()


def test_stored_shapes_give_the_same_scores(spark):
    fields = ["salary", "name"]
    rows = spark.createDataFrame([(i, str(50_000 + i), "Ann Lee") for i in range(30)] + [(30, "$1,0", "Zoë  É"), (31, None, "")], "id int, salary string, name string")
    shapes = with_shapes(rows, fields).select("id", "_s0", "_s1")
    expected = score_rows(rows, fields, shape_frequencies(rows, fields), ["id"]).drop(*fields)
    found = score_rows(shapes, fields, shape_frequencies(shapes, fields), ["id"])
    assert found.columns == expected.columns
    assert sorted(found.collect()) == sorted(expected.collect())
    assert shapes.where("id = 30").first()[1:] == ("$9,9", "Aau  u")
