"""Learned and fuzzy jobs: salary model, attrition classifier, department matching, anomaly scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.rules import all_pass, strict_rules, where_all_pass
from lakecheck.functions.values import employee_key, finite_number_value, iso_date, name_key
from lakecheck.operators.anomaly import score_rows, shape_frequencies, with_shapes
from lakecheck.operators.current import current_employees, with_employee_key
from lakecheck.operators.lookup import checked_broadcast
from lakecheck.operators.matching import match_names
from lakecheck.operators.models import GroupedMedianRegressor, categorical_logistic_pipeline, positive_probability
from lakecheck.plans.workforce import REPORT_YEAR_END, completed_years
from lakecheck.sources.tables import DEPARTMENTS, EMPLOYEE_FIELDS, EMPLOYEE_ROWS, TIMESHEETS, read_input, read_table, run_folder, write_table

# The attrition model looks at employees as they were at this date, and at their work in the months before.
ATTRITION_CUT = "2026-07-01"
RECENT_MONTHS = 3
# Held-out employees: every fifth key.
TEST_MODULUS = 5


def _category(c: F.Column) -> F.Column:
    """A categorical feature value; missing and blank values form their own category."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("(none)")).otherwise(c)


def _is_test(key: F.Column) -> F.Column:
    return (key % TEST_MODULUS) == 0


def _tenure_band(hire_text: F.Column) -> F.Column:
    years = completed_years(iso_date(hire_text), F.lit(REPORT_YEAR_END).cast("date"))
    return F.when(years < 0, "future").when(years < 2, "0-1").when(years < 5, "2-4").when(years < 10, "5-9").otherwise("10+")


def salary_model_by_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict held-out current employees' salaries from level, department, employment type and tenure.

    The model backs off from (job level, department, employment type,
    tenure band) to (job level, tenure band), (job level) and the overall
    median, each group needing 20 training employees.
    """
    cur = current_employees(read_input(spark, sf_dir, EMPLOYEE_ROWS), ["job_level", "department", "employment_type", "hire_date", "salary"])
    data = cur.select(
        "employee_key",
        _category(F.col("job_level")).alias("job_level"),
        _category(name_key("department")).alias("dept"),
        _category(F.col("employment_type")).alias("employment_type"),
        _tenure_band(F.col("hire_date")).alias("tenure"),
        finite_number_value("salary").alias("salary"),
    ).where(F.col("salary").isNotNull())
    train = data.where(~_is_test(F.col("employee_key")))
    test = data.where(_is_test(F.col("employee_key")))
    levels = [
        ["job_level", "dept", "employment_type", "tenure"],
        ["job_level", "tenure"],
        ["job_level"],
    ]
    model = GroupedMedianRegressor(levels, "salary", min_rows=20).fit(train)
    return model.transform(test, "predicted_salary").select("employee_key", "salary", "predicted_salary")


def _staff_at(rows: DataFrame, departments: DataFrame, cut_date: str) -> DataFrame:
    """Employees who are Active by their latest valid row before ``cut_date``, and whether a later row has them Inactive."""
    cut = F.to_timestamp(F.lit(f"{cut_date}T00:00:00Z"))
    valid = with_employee_key(rows.where(where_all_pass(strict_rules())))
    before = current_employees(rows.where(F.col("extracted_at") < cut), ["department", "job_level", "employment_type", "hire_date", "salary", "status"])
    left = valid.where((F.col("extracted_at") >= cut) & (F.col("status") == "Inactive")).select("employee_key").distinct()
    codes = checked_broadcast(departments.select(name_key("department").alias("_dept"), "dept_code"))
    years = completed_years(iso_date("hire_date"), F.lit(cut_date).cast("date"))
    return (
        before.where(F.col("status") == "Active")
        .withColumn("_dept", name_key("department"))
        .join(codes, "_dept", "left")
        .join(left.withColumn("_left", F.lit(1.0)), "employee_key", "left")
        .select(
            "employee_key",
            F.coalesce("dept_code", F.lit("(unknown)")).alias("dept_code"),
            _category(F.col("job_level")).alias("job_level"),
            _category(F.col("employment_type")).alias("employment_type"),
            F.coalesce(years.cast("double"), F.lit(0.0)).alias("tenure_years"),
            F.log1p(F.greatest(F.coalesce(finite_number_value("salary"), F.lit(0.0)), F.lit(0.0))).alias("log_salary"),
            F.coalesce("_left", F.lit(0.0)).alias("left_later"),
        )
    )


def _work_before(timesheets: DataFrame, cut_date: str) -> DataFrame:
    """Absence and overtime of each employee in the RECENT_MONTHS before ``cut_date`` and in the months before those."""
    months = F.months_between(F.lit(cut_date).cast("date"), "month")
    recent, earlier = months.between(1, RECENT_MONTHS), months > RECENT_MONTHS
    return (
        timesheets.select(employee_key("employee_id").alias("employee_key"), "*")
        .where(F.col("employee_key").isNotNull())
        .groupBy("employee_key")
        .agg(
            *[
                F.avg(F.when(period, F.col(value).cast("double"))).alias(f"{name}_{value}")
                for name, period in (("recent", recent), ("earlier", earlier))
                for value in ("absence_days", "overtime_hours")
            ],
            F.count(F.when(recent, 1)).cast("double").alias("recent_sheets"),
        )
    )


def attrition_classifier(spark: SparkSession, sf_dir: str, cut_date: str = ATTRITION_CUT) -> DataFrame:
    """Chance that each employee Active at ``cut_date`` leaves later: (employee_key, dept_code, attrition_probability, left_later, held_out).

    Features are known at the cut date only: level, department, tenure and salary
    from the extracts, absence and overtime from the timesheets.  The label is a
    later extract row with status Inactive.  A logistic regression learns from
    four fifths of the employees; ``held_out`` marks the others.
    """
    staff = _staff_at(read_input(spark, sf_dir, EMPLOYEE_ROWS), read_input(spark, sf_dir, DEPARTMENTS), cut_date)
    work = _work_before(read_input(spark, sf_dir, TIMESHEETS), cut_date)
    measures = [c for c in work.columns if c != "employee_key"]
    joined = staff.join(work, "employee_key", "left")
    # A missing measure is its own signal, beside a neutral value.
    missing = [F.col(c).isNull().cast("double").alias(f"no_{c}") for c in measures]
    # Materialised once: every pipeline stage and optimiser iteration reads it.
    data = joined.select(*staff.columns, *missing, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in measures]).checkpoint(eager=True)
    numeric = ["tenure_years", "log_salary", *measures, *[f"no_{c}" for c in measures]]
    pipeline = categorical_logistic_pipeline(["dept_code", "job_level", "employment_type"], numeric, "left_later")
    fitted = pipeline.fit(data.where(~_is_test(F.col("employee_key"))))
    # The trained model is kept with the run and scoring uses the saved copy.
    path = f"{run_folder(spark, 'attrition_model')}/model"
    fitted.write().save(path)
    scored = positive_probability(PipelineModel.load(path), data, "attrition_probability")
    return scored.select(
        "employee_key", "dept_code", "attrition_probability", (F.col("left_later") == 1).alias("left_later"), _is_test(F.col("employee_key")).alias("held_out")
    )


def department_name_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct department value of the extracts mapped to its most likely known department."""
    rows = read_input(spark, sf_dir, EMPLOYEE_ROWS).where(F.col("department").isNotNull())
    counts = rows.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
    known = read_input(spark, sf_dir, DEPARTMENTS).select("department", "dept_code")
    matched = match_names(counts.select("department"), "department", known, "department")
    return counts.join(matched, "department").select(
        "department", "rows", "dept_code", "matched_department", "method", "distance"
    )


def anomalous_row_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct extract line scored by how rare the shapes of its field values are.

    ``passes_rules`` shows whether the strict rules accept the row, so the
    highest-scoring accepted rows are the bad records the rules miss.
    """
    # Stored once: the frequencies and the scores both read the shapes of the rows without their copies.
    path = f"{run_folder(spark, 'anomalies')}/rows"
    shaped = with_shapes(read_input(spark, sf_dir, EMPLOYEE_ROWS).withColumn("passes_rules", all_pass(strict_rules())), EMPLOYEE_FIELDS)
    shapes = [f"_s{i}" for i in range(len(EMPLOYEE_FIELDS))]
    once = shaped.select("source_file", "line_no", "employee_id", "passes_rules", *shapes).dropDuplicates(["source_file", "line_no"])
    write_table(once, path, label="distinct rows")
    rows = read_table(spark, path)
    scored = score_rows(rows, EMPLOYEE_FIELDS, shape_frequencies(rows, EMPLOYEE_FIELDS), ["source_file", "line_no"])
    return scored.select("source_file", "line_no", "employee_id", "anomaly_score", "rarest_field", "rarest_shape", "passes_rules")
