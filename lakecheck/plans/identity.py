"""People across staff registers that number them differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.values import HTML_TAG_PATTERN, email_key, iso_date, name_key, trim_spaces
from lakecheck.operators.current import current_employees
from lakecheck.operators.linkage import link_records
from lakecheck.sources.tables import EMPLOYEE_ROWS, read_input

# From this instant on, extracts count as those of the new register.
NEW_REGISTER_FROM = "2026-07-01 00:00:00 UTC"
# Two people rarely agree on two of these.
IDENTITY = ("name", "email", "phone", "address", "birth")


def _filled(value: Column) -> Column:
    return F.when(value != "", value)


def person_features() -> dict[str, Column]:
    """What describes a person, written in one way; ids and managers are left out."""
    plain = F.regexp_replace(name_key("name"), HTML_TAG_PATTERN, "")
    # Letters with marks are written as one character or as two, so they are left out.
    letters = F.regexp_replace(F.regexp_replace(plain, r"[a-z]\p{M}+", ""), "[^a-z]", "")
    return {
        "name": _filled(F.when(F.length(letters) >= 5, letters).otherwise(plain)),
        "email": email_key("email"),
        "phone": _filled(F.regexp_replace("phone", "[^0-9]", "")),
        "address": _filled(name_key("address")),
        "birth": iso_date("date_of_birth"),
        "hired": iso_date("hire_date"),
        "zip": _filled(trim_spaces("zip")),
        "gender": F.col("gender"),
    }


def link_registers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Links between the current employees of two sets of extract rows, whose ids may differ.

    Returns (old_key, new_key, match_probability); nobody is linked twice.
    """
    columns = ["source_file", "line_no", "name", "email", "phone", "address", "date_of_birth", "hire_date", "zip", "gender"]
    registers = [current_employees(rows, columns) for rows in (old, new)]
    return link_records(*registers, person_features(), IDENTITY, "employee_key", ["source_file", "line_no"])


def link_people_across_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who of the register of early 2026 is who in that of late 2026, by personal data alone."""
    rows = read_input(spark, sf_dir, EMPLOYEE_ROWS)
    is_new = F.col("extracted_at") >= F.lit(NEW_REGISTER_FROM).cast("timestamp")
    return link_registers(rows.where(~is_new), rows.where(is_new))
