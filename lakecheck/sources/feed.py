"""Raw extract lines: header analysis and permissive, header-driven record parsing.

Input is one row per physical line: ``(file_name, line_no, line)``.  Line 1 of
each file is its header.  Parsing uses only built-in expressions: the header
becomes an array of lower-cased names, each record is split on commas outside
double quotes with one regular expression, and every contract field picks its
value by the header position of its name.  Records meet their file's header
through an equi-join on ``file_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.sources.tables import EMPLOYEE_FIELDS

# The Unicode byte-order mark some files start with.
BOM = "\ufeff"
# A comma followed by an even number of double quotes up to the end of the line
# lies outside any quoted field (valid when the line's quotes are balanced).
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One copy of each ``(file_name, line_no)``; redelivered lines are identical."""
    return lines.dropDuplicates(["file_name", "line_no"])


def without_line_end(line: Column | str) -> Column:
    """The line less one trailing carriage return, which belongs to its line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def quote_count(c: Column) -> Column:
    return F.length(c) - F.length(F.regexp_replace(c, '"', ""))


def headers(lines: DataFrame, fields: Sequence[str] = EMPLOYEE_FIELDS) -> DataFrame:
    """One row per file: BOM flag, header names as written and lower-cased, and match flags."""
    h = lines.where(F.col("line_no") == 1).select("file_name", without_line_end("line").alias("_h"))
    has_bom = F.col("_h").startswith(BOM)
    names = F.split(F.when(has_bom, F.expr("substring(_h, 2)")).otherwise(F.col("_h")), ",", -1)
    contract = F.array(*[F.lit(f) for f in fields])
    out = h.select("file_name", has_bom.alias("has_bom"), names.alias("names"))
    out = out.withColumn("lower_names", F.transform("names", lambda n: F.lower(n)))
    matched = F.filter("lower_names", lambda n: F.array_contains(contract, n))
    return out.withColumn("usable", F.size(matched) > 0).withColumn("field_count", F.size("names"))


def header_drift(lines: DataFrame, fields: Sequence[str] = EMPLOYEE_FIELDS) -> DataFrame:
    """Each file's header compared with the contract field list."""
    h = headers(distinct_lines(lines), fields)
    contract = F.array(*[F.lit(f) for f in fields])
    missing = F.filter(contract, lambda f: ~F.array_contains(F.col("lower_names"), f))
    extra = F.filter("names", lambda n: ~F.array_contains(contract, F.lower(n)))
    matched_in_order = F.filter("lower_names", lambda n: F.array_contains(contract, n))
    exact = F.forall("names", lambda n: ~F.array_contains(contract, F.lower(n)) | F.array_contains(contract, n))
    return h.select(
        "file_name",
        "has_bom",
        F.col("field_count").cast("int").alias("field_count"),
        F.array_join(missing, ",").alias("missing_fields"),
        F.array_join(extra, ",").alias("extra_fields"),
        (matched_in_order == contract).alias("in_contract_order"),
        exact.alias("exact_case"),
    )


def _record_lines(lines: DataFrame) -> DataFrame:
    body = lines.where(F.col("line_no") > 1)
    stripped = without_line_end("line")
    return body.select(
        "file_name", "line_no", stripped.alias("text"), (F.length("line") != F.length(stripped)).alias("had_cr")
    )


def parse_records(lines: DataFrame, fields: Sequence[str] = EMPLOYEE_FIELDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(records, unusable_files, unbalanced_lines)`` from raw lines.

    Records: one row per later line of a file with a usable header that is
    non-empty after removing one trailing carriage return and holds an even
    number of double quotes, mapped to ``fields`` by header position.
    """
    lines = distinct_lines(lines)
    h = headers(lines, fields)
    body = _record_lines(lines)
    usable = h.where("usable").select("file_name", "lower_names")
    unusable_files = h.where(~F.col("usable")).select("file_name", "names")
    balanced = (quote_count(F.col("text")) % 2) == 0
    unbalanced = body.where((F.col("text") != "") & ~balanced).select("file_name", "line_no", "text")
    rec = body.where((F.col("text") != "") & balanced).join(usable, "file_name")
    rec = rec.withColumn("_v", unquote_all(F.split(F.col("text"), SPLIT_OUTSIDE_QUOTES, -1)))
    cols = []
    for f in fields:
        pos = F.array_position(F.col("lower_names"), F.lit(f))
        val = F.when((pos > 0) & (pos <= F.size("_v")), F.element_at("_v", pos.cast("int")))
        cols.append(F.when(val != "", val).alias(f))
    return rec.select("file_name", "line_no", *cols), unusable_files, unbalanced


def unquote_all(raw: Column) -> Column:
    """Remove the outer quotes of quoted fields and turn ``""`` into ``"``."""
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def malformed_lines(lines: DataFrame, fields: Sequence[str] = EMPLOYEE_FIELDS) -> DataFrame:
    """Every later line that is not a clean record, with the first reason it fails."""
    lines = distinct_lines(lines)
    h = headers(lines, fields).select("file_name", "usable", "field_count")
    body = _record_lines(lines).join(h, "file_name", "left")
    n_fields = F.size(F.split(F.col("text"), SPLIT_OUTSIDE_QUOTES, -1))
    reason = (
        F.when(~F.coalesce(F.col("usable"), F.lit(False)), "unusable_header")
        .when(F.col("text") == "", "blank")
        .when(quote_count(F.col("text")) % 2 == 1, "unbalanced_quote")
        .when(n_fields < F.col("field_count"), "too_few_fields")
        .when(n_fields > F.col("field_count"), "too_many_fields")
        .when(F.col("had_cr"), "carriage_return")
    )
    return body.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
