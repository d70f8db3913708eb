"""Declarative column contract: per-field checks and typed conformance.

A contract is a list of :class:`FieldRule` read from a ``field_rules`` table
(one row per field: name, position, declared type, maximum length,
mandatory flag, date format, allowed values, special checks).  The contract
is a handful of rows of metadata, so it is read once on the driver and turned
into column expressions; the data itself is checked in one narrow projection
with no shuffle.

Every check but ``mandatory`` lets a NULL value pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.values import HTML_TAG_PATTERN, ISO_DATE_FORMAT, integer_value, iso_date, number_value

# Check names in reporting order within a field.
CHECK_ORDER = ("mandatory", "type", "length", "format", "allowed_values", "no_html", "no_colon")
# Upper bound on the rows of a contract table read to the driver.
MAX_CONTRACT_FIELDS = 10_000


@dataclass(frozen=True)
class FieldRule:
    field_name: str
    position: int
    declared_type: str
    max_length: int | None
    mandatory: bool
    date_format: str | None
    allowed_values: tuple[str, ...] | None
    special_checks: tuple[str, ...] | None


def load_contract(field_rules: DataFrame) -> list[FieldRule]:
    """Read the contract rows (bounded metadata) in position order."""
    rows = field_rules.orderBy("position").limit(MAX_CONTRACT_FIELDS + 1).collect()
    if len(rows) > MAX_CONTRACT_FIELDS:
        raise ValueError("field_rules is too large to be a column contract")
    return [
        FieldRule(
            r["field_name"],
            int(r["position"]),
            r["declared_type"],
            r["max_length"],
            bool(r["mandatory"]),
            r["date_format"],
            tuple(r["allowed_values"]) if r["allowed_values"] is not None else None,
            tuple(r["special_checks"]) if r["special_checks"] is not None else None,
        )
        for r in rows
    ]


def _parse_date(value: Column, fmt: str | None) -> Column:
    if fmt is None or fmt == ISO_DATE_FORMAT:
        return iso_date(value)
    return F.try_to_date(value, fmt)


def typed_value(rule: FieldRule, value: Column) -> Column:
    """The raw text converted to the declared type, NULL when it does not convert."""
    t = rule.declared_type
    if t == "int":
        return integer_value(value)
    if t == "float":
        return number_value(value)
    if t == "date":
        return _parse_date(value, rule.date_format)
    return value


def field_failures(rule: FieldRule, value: Column | None = None) -> list[tuple[str, Column]]:
    """``(check, failed)`` pairs for one field; ``failed`` is never NULL."""
    v = F.col(rule.field_name) if value is None else value
    present = v.isNotNull()
    out: list[tuple[str, Column]] = []
    if rule.mandatory:
        out.append(("mandatory", v.isNull()))
    if rule.declared_type in ("int", "float", "date"):
        out.append(("type", present & typed_value(rule, v).isNull()))
    if rule.max_length is not None:
        out.append(("length", present & (F.length(v) > F.lit(int(rule.max_length)))))
    if rule.date_format is not None:
        out.append(("format", present & _parse_date(v, rule.date_format).isNull()))
    if rule.allowed_values is not None:
        out.append(("allowed_values", present & ~v.isin(list(rule.allowed_values))))
    checks = rule.special_checks or ()
    if "no_html" in checks:
        out.append(("no_html", present & v.rlike(HTML_TAG_PATTERN)))
    if "no_colon" in checks:
        out.append(("no_colon", present & v.contains(":")))
    return [(name, F.coalesce(failed, F.lit(False))) for name, failed in out]


def require_fields(df: DataFrame, contract: Sequence[FieldRule]) -> None:
    missing = [r.field_name for r in contract if r.field_name not in df.columns]
    if missing:
        raise ValueError(f"contract fields missing from the input: {', '.join(missing)}")


def all_checks(contract: Sequence[FieldRule]) -> list[tuple[str, str, Column]]:
    """Every ``(field, check, failed)`` in reporting order."""
    return [(r.field_name, name, failed) for r in contract for name, failed in field_failures(r)]


def passes_contract(contract: Sequence[FieldRule]) -> Column:
    ok = F.lit(True)
    for _, _, failed in all_checks(contract):
        ok = ok & ~failed
    return ok


def failed_checks(contract: Sequence[FieldRule]) -> Column:
    """``field:check`` pairs joined by commas; '' when the row passes."""
    labels = [F.when(failed, F.lit(f"{f}:{c}")) for f, c, failed in all_checks(contract)]
    return F.array_join(F.array_compact(F.array(*labels)), ",")


def conform(df: DataFrame, contract: Sequence[FieldRule]) -> DataFrame:
    """The contract fields in position order, each converted to its declared type."""
    require_fields(df, contract)
    return df.select(*[typed_value(r, F.col(r.field_name)).alias(r.field_name) for r in contract])


def checked(df: DataFrame, contract: Sequence[FieldRule]) -> DataFrame:
    """Every row with its ``failed_checks`` and whether it is ``rejected``."""
    require_fields(df, contract)
    return df.withColumn("failed_checks", failed_checks(contract)).withColumn("rejected", F.col("failed_checks") != "")


def validate(df: DataFrame, contract: Sequence[FieldRule]) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: conformed rows passing every check, and failing rows with ``failed_checks``."""
    require_fields(df, contract)
    valid = conform(df.where(passes_contract(contract)), contract)
    rejects = df.withColumn("failed_checks", failed_checks(contract)).where(F.col("failed_checks") != "")
    return valid, rejects


def violation_counts(df: DataFrame, contract: Sequence[FieldRule]) -> DataFrame:
    """``(field_name, check, violations)`` for every check failed by at least one row.

    One aggregate computes all conditional counts in a single pass; the
    one-row result is unpivoted.
    """
    require_fields(df, contract)
    checks = all_checks(contract)
    counts = df.agg(*[F.count(F.when(failed, F.lit(1))).alias(f"c{i}") for i, (_, _, failed) in enumerate(checks)])
    stack = ", ".join(f"'{f}', '{c}', `c{i}`" for i, (f, c, _) in enumerate(checks))
    long = counts.selectExpr(f"stack({len(checks)}, {stack}) AS (field_name, check, violations)")
    return long.where(F.col("violations") > 0)
