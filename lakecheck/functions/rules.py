"""Composable row rules.

A :class:`Rule` is a name plus a boolean ``Column``.  Rules never evaluate to
NULL: a check on a NULL field fails unless the rule explicitly allows NULL, so
negating a rule always finds every failing row.

The two presets mirror the employee jobs:

* ``STRICT`` -- the eight rules of the staged validation job;
* ``BASIC`` -- the three rules of the single-script job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecheck.functions.values import col_, iso_date, is_number_text


@dataclass(frozen=True)
class Rule:
    """A named boolean check over the columns of one row."""

    name: str
    check: Column
    column: str | None = None

    def passes(self) -> Column:
        return F.coalesce(self.check, F.lit(False))


def not_null(name: str, column: str) -> Rule:
    return Rule(name, col_(column).isNotNull(), column)


def numeric(name: str, column: str) -> Rule:
    """The trimmed text is a number; the column itself is not converted."""
    return Rule(name, is_number_text(column), column)


def is_date(name: str, column: str) -> Rule:
    """Exactly ``yyyy-MM-dd`` and a real calendar date."""
    return Rule(name, iso_date(column).isNotNull(), column)


def one_of(name: str, column: str, values: Sequence[str]) -> Rule:
    """Exact, case-sensitive membership in a list."""
    return Rule(name, col_(column).isin(list(values)), column)


def optional(rule: Rule) -> Rule:
    """Let a NULL value pass a single-column rule."""
    return Rule(rule.name, col_(rule.column).isNull() | rule.check, rule.column)


# Value lists of the employee record.
STATUS_VALUES = ("Active", "Inactive")
GENDER_VALUES = ("Male", "Female", "Other")
EMPLOYMENT_TYPE_VALUES = ("Full-Time", "Part-Time", "Contract")


def strict_rules() -> list[Rule]:
    """The eight rules of the staged job, in reporting order."""
    return [
        not_null("name_not_null", "name"),
        numeric("salary_numeric", "salary"),
        is_date("hire_date_valid", "hire_date"),
        not_null("department_not_null", "department"),
        one_of("status_allowed", "status", STATUS_VALUES),
        optional(one_of("gender_allowed", "gender", GENDER_VALUES)),
        optional(is_date("birth_date_valid", "date_of_birth")),
        optional(one_of("employment_type_allowed", "employment_type", EMPLOYMENT_TYPE_VALUES)),
    ]


def basic_rules() -> list[Rule]:
    """The three rules of the single-script job."""
    return [
        not_null("name_not_null", "name"),
        numeric("salary_numeric", "salary"),
        is_date("hire_date_valid", "hire_date"),
    ]


# Names of the strict rules in reporting order.
STRICT_RULE_NAMES = (
    "name_not_null",
    "salary_numeric",
    "hire_date_valid",
    "department_not_null",
    "status_allowed",
    "gender_allowed",
    "birth_date_valid",
    "employment_type_allowed",
)


def all_pass(rules: Sequence[Rule]) -> Column:
    """True when every rule passes."""
    out = F.lit(True)
    for r in rules:
        out = out & r.passes()
    return out


def where_all_pass(rules: Sequence[Rule]) -> Column:
    """Condition for ``where``: every rule passes.

    A filter drops rows whose condition is NULL, so the rules can be combined
    without the NULL guard; that keeps plain predicates such as ``IS NOT
    NULL`` and ``IN`` visible to the Parquet scan for pushdown.
    """
    out = F.lit(True)
    for r in rules:
        out = out & r.check
    return out


def failed_names(rules: Sequence[Rule], sep: str = ",") -> Column:
    """Comma-joined names of the failing rules, in rule order; '' when none fail."""
    names = F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules])
    return F.array_join(F.array_compact(names), sep)
