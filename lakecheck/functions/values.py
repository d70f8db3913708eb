"""Parsing and normalisation of raw text values.

Every function returns a Spark ``Column`` built from built-in expressions, so
it stays inside whole-stage code generation.  Raw extract fields are text;
these helpers decide what counts as a number, a date or an employee id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, or the
# special values NaN and Infinity (Java spelling), after trimming spaces.
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The only accepted date layout: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"
# A usable employee id: one to twelve digits once spaces are trimmed.
ID_PATTERN = r"^[0-9]{1,12}\z"
# An HTML tag, as the no_html contract check defines it.
HTML_TAG_PATTERN = r"<[A-Za-z/!][^>]*>"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only."""
    return F.trim(col_(c))


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a number; NULL input gives NULL."""
    return trim_spaces(c).rlike(NUMBER_PATTERN)


def number_value(c: Column | str) -> Column:
    """The trimmed text read as a double, or NULL when it is not a number."""
    t = trim_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def finite_number_value(c: Column | str) -> Column:
    """Like :func:`number_value` but NULL for NaN and the infinities."""
    v = number_value(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def decimal_value(c: Column | str, scale: int = 2) -> Column:
    """The trimmed number as an exact decimal rounded half away from zero.

    NaN and the infinities have no decimal value and give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal(38,{scale})"))


def integer_value(c: Column | str) -> Column:
    """The trimmed text as a 64-bit integer, NULL when not an integer or too large."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def iso_date(c: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd`` into a real calendar date, else NULL."""
    x = col_(c)
    return F.when(x.rlike(ISO_DATE_PATTERN), F.try_to_date(x, ISO_DATE_FORMAT))


def employee_key(c: Column | str) -> Column:
    """Normalised id: trimmed, 1 to 12 digits, read as a number; else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(ID_PATTERN), t.cast("bigint"))


def name_key(c: Column | str) -> Column:
    """Department-name match key: trimmed, runs of spaces collapsed, lower-cased."""
    return F.lower(F.regexp_replace(trim_spaces(c), " +", " "))


def email_key(c: Column | str) -> Column:
    """Normalised email: trimmed, lower-cased, leading ``mailto:`` dropped; NULL if empty."""
    e = F.regexp_replace(F.lower(trim_spaces(c)), "^mailto:", "")
    return F.when(e != "", e)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant at which the UTC hour holding ``ts`` starts."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def date_start_micros(d: Column | str) -> Column:
    """Microseconds since the epoch at UTC midnight starting date ``d``."""
    return F.unix_date(col_(d)).cast("bigint") * F.lit(MICROS_PER_DAY)
