"""Row validation, date parsing and quarantine.

All of it is narrow (filter and project) except the key quarantine, which is a
single anti-join on the key.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.rules import Rule, all_pass, basic_rules, failed_names, strict_rules, where_all_pass
from lakecheck.functions.values import iso_date


def passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule (repeats kept)."""
    return df.where(where_all_pass(rules))


def failing(df: DataFrame, rules: Sequence[Rule], reason_col: str = "failed_rules") -> DataFrame:
    """Rows failing at least one rule, with the comma-joined failing rule names appended."""
    return df.withColumn(reason_col, failed_names(rules)).where(F.col(reason_col) != "")


def parse_date_in_place(df: DataFrame, column: str) -> DataFrame:
    """Replace a text date column by its parsed date, keeping its position."""
    return df.withColumn(column, iso_date(column))


def parse_date_append(df: DataFrame, column: str, into: str) -> DataFrame:
    """Append the parsed date of a text column, keeping the original text."""
    return df.withColumn(into, iso_date(column))


def strict_silver(bronze: DataFrame) -> DataFrame:
    """Silver of the staged job: strict-valid rows, hire_date parsed, birth date appended."""
    valid = passing(bronze, strict_rules())
    return parse_date_append(parse_date_in_place(valid, "hire_date"), "date_of_birth", "date_of_birth_parsed")


def basic_silver(bronze: DataFrame) -> DataFrame:
    """Silver of the single-script job: basic-valid rows with hire_date parsed."""
    return parse_date_in_place(passing(bronze, basic_rules()), "hire_date")


def strict_valid(bronze: DataFrame) -> DataFrame:
    """Strict-valid rows with every column unchanged."""
    return passing(bronze, strict_rules())


def quarantine_by_row(bronze: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every row failing any rule, with ``failed_rules``; with Silver it partitions the input."""
    return failing(bronze, rules if rules is not None else strict_rules())


def _null_key_guard(valid: DataFrame, key: str) -> Column:
    """Scalar subquery: number of valid rows whose key is NULL (evaluated once)."""
    return valid.where(F.col(key).isNull()).select(F.count(F.lit(1))).scalar()


def quarantine_by_key(bronze: DataFrame, valid: DataFrame, key: str = "employee_id") -> DataFrame:
    """Rows whose key is not NULL and matches the key of no valid row.

    This keeps the key-based Error table semantics: a row sharing its key with
    a valid row is not quarantined, and a valid row with a NULL key empties
    the result (``NOT IN`` over a list holding NULL).  Implemented as an
    anti-join whose right side keeps repeated keys: an anti-join needs no
    distinct keys, and without that step adaptive execution can split the rows
    of a hot key over tasks.
    """
    columns = bronze.columns
    ids = valid.select(key).where(F.col(key).isNotNull())
    guarded = bronze.where(F.col(key).isNotNull() & (_null_key_guard(valid, key) == F.lit(0)))
    return guarded.join(ids, on=key, how="left_anti").select(*columns)


def quarantine_losses(bronze: DataFrame, key: str = "employee_id") -> DataFrame:
    """Invalid rows that the key quarantine loses, with the reason they are lost.

    ``null_id_in_silver`` when some valid row has a NULL key (the key
    quarantine is then empty), else ``null_id`` for a row without key, else
    ``shares_valid_id`` for a row whose key also belongs to a valid row.
    """
    columns = bronze.columns
    ok = all_pass(strict_rules())
    flagged = bronze.withColumn("_ok", ok)
    valid = flagged.where("_ok")
    invalid = flagged.where(~F.col("_ok")).drop("_ok")
    guard = _null_key_guard(valid, key)
    ids = valid.select(key).where(F.col(key).isNotNull())
    # Rows with a key that no valid row has are lost only where the guard empties the quarantine.
    keyed = invalid.where(F.col(key).isNotNull())
    shared = keyed.join(ids, on=key, how="left_semi").withColumn("reason", F.lit("shares_valid_id"))
    alone = keyed.where(guard > 0).join(ids, on=key, how="left_anti").withColumn("reason", F.lit("null_id_in_silver"))
    without = invalid.where(F.col(key).isNull()).withColumn("reason", F.lit("null_id"))
    lost = shared.unionByName(alone).unionByName(without)
    return lost.withColumn("reason", F.when(guard > 0, "null_id_in_silver").otherwise(F.col("reason"))).select(*columns, "reason")
