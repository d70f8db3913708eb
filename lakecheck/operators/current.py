"""Latest row per key and the current-employee snapshot.

"Latest" is the greatest ``(extracted_at, source_file, line_no)``.  It is
computed as ``max(struct(order..., payload...))`` per key: an aggregate with a
partial (map-side) step, so a key holding a large share of the rows is reduced
inside each map task before the shuffle, unlike a window sort over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.rules import strict_rules, where_all_pass
from lakecheck.functions.values import employee_key

ORDER_COLUMNS = ("extracted_at", "source_file", "line_no")


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str] = ORDER_COLUMNS,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` tuple.

    Output columns are ``key`` followed by ``payload`` (default: every other
    column, in input order).  Order columns never tie fully on distinct rows,
    and exact copies give the same answer whichever copy wins.
    """
    if payload is None:
        payload = [c for c in df.columns if c != key]
    extra = [c for c in payload if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in extra])
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_latest"))
    return agg.select(key, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def with_employee_key(df: DataFrame, source: str = "employee_id", into: str = "employee_key") -> DataFrame:
    return df.withColumn(into, employee_key(source))


def current_employees(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each employee's latest strict-valid row, keyed by the normalised ``employee_key``.

    ``columns`` limits the carried payload to what the caller needs, which
    keeps the aggregate buffer and the shuffle narrow.
    """
    payload = list(columns) if columns is not None else list(bronze.columns)
    valid = with_employee_key(bronze.where(where_all_pass(strict_rules())))
    return latest_per_key(valid, "employee_key", ORDER_COLUMNS, payload)


def latest_raw_rows(bronze: DataFrame) -> DataFrame:
    """Each employee's latest row, valid or not, for rows with a usable id."""
    return latest_per_key(with_employee_key(bronze), "employee_key", ORDER_COLUMNS, list(bronze.columns))
