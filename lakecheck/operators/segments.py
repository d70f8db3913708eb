"""Lasting shifts in the level of a measure over time."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A border between spans must save this many times ln(n) times the usual squared difference.
BORDER_COST = 3


def best_spans(counts: Sequence[int], sums: Sequence[int], squares: Sequence[int]) -> list[tuple[int, int]]:
    """Cut periods into spans of about one level each; returns each span's first and last period.

    Each period has the number of its values, their sum and the sum of their squares.  The
    cost is the squared difference of all values from their span's mean plus BORDER_COST * ln(n) * v
    for each border, with n values in all and v their mean squared difference from
    their period's mean.  Of equal costs, fewer spans win, then the earlier first border.
    Sums are exact, so that equal costs are equal.
    """

    def difference(n: int, total: int, square: int) -> Fraction:
        return square - Fraction(total * total, n)

    n = sum(counts)
    usual = sum(map(difference, counts, sums, squares)) / n
    border = Fraction(BORDER_COST * math.log(n)) * usual
    # The best way to cut the periods before each one: its cost, number of spans and their begins.
    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(-border, 0, ())]
    for end in range(1, len(counts) + 1):
        ways, size, total, square = [], 0, 0, 0
        for begin in range(end - 1, -1, -1):
            size, total, square = size + counts[begin], total + sums[begin], square + squares[begin]
            cost, spans, begins = best[begin]
            ways.append((cost + border + difference(size, total, square), spans + 1, (*begins, begin)))
        best.append(min(ways))
    begins = best[-1][2]
    return list(zip(begins, [b - 1 for b in begins[1:]] + [len(counts) - 1], strict=True))


def level_spans(values: DataFrame, group: str, period: str, value: str) -> DataFrame:
    """Spans of periods in which each group's whole-numbered ``value`` keeps its level.

    Returns (``group``, first, last, values, mean).  Values are summed by period
    first, so a task gets one row for each period of a group.
    """
    x = F.col(value).cast("long")
    sums = values.groupBy(group, period).agg(F.count(x).alias("n"), F.sum(x).alias("total"), F.sum(x * x).alias("square")).where("n > 0")
    key, kind = values.schema[group].dataType.simpleString(), values.schema[period].dataType.simpleString()

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(period)
        columns = [rows[c].tolist() for c in ("n", "total", "square")]
        spans = [
            (rows[group].iloc[0], rows[period].iloc[low], rows[period].iloc[high], sum(columns[0][low : high + 1]), sum(columns[1][low : high + 1]))
            for low, high in best_spans(*columns)
        ]
        return pd.DataFrame(spans, columns=[group, "first", "last", "values", "total"])

    spans = sums.groupBy(group).applyInPandas(cut, f"{group} {key}, first {kind}, last {kind}, values long, total long")
    return spans.select(group, "first", "last", "values", (F.col("total") / F.col("values")).alias("mean"))
