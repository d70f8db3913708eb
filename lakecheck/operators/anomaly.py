"""Rarity scoring of rows by the shapes of their field values.

A value's shape keeps its layout and drops its content: runs of upper-case
letters become ``A``, lower-case ``a``, other letters ``u``, digits ``9``;
punctuation and spaces stay.  ``75000.00`` and ``81250.50`` share the shape
``9.9`` while ``$1,000`` does not.  A field value is as surprising as its
shape is rare among all rows (``-log`` of its share), and a row's score is
the sum over its fields.

The shape frequencies come from one unpivoted aggregate (with map-side
combine).  Shapes on more than 1/COMMON_SHARE of the rows -- at most that many
for each field -- are broadcast and cover nearly all values in place.  Only the
rare values left over, which are spread over many shapes, are looked up with a
join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A shape on more than one row in so many is common; no field can have more common shapes than this.
COMMON_SHARE = 200

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"


def value_shape(c: Column) -> Column:
    """Layout of a value: ASCII letter and digit classes by ``translate``, other letters ``u``, runs collapsed."""
    s = F.translate(c, _UPPER + _LOWER + _DIGITS, "A" * 26 + "a" * 26 + "9" * 10)
    # Only texts with characters of several bytes can hold other letters.
    s = F.when(F.octet_length(c) == F.length(c), s).otherwise(F.regexp_replace(s, r"[\p{L}&&[^\x00-\x7F]]", "u"))
    s = F.regexp_replace(s, r"([Aa9u])\1+", "$1")
    return F.when(c.isNull(), F.lit("<null>")).when(c == "", F.lit("<empty>")).otherwise(s)


def with_shapes(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Append the shape of each field as ``_s0``, ``_s1``...  Store the result to work them out only once."""
    return df.withColumns({f"_s{i}": value_shape(F.col(f)) for i, f in enumerate(fields)})


def _shaped(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df if "_s0" in df.columns else with_shapes(df, fields)


def shape_frequencies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(field_name, shape, surprise)`` with ``surprise = -ln(rows with the shape / rows)``, computed once."""
    stack = ", ".join(f"'{f}', _s{i}" for i, f in enumerate(fields))
    long = _shaped(df, fields).selectExpr(f"stack({len(fields)}, {stack}) AS (field_name, shape)")
    counts = long.groupBy("field_name", "shape").agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.select("field_name", "shape", (-F.log(F.col("n") / total)).alias("surprise")).checkpoint(eager=True)


def score_rows(df: DataFrame, fields: Sequence[str], freq: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append ``anomaly_score`` (sum of field surprises), ``rarest_field`` and ``rarest_shape``.

    ``key`` names columns that tell the rows of ``df`` apart.  If ``df`` comes from
    :func:`with_shapes`, it needs the shapes only, not the fields.
    """
    columns = [c for c in df.columns if c not in {f"_s{i}" for i in range(len(fields))}]
    common = freq.where(F.col("surprise") < math.log(COMMON_SHARE))
    shaped = _shaped(df, fields)
    for i, f in enumerate(fields):
        own = common.where(F.col("field_name") == f).select(F.col("shape").alias(f"_s{i}"), F.col("surprise").alias(f"_x{i}"))
        shaped = shaped.join(F.broadcast(own), f"_s{i}", "left")

    def found(i: int, f: str) -> Column:
        return F.struct(F.col(f"_x{i}").alias("surprise"), F.lit(f).alias("field_name"), F.col(f"_s{i}").alias("shape"))

    values = F.array(*[found(i, f) for i, f in enumerate(fields)])
    rows = shaped.select(*columns, values.alias("_values"))
    rare = (
        rows.select(*key, F.explode(F.filter("_values", lambda v: v["surprise"].isNull())).alias("_v"))
        .select(*key, "_v.field_name", "_v.shape")
        .join(freq, ["field_name", "shape"])
        .groupBy(*key)
        .agg(F.sum("surprise").alias("_rare_sum"), F.max(F.struct("surprise", "field_name", "shape")).alias("_rarest"))
    )
    usual = F.aggregate("_values", F.lit(0.0), lambda total, v: total + F.coalesce(v["surprise"], F.lit(0.0)))
    # A rare value is more surprising than any common one.
    rarest = F.coalesce("_rarest", "_top")
    return rows.select(*columns, usual.alias("_usual"), F.array_max("_values").alias("_top")).join(rare, list(key), "left").select(
        *columns,
        (F.col("_usual") + F.coalesce("_rare_sum", F.lit(0.0))).alias("anomaly_score"),
        rarest["field_name"].alias("rarest_field"),
        rarest["shape"].alias("rarest_shape"),
    )
