"""Matching dirty names to a list of known names without comparing every pair.

Candidates come from equi-joins on blocking keys (the Soundex code and the
first three letters of each word), so a dirty value is only compared with
known names that share such a key; the best candidate by edit distance
wins.  Known names are a small dimension table, joined with a size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.values import name_key
from lakecheck.operators.lookup import checked_broadcast


def blocking_keys(text: Column) -> Column:
    """Array of blocking keys for a normalised name: per word, its Soundex and its 3-letter prefix."""
    words = F.filter(F.split(text, " "), lambda w: w != "")
    return F.array_distinct(
        F.flatten(F.transform(words, lambda w: F.array(F.concat(F.lit("s:"), F.soundex(w)), F.concat(F.lit("p:"), F.substring(w, 1, 3)))))
    )


def match_names(values: DataFrame, value_col: str, known: DataFrame, known_col: str, max_ratio: float = 0.34) -> DataFrame:
    """Best known name for every distinct value.

    ``values`` has ``value_col``; ``known`` has ``known_col`` and any other
    columns to carry.  Output: the value, the carried columns of the match
    (NULL if none), ``method`` (``normalized`` when the trimmed, space-
    collapsed, lower-cased forms are equal, ``fuzzy`` for an edit distance of
    at most ``max_ratio`` of the known name's length, else ``unmatched``) and
    ``distance``.
    """
    carry = [c for c in known.columns if c != known_col]
    k = known.select(name_key(known_col).alias("_kkey"), F.col(known_col).alias("_known"), *carry)
    kb = checked_broadcast(k)
    v = values.select(value_col).distinct().withColumn("_vkey", name_key(value_col))

    exact = v.join(kb, v["_vkey"] == kb["_kkey"], "left").select(
        value_col, "_vkey", F.col("_known").alias("_exact"), *[F.col(c).alias(f"_e_{c}") for c in carry]
    )

    vblocks = v.select(value_col, "_vkey", F.explode(blocking_keys(F.col("_vkey"))).alias("_blk"))
    kblocks = checked_broadcast(k.select("_kkey", "_known", *carry, F.explode(blocking_keys(F.col("_kkey"))).alias("_blk")))
    cands = vblocks.join(kblocks, "_blk").select(value_col, "_known", *carry, F.levenshtein("_vkey", "_kkey").alias("_d"), F.length("_kkey").alias("_len"))
    cands = cands.dropDuplicates([value_col, "_known"])
    best = cands.groupBy(value_col).agg(F.min(F.struct("_d", "_known", "_len", *carry)).alias("_b"))

    out = exact.join(best, value_col, "left")
    is_exact = F.col("_exact").isNotNull()
    is_fuzzy = ~is_exact & F.col("_b").isNotNull() & (F.col("_b._d") <= F.col("_b._len") * F.lit(max_ratio))
    method = F.when(is_exact, "normalized").when(is_fuzzy, "fuzzy").otherwise("unmatched")
    def pick(e: Column, b: Column) -> Column:
        return F.when(is_exact, e).when(is_fuzzy, b)

    return out.select(
        value_col,
        *[pick(F.col(f"_e_{c}"), F.col(f"_b.{c}")).alias(c) for c in carry],
        pick(F.col("_exact"), F.col("_b._known")).alias(f"matched_{known_col}"),
        method.alias("method"),
        F.when(is_exact, F.lit(0)).when(is_fuzzy, F.col("_b._d")).alias("distance"),
    )
