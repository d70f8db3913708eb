"""Linking records of the same people between two registers without a common id.

Two records are compared field by field; each field agrees, differs or is missing.
How much an agreement tells is learned without known links.  How often two
different people agree on a field by chance follows from how often its values occur.
How often one person's two records agree is estimated by expectation-maximisation
over the patterns of agreement among candidate pairs.  There are at most 3 patterns
to the power of the number of fields, so only their counts reach the driver.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.sources.tables import run_folder

# A pair of values held by more records than this in both registers together tells nobody apart;
# records that share it are still compared if they share any other pair.
CROWD = 100
MISSING, DIFFERS, AGREES = 0, 1, 2
_ROUNDS = 100


def chance_agreement(both: DataFrame, fields: int) -> list[tuple[float, float]]:
    """For each field, how often two random records both have it, and how often they then agree.

    ``both`` has the columns ``new`` (in which register) and ``values`` (hashes, null if missing).
    """
    sizes = both.agg(F.count(F.when(~F.col("new"), 1)).alias("old"), F.count(F.when(F.col("new"), 1)).alias("new")).first()
    held = both.select("new", F.posexplode("values").alias("field", "value")).where("value is not null").groupBy("field", "value")
    counts = held.agg(F.count(F.when(~F.col("new"), 1)).cast("double").alias("old"), F.count(F.when(F.col("new"), 1)).cast("double").alias("new"))
    rows = counts.groupBy("field").agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.sum(F.col("old") * F.col("new")).alias("same")).collect()
    found = [(0.0, 0.0)] * fields
    for r in rows:
        if r.old and r.new:
            found[r.field] = (r.old * r.new / (sizes.old * sizes.new), r.same / (r.old * r.new))
    return found


def match_probabilities(patterns: dict[tuple[int, ...], int], chance: Sequence[tuple[float, float]], old: int, new: int) -> dict[tuple[int, ...], float]:
    """The probability that pairs with each pattern are the same person.

    ``patterns`` counts the candidate pairs of each pattern.  Matches and the odds of
    agreement among them are fitted to the counts; pairs of different people are
    expected as often as ``chance`` has it among all ``old * new`` pairs.
    """

    def expected(pairs: float, agree: Sequence[float], pattern: tuple[int, ...]) -> float:
        for (present, _), share, level in zip(chance, agree, pattern, strict=True):
            pairs *= 1 - present if level == MISSING else present * (share if level == AGREES else 1 - share)
        return pairs

    by_chance = {p: expected(old * new, [share for _, share in chance], p) for p in patterns}
    matches, agree = min(old, new) / 2, [0.9] * len(chance)
    found = dict.fromkeys(patterns, 0.0)
    for _ in range(_ROUNDS):
        for p in patterns:
            same = expected(matches, agree, p)
            found[p] = same / (same + by_chance[p]) if same else 0.0
        matches = sum(n * found[p] for p, n in patterns.items())
        for i in range(len(agree)):
            present = sum(n * found[p] for p, n in patterns.items() if p[i] != MISSING)
            agreeing = sum(n * found[p] for p, n in patterns.items() if p[i] == AGREES)
            # One made-up pair each way keeps every share away from 0 and 1.
            agree[i] = (agreeing + 1) / (present + 2)
    return found


def link_records(old: DataFrame, new: DataFrame, features: dict[str, Column], identity: Sequence[str], key: str, place: Sequence[str]) -> DataFrame:
    """One-to-one links between two registers: (old_key, new_key, match_probability).

    ``features`` are the normalised values to compare; candidates agree on two of the
    ``identity`` features at least.  Each is linked with its likeliest partner if that
    partner has none likelier and the probability is 0.5 or more.  Equal ones are decided by the columns
    ``place``, never by ``key``, so other keys give the same links.
    """
    spark = old.sparkSession
    names = list(features)

    def prepared(df: DataFrame, is_new: bool) -> DataFrame:
        values = F.array(*[F.when(value.isNotNull(), F.xxhash64(value)) for value in features.values()])
        return df.select(F.struct(*place, F.col(key).alias("key")).alias("entry"), values.alias("values"), F.lit(is_new).alias("new"))

    folder = run_folder(spark, "links")
    prepared(old, False).unionByName(prepared(new, True)).write.parquet(path := os.path.join(folder, "records"))
    records = spark.read.parquet(path)

    def shared(a: str, b: str) -> Column:
        one, two = F.col("values")[names.index(a)], F.col("values")[names.index(b)]
        return F.when(one.isNotNull() & two.isNotNull(), F.xxhash64(F.lit(f"{a},{b}"), one, two))

    pairs_of_values = F.array_compact(F.array(*[shared(a, b) for a, b in itertools.combinations(identity, 2)]))
    blocks = records.select("*", F.explode(pairs_of_values).alias("block"))
    crowded = blocks.groupBy("block").count().where(F.col("count") > CROWD).select("block")
    blocks = blocks.join(crowded, "block", "left_anti")
    one = blocks.where(~F.col("new")).select("block", F.col("entry").alias("old"), F.col("values").alias("old_values"))
    two = blocks.where("new").select("block", F.col("entry").alias("new"), F.col("values").alias("new_values"))

    def level(i: int) -> Column:
        a, b = F.col("old_values")[i], F.col("new_values")[i]
        return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, AGREES).otherwise(DIFFERS)

    compared = one.join(two, "block").select("old", "new", F.array(*[level(i) for i in range(len(names))]).alias("pattern"))
    compared.distinct().write.parquet(path := os.path.join(folder, "candidates"))
    candidates = spark.read.parquet(path)

    sizes = {r.new: r["count"] for r in records.groupBy("new").count().collect()}
    patterns = {tuple(r.pattern): r["count"] for r in candidates.groupBy("pattern").count().collect()}
    fitted = match_probabilities(patterns, chance_agreement(records, len(names)), sizes.get(False, 0), sizes.get(True, 0))
    likely = [(list(p), x) for p, x in fitted.items() if x >= 0.5 and math.isfinite(x)]
    likely = F.broadcast(spark.createDataFrame(likely, "pattern array<int>, probability double"))
    scored = candidates.join(likely, "pattern")

    def likeliest(side: str, other: str) -> DataFrame:
        best = F.max(F.struct("probability", other)).alias("best")
        return scored.groupBy(side).agg(best).select(side, F.col(f"best.{other}").alias(other), F.col("best.probability").alias("match_probability"))

    mutual = likeliest("old", "new").join(likeliest("new", "old").select("old", "new"), ["old", "new"])
    return mutual.select(F.col("old.key").alias("old_key"), F.col("new.key").alias("new_key"), "match_probability")
