"""Skew-safe operators against plain window functions on built data with a hot key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakecheck.functions.values import utc_hour_start
from lakecheck.operators.current import latest_per_key
from lakecheck.operators.ranking import rank_desc_within, top_n_within
from lakecheck.operators.sequence import neighbour_within


def _events(spark, n=3000, seed=11):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.35 else rnd.randint(1, 40)  # key 0 is hot
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        rows.append((key, ts, f"f{rnd.randint(0, 3)}", i, float(rnd.randint(0, 5))))
    return spark.createDataFrame(rows, "k long, ts timestamp, f string, n long, v double")


def test_neighbour_within_equals_window(spark):
    df = _events(spark)
    order = ["ts", "f", "n"]
    for direction, fn in (("prev", F.lag), ("next", F.lead)):
        got = neighbour_within(df, "k", order, utc_hour_start("ts"), ["v", "n"], direction, "x_")
        w = Window.partitionBy("k").orderBy(*order)
        want = df.withColumn("x_v", fn("v").over(w)).withColumn("x_n", fn("n").over(w))
        a = sorted(tuple(r) for r in got.select("n", "x_v", "x_n").collect())
        b = sorted(tuple(r) for r in want.select("n", "x_v", "x_n").collect())
        assert a == b, direction


def test_rank_equals_window_rank(spark):
    df = _events(spark).select(F.col("f").alias("g"), "v", "n")
    got = rank_desc_within(df, "g", "v", "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    assert sorted(tuple(x) for x in got.select("n", "r").collect()) == sorted(tuple(x) for x in want.select("n", "r").collect())


def test_top_n_keeps_first_rows(spark):
    df = _events(spark)
    got = top_n_within(df, "k", [F.desc("v"), F.asc("n")], 3, "p").collect()
    assert max(r["p"] for r in got) == 3
    by_key = {}
    for r in df.collect():
        by_key.setdefault(r["k"], []).append((-r["v"], r["n"]))
    want = {(k, n) for k, rows in by_key.items() for _, n in sorted(rows)[:3]}
    assert {(r["k"], r["n"]) for r in got} == want


def test_latest_per_key_equals_row_number(spark):
    df = _events(spark)
    got = latest_per_key(df, "k", ["ts", "f", "n"], ["ts", "f", "n", "v"])
    w = Window.partitionBy("k").orderBy(F.desc("ts"), F.desc("f"), F.desc("n"))
    want = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    cols = ["k", "ts", "f", "n", "v"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == sorted(tuple(r) for r in want.select(cols).collect())


def test_exact_median_equals_sorted_middle(spark):
    import statistics

    from lakecheck.operators.curate import exact_median

    df = _events(spark).select(F.col("f").alias("g"), "v")
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    groups = {}
    for r in df.collect():
        groups.setdefault(r["g"], []).append(r["v"])
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_median_and_rank_of_a_group_with_distinct_values(spark):
    import statistics

    from lakecheck.operators.curate import exact_median

    rnd = random.Random(5)
    values = [("big", rnd.uniform(-1e5, 3e5)) for _ in range(4_000)] + [("odd", v) for v in (1e300, -1e300, 0.0, 5.0)] + [(None, 3.0)]
    df = spark.createDataFrame(values, "g string, v double").repartition(5)
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    assert got == {g: statistics.median(v for k, v in values if k == g) for g in ("big", "odd", None)}
    ranks = {r["v"]: r["r"] for r in rank_desc_within(df, "g", "v", "r").where("g = 'big'").collect()}
    assert ranks == {v: i + 1 for i, v in enumerate(sorted((v for g, v in values if g == "big"), reverse=True))}
