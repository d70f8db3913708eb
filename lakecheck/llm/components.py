"""Connected components of a link table, by alternating star contraction.

Each round links every node's larger neighbours to its smallest one, then
every node's smaller neighbours likewise.  The links end as one star per
component with its smallest node in the middle.  Rounds grow with the
logarithm of the longest chain.  Each round is a table in the shared folder,
so a lost executor costs one round at most, and no links reach the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.sources.tables import run_folder


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with the smallest neighbour (or u itself) of each u as ``m``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u").select(
        "u", "v", F.least("u", "least").alias("m")
    )


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: (id, component).

    ``links`` has two long columns; nulls and self-links are ignored, repeats
    and direction do not matter.  Ids without a link are not returned.
    """
    folder = run_folder(spark, "components")
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    edges.write.parquet(step := os.path.join(folder, "links"))
    edges = spark.read.parquet(step)
    before = None
    done = 0
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        large = _towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large.write.parquet(step := os.path.join(folder, f"large-{done}"))
        picked = _towards_smallest(spark.read.parquet(step))
        small = (
            picked.select("u", F.col("m").alias("v"))
            .union(picked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
        )
        small.write.parquet(step := os.path.join(folder, f"small-{done}"))
        edges = spark.read.parquet(step)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before, done = state, done + 1
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )
