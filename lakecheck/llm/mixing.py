"""Order documents so that every stretch of the corpus holds its sources by target weight.

Each source's documents, shuffled, are cut into blocks of equal length.  If all
sources were read at once, each as fast as its weight says, block ``k`` of a
source would begin and end at certain times.  Pfair scheduling makes these its
release time and deadline, rounded outwards to slots of one block; of the
released blocks, that with the earliest deadline comes next.  At any slot each
source is then less than one block away from its target, however long the corpus.

A source that runs out leaves its slots to the others, whose weights are scaled
up; no document is dropped or repeated.  Documents are placed by DataFrame
functions; only the order of the blocks is worked out in one place.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.sources.tables import read_input

BLOCK_CHARS = 100_000
# Every source's documents are numbered in this many parts at once.
PARTS = 8_192
# Target weights are source sizes to this power: large sources count less than their size, small ones more.
TEMPERING = 0.5


def source_sizes(sizes: DataFrame) -> dict[str, int]:
    """Characters by source."""
    return {r.mix_source: r.chars for r in sizes.groupBy("mix_source").agg(F.sum("chars").alias("chars")).collect()}


def tempered(sizes: dict[str, int], power: float = TEMPERING) -> dict[str, float]:
    return {source: max(chars, 1) ** power for source, chars in sizes.items()}


def _windows(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Release time and deadline of every block, by source and number."""
    finish = blocks / weights
    order = np.argsort(finish, kind="stable")
    # Before the i-th source ends, i sources are used up and the others go on.
    used = np.concatenate([[0], np.cumsum(blocks[order])])
    active = np.concatenate([np.cumsum(weights[order][::-1])[::-1], [0.0]])

    def slots(clock: np.ndarray) -> np.ndarray:
        ended = np.searchsorted(finish[order], clock)
        return used[ended] + clock * active[ended]

    source = np.repeat(np.arange(len(blocks)), blocks)
    nth = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    # Sums that are whole but for rounding count as whole.
    release = np.floor(slots(nth / weights[source]) + 1e-6).astype(np.int64)
    return release, np.ceil(slots((nth + 1) / weights[source]) - 1e-6).astype(np.int64)


def _earliest_deadlines_first(release: np.ndarray, deadline: np.ndarray) -> np.ndarray:
    """Slot of each block."""
    coming, times, ends = np.argsort(release, kind="stable").tolist(), release.tolist(), deadline.tolist()
    slots = np.empty(len(coming), dtype=np.int64)
    ready: list[tuple[int, int]] = []
    at = 0
    for slot in range(len(coming)):
        while at < len(coming) and (times[coming[at]] <= slot or not ready):
            heapq.heappush(ready, (ends[coming[at]], coming[at]))
            at += 1
        slots[heapq.heappop(ready)[1]] = slot
    return slots


def schedule(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float]) -> DataFrame:
    """One row per source: ``mix_slots``, ``mix_releases`` and ``mix_deadlines`` of its blocks.

    Sources without a positive weight follow after all others, by their size.
    """
    weighted = [s for s in sorted(blocks) if weights.get(s, 0) > 0]
    others = [s for s in sorted(blocks) if not weights.get(s, 0) > 0]
    rows, first = [], 0
    for group, shares in ((weighted, weights), (others, blocks)):
        if group:
            counts, share = np.array([blocks[s] for s in group]), np.array([shares[s] for s in group], dtype=float)
            release, deadline = _windows(counts, share / share.sum())
            ends = np.cumsum(counts)[:-1]
            parts = [np.split(x + first, ends) for x in (_earliest_deadlines_first(release, deadline), release, deadline)]
            rows += [(s, *(x.tolist() for x in own)) for s, *own in zip(group, *parts)]
            first += int(counts.sum())
    return spark.createDataFrame(
        rows, "mix_source string, mix_slots array<long>, mix_releases array<long>, mix_deadlines array<long>"
    )


def mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``mix_slot``, the place of the document's block in the mixed corpus.

    Also ``mix_block`` (number within the source), ``mix_release`` and
    ``mix_deadline``.  ``weights`` are target weights by source, by default the
    tempered sizes.  A document stands in the block in which it begins.  Null
    sources count as one source with the empty name, null texts as empty ones;
    repeated rows are placed one by one.
    """
    source = F.coalesce("source", F.lit("")).alias("mix_source")
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    part = F.shiftrightunsigned(shuffled, 64 - (PARTS - 1).bit_length()).cast("int")
    before = Window.partitionBy("mix_source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        docs.select(source, part.alias("mix_part"), chars.alias("chars"))
        .groupBy("mix_source", "mix_part")
        .agg(F.sum("chars").alias("chars"))
    )
    totals = source_sizes(sizes)
    blocks = {s: n // BLOCK_CHARS + 1 for s, n in totals.items()}
    plans = schedule(docs.sparkSession, blocks, tempered(totals) if weights is None else weights)

    own = [c for c in docs.columns if not c.startswith("mix_")]
    earlier = Window.partitionBy("mix_source", "mix_part").orderBy("mix_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        docs.select(*own, source, part.alias("mix_part"), shuffled.alias("mix_key"), chars.alias("mix_chars"))
        .withColumn("mix_chars", F.coalesce(F.sum("mix_chars").over(earlier), F.lit(0)))
        .join(
            sizes.select("mix_source", "mix_part", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("mix_before")),
            ["mix_source", "mix_part"],
        )
        .withColumn("mix_block", F.floor((F.col("mix_before") + F.col("mix_chars")) / BLOCK_CHARS))
        .join(F.broadcast(plans), "mix_source")  # three numbers for each block
    )
    block = F.col("mix_block").cast("int")
    return placed.select(
        *own,
        "mix_block",
        F.get("mix_slots", block).alias("mix_slot"),
        F.get("mix_releases", block).alias("mix_release"),
        F.get("mix_deadlines", block).alias("mix_deadline"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document of ``folder`` in the mixed corpus."""
    docs = read_input(spark, folder, "documents").select("doc_id", "source", "text")
    return mixed_order(docs).drop("text")


def in_mixed_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` sorted by their place in the mixed corpus, which is added as ``mix_slot``."""
    mixed = mixed_order(docs).drop("mix_block", "mix_release", "mix_deadline")
    return mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "doc_id")
