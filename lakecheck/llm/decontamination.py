"""Documents that hold passages of a benchmark, found by spaced seeds.

A seed is a fixed mask over neighbouring words that ignores some of them, so
two passages share seeds although words were replaced.  Documents are looked up
against the seeds of the benchmark, and every hit is checked by comparing both
texts word by word along the alignment that it gives.

The benchmark is a stated query set: it goes to the tasks in blocks of bounded
size, and each block is held against all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.batches import map_frames
from lakecheck.llm.words import Words, hashed_words, windows
from lakecheck.sources.tables import read_input

# Positions that each mask compares within 8 neighbouring words.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 1, 2, 4, 5, 7), (0, 2, 3, 4, 6, 7), (0, 1, 3, 4, 5, 7))
SEED_WORDS = 8
# A leak is a stretch of aligned words of which at least 4 in 5 agree, and of which 13
# (of an item under 16 words, 4 in 5 of its words) do.
MIN_WORDS = 13
MIN_AGREEMENT = 0.8
# Characters of benchmark text that go to the tasks at once.
BLOCK_CHARS = 16_000_000
_FILTER_BITS = 22


def longest_agreement(same: np.ndarray) -> tuple[int, int, int]:
    """Begin, end and agreeing words of the best stretch in which 4 of 5 words agree.

    ``same`` tells for each aligned pair of words whether they agree.
    """
    score = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - MIN_AGREEMENT, -MIN_AGREEMENT))])
    # The last end for each begin at which the sum since then is not negative.
    latest = np.maximum.accumulate(score[::-1])[::-1]
    ends = np.searchsorted(-latest, -(score - 1e-9), side="right") - 1
    agreeing = np.concatenate([[0], np.cumsum(same)])
    found = agreeing[ends] - agreeing[np.arange(len(ends))]
    best = int(np.argmax(found))
    return best, int(ends[best]), int(found[best])


@dataclass
class SeedIndex:
    """Seeds of a block of benchmark items, by hash."""

    ids: list[int]
    texts: list[str]
    words: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        keys, item, at = [np.empty(0, dtype=np.uint64)], [], []
        for chunk in hashed_words(self.texts):
            for i in range(len(chunk.rows)):
                own = chunk.hashes[chunk.first[i] : chunk.first[i + 1]]
                for mask in MASKS:
                    seeds = windows(own, mask)
                    keys.append(seeds)
                    item.extend([len(self.words)] * len(seeds))
                    at.extend(range(len(seeds)))
                self.words.append(own)
        found = np.concatenate(keys)
        order = np.argsort(found, kind="stable")
        self.keys, self.item, self.at = found[order], np.array(item, dtype=int)[order], np.array(at, dtype=int)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def alignments(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct (item, place of the item's first word among ``hashes``) with a common seed."""
        found = [np.empty((0, 2), dtype=np.int64)]
        for mask in MASKS:
            seeds = windows(hashes, mask)
            place = np.flatnonzero(self.maybe[seeds >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(self.keys, seeds[place], side="left")
            count = np.searchsorted(self.keys, seeds[place], side="right") - low
            entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            found.append(np.column_stack([self.item[entry], np.repeat(place, count) - self.at[entry]]))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word in the text, first word in the item, agreeing words) of each leak."""
        for item, place in self.alignments(words.hashes):
            own = self.words[item]
            # An alignment may reach over the end of a text; each text is compared on its own.
            first_text = max(0, np.searchsorted(words.first, max(place, 0), side="right") - 1)
            for text in range(first_text, len(words.rows)):
                begin, end = max(place, words.first[text]), min(place + len(own), words.first[text + 1])
                if words.first[text] >= place + len(own):
                    break
                if end - begin < SEED_WORDS:
                    continue
                at, _, agreeing = longest_agreement(words.hashes[begin:end] == own[begin - place : end - place])
                if agreeing >= min(MIN_WORDS, int(np.ceil(MIN_AGREEMENT * len(own)))):
                    yield text, int(item), int(begin + at - words.first[text]), int(begin + at - place), agreeing


def seed_indexes(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """The benchmark (item_id, text) in blocks of about BLOCK_CHARS characters; nulls are left out."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        yield SeedIndex([r.item_id for r in rows], [r.text for r in rows])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item that share a passage, with its longest one.

    Returns (doc_id, item_id, doc_word, item_word, agreeing_words): where the
    passage starts, in words, and how many of its words agree.  Items under 8
    words and null or empty texts match nothing.
    """
    schema = "doc_id long, item_id long, doc_word int, item_word int, agreeing_words int"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in seed_indexes(benchmark):

        def search(batches: Iterator[pd.DataFrame], index: SeedIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (batch["doc_id"].iloc[words.rows[text]], index.ids[item], *rest)
                    for words in hashed_words(batch["text"])
                    for text, item, *rest in index.leaks(words)
                ]
                out = pd.DataFrame(rows, columns=["doc_id", "item_id", "doc_word", "item_word", "agreeing_words"], dtype=object)
                yield out.sort_values("agreeing_words", ascending=False, kind="stable").drop_duplicates(["doc_id", "item_id"])

        found = found.union(map_frames(docs.select("doc_id", "text"), search, schema))
    return found


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark of ``folder`` in its documents."""
    return benchmark_leaks(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark of ``folder``; columns are unchanged."""
    for index in seed_indexes(read_input(spark, folder, "benchmark")):

        def clean(batches: Iterator[pa.RecordBatch], index: SeedIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for words in hashed_words(batch.column("text").to_pylist()):
                    keep[[words.rows[text] for text, *_ in index.leaks(words)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
