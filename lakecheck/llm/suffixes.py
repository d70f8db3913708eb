"""Passages that stand word for word in several documents, by a sparse suffix array.

Of all suffixes of the corpus only those are kept that start at a minimiser:
the word position whose following words hash lowest within a window.  Equal
passages have equal minimisers, so every passage of MIN_WORDS words has at
least one suffix in the array.  The suffixes are sorted over the whole cluster,
neighbours that begin alike are matched, and each match is extended to the left
and the right as far as both texts agree.  Suffixes are ordered word by word up to
the length of a passage, so texts that go on alike are neighbours however many
others share their beginning.  A second sort goes by the words before the suffix,
for passages that end soon after a minimiser.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.llm.batches import map_frames
from lakecheck.llm.words import hashed_words, mix, windows
from lakecheck.sources.tables import read_input, run_folder

MIN_WORDS = 50
# A suffix is sorted by the hash of its first words, then by the single words after or before them.
SEED_WORDS = 16
# Any MIN_WORDS words hold this many seeds, of which the lowest is kept.
WINDOW = MIN_WORDS - SEED_WORDS + 1
# A passage reaches up to this many words beyond its lowest seed, to either side.
CONTEXT_WORDS = WINDOW - 1

_SUFFIX = "seed long, after binary, before binary, doc_id long, at int"


def minimisers(seeds: np.ndarray) -> np.ndarray:
    """Positions of the lowest seed of each window; equal seeds are told apart by position."""
    if len(seeds) < WINDOW:
        return np.empty(0, dtype=np.int64)
    low_bits = np.uint64(0xFFFF)
    order = (seeds & ~low_bits) | (mix(np.arange(len(seeds), dtype=np.uint64)) & low_bits)
    return np.unique(sliding_window_view(order, WINDOW).argmin(axis=1) + np.arange(len(seeds) - WINDOW + 1))


def contexts(hashes: np.ndarray, at: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Two bytes for each of the words after the seeds at ``at``, and for each before them, nearest first."""
    edge = np.zeros(CONTEXT_WORDS, dtype=">u2")
    words = sliding_window_view(np.concatenate([edge, hashes.astype(">u2"), edge]), CONTEXT_WORDS)
    key = f"V{2 * CONTEXT_WORDS}"
    after, before = words[at + CONTEXT_WORDS + SEED_WORDS], words[at][:, ::-1]
    return tuple(np.ascontiguousarray(x).view(key).ravel().tolist() for x in (after, before))


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for words in hashed_words(batch["text"], lower=False):
            # One frame for many texts: most texts have few suffixes.
            found = []
            for i, row in enumerate(words.rows):
                begin, end = words.first[i], words.first[i + 1]
                seeds = windows(words.hashes[begin:end], range(SEED_WORDS))
                at = minimisers(seeds)
                if len(at):
                    after, before = contexts(words.hashes[begin:end], at)
                    found.append((seeds[at].view(np.int64), after, before, np.full(len(at), ids[row]), words.start[begin:end][at]))
            if found:
                seed, after, before, doc_id, start = zip(*found)
                keys = {"seed": np.concatenate(seed), "after": list(chain(*after)), "before": list(chain(*before))}
                yield pd.DataFrame({**keys, "doc_id": np.concatenate(doc_id), "at": np.concatenate(start)})


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of neighbours with an equal first seed; and the outermost rows of the partition, paired with nothing."""
    last = None
    for batch in batches:
        if last is None:
            yield batch.iloc[:1].assign(other_id=None, other_at=None)
        else:
            batch = pd.concat([last, batch], ignore_index=True)
        one, two = batch.iloc[:-1].reset_index(drop=True), batch.iloc[1:].reset_index(drop=True)
        two[["other_id", "other_at"]] = one[["doc_id", "at"]]
        yield two[(one["seed"] == two["seed"]) & (one["doc_id"] != two["doc_id"])]
        last = batch.iloc[-1:]
    if last is not None:
        yield last.assign(other_id=None, other_at=None)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    n, done, step = min(len(a), len(b)), 0, 256
    while done < n:
        differ = np.flatnonzero(a[done : min(done + step, n)] != b[done : min(done + step, n)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def common_passages(one: bytes, two: bytes, anchors: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(begin, end, begin in ``two``, words) of each passage of whole words around ``anchors``."""
    a, b = np.frombuffer(one, dtype=np.uint8), np.frombuffer(two, dtype=np.uint8)
    reached: dict[int, int] = {}
    for i, j in sorted(anchors):
        if i < reached.get(i - j, 0):
            continue
        end = i + _agreeing(a[i:], b[j:])
        begin = i - _agreeing(a[:i][::-1], b[:j][::-1])
        reached[i - j] = end
        # A word cut off at either side does not count.
        shift = j - i
        if end < len(one) and not one[end : end + 1].isspace() or end + shift < len(two) and not two[end + shift : end + shift + 1].isspace():
            while end > begin and not one[end - 1 : end].isspace():
                end -= 1
        if begin and not one[begin - 1 : begin].isspace() or begin + shift and not two[begin + shift - 1 : begin + shift].isspace():
            while begin < end and not one[begin : begin + 1].isspace():
                begin += 1
        passage = one[begin:end]
        begin, end = begin + len(passage) - len(passage.lstrip()), end - len(passage) + len(passage.rstrip())
        words = len(passage.split())
        if words >= MIN_WORDS:
            yield begin, end, begin + shift, words


def _extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "begin", "end", "other_id", "other_begin", "words"]
    for batch in batches:
        rows = []
        for r in batch.itertuples():
            one, two = r.text.encode("utf-8"), r.other_text.encode("utf-8")
            for begin, end, other, words in common_passages(one, two, [(x["at"], x["other_at"]) for x in r.anchors]):
                chars = len(one[:begin].decode("utf-8"))
                length = len(one[begin:end].decode("utf-8"))
                rows.append((r.doc_id, chars, chars + length, r.other_id, len(two[:other].decode("utf-8")), words))
        yield pd.DataFrame(rows, columns=columns)


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that ``docs`` (doc_id, text, ...) have in common.

    Returns (doc_id, begin, end, other_id, other_begin, words); offsets are
    characters, ``end`` is exclusive.  Of all documents that share a passage each
    is matched with a neighbour in suffix order, not with every other one, so the
    result grows with the number of documents.  Passages are equal in every
    character.  Null texts, texts under 50 words and rows without a doc_id have
    none; rows that repeat a doc_id are one document and are not matched with
    each other.
    """
    folder = run_folder(spark, "passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := os.path.join(folder, name))
        return spark.read.parquet(path)

    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    suffixes = stored(map_frames(texts, _suffixes, _SUFFIX), "suffixes")

    def neighbours(context: str) -> DataFrame:
        order = ["seed", context, "doc_id", "at"]
        found = stored(
            map_frames(
                suffixes.select(*order).repartitionByRange(*order).sortWithinPartitions(*order),
                _neighbours,
                f"seed long, {context} binary, doc_id long, at int, other_id long, other_at int",
            ),
            f"neighbours-{context}",
        )
        # The last suffix of a partition and the first of the next: two rows for each partition.
        previous = Window.orderBy(*order)
        edges = (
            found.where("other_id is null")
            .withColumn("other_id", F.lag("doc_id").over(previous))
            .withColumn("other_at", F.lag("at").over(previous))
            .withColumn("other_seed", F.lag("seed").over(previous))
            .where("other_seed = seed and other_id <> doc_id")
            .drop("other_seed")
        )
        return found.where("other_id is not null").unionByName(edges).drop(context)

    later = F.col("doc_id") > F.col("other_id")
    pairs = stored(
        neighbours("after")
        .union(neighbours("before"))
        .select(
            F.greatest("doc_id", "other_id").alias("doc_id"),
            F.least("doc_id", "other_id").alias("other_id"),
            F.struct(
                F.when(later, F.col("at")).otherwise(F.col("other_at")).alias("at"),
                F.when(later, F.col("other_at")).otherwise(F.col("at")).alias("other_at"),
            ).alias("anchor"),
        )
        .groupBy("doc_id", "other_id")
        .agg(F.collect_set("anchor").alias("anchors")),
        "pairs",
    )
    matched = pairs.select("doc_id").union(pairs.select("other_id")).distinct()
    needed = stored(texts.join(matched, "doc_id", "left_semi"), "texts")
    both = pairs.join(needed, "doc_id").join(
        needed.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text")), "other_id"
    )
    return map_frames(both, _extend, "doc_id long, begin int, end int, other_id long, other_begin int, words int")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents of ``folder`` share with others, listed under each document that holds them.

    A match has a row for either side, so ``doc_id`` names every document with a shared passage.
    """
    found = repeated_passages(spark, read_input(spark, folder, "documents"))
    swapped = "other_id as doc_id, other_begin as begin, other_begin + end - begin as end, doc_id as other_id, begin as other_begin, words"
    sides = F.array(F.struct(*found.columns), F.expr(f"struct({swapped})"))
    return found.select(F.explode(sides).alias("side")).select("side.*")
