"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles.  Every permutation
of the shingle hashes gives two signature values, its smallest and its largest
image, so a signature costs half as many hash evaluations as one of minima
alone.  Bands of signature values put similar sets into common buckets; a link
is made only after the full sets are compared.

No bucket is compared pair by pair as a whole.  First its members are linked by a
tree of their most similar signatures, one comparison of full sets for each
member; that joins groups of copies, however large.  Only members that are in
different components after that are compared with each other, in blocks of
bounded size, so no link between components is lost; no pair leaves its task
but for the links found.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.batches import map_frames, whole_groups
from lakecheck.llm.components import connected_components
from lakecheck.llm.words import hashed_words, mix, shingle_set
from lakecheck.sources.tables import read_input, run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
# 48 bands of 6 values: sets at similarity 0.75 share no band with probability 9e-5.
BANDS = 48
BAND_VALUES = 6
# Members of a bucket compared at a time; larger buckets are compared block by block.
BLOCK = 256
# Signatures of sets at similarity 0.75 agree in less than 0.65 of their 288 values with probability 5e-5.
MIN_AGREEMENT = 0.65

_rng = np.random.default_rng(20_11)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, len(_FACTORS), dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest image of the set under each permutation."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(_FACTORS), dtype=np.uint64)
    for begin in range(0, len(shingles), 512):
        images = shingles[begin : begin + 512] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(low, images.min(axis=1), out=low)
        np.maximum(high, images.max(axis=1), out=high)
    return np.column_stack([low, high]).ravel()


def _sketches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    band_no = np.arange(BANDS, dtype=np.uint64)
    place = np.arange(1, 2 * BAND_VALUES, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        ids = batch["doc_id"]
        for words in hashed_words(batch["text"]):
            out = []
            for i, row in enumerate(words.rows):
                shingles = shingle_set(words.hashes[words.first[i] : words.first[i + 1]], SHINGLE_WORDS)
                if not len(shingles):
                    out.append((ids.iloc[row], 0, None, None, None))
                    continue
                values = signature(shingles)
                bands = mix((values.reshape(BANDS, -1) * place).sum(axis=1, dtype=np.uint64) + band_no)
                key = xxhash.xxh3_128_digest(shingles.tobytes())
                out.append((ids.iloc[row], len(shingles), key, bands.view(np.int64), mix(values).astype(np.uint8).tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_key", "bands", "marks"], dtype=object)


def _shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    for words in hashed_words(texts):
        for i in range(len(words.rows)):
            yield shingle_set(words.hashes[words.first[i] : words.first[i + 1]], SHINGLE_WORDS)


def _compare_sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = np.zeros(len(batch), dtype=bool)
        sets = _shingle_sets(chain.from_iterable(zip(batch["text_a"], batch["text_b"])))
        for i, (one, two) in enumerate(zip(sets, sets)):
            keep[i] = _similar(one, two)
        yield batch.loc[keep, ["a", "b"]]


def _marks(batch: pd.DataFrame) -> np.ndarray:
    """One byte of each signature value, a row per document."""
    return np.frombuffer(b"".join(batch["marks"]), dtype=np.uint8).reshape(len(batch), -1)


def _tree(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of a spanning tree of the most similar rows, without those that are too different."""
    rest = np.arange(1, len(marks))
    nearest, parent = (marks[rest] == marks[0]).mean(axis=1), np.zeros(len(rest), dtype=int)
    while len(rest):
        best = int(np.argmax(nearest))
        row = rest[best]
        if nearest[best] >= MIN_AGREEMENT:
            yield parent[best], row
        rest, nearest, parent = (np.delete(x, best) for x in (rest, nearest, parent))
        agreement = (marks[rest] == marks[row]).mean(axis=1)
        parent = np.where(agreement > nearest, row, parent)
        nearest = np.maximum(agreement, nearest)


def _pairs(nodes: np.ndarray, one: np.ndarray, two: np.ndarray) -> pd.DataFrame:
    found = np.sort(np.column_stack([nodes[one], nodes[two]]), axis=1)
    return pd.DataFrame(found[found[:, 0] != found[:, 1]], columns=["a", "b"])


def _nearest_pairs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The tree of likely links of each block of a bucket."""
    for batch, begins in whole_groups(batches, ["bucket", "block"]):
        marks, nodes, sizes = _marks(batch), batch["node"].to_numpy(), np.diff(begins)
        two = begins[:-1][sizes == 2]
        two = two[(marks[two] == marks[two + 1]).mean(axis=1) >= MIN_AGREEMENT]
        yield _pairs(nodes, two, two + 1)
        for begin, end in zip(begins[:-1][sizes > 2], begins[1:][sizes > 2]):
            links = np.array(list(_tree(marks[begin:end])), dtype=int).reshape(-1, 2) + begin
            yield _pairs(nodes, links[:, 0], links[:, 1])


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    common = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * common >= MIN_SIMILARITY_PCT * (len(one) + len(two) - common)


def _links_across(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join different components, found within one pair of blocks of a bucket.

    Full sets are compared here, so only links leave the task, and no more of them
    than join its components.
    """
    for batch, begins in whole_groups(batches, ["bucket", "low", "high"]):
        marks, bands = _marks(batch), np.stack(batch["bands"])
        nodes, roots, sizes, block, bucket = (batch[c].to_numpy().copy() for c in ("node", "component", "n_shingles", "block", "bucket"))
        within, texts = (batch["low"] == batch["high"]).to_numpy(), batch["text"].to_numpy()
        links = []
        for begin, end in zip(begins[:-1], begins[1:]):
            sets: dict[int, np.ndarray] = {}
            for i in range(begin, end - 1):
                rest = np.arange(i + 1, end)
                rest = rest[(roots[rest] != roots[i]) & (within[i] | (block[rest] != block[i]))]
                rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= MIN_SIMILARITY_PCT * np.maximum(sizes[rest], sizes[i])]
                rest = rest[(marks[rest] == marks[i]).mean(axis=1) >= MIN_AGREEMENT]
                # Two sets that share several buckets are compared in the first of them.
                rest = rest[bands[i][(bands[rest] == bands[i]).argmax(axis=1)] == bucket[i]]
                for j in rest:
                    if roots[j] == roots[i]:
                        continue
                    for row in (i, j):
                        if row not in sets:
                            sets[row] = next(_shingle_sets([texts[row]]))
                    if _similar(sets[i], sets[j]):
                        links.append((i, j))
                        own = roots[begin:end]
                        own[own == roots[j]] = roots[i]
        found = np.array(links, dtype=int).reshape(-1, 2)
        yield _pairs(nodes, found[:, 0], found[:, 1])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full texts are similar enough."""
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(_compare_sets, "a long, b long")
    )


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Class of near duplicates of every row of ``docs`` (doc_id, text, ...).

    Returns (doc_id, n_shingles, component_id, kept): the size of the document's
    shingle set, the smallest doc_id reachable over links, and whether that is
    the document itself.  Documents link where their shingle sets have a Jaccard
    similarity of 0.75 or more.  Null, empty and blank texts have no shingles and
    link with nothing.  A row without a doc_id takes no part in links: its
    component is null and it is kept.  Rows that repeat a doc_id are one document
    with the links of all its rows.
    """
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := os.path.join(folder, name))
        return spark.read.parquet(path)

    sketches = stored(
        map_frames(
            docs.select("doc_id", "text"), _sketches, "doc_id long, n_shingles long, set_key binary, bands array<long>, marks binary"
        ),
        "sketches",
    )
    # Equal sets are one node, whatever their number.
    nodes = stored(
        sketches.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node")),
        "nodes",
    )
    sets = stored(
        sketches.join(nodes.select(F.col("node").alias("doc_id"), "set_key"), ["doc_id", "set_key"]).drop("set_key"), "sets"
    )
    entries = sets.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("long")
    members = stored(
        entries.join(buckets, "bucket").withColumn("block", F.pmod(F.xxhash64("node", "bucket"), blocks)), "members"
    )
    signatures = sets.withColumnRenamed("doc_id", "node")
    texts = stored(
        docs.select("doc_id", "text").join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"),
        "texts",
    )

    nearest = (
        members.select("bucket", "block", "node")
        .join(signatures.select("node", "marks"), "node")
        .repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block")
        .mapInPandas(_nearest_pairs, "a long, b long")
    )
    links = stored(_confirmed(nearest.distinct(), texts), "links")
    copies = sketches.where("set_key is not null").join(nodes, "set_key").where("doc_id <> node").select("doc_id", "node")
    joined = connected_components(spark, links)

    # What remains of a bucket: members of different components, in blocks compared two by two.
    placed = members.join(joined.select(F.col("id").alias("node"), "component"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    paired = (
        placed.where("members > 2")
        .join(mixed.select("bucket"), "bucket", "left_semi")
        .join(signatures, "node")
        .join(texts.withColumnRenamed("doc_id", "node"), "node")
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
        .drop("members", "with")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
    )
    across = paired.mapInPandas(_links_across, "a long, b long")
    classes = connected_components(spark, joined.union(across).union(copies))

    return (
        sketches.select("doc_id", "n_shingles")
        .join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document in ``folder``."""
    return near_duplicate_classes(spark, read_input(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate class; its columns are unchanged.

    Documents without a doc_id stay; rows that repeat a doc_id stay or go together.
    """
    dropped = near_duplicate_classes(spark, docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
