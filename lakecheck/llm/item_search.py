"""Ranked search of a corpus for a set of items, with the roles of index and query reversed.

The items (questions, benchmark passages) are few and the documents many, so the
index is built over the items' terms and sent to the tasks.  Documents stream
through it: each one's term counts are looked up once and raise the scores of all
items that share a term.  A task keeps the best documents of each item only, and
these short lists are merged in the end, so no posting list over the documents is
ever built, moved or sorted.

A term is a run of letters, digits and characters beyond ASCII; only A-Z are
lower-cased.  Scores weigh rare terms higher, let repeats of a term add less and
less, and allow for the length of a document.  They are whole numbers, so they
don't depend on the order of summation.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.llm.best import BestRows
from lakecheck.sources.tables import read_input, run_folder

# Characters of item text whose terms go to the tasks at once.
BLOCK_CHARS = 2_000_000
# Share of the length allowance that depends on the document, in percent.
LENGTH_SHARE = 90
# Scores of documents and items, and pairs of a document's term and an item, held at once.
_CELLS = 2_000_000

_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, in UTF-8."""
    return text.encode("utf-8").translate(_TERM_BYTES).split() if text else []


@dataclass
class ItemIndex:
    """Items by the terms that they hold: term ``t`` is in ``items[first[t]:first[t + 1]]``."""

    ids: np.ndarray
    numbers: dict[bytes, int]
    first: np.ndarray
    items: np.ndarray


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of the items (item_id, text), each over about BLOCK_CHARS characters of them."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    blocks = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        own: dict[int, set[bytes]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(row.item_id, set()).update(terms(row.text))
        holders: dict[bytes, list[int]] = {}
        for place, item in enumerate(own):
            for term in own[item]:
                holders.setdefault(term, []).append(place)
        if holders:
            first = np.cumsum([0, *map(len, holders.values())])
            numbers = {term: number for number, term in enumerate(holders)}
            yield ItemIndex(np.array(list(own)), numbers, first, np.concatenate([np.array(x) for x in holders.values()]))


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document, the number of its terms and how often it has those in ``numbers``."""
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, own_terms, own_counts = [], [], []
            for text in batch.column("text"):
                all_terms = terms(text.as_py())
                counted = Counter(all_terms)
                shared = numbers.keys() & counted.keys()
                lengths.append(len(all_terms))
                own_terms.append([numbers[term] for term in shared])
                own_counts.append([counted[term] for term in shared])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (lengths, own_terms, own_counts), schema.types[1:])], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def _ranked(counted: DataFrame, index: ItemIndex, weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """The best documents of each item within each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(k, np.ones(len(index.ids)))
        held = np.diff(index.first)
        for batch in batches:
            ids, length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
            term, count = (batch.column(name).flatten().to_numpy() for name in ("terms", "counts"))
            allowance = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // total
            begins = np.cumsum([0, *pc.list_value_length(batch.column("terms")).to_numpy()])
            doc = np.repeat(np.arange(len(ids)), np.diff(begins))
            value = weights[term] * (1_000_000_000 * count // (1_000 * count + 8 * allowance[doc]))
            pairs = np.concatenate([[0], np.cumsum(held[term])])[begins]
            low = 0
            while low < len(ids):
                # As many documents as fit; one at least.
                high = max(low + 1, min(low + _CELLS // len(index.ids), int(np.searchsorted(pairs, pairs[low] + _CELLS, side="right")) - 1))
                own = slice(begins[low], begins[high])
                each = held[term[own]]
                entry = np.repeat(index.first[term[own]] - np.cumsum(each) + each, each) + np.arange(each.sum())
                scores = np.zeros((high - low) * len(index.ids), dtype=np.int64)
                np.add.at(scores, np.repeat(doc[own] - low, each) * len(index.ids) + index.items[entry], np.repeat(value[own], each))
                scores = scores.reshape(high - low, len(index.ids))
                row, item = np.nonzero(scores >= best.kth())
                best.add(item, ids[low + row], scores[row, item])
                low = high
        item, doc_id, score = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(index.ids[item]), pa.array(doc_id), pa.array(score)], names=["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each item (item_id, text).

    Returns (item_id, rank, doc_id, score) with ranks from 1 and scores above 0;
    equal scores are ranked by doc_id.  With N documents that have terms, L terms
    in all and n in one document, a term that df documents hold, tf times in this
    one, adds ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
    ``m = 10 + 90 * n * N // L``.

    Null and empty texts match nothing and don't count.  Rows that repeat a doc_id
    are documents of their own; those without one count in N, L and df but are not
    ranked.  Items that share an item_id are one item with all their terms; those
    without an id are left out.
    """
    folder = run_folder(docs.sparkSession, "item-search")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block, index in enumerate(item_indexes(items)):
        path = os.path.join(folder, f"counts-{block}")
        _term_counts(docs, index.numbers).where("length > 0").write.parquet(path)
        counted = docs.sparkSession.read.parquet(path)
        size = counted.agg(F.count("*").alias("documents"), F.sum("length").alias("total")).first()
        if not size.documents:
            continue
        weights = np.zeros(len(index.numbers), dtype=np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[row.term] = math.floor(1_000 * math.log((2 * size.documents + 2) / (2 * row["count"] + 1)))
        found = found.union(_ranked(counted, index, weights, size.documents, size.total, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best documents of ``folder`` for each item of its benchmark."""
    return best_documents(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
