"""Personal data in texts, and the words around it that give it away.

Addresses and numbers are found by their form.  Deleting them is not enough
where the words next to them occur with one person only.  How much a word tells
about an entity is measured on the whole corpus: by how many bits it narrows the
search for the entity (their pointwise mutual information), and how many are then
still missing.  Words that leave too few missing are marked for removal too, such as
a name that stands nowhere but beside one address.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.batches import map_frames
from lakecheck.llm.words import hashed_words
from lakecheck.sources.tables import read_input, run_folder

KINDS = ("email", "ip", "card", "phone", "term")
# Words on each side of an entity that may give it away.
CONTEXT_WORDS = 10
# A word is removed if after it at most so many bits are missing to tell the entity, and it gives
# at least so many: at 1 and 2, the entity is near every other occurrence of the word, and
# four times as frequent there as in the whole corpus.
MISSING_BITS = 1.0
GIVEN_BITS = 2.0
# Every word is taken to occur in half a document more, without the entity, so that one meeting proves less than many.
UNSEEN_DOCS = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind change no match; they keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        found = _DOMAIN.match(text, at) if begin < at else None
        if found:
            yield begin, found.end()
            done = found.end()
        at = text.find("@", max(done, at + 1))


def _is_ip(value: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))


def _is_card(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c in "0123456789"] if len(value) < 40 else []
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(c in "0123456789" for c in value) <= 15


def entities(text: str) -> list[tuple[int, int, int]]:
    """(begin, number of its kind, end) of each address and number, in order."""
    found = [(begin, 0, end) for begin, end in _emails(text)]
    for kind, pattern, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m.group())]
    return sorted(found)


def _context(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(entity, word, begin, end) of the words around each entity, but for words of entities."""
    words = next(hashed_words([text]))
    place = np.cumsum((np.frombuffer(words.texts[0] + b" ", dtype=np.uint8) & 0xC0) != 0x80) - 1
    begins, ends = place[words.start], place[words.end]
    taken = np.zeros(len(begins), dtype=bool)
    near = []
    for begin, kind, end in found:
        first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(begins, end, side="left")
        taken[first:last] = True
        near.append((f"{kind}:{text[begin:end].lower()}", max(0, first - CONTEXT_WORDS), last + CONTEXT_WORDS))
    hashes = words.hashes.view(np.int64)
    for name, low, high in near:
        around = np.flatnonzero(~taken[low:high]) + low
        entity = xxhash.xxh3_64_intdigest(name) >> 1
        for i in around:
            yield entity, hashes[i], begins[i], ends[i]


_FOUND = (
    "doc_id long, text_key long, begins array<int>, kinds array<int>, ends array<int>, entity array<long>, "
    "word array<long>, word_begin array<int>, word_end array<int>"
)


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in _FOUND.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
            found = entities(text) if text else []
            around = zip(*_context(text, found)) if found else ()
            rows.append((doc_id, key, *(zip(*found) if found else ([],) * 3), *(list(around) or ([],) * 4)))
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each word stands."""
    for batch in batches:
        for words in hashed_words(batch["text"]):
            own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            word, docs = np.unique(np.concatenate(own), return_counts=True)
            yield pd.DataFrame({"word": word.view(np.int64), "docs": docs})


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text, ...).

    Returns (doc_id, text_key, spans): an array of (begin, kind, end) in
    characters, ``end`` exclusive, in order of ``begin`` and then ``kind``, a number
    in KINDS.  Kind ``term`` marks words that reveal an entity next to them.  Null
    and empty texts have no spans.  ``text_key`` tells rows of one doc_id apart.
    """
    path = os.path.join(run_folder(spark, "personal-data"), "found")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    map_frames(texts, _search, _FOUND).write.parquet(path)
    found = spark.read.parquet(path)

    near = found.select(
        "doc_id", "text_key", F.inline(F.arrays_zip("entity", "word", "word_begin", "word_end"))
    )
    total = F.lit(float(found.count()))
    words = map_frames(texts.select("text"), _word_counts, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("word_docs"))
    entity_docs = near.select("entity", "doc_id").distinct().groupBy("entity").agg(F.count("*").alias("entity_docs"))
    together = near.select("entity", "word", "doc_id").distinct().groupBy("entity", "word").agg(F.count("*").alias("docs"))
    missing = F.log2((F.col("word_docs") + UNSEEN_DOCS) / F.col("docs"))
    revealing = (
        together.join(entity_docs, "entity")
        .join(words, "word")
        .where((missing <= MISSING_BITS) & (F.log2(total / F.col("entity_docs")) - missing >= GIVEN_BITS))
        .select("entity", "word")
    )
    terms = (
        near.join(revealing, ["entity", "word"])
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(
            F.collect_set(
                F.struct(F.col("word_begin").alias("begin"), F.lit(KINDS.index("term")).alias("kind"), F.col("word_end").alias("end"))
            ).alias("terms")
        )
    )
    base = F.transform(
        F.arrays_zip("begins", "kinds", "ends"),
        lambda x: F.struct(x["begins"].alias("begin"), x["kinds"].alias("kind"), x["ends"].alias("end")),
    )
    return found.join(
        terms, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left"
    ).select(
        "doc_id", "text_key", F.when(F.col("terms").isNull(), base).otherwise(F.array_sort(F.concat(base, "terms"))).alias("spans")
    )


def redacted(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with each span of ``spans`` (see :func:`personal_data`) replaced by its kind in brackets."""

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for text, found in zip(batch["text"], batch["spans"]):
                parts, done = [], 0
                for span in found if text else ():
                    if span["begin"] >= done:
                        parts += [text[done : span["begin"]], f"[{KINDS[span['kind']].upper()}]"]
                    done = max(done, span["end"])
                texts.append("".join(parts) + text[done:] if text else text)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    once = spans.dropDuplicates(["doc_id", "text_key"]).withColumnRenamed("doc_id", "id")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    return map_frames(docs.select("doc_id", "text").join(once, same).select("doc_id", "text", "spans"), replace, "doc_id long, text string")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document of ``folder``.

    ``base_sha256`` is the digest of the addresses and numbers alone, ``spans`` lists
    them and the revealing words, both as ``kind:begin:end`` joined by commas.
    """
    names = F.array(*map(F.lit, KINDS))
    term = KINDS.index("term")

    def count(kind: int) -> F.Column:
        # A second parameter of the condition would be the element's index, so the kind comes from outside.
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["begin"], x["end"])), ",")

    return personal_data(spark, read_input(spark, folder, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:term])),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != term)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
