"""Alignment of two tokenizers over a corpus, for distillation and vocabulary transfer.

Two tokenizers cut a text at different places.  Where both end a token at the same
byte, the text falls into groups of tokens that cover the same bytes.  The shared
cuts are found by divide and conquer: look for a common end near the middle of an
interval by bisecting both lists of ends in turn, split there, and go on with both
halves; an interval without a common end inside is a group.  All intervals of a run
of texts are halved together.

Tokens that end together are linked.  Counted over the corpus, the links say which
token of one vocabulary stands most often for one of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.sources.tables import read_input, run_folder

# Bytes of text that are tokenized together; a longer single text is tokenized on its own.
RUN_BYTES = 1_000_000
# Links of texts that are looked up together.
RUN_LINKS = 1_000_000
# Linked pairs of tokens whose counts go to the tasks at once.
BLOCK_PAIRS = 2_000_000

_PAIR = 1 << 32


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level vocabulary in the JSON format of ``tokenizers``; it sees each text with a space before it.

    Its tokens always spell the text.  Such vocabularies split a text by one fixed pattern
    first; here they must have no steps besides, and number merged tokens by rank.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, model: bytes) -> None:
        from tiktoken import Encoding

        read = json.loads(model)
        own, vocabulary = read["model"], read["model"]["vocab"]
        merged = [vocabulary["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in own["merges"]]
        plain = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items() <= (read["pre_tokenizer"] or {}).items()
        if read["normalizer"] or not plain or merged != sorted(merged):
            raise ValueError("not a plain byte-level vocabulary with merged tokens numbered by rank")
        byte_of = _byte_of_character()
        special = {token["id"] for token in read.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items() if number not in special}
        self.encoding = Encoding("byte-level", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token
        self.lengths = np.array([*map(len, self.tokens)])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Token ids of each text, and whether they spell it."""
        return [self.encoding.encode_to_numpy(" " + text) for text in texts], np.ones(len(texts), dtype=bool)


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before each text by itself.

    Where its pieces hold spaces at their start only, as is usual, no piece reaches into the
    next word.  Words are then encoded one by one, and those seen lately only once.
    """

    KEPT_WORDS = 200_000

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        numbers = list(range(self.processor.get_piece_size()))
        pieces = self.processor.id_to_piece(numbers)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
            for i, piece in zip(numbers, pieces, strict=True)
        ]
        self.lengths = np.array([*map(len, self.tokens)])
        by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        # Each word comes with the spaces before it, the last one also with those after it.
        self.words = re.compile(r" +[^ ]+(?: +\Z)?| +\Z" if by_word else r"(?s).+")
        # Ids of each word as packed 32-bit numbers.
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Token ids of each text, and whether they spell it."""
        if len(self.known) > self.KEPT_WORDS:
            self.known, self.changed = {}, set()
        split = [self.words.findall(" " + text) for text in texts]
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        self._learn(new, self.processor.encode([word[1:] for word in new], num_threads=1))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), dtype=np.int32) for own in split]
        return ids, np.array([self.changed.isdisjoint(own) if self.changed else True for own in split], dtype=bool)

    def _learn(self, words: list[str], ids: list[list[int]]) -> None:
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=ends[-1])
        packed = flat.tobytes()
        self.known.update((word, packed[4 * low : 4 * high]) for word, (low, high) in zip(words, pairwise(ends.tolist()), strict=True))
        spelled = [word.encode("utf-8") for word in words]
        bytes_before = np.concatenate([[0], np.cumsum(self.lengths[flat])])[ends]
        whole = np.array_equal(bytes_before, np.cumsum([0, *map(len, spelled)]))
        if not (whole and b"".join(map(self.tokens.__getitem__, flat.tolist())) == b"".join(spelled)):
            own = (b"".join(map(self.tokens.__getitem__, x)) for x in ids)
            self.changed.update(word for word, x, y in zip(words, own, spelled, strict=True) if x != y)


@cache
def _tokenizer(kind: type, model: bytes) -> ByteLevelTokenizer | PieceTokenizer:
    """One tokenizer for all batches of a worker."""
    return kind(model)


def shared_cuts(a: np.ndarray, b: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> np.ndarray:
    """Ends that both sorted lists hold, within intervals that end at a common end.

    Interval ``i`` has the ends ``a[a_first[i]:a_first[i + 1]]`` and
    ``b[b_first[i]:b_first[i + 1]]``.  Returns the places in ``a`` of all common ends, sorted.
    """
    low, high = a_first[:-1].astype(np.int64), a_first[1:].astype(np.int64) - 1
    b_low, b_high = b_first[:-1].astype(np.int64), b_first[1:].astype(np.int64) - 1
    found = [high[high >= low]]
    # Each interval has its own common end at ``high``; others are looked for in low ... high - 1.
    while len(open_ := np.flatnonzero((low < high) & (b_low < b_high))):
        low, high, b_low, b_high = low[open_], high[open_], b_low[open_], b_high[open_]
        cut, b_cut = np.full(len(low), -1), np.full(len(low), -1)
        middle = (low + high) // 2
        for step in (1, -1):
            # From the middle on upwards, and where nothing is found, downwards.
            rest = np.flatnonzero(cut < 0)
            at = middle[rest] if step > 0 else middle[rest] - 1
            while True:
                inside = (at >= low[rest]) & (at < high[rest])
                rest, at = rest[inside], at[inside]
                if not len(rest):
                    break
                other = np.searchsorted(b, a[at]) if step > 0 else np.searchsorted(b, a[at], side="right") - 1
                inside = (other >= b_low[rest]) & (other < b_high[rest])
                rest, at, other = rest[inside], at[inside], other[inside]
                same = a[at] == b[other]
                cut[rest[same]], b_cut[rest[same]] = at[same], other[same]
                rest, other = rest[~same], other[~same]
                at = np.searchsorted(a, b[other]) if step > 0 else np.searchsorted(a, b[other], side="right") - 1
        split = cut >= 0
        found.append(cut[split])
        # Both halves side by side: bisecting for sorted values is much faster.
        low, high = np.column_stack([low[split], cut[split] + 1]).ravel(), np.column_stack([cut[split], high[split]]).ravel()
        b_low, b_high = np.column_stack([b_low[split], b_cut[split] + 1]).ravel(), np.column_stack([b_cut[split], b_high[split]]).ravel()
    return np.sort(np.concatenate(found))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))


def _aligned_run(texts: list[str], tokenizers: tuple[ByteLevelTokenizer, PieceTokenizer]) -> list[pa.Array]:
    """Token ids and group sizes of both sides for each text."""
    ids, spelled = zip(*(tokenizer.encode(texts) for tokenizer in tokenizers), strict=True)
    whole = np.array([bool(text) for text in texts]) & spelled[0] & spelled[1]
    ends, firsts, flat = [], [], []
    for tokenizer, own in zip(tokenizers, ids, strict=True):
        kept = [x for x, keep in zip(own, whole, strict=True) if keep]
        firsts.append(np.concatenate([[0], np.cumsum(np.where(whole, [*map(len, own)], 0))]))
        flat.append(np.concatenate([np.empty(0, dtype=np.int64), *kept]))
        ends.append(np.cumsum(tokenizer.lengths[flat[-1]]))
    cuts = shared_cuts(*ends, *firsts)
    b_cuts = np.searchsorted(ends[1], ends[0][cuts])
    groups = np.diff(np.searchsorted(cuts, firsts[0]))
    return [
        *(_lists(tokens, np.diff(own)) for tokens, own in zip(flat, firsts, strict=True)),
        *(_lists(np.diff(own, prepend=-1), groups) for own in (cuts, b_cuts)),
    ]


_COLUMNS = {"doc_id": "long", "a_ids": "array<int>", "b_ids": "array<int>", "a_sizes": "array<int>", "b_sizes": "array<int>"}


def _aligner(spark: SparkSession, byte_level_model: str, piece_model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that aligns batches of (doc_id, text) in a task; the models travel with it."""
    models = []
    for path in (byte_level_model, piece_model):
        with open(path, "rb") as file:
            models.append(file.read())
    sent = spark.sparkContext.broadcast(tuple(models))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizer(ByteLevelTokenizer, sent.value[0]), _tokenizer(PieceTokenizer, sent.value[1])
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            low = 0
            while low < batch.num_rows:
                before = size[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(size, before + RUN_BYTES, side="right")))
                texts = [text or "" for text in batch.column("text").slice(low, high - low).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), *_aligned_run(texts, tokenizers)], names=list(_COLUMNS))
                low = high

    return align


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def aligned_tokens(docs: DataFrame, byte_level_model: str, piece_model: str) -> DataFrame:
    """Both tokenizers' tokens of each text of ``docs`` (doc_id, text), in groups that cover the same bytes.

    The models are files of a byte-level vocabulary (JSON) and of a piece vocabulary.
    Returns (doc_id, a_ids, b_ids, a_sizes, b_sizes): the token ids of both sides in
    order, and how many of them each group has.  Names of special tokens in a text
    are plain text.  A text that is null or empty, or that a tokenizer changes so that its
    tokens no longer spell it, has no tokens.  Repeated rows stay, and so do rows without an id.
    """
    align = _aligner(docs.sparkSession, byte_level_model, piece_model)
    return _texts(docs).mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items()))


def _flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin."""
    column = batch.column(name)
    return column.flatten().to_numpy().astype(np.int64, copy=False), np.cumsum([0, *pc.list_value_length(column).to_numpy()])


def _links(batch: pa.RecordBatch) -> pa.Array:
    """The tokens that end each group of aligned texts, as one number for each pair."""
    a, b = (_flat(batch, f"{side}_ids")[0][np.cumsum(_flat(batch, f"{side}_sizes")[0]) - 1] for side in "ab")
    return pa.LargeListArray.from_arrays(pa.array(_flat(batch, "a_sizes")[1]), pa.array(b * _PAIR + a)).cast(pa.list_(pa.int64()))


def linked_pairs(links: DataFrame) -> DataFrame:
    """How often each pair stands in the column ``links`` of all rows: (pair, links, best).

    ``best`` tells whether no other ``a`` token is linked with the pair's ``b`` token more often.
    """
    pairs = links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("links"))
    pairs = pairs.withColumn("b_id", F.expr(f"pair div {_PAIR}"))
    highest = pairs.groupBy("b_id").agg(F.max("links").alias("highest"))
    return pairs.join(highest, "b_id").select("pair", "links", (F.col("links") == F.col("highest")).alias("best"))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about RUN_LINKS links."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("links")).to_numpy())
        for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(ends // RUN_LINKS)) + 1):
            if len(rows):
                yield batch.slice(rows[0], len(rows))


@cache
def _numerals(bits: int) -> np.ndarray:
    """Numbers below ``2**bits`` as text: followed by a comma, then by ``|``, then by ``;``."""
    return np.array([f"{number}{mark}" for mark in ",|;" for number in range(1 << bits)], dtype=object)


def _group_texts(batch: pa.RecordBatch) -> list[str]:
    """Each row's groups as text: ids joined by commas, ``|`` between the sides and ``;`` between groups."""
    ids, begins = zip(*(_flat(batch, f"{side}_ids") for side in "ab"), strict=True)
    sizes = [_flat(batch, f"{side}_sizes")[0] for side in "ab"]
    bits = max(int(own.max(initial=0)).bit_length() for own in ids)
    ends = [np.cumsum(own) for own in sizes]
    # Tokens of the other side that stand before each group's own.
    ahead = [ends[1] - sizes[1], ends[0]]
    entry = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    for side in (0, 1):
        own = ids[side].copy()
        own[ends[side] - 1] += (side + 1) << bits
        entry[np.arange(len(own)) + np.repeat(ahead[side], sizes[side])] = own
    text, begin = _numerals(bits)[entry], begins[0] + begins[1]
    return ["".join(text[low:high])[:-1] for low, high in zip(begin[:-1], begin[1:], strict=True)]


def alignment_report(docs: DataFrame, byte_level_model: str, piece_model: str) -> DataFrame:
    """One row for each text of ``docs``: how its tokens are grouped and how usual their links are.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).
    ``n_best`` counts links whose pair is the most frequent of its ``b`` token in the
    corpus, ties included, and ``count_sum`` adds up the corpus-wide counts of all
    links.  ``groups_sha256`` is the hash of the groups written as ``1,2|3;4|5,6``, and
    empty for a text without tokens.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token-alignment")
    align = _aligner(spark, byte_level_model, piece_model)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align(batches):
            hashes = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in _group_texts(batch)]
            sizes = [np.diff(_flat(batch, name)[1]) for name in ("a_ids", "b_ids", "a_sizes")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, sizes), pa.array(hashes, pa.string()), _links(batch)],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )

    rows = _texts(docs).mapInArrow(described, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path := os.path.join(folder, "texts"))
    texts = spark.read.parquet(path)
    linked_pairs(texts).write.parquet(path := os.path.join(folder, "pairs"))
    pairs = spark.read.parquet(path)

    parts = texts.drop("links").select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    # Both vocabularies bound the number of pairs; each block of them is one pass over the stored links.
    blocks = -(-pairs.count() // BLOCK_PAIRS)
    for block in range(blocks):
        rows = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block)
        own = rows.orderBy("pair").toPandas()
        sent = spark.sparkContext.broadcast(tuple(own[name].to_numpy() for name in own))

        def weighed(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, links, best = sent.value
            for batch in _portions(batches):
                pair, begins = _flat(batch, "links")
                place = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                here = known[place] == pair
                sums = [np.diff(np.concatenate([[0], np.cumsum(np.where(here, x[place], 0))])[begins]) for x in (best, links)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(x.astype(np.int64)) for x in sums)], names=["row", "n_best", "count_sum"])

        counted = texts.select("row", "links").mapInArrow(weighed, "row long, n_best long, count_sum long")
        parts = parts.unionByName(counted, allowMissingColumns=True)
    kept = [F.max(name).alias(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")]
    report = parts.groupBy("row").agg(*kept, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    # Every token has bytes, so exactly one token of each side ends where a group ends.
    return report.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary, found in the folder TOKENIZER_DIR names, over the documents of ``folder``."""
    models = os.environ["TOKENIZER_DIR"]
    docs = read_input(spark, folder, "documents")
    return alignment_report(docs, os.path.join(models, "byte_bpe_50k.json"), os.path.join(models, "piece_bpe_32k.model"))
