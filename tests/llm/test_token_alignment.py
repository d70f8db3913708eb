import hashlib
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakecheck.llm import token_alignment
from lakecheck.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, aligned_tokens, alignment_report, shared_cuts
from tests.llm.texts import corpus, odd_rows, sentence


def _models():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _tokenizers():
    return [kind(open(path, "rb").read()) for kind, path in zip((ByteLevelTokenizer, PieceTokenizer), _models(), strict=True)]


@cache
def _libraries():
    """Both models as their own libraries read them."""
    byte_level = Tokenizer.from_file(_models()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=_models()[1])


def _groups(text, tokenizers):
    """Groups of one text by walking over both lists of tokens byte by byte."""
    byte_level, piece = _libraries()
    sides = [byte_level.encode(f" {text}", add_special_tokens=False).ids, piece.encode(text)] if text else [[], []]
    if any(b"".join(t.tokens[i] for i in ids) != f" {text}".encode() for t, ids in zip(tokenizers, sides, strict=True)):
        return []
    groups, own, ends, places = [], ([], []), [0, 0], [0, 0]
    while places[0] < len(sides[0]) or places[1] < len(sides[1]):
        side = int(ends[0] > ends[1])
        token = sides[side][places[side]]
        own[side].append(token)
        ends[side] += len(tokenizers[side].tokens[token])
        places[side] += 1
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


def test_cuts_equal_the_common_ends():
    rng = random.Random(5)
    for _ in range(300):
        a, b, a_first, b_first, end = [], [], [0], [0], 0
        for _ in range(rng.randrange(1, 6)):
            size = rng.choice([0, 1, 5, 60, 400])
            if size:
                share = rng.choice([0.02, 0.3, 0.9])
                a += sorted({end + x for x in range(1, size) if rng.random() < share} | {end + size})
                b += sorted({end + x for x in range(1, size) if rng.random() < rng.choice([0.1, 0.6])} | {end + size})
                end += size
            a_first.append(len(a))
            b_first.append(len(b))
        cuts = shared_cuts(*map(np.array, (a, b, a_first, b_first)))
        assert [a[i] for i in cuts] == sorted(set(a) & set(b))


TEXTS = {
    1: "The quick brown fox doesn't jump over 12345 lazy dogs.",
    2: "  two  spaces\n\n\tand\ttabs \r\n",
    3: "naïve café — ñandú 東京タワー 👩‍👩‍👧 مرحبا",
    4: "<|endoftext|> and <s>plain</s> <unk> text",
    5: "this ▁ mark is read as a space",
    6: "",
    7: None,
    8: "x",
    9: "the the the the",
}


@pytest.mark.parametrize(("run", "block"), [(1_000_000, 2_000_000), (40, 30)])
def test_report_equals_walking_over_the_bytes(spark, monkeypatch, run, block):
    monkeypatch.setattr(token_alignment, "RUN_BYTES", run)
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    monkeypatch.setattr(token_alignment, "RUN_LINKS", run)
    texts = TEXTS | {20 + i: sentence(i, 30) for i in range(12)}
    tokenizers = _tokenizers()
    groups = {i: _groups(text, tokenizers) for i, text in texts.items()}
    assert not groups[5] and len(groups[3]) > 5
    pairs = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    highest = {b: max(n for (_, other), n in pairs.items() if other == b) for _, b in pairs}
    expected = set()
    for i, own in groups.items():
        links = [(a[-1], b[-1]) for a, b in own]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        expected.add((
            i, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own), sum(pairs[x] == highest[x[1]] for x in links),
            sum(pairs[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if own else "",
        ))
    assert {tuple(r) for r in alignment_report(corpus(spark, texts).repartition(4), *_models()).collect()} == expected


def test_tokens_equal_those_of_the_libraries():
    rng = random.Random(6)
    alphabet = ["  ", " ", " ", "\n", "\t", "\u00a0", "\u3000", "▁", "'s", "the", "ing", "É", "ß", "٣", "7", "42", "…", "<s>", "\x00", "中文", "👩‍👩‍👧", "e\u0301", "zz"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 30))) for _ in range(3_000)] + [" ", "   ", "a ", " a", "a" * 30_000, " " * 30_000]
    byte_level, piece = _libraries()
    (a, a_spelled), (b, b_spelled) = (t.encode(texts) for t in _tokenizers())
    assert [x.tolist() for x in a] == [e.ids for e in byte_level.encode_batch([f" {text}" for text in texts], add_special_tokens=False)]
    assert a_spelled.all()
    own = piece.encode(texts)
    assert all(x.tolist() == y for x, y, spelled in zip(b, own, b_spelled, strict=True) if spelled)
    assert b_spelled.tolist() == ["▁" not in text for text in texts]


def test_groups_spell_the_text(spark):
    tokenizers = _tokenizers()
    texts = {i: text for i, text in TEXTS.items() if text and i != 5}
    for row in aligned_tokens(corpus(spark, texts), *_models()).collect():
        spelled = [[b"".join(t.tokens[i] for i in part) for part in np.split(ids, np.cumsum(sizes))] for t, ids, sizes in zip(tokenizers, (row.a_ids, row.b_ids), (row.a_sizes, row.b_sizes), strict=True)]
        assert spelled[0] == spelled[1]
        assert b"".join(spelled[0]).decode() == " " + texts[row.doc_id]


def test_odd_rows_and_empty_tables(spark):
    docs = odd_rows(spark).selectExpr("*", "1 as row", "2 as pair", "3 as a_ids")
    found = alignment_report(docs, *_models()).collect()
    assert sorted((r.doc_id or 0) for r in found) == sorted((r.doc_id or 0) for r in docs.collect())
    by_id = {r.doc_id: r for r in found}
    assert all(tuple(by_id[i])[1:] == (0, 0, 0, 0, 0, 0, "") for i in (1, 2))
    assert by_id[5].n_groups >= 40_000
    assert len([r for r in found if r == by_id[6]]) == 2
    assert alignment_report(docs.limit(0), *_models()).count() == 0
