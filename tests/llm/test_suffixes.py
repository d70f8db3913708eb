from lakecheck.llm.suffixes import repeated_passages, shared_passages

from .texts import corpus, odd_rows, sentence, words


def test_every_long_common_passage_is_found_with_its_exact_ends(spark):
    texts, shared = {}, {}
    for n in range(12):
        passage = sentence(n, 50 + 7 * n)
        for copy in range(2 + n % 3):
            i = n * 10 + copy
            shared[i] = passage
            texts[i] = f"{sentence(1000 + i, 3 + 5 * copy)}\né {passage} {sentence(2000 + i, 40)}"
    for i in range(500, 520):
        texts[i] = f"{sentence(i, 100)} {sentence(7777, 45)} {sentence(i + 100, 60)}"
    found = repeated_passages(spark, corpus(spark, texts)).collect()
    assert {r.doc_id for r in found} | {r.other_id for r in found} == set(shared)
    for r in found:
        assert r.doc_id > r.other_id and r.doc_id // 10 == r.other_id // 10
        passage = texts[r.doc_id][r.begin : r.end]
        assert passage.removeprefix("é ") == shared[r.doc_id]
        assert texts[r.other_id][r.other_begin :].startswith(passage)
        assert r.words == len(passage.split())


def test_a_passage_in_most_documents_grows_with_their_number_only(spark):
    texts = {i: f"{sentence(i, 40)} {sentence(9999, 90)} {sentence(i + 5000, 40)}" for i in range(300)}
    found = repeated_passages(spark, corpus(spark, texts)).collect()
    assert {r.doc_id for r in found} | {r.other_id for r in found} == set(texts)
    assert len(found) < 10 * len(texts)


def test_every_document_with_a_shared_passage_is_listed(spark, tmp_path):
    texts = {i: f"{sentence(i, 5 + i)} {sentence(i // 3 + 5000, 60)} {sentence(i + 100, 20)}" for i in range(30)}
    texts |= {i: sentence(i, 90) for i in range(50, 60)}
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = shared_passages(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(30))
    for r in found:
        passage = texts[r.doc_id][r.begin : r.end]
        assert len(passage.split()) == r.words and texts[r.other_id][r.other_begin :].startswith(passage)


def _linked(pairs):
    """Smallest document that each one reaches."""
    group = {}

    def top(i):
        while group.setdefault(i, i) != i:
            i = group[i]
        return i

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {i: top(i) for i in group}


def test_pairs_that_go_on_alike_are_found_behind_a_common_text(spark):
    common, texts, pairs = sentence(31_337, 40), {}, set()
    for n in range(800):
        more = sentence(n, (10, 12, 15, 20)[n % 4])
        # Every other pair has its further words before the common text.
        passage = f"{common} {more}" if n % 8 < 4 else f"{more} {common}"
        pairs.add((n + 1_000, n))
        for i in (n, n + 1_000):
            texts[i] = f"{sentence(i + 5_000, 30)} {passage} {sentence(i + 9_000, 30)}"
    found = repeated_passages(spark, corpus(spark, texts)).collect()
    assert {(r.doc_id, r.other_id) for r in found} == pairs


def test_links_equal_those_of_a_brute_force_search(spark):
    pieces = [words(n, 10 + 7 * (n % 6)) for n in range(40)]
    texts = {i: sum((pieces[(i * k + k * k) % 40] for k in range(1, 5)), words(i + 500, i % 9)) for i in range(150)}
    first, pairs = {}, []
    for i, own in texts.items():
        for j in range(len(own) - 49):
            pairs.append((first.setdefault(tuple(own[j : j + 50]), i), i))
    expected = {i: top for i, top in _linked(p for p in pairs if p[0] != p[1]).items()}
    found = repeated_passages(spark, corpus(spark, {i: " ".join(own) for i, own in texts.items()})).collect()
    assert len(expected) > 30 and _linked((r.doc_id, r.other_id) for r in found) == expected


def test_odd_rows(spark):
    docs = odd_rows(spark).selectExpr("*", "1 as seed", "2 as at")
    assert repeated_passages(spark, docs).count() == 0
    copy = docs.where("doc_id = 5").selectExpr("50L as doc_id", "text", "lang", "source", "n_chars", "seed", "at")
    found = repeated_passages(spark, docs.union(copy)).collect()
    assert [(r.doc_id, r.other_id, r.words) for r in found] == [(50, 5, 40_000)]
    assert repeated_passages(spark, docs.limit(0)).count() == 0
