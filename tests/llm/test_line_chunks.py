from collections import Counter

from pyspark.sql import functions as F

from lakecheck.llm.line_chunks import drop_repeated_lines, hashed_lines, remove_repeated_lines, text_lines

from .texts import corpus, odd_rows, sentence


def _lines(seed, count):
    return [sentence(seed * 1000 + i, 8) for i in range(count)]


def test_chunks_cover_the_text_and_have_several_lines(spark):
    texts = {i: "\n".join(_lines(i, i)) for i in range(1, 40)} | {100: "a\n\n\nb\n", 101: "\n", 102: "\n\na\n \nb"}
    docs = corpus(spark, texts)
    for r in docs.select("text", text_lines("text").alias("lines")).collect():
        assert "\n".join(r.lines) == r.text and all(line.strip() for line in r.lines[1:])
    for r in hashed_lines(docs).collect():
        ends = [0, *r.ends]
        assert ends[-1] == len(r.hashes)
        assert len(r.ends) == 1 or all(b - a > 1 for a, b in zip(ends, ends[1:]))


def test_a_repeated_passage_goes_but_for_its_first_occurrence(spark):
    shared = _lines(1, 40)
    texts = {
        1: "\n".join(_lines(2, 5) + shared + _lines(3, 5)),
        2: "\n".join(_lines(4, 8) + shared + _lines(5, 3)),
        3: "\n".join(_lines(6, 30)),
    }
    found = {r.doc_id: r for r in remove_repeated_lines(corpus(spark, texts)).collect()}
    assert found[1].text == texts[1] and found[3].text == texts[3]
    assert found[2].text == "\n".join(_lines(4, 8) + _lines(5, 3)) and found[2].removed_lines == 40
    assert len(texts[2]) - len(found[2].text) == found[2].removed_chars > 0


def test_short_passages_go_whole(spark):
    texts, rest = {}, {}
    for n, length in enumerate(k for k in (2, 3, 4, 5, 6, 8, 12) for _ in range(60)):
        passage = _lines(n, length)
        for copy in (0, 10_000):
            own, more = _lines(20_000 + n + copy, 6), _lines(40_000 + n + copy, 5)
            texts[n + copy] = "\n".join(own + passage + more)
            rest[n + copy] = texts[n] if copy == 0 else "\n".join(own + more)
    assert {r.doc_id: r.text for r in remove_repeated_lines(corpus(spark, texts)).collect()} == rest


def test_equals_a_plain_search_for_repeated_neighbours(spark):
    # Few different lines, so that passages of all kinds overlap within and between texts.
    texts = {i: "\n".join(f"line {(i * i + j * j * (i % 5 + 1)) % 61}" for j in range(i % 23)) for i in range(120)}
    first, lines = {}, {i: text.split("\n") for i, text in texts.items()}
    for i in sorted(lines):
        for j, pair in enumerate(zip(lines[i], lines[i][1:])):
            first.setdefault(pair, (i, j))
    found = {r.doc_id: r.text for r in remove_repeated_lines(corpus(spark, texts)).collect()}
    for i, own in lines.items():
        gone = {j + k for j, pair in enumerate(zip(own, own[1:])) if first[pair] != (i, j) for k in (0, 1)}
        # Two chunks that go may meet where the corpus has no earlier pair; both lines go in either case.
        assert found[i] == "\n".join(line for j, line in enumerate(own) if j not in gone)
    left = Counter(line for text in found.values() for line in text.split("\n"))
    assert {line for own in lines.values() for line in own} <= set(left) | {""}


def test_repeats_within_a_text_go_too(spark):
    passage = _lines(1, 30)
    found = remove_repeated_lines(corpus(spark, {1: "\n".join(passage + _lines(2, 4) + passage)})).first()
    assert found.removed_lines == 30 and found.text == "\n".join(passage + _lines(2, 4))


def test_single_lines_between_blank_ones_stay(spark):
    texts = {i: f"{sentence(i, 9)}\n\nThe same line\n \n{sentence(i + 50, 9)}\n" for i in range(5)}
    assert {r.doc_id: r.text for r in remove_repeated_lines(corpus(spark, texts)).collect()} == texts


def test_copies_go_whole_and_single_lines_stay(spark):
    text = "\n".join(_lines(1, 12))
    docs = corpus(spark, {5: text, 3: text, 9: text, 7: "one line", 8: "one line"})
    assert sorted(r.doc_id for r in drop_repeated_lines(spark, docs, "").collect()) == [3, 7, 8]


def test_very_many_lines(spark):
    docs = spark.range(2).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda x: F.concat(F.lit("line "), x)), "\n").alias("text"),
    )
    assert sorted(r.removed_lines for r in remove_repeated_lines(docs).select("removed_lines").collect()) == [0, 200_000]


def test_odd_rows(spark):
    docs = odd_rows(spark).selectExpr("*", "'x' as lines", "'y' as removed", "'z' as row", "'v' as left")
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines", "removed_chars"]
    assert sorted(map(str, found.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert drop_repeated_lines(spark, docs, "").count() == docs.count()
    assert remove_repeated_lines(docs.limit(0)).count() == 0
