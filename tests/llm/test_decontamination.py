import numpy as np

from lakecheck.llm.decontamination import benchmark_leaks, drop_contaminated, longest_agreement

from .texts import corpus, odd_rows, sentence, words


def _items(spark, texts):
    return spark.createDataFrame(list(texts.items()), "item_id long, text string")


def test_verbatim_and_edited_passages_are_found(spark):
    items = {1: sentence(1, 40), 2: sentence(2, 15), 3: sentence(3, 9), 4: "too short", 5: None}
    edited = words(1, 40)
    for i in range(4, 40, 8):
        edited[i] = "other"
    texts = {
        10: f"{sentence(50, 30)}\n{items[1].upper()} {sentence(51, 9)}",
        11: f"{sentence(52, 30)} {' '.join(edited)} {sentence(53, 30)}",
        12: f"{items[2]} {sentence(54, 5)} {items[3]}",
        13: sentence(55, 300),
        14: f"{sentence(56, 40)} {' '.join(words(1, 40)[:8])} {sentence(57, 40)}",
        15: "too short",
    }
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(corpus(spark, texts), _items(spark, items)).collect()}
    assert set(found) == {(10, 1), (11, 1), (12, 2), (12, 3)}
    assert (found[10, 1].doc_word, found[10, 1].agreeing_words) == (30, 40)
    assert found[11, 1].agreeing_words == 35


def test_longest_agreement_equals_that_of_all_stretches():
    rng = np.random.default_rng(3)
    for _ in range(200):
        same = rng.random(rng.integers(1, 40)) < rng.random()
        best = max(
            (int(same[a:b].sum()) for a in range(len(same) + 1) for b in range(a, len(same) + 1) if same[a:b].sum() * 5 >= 4 * (b - a)),
            default=0,
        )
        begin, end, agreeing = longest_agreement(same)
        assert agreeing == best == same[begin:end].sum()


def test_only_contaminated_documents_go(spark, tmp_path):
    items = {1: sentence(1, 40)}
    _items(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus(spark, {1: items[1], 2: sentence(2, 50), 3: f"{sentence(3, 9)} {items[1]}"}).selectExpr("*", "1 as item_id")
    left = drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [2]
    assert drop_contaminated(spark, odd_rows(spark), str(tmp_path)).count() == odd_rows(spark).count()


def test_odd_rows(spark):
    docs = odd_rows(spark)
    found = benchmark_leaks(docs, _items(spark, {1: sentence(8, 80), 2: sentence(7, 80), 3: ""})).collect()
    assert sorted((str(r.doc_id), r.item_id) for r in found) == sorted([(str(2**62 + 1), 1), ("None", 2)])
    assert benchmark_leaks(docs.limit(0), _items(spark, {1: sentence(8, 80)})).count() == 0
    assert benchmark_leaks(docs, _items(spark, {})).count() == 0
