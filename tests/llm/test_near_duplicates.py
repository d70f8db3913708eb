import random

from lakecheck.llm.components import connected_components
from lakecheck.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes

from .texts import corpus, odd_rows, sentence, words


def _shingles(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[i : i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else ({tuple(own)} if own else set())


def _classes(texts):
    """Smallest reachable id by comparing every pair."""
    sets, root = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                one, two = sorted((find(a), find(b)))
                root[two] = one
    return {i: find(i) for i in texts}


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    texts = {}
    for group in range(25):
        base = words(group, rng.randrange(3, 200))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**9)}"
            texts[len(texts) * 3 + 1] = " ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy)
    found = {r.doc_id: r for r in near_duplicate_classes(spark, corpus(spark, texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == _classes(texts)
    assert all(r.kept == (r.component_id == i) and r.n_shingles == len(_shingles(texts[i])) for i, r in found.items())


def test_a_chain_of_edits_is_one_class_also_in_a_large_bucket(spark):
    text = words(1, 120)
    texts = {}
    for i in range(400):
        texts[i] = " ".join(text)
        if i % 20 == 19:
            text = text[1:] + [f"more{i}"]
        texts[1000 + i] = f"{' '.join(text)} end{i}"
    found = near_duplicate_classes(spark, corpus(spark, texts)).collect()
    assert {r.component_id for r in found} == {0}


def test_odd_rows(spark):
    docs = odd_rows(spark)
    found = near_duplicate_classes(spark, docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].n_shingles for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert by_id[None].component_id is None and by_id[None].kept
    assert by_id[2**62 + 1].component_id == 2**62 + 1
    assert drop_near_duplicates(spark, docs, "").count() == docs.count()
    assert near_duplicate_classes(spark, docs.limit(0)).count() == 0


def test_columns_with_clashing_names_stay(spark):
    docs = corpus(spark, {1: sentence(1, 50), 2: sentence(1, 50)}).selectExpr("*", "1 as kept", "2 as node", "3 as component")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in connected_components(spark, links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
