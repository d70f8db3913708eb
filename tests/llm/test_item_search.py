import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakecheck.llm import item_search
from lakecheck.llm.item_search import best_documents
from tests.llm.texts import corpus, odd_rows, sentence, words

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k):
    """Ranking by scoring every document for every item."""
    counted = [(i, Counter(_terms(text))) for i, text in docs if _terms(text)]
    documents, total = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    rows = set()
    for item in {i for i, text in items if i is not None}:
        own = {term for i, text in items if i == item for term in _terms(text)}
        scored = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * documents // total
            weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in own & c.keys()}
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score and doc is not None:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").withColumn("score", F.lit("clash")).withColumn("length", F.lit(1))


@pytest.mark.parametrize("cells", [2_000_000, 7])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(item_search, "_CELLS", cells)
    monkeypatch.setattr(item_search, "BLOCK_CHARS", 150)
    pool = words(1, 40)
    texts = {i: " ".join(pool[(i * j) % 40] for j in range(1, 5 + i % 17)) for i in range(120)}
    texts |= {200 + i: texts[i] for i in range(30)} | {300: "", 301: None, 302: "--- !", 303: "Ärger ärger ARGER_Argon été", 304: sentence(2, 3_000) + " " + pool[3]}
    items = [(i, " ".join(pool[i : i + 6])) for i in range(20)] + [(50, "argon ÄRGER Ärger"), (51, "nowhere"), (52, None), (None, pool[0]), (3, pool[30]), (3, pool[30])]
    found = best_documents(corpus(spark, texts).repartition(5), _items(spark, items), 10).collect()
    assert {tuple(r) for r in found} == _expected(list(texts.items()), items, 10)
    assert len(found) == len(set(found))


def test_equal_scores_are_ranked_by_document(spark):
    texts = {i: "alpha beta" for i in range(50, 0, -1)} | {90: "gamma"}
    found = best_documents(corpus(spark, texts).repartition(7), _items(spark, [(1, "Alpha")]), 4).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_odd_rows_and_empty_tables(spark):
    docs = odd_rows(spark)
    items = [(1, sentence(6, 80)), (2, "WORD"), (3, sentence(7, 5))]
    found = [tuple(r) for r in best_documents(docs, _items(spark, items)).collect()]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    # A repeated document is ranked once for each row; one without an id counts but isn't ranked.
    assert [r[:3] for r in sorted(found)][:2] == [(1, 1, 6), (1, 2, 6)]
    assert set(found) == _expected(rows, items, 10)
    assert best_documents(docs.limit(0), _items(spark, items)).count() == 0
    assert best_documents(docs, _items(spark, items).limit(0)).count() == 0
