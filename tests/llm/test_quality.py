import os

import numpy as np

from lakecheck.llm.quality import drop_low_quality, isotonic, quality_scores

from .texts import corpus, odd_rows, sentence


def _auc(label, score):
    order = np.argsort(np.argsort(score)) + 1
    good = label == 1
    return (order[good].sum() - good.sum() * (good.sum() + 1) / 2) / good.sum() / (~good).sum()


def test_held_out_documents_are_ranked_and_decided_well(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert len(found) > 500
    assert _auc(found.quality.to_numpy(), found.score.to_numpy()) > 0.98
    assert (found.quality == found.predicted).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_isotonic_pools_neighbours_out_of_order():
    x, y = isotonic(np.array([1.0, 2.0, 3.0, 4.0]), np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4]))
    assert x.tolist() == [1.0, 2.5, 4.0] and y.tolist() == [0.0, 0.5, 1.0]


def _store(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_junk_goes_and_clean_documents_stay(spark, tmp_path):
    texts = {i: sentence(i, 40 + i) for i in range(200)} | {i: "buy !!! $$$ ### " * (i - 190) for i in range(200, 260)}
    docs = corpus(spark, texts).selectExpr("*", "1 as stats", "2 as score")
    _store(spark, tmp_path, docs, [(i, int(i < 200), 0) for i in texts if i % 2])
    left = drop_low_quality(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(200))


def test_odd_rows_and_no_labels(spark, tmp_path):
    docs = odd_rows(spark)
    _store(spark, tmp_path / "a", docs, [])
    found = quality_scores(spark, str(tmp_path / "a")).collect()
    assert len(found) == docs.count() and all(r.score == 1 and r.predicted == 1 for r in found)
    _store(spark, tmp_path / "b", docs, [(1, 0, 0), (4, 1, 0), (5, 1, None), (6, None, 0), (77, 1, 1)])
    found = quality_scores(spark, str(tmp_path / "b")).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    _store(spark, tmp_path / "c", docs.limit(0), [(1, 0, 0)])
    assert quality_scores(spark, str(tmp_path / "c")).count() == 0
