import os

from pyspark.sql import functions as F

import corpus_pipeline

from .texts import sentence


def test_stages_keep_the_columns_and_narrow_the_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = before = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(result.columns)
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert kept < {r.doc_id for r in before.select("doc_id").collect()} and len(kept) > 500
    assert result.count() == len(kept)


def test_junk_repeats_near_copies_and_benchmark_passages_go(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels, benchmark = (spark.read.parquet(os.path.join(source, f"{t}.parquet")) for t in ("documents", "labels", "benchmark"))
    quality = {r.doc_id: r.quality for r in labels.collect()}
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("size(split(text, ' ')) between 100 and 2000")
    usable = sorted(r.doc_id for r in good.collect())
    repeating, copied, leaking = usable[:30], usable[30:60], usable[60:80]
    # Changes made up for the test: a passage of six lines, copies with one more word, and a benchmark text.
    passage = "\n".join(sentence(n, 12) for n in range(6))
    item = max((r.text for r in benchmark.collect() if r.text), key=lambda text: len(text.split()))
    text = (
        F.when(F.col("doc_id").isin(repeating), F.concat("text", F.lit("\n" + passage)))
        .when(F.col("doc_id").isin(leaking), F.concat("text", F.lit(" " + item)))
        .otherwise(F.col("text"))
    )
    copies = docs.where(F.col("doc_id").isin(copied)).withColumns(
        {"doc_id": F.col("doc_id") + 1_000_000, "text": F.concat("text", F.lit(" again"))}
    )
    docs.withColumn("text", text).unionByName(copies).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    junk = [i for i, label in quality.items() if label == 0]
    assert sum(i in kept for i in junk) < 0.05 * len(junk)
    assert sum(i in kept for i in repeating) > 20
    assert sum(sentence(0, 12) in text for text in kept.values()) <= 1
    # Of a copy of several lines, the line with the added word is new and may stay; a copy of one line goes whole.
    assert any(i in kept for i in copied)
    lines = {r.doc_id: r.text.strip().count("\n") + 1 for r in good.collect()}
    for i in copied:
        left = kept.get(i + 1_000_000) if i in kept else None
        assert left is None or lines[i] > 1 and left.strip().endswith(" again") and "\n" not in left.strip()
    # Where two documents end alike, the benchmark text is a repeated passage and goes before the document would.
    assert sum(i in kept for i in leaking) < 3
    assert not any(line in text for line in item.split("\n") for text in kept.values())
