"""From crawled documents to a training corpus.

Low-quality texts go first, then passages that repeat, near duplicates and
documents that hold benchmark passages; what is left is ordered so that its
sources are mixed by target weight.  Each stage is a table in the shared
folder, so a lost executor or a failed stage does not repeat earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakecheck.llm import decontamination, line_chunks, mixing, near_duplicates, quality
from lakecheck.sources.tables import read_input, run_folder

# Every stage takes (spark, docs, folder of the input tables) and returns the documents that stay.
STAGES = [
    ("quality classifier", quality.drop_low_quality),
    ("line dedup", line_chunks.drop_repeated_lines),
    ("near-duplicate removal", near_duplicates.drop_near_duplicates),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("source mixing", mixing.in_mixed_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made of the documents in ``folder``, in mixed order."""
    docs = read_input(spark, folder, "documents")
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(path := os.path.join(target, f"stage-{number}"))
        docs = spark.read.parquet(path)
    return docs
