"""Text quality learned from labelled documents.

Each text is described by statistics of its characters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, ridge
regression on the features learns the label, and isotonic regression turns its
output into a probability.  The normal equations are summed per partition, so
the driver sees one matrix whose size depends on the number of features only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.batches import map_frames
from lakecheck.llm.words import hashed_words
from lakecheck.sources.tables import read_input, run_folder

FEATURES = 256
RIDGE = 1.0
ACCEPTED_SCORE = 0.7
# Every fifth labelled document calibrates the scores of a model learned from the others.
CALIBRATION_FOLDS = 5
CALIBRATION_STEPS = 500

_BYTES = np.arange(256)


def _class(chars: str) -> np.ndarray:
    return np.isin(_BYTES, list(chars.encode()))


_LOWER, _UPPER = (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT, _WIDE = (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128
_STOP, _COMMA, _BREAK, _BLANK = _class(".!?"), _class(",;:"), _class("\n"), _class(" \t\r\v\f")
_OTHER = ~(_LOWER | _UPPER | _DIGIT | _WIDE | _STOP | _COMMA | _BREAK | _BLANK)
_CLASSES = np.column_stack([_LOWER, _UPPER, _DIGIT, _WIDE, _STOP, _COMMA, _BREAK, _OTHER]).astype(float)


def _repeats(hashes: np.ndarray) -> tuple[float, float]:
    """Share of distinct values, and share of the most common one."""
    counts = np.unique(hashes, return_counts=True)[1]
    return len(counts) / len(hashes), counts.max() / len(hashes)


def statistics(texts: pd.Series) -> np.ndarray:
    """One row of statistics per text; zeros for a null or blank one."""
    out = np.zeros((len(texts), _CLASSES.shape[1] + 10))
    for words in hashed_words(texts, lower=False):
        for i, row in enumerate(words.rows):
            begin, end = words.first[i], words.first[i + 1]
            if begin == end:
                continue
            counts = np.bincount(np.frombuffer(words.texts[i], dtype=np.uint8), minlength=256)
            own, length = words.hashes[begin:end], words.end[begin:end] - words.start[begin:end]
            lines = [hash(x) for x in words.texts[i].split(b"\n") if x.strip()]
            distinct, common = _repeats(own)
            n = end - begin
            out[row] = [
                *(counts @ _CLASSES / counts.sum()),
                np.log(n),
                length.mean(),
                length.std(),
                distinct,
                np.log(distinct * n + 1) / np.log(n + 1),
                common,
                (own[1:] == own[:-1]).mean() if n > 1 else 0.0,
                np.log(n / len(lines)),
                _repeats(np.array(lines))[0],
                counts[_OTHER].max() / n,
            ]
    return out


@dataclass
class QualityModel:
    """Scores statistics of texts; see :func:`fit`."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        angles = np.clip((stats - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack([np.cos(angles) * np.sqrt(2 / FEATURES), np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, texts: pd.Series) -> np.ndarray:
        return self.calibrated(statistics(texts))

    def calibrated(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.chances)


def isotonic(x: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing chances for sorted ``x``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, positive, count in zip(x, positives, counts):
        pools.append([value * count, positive, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    found = np.array(pools)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def fit(labelled: DataFrame) -> QualityModel:
    """Learn from rows (doc_id, stats, quality); quality is 0 or 1.

    Without labelled rows nothing speaks against any text and each scores 1.
    """
    rows = labelled.where("quality in (0, 1) and stats is not null")
    width = _CLASSES.shape[1] + 10
    moments = rows.agg(
        F.count("*").alias("n"),
        *(F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(width)),
        *(F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(width)),
    ).first()
    rng = np.random.default_rng(7)
    model = QualityModel(
        mean=np.array([moments[f"m{i}"] or 0.0 for i in range(width)]),
        scale=np.array([max(moments[f"s{i}"] or 0.0, 1e-6) for i in range(width)]),
        directions=rng.normal(size=(width, FEATURES)) / np.sqrt(width),
        phases=rng.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        steps=np.zeros(1),
        chances=np.ones(1),
    )
    if not moments["n"]:
        return model
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(np.stack(batch["stats"]))
            total += x.T @ np.column_stack([x, batch["quality"].to_numpy(dtype=float)])
        yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": group["line"].iloc[:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})

    schema = "line int, sums array<double>"
    summed = map_frames(rows.where(fold != 0), sums, schema).groupBy("line").applyInPandas(add, schema).collect()
    equations = np.array([r.sums for r in sorted(summed, key=lambda r: r.line)])
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1), equations[:, -1])

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = np.round(model.raw(np.stack(batch["stats"])).clip(-1, 2) * CALIBRATION_STEPS).astype(int)
            yield pd.DataFrame({"step": step, "quality": batch["quality"]})

    steps = (
        map_frames(rows.where(fold == 0), raw, "step int, quality int")
        .groupBy("step")
        .agg(F.sum("quality").alias("positives"), F.count("*").alias("n"))
        .toPandas()
        .sort_values("step")
    )
    if len(steps):
        model.steps, model.chances = isotonic(steps["step"] / CALIBRATION_STEPS, steps["positives"], steps["n"])
    return model


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _stored_statistics(spark: SparkSession, docs: DataFrame) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": list(statistics(batch["text"]))})

    path = os.path.join(run_folder(spark, "quality"), "statistics")
    map_frames(docs.select("doc_id", "text"), describe, "doc_id long, stats array<double>").write.parquet(path)
    return spark.read.parquet(path)


def _learned(stats: DataFrame, labels: DataFrame) -> QualityModel:
    return fit(stats.join(labels.select("doc_id", "quality"), "doc_id").where(~_held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``folder``: (doc_id, held_out, score, predicted).

    The model learns from the labels of ``folder`` but for a quarter of the
    documents, chosen by doc_id, which stay held out to measure it.  Null and
    empty texts are scored like any other.
    """
    stats = _stored_statistics(spark, read_input(spark, folder, "documents"))
    model = _learned(stats, read_input(spark, folder, "labels"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.calibrated(np.stack(batch["stats"]))})

    return map_frames(stats, score, "doc_id long, score double").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the model learned from the labels of ``folder`` rejects; columns are unchanged."""
    model = _learned(_stored_statistics(spark, docs), read_input(spark, folder, "labels"))

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text").to_pandas()) >= ACCEPTED_SCORE))

    return docs.mapInArrow(accept, docs.schema)
