"""Learned models over the employee snapshot, trained and scored on the cluster.

``GroupedMedianRegressor`` predicts a value as the median of the training
rows that share the most specific group of categorical features with enough
support, backing off to coarser groups and finally the overall median.
Medians make it robust to the dirty, heavy-tailed salaries in extracts, and
training is one approximate-percentile aggregate per grouping level.

The attrition classifier is a Spark ML pipeline (indexing, one-hot encoding,
logistic regression) over per-employee history features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the approximate medians (relative rank error about 1e-4).
MEDIAN_ACCURACY = 10_000


@dataclass
class GroupedMedianRegressor:
    """Backoff over feature groups, most specific first; a group needs ``min_rows`` training rows."""

    levels: Sequence[Sequence[str]]
    target: str
    min_rows: int = 20

    def fit(self, train: DataFrame) -> GroupedMedianModel:
        tables = []
        for i, keys in enumerate(self.levels):
            t = train.groupBy(*keys).agg(
                F.percentile_approx(self.target, 0.5, MEDIAN_ACCURACY).alias(f"_p{i}"), F.count(F.lit(1)).alias("_n")
            )
            tables.append((list(keys), t.where(F.col("_n") >= self.min_rows).drop("_n")))
        overall = train.agg(F.percentile_approx(self.target, 0.5, MEDIAN_ACCURACY).alias("_p_all"))
        return GroupedMedianModel(tables, overall)


@dataclass
class GroupedMedianModel:
    tables: list[tuple[list[str], DataFrame]]
    overall: DataFrame

    def transform(self, df: DataFrame, into: str = "prediction") -> DataFrame:
        """Append the prediction; group tables are small and joined on their keys."""
        out = df
        for keys, t in self.tables:
            out = out.join(t, on=keys, how="left")
        out = out.withColumn("_p_all", self.overall.select("_p_all").scalar())
        preds = [F.col(f"_p{i}") for i in range(len(self.tables))] + [F.col("_p_all")]
        out = out.withColumn(into, F.coalesce(*preds).cast("double"))
        return out.drop(*[f"_p{i}" for i in range(len(self.tables))], "_p_all")


def categorical_logistic_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str) -> Pipeline:
    """Index and one-hot encode categories, assemble with numeric features, fit a logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def positive_probability(model: PipelineModel, df: DataFrame, into: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(into, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[c for c in scored.columns if c.endswith("_idx") or c.endswith("_vec")],
    )
