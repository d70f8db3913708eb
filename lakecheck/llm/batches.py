"""Helpers for functions that read a partition as a stream of pandas batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches of a partition sorted by ``keys``, cut so that no group of equal keys is split.

    With each comes an array of the rows at which its groups begin, and its length.
    """
    held: pd.DataFrame | None = None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        if batch.empty:
            continue
        begins = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1).to_numpy())
        if len(begins) > 1:
            yield batch.iloc[: begins[-1]], begins
        held = batch.iloc[begins[-1] :].reset_index(drop=True)
    if held is not None:
        yield held, np.array([0, len(held)])


def map_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` that keeps whole numbers exact where a column also has nulls."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in function(batch.to_pandas(integer_object_nulls=True) for batch in batches):
            yield pa.RecordBatch.from_pandas(out, schema=arrow, preserve_index=False)

    return df.mapInArrow(run, schema)
