"""Tables that readers never see half-written, on any storage.

Formats with transactions of their own (such as ``delta``) are overwritten and appended
to in place.  Plain files are written run by run: each run goes to a new folder below the
table's path, and readers take the folders that Spark has marked complete.  What a failed
run leaves behind is never read, and folders of earlier runs stay for readers still at
work on them, until the storage's own retention removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakecheck.sources.tables import append_table, write_table

FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")
_WHOLE, _ADDED = "whole", "added"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in order; works on every storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def complete_runs(spark: SparkSession, path: str) -> list[str]:
    """Folders that make up the table at ``path``: the last complete run that replaced it, and those that added to it since."""
    runs = [os.path.dirname(marker) for marker in _found(spark, os.path.join(path, "run-*", "_SUCCESS"))]
    whole = [i for i, run in enumerate(runs) if run.endswith(_WHOLE)]
    return runs[whole[-1] :] if whole else runs


def _new_run(path: str, kind: str) -> str:
    return os.path.join(path, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{kind}")


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", label: str | None = None) -> int:
    """Replace the table by ``df`` and return the rows written; until that has succeeded, readers find the earlier one."""
    return write_table(df, _new_run(path, _WHOLE) if fmt in FILE_FORMATS else path, fmt, label=label)


def add_to_table(df: DataFrame, path: str, fmt: str = "parquet", label: str | None = None) -> int:
    """Add the rows of ``df`` to the table, all or none, and return their number."""
    if fmt in FILE_FORMATS:
        return write_table(df, _new_run(path, _ADDED), fmt, label=label)
    return append_table(df, path, fmt)


def stored_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The current table as one scan, or None before the first write."""
    folders = complete_runs(spark, path) if fmt in FILE_FORMATS else _found(spark, path)
    return spark.read.format(fmt).load(folders if fmt in FILE_FORMATS else path) if folders else None
