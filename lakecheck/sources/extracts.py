"""Headed CSV extract files.

Extract files are comma-separated text with a header line, ``"`` quoting and
``""`` as the escaped quote.  A folder of extracts is laid out Hive style,
``<root>/source_file=<file name>/...csv``, so the file each row came from is a
partition column that Spark discovers without reading any data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakecheck.sources.tables import EMPLOYEE_FIELDS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # A record is one line, so a large file is read by several tasks; other line breaks are data.
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(fields: Sequence[str] = EMPLOYEE_FIELDS, file_column: str | None = "source_file") -> T.StructType:
    cols = [T.StructField(f, T.StringType(), True) for f in fields]
    if file_column:
        cols.append(T.StructField(file_column, T.StringType(), True))
    return T.StructType(cols)


def read_extracts_as_text(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = EMPLOYEE_FIELDS,
    file_column: str = "source_file",
) -> DataFrame:
    """Read every extract below ``path`` with all columns as text.

    Empty fields become NULL; blank and padded values keep their spaces;
    short lines are padded with NULL and surplus fields dropped.  The schema
    is given, so no inference pass runs over the data.
    """
    return spark.read.options(**CSV_OPTIONS).schema(text_schema(fields, file_column)).csv(path)


def read_extracts_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read extracts letting Spark infer each column's type (one extra pass)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def write_extracts(df: DataFrame, path: str, file_column: str = "source_file") -> None:
    """Write rows as headed CSV extracts, one folder per value of ``file_column``.

    Spaces are kept, NULL is written as an empty field and values holding a
    comma, quote or line break are quoted.
    """
    (
        df.repartition(file_column)
        .write.mode("overwrite")
        .partitionBy(file_column)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """Column name, position and the type Spark infers for each column of headed extracts.

    Inference is Spark's own distributed pass over the files; only the
    resulting schema (one entry per column) reaches the driver.
    """
    schema = read_extracts_inferred(spark, path).schema
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, inferred_type string")
