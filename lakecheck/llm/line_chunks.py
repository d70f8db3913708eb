"""Removal of passages of several lines that repeat anywhere in the corpus.

A text is cut into chunks of lines where a rolling hash over the hashes of
neighbouring lines says so.  Cuts depend on the lines around them only, so a
passage is cut alike wherever it stands, also after lines were put in before
it.  Every chunk that already stands earlier in the corpus goes whole.

Chunks that lie across the edge of a passage are not repeated.  What is left is
therefore searched again, two neighbouring lines at a time, together with one
line of each chunk beside it; so passages go up to their edges, and those too
short to hold a chunk go as well.

Everything is DataFrame functions.  Only hashes of lines are counted and moved.
A line goes only if no other text in the corpus has its hash, for which texts of
equal hash are compared byte by byte.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.sources.tables import read_input, run_folder

# A line may end a chunk if the rolling hash over it and the line before is 0 modulo CUT_MODULUS
# and that of the line before is not; chunks then have 2 lines or more, 4 on average.
CUT_MODULUS = 2
# Blank lines belong to the line before them.
LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
BLANK = " \t\r\n"


def _later(values: Column, fill: Column) -> Column:
    """``values`` moved one place towards the end; the same length."""
    return F.slice(F.concat(F.array(fill), values), F.lit(1), F.size(values))


def text_lines(text: str) -> Column:
    """Lines of the column ``text``; joined by line breaks they give it back."""
    return F.split(text, LINE_BREAK, -1)


def _compared(line: Column) -> Column:
    """The part of a line that counts when lines are compared."""
    return F.rtrim(line, F.lit(BLANK))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, hashes, ends): hashes of the lines of each text, and the number of lines before the end of each chunk."""
    hashes = docs.where("text is not null").select(
        "doc_id", F.transform(text_lines("text"), lambda x: F.xxhash64(_compared(x))).alias("hashes")
    )
    rolled = F.zip_with("hashes", _later(F.col("hashes"), F.lit(0).cast("long")), lambda x, y: F.xxhash64(x, y))
    may_end = hashes.withColumn("may_end", F.transform(rolled, lambda h: F.pmod(h, F.lit(CUT_MODULUS)) == 0))
    # Neither the first line nor the last but one ends a chunk, which would leave a line alone.
    ends = F.filter(
        F.transform(
            F.zip_with("may_end", _later(F.col("may_end"), F.lit(True)), lambda now, last: now & ~last),
            lambda cut, i: F.when(cut & (i > 0) & (i < F.size("hashes") - 2), i + 1),
        ),
        lambda i: i.isNotNull(),
    )
    return may_end.select("doc_id", "hashes", F.concat(ends, F.array(F.size("hashes"))).alias("ends"))


def _marked_copies(places: DataFrame) -> DataFrame:
    """``places`` (doc_id, at, lines, ...) with ``copy``: whether the same lines stand earlier in the corpus."""
    place = F.struct("doc_id", "at")
    first = places.groupBy("lines").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    return places.join(first.drop("places"), "lines", "left").withColumn(
        "copy", F.col("first").isNotNull() & ~F.col("first").eqNullSafe(place)
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines in passages that also stand earlier: (doc_id, removed), an ordered array of line numbers from 0.

    Earlier means a smaller doc_id, then a smaller position.  A passage has two
    lines or more that are not blank.  White space at the end of lines is ignored.
    """
    folder = run_folder(docs.sparkSession, "lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := os.path.join(folder, name))
        return docs.sparkSession.read.parquet(path)

    hashed = stored(hashed_lines(docs), "hashes")
    chunk = F.zip_with(
        _later(F.col("ends"), F.lit(0)),
        "ends",
        lambda begin, end: F.struct(
            begin.alias("at"),
            F.slice("hashes", begin + 1, end - begin).alias("lines"),
            F.get("hashes", begin - 1).alias("before"),
            F.get("hashes", end).alias("after"),
        ),
    )
    # Only the first line of a text can be blank.
    several = (F.size("lines") > 1) & ~F.array_contains("lines", F.xxhash64(F.lit("")))
    chunks = stored(_marked_copies(hashed.where(F.size("hashes") > 1).select("doc_id", F.inline(chunk))), "chunks")
    whole = F.col("copy") & several

    around = chunks.where(~whole).select(
        "doc_id", "at", F.concat(F.array("before"), "lines", F.array("after")).alias("around")
    )
    pair = F.transform(
        F.sequence(F.lit(0), F.size("around") - 2),
        lambda i: F.struct((F.col("at") + i - 1).alias("at"), F.array(F.get("around", i), F.get("around", i + 1)).alias("lines")),
    )
    pairs = around.select("doc_id", F.inline(pair)).where(several & ~F.exists("lines", lambda x: x.isNull()))

    # Texts of equal hash: none but for some pairs among billions of lines.
    texts = docs.select(F.explode(text_lines("text")).alias("line")).select(_compared(F.col("line")).alias("line"))
    ambiguous = texts.select(F.xxhash64("line").alias("line"), F.col("line").alias("text")).distinct().groupBy("line").count()
    return (
        chunks.where(whole)
        .select("doc_id", "at", "lines")
        .union(_marked_copies(pairs).where("copy").select("doc_id", "at", "lines"))
        .select("doc_id", "at", F.posexplode("lines").alias("nth", "line"))
        .join(ambiguous.where("count > 1"), "line", "left_anti")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("at") + F.col("nth"))).alias("removed"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages, and ``removed_lines`` and ``removed_chars``.

    Null and empty texts stay as they are.  Rows that repeat a doc_id are one
    document and are treated alike, rows without a doc_id likewise.  Other
    columns pass through, but for any named like the two that are added.
    """
    others = [c for c in docs.columns if c not in ("text", "removed_lines", "removed_chars")]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    removed = repeated_lines(docs.select("doc_id", "text")).withColumnRenamed("doc_id", "id")
    joined = packed.join(removed, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    gone = F.col("removed").isNotNull()
    # The lines between one removed line and the next stay; where there are none, nothing is joined.
    kept = F.zip_with(
        F.concat(F.array(F.lit(-1)), "removed"),
        F.concat("removed", F.array(F.size("lines"))),
        lambda last, following: F.when(
            following > last + 1, F.array_join(F.slice("lines", last + 2, following - last - 1), "\n")
        ),
    )
    left = joined.withColumn("lines", F.when(gone, text_lines("text"))).withColumn(
        "left", F.when(gone, F.array_join(kept, "\n")).otherwise(F.col("text"))
    )
    return left.select(
        *(F.col("left").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c in ("text", *others)),
        F.when(gone, F.size("removed")).otherwise(0).alias("removed_lines"),
        F.when(gone, F.length("text") - F.length("left")).otherwise(0).alias("removed_chars"),
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its text after removal, and how much was removed."""
    return remove_repeated_lines(read_input(spark, folder, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without repeated passages; a document of which nothing is left goes."""
    changed = F.col("removed_lines") > 0
    return (
        remove_repeated_lines(docs)
        .where(~changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )
