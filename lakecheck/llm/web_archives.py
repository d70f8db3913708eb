"""Write crawled HTTP responses to WARC archives and read archives back.

A payload that was archived before becomes a revisit record that refers to it.
Large records are cut into segments, which may lie in different files.  The
reader puts the segments of a record together by its identifier, checks their
numbers and total length, and undoes chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.batches import map_frames

SEGMENT_BYTES = 1_000_000
# Records that the reader hands on at a time.
_BATCH_BYTES = 8_000_000
_END = "\r\n"
_ID = "<urn:capture:"


def http_payload(response: bytes) -> bytes:
    """Body of an HTTP response without transfer framing; a chunk cut short is kept as far as it goes."""
    head, _, body = response.partition(b"\r\n\r\n")
    names = {k.strip().lower(): v.strip().lower() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if names.get(b"transfer-encoding") != b"chunked":
        return body
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            break
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
    return b"".join(parts)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        digests = [payload_digest(http_payload(r)) for r in batch["response"]]
        yield pd.DataFrame({"capture_id": batch["capture_id"], "response_key": batch["response_key"], "digest": digests})


def _header(name: str, value: Column) -> Column:
    """One header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)), F.lit(""))


def _segments(captures: DataFrame, segment_bytes: int) -> DataFrame:
    """The pieces in which each capture is archived, with what their headers need; a revisit is one empty piece."""
    rows = captures.select("capture_id", "url", "response", F.xxhash64("response").alias("response_key")).where(
        "capture_id is not null and response is not null"
    )
    # Rows that repeat an id are told apart here by a few bytes, so responses move once, to their digests.
    digests = (
        map_frames(rows.drop("url"), _digests, "capture_id long, response_key long, digest string")
        .groupBy("capture_id")
        .agg(F.min(F.struct("response_key", "digest")).alias("first"))
        .select("capture_id", "first.*")
    )
    stored = digests.groupBy("digest").agg(F.max("capture_id").alias("stored_id"))
    parts = F.greatest(F.ceil(F.length("block") / segment_bytes), F.lit(1)).cast("int")
    return (
        rows.join(digests.join(stored, "digest").withColumnRenamed("response_key", "kept_key"), "capture_id")
        .where("response_key = kept_key")
        # Grouped by both columns of the join, rows stay where the join has put them.
        .dropDuplicates(["capture_id", "response_key"])
        .withColumn("block", F.when(F.col("capture_id") != F.col("stored_id"), F.lit(b"")).otherwise(F.col("response")))
        .withColumn("parts", parts)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("data", F.expr(f"substring(block, part * {segment_bytes} + 1, {segment_bytes})"))
    )


def write_archives(captures: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Archive ``captures`` (capture_id long, url string, response binary) as gzipped WARC files in ``path``.

    ``response`` is an HTTP response as received.  Of captures with equal payloads
    that with the largest id is stored; the others become revisits of it.  Rows
    that repeat an id are one capture; rows without an id or response are left out.
    """
    revisit = F.col("capture_id") != F.col("stored_id")
    number = F.col("part") + 1
    identifier = F.concat(F.lit(_ID), F.col("capture_id"))
    kind = F.when(number > 1, "continuation").when(revisit, "revisit").otherwise("response")
    several = F.col("parts") > 1
    head = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.concat(identifier, F.when(number > 1, F.concat(F.lit(":"), number)).otherwise(""), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _header("WARC-Payload-Digest", F.when(number == 1, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(_ID), "stored_id", F.lit(">")))),
        _header("WARC-Segment-Number", F.when(several, number)),
        _header("WARC-Segment-Origin-ID", F.when(number > 1, F.concat(identifier, F.lit(">")))),
        _header("WARC-Segment-Total-Length", F.when(several & (number == F.col("parts")), F.length("block"))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.length("data")),
        F.lit(_END),
    )
    # Two line breaks end a record, which makes each one a line of the text writer.
    _segments(captures, segment_bytes).select(F.concat(head.cast("binary"), "data").cast("string").alias("value")).write.option("lineSep", _END * 2).option(
        "compression", "gzip"
    ).text(path)


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file, gzipped or not."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while (begin := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", begin)
        lines = data[begin:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4 : at]


_RECORD = "record_id string, record_type string, url string, refers_to string, segment int, total_bytes long, block binary"


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in _RECORD.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for head, block in _records(content):
                if head["warc-type"] not in ("response", "revisit", "continuation"):
                    continue
                segment, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
                rows.append(
                    (
                        head.get("warc-segment-origin-id", head["warc-record-id"]),
                        head["warc-type"],
                        head.get("warc-target-uri"),
                        head.get("warc-refers-to"),
                        segment and int(segment),
                        total and int(total),
                        block,
                    )
                )
                size += len(block)
                if size > _BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns, dtype=object)


def _payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bodies = [None if block is None else http_payload(block) for block in batch.pop("block")]
        yield batch.assign(
            payload=bodies,
            payload_bytes=pd.Series([None if b is None else len(b) for b in bodies], index=batch.index, dtype=object),
            payload_digest=[None if b is None else payload_digest(b) for b in bodies],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the WARC files in ``path``, whole again.

    Returns (record_id, record_type, url, refers_to, payload, payload_bytes,
    payload_digest).  The last three are null for revisits, which hold no payload,
    and for records of which a segment is missing.
    """
    records = map_frames(spark.read.format("binaryFile").load(path).select("content"), _parse, _RECORD)
    pieces = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = (
        records.where("segment is not null")
        .groupBy("record_id")
        .agg(
            F.min(F.when(F.col("segment") == 1, F.struct("record_type", "url", "refers_to"))).alias("first"),
            F.max("total_bytes").alias("total_bytes"),
            pieces.alias("pieces"),
        )
        .withColumn("block", F.aggregate("pieces", F.lit(b""), lambda done, piece: F.concat(done, piece["block"])))
        .withColumn("whole", (F.element_at("pieces", -1)["segment"] == F.size("pieces")) & (F.length("block") == F.col("total_bytes")))
        .select("record_id", "first.*", F.when(F.col("whole"), F.col("block")).alias("block"))
    )
    single = records.where("segment is null").select(
        "record_id", "record_type", "url", "refers_to", F.when(F.col("record_type") != "revisit", F.col("block")).alias("block")
    )
    schema = "record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string"
    return map_frames(single.union(joined), _payloads, schema)


def capture_id(identifier: Column) -> Column:
    """Number of the capture that a record identifier written here stands for."""
    return F.regexp_extract(identifier, r"^<urn:capture:(-?\d+)", 1).cast("long")


def archived_payloads(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Every capture in the archives of ``path`` with the payload it had: (capture_id, payload_bytes, payload_digest, record_type, refers_to).

    Revisits have size and digest of the response that they refer to.  ``folder``
    takes an intermediate table.
    """
    table = os.path.join(folder, "records")
    read_archives(spark, path).select(
        capture_id(F.col("record_id")).alias("capture_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), capture_id(F.col("refers_to"))).alias("refers_to"),
    ).write.parquet(table)
    records = spark.read.parquet(table)
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    return responses.unionByName(
        revisits.join(responses.select(F.col("capture_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to", "left")
    )
