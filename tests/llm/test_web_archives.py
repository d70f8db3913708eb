import gzip
import os

from lakecheck.llm import web_archives
from lakecheck.llm.web_archives import archived_payloads, http_payload, payload_digest, read_archives, write_archives

SCHEMA = "capture_id long, url string, response binary"


def _response(body, size=7):
    chunks = b"".join(b"%x;note=1\r\n%s\r\n" % (len(body[i : i + size]), body[i : i + size]) for i in range(0, len(body), size))
    return b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + chunks + b"0\r\n\r\n"


def test_round_trip_of_segmented_and_repeated_payloads(spark, tmp_path):
    bodies = {i: (f"page {i} é\r\n\r\nWARC/1.1\r\n" * (i + 1)).encode() for i in range(30)}
    bodies |= {100: b"", 101: b"", 102: bytes(range(256)) * 9, 103: bodies[20], 104: bodies[20]}
    rows = [(i, f"http://x.example/{i} a", _response(body)) for i, body in bodies.items()]
    rows.append((105, None, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\nplain body"))
    bodies[105] = b"plain body"
    write_archives(spark.createDataFrame(rows, SCHEMA), path := str(tmp_path / "warc"), segment_bytes=100)

    payloads = {bytes(r.payload) for r in read_archives(spark, path).collect() if r.record_type == "response"}
    assert payloads == set(bodies.values())
    found = {r.capture_id: r for r in archived_payloads(spark, path, str(tmp_path)).collect()}
    assert set(found) == set(bodies)
    for i, body in bodies.items():
        last = max(k for k, v in bodies.items() if v == body)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), payload_digest(body))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == last else ("revisit", last))


def test_a_record_with_a_missing_segment_has_no_payload(spark, tmp_path):
    def record(kind, number, data, more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <id:{number}>\r\nWARC-Segment-Number: {number}\r\n{more}"
        return f"{head}Content-Length: {len(data)}\r\n\r\n".encode() + data + b"\r\n\r\n"

    origin = "WARC-Segment-Origin-ID: <id:1>\r\n"
    end = origin + "WARC-Segment-Total-Length: 48\r\n"
    one, two, three = b"HTTP/1.1 200 OK\r\n\r\nfirst ", b"second part ", b"and third."
    full = [record("continuation", 3, three, end.replace("48", "47")), record("response", 1, one), record("continuation", 2, two, origin)]
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    for name, content in (("whole", full), ("cut", full[:2])):
        os.mkdir(tmp_path / name)
        (tmp_path / name / "a.warc").write_bytes(info + content[0])
        (tmp_path / name / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, content[1:])))
    assert [bytes(r.payload) for r in read_archives(spark, str(tmp_path / "whole")).collect()] == [b"first second part and third."]
    assert [r.payload for r in read_archives(spark, str(tmp_path / "cut")).collect()] == [None]


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, _response(b"a")), (1, None, _response(b"a")), (None, "u", _response(b"b")), (2, "u", None), (3, "", b""), (4, "x\r\ny", b"no header")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as digest", "2 as block")
    write_archives(table, path := str(tmp_path / "warc"))
    found = {r.capture_id: r.payload_bytes for r in archived_payloads(spark, path, str(tmp_path)).collect()}
    assert found == {1: 1, 3: 0, 4: 0}
    write_archives(table.limit(0), empty := str(tmp_path / "empty"))
    assert read_archives(spark, empty).count() == 0


def test_framing_that_ends_early_keeps_what_came():
    assert http_payload(b"HTTP/1.1 200\r\ntransfer-encoding: chunked\r\n\r\n5\r\nab") == b"ab"


def test_responses_are_not_moved_again_after_they_met_their_digests(spark, capsys):
    rows = [(i, f"http://x.example/{i}", _response(b"text")) for i in range(3)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        web_archives._segments(spark.createDataFrame(rows, SCHEMA), 100).explain()
    finally:
        spark.conf.set(threshold, before)
    last_steps, join, _ = capsys.readouterr().out.partition("SortMergeJoin")
    assert join and "Exchange" not in last_steps
