import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from logweave.llm import warc
from tests.llm.rows import prose


def test_pages_survive_the_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 50_000)
    html = [None, "", "é", "x" * 99, "x" * 100, *[prose(s % 20, 30 + s % 20) for s in range(60)], "\r\n\r\nWARC/1.1\r\n" * 9, prose(1, 30_000)]
    rows = [(i, None if i == 3 else f"http://a.b/{i} \n?é", h) for i, h in enumerate(html * 2)] + [(5, "http://again/", html[5])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(pages, f"{scratch}/a")
    got = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(got) == len(rows) and {r.problem for r in got} == {None}
    payload = {i: (h or "").encode() for i, _, h in rows}
    first = {}
    for i in sorted(payload):
        first.setdefault(payload[i], i)
    for r in got:
        own = payload[int(r.record_id)]
        revisit = len(own) >= 100 and first[own] != int(r.record_id)
        assert (r.record_type, r.refers_to) == (("revisit", str(first[own])) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(own), hashlib.sha256(own).hexdigest())
        assert r.payload == (None if revisit else own)


def test_damaged_records_are_reported():
    good = warc.record(1, "http://a/", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "1970-01-01T00:00:00Z")
    assert warc.parse(good)["problem"] is None
    for old, new in ((b"WARC/1.1", b"WORC/1.1"), (b"WARC-Date", b"WARC-Dote"), (b"abc", b"abcd"), (b"abc", b"abd"), (b"Length: 3", b"Length: 4")):
        assert warc.parse(good.replace(old, new, 1))["problem"], new
    assert warc.parse(b"")["problem"] and warc.parse(b"\xff" * 50)["problem"]


def test_a_broken_archive_keeps_its_first_records(spark, tmp_path):
    records = [warc.record(i, None, b"x" * 500, "", None, "") for i in range(3)]
    whole = b"".join(warc.frames(iter(records)))
    assert list(warc.decode(io.BytesIO(whole))) == records
    (tmp_path / "broken").write_bytes(whole[:-5])
    got = warc.read_archives(spark, str(tmp_path)).collect()
    assert [r.record_id for r in got] == ["0", "1", None] and got[2].problem


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def made_up(kind, block, **fields):
    """A record as other programs write it."""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "WARC-Date": "2024-01-01T00:00:00Z", "Content-Length": len(block),
             **{k.replace("_", "-"): v for k, v in fields.items()}}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def standard_archive():
    """Made-up records of all types, with a compressed dictionary; the payload of each by its type."""
    http = {"Content_Type": "application/http; msgtype=response"}
    chunked = b"4\r\nWiki\r\n6;x=y\r\npedia \r\n0\r\n\r\n"
    records = [
        (made_up("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields"), b"software: x\r\n"),
        (made_up("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", Content_Type="application/http; msgtype=request"), b""),
        (made_up("response", b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\nbody", WARC_Payload_Digest=sha1(b"body"), **http), b"body"),
        (made_up("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked, WARC_Payload_Digest=sha1(chunked), **http), b"Wikipedia "),
        (made_up("response", b"HTTP/1.1 200 OK\r\nContent-Length: 900\r\n\r\ncut", WARC_Truncated="length", **http), b"cut"),
        (made_up("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", WARC_Refers_To="<urn:uuid:response>", WARC_Payload_Digest=sha1(b"body"), **http), None),
        (made_up("resource", b"\x00\xff", WARC_Block_Digest=sha1(b"\x00\xff"), Content_Type="image/\r\n png"), b"\x00\xff"),
        (made_up("metadata", b""), b""), (made_up("conversion", b"text"), b"text"), (made_up("continuation", b"x" * 70_000), b"x" * 70_000)]
    words = b"".join(r for r, _ in records[:6])
    packed = zstandard.compress(words)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words))
    return records, struct.pack("<II", 0x184D2A5D, len(packed)) + packed + b"".join(compressor.compress(r) for r, _ in records)


@pytest.mark.parametrize("whole_bytes", [1 << 20, 0])
def test_archives_of_other_programs(spark, tmp_path, monkeypatch, whole_bytes):
    monkeypatch.setattr(warc, "WHOLE_BYTES", whole_bytes)
    records, archive = standard_archive()
    (tmp_path / "crawl 1%.warc.zst").write_bytes(archive)
    got = warc.read_archives(spark, str(tmp_path)).collect()
    assert [r.problem for r in got] == [None] * len(records)
    assert [r.payload for r in got] == [p for _, p in records]
    assert [r.record_id for r in got][:3] == ["urn:uuid:warcinfo", "urn:uuid:request", "urn:uuid:response"]
    assert got[5].refers_to == "urn:uuid:response" and got[2].payload_digest == sha1(b"body")


def test_wrong_digests_of_any_kind_are_reported():
    for field in ("WARC_Block_Digest", "WARC_Payload_Digest"):
        for digest in (sha1(b"b"), "md5:00", "sha256:" + hashlib.sha256(b"b").hexdigest()):
            assert "digest" in warc.parse(made_up("resource", b"a", **{field: digest}))["problem"]
        assert warc.parse(made_up("resource", b"a", **{field: "new:1"}))["problem"] is None
