"""Web archives (WARC) compressed with Zstandard, one frame for each record.

An archive begins with a skippable frame that holds the dictionary its records
are compressed with. Pages whose payload was archived before become short
revisit records. Archives of other programs are read too, whatever their
record types, ids and digests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.storage import stored

DICTIONARY_MAGIC = 0x184D2A5D       # the skippable frame that holds a dictionary
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_START = b"\x28\xb5\x2f\xfd"
READ_BYTES = 1 << 14
WHOLE_BYTES = 256 << 20             # larger archives are read bit by bit
#: Written behind every record by Spark's text writer: an empty skippable frame.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode()
ARCHIVE_BYTES = 32 << 20            # payload in one archive, about
DICTIONARY_BYTES = 32 << 10
SAMPLES = 200                       # an archive's first records train its dictionary
SMALLEST_REVISIT = 100              # bytes
RESOLVE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit leaves the payload out but keeps its length and digest."""
    safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() \
        + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": date, "WARC-Target-URI": safe, "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None, "WARC-Profile": RESOLVE if revisit else None,
            "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary frame, then a compressed frame for each record; nothing for no records."""
    first = list(islice(records, SAMPLES))
    if not first:
        return
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, first).as_bytes()
    except zstandard.ZstdError:     # too few or too short records to learn from
        words = b"".join(first)[:DICTIONARY_BYTES]
    yield struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), write_checksum=True)
    yield from map(compressor.compress, chain(first, records))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every page under ``path``, a new folder, in files of bounded size.

    Payloads are UTF-8 bytes; a null one is empty. Of pages with equal payloads
    of at least ``SMALLEST_REVISIT`` bytes, the one with the smallest id is a
    response and the others are revisits that refer to it; pages that repeat
    that id are responses too. Columns other than the three are left out.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    facts = stored(rows.select("id", "digest", F.length("payload").alias("size")), "payload-digests")
    total = facts.agg(F.sum("size")).first()[0] or 0
    first = stored(facts.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
                   .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-payloads")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    placed = rows.join(first, "digest", "left").select("id", "url", "payload", "digest", refers_to.alias("refers_to")) \
        .repartition(1 + total // ARCHIVE_BYTES, F.xxhash64("id", "url"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (record(*(v.as_py() for v in row), date) for b in batches for row in
                zip(b.column("id"), b.column("url"), b.column("payload"), b.column("digest"), b.column("refers_to")))
        for frame in frames(made):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    # the text writer puts any bytes into files on every file system Spark knows
    placed.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value")) \
        .write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(path)


def dictionary(words: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary that an archive begins with, which may be compressed itself."""
    if words.startswith(FRAME_START):
        words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
    return zstandard.ZstdCompressionDict(words)


def decode(archive: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, a frame at a time; no more than one record is held."""
    decoder, ahead, leading = zstandard.ZstdDecompressor(), b"", True

    def more(size: int = 0) -> bytes:
        if not (data := archive.read(max(READ_BYTES, size))):
            raise zstandard.ZstdError("the archive ends within a frame")
        return data

    def take(size: int) -> bytes:
        nonlocal ahead
        while len(ahead) < size:
            ahead += more(size - len(ahead))
        taken, ahead = ahead[:size], ahead[size:]
        return taken

    while ahead or (ahead := archive.read(READ_BYTES)):
        head = take(8)
        magic, size = struct.unpack("<II", head)
        if magic in SKIPPABLE:
            words = take(size)
            if magic == DICTIONARY_MAGIC and leading and size:
                decoder = zstandard.ZstdDecompressor(dict_data=dictionary(words))
        else:
            frame, ahead = decoder.decompressobj(), head + ahead
            parts = []
            while not frame.eof:
                parts.append(frame.decompress(ahead or more()))
                ahead = frame.unused_data
            yield b"".join(parts)
        leading = False


def headers(head: bytes) -> tuple[str, dict[str, str]]:
    """The first line, and the fields below it by their lower-case names; folded lines are joined."""
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def unchunked(body: bytes) -> bytes | None:
    """What a body in HTTP's chunked coding holds; null if it is not in that coding."""
    at, parts = 0, []
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end():at])
        if not parts[-1]:
            return b"".join(parts)
        at += 2
    return None


def has_digest(data: bytes, labelled: str) -> bool:
    """Whether ``algorithm:value`` is the data's digest, in hexadecimal or base 32; unknown algorithms pass."""
    name, _, value = labelled.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    digest = hashlib.new(name, data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def short_id(field: str | None) -> str | None:
    """A record's id without brackets; of records written here, the page's id."""
    own = re.fullmatch(r"<urn:page:(.*)>", field or "")
    return (own[1] if own else (field or "").strip("<>")) or None


def parse(data: bytes) -> dict:
    """A record's fields; ``problem`` says what is wrong with its headers, lengths or digests, if anything.

    The payload of an HTTP message is its body, without chunked coding; that of
    other records is the whole block. Revisits have none, but may name its length.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, fields = headers(head)
    size = int(fields["content-length"]) if re.fullmatch("[0-9]+", fields.get("content-length", "")) else -1
    block, kind, digest = rest[:max(size, 0)], fields.get("warc-type"), fields.get("warc-payload-digest")
    payload, length, bodies = block, None, [block]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        named, bodies = headers(http)[1], [payload]
        if "chunked" in named.get("transfer-encoding", "").lower():
            payload = payload if (plain := unchunked(payload)) is None else plain
            bodies.append(payload)      # programs differ in which of the two they digest
        elif re.fullmatch("[0-9]+", named.get("content-length", "")):
            length = int(named["content-length"])
    whole = kind != "revisit" and "warc-truncated" not in fields
    problem = None
    if not version.startswith("WARC/1."):
        problem = "no WARC version"
    elif not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        problem = "a required header is missing"
    elif size < 0 or rest[size:] != b"\r\n\r\n":
        problem = "the block's length is wrong"
    elif kind == "response" and whole and length is not None and length != len(payload):
        problem = "the payload's length is wrong"
    elif not has_digest(block, fields.get("warc-block-digest", "")):
        problem = "the block's digest is wrong"
    elif whole and digest and not any(has_digest(b, digest) for b in bodies):
        problem = "the payload's digest is wrong"
    return {"record_id": short_id(fields.get("warc-record-id")), "record_type": kind, "url": fields.get("warc-target-uri"),
            "refers_to": short_id(fields.get("warc-refers-to")), "payload_bytes": length if kind == "revisit" else len(payload),
            "payload_digest": digest and digest.removeprefix("sha256:"), "payload": None if kind == "revisit" else payload, "problem": problem}


FIELDS = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, with its fields and ``problem`` (null if it is valid).

    An archive that breaks off or is damaged gives the records before the
    damage and one row that has only a problem. ``payload_digest`` is a bare
    SHA-256, or has the name of another algorithm before it. Without
    ``payloads``, that column is null; lengths and digests are checked all the
    same. Archives over ``WHOLE_BYTES`` are opened by the tasks themselves, so
    they must lie where Arrow's file systems reach.
    """
    schema = spark.createDataFrame([], FIELDS).schema
    arrow = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string())) for f in schema])

    def rows(archive: BinaryIO) -> Iterator[dict]:
        try:
            for data in decode(archive):
                yield parse(data) if payloads else parse(data) | {"payload": None}
        except zstandard.ZstdError as error:
            yield {"problem": str(error)}

    def opened(archive: pa.Scalar) -> BinaryIO:
        if pa.types.is_string(archive.type):
            system, place = FileSystem.from_uri(quote(archive.as_py(), safe=":/@"))
            return system.open_input_stream(place, compression=None)
        return io.BytesIO(archive.as_py())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                with opened(archive) as file:
                    found = rows(file)
                    while some := list(islice(found, 200)):
                        yield pa.RecordBatch.from_pylist(some, arrow)

    files = spark.read.format("binaryFile").load(path)
    small, large = files.where(F.col("length") <= WHOLE_BYTES), files.where(F.col("length") > WHOLE_BYTES)
    return small.select("content").mapInArrow(read, schema).union(large.select("path").mapInArrow(read, schema))
