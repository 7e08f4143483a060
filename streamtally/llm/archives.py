"""Web archives in Zstandard (WARC): pages written as records, and records read back and checked.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame for each record. A page whose payload another page has too
is written as a revisit of that page, without the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.arrow import slices
from streamtally.session import join_path, new_run_dir

FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"  # a skippable frame of no bytes
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_RECORDS, SAMPLE_CHARS = 500, 16_000
READ_BYTES = 16 << 10
COMMON_SHARE = 1000  # a payload of more than one in so many pages is common
NAME = "urn:record:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("archive string, record_id string, record_type string, uri string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary, error string")
_COLUMNS = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]


def _name(key: str) -> str:
    return f"<{NAME}{quote(key, safe='')}>"


def record_key(record_id: str | Column) -> Column:
    """The key of the row that a record was written from."""
    return F.url_decode(F.regexp_extract(record_id, f"^<{NAME}(.*)>$", 1))


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_record(key: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``refers_to`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
               "WARC-Record-ID": "<urn:unnamed>" if key is None else _name(key),
               "WARC-Target-URI": None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
               "WARC-Payload-Digest": "sha1:" + base32_digest(hashlib.sha1(payload).digest()),
               "WARC-Profile": None if refers_to is None else REVISIT,
               "WARC-Refers-To": None if refers_to is None else _name(refers_to),
               "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """The columns of one record. ``error`` says what is wrong with it, or is null."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or not version.startswith(b"WARC/"):
        return {"error": "no WARC header"}
    fields = _fields(lines)
    row = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if name not in fields]
    if missing:
        return row | {"error": f"no {missing[0]}"}
    if fields["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        return row | {"error": "wrong length of the record"}
    if not fields.get("content-type", "").startswith("application/http"):
        return row | {"payload": rest[:-4], "payload_bytes": len(rest) - 4}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = _fields(http.partition(b"\r\n")[2]).get("content-length")
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(declared) if declared and declared.isdecimal() else None}
    row |= {"payload": payload, "payload_bytes": len(payload)}
    if declared is not None and declared != str(len(payload)):
        return row | {"error": "wrong length of the payload"}
    if row["payload_digest"] not in (None, base32_digest(hashlib.sha1(payload).digest())):
        return row | {"error": "wrong digest of the payload"}
    return row


def frames(data: memoryview) -> Iterator[bytes | None]:
    """The content of each frame of an archive, null for a damaged one; reading goes on at the next frame."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = bytes(data[at:at + 4])
        if len(magic) == 4 and magic[1:] == DICTIONARY[1:] and magic[0] >> 4 == 5:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if magic == DICTIONARY and at == 0:
                held = bytes(data[8:8 + size])
                held = zstandard.ZstdDecompressor().decompressobj().decompress(held) if held.startswith(FRAME) else held
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        one, content, start = reader.decompressobj(), [], at
        try:
            while not one.eof and at < len(data):
                content.append(one.decompress(data[at:at + READ_BYTES]))
                at = min(at + READ_BYTES, len(data))
        except zstandard.ZstdError:
            pass
        if one.eof:
            at -= len(one.unused_data)
            yield b"".join(content)
        else:
            yield None
            following = bytes(data[start + 1:]).find(FRAME)
            at = len(data) if following < 0 else start + 1 + following


def train_dictionary(records: list[bytes]) -> bytes | None:
    """A compression dictionary, or none if the records are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return None


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(key, digest, first)`` of the pages whose payload a page with a smaller key has too.

    Payloads that more than one page in a thousand has are at most a thousand,
    so they are joined by broadcast; no task gets all pages with one payload.
    """
    narrow = pages.where(F.octet_length("payload") >= least_bytes).select("key", "digest").checkpoint()
    repeated = narrow.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    common = F.col("n") * COMMON_SHARE > narrow.count()
    marked = narrow.join(F.broadcast(repeated.where(common).drop("n")), "digest", "left")
    others = marked.where("first is null").drop("first").join(repeated.where(~common).drop("n"), "digest")
    return marked.unionByName(others).where("key > first").select("key", "digest", "first").distinct()


def write_archives(rows: DataFrame, folder: str, key: str, uri: str, payload: str, least_bytes: int = 0) -> None:
    """Write a record for every row into archives of about 32 MB in ``folder``.

    Of the rows with one payload of at least ``least_bytes`` the one with the
    smallest key is a response, and others revisit it. A null payload counts as
    empty. Rows without a key are responses. An empty table gives no archive.
    The dictionary is trained on up to 500 records; it changes sizes only.
    """
    spark = rows.sparkSession
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    pages = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{uri}`").cast("string").alias("uri"), body.alias("payload"), F.sha1(body).alias("digest"))
    found = join_path(new_run_dir(spark, "revisits"), "rows")
    revisits(pages, least_bytes).write.parquet(found)  # a table of known size, so that a small one is broadcast
    known = spark.read.parquet(found).withColumnsRenamed({"key": "_key", "digest": "_digest"})
    records = (pages.join(known, (F.col("key") == F.col("_key")) & (F.col("digest") == F.col("_digest")), "left")
               .select(F.col("key").cast("string"), "uri", "payload", F.col("first").cast("string")))
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = pages.select(F.col("key").cast("string"), "uri", F.substring("payload", 1, SAMPLE_CHARS)).limit(SAMPLE_RECORDS).collect()
    dictionary = train_dictionary([build_record(k, u, bytes(p), None, date) for k, u, p in sample])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = dictionary and zstandard.ZstdCompressionDict(dictionary)
        writer = zstandard.ZstdCompressor(dict_data=shared or None)
        opening = DICTIONARY + struct.pack("<I", len(dictionary)) + dictionary if dictionary else b""
        parts, size = [opening], 0
        for batch in slices(batches, "payload"):
            for k, u, p, first in zip(*(column.to_pylist() for column in batch.columns)):
                parts.append(writer.compress(build_record(k, u, p, first, date)))
                size += len(parts[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], names=["archive"])
                    parts, size = [opening], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], names=["archive"])

    # The text writer puts each archive's bytes into a file of its own, and an empty frame behind them.
    (records.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, damaged ones with an ``error``.

    Headers, lengths and digests are checked. ``payloads=False`` leaves the
    payload column null. Archives may come from other writers, with or without
    a dictionary; one file is read by one task and may have up to 2 GB.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for frame in frames(memoryview(content.as_buffer())):
                    row = {"error": "damaged frame"} if frame is None else parse_record(frame)
                    size += len(row.get("payload") or b"") + 1000
                    rows.append(row | {"archive": path} | ({} if payloads else {"payload": None}))
                    if size > ARCHIVE_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in _COLUMNS], names=_COLUMNS)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, RECORD_SCHEMA)
