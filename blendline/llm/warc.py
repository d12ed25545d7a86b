"""Web archives in the WARC/1.1 format: writing pages and reading records back.

Each page becomes an HTTP response in chunked transfer framing. Of pages with equal
payloads only the one with the largest id is stored; the others are ``revisit``
records that refer to it. Records longer than a segment are split: the first part is
followed by ``continuation`` records, which carry the first one's id, their number and,
on the last, the total length. Readers put them together again by that id and check
the numbers and the length.

Archives are gzip files written by Spark's text writer: a record ends with two line
breaks, which is the writer's line separator. Null payloads are stored as empty ones.
Pages without an id are left out, as nothing could refer to them; rows that repeat an
id and payload are read back once. Broken or missing segments raise an error.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendline.llm.tables import read_table, saved
from blendline.session import run_folder

VERSION = b"WARC/1.1\r\n"
SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 14
RECORDS_PER_FILE = 2000
RECORD_DATE = "2025-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, record_type string, page_id long, target_uri string, "
                 "payload_digest string, refers_to string, origin string, segment int, "
                 "total_length long, block binary")


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join([b"%x\r\n%b\r\n" % (len(part), part) for part in parts] + [b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without its closing line breaks."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"%b%bContent-Length: %d\r\n\r\n%b" % (VERSION, lines.encode(), len(block), block)


def page_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    headers = {"WARC-Record-ID": record_name(page_id), "WARC-Date": RECORD_DATE,
               "WARC-Target-URI": " ".join((url or "about:blank").split()),
               "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
               "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
           b"Transfer-Encoding: chunked\r\n\r\n"
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", "WARC-Refers-To": record_name(refers_to),
                      "WARC-Profile": REVISIT_PROFILE} | headers, head)
        return
    block = head + chunked(payload)
    if len(block) <= segment_bytes:
        yield record({"WARC-Type": "response"} | headers, block)
        return
    yield record({"WARC-Type": "response", "WARC-Segment-Number": 1} | headers,
                 block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:x-page:{page_id}:{number}>",
            "WARC-Date": RECORD_DATE, "WARC-Segment-Origin-ID": record_name(page_id),
            "WARC-Segment-Number": number, "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Total-Length": len(block) if last else None},
            block[at:at + segment_bytes])


def write_archives(pages: DataFrame, path: str, smallest: int = 0,
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Archive pages (``page_id``, ``url``, ``payload`` binary) below a new folder.

    Payloads shorter than ``smallest`` bytes are stored even where they repeat.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"),
        F.sha2(F.coalesce("payload", F.lit(b"")), 256).alias("digest"))
    latest = saved(pages.where(F.octet_length("payload") >= smallest).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
        .select(F.col("digest").alias("copied"), "kept"), "latest-copies")
    chosen = pages.join(latest, F.col("digest") == F.col("copied"), "left").select(
        "page_id", "url", "payload",
        F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                records = [*page_records(*(value.as_py() for value in row), segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    chosen.mapInArrow(build, "record binary").select(
        F.col("record").cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, plain or compressed, in RECORD_SCHEMA's order."""
    file = io.BytesIO(content)
    file = gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError(f"{headers.get('warc-record-id')} is cut short")
        name, number = headers["warc-record-id"], headers.get("warc-segment-number")
        page = name.removeprefix("<urn:x-page:").rstrip(">").split(":")[0]
        yield (name, headers["warc-type"], int(page) if page.lstrip("-").isdigit() else None,
               headers.get("warc-target-uri"),
               headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               headers.get("warc-refers-to"), headers.get("warc-segment-origin-id", name),
               int(number) if number else None,
               int(headers["warc-segment-total-length"])
               if "warc-segment-total-length" in headers else None, block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, segments still apart."""
    files = spark.read.format("binaryFile").load(path).select("content")
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.int64(), *[pa.string()] * 4, pa.int32(),
                 pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return files.mapInArrow(parse, RECORD_SCHEMA)


def join_segments(segments: pa.Table) -> pa.Table:
    """The whole record of one origin's segments."""
    rows = segments.sort_by("segment")
    numbers, blocks, seen = rows["segment"].to_pylist(), rows["block"].to_pylist(), {}
    for number, block in zip(numbers, blocks):
        seen.setdefault(number, block)
    whole = b"".join(seen.values())
    total = max((t for t in rows["total_length"].to_pylist() if t is not None), default=None)
    if list(seen) != list(range(1, len(seen) + 1)) or total != len(whole):
        raise ValueError(f"segments of {rows['origin'][0]} are missing or broken")
    return rows.slice(0, 1).set_column(rows.schema.get_field_index("block"), "block",
                                       pa.array([whole], pa.binary()))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records with their decoded ``payload``; revisits have none of their own."""
    records = read_records(spark, path)
    joined = records.where("segment is not null").groupBy("origin").applyInArrow(
        join_segments, RECORD_SCHEMA)
    whole = records.where("segment is null").union(joined).drop("segment", "total_length", "origin")
    names = [*(c for c in whole.columns if c != "block"), "payload"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, digest, block in zip(*(batch.column(batch.schema.get_field_index(c))
                                             for c in ("record_type", "payload_digest", "block"))):
                head, _, body = block.as_py().partition(b"\r\n\r\n")
                if kind.as_py() == "revisit":
                    payloads.append(None)
                    continue
                payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                if digest.as_py() not in (None, payload_digest(payload)):
                    raise ValueError("a payload differs from its digest")
                payloads.append(payload)
            columns = [batch.column(batch.schema.get_field_index(c)) for c in names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary())], names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema
                       if f.name != "block")
    return whole.mapInArrow(decode, f"{fields}, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return per page the length and
    digest of its payload, its record's type and the page that a revisit refers to."""
    path = run_folder(spark, "archives")
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"))
    write_archives(pages, path)
    read = saved(read_archives(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", F.regexp_extract("refers_to", r"(-?\d+)>$", 1)
        .try_cast("long").alias("refers_to")).distinct(), "archived-pages")
    sizes = read.where("record_type = 'response'").select(
        F.col("page_id").alias("its_page"), F.col("payload_bytes").alias("its_bytes"))
    return read.join(sizes, F.col("refers_to") == F.col("its_page"), "left").select(
        "page_id", F.coalesce("payload_bytes", "its_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")
