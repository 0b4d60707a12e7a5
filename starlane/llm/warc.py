"""Web archives: write pages as WARC records and put segmented records together again."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.tables import stored

BREAK = "\r\n"
#: Characters of a page that go into one HTTP chunk.
CHUNK = 8192
BATCH_BYTES = 8 << 20
BASE32_FROM, BASE32_TO = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary payload in base 32, as WARC headers write it: 20 bits are four digits."""
    digits = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*quads), BASE32_FROM, BASE32_TO)


def _record(fields: dict[str, object], block: str, size: int) -> str:
    head = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return BREAK.join(["WARC/1.1", *head, f"Content-Length: {size}", "", block])


def page_records(url: str | None, html: str, own: str, refers: str | None, digest: str, size: int, date: str, segment_bytes: int) -> Iterator[str]:
    """The records of one page, without the two line breaks that end each.

    A revisit has the HTTP headers only.  A response has its payload in HTTP
    chunks; if that is longer than ``segment_bytes``, it continues in records
    that name the first one as their origin.
    """
    target = url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    common = {"WARC-Record-ID": f"<{own}>", "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"
    if refers:
        fields = {"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<{refers}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        block = f"{http}Content-Length: {size}{BREAK}{BREAK}"
        yield _record(fields, block, len(block))
        return
    head = f"{http}Transfer-Encoding: chunked{BREAK}{BREAK}"
    segments = [(head, len(head))]
    for piece in [*(html[at : at + CHUNK] for at in range(0, len(html), CHUNK)), ""]:
        length = len(piece.encode())
        chunk = f"{length:x}{BREAK}{piece}{BREAK}"
        added = len(chunk) - len(piece) + length
        if segments[-1][1] + added > segment_bytes:
            segments.append(("", 0))
        block, filled = segments[-1]
        segments[-1] = block + chunk, filled + added
    if len(segments) == 1:
        yield _record({"WARC-Type": "response", **common}, *segments[0])
        return
    whole = sum(size for _, size in segments)
    for number, (block, length) in enumerate(segments, 1):
        if number == 1:
            fields = {"WARC-Type": "response", **common, "WARC-Segment-Number": 1}
        else:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{own}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": f"<{own}>", "WARC-Segment-Number": number}
            fields["WARC-Segment-Total-Length"] = whole if number == len(segments) else None
        yield _record(fields, block, length)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 1 << 16,
    records_per_file: int = 5000,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write ``pages`` to ``path`` as gzipped WARC files, a record for each page.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and the others revisit it.  A null page
    has an empty payload.  A null address is left out of its record.  Rows
    equal in id and payload are one page.  No pages give no records.

    ``segment_bytes`` times ``records_per_file`` bounds the size of a file
    before compression, however long single pages are.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    digests = stored(
        pages.select(F.col(id_col).alias("_id"), payload_digest(payload.cast("binary")).alias("_digest"), F.octet_length(payload).alias("_size")),
        "payload-digests",
    )
    firsts = digests.where(F.col("_size") >= min_revisit_bytes).groupBy("_digest").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    revisits = digests.join(firsts.where("_n > 1"), "_digest").where("_id <> _first or _id is null and _first is not null").select("_id", "_digest", "_first").distinct()
    known = pages.select(F.col(id_col).alias("_page"), F.col(url_col).alias("_url"), payload.alias("_html"))
    known = known.withColumns({"_own": payload_digest(F.col("_html").cast("binary")), "_size": F.octet_length("_html")})
    rows = known.join(revisits, known["_page"].eqNullSafe(revisits["_id"]) & (known["_own"] == revisits["_digest"]), "left")
    name = "urn:page:"
    records = rows.select(
        "_url",
        F.when(F.col("_digest").isNull(), F.col("_html")).otherwise("").alias("_html"),
        F.concat(F.lit(name), F.coalesce(F.col("_page").cast("string"), F.lit("")), F.lit(":"), "_own"),
        F.concat(F.lit(name), F.col("_first").cast("string"), F.lit(":"), "_own"),
        "_own",
        "_size",
    )

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))
                yield pa.RecordBatch.from_pydict({"value": [r for row in part for r in page_records(*row, date, segment_bytes)]})

    # every WARC record ends with two line breaks, so they part the lines of a text file
    records.mapInArrow(lines, "value string").write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of an HTTP response, with chunk framing taken off."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("latin-1").split(BREAK)[1:])}
    if fields.get("transfer-encoding", "").lower() != "chunked":
        return fields, body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return fields, b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("an HTTP chunk is cut off")
        at = end + 4 + size


SEGMENT = "origin string, number int, total long, type string, url string, digest string, refers string, block binary"


def read_segments(spark: SparkSession, path: str, glob: str = "*.gz") -> DataFrame:
    """A row for each response, revisit and continuation record of the gzipped archives in ``path``.

    Other kinds of records are passed over; a broken archive fails the read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SEGMENT.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_records(gzip.GzipFile(fileobj=BytesIO(content.as_py()))):
                    kind = fields["warc-type"]
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    total = fields.get("warc-segment-total-length")
                    rows.append(
                        (fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(fields.get("warc-segment-number", 0)), total and int(total), kind,
                         fields.get("warc-target-uri"), fields.get("warc-payload-digest"), fields.get("warc-refers-to"), block)
                    )
                    held += len(block)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("content").mapInArrow(scan, SEGMENT)


def reassembled(segments: DataFrame) -> DataFrame:
    """``(record_id, record_type, url, digest, refers_to, payload, payload_bytes)`` for each whole record.

    Continuation records are grouped with the record that they name as their
    origin and put in order of their numbers.  A missing segment, or a total
    length that the last one contradicts, fails the read.  A record that was
    archived twice is returned once.  ``payload`` is null for revisits;
    ``payload_bytes`` is the full payload's size all the same.
    """
    parts = F.array_sort(F.collect_set(F.struct("number", "total", "type", "url", "digest", "refers", "block")))
    schema = "record_id string, record_type string, url string, digest string, refers_to string, payload binary, payload_bytes long"

    def whole(origin: str, parts: list[dict]) -> tuple:
        first, block = parts[0], b"".join(p["block"] for p in parts)
        if first["number"] and ([p["number"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block)):
            raise ValueError(f"record {origin} lacks a segment")
        fields, body = http_payload(block)
        revisit = first["type"] == "revisit"
        size = int(fields.get("content-length", 0)) if revisit else len(body)
        return origin, first["type"], first["url"], first["digest"], first["refers"], None if revisit else body, size

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        kinds = [*[pa.string()] * 5, pa.binary(), pa.int64()]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [whole(o.as_py(), p.as_py()) for o, p in zip(*part.columns)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return segments.groupBy("origin").agg(parts.alias("parts")).mapInArrow(scan, schema)


def page_of(record_id: Column) -> Column:
    """The page id in a record id that ``write_archives`` has given, as a string; null if the page had none."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*):[^:]*>$", 1), F.lit(""))
