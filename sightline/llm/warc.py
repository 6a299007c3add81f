"""Write pages as WARC archives and read archives back, segmented records included.

Pages become HTTP responses with chunked transfer framing.  A page whose content
another page already has becomes a revisit without a body.  A block longer than
``SEGMENT_BYTES`` is split: the first segment keeps the record's type, the others
are continuation records that name its identifier, and the last one states the
total length.

Reading groups continuation records by that identifier, orders them by segment
number, checks that none is missing and that the total length is right, and only
then decodes the chunks.  Records in one piece need no grouping.  A record that
fails a check has the reason in ``error`` and no payload; the others are unharmed.

Digests are checked by the algorithm that they name, in hexadecimal or base 32 digits, and
against the payload with or without its transfer framing, as crawlers differ in that.
A digest of an unknown algorithm is passed over.

Archives are written and read by Spark's own file formats, so they can lie in any
store that Spark reaches.  Each holds at most ``RECORDS_PER_FILE`` segments, which
bounds what a task holds.  NULL content is an empty payload.  Pages that repeat the
smallest id of equal content are responses like it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import read_table, save, text_slices
from sightline.session import new_run_dir
from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 2000
REVISIT_BYTES = 100
SLICE_BYTES = 4 << 20
DATE = "2027-01-01T00:00:00Z"
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SEGMENT_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, digest string, refers_to long, "
    "segment int, total long, block binary"
)


def encode_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame a payload for chunked transfer."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def decode_chunks(framed: bytes) -> bytes:
    """Undo chunked transfer framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = framed[end + 2 : end + 2 + size]
        if len(part) < size or framed[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def digest_agrees(digest: str, payload: bytes) -> bool:
    """Whether ``algorithm:digits`` is the digest of a payload; bare digits are SHA-256."""
    name, _, digits = digest.rpartition(":")
    name = name.lower().replace("-", "") or "sha256"
    if name not in ALGORITHMS:
        return True
    found = hashlib.new(name, payload).digest()
    return digits.lower() == found.hex() or digits.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without the last line break, which the writer adds between records."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"%b\r\n%b\r\n\r\n%b\r\n" % (VERSION, head, block)


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> list[bytes]:
    """The records of one page: a revisit, a response, or a response in segments."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To-Page-ID": refers_to,
    }
    if refers_to is not None:
        return [_record(headers, b"")]
    block = HTTP_HEAD + encode_chunks(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record(headers, block)]
    records = [_record(headers | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])]
    for start in range(SEGMENT_BYTES, len(block), SEGMENT_BYTES):
        continued = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": DATE,
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": len(records) + 1,
            "WARC-Segment-Total-Length": len(block) if start + SEGMENT_BYTES >= len(block) else None,
        }
        records.append(_record(continued, block[start : start + SEGMENT_BYTES]))
    return records


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files to ``folder``."""
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    firsts = (
        digested.filter(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = digested.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", SLICE_BYTES):
            records = []
            for page_id, url, html, digest, first in zip(*[c.to_pylist() for c in batch.columns]):
                records += page_records(page_id, url, html.encode(), digest, first)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # Each line break that the text writer adds is the last one of a record.
    records = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    options = {"lineSep": "\r\n", "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    records.write.options(**options).text(folder)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped as a whole or record by record, or not at all."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield {"headers": headers, "block": stream.read(int(headers["content-length"]))}


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, segments as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
            ("digest", pa.string()), ("refers_to", pa.int64()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary()),
        ])
        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_archive(content.as_py()):
                    get, block = record["headers"].get, record["block"]
                    rows.append({
                        "record_id": get("warc-segment-origin-id") or get("warc-record-id"),
                        "record_type": get("warc-type"),
                        "page_id": number(get("warc-page-id")),
                        "url": get("warc-target-uri"),
                        "digest": (get("warc-payload-digest") or "").removeprefix("sha256:"),
                        "refers_to": number(get("warc-refers-to-page-id")),
                        "segment": number(get("warc-segment-number")),
                        "total": number(get("warc-segment-total-length")),
                        "block": block,
                    })
                    held += len(block)
                    if held > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("content").mapInArrow(run, SEGMENT_SCHEMA)


def reassemble(segments: DataFrame) -> DataFrame:
    """Whole records from segments: the record's columns, ``payload`` and ``error``."""
    described = ["record_id", "record_type", "page_id", "url", "digest", "refers_to"]
    alone = segments.filter("segment is null").select(*described, "block", F.lit(None).cast("string").alias("error"))
    head = F.struct(*[c for c in described if c != "record_id"])
    grouped = segments.filter("segment is not null").groupBy("record_id").agg(
        F.max(F.when(F.col("segment") == 1, head)).alias("head"),
        F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    length = F.aggregate("parts.block", F.lit(0).cast("long"), lambda n, b: n + F.octet_length(b))
    wanted = F.sequence(F.lit(1), F.size("parts"))
    error = F.when(F.col("head").isNull() | (F.col("parts.segment") != wanted), "a segment is missing or repeated").when(
        ~F.col("total").eqNullSafe(length), "the total length is wrong"
    )
    # As text, whose bytes Spark leaves alone, all parts are joined at once and copied only once.
    joined = F.array_join(F.transform("parts.block", lambda b: b.cast("string")), "").cast("binary")
    whole = grouped.select("record_id", "head.*", joined.alias("block"), error.alias("error"))
    return _decode(alone.unionByName(whole))


def _decode(records: DataFrame) -> DataFrame:
    kept = [c for c in records.columns if c not in ("block", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "block", SLICE_BYTES):
            payloads: list[bytes | None] = []
            errors: list[str | None] = []
            for kind, digest, block, error in zip(
                *[batch.column(c).to_pylist() for c in ("record_type", "digest", "block", "error")]
            ):
                payload = None
                if error is None and kind == "response":
                    head, _, body = block.partition(b"\r\n\r\n")
                    try:
                        payload = decode_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body
                    except ValueError as problem:
                        error = f"broken framing: {problem}"
                    if payload is not None and digest and not (digest_agrees(digest, payload) or digest_agrees(digest, body)):
                        payload, error = None, "the payload does not match its digest"
                payloads.append(payload)
                errors.append(error)
            found = [pa.array(payloads, pa.binary()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *found], [*kept, "payload", "error"])

    given = ", ".join(f"{c} {records.schema[c].dataType.simpleString()}" for c in kept)
    return records.mapInArrow(run, f"{given}, payload binary, error string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back and describe each record."""
    folder = new_run_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = reassemble(read_segments(spark, folder)).select(
        "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("bytes"), "error"
    )
    records = save(records, "warc-records")
    full = records.filter("record_type = 'response'").groupBy("digest").agg(F.max("bytes").alias("full_bytes"))
    revisits = records.filter("record_type = 'revisit'").join(full, "digest", "left")
    responses = records.filter("record_type != 'revisit'").withColumn("full_bytes", F.col("bytes"))
    return responses.unionByName(revisits).select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to", "error"
    )
