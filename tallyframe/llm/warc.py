"""Web archives: writing pages as WARC records and reading them back, damaged files included.

Archives are written with one gzip member per record. The reader checks every
member and record. Where a check fails it searches for the next gzip member or
version line, goes on from there, and reports the bytes it skipped.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import corpus_table, new_folder, stored

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(VERSION.pattern + b"|" + re.escape(MEMBER))
END = b"\r\n\r\n"
DIGESTS = ("md5", "sha1", "sha256", "sha512")
HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
CHUNKED = re.compile(rb"(?i)\ntransfer-encoding:[^\n]*chunked")
CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[^\r\n]*\r\n")
# Spark's text writer puts a separator after each row. An empty gzip member is one
# that leaves the file a valid sequence of members.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
PAGES_PER_FILE = 20_000
PIECE = 1 << 14  # bytes unpacked at once
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record: the payload itself, or a revisit that names the page holding it."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or f"urn:page:{page_id}"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Length": len(payload) if refers_to is None else 0,
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + (payload if refers_to is None else b"") + END


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


@dataclass
class Salvage:
    """Records of one archive in order, and the byte ranges that had to be skipped."""

    records: list[tuple[dict[str, str], bytes]] = field(default_factory=list)
    gaps: list[tuple[int, int, str]] = field(default_factory=list)


def _fits(digest: str, contents: Iterable[bytes]) -> bool:
    """Whether ``digest``, in base 32 or 16, is of one of ``contents``; true if its form is unknown."""
    label, _, value = digest.partition(":")
    algorithm, value = label.strip().lower().replace("-", ""), value.strip().rstrip("=").upper()
    if algorithm not in DIGESTS:
        return True
    for content in contents:
        computed = hashlib.new(algorithm, content).digest()
        forms = (base64.b32encode(computed).decode().rstrip("="), computed.hex().upper())
        if value in forms or len(value) not in map(len, forms):
            return True
    return False


def _payloads(headers: dict[str, str], block: bytes) -> Iterator[bytes]:
    """What the payload digest may be of: for http the body, as sent or with its chunks joined; else the block."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        yield block
        return
    head_end = HTTP_HEAD_END.search(block)
    body = block[head_end.end():] if head_end else b""
    yield body
    if head_end and CHUNKED.search(block, 0, head_end.end()):
        parts, at = [], 0
        while (size := CHUNK.match(body, at)) and int(size[1], 16):
            at = size.end() + int(size[1], 16)
            parts.append(body[size.end():at])
            at += 2  # the line end after a chunk
        yield b"".join(parts)


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The record that starts at ``at`` and where it ends; ValueError if it fails a check."""
    version = VERSION.match(data, at)
    head_end = data.find(END, at) if version else -1
    if not version or head_end < 0:
        raise ValueError("no record head")
    headers = {}
    for line in data[version.end():head_end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("malformed header")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no content length")
    start = head_end + len(END)
    stop = start + int(length)
    if data[stop:stop + len(END)] != END:
        raise ValueError("record does not end where it says")
    body = data[start:stop]
    if not _fits(headers.get("warc-block-digest", ""), [body]):
        raise ValueError("block digest differs")
    # A revisit names the digest of a payload that another record holds.
    if headers.get("warc-type") != "revisit" and not _fits(headers.get("warc-payload-digest", ""), _payloads(headers, body)):
        raise ValueError("payload digest differs")
    return headers, body, stop + len(END)


def _salvage_member(data: bytes, found: Salvage, span: tuple[int, int]) -> None:
    """Add the records in ``data``, the content of the member at ``span``."""
    at = 0
    while at < len(data):
        try:
            headers, body, at = _parse(data, at)
            found.records.append((headers, body))
        except ValueError as error:
            found.gaps.append((*span, str(error)))
            following = VERSION.search(data, at + 1)
            at = following.start() if following else len(data)


def salvage(data: bytes) -> Salvage:
    """Read an archive of plain records, gzip members or both, however damaged."""
    found, at = Salvage(), 0
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                plain, stop = _unpack(data, at)
                _salvage_member(plain, found, (at, stop))
            else:
                headers, body, stop = _parse(data, at)
                found.records.append((headers, body))
        except (ValueError, zlib.error) as error:
            stop = _next_start(data, at + 1)
            found.gaps.append((at, stop, str(error)))
        at = stop
    return found


def _next_start(data: bytes, at: int) -> int:
    """Where the first version line or valid member from ``at`` on starts, or the end."""
    starts = (start.start() for start in START.finditer(data, at) if start[0] != MEMBER or _unpacks(data, start.start()))
    return next(starts, len(data))


def _unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        if at >= len(data):
            raise zlib.error("member is cut off")
        # In small pieces, as what follows the member is copied.
        parts.append(unpacker.decompress(data[at:at + PIECE]))
        at += PIECE
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def _unpacks(data: bytes, at: int) -> bool:
    """Whether a member seems to start at ``at``: its first bytes unpack to a version line, or to nothing."""
    try:
        start = zlib.decompressobj(31).decompress(data[at:at + 4096], 10)
    except zlib.error:
        return False
    return not start or VERSION.match(start) is not None


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per page to new archives in the folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads the
    one with the largest id is written whole and the others as revisits of it; a
    null html is an empty payload. Rows that repeat that page whole are written whole.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = stored(pages.select("page_id", F.sha2(payload, 256).alias("digest")), "page-digests")
    shared = known.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(shared.select("digest", "holder"), "shared-payloads")
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest")).join(shared, "digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [gzip_member(record(i, url, html.encode(), holder)) for i, url, html, holder in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    packed = rows.select("page_id", "url", "html", refers.alias("refers_to")).mapInArrow(members, "member binary")
    (packed.select(F.col("member").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", EMPTY_MEMBER.decode("ISO-8859-1")).option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``, and a row for every gap.

    Records have ``record_type``, ``record_id``, ``url``, ``refers_to``, ``digest``
    (bare base 32), ``payload_bytes`` and ``payload`` (null for a revisit). Gaps have
    the type "gap", the first and the last byte skipped (end exclusive) and the
    ``reason``. A file is read by one task and must fit into its memory; web
    archives are cut at about 1 GB for that.
    """
    schema = ("archive string, record_type string, record_id string, url string, refers_to string, digest string, "
              "payload_bytes long, payload binary, gap_start long, gap_end long, reason string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                found = salvage(content.as_py())
                rows = [(name.as_py(), h.get("warc-type"), h.get("warc-record-id"), h.get("warc-target-uri"), h.get("warc-refers-to"),
                         h.get("warc-payload-digest", "").removeprefix("sha1:") or None, int(h.get("x-payload-length", len(body))),
                         None if h.get("warc-type") == "revisit" else body, None, None, None) for h, body in found.records]
                rows += [(name.as_py(), "gap", *[None] * 6, start, end, reason) for start, end, reason in found.gaps]
                for at in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows[at:at + 1000]], schema=arrow)

    strings = ("archive", "record_type", "record_id", "url", "refers_to", "digest", "reason")
    names = [part.split()[0] for part in schema.split(", ")]
    arrow = pa.schema([(n, pa.string() if n in strings else pa.binary() if n == "payload" else pa.int64()) for n in names])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: how each was stored, and its payload's size and digest."""
    path = new_folder(spark, "archives")
    write_archives(corpus_table(spark, folder, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).where("record_type != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
