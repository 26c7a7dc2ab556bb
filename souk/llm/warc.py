"""Write pages as WARC files and read them back, past damaged parts.

A page whose payload equals that of a later page becomes a revisit record that
points at it. Every record is a gzip member of its own, so damage to one leaves
the others readable. Spark's text writer stores the members as they are; what
it puts after each is an empty member, which unpacks to nothing.

The reader checks each record (version line, lengths, end marks, payload
digest). Where a check fails, it searches for the next compressed member or
version line that starts a valid record, goes on from there, and reports the
bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from souk.config import shared_root
from souk.llm.arrow_columns import with_computed

LEAST_REVISITED = 1000
RECORDS_PER_FILE = 5000
RECORD_URI = "urn:page:"
UNPACKED_AT_ONCE = 1 << 15
_MEMBER = b"\x1f\x8b\x08"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_END = b"\r\n\r\n"
_VERSION = re.compile(rb"^WARC/1\.[01]\r\n", re.MULTILINE)
RECORD_SCHEMA = ("file string, start long, length long, problem string, type string, record_id string, uri string, "
                 "refers_to string, payload_bytes long, payload_digest string, payload binary")
_FIELDS = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("problem", pa.string()), ("type", pa.string()),
    ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary())])


def _lines(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))


def with_revisits(pages: DataFrame, least: int = LEAST_REVISITED) -> DataFrame:
    """page_id, url, payload, its size and SHA-1, and ``refers_to``.

    Of equal payloads of ``least`` bytes or more, the row with the largest
    page_id holds the payload and the others refer to it. A null html is an
    empty payload. A row without page_id refers to nothing.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                        F.sha1(payload).alias("digest"))
    held = (pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
            .where(F.col("size") >= least).groupBy("digest")
            .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(held, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("holder"), F.col("holder"))).drop("holder")


def record_text(written_at: str) -> Column:
    """The record of a row of ``with_revisits``, without the marks that end it."""
    revisit = F.col("refers_to").isNotNull()
    http = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
                  F.col("size").cast("string"), "\r\n\r\n")
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    uri = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    return _lines(
        "WARC/1.1\r\nWARC-Type: ", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        f"\r\nWARC-Record-ID: <{RECORD_URI}", F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        f">\r\nWARC-Date: {written_at}\r\n",
        F.coalesce(_lines("WARC-Target-URI: ", uri, "\r\n"), F.lit("")),
        F.coalesce(_lines("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                          f"WARC-Refers-To: <{RECORD_URI}", F.col("refers_to").cast("string"), ">\r\n"), F.lit("")),
        "WARC-Payload-Digest: sha1:", F.col("digest"),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
        F.octet_length(block).cast("string"), "\r\n\r\n", block)


def write_archives(pages: DataFrame, path: str, written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one gzip member per row of ``pages`` (page_id, url, html) to files below ``path``."""
    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            return [pa.array([gzip.compress(value.encode() + _END, mtime=0) for value in column.to_pylist()], pa.binary())]
        return compute

    records = with_revisits(pages).select(record_text(written_at).alias("record"))
    (with_computed(records, "record", [("member", BinaryType())], start).select(F.col("member").cast("string"))
     .write.option("compression", "none").option("encoding", "ISO-8859-1")
     .option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(data: bytes, start: int, damaged: bool = False) -> tuple[int, dict] | str:
    """The end and the fields of the record at ``start``, or what is wrong with it.

    From ``damaged`` data, only a record with a digest is taken.
    """
    if not _VERSION.match(data[start:start + 10]):
        return "no version line"
    head_end = data.find(_END, start)
    if head_end < 0:
        return "headers do not end"
    head = _fields(data[start:head_end])
    if not head.get("warc-record-id"):
        return "no record id"
    if not head.get("content-length", "").isdigit():
        return "no content length"
    begin = head_end + len(_END)
    end = begin + int(head["content-length"])
    if data[end:end + len(_END)] != _END:
        return "block does not end at its length"
    block = data[begin:end]
    size, payload = len(block), block
    if head.get("content-type", "").startswith("application/http"):
        http, mark, payload = block.partition(_END)
        length = _fields(http).get("content-length", "")
        size = int(length) if length.isdigit() else len(payload)
        if not mark:
            return "HTTP headers do not end"
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    if re.fullmatch("[A-Z2-7]{32}", digest):
        digest = base64.b32decode(digest).hex()
    if damaged and not re.fullmatch("[0-9a-f]{40}", digest):
        return "no digest to check damaged data by"
    if head.get("warc-type") == "revisit":
        payload = None
    else:
        size, own = len(payload), hashlib.sha1(payload).hexdigest()
        if re.fullmatch("[0-9a-f]{40}", digest) and digest != own:
            return "payload digest differs"
        digest = own
    return end + len(_END), {
        "type": head.get("warc-type"), "record_id": head.get("warc-record-id", "").strip("<>"),
        "uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": size, "payload_digest": digest, "payload": payload}


def read_stream(data: bytes, damaged: bool = False) -> Iterator[dict]:
    """Records and gaps of an uncompressed archive, in order."""
    at, gap, problem = 0, None, None
    while at < len(data):
        parsed = parse_record(data, at, damaged)
        if isinstance(parsed, str):
            gap, problem = (at, parsed) if gap is None else (gap, problem)
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"start": gap, "length": at - gap, "problem": problem}
            gap = None
        end, fields = parsed
        yield {"start": at, "length": end - at} | fields
        at = end
    if gap is not None:
        yield {"start": gap, "length": len(data) - gap, "problem": problem}


def unpack_member(data: bytes, at: int) -> tuple[bytes, int | None, str | None]:
    """What the gzip member at ``at`` holds up to its end or damage, its end, and what is wrong with it."""
    unpacked, unpack, fed = [], zlib.decompressobj(wbits=31), at
    while fed < len(data) and not unpack.eof:
        before, piece = unpack.copy(), data[fed:fed + UNPACKED_AT_ONCE]
        try:
            unpacked.append(unpack.decompress(piece))
        except zlib.error as error:
            # A call that fails returns nothing, so the piece goes in again byte by byte.
            try:
                for i in range(len(piece)):
                    unpacked.append(before.decompress(piece[i:i + 1]))
            except zlib.error:
                pass
            return b"".join(unpacked), None, str(error)
        fed += len(piece)
    end = fed - len(unpack.unused_data) if unpack.eof else None
    return b"".join(unpacked), end, None if unpack.eof else "member is cut off"


def read_archive(data: bytes) -> Iterator[dict]:
    """Records and gaps of an archive file, plain or in gzip members.

    Offsets count bytes of the file for plain archives and for gaps between
    members, and bytes of the unpacked member inside one.
    """
    if _VERSION.match(data) or _MEMBER not in data:
        yield from read_stream(data)
        return
    at = 0
    while at < len(data):
        member = data.find(_MEMBER, at)
        if member != at:
            yield {"start": at, "length": (len(data) if member < 0 else member) - at, "problem": "no member"}
            if member < 0:
                return
            at = member
        # What was unpacked before the damage still holds records that pass their checks.
        found, member_end, problem = unpack_member(data, at)
        yield from read_stream(found, damaged=member_end is None)
        if member_end is not None:
            at = member_end
            continue
        following = data.find(_MEMBER, at + 1)
        end = len(data) if following < 0 else following
        yield {"start": at, "length": end - at, "problem": problem}
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record or gap (``problem`` is set) of the files below ``path``.

    A file is read by one task; files of a few hundred megabytes are fine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in read_archive(content.as_py()):
                    rows.append(row | {"file": file.as_py()})
                    size += row["length"]
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives again, and return what each record says."""
    path = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = read_archives(spark, path).where("problem is null")

    def page(uri: str) -> Column:
        return F.expr(f"try_cast(substring({uri}, {len(RECORD_URI) + 1}) as bigint)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
