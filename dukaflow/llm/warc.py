"""WARC archives: written with revisit records, read with salvage.

Every record is a gzip member of its own. A reader that meets damage (a
checksum, a length or a digest that does not hold) looks for the next member
or version line that reads well, goes on from there, and reports the bytes in
between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from dukaflow.llm.tables import corpus_table
from dukaflow.session import new_run_dir

#: Payloads of at least this many bytes are stored once; later copies point to them.
REVISIT_BYTES = 1_000
#: The start of a gzip member or of a record outside of one.
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
BLANK = b"\r\n\r\n"
#: Payload bytes gathered before they are handed back to Spark.
BATCH_BYTES = 8 << 20
RECORDS = (
    "archive string, start long, end long, record_type string, record_id string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def page_number(record_id: Column) -> Column:
    """The page id within a record id; null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: which pages repeat the payload of another.

    Of equal payloads of ``REVISIT_BYTES`` or more, the one with the largest
    ``page_id`` is stored; rows that share that id are all stored. A null html
    counts as empty, and a page without an id is always stored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    stored = (
        pages.filter(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy(F.col("digest").alias("stored_digest"))
        .agg(F.max("page_id").alias("stored_id"))
    )
    other = F.when(F.col("page_id") < F.col("stored_id"), F.col("stored_id"))
    return pages.join(stored, F.col("digest") == F.col("stored_digest"), "left").select(
        *pages.columns, other.alias("refers_to")
    )


@F.arrow_udf(BinaryType())
def _member(records: pa.Array) -> pa.Array:
    """Each record as a gzip member without its last byte, which is always zero."""

    def packed(record: bytes) -> bytes:
        member = gzip.compress(record, 6, mtime=0)
        return (member if not member[-1] else member + gzip.compress(b"", mtime=0))[:-1]

    return pa.array([packed(r.as_py()) for r in records], pa.binary())


def write_archives(pages: DataFrame, path: str, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to archives in folder ``path``.

    Spark's text writer puts a zero byte after each row, which completes the
    gzip member that the row is; so archives can go to any store that Spark
    writes to, and a task that is run again leaves no half file.
    """
    line = F.lit("\r\n")
    revisit = F.col("refers_to").isNotNull()
    length = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, line, line)
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    address = F.regexp_replace("url", r"[\x00-\x20\x7f]", "")
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    record = F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")).cast("binary")
    rows = with_revisits(pages).select(_member(record).cast("string").alias("value"))
    rows.write.option("lineSep", "\x00").text(path)


class Damaged(Exception):
    """What does not hold at a place of an archive."""


def _member_at(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where it ends."""
    inflate, parts, at = zlib.decompressobj(31), [], start
    while not inflate.eof:
        if at >= len(data):
            raise Damaged("member cut off")
        try:
            parts.append(inflate.decompress(data[at : at + 65_536]))
        except zlib.error as error:
            raise Damaged(f"member: {error}") from error
        at = min(at + 65_536, len(data))
    return b"".join(parts), at - len(inflate.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _record_at(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` and where the next one begins."""
    body = data.find(BLANK, start)
    fields = _fields(data[start:body]) if body >= 0 else {}
    if not fields.get("content-length", "").isdigit():
        raise Damaged("record without a length")
    if not {"warc-type", "warc-record-id"} <= fields.keys():
        raise Damaged("record without a type or an id")
    end = (body := body + len(BLANK)) + int(fields["content-length"])
    if data[end : end + len(BLANK)] != BLANK:
        raise Damaged("record length does not hold")
    payload, known = data[body:end], end - body
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(BLANK)
        told = _fields(http).get("content-length", "")
        known = int(told) if told.isdigit() else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    if len(digest) == 40 and not revisit and hashlib.sha1(payload).hexdigest() != digest.lower():
        raise Damaged("payload digest does not hold")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest.lower() if len(digest) == 40 else digest or None,
        "payload_bytes": known if revisit else len(payload),
        "payload": None if revisit else payload,
    }, end + len(BLANK)


def _records_in(content: bytes) -> list[dict]:
    """The records in the content of a member, and a row with a ``problem`` for each damaged run between them."""
    found, at = [], 0
    while at < len(content):
        try:
            record, at = _record_at(content, at)
            found.append(record)
        except Damaged as damage:
            if not found or "problem" not in found[-1]:
                found.append({"problem": str(damage)})
            following = VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
    if found and all("problem" in row for row in found):
        raise Damaged(found[0]["problem"])
    return found


def salvage(data: bytes) -> Iterator[dict]:
    """The records of an archive, and a row with a ``problem`` for each run of bytes that can't be read.

    A damaged record among sound ones in one member has the bounds of that member.
    """
    view, at, lost, problem = memoryview(data), 0, None, ""
    while at < len(data):
        found = []
        try:
            if not START.match(data, at):
                raise Damaged("no record starts here")
            if data[at] == 0x1F:
                content, after = _member_at(view, at)
                found = _records_in(content)
            else:
                record, after = _record_at(data, at)
                found.append(record)
        except Damaged as damage:
            if lost is None:
                lost, problem = at, str(damage)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield {"start": lost, "end": at, "problem": problem}
            lost = None
        yield from ({"start": at, "end": after} | record for record in found)
        at = after
    if lost is not None:
        yield {"start": lost, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, plain or compressed, with the columns of ``RECORDS``.

    A row with a ``problem`` is a gap: the bytes from ``start`` to ``end`` of
    an archive could not be read. One archive is held in memory at a time.
    """
    schema = pa.schema(
        [
            (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (column.split() for column in RECORDS.split(", "))
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for record in salvage(content.as_py()):
                    rows.append({"archive": archive.as_py()} | record)
                    size += len(record.get("payload") or b"")
                    if size > BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``pages`` table written to archives and read back: one row per page."""
    path = new_run_dir(spark, "warc")
    write_archives(corpus_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select(
        page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number(F.col("refers_to")).alias("refers_to"),
        "url",
        "problem",
    )
