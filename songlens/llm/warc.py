"""WARC archives in which each payload is stored once: write them and read them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm.tables import join_hot

CRLF = "\r\n"
END = CRLF * 2
STEP = 1 << 14  # bytes unpacked at once
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in base32: eight characters for every ten hexadecimal digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0, key: str = "page_id") -> DataFrame:
    """Add ``refers_to``: the smallest key among the records with the same payload, or null for that record itself.

    Only headers move: the originals are found per digest and joined back.
    Payloads under ``min_bytes`` bytes are never revisits. Rows that repeat the
    smallest key are originals too; a record without a key is a revisit if any
    record with a key has its payload.
    """
    originals = headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(F.min(key).alias("_first"), F.count("*").alias("_n"))
    found = join_hot(headers, originals.where("_n > 1").drop("_n"), "payload_digest")
    return found.withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("_first")), F.col("_first"))).drop("_first")


def _record(date: str) -> Column:
    """A record as text, without the two line ends that close it."""
    def urn(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    payload = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(payload)).cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(END), http, payload)


def _packed(record: bytes) -> bytes:
    """A record as a gzip member of its own, without the member's last byte, which the text writer adds.

    That byte is zero for records under 16 MB; a longer one is followed by an empty member, which ends in zero.
    """
    member = gzip.compress(record, 6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0, file_bytes: int = 1 << 28) -> None:
    """Write a record for each row of ``page_id``, ``url``, ``html``: a response, or a revisit of an earlier payload.

    A null page has an empty payload and a null address no target line. Each
    record is a gzip member of its own, so that archive readers can start at any
    record. A task starts a new file once the packed records reach ``file_bytes``;
    only a single longer record, whole as it is, makes a larger file. Spark's
    text writer commits whole files, so a lost executor leaves no partial ones;
    they carry its names (``part-*.txt``).
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    digests = [payload_digest(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes")]
    revisits = resolve_revisits(pages.select("page_id", *digests), min_bytes).where("refers_to IS NOT NULL") \
        .groupBy("page_id", "payload_digest").agg(F.first("refers_to").alias("refers_to"))
    records = pages.select("*", *digests).alias("p").join(
        revisits.alias("r"), F.col("p.page_id").eqNullSafe(F.col("r.page_id")) & (F.col("p.payload_digest") == F.col("r.payload_digest")), "left") \
        .select("p.*", "r.refers_to")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, size = 0, 0
        for batch in batches:
            members, files = [], []
            for record in batch.column(0):
                members.append(_packed(record.as_py().encode() + END.encode()))
                if size and size + len(members[-1]) > file_bytes:
                    file, size = file + 1, 0
                size += len(members[-1]) + 1
                files.append(file)
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array(files, pa.int32())], ["member", "file"])

    packed = records.select(_record(date).alias("record")).mapInArrow(pack, "member binary, file int")
    packed.select(F.col("member").cast("string").alias("value"), "file").write.partitionBy("file").option("lineSep", "\0").text(path)


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzip file, of which only the current record is unpacked."""
    unpacker, rest, packed, at = zlib.decompressobj(31), b"", memoryview(archive), 0

    def more() -> bool:
        nonlocal rest, at, unpacker
        if at >= len(packed):
            return False
        step = packed[at:at + STEP]
        rest += unpacker.decompress(step)
        at += len(step)
        if unpacker.eof:
            at -= len(unpacker.unused_data)
            unpacker = zlib.decompressobj(31)
        return True

    while True:
        while (head := rest.find(b"\r\n\r\n")) < 0:
            if not more():
                return
        fields = dict(line.split(": ", 1) for line in rest[:head].decode().split(CRLF)[1:])
        end = head + 4 + int(fields["Content-Length"])
        parts, size = [rest], len(rest)
        while size < end + 4:
            rest = b""
            if not more():
                raise ValueError("the archive ends within a record")
            parts.append(rest)
            size += len(rest)
        rest = b"".join(parts)
        yield fields, rest[head + 4:end]
        rest = rest[end + 4:]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its page, address, type, payload size and digest, the page it refers to, and its payload.

    The digest of a stored payload is computed again and must match its header;
    a revisit, which stores none, has the size and digest of the full payload
    from its headers and a null payload.
    """
    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in _records(content.as_buffer()):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                 int(http.rpartition(b": ")[2]), digest, number(fields.get("WARC-Refers-To")), None if revisit else payload.decode()))
                    size += len(payload)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string")
