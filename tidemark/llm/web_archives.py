"""Legacy ARC web archives converted to WARC.

An ARC file begins with a version block that names the fields of all later
header lines; a record is one such line, the declared number of bytes, and a
line end.  The converter reads both versions of the format, derives the
identifiers, dates, types and digests that WARC asks for, and stores a
payload that occurs several times only once: other captures become revisits.

Archives are written and read with Spark's own readers and writers, so they
can lie on any storage that Spark reaches.  Files may be compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records in one archive file, at most.  A task holds one file as it is stored,
#: but only one of its records unpacked; large pages need fewer in a file.
ARCHIVE_RECORDS = 2_000
#: Bytes of records that are handed on at a time.
_BATCH_BYTES = 8 << 20

_END = b"\r\n\r\n"
_CAPTURES = (
    "archive string, position long, version int, url string, ip string, archived_at string, content_type string, status int,"
    " http_head binary, payload binary, payload_digest string, problem string"
)
_RECORDS = (
    "record_id string, record_type string, url string, date string, refers_to_id string, payload_digest string, http_head binary, payload binary"
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture of the ARC files in ``path``.

    ``http_head`` is the server's status line and headers with their end,
    ``payload`` what follows.  ``payload_digest`` is its SHA-1 in base 32.
    Bytes that don't begin with a readable header line come as a row with a
    ``problem``, up to the next line that does.  An empty file has no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(lambda batches: _rows(batches, _parse_arc, _CAPTURES), _CAPTURES)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``; a revisit has no payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(lambda batches: _rows(batches, _parse_warc, _RECORDS), _RECORDS)


def write_warc(captures: DataFrame, newest: str, path: str, least_bytes: int = 0, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write ``captures``, rows as of ``read_arc``, as compressed WARC files of at most
    ``archive_records`` to the new folder ``path``.

    Of captures with equal payloads of at least ``least_bytes``, the one with
    the greatest value of the column ``newest`` is a response and the others
    revisit it.  Captures with equal or null values there are told apart by
    archive and position.  Rows with a ``problem`` are no captures and are left out.
    """
    captures = captures.where("problem is null")
    rank = F.struct(F.col(newest).alias("newest"), "archive", "position")
    own = F.struct("url", _warc_date(F.col("archived_at")).alias("date"), _record_id().alias("id"))
    same = ["payload_digest", "payload_bytes"]
    captures = captures.withColumns({"payload_bytes": F.octet_length("payload"), "rank": rank, "own": own})
    repeated = (
        captures.where(F.col("payload_bytes") >= least_bytes)
        .groupBy(*same)
        .agg(F.count("*").alias("captures"), F.max(F.struct("rank", "own")).alias("newest_one"))
        .where("captures > 1")
        .select(*same, F.col("newest_one.rank").alias("first_rank"), F.col("newest_one.own").alias("first"))
    )
    joined = captures.join(repeated, same, "left")
    revisit = F.col("first_rank").isNotNull() & (F.col("first_rank") != F.col("rank"))
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        F.col("first.id"),
        F.lit("\r\nWARC-Refers-To-Target-URI: "),
        F.col("first.url"),
        F.lit("\r\nWARC-Refers-To-Date: "),
        F.col("first.date"),
        F.lit("\r\n"),
    )
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        F.col("own.id"),
        F.lit("\r\nWARC-Date: "),
        F.col("own.date"),
        F.lit("\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-IP-Address: "),
        F.col("ip"),
        F.lit("\r\n"),
        F.when(revisit, refers).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    # A text file whose "lines" end as WARC records do is a WARC file; the
    # cast keeps every byte.
    record = F.concat(F.encode(head, "utf-8"), block).cast("string")
    joined.select(record.alias("value")).write.option("lineSep", _END.decode()).option("maxRecordsPerFile", archive_records).text(path, compression="gzip")


def _warc_date(archived_at: Column) -> Column:
    """``20010203040506`` as ``2001-02-03T04:05:06Z``; shorter dates are filled up."""
    digits = F.concat(archived_at, F.substring(F.lit("00000101000000"), F.length(archived_at) + 1, 14))
    return F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")


def _record_id() -> Column:
    """An identifier that depends on where the capture was, so that converting again gives the same."""
    hashed = F.sha1(F.encode(F.concat_ws("\n", F.regexp_extract("archive", "[^/]*$", 0), F.col("position").cast("string"), "url", "archived_at", "payload_digest"), "utf-8"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(hashed, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-8$4-$5"), F.lit(">"))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _rows(batches: Iterator[pa.RecordBatch], parse, schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(","))])
    rows, size = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            for row in parse(path, content.as_py()):
                rows.append(row)
                size += len(row["payload"])
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, arrow)


def _unpacked(data: bytes) -> BinaryIO:
    """A file over ``data``, which is unpacked while it is read."""
    file = io.BytesIO(data)
    return gzip.GzipFile(fileobj=file) if data.startswith(b"\x1f\x8b") else file


def _read(file: BinaryIO, size: int) -> bytes:
    """The next ``size`` bytes, or what is left.  Piece by piece, as a damaged
    header may declare any size and reading reserves all of it at once."""
    pieces = []
    while size and (piece := file.read(min(size, 1 << 20))):
        pieces.append(piece)
        size -= len(piece)
    return b"".join(pieces)


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """The server's headers, with the empty line after them, and the payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, end, payload = content.partition(_END)
    return head + end, payload


# ARC

#: Fields of a header line, by version, if the version block names none.
_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}


def _header(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """The fields of a header line; a URL may hold spaces.  None if it isn't one."""
    values = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
    if len(values) != len(fields) or not values[-1].isdecimal() or ":" not in values[0]:
        return None
    return dict(zip(fields, values, strict=True))


def _parse_arc(path: str, data: bytes) -> Iterator[dict]:
    version, fields, at = 1, _FIELDS[1], 0
    file, damaged = _unpacked(data), []

    def problem() -> dict:
        payload = b"".join(damaged)
        return {"archive": path, "position": at - len(payload), "version": version, "payload": payload, "problem": "no readable header with all its bytes"}

    while line := file.readline():
        if not damaged:  # line ends between records
            at += len(line) - len(line := line.lstrip(b"\r\n"))
            if not line:
                continue
        # The version block has the header line of version 1 in either version.
        about = line.startswith(b"filedesc:")
        header = _header(line[:-1], _FIELDS[1] if about else fields) if line.endswith(b"\n") else None
        if header and damaged:
            yield problem()
            damaged = []
        size = int(header["Archive-length"]) if header else 0
        content = _read(file, size)
        if header is None or len(content) < size:
            damaged.append(line)
            at += len(line)
            if content:  # all that was left; it may hold whole records
                file = io.BytesIO(content)
            continue
        if about:
            first, _, names = content.partition(b"\n")
            version = 2 if first.startswith(b"2") else 1
            named = names.split(b"\n")[0].decode("ascii", "replace").split()
            fields = named if named[:1] == ["URL"] and named[-1] == "Archive-length" else _FIELDS[version]
        else:
            head, payload = _split_http(content)
            code = header.get("Result-code") or head[9:12].decode("ascii", "replace")
            yield {
                "archive": path,
                "position": at,
                "version": version,
                "url": header["URL"],
                "ip": header.get("IP-address", "0.0.0.0"),
                "archived_at": header.get("Archive-date", ""),
                "content_type": header.get("Content-type"),
                "status": int(code) if code.isdecimal() else None,
                "http_head": head,
                "payload": payload,
                "payload_digest": digest(payload),
            }
        at += len(line) + size
    if damaged:
        yield problem()


# WARC


def _parse_warc(path: str, data: bytes) -> Iterator[dict]:
    file = _unpacked(data)
    while first := file.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"{path} has no WARC record where one should begin: {first[:80]!r}")
        lines = takewhile(lambda line: line.strip(), iter(file.readline, b""))
        header = dict(line.decode("utf-8", "replace").rstrip("\r\n").split(": ", 1) for line in lines if b": " in line)
        head, payload = _split_http(_read(file, int(header["Content-Length"])))
        found = header["WARC-Payload-Digest"].removeprefix("sha1:")
        if header["WARC-Type"] == "response" and digest(payload) != found:
            raise ValueError(f"{path} has a damaged payload in {header['WARC-Record-ID']}")
        yield {
            "record_id": header["WARC-Record-ID"],
            "record_type": header["WARC-Type"],
            "url": header["WARC-Target-URI"],
            "date": header["WARC-Date"],
            "refers_to_id": header.get("WARC-Refers-To"),
            "payload_digest": found,
            "http_head": head,
            "payload": payload,
        }
        file.read(len(_END))
