"""WARC archives: one gzip member per record, written and read by Spark tasks."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.shared import saved, text_slices
from factorlake.session import fresh_dir

#: Payloads below this size are always stored.
SMALLEST_REVISIT = 1000
#: A new archive begins when one has grown to so many bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20

RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")


def _record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, first: int | None) -> bytes:
    """One record as its own gzip member; a revisit of page `first` has no payload."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Target-URI: " + " ".join((url or "").split()),
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), f"X-Payload-Length: {size}"]
    if first is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
        payload = b""
    lines.append(f"Content-Length: {len(payload)}")
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page (page_id, url, html) under `folder` and return the archives (path, records).

    Of pages with equal payloads of at least `SMALLEST_REVISIT` bytes, the one
    with the largest page_id is stored as a response and the others revisit it;
    repeated rows of that page are all responses.  A null html is an empty
    payload.  Rows without a page_id are not archived.  `folder` is a place
    that all executors can write to.  Every attempt of a task writes archives
    of its own; only those of finished tasks are listed.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha1(F.encode("html", "UTF-8")), "size": F.octet_length("html").cast("long")})
    known = pages.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest", "size").agg(
        F.max("page_id").alias("first"), F.min("page_id").alias("least")).where("least < first").drop("least")
    planned = pages.join(known, ["digest", "size"], "left").select(
        "page_id", "url", "html", "digest", "size", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = path = None
        records = 0
        for batch in text_slices(batches, "html"):
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "size", "digest", "first"))):
                page_id, url, html, *rest = (v.as_py() for v in row)
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(_record(page_id, url, html.encode(), *rest))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    return saved(planned.mapInArrow(write, "path string, records long"), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an archive, in order.

    The stream is read in pieces and unpacked member by member.  A member that
    ends early, a record that is not framed by its Content-Length, and a stored
    payload that does not match its digest raise ValueError.
    """
    packed = stream.read(READ_BYTES)
    while packed:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not packed:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(packed))
            packed = member.unused_data or (b"" if member.eof else stream.read(READ_BYTES))
        packed = packed or stream.read(READ_BYTES)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = body[:int(headers["Content-Length"])]
        if body[len(payload):] != b"\r\n\r\n":
            raise ValueError(f"{headers['WARC-Record-ID']}: the record does not end where its length says")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
        yield headers, payload


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Read the records of the listed archives (path) of `folder` back as rows.

    Columns: page_id, url (null if there was none), payload (null for
    revisits), payload_bytes and payload_digest (SHA-1 in hex) of the full
    payload, record_type, and refers_to, the page that a revisit repeats.
    """
    def page(urn: str | None) -> int | None:
        return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    for headers, payload in read_records(stream):
                        kind = headers["WARC-Type"]
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"] or None, payload if kind == "response" else None,
                                     int(headers["X-Payload-Length"]), digest, kind, page(headers.get("WARC-Refers-To"))))
                        held += len(payload)
                        if held > READ_BYTES or len(rows) == 1000:
                            yield _rows(rows)
                            rows, held = [], 0
        if rows:
            yield _rows(rows)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, RECORDS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder of the shared place and read the archives back."""
    folder = fresh_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else "file://" + folder
    return read_archives(pages.sparkSession, write_archives(pages, folder), folder)
