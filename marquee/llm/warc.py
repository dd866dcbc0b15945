"""Web pages in WARC archives: written with one gzip member per record, read in one pass.

A reader needs no index: it unpacks a file piece by piece, a new gzip member begins a
new record, and the record's Content-Length says how much of it is content. Digests in
the record show whether the content is whole. Of pages with equal content one is
stored; the others revisit it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm.tables import broadcast_if_small, stored
from marquee.session import table_path, work_dir

#: Shorter pages are always stored in full, as a reference would take as much room.
LEAST_SHARED_BYTES = 100
#: A task begins a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Compressed bytes read at a time. Unpacked they are a thousand times as many at most.
_PIECE = 1 << 16
_GZIP = 31  # tells zlib to expect or write a gzip header
_END = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary, intact boolean"


def _sha256(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _header(first: str, fields: dict[str, object]) -> bytes:
    """Header lines of the fields that have a value, which cannot break out of their line."""
    lines = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]+', ' ', str(value))}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines]).encode() + _END


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: a response with its content, or a revisit of the record ``refers_to`` without."""
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": _REVISIT if refers_to else None,
        "WARC-Payload-Digest": _sha256(payload),
    }
    if not refers_to:
        block += payload
    fields |= {"WARC-Block-Digest": _sha256(block), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    pack = zlib.compressobj(wbits=_GZIP)
    return pack.compress(_header("WARC/1.1", fields) + block + _END) + pack.flush()


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (record_id, url, payload, refers_to) as archives under ``folder``; return their path and number of records.

    Ids are URIs; a row without one gets a random one. A null payload is empty. A task
    that runs again writes new files, and the returned table names the finished ones
    only, so read the archives by this table. ``folder`` is a path or URI that all
    executors reach: a shared mount, HDFS or an object store. No rows give no archive.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, name, rows = None, "", 0
        for batch in batches:
            for record_id, url, payload, refers_to in zip(*batch.columns):
                if out is None:
                    name, rows = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20)
                out.write(record(record_id.as_py() or f"urn:uuid:{uuid.uuid4()}", url.as_py(), payload.as_py() or b"", refers_to.as_py(), date))
                rows += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [rows]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [rows]})

    rows = records.select("record_id", "url", F.col("payload").cast("binary"), "refers_to")
    return stored(rows.mapInArrow(run, "path string, records long"), "archives")


def members(source: pa.NativeFile) -> Iterator[Iterator[bytes]]:
    """The unpacked pieces of each gzip member of an open file. Take all pieces of one before the next."""
    rest = source.read(_PIECE)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        unpack = zlib.decompressobj(_GZIP)
        while not unpack.eof:
            rest = rest or source.read(_PIECE)
            if not rest:
                raise EOFError("the archive ends within a record")
            piece, rest = rest, b""
            yield unpack.decompress(piece)
        rest = unpack.unused_data or source.read(_PIECE)

    while rest:
        yield pieces()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _matches(digest: str | None, data: bytes) -> bool:
    """Whether ``digest`` (algorithm:value, in base 16 or 32) is that of ``data``; true if there is none."""
    if not digest:
        return True
    name, _, value = digest.partition(":")
    found = hashlib.new(name.replace("-", ""), data).digest()
    return value.lower() == found.hex() or value.upper() == b32encode(found).decode()


def parse_record(pieces: Iterator[bytes]) -> dict:
    """The columns of one record. It is intact if its length and digests are right."""
    data = bytearray()
    for piece in pieces:
        data += piece
    head, _, _ = data.partition(_END)
    fields = _fields(head)
    begin, length = len(head) + len(_END), int(fields.get("content-length", 0))
    block = bytes(data[begin : begin + length])
    intact = data[begin + length :] == _END and _matches(fields.get("warc-block-digest"), block)
    payload, size, kind = block, length, fields.get("warc-type")
    if fields.get("content-type", "").startswith("application/http"):
        answer, _, payload = block.partition(_END)
        size = len(payload) if kind != "revisit" else int(_fields(answer).get("content-length", 0))
    digest = fields.get("warc-payload-digest")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
        "intact": intact and (kind == "revisit" or _matches(digest, payload)),
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in the column ``path``, each file read by one task from start to end.

    A revisit has the digest and size of the content it refers to, but no payload;
    without ``payloads`` no record has one. Records with a wrong length or digest
    come back with ``intact`` false. A file whose compression is broken fails the
    read, since nothing tells where its next record begins.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as source:
                    rows, held = [], 0
                    for pieces in members(source):
                        row = parse_record(pieces)
                        if not payloads or row["record_type"] == "revisit":
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 500
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, _RECORD)


def page_records(pages: DataFrame) -> DataFrame:
    """(record_id, url, payload, refers_to) of each page; equal contents refer to the page with the smallest id.

    Contents below LEAST_SHARED_BYTES refer to no other. Pages without an id are
    stored under a random one, and no other page refers to them. Rows that repeat
    the smallest id of equal contents are all stored in full.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    content = F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.sha2("payload", 256))
    copies = rows.select("page_id", content.alias("content")).where("content is not null").groupBy("content")
    first = stored(copies.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"), "page-copies")
    named = rows.withColumn("content", content).join(broadcast_if_small(first), "content", "left")

    def name(key: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.col(key).cast("string"))

    refers_to = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), name("first"))
    return named.select(name("page_id").alias("record_id"), "url", "payload", refers_to.alias("refers_to"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the table ``pages`` and list what the archives hold of each page."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    found = read_archives(write_archives(page_records(pages), work_dir(spark, "page-archives")), payloads=False)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    digest = F.when(F.col("intact"), F.substring_index("payload_digest", ":", -1)).otherwise(F.raise_error(F.concat(F.lit("damaged record "), "record_id")))
    return found.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
