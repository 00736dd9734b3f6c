"""Web archives: write WARC files, normalise monolithic ones, and read them by offset.

Archives are often one gzip stream around many records, which can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip member of its own, and
keeps a sidecar index with the offset and length of each member, so that any record can be read
alone. All files go through Arrow's file systems, so the folder may be any shared store.

Tasks name their files uniquely and return the names; what a failed attempt leaves behind is in no
result. One archive is the unit of work, and records are copied in pieces, whatever their length.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import stored
from quarry.session import scratch_path

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64_000_000
PIECE = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers only."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, digest),
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return head + block + b"\r\n\r\n"


def read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Header block of the next record or HTTP message as raw bytes and as fields; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    raw, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(raw) + b"\r\n", fields


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages with payload digest and, for repeated payloads, the page that holds the response.

    Of equal payloads of at least ``MIN_REVISIT_BYTES``, the record with the largest id is the
    response. NULL html is an empty payload. NULL ids count as the smallest; rows that repeat the
    largest id are all responses.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    digest, large = F.sha1("html").alias("digest"), F.octet_length("html") >= MIN_REVISIT_BYTES
    same = rows.where(large).groupBy(digest).agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    same = stored(same.where("n > 1").select("digest", "response"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    return rows.select("*", digest).join(same, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records as monolithic archives of about ``ARCHIVE_BYTES`` each; returns their paths."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        path, out, size = None, None, 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                page_id, url, html, digest, refers_to = (v.as_py() for v in row)
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    file = fs.open_output_stream(path, compression=None)
                    out = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, mtime=0)
                data = record(page_id, url, html.encode("utf-8", "replace"), digest, refers_to, date)
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close(), file.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])
        if out is not None:
            out.close(), file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    return stored(records.mapInArrow(write, "archive string"))


def normalise(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str]]:
    """Rewrite a gzip stream of records with one member per record; yields offset, length and type."""
    stream, offset = io.BufferedReader(gzip.GzipFile(fileobj=source), PIECE), 0
    while (head := read_headers(stream)) is not None:
        raw, fields = head
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        length = target.write(packer.compress(raw)) or 0
        left = int(fields.get("content-length", 0))
        while left > 0:
            piece = stream.read(min(left, PIECE))
            if not piece:
                raise EOFError(f"record at {offset} ends {left} bytes early")
            length += target.write(packer.compress(piece)) or 0
            left -= len(piece)
        length += target.write(packer.compress(b"\r\n\r\n") + packer.flush()) or 0
        yield offset, length, fields.get("warc-type", "")
        offset += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive into ``folder`` with its index (``.idx``); returns the new paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for batch in batches:
            done = []
            for path in batch.column(0).to_pylist():
                done.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                with (fs.open_input_stream(path, compression=None) as source, fs.open_output_stream(done[-1], compression=None) as target,
                      fs.open_output_stream(f"{done[-1]}.idx", compression=None) as index):
                    for entry in normalise(source, target):
                        index.write("\t".join(map(str, entry)).encode() + b"\n")
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    return stored(archives.repartition(max(1, archives.count())).mapInArrow(run, "archive string"))


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, payload length and digest, type and response of one record.

    A response's figures come from its payload itself, a revisit's from its headers.
    """
    stream = io.BytesIO(data)
    _, fields = read_headers(stream)
    _, http = read_headers(stream)
    number = {k: int(fields[k]) if k in fields else None for k in ("page-id", "refers-to-page-id")}
    if fields["warc-type"] == "revisit":
        length, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        payload = stream.read()[:-4]
        length, digest = len(payload), sha1(payload).hexdigest()
    return number["page-id"], length, digest, fields["warc-type"], number["refers-to-page-id"]


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, each read alone at the offset that the index names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = FileSystem.from_uri(folder)[0]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with fs.open_input_stream(f"{path}.idx", compression=None) as index:
                    entries = [line.split(b"\t") for line in index.read().splitlines()]
                with fs.open_input_file(path) as source:
                    for start in range(0, len(entries), 1000):
                        rows = []
                        for offset, length, _ in entries[start:start + 1000]:
                            source.seek(int(offset))
                            rows.append((*parse_record(gzip.decompress(source.read(int(length)))), path, int(offset)))
                        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                         [f"c{i}" for i in range(7)])

    names = [part.split()[0] for part in RECORDS.split(", ")]
    schema = ", ".join(f"c{i} {part.split()[1]}" for i, part in enumerate(RECORDS.split(", ")))
    return archives.repartition(max(1, archives.count())).mapInArrow(run, schema).toDF(*names)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages as archives, normalise these, and return the records read back from them."""
    folder = scratch_path(pages.sparkSession, "warc")
    raw = write_archives(plan_records(pages), f"{folder}/raw")
    return read_archives(normalise_archives(raw, f"{folder}/records"), folder)
