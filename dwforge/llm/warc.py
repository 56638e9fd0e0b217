"""WARC archives of web pages: written with an index first, read back by sorted byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwforge.llm.common import text_batches, written
from dwforge.session import checkpoint_dir

#: Equal payloads of at least SHARED bytes are stored once.
SHARED = 1000
#: A task starts a new archive after so many compressed bytes.
ARCHIVE_BYTES = 1 << 30
#: Records that start within so many bytes of an archive are read by one task, and neighbours with
#: at most GAP unwanted bytes between them in one read.
RANGE_BYTES = 8 << 20
GAP = 64 << 10
BATCH_BYTES = 8 << 20

INDEX = "path string, offset long, length long, page_id long, url string, digest string"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path there."""
    local = re.fullmatch(r"(?:file:)?/*(/.*)", path)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or for a copy of ``original`` only its headers."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if original is None else f"<urn:x-page:{original}>",
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record written by ``record``; the digest is that of the payload as read, for
    a copy that of the page it refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda urn: int(urn[12:-1]) if len(urn) > 13 else None
    kind = fields["WARC-Type"]
    stated = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if kind == "response" and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": stated,
        "record_type": kind,
        "refers_to": page(fields["WARC-Refers-To"]) if kind == "revisit" else None,
        "payload": payload if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives
    in ``folder``, by default a new one beside the shared checkpoints, and returns their index.

    Of equal payloads of at least SHARED bytes, the page with the largest id is stored and the others
    refer to it. A null html is empty. Rows that repeat the stored page's id are stored too, rows with
    a null id may only refer. Each task writes files of its own and the index names only those of
    tasks that ended well, so a repeated task does no harm."""
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= SHARED
    stored = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("c")).where(
        "c > 1 and stored is not null").select(F.col("digest").alias("_digest"), "stored")
    rows = rows.join(stored, large & (F.col("digest") == F.col("_digest")), "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = file_system(folder)
        system.create_dir(place)
        out, path, offset = None, "", 0
        for batch in text_batches(batches, "payload", BATCH_BYTES):
            index = []
            for r in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    path, offset = f"{place}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                packer = zlib.compressobj(3, wbits=31)
                member = packer.compress(record(r["page_id"], r["url"], r["payload"], r["digest"], r["original"], date)) + packer.flush()
                out.write(member)
                index.append((path, offset, len(member), r["page_id"], r["url"], r["digest"]))
                offset += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*index), [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()])],
                ["path", "offset", "length", "page_id", "url", "digest"])
        if out:
            out.close()

    return written(rows.mapInArrow(write, INDEX).withColumn("folder", F.lit(folder)), "index")


def read_records(selected: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that rows of an index name: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, if asked for, ``payload`` (null for a copy).

    Wanted records are gathered by archive and stretch of it, sorted, and neighbours fetched in one
    read. A response whose payload doesn't have its stated digest raises an error."""
    # an index is tiny for what it names, so Spark would read all records in a few tasks unless told their number
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = ["folder", "path", "range"]
    ranges = selected.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).repartition(tasks, *stretch).groupBy(*stretch).agg(
        F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("records"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * payloads]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.binary()] * payloads]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, _ = file_system(row["folder"])
            runs: list[list[dict]] = []
            for r in row["records"]:
                if runs and r["offset"] - runs[-1][-1]["offset"] - runs[-1][-1]["length"] <= GAP:
                    runs[-1].append(r)
                else:
                    runs.append([r])
            with system.open_input_file(row["path"]) as archive:
                for run in runs:
                    first = run[0]["offset"]
                    data = archive.read_at(run[-1]["offset"] + run[-1]["length"] - first, first)
                    found = [parse(zlib.decompress(memoryview(data)[r["offset"] - first : r["offset"] - first + r["length"]], wbits=31)) for r in run]
                    yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], t) for c, t in zip(columns, types)], columns)

    return ranges.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
                             + ", payload binary" * payloads)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archives all ``pages`` and returns what reading every record back gives, one row per page: the
    size and SHA-1 of its full payload, whether it is stored or refers to another page, and which."""
    return read_records(write_archives(pages), payloads=False)
