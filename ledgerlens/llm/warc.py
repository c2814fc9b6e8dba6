"""Web archives (WARC) that are read through an index.

The writer notes offset, length, URL and digest of each record. A reader picks records in
that index, sorts them by place and joins neighbouring byte ranges into single reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import new_folder, read_table, stored

INDEX = ("record_id string, url string, payload_digest string, record_type string, refers_to string, "
         "file string, offset long, length long")
RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ranges closer than this are read together, up to so many bytes at once.
GAP, MOST = 1 << 16, 1 << 23


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_text(value: str) -> str:
    """A header stays on one line: control characters and spaces are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> tuple[bytes, str]:
    """One compressed record and its payload digest; a revisit has the HTTP header but no payload."""
    digest = base32_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{record_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_text(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0), digest


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record; raises if a payload doesn't have its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base32_digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    name = lambda key: fields[key][len("<urn:record:"):-1] if key in fields else None
    return {"record_id": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": name("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row into archives under ``folder`` and returns their index.

    Of equal payloads of at least ``least_bytes`` bytes, the row with the largest id is the
    response and the others are revisits that refer to it. A null body is an empty payload,
    a null URL leaves out the header, and repeated rows of the response's id are responses
    too. A row without an id gets a record without one. Each attempt of a task writes files
    of its own, and the index names those of the attempt that succeeded.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(body_col), F.lit("")).alias("body"))
    rows = rows.withColumn("digest", F.when(F.octet_length("body") >= least_bytes, F.sha1("body")))
    shared = rows.groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1 AND digest IS NOT NULL")
    records = rows.join(shared.select("digest", "response"), "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "body",
        F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response").cast("string")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, at = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    data, digest = record_bytes(row["id"], row["url"], row["body"].encode(), row["refers_to"], date)
                    out.write(data)
                    index.append((row["id"], row["url"], digest, "response" if row["refers_to"] is None else "revisit",
                                  row["refers_to"], name, at, len(data)))
                    at += len(data)
                columns = zip(*index, strict=True) if index else [[]] * 8
                types = [pa.string()] * 6 + [pa.int64()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)],
                                                 [x.split()[0] for x in INDEX.split(", ")])

    return stored(records.mapInArrow(run, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to, payloads included (null for revisits)."""
    places = index.select("file", "offset", "length")
    places = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]])
                            for x in RECORD.split(", ")])
        for batch in batches:
            spans: list[list] = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last = spans[-1] if spans else None
                if last and last[0] == file and offset - last[2] <= GAP and offset + length - last[1] <= MOST:
                    last[2] = max(last[2], offset + length)
                    last[3].append((offset, length))
                else:
                    spans.append([file, offset, offset + length, [(offset, length)]])
            for file, start, end, parts in spans:
                with store.open_input_file(f"{path}/{file}") as f:
                    data = f.read_at(end - start, start)
                yield pa.RecordBatch.from_pylist([parse_record(data[o - start:o - start + n]) for o, n in parts], schema)

    return places.mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every page and returns what the archives say of each, read back through the index."""
    folder = new_folder(spark, "archives")
    index = write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_records(index, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
