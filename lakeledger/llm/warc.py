"""Web archives: writing WARC files with an index, and reading records through it.

Writers work in parallel; each puts compressed records into files of its own in
shared storage and reports every record's file, offset and length.  That index
is stored first.  Readers take the records they want from the index, sort them
by offset and fetch neighbouring ones with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import new_folder, placed, stored

FILE_BYTES = 256 << 20
READ_BYTES = 8 << 20             # most that one read fetches
GAP_BYTES = 64 << 10             # unwanted bytes worth reading over
TASK_BYTES = 8 << 20             # archive bytes that a task reads
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id long, url string, file string, offset long, length long, payload_digest string"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def sha1_name(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = name[len("<urn:page:"):-1] if name else ""
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, html: str | None, refers_to: int | None,
                 revisit: bool, date: str) -> tuple[bytes, str]:
    """One record as a gzip member of its own, and its payload digest."""
    payload = (html or "").encode()
    digest = sha1_name(payload)
    block = HTTP if revisit else HTTP + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id),
              "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _name(refers_to), "Payload-Length": str(len(payload))}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0), digest


def parse_record(member: bytes) -> dict:
    """A record as the columns of ``RECORD``; a payload that isn't its digest's is an error."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and sha1_name(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
            "payload_bytes": int(fields["Payload-Length"]) if revisit else len(payload),
            "payload_digest": digest, "payload": None if revisit else payload}


def find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Rows (place, refers_to) whose payload another page's response holds."""
    html = F.coalesce("html", F.lit(""))
    rows = stored(pages.select("place", "page_id", F.octet_length(html).alias("bytes"),
                               F.unhex(F.sha2(html, 256)).alias("digest"))
                  .filter(F.col("bytes") >= min_bytes), "warc-digests")
    held = (rows.groupBy("digest").agg(F.max(F.struct("page_id", "place")).alias("response"),
                                       F.count("*").alias("n")).filter("n > 1"))
    return (rows.join(held, "digest").filter("place != response.place")
            .select("place", F.col("response.page_id").alias("refers_to"), F.lit(True).alias("revisit")))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` and return the stored index.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest page_id is a response and the others revisit it.  Null html is an
    empty payload, a null url is about:blank; repeated rows get a record each.
    """
    rows = placed(pages.select("page_id", "url", "html"))
    rows = rows.join(find_revisits(rows, min_bytes), "place", "left").select(
        "page_id", "url", "html", "refers_to", F.coalesce("revisit", F.lit(False)))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        file, out = "", None
        for batch in batches:
            index = []
            for page_id, url, html, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() >= FILE_BYTES:
                    if out:
                        out.close()
                    # A repeated task writes new files; the index names those that count.
                    file = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(file, compression=None)
                member, digest = record_bytes(page_id, url, html, refers_to, revisit, date)
                index.append((page_id, url, file, out.tell(), len(member), digest))
                out.write(member)
            yield _batch(index, INDEX)
        if out:
            out.close()

    return stored(rows.mapInArrow(run, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, with their payloads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start, size, members in _joined_ranges(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(file) as source:
                    data = source.read_at(size, start)
                yield _batch([tuple(parse_record(data[a - start:a - start + n]).values())
                              for a, n in members], RECORD)

    # The index is small whatever the archives hold, so the tasks are counted by the bytes
    # they read.  Slices of a file's offsets are dealt apart, so a large file is no large task.
    size = index.agg(F.sum("length")).first()[0] or 0
    slice_ = F.floor(F.col("offset") / TASK_BYTES)
    return (index.select("file", "offset", "length").repartition(-(-size // TASK_BYTES) or 1, "file", slice_)
            .sortWithinPartitions("file", "offset").mapInArrow(run, RECORD))


def _joined_ranges(files, offsets, lengths):
    """Sorted byte ranges as reads: file, start, size and the ranges inside."""
    file, start, end, members = None, 0, 0, []
    for name, offset, length in zip(files, offsets, lengths):
        if name != file or offset > end + GAP_BYTES or offset + length > start + READ_BYTES:
            if members:
                yield file, start, end - start, members
            file, start, members = name, offset, []
        end = offset + length
        members.append((offset, length))
    if members:
        yield file, start, end - start, members


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def archive(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back."""
    folder = new_folder(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder, min_bytes), folder)
