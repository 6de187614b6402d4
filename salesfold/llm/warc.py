"""Web archives: WARC files whose records are compressed one by one with a shared dictionary.

A ``.warc.zst`` file starts with a skippable frame that holds the Zstandard
dictionary, built from the archive's own records; each record then is a frame of
its own, so a reader can seek to any of them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.sources.store import materialize

DICTIONARY_FRAME = 0x184D2A5D
SAMPLE_BYTES = 8 << 20
DICTIONARY_BYTES = 100 << 10


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _fields(version: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return f"{version}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, date: str,
                refers_to: int | None) -> bytes:
    """A response record with ``payload``, or a revisit record if ``refers_to`` names the page that has it."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else None
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Page-ID", page_id), ("Page-Payload-Length", size)]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("Page-Refers-To", refers_to)]
    fields.append(("Content-Type", "application/http;msgtype=response"))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    return _fields("WARC/1.1", fields, http + payload) + b"\r\n\r\n"


def write_archive(out, records: Iterable[bytes]) -> None:
    """Write one archive; its first records, up to ``SAMPLE_BYTES``, are the dictionary's samples.

    Too few records for a dictionary are compressed without one.
    """
    records = iter(records)
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    shared = None
    if len(first) >= 16:
        try:
            shared = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 10)), first)
        except zstandard.ZstdError:  # samples too small or too alike
            shared = None
    if shared:
        data = shared.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        shared.precompute_compress(level=3)
    pack = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
    for part in (first, records):
        for record in part:
            out.write(pack(record))


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and payload of each record of an open archive."""
    head, shared = source.read(8), None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", head[4:])[0]))
    else:
        source.seek(0)
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(
        source, read_across_frames=True), 1 << 20)
    while text.readline():
        fields = {}
        while (line := text.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = text.read(int(fields["Content-Length"]))
        text.read(4)
        yield fields, block.partition(b"\r\n\r\n")[2]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = 512 << 20) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``; returns the archives' paths.

    A null html is an empty payload.  Of equal payloads of at least ``least_bytes``,
    rows with the smallest page_id are responses and the others revisit them; null ids come last.
    ``folder`` must be reachable from every executor.  An archive appears under
    its name only when it is complete, so a task can be run again.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.octet_length(html).alias("size"),
                        F.sha1(html.cast("binary")).alias("digest"))
    firsts = (rows.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = (rows.join(firsts, "digest", "left").withColumn("refers_to", refers_to)
            .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
            .select("page_id", "url", "html", "size", "digest", "refers_to"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
        for batch in batches:
            for r in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples():
                yield page_record(None if r.page_id is pd.NA else r.page_id, r.url, (r.html or "").encode(), r.size,
                                  base64.b32encode(bytes.fromhex(r.digest)).decode(), date,
                                  None if r.refers_to is pd.NA else r.refers_to)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = filesystem(folder)
        files.create_dir(root, recursive=True)
        task, waiting, number = TaskContext.get().partitionId(), records(batches), 0
        while (first := next(waiting, None)) is not None:
            name = f"pages-{task:06d}-{number:04d}.warc.zst"
            part = f"{root}/.{name}.{uuid.uuid4().hex}"
            with files.open_output_stream(part) as out:
                write_archive(out, _until(first, waiting, archive_bytes))
            files.move(part, f"{root}/{name}")
            yield pd.DataFrame({"archive": [f"{folder}/{name}"]})
            number += 1

    return materialize(rows.mapInPandas(write, "archive string"), "archives")


def _until(first: bytes, records: Iterator[bytes], size: int) -> Iterator[bytes]:
    """``first`` and then more of ``records`` until they hold ``size`` bytes."""
    yield first
    size -= len(first)
    while size > 0 and (record := next(records, None)) is not None:
        yield record
        size -= len(record)


def read_pages(archives: DataFrame) -> DataFrame:
    """A row per page record in the archives: its ids, url, type, payload size and digest, and payload.

    A response's size and digest are those of the payload read; one that differs from its
    record raises an error.  A revisit has a null payload and its record's size and digest.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                files, name = filesystem(path)
                with files.open_input_file(name) as source:
                    rows, held = [], 0
                    for fields, payload in read_archive(source):
                        is_response = fields["WARC-Type"] == "response"
                        known = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if is_response and digest(payload) != known:
                            raise ValueError(f"{path}: damaged payload of page {fields.get('Page-ID')}")
                        rows.append((fields.get("Page-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                     len(payload) if is_response else int(fields["Page-Payload-Length"]), known,
                                     fields.get("Page-Refers-To"), payload.decode() if is_response else None))
                        held += len(payload)
                        if held > SAMPLE_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    schema = ("page_id string, url string, record_type string, payload_bytes bigint, payload_digest string, "
              "refers_to string, payload string")
    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInPandas(read, schema).withColumns(
        {"page_id": F.col("page_id").cast("bigint"), "refers_to": F.col("refers_to").cast("bigint")})
