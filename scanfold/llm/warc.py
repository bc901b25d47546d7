"""WARC archives as a Spark data source.

Each record is a gzip member of its own, and the member's header states its
compressed size, so a reader inflates the record headers first and steps over
payloads that the query doesn't want. Archives of other writers, plain or
gzipped, are read too. One file is one partition; writers start a new file
after ``FILE_BYTES``.

``read_archives`` hands predicates on the header columns to the reader, which
applies them before it inflates a payload. They travel as options: Spark 4.1
keeps filters pushed into a Python source for later queries on the same
DataFrame, which would then lose rows.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from scanfold.llm.files import located
from scanfold.llm.storage import new_folder

FILE_BYTES = 64 << 20
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
MANIFEST = "_archives.json"
_SIZED = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00SL\x08\x00"  # gzip header with a size field "SL"


def packed(record: bytes) -> bytes:
    """One gzip member whose header holds its compressed and its full size."""
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    sizes = struct.pack("<II", len(body) + 8, len(record) & 0xFFFFFFFF)
    return _SIZED + sizes + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_text(row) -> bytes:
    """A response with its payload, or a revisit that names the response."""
    payload = bytes(row.payload or b"")
    if row.record_type == "response":
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    else:
        block = b"HTTP/1.1 200 OK\r\n\r\n"
    fields = {"WARC-Type": row.record_type, "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": row.target_uri, "WARC-Refers-To": row.refers_to and f"<{row.refers_to}>",
              "WARC-Payload-Digest": row.payload_digest and f"sha1:{row.payload_digest}",
              "X-Payload-Length": row.payload_bytes, "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(block)}
    if row.record_type == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parsed_headers(stream) -> dict[str, str] | None:
    """The next record's headers by lower-case name, or None at the end."""
    line = stream.readline()
    while line and not line.strip():
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class _Member(io.RawIOBase):
    """A gzip member's content, inflated as far as it is read."""

    def __init__(self, body: bytes):
        self._inflate, self._rest = zlib.decompressobj(-15), body

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._inflate.decompress(self._rest, len(buffer))
        self._rest = self._inflate.unconsumed_tail
        buffer[:len(data)] = data
        return len(data)


def streams(file) -> Iterator:
    """Streams that hold the file's records: one for each sized member, else one for the rest."""
    while head := file.read(len(_SIZED) + 8):
        if head.startswith(_SIZED):
            yield io.BufferedReader(_Member(file.read(struct.unpack("<II", head[-8:])[0])), 4096)
            continue
        file.seek(-len(head), 1)
        yield gzip.GzipFile(fileobj=file) if head.startswith(b"\x1f\x8b") else file
        return


def records(file, wanted: Callable[[dict], bool], payloads: bool = True) -> Iterator[tuple]:
    """The file's records whose header columns are ``wanted``, as rows of ``SCHEMA``."""
    for stream in streams(file):
        while (headers := parsed_headers(stream)) is not None:
            length = int(headers.get("content-length", 0))
            row = {c: headers.get(h) for c, h in HEADERS.items()}
            for c in ("record_id", "refers_to"):
                row[c] = row[c] and row[c].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            take = wanted(row)
            if not take or not payloads:
                if isinstance(getattr(stream, "raw", None), _Member):
                    stream = io.BytesIO()  # the member holds nothing else
                else:
                    stream.seek(length, 1)
            payload = None
            if take and payloads:
                payload = stream.read(length)
                if len(payload) < length:
                    raise ValueError(f"record {row['record_id']} is cut short")
                if headers.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(b"\r\n\r\n")[2]
                if row["record_type"] == "revisit":
                    payload = None
            if take:
                stated = headers.get("x-payload-length")
                size = int(stated) if stated else len(payload) if payload is not None else None
                yield (*row.values(), size, payload)


@dataclass
class Archive(InputPartition):
    uri: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.payloads = options["path"], str(options.get("payload", "true")).lower() != "false"
        self.wanted = {c: frozenset(json.loads(options[c])) for c in HEADERS if c in options}

    def partitions(self) -> list[Archive]:
        from pyarrow.fs import FileSelector, FileType

        system, path = located(self.folder)
        found = {i.base_name for i in system.get_file_info(FileSelector(path)) if i.type == FileType.File}
        if MANIFEST in found:
            with system.open_input_stream(f"{path}/{MANIFEST}") as file:
                found = set(json.loads(file.read()))
        return [Archive(f"{self.folder}/{name}") for name in sorted(found) if name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:  # Spark reads a source without partitions once
            return
        system, path = located(partition.uri)
        with system.open_input_file(path) as file:
            yield from records(io.BufferedReader(file, 1 << 20), lambda row: all(row[c] in v for c, v in self.wanted.items()), self.payloads)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Each task attempt writes files of its own; the manifest lists those of the attempts that count."""

    def __init__(self, options: dict):
        self.folder = options["path"]

    def write(self, rows: Iterator) -> Written:
        system, path = located(self.folder)
        system.create_dir(path, recursive=True)
        names, file = [], None
        try:
            for row in rows:
                if file is None or file.tell() > FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{path}/{names[-1]}", compression=None)
                file.write(packed(record_text(row)))
        finally:
            if file:
                file.close()
        return Written(names)

    def commit(self, messages: list[Written]) -> None:
        system, path = located(self.folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{MANIFEST}") as file:
            file.write(json.dumps([n for m in messages if m for n in m.names]).encode())


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` with the columns of ``SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are written to new folders only")
        return WarcWriter(self.options)


def read_archives(spark: SparkSession, folder: str, *, payloads: bool = True, **headers: str | list[str]) -> DataFrame:
    """The records of a folder of archives.

    ``headers`` keeps records with one of the given values in a header column,
    as in ``record_type="response"``; without ``payloads`` none is inflated.
    """
    if unknown := headers.keys() - HEADERS.keys():
        raise ValueError(f"not header columns: {sorted(unknown)}")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc").option("payload", payloads)
    for column, values in headers.items():
        reader = reader.option(column, json.dumps([values] if isinstance(values, str) else list(values)))
    return reader.load(folder)


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32: ten hexadecimal digits are eight of base 32."""
    parts = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page (``page_id, url, html``) to a new folder and return the archives' records.

    Of pages with equal HTML the one with the smallest id becomes a response
    and the others revisits of it. Null HTML is an empty payload. Rows that
    repeat the smallest id are all responses. Pages without an id never stand
    for others. An empty table gives no records.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcDataSource)
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    # Payloads are joined by page, not by digest, so copies of one page spread over all tasks.
    revisits = digests.join(first, "digest").filter("page_id > first_id").select("page_id", "first_id").distinct()
    rows = pages.join(revisits, "page_id", "left")
    revisit = F.col("first_id").isNotNull()
    (rows.select(F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
                 F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                 F.col("url").alias("target_uri"), F.concat(F.lit("urn:page:"), F.col("first_id")).alias("refers_to"),
                 base32(F.sha1("payload")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                 F.when(~revisit, F.col("payload")).alias("payload"))
         .write.format("warc").mode("append").save(folder))
    return read_archives(spark, folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe each one's record as read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    page = lambda c: F.expr(f"try_cast(substring({c}, 10) as bigint)")
    return archive_pages(pages, new_folder(spark, "warc")).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"))
