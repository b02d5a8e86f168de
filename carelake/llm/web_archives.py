"""WARC archives of web pages as a Spark data source.

``spark.read.format("warc").load(folder)`` plans the files of a folder into partitions,
reads the header of each record first, and unpacks a payload only if the record passes the
pushed filters. Filters on ``record_type`` and the other header columns are pushed (equal,
in, null, not null, starts with). With the option ``payload`` set to ``false``, payloads
are never unpacked.

``df.write.format("warc").mode("append").save(folder)`` writes a gzip member for each
record. A member's extra field ``sl`` holds its packed and plain length, so a reader can
step over it. Members without that field, as other tools write them, are unpacked to find
their end, and plain ``.warc`` files are read too. Tasks write hidden files, which get their
names when the job commits; a repeated or failed task leaves nothing that a reader sees.

A null payload is written as an empty one. Control characters in header values are
percent-encoded. Columns that are not named in ``SCHEMA`` are not written. A folder
without archives is an empty table.
"""

from __future__ import annotations

import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from carelake.llm.storage import stored

SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Header of each column; ``payload_bytes`` comes from the HTTP header inside the record.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
_BATCH_BYTES = 16 << 20
_CHUNK = 1 << 16
_PACKED = b"\x1f\x8b\x08"
_END = b"\r\n\r\n"
_CONTROLS = re.compile(r"[\x00-\x1F\x7F]")


def _header_lines(fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {_CONTROLS.sub(lambda c: quote(c[0]), str(value))}\r\n"
             for name, value in fields.items() if value is not None)
    return "".join(lines).encode()


def record_bytes(row: dict[str, object], now: str) -> bytes:
    """One record in WARC format; a revisit has the HTTP header of its page but no payload."""
    payload, revisit = row.get("payload") or b"", row["record_type"] == "revisit"
    size = len(payload) if row.get("payload_bytes") is None else row["payload_bytes"]
    http = b"HTTP/1.1 200 OK\r\n" + _header_lines(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}) + b"\r\n"
    block = http if revisit else http + payload
    named = {header: row.get(column) for column, header in HEADERS.items()}
    for header in ("WARC-Record-ID", "WARC-Refers-To"):
        named[header] = named[header] and f"<{named[header]}>"
    digest = named["WARC-Payload-Digest"]
    head = _header_lines(named | {
        "WARC-Date": named["WARC-Date"] or now, "WARC-Payload-Digest": digest and f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + _END


def pack(record: bytes, level: int = 6) -> bytes:
    """A gzip member whose extra field tells its own length and that of its content."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    if max(size, len(record)) < 1 << 32:
        head = _PACKED + struct.pack("<BIBBH2sHII", 4, 0, 0, 255, 12, b"sl", 8, size, len(record))
    else:
        head = _PACKED + struct.pack("<BIBB", 0, 0, 0, 255)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class _PackedRecord:
    """A gzip member, unpacked only as far as it is asked for."""

    def __init__(self, file, at: int, size: int):
        self._file, self._at, self._size, self._next = file, at, size, at
        self._inflate, self._plain = zlib.decompressobj(31), bytearray()
        start = file.read_at(min(24, size - at), at)
        known = len(start) == 24 and start[3] & 4 and start[12:16] == b"sl\x08\x00"
        self._length = struct.unpack_from("<I", start, 16)[0] if known else 0

    def _more(self) -> bool:
        if self._inflate.eof:
            return False
        chunk = self._file.read_at(min(_CHUNK, self._size - self._next), self._next)
        if not chunk:
            raise ValueError("the archive ends inside a record")
        self._next += len(chunk)
        self._plain += self._inflate.decompress(chunk)
        return True

    def head(self) -> bytes:
        while _END not in self._plain and self._more():
            pass
        return bytes(self._plain.partition(_END)[0])

    def block(self, length: int) -> bytes:
        while self._more():
            pass
        start = self._plain.index(_END) + 4
        return bytes(self._plain[start:start + length])

    def next_record(self, length: int) -> int:
        beyond = self._at + self._length
        if self._length and (beyond == self._size or self._file.read_at(3, beyond) == _PACKED):
            return beyond
        while self._more():
            self._plain.clear()
        return self._next - len(self._inflate.unused_data)


class _PlainRecord:
    """A record of a file that isn't packed."""

    def __init__(self, file, at: int, size: int):
        self._file, self._at, self._size, self._body = file, at, size, at

    def head(self) -> bytes:
        read = b""
        while _END not in read and self._at + len(read) < self._size:
            read += self._file.read_at(min(_CHUNK, self._size - self._at - len(read)), self._at + len(read))
        head = read.partition(_END)[0]
        self._body = self._at + len(head) + 4
        return head

    def block(self, length: int) -> bytes:
        return self._file.read_at(length, self._body)

    def next_record(self, length: int) -> int:
        return self._body + length + 4


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a value may go on in lines that start with a space."""
    lines = head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _columns(head: dict[str, str]) -> dict[str, str | None]:
    row = {column: head.get(header.lower()) for column, header in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha256:")
    return row


def read_records(path: str, wanted=lambda row: True, payloads: bool = True) -> Iterator[dict[str, object]]:
    """The records of one file whose header columns pass ``wanted``."""
    filesystem, inner = fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(inner) as file:
        size, at = file.size(), 0
        while at < size:
            kind = _PackedRecord if file.read_at(3, at) == _PACKED else _PlainRecord
            record = kind(file, at, size)
            head = _fields(record.head())
            length = int(head.get("content-length", 0))
            row = _columns(head)
            if wanted(row):
                row |= {"payload_bytes": None, "payload": None}
                http = head.get("content-type", "").startswith("application/http")
                revisit = row["record_type"] == "revisit"
                if payloads or revisit:
                    block = record.block(length)
                    inner_head, _, body = block.partition(_END) if http else (b"", b"", block)
                    stated = _fields(inner_head).get("content-length", "")
                    row["payload_bytes"] = int(stated) if revisit and stated.isdigit() else len(body)
                    row["payload"] = body if payloads and not revisit else None
                yield row
            at = record.next_record(length)


_TESTS = {
    ds.EqualTo: lambda value, f: value is not None and value == f.value,
    ds.EqualNullSafe: lambda value, f: value == f.value,
    ds.In: lambda value, f: value is not None and value in f.value,
    ds.IsNull: lambda value, f: value is None,
    ds.IsNotNull: lambda value, f: value is not None,
    ds.StringStartsWith: lambda value, f: value is not None and value.startswith(f.value),
}


@dataclass
class WarcFiles(ds.InputPartition):
    """The files that one task reads."""
    paths: list[str] = field(default_factory=list)
    size: int = 0


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._names = schema.names
        self._folder, self._filters = options["path"], []
        self._payloads = options.get("payload", "true").lower() != "false" and "payload" in self._names
        self._limit = int(options.get("partitionBytes", PARTITION_BYTES))

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        """Keep what the record headers can answer and hand back the rest."""
        for condition in filters:
            if type(condition) in _TESTS and condition.attribute[0] in HEADERS:
                self._filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[WarcFiles]:
        """Small files share a partition; one that is larger than the limit has its own."""
        filesystem, folder = fs.FileSystem.from_uri(self._folder)
        found = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
        prefix = self._folder.removesuffix(folder)
        parts = [WarcFiles()]
        for info in sorted(found, key=lambda info: info.path):
            if info.is_file and info.base_name.endswith((".warc", ".warc.gz")) and info.base_name[0] not in "._":
                if parts[-1].paths and parts[-1].size + info.size > self._limit:
                    parts.append(WarcFiles())
                parts[-1].paths.append(prefix + info.path)
                parts[-1].size += info.size
        return parts

    def _wanted(self, row: dict[str, object]) -> bool:
        return all(_TESTS[type(f)](row[f.attribute[0]], f) for f in self._filters)

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self._names])
        rows, held = [], 0
        for path in partition.paths:
            for row in read_records(path, self._wanted, self._payloads):
                rows.append(row)
                held += 1000 + len(row["payload"] or b"")
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """The hidden files of one task."""
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self._folder = options["path"].rstrip("/")
        self._limit = int(options.get("fileBytes", FILE_BYTES))

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, folder = fs.FileSystem.from_uri(self._folder)
        filesystem.create_dir(folder, recursive=True)
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        paths, out, size = [], None, 0
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    paths.append(posixpath.join(folder, f".{uuid.uuid4().hex}.warc.gz"))
                    out, size = filesystem.open_output_stream(paths[-1], compression=None), 0
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                size += out.write(pack(record_bytes(row, now)))
                if size >= self._limit:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self._folder)
        for path in (p for m in messages if m for p in m.paths):
            filesystem.move(path, posixpath.join(posixpath.dirname(path), posixpath.basename(path)[1:]))

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self._folder)
        for path in (p for m in messages if m for p in m.paths):
            filesystem.delete_file(path)


class WarcSource(ds.DataSource):
    """The data source ``warc``; ``register`` makes it known to a session."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be added to a folder")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``warc`` known to the session and let Spark push filters into Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """A record for each page: the first page with a payload has it, the others refer to it.

    ``pages`` has ``page_id``, ``url`` and ``html``. Among equal payloads of at least
    ``MIN_SHARED_BYTES`` bytes, the smallest ``page_id`` is the first; rows that share it all
    keep the payload, and rows without an id refer to it. Shorter payloads are always stored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    shared = stored(pages.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest")
                    .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n_pages"))
                    .where("n_pages > 1").drop("n_pages"), "shared-payloads")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_page")) & F.col("first_page").isNotNull(), F.lit(False))
    uri = F.lit("urn:page:")
    return pages.join(shared, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(uri, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(uri, F.col("first_page").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Write all pages into archives below ``folder``."""
    register(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``folder``."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payloads).lower()).load(folder)
