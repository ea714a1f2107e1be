"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` plans one partition per archive.  Predicates on header
columns are pushed down: a reader inflates the first bytes of a record, parses its headers, and
seeks to the next record unless the record is wanted.  A schema without ``payload`` never inflates
a payload.  Archives are gzipped record by record, each member telling its own length in the
``sl`` field that the format defines, so that skipping needs no inflation; members without it and
plain ``.warc`` files are read too.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull,
    WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD_BYTES = 4096
ROWS_AT_ONCE = 200


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# -- one record ------------------------------------------------------------------------------

def _line(name: str, value: str | None) -> str:
    return "" if value is None else f"{name}: {value.replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n"


def record(row, date: str) -> bytes:
    """A gzip member that holds a response, or a revisit without its payload."""
    revisit = row.record_type == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
            .encode())
    block = http if revisit else http + bytes(row.payload)
    head = "".join([
        "WARC/1.1\r\n", _line("WARC-Type", row.record_type), _line("WARC-Record-ID", f"<{row.record_id}>"),
        _line("WARC-Date", date), _line("WARC-Target-URI", row.target_uri),
        _line("WARC-Payload-Digest", f"sha1:{row.payload_digest}"),
        _line("WARC-Refers-To", row.refers_to and f"<{row.refers_to}>"),
        _line("WARC-Profile", SAME_PAYLOAD if revisit else None),
        "Content-Type: application/http;msgtype=response\r\n", f"Content-Length: {len(block)}\r\n\r\n"])
    data = head.encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(data))
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _columns(headers: dict[str, str]) -> dict[str, str | None]:
    found = {column: headers.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        found[column] = found[column] and found[column].strip("<>")
    found["payload_digest"] = found["payload_digest"] and found["payload_digest"].rpartition(":")[2]
    return found


class _Member:
    """One gzip member, inflated only as far as it is read."""

    def __init__(self, file):
        self.file, self.start = file, file.tell()
        head = file.read(24)
        self.known = head[3:4] == b"\x04" and head[12:14] == b"sl"
        self.size = struct.unpack("<I", head[16:20])[0] if self.known else None
        self.inflater, self.pending = zlib.decompressobj(31), head

    def read(self, n: int) -> bytes:
        """Up to ``n`` more inflated bytes; none at the end."""
        out = b""
        while not out and not self.inflater.eof:
            data = self.inflater.unconsumed_tail or self.pending or self.file.read(HEAD_BYTES if n <= HEAD_BYTES else 1 << 18)
            self.pending = b""
            if not data:
                raise EOFError("an archive ends within a record")
            out = self.inflater.decompress(data, n)
        return out

    def skip(self) -> None:
        if not self.known:
            while self.read(1 << 18):
                pass
            self.size = self.file.tell() - self.start - len(self.inflater.unused_data)
        self.file.seek(self.start + self.size)


class _Plain:
    """A record of an archive that is not compressed."""

    def __init__(self, file):
        self.file, self.start, self.end = file, file.tell(), None

    def read(self, n: int) -> bytes:
        return self.file.read(n)

    def skip(self) -> None:
        self.file.seek(self.end)


def records(file, size: int, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """The wanted records of an open archive of ``size`` bytes, as rows of :data:`SCHEMA`."""
    while file.tell() < size:
        magic = file.read(2)
        file.seek(file.tell() - len(magic))
        member = (_Member if magic == b"\x1f\x8b" else _Plain)(file)
        data = b""
        while b"\r\n\r\n" not in data:
            more = member.read(HEAD_BYTES)
            if not more:
                raise EOFError("a record ends within its headers")
            data += more
        head, _, block = data.partition(b"\r\n\r\n")
        headers = _fields(head)
        length = int(headers["content-length"])
        member.end = member.start + len(head) + 4 + length + 4
        row = _columns(headers)
        if wanted(row):
            http = headers.get("content-type", "").startswith("application/http")
            parts = [block]
            have = len(block)
            while have < length and (with_payload and row["record_type"] != "revisit" or http and b"\r\n\r\n" not in block):
                more = member.read(max(length - have, 1))
                if not more:
                    raise EOFError("a record ends within its block")
                parts.append(more)
                have += len(more)
                block = b"".join(parts) if http and b"\r\n\r\n" not in block else block
            block = b"".join(parts)[:length]
            inner, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
            row["payload_bytes"] = int(_fields(inner).get("content-length", length - len(inner) - 4)) if http else length
            row["payload"] = None
            if with_payload and row["record_type"] != "revisit":
                row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": payload_digest(payload)}
            yield row
        member.skip()


# -- the data source -------------------------------------------------------------------------

@dataclass
class Archive(InputPartition):
    path: str
    size: int


@dataclass
class Written(WriterCommitMessage):
    path: str | None


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.columns, self.folder = schema.names, options["path"]
        self.filters: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take predicates on header columns; the payload's digest may be computed later, so it is left to Spark."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column not in HEADERS or column == "payload_digest":
                yield f
            elif isinstance(f, (EqualTo, In)):
                self.filters.append((column, "in", tuple(f.value) if isinstance(f, In) else (f.value,)))
            elif isinstance(f, (IsNull, IsNotNull)):
                self.filters.append((column, "null" if isinstance(f, IsNull) else "known", ()))
            else:
                yield f

    def _wanted(self, row: dict) -> bool:
        return all(row[c] in values if how == "in" else (row[c] is None) == (how == "null")
                   for c, how, values in self.filters)

    def partitions(self) -> list[Archive]:
        store, folder = _store(self.folder)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        return [Archive(f.path, f.size) for f in found
                if f.is_file and f.size and f.path.endswith((".warc", ".warc.gz")) and "/_pending/" not in f.path]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = _store(self.folder)
        with store.open_input_file(partition.path) as file:
            for row in records(file, partition.size, self._wanted, "payload" in self.columns):
                yield tuple(row[c] for c in self.columns)


class WarcWriter(DataSourceWriter):
    """Each task writes one archive aside; only those of successful tasks are moved into the folder."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator) -> Written:
        store, folder = _store(self.folder)
        first = next(iterator, None)
        if first is None:
            return Written(None)
        pending = posixpath.join(folder, "_pending")
        store.create_dir(pending, recursive=True)
        path = posixpath.join(pending, f"{uuid.uuid4().hex}.warc.gz")
        with store.open_output_stream(path, compression=None) as out:
            out.write(record(first, self.date))
            for row in iterator:
                out.write(record(row, self.date))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _store(self.folder)
        for m in messages:
            if m and m.path:
                store.move(m.path, posixpath.join(folder, posixpath.basename(m.path)))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = _store(self.folder)
        for m in messages:
            if m and m.path:
                store.delete_file(m.path)


class WarcSource(DataSource):
    """``format("warc")``; both ways take a folder, local or by URI, that every executor reaches."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced: write with mode('append')")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filter push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# -- pages to archives -----------------------------------------------------------------------

def page_records(pages: DataFrame, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Rows of :data:`SCHEMA` for a table of pages.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the smallest id is
    a response, and the others revisit it.  A null page has an empty payload.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"))
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    uri = lambda c: F.concat(F.lit("urn:page:"), c)
    base32 = F.udf(lambda h: base64.b32encode(bytes.fromhex(h)).decode(), "string", useArrow=True)
    return rows.join(repeated, "sha1", "left").select(
        uri(F.col("id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(revisit, uri(F.col("first"))).alias("refers_to"), base32("sha1").alias("payload_digest"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))
