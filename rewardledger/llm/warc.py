"""WARC archives as a Spark data source named ``warc``, for reading and writing.

Reading plans one partition a file. Filters on the columns that come from a record's
headers are pushed down: a record's headers are parsed first, and the payload of a record that
isn't wanted is neither decompressed nor decoded. Records are gzip members of their own;
the writer notes a member's length in its gzip header, so that the reader can seek to the next.

``register(spark)`` makes the format known to a session and allows filters to be pushed down.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, WriterCommitMessage,
)

from rewardledger.llm.common import file_names, open_file

#: Columns and the headers that hold them.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The start of a gzip member whose extra field ``sl`` has its compressed length.
MEMBER = struct.Struct("<4sIBBH2sHI")
BATCH_BYTES = 8 << 20


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def record(row: dict) -> bytes:
    """One gzip member with the record of a row; a revisit has the HTTP headers but no payload."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    length = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    lines = ["WARC/1.1", *(f"{h}: {quote(row[c], safe=':/?#[]@!$&()*+,;=~%<>')}" for c, h in HEADERS.items() if row[c] is not None),
             "WARC-Date: 1970-01-01T00:00:00Z", *([f"WARC-Profile: {REVISIT}"] if row["record_type"] == "revisit" else []),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    whole = "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(whole) + packer.flush()
    size = MEMBER.size + len(body) + 8
    return MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"sl", 4, size) + body + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)


def fields(head: bytes) -> dict[str, str]:
    """Header names in lower case, and their values."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class Members:
    """The gzip members of a file, one after another, each decompressed only as far as it is read."""

    def __init__(self, f):
        self.f, self.at, self.end = f, 0, f.size()

    def __iter__(self) -> Iterator[Members]:
        while self.at < self.end:
            self.f.seek(self.at)
            start = self.f.read(MEMBER.size)
            known = len(start) == MEMBER.size and start[3] & 4 and start[12:14] == b"sl"
            self.next = self.at + MEMBER.unpack(start)[-1] if known else None
            self.f.seek(self.at)
            self.unpack, self.data, self.fed = zlib.decompressobj(31), b"", self.at
            yield self
            if self.next is None:  # written elsewhere: the end is only known once all is decompressed
                while self.more():
                    self.data = b""
                self.next = self.fed - len(self.unpack.unused_data)
            self.at = self.next

    def more(self) -> bool:
        if self.unpack.eof:
            return False
        raw = self.unpack.unconsumed_tail
        if not raw:
            raw = self.f.read(min(1 << 16, (self.next or self.end) - self.fed))
            self.fed += len(raw)
        if not raw:
            raise ValueError(f"the record at {self.at} is cut off")
        self.data += self.unpack.decompress(raw, 1 << 16)
        return True

    def head(self) -> bytes:
        """Up to the next empty line, which is dropped."""
        while b"\r\n\r\n" not in self.data:
            if not self.more():
                raise ValueError(f"the record at {self.at} has no end of headers")
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        return head

    def take(self, length: int) -> bytes:
        parts, size = [self.data], len(self.data)
        while size < length:
            self.data = b""
            if not self.more():
                raise ValueError(f"the record at {self.at} is cut off")
            parts.append(self.data)
            size += len(self.data)
        whole = b"".join(parts)
        self.data = whole[length:]
        return whole[:length]


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class WarcSource(DataSource):
    """Archives in the folder ``path``: those that its lists name, or all ``.warc.gz`` files where there is no list.

    Each write adds a list of its own. A payload is what follows the HTTP headers, as stored; records without any, such as
    ``warcinfo``, are payload as a whole.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only written to new folders; use mode('append')")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path, self.wanted = path.rstrip("/"), {}

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column not in HEADERS or isinstance(f, IsNotNull):
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[ArchiveFile]:
        names = []
        for listed in (lists := file_names(f"{self.path}/lists")):
            with open_file(f"{self.path}/lists/{listed}", "rb") as f:
                names += json.loads(f.read())
        if not lists:
            names = [name for name in file_names(self.path) if name.endswith(".warc.gz")]
        return [ArchiveFile(f"{self.path}/{name}") for name in names] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        rows, size = [], 0
        with open_file(partition.path, "rb") as f:
            for member in Members(f):
                head = fields(member.head())
                row = {c: unquote(head[h.lower()]) if h.lower() in head else None for c, h in HEADERS.items()}
                if any(row[c] not in values for c, values in self.wanted.items()):
                    continue
                left, http = int(head["content-length"]), {}
                if left and head.get("content-type", "").startswith("application/http"):
                    raw = member.head()
                    left, http = left - len(raw) - 4, fields(raw)
                length = http.get("content-length", "")
                row["payload_bytes"] = int(length) if row["record_type"] == "revisit" and length.isdecimal() else left
                if row["record_type"] != "revisit":
                    row["payload"] = member.take(left)
                rows.append(row)
                size += len(row.get("payload") or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcWriter(DataSourceArrowWriter):
    """One file a task. The write's list of files comes last, so files of failed attempts don't count."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name, f = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    f = f or open_file(f"{self.path}/{name}", "wb")
                    f.write(record(row))
        if f is None:
            return Written(None)
        f.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        with open_file(f"{self.path}/lists/{uuid.uuid4().hex}.json", "wb") as f:
            f.write(json.dumps(sorted(m.file for m in messages if m and m.file)).encode())


def archive_records(pages: DataFrame, *, id_col: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 100) -> DataFrame:
    """The records to write for ``pages``: a payload that occurs before is a revisit.

    Of records with equal payloads of ``least_bytes`` or more, that with the smallest id is the response and the others
    refer to it; rows that share the smallest id are all responses. Null ids revisit those that have one, and are
    responses where none has. A null payload is empty. Other columns are ignored.
    """
    body = F.encode(F.coalesce(payload, F.lit("")), "UTF-8")
    pages = pages.select(F.col(id_col).alias("id"), F.col(url).cast("string").alias("target_uri"), body.alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")})
    # Equal payloads are counted by digest first, so only digests travel for this.
    firsts = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    name = lambda c: F.concat(F.lit("<urn:record:"), F.col(c).cast("string"), F.lit(">"))
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return pages.join(firsts, "payload_digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name("id").alias("record_id"), "target_uri",
        F.when(again, name("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))
