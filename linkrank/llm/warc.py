"""Read and write WARC archives as a Spark data source.

``read_warc`` plans one partition a file. Within a file the headers of a record are
parsed first. Predicates on the record's type and headers are pushed down to that point,
and a payload that is not wanted is never inflated. ``archive_pages`` writes crawled pages,
storing each payload once: records with an equal payload only refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
#: Columns that come from a header of the record, and so can be judged before its payload.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
CHUNK = 1 << 16
#: The gzip extra field "sl" tells the length of a member, compressed and not, so that readers can skip it.
SKIP_FIELD = struct.Struct("<2sHII")
GZIP_HEADER = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", SKIP_FIELD.size)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_type: str, record_id: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if record_type != "revisit" else b"")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    whole = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(whole) + packer.flush()
    length = len(GZIP_HEADER) + SKIP_FIELD.size + len(packed) + 8
    skip = SKIP_FIELD.pack(b"sl", 8, length, len(whole) & 0xFFFFFFFF)
    return GZIP_HEADER + skip + packed + struct.pack("<II", zlib.crc32(whole), len(whole) & 0xFFFFFFFF)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs if k}


def read_records(source: fs.FileSystem, path: str, wanted, payloads: bool, check: bool = False) -> Iterator[tuple]:
    """Rows of SCHEMA for the records of a file, plain or gzip, whose headers ``wanted`` accepts.

    With ``check``, payloads are read and held against their digests, but not returned.

    A gzip member may hold any number of records. Members without a skip length (from other
    writers) are inflated to find their end.
    """
    with source.open_input_file(path) as f:
        at, size = 0, f.size()
        while at < size:
            f.seek(at)
            data = f.read(CHUNK)
            packed = data[:2] == b"\x1f\x8b"
            length = whole = 0
            if packed and data[3] & 4 and data[12:14] == b"sl":
                _, _, length, whole = SKIP_FIELD.unpack(data[12 : 12 + SKIP_FIELD.size])
            unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
            text = bytearray(unpacker.decompress(data, 4096) if packed else data)

            def more(limit: int) -> bool:
                """Read up to ``limit`` bytes more; False at the end of the member or plain file."""
                if packed and unpacker.eof:
                    return False
                stored = (packed and unpacker.unconsumed_tail) or f.read(CHUNK)
                found = unpacker.decompress(stored, limit) if packed else stored
                if packed and not stored and not found:
                    raise EOFError(f"{path} ends within a record")
                text.extend(found)
                return bool(found) or packed

            def skip_blank_lines() -> bool:
                """Whether another record follows."""
                while True:
                    text[:] = text.lstrip(b"\r\n")
                    if text or not more(4096):
                        return bool(text)

            while skip_blank_lines():
                while b"\r\n\r\n" not in text and more(4096):
                    pass
                head, _, _ = bytes(text).partition(b"\r\n\r\n")
                del text[: len(head) + 4]
                header = _fields(head)
                if not head.startswith(b"WARC/") or "content-length" not in header:
                    raise ValueError(f"{path} holds something other than WARC records")
                left = int(header["content-length"])
                only = length and len(head) + left + 8 >= whole
                row = {c: header.get(name.lower()) for c, name in HEADERS.items()}
                if wanted(row):
                    revisit, declared = row["record_type"] == "revisit", None
                    if header.get("content-type", "").lower().startswith("application/http"):
                        while b"\r\n\r\n" not in text[:left] and len(text) < left and more(4096):
                            pass
                        http = bytes(text[:left]).partition(b"\r\n\r\n")
                        declared = _fields(http[0]).get("content-length")
                        taken = len(http[0]) + len(http[1])
                        del text[:taken]
                        left -= taken
                    payload = None
                    if (payloads or check) and not revisit:
                        while len(text) < left and more(0):
                            pass
                        if len(text) < left:
                            raise EOFError(f"{path} ends within a record")
                        payload = bytes(text[:left])
                    if check and payload is not None:
                        if payload_digest(payload) != row["payload_digest"]:
                            raise ValueError(f"{path} holds a damaged payload in record {row['record_id']}")
                        payload = None
                    yield (*row.values(), int(declared) if declared and revisit else left, payload)
                if only:
                    break
                while len(text) < left:
                    left -= len(text)
                    text.clear()
                    if not more(CHUNK):
                        raise EOFError(f"{path} ends within a record")
                del text[:left]
            if not length:
                length = f.tell() - at - len(unpacker.unused_data) if packed else size - at
            at += length


def _accepts(filters: list[Filter], row: dict[str, str | None]) -> bool:
    for f in filters:
        value = row[f.attribute[0]]
        held = {
            EqualTo: lambda: value == f.value,
            In: lambda: value in f.value,
            StringStartsWith: lambda: value is not None and value.startswith(f.value),
            IsNull: lambda: value is None,
            IsNotNull: lambda: value is not None,
        }[type(f)]
        if not held():
            return False
    return True


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payloads = options.get("payload", "true").lower() == "true"
        self.check = options.get("payload", "true").lower() == "check"
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            known = isinstance(f, EqualTo | In | StringStartsWith | IsNull | IsNotNull)
            if known and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        source, root = _open(self.path)
        if source.get_file_info(root).type != fs.FileType.Directory:
            return [InputPartition(root)]  # a missing file fails when it is read
        files = source.get_file_info(fs.FileSelector(root))
        return [InputPartition(f.path) for f in files if f.path.endswith((".warc.gz", ".warc")) and f.size]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # Spark asks so where there is no file
            return iter(())
        source, _ = _open(self.path)
        return read_records(source, partition.value, lambda row: _accepts(self.filters, row), self.payloads, self.check)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    """Each task writes a file of its own, which gets its lasting name when the job commits."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        source, root = _open(self.path)
        source.create_dir(root)
        path = f"{root}/{uuid4().hex}.warc.gz.part"
        with source.open_output_stream(path, compression=None) as out:
            for r in iterator:
                out.write(encode_record(r.record_type, r.record_id, r.target_uri, r.refers_to, bytes(r.payload or b"")))
        return Written(path)

    def commit(self, messages: list) -> None:
        source, root = _open(self.path)
        source.create_dir(root)  # an archive without records is an empty folder
        for m in filter(None, messages):
            source.move(m.path, m.path.removesuffix(".part"))

    def abort(self, messages: list) -> None:
        source, _ = _open(self.path)
        for m in filter(None, messages):
            source.delete_file(m.path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, payloads: bool = True, check: bool = False) -> DataFrame:
    """The records of a WARC file, or of the .warc.gz and .warc files of a folder, with the columns of SCHEMA.

    ``payload`` is null for revisits, and for all records without ``payloads``. ``check``
    reads the payloads without returning them, and fails where one doesn't have the SHA-1
    digest that its header gives. Turns on filter pushdown for Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", "check" if check else str(payloads).lower()).load(path)


def page_records(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """A record for every row of ``pages`` (page_id, url, html), with the columns that are written.

    Of pages with equal payloads of at least ``revisit_from`` bytes, that with the largest
    page_id is the response and the others revisit it. A null html is an empty payload.
    Rows without a page_id are responses only where no other page has their payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    kept = own.groupBy(F.col("digest").alias("of_digest")).agg(F.max("page_id").alias("kept_id"))
    urn = "<urn:page:{}>".format
    revisits = (F.octet_length("payload") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    return own.join(kept, F.col("digest") == F.col("of_digest")).select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.format_string(urn("%s"), "page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisits, F.format_string(urn("%s"), "kept_id")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        "payload",
    )


def archive_pages(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write ``pages`` as WARC files into the folder ``path``."""
    pages.sparkSession.dataSource.register(WarcSource)
    page_records(pages, revisit_from).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What an archive of pages holds: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Every stored payload is read and checked; a damaged one makes the query fail.
    """

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_warc(spark, path, check=True).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
