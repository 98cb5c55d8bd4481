"""Web archives: write WARC files, index them on two levels, and read captures back.

``write_archive`` stores pages as gzipped WARC 1.1 records, one gzip member
per record, so any record can be read by its offset and length. A payload
that another page holds too is stored once; the other pages become
``revisit`` records that refer to it.

``index_archive`` sorts the captures by reversed-host URL key
(``com,example)/path``) and packs them into compressed blocks. The sparse
directory has one row per block with its first and last key. ``find_captures``
binary-searches the directory and reads only the blocks that can hold a wanted
key; ``read_captures`` reads only the byte ranges that those name.

Workers read ranges through Arrow's file systems, so archives and indexes lie
in a shared folder or in an object store that Arrow supports.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import islice
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import map_column
from cinerank.sources.store import materialize

MIN_REVISIT_BYTES = 1000
#: Payload bytes of an archive file, about: a file is indexed by one task.
FILE_BYTES = 32 << 20
#: Index lines of a block, and the most blocks an index has; larger indexes get longer blocks.
BLOCK_LINES = 3000
MAX_BLOCKS = 50_000
_MEMBER_BYTES = 8 << 20
#: Bytes that are read at once from a whole file, and at most for neighbouring records.
_READ_BYTES = 1 << 16
_RUN_BYTES = 8 << 20
_END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then port, path and query. A missing URL has the key ``-``."""
    if url is None:
        return "-"
    # Line breaks are encoded before anything is trimmed: records hold them in that form.
    clean = re.sub(r"\s", lambda m: "%%%02X" % ord(m[0]), url.strip(" "))
    try:
        parts = urlsplit(clean)
        host, port = parts.hostname, parts.port
    except ValueError:
        return clean
    if not host:
        return clean
    name = ",".join(reversed(host.removeprefix("www.").split(".")))
    shown = f":{port}" if port and port != {"http": 80, "https": 443}.get(parts.scheme) else ""
    return f"{name}{shown}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record_id(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def _record(page_id: object, url: str | None, payload: bytes, original: object, captured_at: str) -> bytes:
    """One record as gzip members. ``original``: the page that holds the same payload, if another does."""
    revisit = original is not None and original != page_id
    block = _HTTP % len(payload) + (b"" if revisit else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}"]
    head += [f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha1:{digest}"]
    head += [f"Page-ID: {page_id}"] if page_id is not None else []
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: "%%%02X" % ord(m[0]), url))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head += [f"WARC-Refers-To: {_record_id(original)}", f"Refers-To-Page-ID: {original}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    whole = "\r\n".join(head).encode() + _END + block + _END
    return b"".join(
        zlib.compress(whole[at : at + _MEMBER_BYTES], 6, wbits=31) for at in range(0, len(whole), _MEMBER_BYTES)
    )


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each row of ``pages`` to the new folder ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the row with the
    largest id is the response and the others revisit it; rows that share that
    id are all responses, as are rows of a payload that no row with an id has.
    A null payload is empty. An empty table leaves a folder without records.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"sha1": F.sha1("payload"), "bytes": F.octet_length("payload")})
    digests = materialize(rows.select("id", "sha1", "bytes"), "digests")
    shared = materialize(
        digests.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("sha1", "bytes")
        .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n"),
        "shared_payloads",
    )
    mean_bytes = digests.agg(F.avg("bytes")).first()[0] or 0
    packed = rows.join(shared, ["sha1", "bytes"], "left").select(F.struct("id", "url", "payload", "original").alias("page"))

    def make():
        # Each written row ends with the separator, a zero byte. A gzip member under
        # 16 MB ends with one too (the top byte of its size), so that byte is left
        # to the writer, and the file is a plain sequence of members.
        return lambda p: (_record(p["id"], p["url"], p["payload"], p["original"], captured_at)[:-1],)

    records = map_column(packed, "page", [], "record binary", make)
    records.select(F.col("record").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", max(1, int(FILE_BYTES / (mean_bytes + 500)))
    ).text(path)


class _Files:
    """Reads files of one folder; the one read last stays open."""

    def __init__(self, folder: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.file = None, None

    def open(self, name: str) -> pa.NativeFile:
        if name != self.name:
            self.close()
            self.name, self.file = name, self.store.open_input_file(f"{self.folder}/{name}")
        return self.file

    def read(self, name: str, at: int, size: int) -> bytes:
        return self.open(name).read_at(size, at)

    def close(self) -> None:
        if self.file:
            self.file.close()


def _members(source: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member."""
    at, data = 0, source.read(_READ_BYTES)
    while data:
        member, parts, size = zlib.decompressobj(wbits=31), [], 0
        while not member.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(data))
            size += len(data) - len(member.unused_data)
            data = member.unused_data or source.read(_READ_BYTES)
        yield at, size, b"".join(parts)
        at += size


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _records(source: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and block of each record of an archive file."""
    start, length, whole = 0, 0, b""
    for at, size, part in _members(source):
        if not length:
            start = at
        length, whole = length + size, whole + part
        head, _, rest = whole.partition(_END)
        fields = _fields(head)
        want = int(fields["Content-Length"])
        if len(rest) >= want + len(_END):
            yield start, length, fields, rest[:want]
            length, whole = 0, b""


def index_archive(spark: SparkSession, archive: str, path: str) -> None:
    """Write the two-level index of the archive folder ``archive`` to the new folder ``path``.

    ``path`` gets the folder ``blocks`` and the table ``directory``, which
    says where each block is. Blocks of a task that was repeated stay unused.
    """
    # Only names are read here: the files themselves are streamed by the tasks.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archive)
    names = files.select(F.element_at(F.split("path", "/"), -1).alias("file"))

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _Files(archive)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = ((url_key(f.get("WARC-Target-URI")), name, at, n) for at, n, f, _ in _records(records.open(name)))
                while some := list(islice(found, BLOCK_LINES)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["key", "file", "at", "bytes"])

    captures = materialize(names.mapInArrow(list_captures, "key string, file string, at long, bytes long"), "captures")
    lines = max(BLOCK_LINES, -(-captures.count() // MAX_BLOCKS))
    order = ["key", "file", "at"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        store, folder = fs.FileSystem.from_uri(path)
        name = f"blocks-{uuid.uuid4().hex}"
        out = None

        def write(rows: list[tuple]) -> pa.RecordBatch:
            at, block = out.tell(), zlib.compress("\n".join(f"{key} {file} {at} {n}" for key, file, at, n in rows).encode())
            out.write(block)
            row = {"first_key": rows[0][0], "last_key": rows[-1][0], "file": name, "at": at, "bytes": len(block)}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            if held and not out:
                store.create_dir(f"{folder}/blocks")
                out = store.open_output_stream(f"{folder}/blocks/{name}", compression=None)
            while len(held) >= lines:
                yield write(held[:lines])
                held = held[lines:]
        if held:
            yield write(held)
        if out:
            out.close()

    captures.select(*order, "bytes").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "first_key string, last_key string, file string, at long, bytes long"
    ).write.parquet(f"{path}/directory")


def find_captures(spark: SparkSession, index: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``key, file, at, bytes`` of every capture of the given URLs; a null URL finds records without one."""
    # The directory reaches the workers whole: it has at most MAX_BLOCKS rows and one
    # for each partition that wrote it.
    directory = sorted(map(tuple, spark.read.parquet(f"{index}/directory").collect()))
    lasts = [last for _, last, *_ in directory]

    def make():
        def search(url: str | None) -> tuple:
            key, hits = url_key(url), []
            for first, _, *block in islice(directory, bisect_left(lasts, key), None):
                if first > key:
                    break
                hits.append(dict(zip(("file", "at", "bytes"), block)))
            return key, hits

        return search

    wanted = map_column(
        urls.select(F.col(url_col).alias("url")).distinct(),
        "url",
        [],
        "key string, blocks array<struct<file: string, at: long, bytes: long>>",
        make,
    )
    wanted = materialize(wanted, "wanted_keys")
    opened = wanted.select(F.explode("blocks").alias("block")).distinct()

    def unpack():
        blocks = _Files(f"{index}/blocks")

        def lines(block: dict) -> tuple:
            data = blocks.read(block["file"], block["at"], block["bytes"])
            rows = (line.rsplit(" ", 3) for line in zlib.decompress(data).decode().split("\n"))
            return ([{"key": key, "file": file, "at": int(at), "bytes": int(n)} for key, file, at, n in rows],)

        return lines

    listed = map_column(
        opened, "block", [], "found array<struct<key: string, file: string, at: long, bytes: long>>", unpack
    ).select(F.inline("found"))
    return listed.join(wanted.select("key").distinct(), "key", "left_semi")


def _runs(ranges: Iterable[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Ranges that follow one another without a gap, up to a bounded length."""
    run: list[tuple[str, int, int]] = []
    for name, at, size in ranges:
        if run and (run[-1][0] != name or run[-1][1] + run[-1][2] != at or at + size - run[0][1] > _RUN_BYTES):
            yield run
            run = []
        run.append((name, at, size))
    if run:
        yield run


def read_captures(spark: SparkSession, archive: str, captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``captures`` (``file, at, bytes``) names.

    Returns ``page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload``. Size and SHA-1 digest are those of the full payload,
    for revisits too; only responses carry the payload itself. A response whose
    payload doesn't have the recorded digest raises an error.
    """
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def parse(data: bytes) -> tuple:
        [(_, _, fields, block)] = _records(BytesIO(data))
        head, _, payload = block.partition(_END)
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        kind = fields["WARC-Type"]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
        page, other = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
        return (
            page and int(page),
            fields.get("WARC-Target-URI"),
            kind,
            int(_fields(head)["Content-Length"]),
            digest,
            other and int(other),
            payload if with_payload and kind == "response" else None,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(archive)
        for batch in batches:
            rows = []
            for run in _runs(zip(*(c.to_pylist() for c in batch.columns))):
                name, first, size = run[0][0], run[0][1], run[-1][1] + run[-1][2] - run[0][1]
                data = files.read(name, first, size)
                rows += [parse(data[at - first : at - first + n]) for _, at, n in run]
                if len(rows) >= 1000 or size > _RUN_BYTES // 8:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # Ranges are dealt out by stretches of a file, so that neighbours are read together.
    stretch = F.floor(F.col("at") / FILE_BYTES)
    ranges = captures.select("file", "at", "bytes").repartition("file", stretch).sortWithinPartitions("file", "at")
    return ranges.mapInArrow(
        read,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )
