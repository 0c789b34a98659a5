"""WARC archives of pages, with a two-level index of captures.

Pages with equal content of some length are stored once: the one with the smallest id as a
response, the others as revisits of it. Every record is a gzip member of its own, so a
reader can fetch one by its offset.

The index has one line per capture, sorted by a key that starts with the host's parts in
reverse order, so a site's pages lie together. Lines are packed into compressed blocks, and
each index part has a sparse directory with the first key of each block. To find a capture, a reader
searches the parts' first keys, then one directory, reads one block, and then the record.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import file_system, join_groups, slices
from marquee.session import staged

LEAST_SHARED_BYTES = 100
BLOCK_LINES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_LINE = "key string, file int, offset long, length long"
CAPTURE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class BadCapture(ValueError):
    """A record whose content does not match its digest."""


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key: host parts in reverse, the rest of the URL, and the page id to tell captures of one URL apart."""
    known = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "_")
    host = F.lower(F.regexp_extract(known, r"^[^/?#]*?://([^/?#]*)", 1))
    rest = F.regexp_replace(known, r"^[^/?#]*?://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest, F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("-")))


def revisits(pages: DataFrame) -> DataFrame:
    """Columns ``capture`` (id and digest), ``refers_to`` and ``refers_to_url`` for pages whose content an earlier id has.

    ``pages`` is a stored table of ``page_id``, ``url``, ``digest``, ``size`` and ``capture``.
    """
    first = F.min(F.struct("page_id", "url")).alias("first")
    long = pages.where((F.col("size") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
    groups = staged(long.groupBy("digest").agg(first, F.count("*").alias("copies")).where("copies > 1"), "shared-payloads")
    later = join_groups(long, groups, "digest", "copies").where("page_id > first.page_id")
    return later.select("capture", F.col("first.page_id").alias("refers_to"), F.col("first.url").alias("refers_to_url")).distinct()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, refers_to_url: str | None, date: str) -> bytes:
    """One record, compressed. A revisit keeps the response's headers and digest but not its content."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    named = hashlib.sha256(f"{page_id} {url} {digest}".encode(errors="replace")).digest()[:16]
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{UUID(bytes=named)}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": refers_to_url,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {_one_line(value)}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode(errors="replace")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _one_line(value: object) -> str:
    return re.sub(r"[%\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%25", value) if isinstance(value, str) else str(value)


def read_record(data: bytes) -> tuple:
    """The fields of ``CAPTURE`` from a compressed record; a revisit has no payload of its own."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise BadCapture(f"damaged record of page {fields.get('Page-ID')}")
    url = fields.get("WARC-Target-URI")
    url = url and re.sub("%(25|[01][0-9A-F]|7F)", lambda m: chr(int(m[1], 16)), url)
    page, first = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return page and int(page), url, kind, first and int(first), size, digest, payload if kind == "response" else None


def write_archive(pages: DataFrame, folder: str, date: str) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record under ``folder``, and the index of captures.

    Null content counts as empty and null URLs sort first. Repeated rows get a record each. Content under 100
    bytes is always stored. An empty table gives an empty index.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("long")
    digested = pages.select(page_id.alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digested = digested.withColumn("capture", F.concat_ws(" ", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), "digest"))
    sizes = staged(digested.select("page_id", "url", "digest", "capture", F.octet_length("payload").alias("size")), "page-digests")
    later = staged(revisits(sizes), "revisits")
    records = digested.join(later, "capture", "left").withColumn("key", capture_key(F.col("url"), F.col("page_id")))
    ordered = records.select("key", "page_id", "url", "payload", "refers_to", "refers_to_url").sortWithinPartitions("key", "payload")
    captures = staged(ordered.mapInArrow(_record_writer(folder, date), INDEX_LINE), "captures")
    blocks = captures.repartitionByRange("key").sortWithinPartitions("key", "file", "offset")
    blocks.mapInArrow(_block_writer(folder), "part int, first_key string").write.parquet(f"{folder}/parts")


class _PartFile:
    """A file of the running task, moved into place when complete, so a task that runs again replaces it."""

    def __init__(self, folder: str, name: str):
        self.store, self.root = file_system(folder)
        self.number = TaskContext.get().partitionId()
        self.target, self.partial = f"{self.root}/{name.format(self.number)}", f"{self.root}/.{uuid4().hex}.part"
        self.out, self.at = None, 0

    def write(self, data: bytes) -> tuple[int, int]:
        """Offset and length of what was written."""
        if self.out is None:
            self.store.create_dir(self.root, recursive=True)
            self.out = self.store.open_output_stream(self.partial, compression=None)
        self.out.write(data)
        self.at += len(data)
        return self.at - len(data), len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.partial, self.target)


def _record_writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _PartFile(folder, "pages-{:06d}.warc.gz")
        for batch in slices(batches):
            rows = zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to", "refers_to_url")), strict=True)
            places = [out.write(warc_record(*(value.as_py() for value in row), date)) for row in rows]
            offsets, lengths = zip(*places, strict=True)
            numbers = pa.array([out.number] * len(places), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["key"], numbers, pa.array(offsets), pa.array(lengths)], names=["key", "file", "offset", "length"])
        out.close()

    return write


def _block_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, directory = _PartFile(folder, "index-{:06d}.gz"), _PartFile(folder, "index-{:06d}.dir")
        lines: list[str] = []
        entries: list[str] = []

        def pack() -> None:
            offset, length = out.write(gzip.compress("\n".join(lines).encode(), mtime=0))
            entries.append("\t".join((lines[0].split("\t")[0], str(offset), str(length))))
            lines.clear()

        for batch in slices(batches):
            for values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lines.append("\t".join(map(str, values)))
                if len(lines) == BLOCK_LINES:
                    pack()
        if lines:
            pack()
        out.close()
        if entries:
            directory.write("\n".join(entries).encode())
            directory.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([out.number], pa.int32()), "first_key": pa.array([entries[0].split("\t")[0]])})

    return write


class CaptureIndex:
    """Finds captures by key. ``parts`` are (first key, number) of the index parts, sorted."""

    def __init__(self, folder: str, parts: list[tuple[bytes, int]]):
        self.store, self.root = file_system(folder)
        self.parts = parts
        self.directory = lru_cache(maxsize=4)(self._directory)
        self.block = lru_cache(maxsize=4)(self._block)

    def _directory(self, part: int) -> list[tuple[bytes, int, int]]:
        with self.store.open_input_file(f"{self.root}/index-{part:06d}.dir") as source:
            lines = source.read().split(b"\n")
        return [(key, int(offset), int(length)) for key, offset, length in (line.split(b"\t") for line in lines)]

    def _block(self, part: int, number: int) -> list[tuple[bytes, int, int, int]]:
        _, offset, length = self.directory(part)[number]
        with self.store.open_input_file(f"{self.root}/index-{part:06d}.gz") as source:
            source.seek(offset)
            lines = gzip.decompress(source.read(length)).split(b"\n")
        return [(key, int(file), int(start), int(size)) for key, file, start, size in (line.split(b"\t") for line in lines)]

    def find(self, key: bytes) -> Iterator[tuple[int, int, int]]:
        """File, offset and length of every capture with this key."""
        at = max(0, bisect_left(self.parts, (key, -1)) - 1)
        for _, part in self.parts[at : at + 2]:
            directory = self.directory(part)
            for number in range(max(0, bisect_left(directory, (key,)) - 1), len(directory)):
                if directory[number][0] > key:
                    break
                block = self.block(part, number)
                for found, *place in block[bisect_left(block, (key,)) :]:
                    if found != key:
                        break
                    yield tuple(place)


def read_captures(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The captures that have one of the keys (column ``key``, see ``capture_key``), a row each; unknown keys give none.

    Keys are sorted first, so that a task needs each block of the index once. The parts' first keys, one for each partition
    that the index was written from, go to every task.
    """
    parts = sorted((row.first_key.encode(), row.part) for row in spark.read.schema("part int, first_key string").parquet(f"{folder}/parts").collect())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, number, source = CaptureIndex(folder, parts), None, None
        names = [field.split()[0] for field in CAPTURE.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        for batch in slices(batches):
            rows = []
            for key in batch["key"].to_pylist():
                for file, offset, length in index.find(key.encode()):
                    if file != number:
                        if source is not None:
                            source.close()
                        number, source = file, index.store.open_input_file(f"{index.root}/pages-{file:06d}.warc.gz")
                    source.seek(offset)
                    rows.append(read_record(source.read(length)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        if source is not None:
            source.close()

    wanted = keys.select("key").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key")
    return wanted.mapInArrow(read, CAPTURE)
