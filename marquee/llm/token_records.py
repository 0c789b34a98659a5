"""Token ids as framed binary records, with a separate offset index.

A shard file is a sequence of records, all numbers little-endian:

    length    unsigned 64-bit, bytes in the payload
    check     unsigned 32-bit, masked CRC-32 of the eight length bytes
    payload   one byte (1 if the document has an id), signed 64-bit document id,
              one byte (2 or 4), then the token ids in so many bytes each
    check     unsigned 32-bit, masked CRC-32 of the payload

The checksum is masked (rotated, plus a constant), because a payload that
itself holds checksums would otherwise weaken the check.

Shards follow each other in ascending document id, and so do the records in a
shard. The offset index is a Parquet table beside them with one row per record
(shard, offset, length, document id, number of ids), so a reader can fetch any
records in any order without scanning the shards.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import BLANKS, file_system, slices

INDEX = "shard int, offset long, length long, doc_id long, n_tokens long"
RECORDS = "shard int, offset long, doc_id long, n_tokens long, ids binary"
#: White space as the tokenizer sees it; Python also counts the separators U+001C to U+001F.
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"]
#: Latin letters and digits, and marks that never share a token with one before them.
LATIN = [c for c in map(chr, range(0x250)) if c.isalnum() and (c.isascii() or c >= "À")]
MARKS = b",.;:!?|*#$%&"
#: Distinct pieces whose ids a task remembers at a time; it bounds memory, not results.
REMEMBERED = 600_000
#: Bytes of text that are cut and looked up together; it bounds memory, not results.
TOGETHER = 4 << 20
HEAD, CHECK, ID = "<Q", "<I", "<BqB"


class BadRecord(ValueError):
    """A record whose length or payload does not match its checksum."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack(HEAD, len(payload))
    return b"".join((head, struct.pack(CHECK, masked_crc(head)), payload, struct.pack(CHECK, masked_crc(payload))))


def read_frame(stream) -> bytes | None:
    """The next payload, or None at the end of the stream."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack(CHECK, head[8:])[0] != masked_crc(head[:8]):
        raise BadRecord("damaged record length")
    size = struct.unpack(HEAD, head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or struct.unpack(CHECK, body[size:])[0] != masked_crc(body[:size]):
        raise BadRecord("damaged record payload")
    return body[:size]


def slices_by_size(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about so many bytes at most, or of one row."""
    for batch in batches:
        yield from slices([batch], 1 + size * batch.num_rows // (batch.nbytes + 1))


def ends_with(characters: list[str]) -> np.ndarray:
    """Whether text may end with one of these characters, by its last two bytes in UTF-8."""
    found = np.zeros((256, 256), bool)
    for code in map(str.encode, characters):
        found[code[-2] if len(code) > 1 else slice(None), code[-1]] = True
    return found


#: Bytes before which a text may be cut: 1 for white space, 2 for marks. CUTS tells, by this
#: number and the two bytes before, whether it is.
KINDS = np.zeros(256, np.uint8)
KINDS[list(BLANKS)], KINDS[list(MARKS)] = 1, 2
CUTS = np.stack([np.zeros((256, 256), bool), ~ends_with(SPACES), ends_with(LATIN)])


def cut_texts(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in order, and the number of pieces before each text and after the last.

    No token spans the place where white space follows another character, or where a mark
    follows a Latin letter or digit. Texts are cut there, so each distinct piece can be
    encoded on its own, once.
    """
    joined = b"".join((b"\0\0", *texts))
    data, bounds = np.frombuffer(joined, np.uint8), np.cumsum([2, *map(len, texts)])
    at = np.flatnonzero(KINDS[data])
    starts = np.zeros(len(data) + 1, bool)
    starts[at[CUTS[KINDS[data[at]], data[at - 2], data[at - 1]]]] = True
    starts[bounds] = True
    offsets = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    return pieces.dictionary_encode(), np.searchsorted(offsets, bounds)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of repeated pieces."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a task for each core; threads of the tokenizer's own would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        #: Bytes of an id, and the array type of so wide unsigned numbers.
        self.width, self.kind = (2, "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else (4, "I")
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text in UTF-8, ``width`` bytes each."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        pieces, bounds = cut_texts(texts)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [k for k, found in enumerate(ids) if found is None]
        encoded = self.tokenizer.encode_batch_fast([distinct[k].decode() for k in new], add_special_tokens=False)
        for k, found in zip(new, encoded, strict=True):
            ids[k] = self.known[distinct[k]] = array(self.kind, found.ids).tobytes()
        in_order = pa.array(ids, pa.large_binary()).take(pieces.indices)
        return pc.binary_join(pa.LargeListArray.from_arrays(bounds, in_order), pa.scalar(b"", pa.large_binary())).to_pylist()


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per worker process, kept from task to task."""
    return PieceEncoder(tokenizer_json)


def write_token_records(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> None:
    """Write every document's token ids under ``folder``: ``shard-*.rec`` files and an ``index`` table.

    ``docs`` needs columns ``doc_id`` and ``text``; others are ignored. A null text
    counts as empty, and every document ends with ``end_id``, so an empty one has that id
    alone. A null ``doc_id`` sorts first and reads back as null. Repeated ids keep one record
    per row, ordered by text. An empty table gives an empty index and no records.

    A task writes its shard under a temporary name and moves it into place, so a
    task that runs again after a lost executor replaces the shard with the same bytes.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encoder, at = TaskContext.get().partitionId(), None, 0
        store, root = file_system(folder)
        part = f"{root}/.{uuid4().hex}.part"
        out = None
        for batch in slices_by_size(batches, TOGETHER):
            if out is None:
                encoder = piece_encoder(tokenizer_json)
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(part)
            rows = []
            encoded = encoder.encode(batch["text"].cast(pa.binary()).to_pylist())
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                head = struct.pack(ID, doc_id is not None, doc_id or 0, encoder.width)
                record = frame(head + ids + end_id.to_bytes(encoder.width, "little"))
                out.write(record)
                rows.append((shard, at, len(record), doc_id, len(ids) // encoder.width + 1))
                at += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.int64()] * 4), strict=True)],
                names=["shard", "offset", "length", "doc_id", "n_tokens"],
            )
        if out is not None:
            out.close()
            store.move(part, f"{root}/shard-{shard:06d}.rec")

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Records as rows (shard, offset, doc_id, n_tokens, ids), ids as unsigned 32-bit numbers.

    ``wanted`` holds rows of the offset index in any order, for a shuffled or partial
    read; without it every record is read. A damaged record fails the read.
    """
    if wanted is None:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        index = spark.read.schema(INDEX).parquet(f"{folder}/index")
        wanted = index.repartition(tasks, "shard").sortWithinPartitions("shard", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        shard, source = None, None
        for batch in slices(batches):
            rows = []
            for number, offset in zip(batch["shard"].to_pylist(), batch["offset"].to_pylist(), strict=True):
                if number != shard:
                    if source is not None:
                        source.close()
                    shard, source = number, store.open_input_file(f"{root}/shard-{number:06d}.rec")
                source.seek(offset)
                payload = read_frame(source)
                if payload is None:
                    raise BadRecord("no record at this offset")
                has_id, doc_id, width = struct.unpack_from(ID, payload)
                ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(ID)).astype("<u4").tobytes()
                rows.append((number, offset, doc_id if has_id else None, len(ids) // 4, ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.int64()] * 3, pa.binary()), strict=True)],
                names=["shard", "offset", "doc_id", "n_tokens", "ids"],
            )
        if source is not None:
            source.close()

    return wanted.select("shard", "offset").mapInArrow(read, RECORDS)


def token_positions(records: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``start``: how many ids all earlier records hold.

    Running sums are taken within each shard and over one total per shard.
    """
    within = Window.partitionBy("shard").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return (
        records.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(bases, "shard")
        .withColumn("start", F.col("start") + F.col("base"))
        .drop("base")
    )
