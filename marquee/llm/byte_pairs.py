"""Byte-pair encoding as a tree reduction over pieces of a text, and decoding up the same tree.

Encoded texts form a monoid: ``join`` takes the encodings of two neighbouring texts and
gives the encoding of both together. A text is halved until its parts are short,
each part is encoded, and neighbours are joined up the tree.

Joining leaves most tokens alone. The split pattern of the encoder never matches
across a place where a blank follows a character that is not white space, and
what it matches on one side of such a place doesn't depend on the other side. So
``join`` opens a window around the seam and widens it until both its ends lie at
such a place (or at the end of the text); then the tokens outside can't
change, and only the window is encoded again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.common import slices

#: What the encoder treats as one word: contractions, letters, digits, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A character that no regular expression engine calls white space, before a blank or line break.
STABLE = re.compile(r"\S(?=[ \n])")
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
FIRST_WINDOW = 32


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_lines.splitlines() if line)}


class TreeCodec:
    """Encodes and decodes texts by ranks, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS, leaf_tokens: int = LEAF_TOKENS):
        import tiktoken

        self.words = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars, self.leaf_tokens = leaf_chars, leaf_tokens
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.words.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self.join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text[start:end]`` from those of its parts before and after ``middle``."""
        first, last = self._stable_before(text, start, middle), self._stable_after(text, middle, end)
        keep = len(left) - self._count(reversed(left), text[first:middle])
        skip = self._count(right, text[middle:last])
        left[keep:] = self.words.encode_ordinary(text[first:last])
        left += right[skip:] if skip else right
        return left

    @staticmethod
    def _stable_before(text: str, start: int, middle: int) -> int:
        """The nearest place at or before ``middle`` that no token spans."""
        width = FIRST_WINDOW
        while (low := max(start, middle - width)) > start:
            if places := [m.end() for m in STABLE.finditer(text, low, middle)]:
                return places[-1]
            width *= 2
        return start

    @staticmethod
    def _stable_after(text: str, middle: int, end: int) -> int:
        """The nearest place after ``middle`` that no token spans."""
        found = STABLE.search(text, middle, end)
        return found.end() if found else end

    def _count(self, ids, part: str) -> int:
        """How many of the ids, from their start, make up the bytes of ``part``."""
        size, count = len(part.encode()), 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.token_bytes[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of all ids: each half decoded on its own, then put together."""
        if len(ids) <= self.leaf_tokens:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=1)
def tree_codec(rank_lines: bytes) -> TreeCodec:
    """One codec per worker process, kept from task to task."""
    return TreeCodec(read_ranks(rank_lines))


def _with_codec(df: DataFrame, source: str, rank_lines: bytes, make: Callable, added: dict[str, tuple], keep: bool = True) -> DataFrame:
    """Adds the values that ``make(codec, value of source)`` returns for each row, and leaves ``source`` out unless ``keep``."""
    df = df.drop(*(c for c in added if c != source))
    columns = [c for c in df.columns if keep or c != source]
    schema = T.StructType([*(df.schema[c] for c in columns), *(T.StructField(name, kind) for name, (kind, _) in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(rank_lines)
        for batch in slices(batches):
            made = [make(codec, value.as_py()) for value in batch[source]]
            new = [pa.array([row[k] for row in made], kind) for k, (_, kind) in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *new], names=schema.names)

    return df.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, rank_lines: bytes, text: str = "text") -> DataFrame:
    """Adds ``n_tokens`` and ``ids`` to every row; a null text counts as empty.

    Repeated rows are kept, an empty table stays empty, and input columns
    called like an added one are replaced.
    """

    def make(codec: TreeCodec, value: str | None) -> tuple:
        ids = codec.encode(value or "")
        return len(ids), np.array(ids, np.int32)

    added = {"n_tokens": (T.LongType(), pa.int64()), "ids": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))}
    return _with_codec(docs, text, rank_lines, make, added)


def decode_documents(encoded: DataFrame, rank_lines: bytes, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ids stand for; null ids give null."""

    def make(codec: TreeCodec, value: list[int] | None) -> tuple:
        return (None if value is None else codec.decode(value),)

    return _with_codec(encoded, ids, rank_lines, make, {"decoded": (T.BinaryType(), pa.binary())})


def token_digests(docs: DataFrame, rank_lines: bytes, text: str = "text") -> DataFrame:
    """Replaces the text by the number of its ids and SHA-256 digests of the ids and of what they decode to.

    It encodes and decodes like the two functions above in one pass, without storing
    the ids. ``ids_sha256`` is over the decimal ids joined by commas.
    """

    def make(codec: TreeCodec, value: str | None) -> tuple:
        ids = codec.encode(value or "")
        decimal = ",".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    digest = (T.StringType(), pa.string())
    added = {"n_tokens": (T.LongType(), pa.int64()), "ids_sha256": digest, "decoded_sha256": digest}
    return _with_codec(docs, text, rank_lines, make, added, keep=False)
