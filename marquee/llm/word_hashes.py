"""Hashes of words and word sequences of many texts at once, by prefix polynomials.

All texts of a batch lie in one array of bytes. With the polynomial of every prefix at hand, the hash
of any stretch is one subtraction and one product, so words, and then sequences of words, are
hashed without a loop over them. Arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd multipliers of the two polynomials: over the bytes of a word, and over the words of a sequence.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: Bytes of text hashed at once; a longer text is taken alone.
TEXT_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """The words of a batch in order: ``data`` has the texts' bytes in lower case."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray


#: Powers of each base made so far; the longest text sets how many.
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        factors = np.full(count + count // 4 + 1, base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that lets every bit depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each stretch ``values[start:end]``, the same wherever the stretch lies."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(base, len(values)), dtype=np.uint64)))
    return (sums[ends] - sums[starts]) * powers(pow(base, -1, 2**64), len(values) + 1)[starts]


def hash_words(texts: pa.Array, blanks: bytes, breaks: bytes = b"") -> Words:
    """The words of all texts, A-Z in lower case; a null text has none.

    ``blanks`` and ``breaks`` separate words. Words have the same ``piece`` if they are of one text
    and no character of ``breaks`` lies between them.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = LOWER[np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    splits = np.zeros(256, bool)
    splits[list(breaks)] = True
    within = ~splits
    within[list(blanks)] = False
    solid = within[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before, after = np.concatenate(([False], solid[:-1])), np.concatenate((solid[1:], [False]))
    starts = np.flatnonzero(solid & (~before | fresh[:-1]))
    ends = np.flatnonzero(solid & (~after | fresh[1:])) + 1
    piece = np.cumsum(splits[data].astype(np.int64) + fresh[:-1])[starts]
    text = np.searchsorted(offsets, starts, side="right") - 1
    hashes = mixed(stretch_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_BASE))
    return Words(data, starts, ends, text, piece, hashes)


def sequence_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each word; the last few words begin none."""
    starts = np.arange(max(len(words.hashes) - size + 1, 0))
    return mixed(stretch_hashes(words.hashes, starts, starts + size, WORD_BASE) + np.uint64(size))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        lengths = batch[column].cast(pa.large_binary()).fill_null(b"")
        sizes = np.cumsum(np.diff(np.frombuffer(lengths.buffers()[1], np.int64, len(lengths) + 1, lengths.offset * 8)))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(int(np.searchsorted(sizes, done + limit, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
