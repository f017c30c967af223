"""Vectorised word splitting and hashing over Arrow text columns.

Texts stay in Arrow's UTF-8 buffers: words are found with byte tables and hashed
eight bytes at a time, so no Python string is made per word. A batch is described by
``data`` (all bytes) and ``bounds`` (document i is ``data[bounds[i]:bounds[i + 1]]``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)

# Bytes that belong to words. Both definitions only ever split at ASCII bytes, so
# multi-byte characters stay whole.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """The document's id or, where it is null, a hash of its text."""
    return F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(data, bounds)`` of a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer document."""
    for batch in batches:
        if batch.num_rows:
            _, bounds = utf8(batch.column(column))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
                yield batch.slice(at, end - at)
                at = end


def split_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte ranges of all words, and the index of each document's first word.

    ``first`` has one more entry than there are documents, so that document i has the
    words ``first[i]`` to ``first[i + 1] - 1``.
    """
    inside = in_word.take(data)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read in blocks of eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = ends - starts
    hashes = mix((eight[starts] & _MASKS[np.minimum(size, 8)]) + size.astype(np.uint64) * BASE)
    longer, at = np.flatnonzero(size > 8), 8
    while longer.size:
        block = eight[starts[longer] + at] & _MASKS[np.minimum(size[longer] - at, 8)]
        hashes[longer] = mix(hashes[longer] * BASE + block)
        at += 8
        longer = longer[size[longer] > at]
    return hashes


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` words: a polynomial in ``BASE``, modulo 2**64.

    Longer windows are joined from shorter ones, so the cost grows with log(width).
    """
    if len(words) < width:
        return np.zeros(0, np.uint64)
    joined, length = None, 0
    block, span = words, 1

    def join(left, n_left, right, n_right):
        n = len(words) - n_left - n_right + 1
        return left[:n] * np.uint64(pow(int(BASE), n_right, 1 << 64)) + right[n_left : n_left + n]

    while span <= width:
        if width & span:
            joined = block if joined is None else join(joined, length, block, span)
            length += span
        if span * 2 <= width:
            block = join(block, span, block, span)
        span *= 2
    return mix(joined)


def whole_windows(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window that lies in one document, and the document it lies in."""
    words = np.diff(first)
    document = np.repeat(np.arange(len(words)), words)
    starts = np.flatnonzero(document[: max(0, len(document) - width + 1)] == document[width - 1 :])
    return starts, document[starts]


def hashed_words(texts: pa.Array | pa.ChunkedArray, in_word: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text column, and the index of each document's first word."""
    data, bounds = utf8(texts)
    if lower:
        data = LOWER.take(data)
    starts, ends, first = split_words(data, bounds, in_word)
    return hash_words(data, starts, ends), first


def to_planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes by byte position: their leading bytes repeat, so shuffle files shrink."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()
