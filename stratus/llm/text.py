"""Helpers shared by the text operators: folds, word hashes over Arrow text, bounded slices.

A word is a maximal run of bytes other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``). Words are hashed straight from the Arrow text buffer with numpy: a
polynomial hash modulo 2**64, scrambled, so no Python object is made per word.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_BASE, _BYTE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_PIECE, _TEXT = 1 << 16, 1 << 20
_WORD_BASE, _WORD_INVERSE = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 2**64)


def fold(key: Column, folds: int) -> Column:
    """The fold a row belongs to: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def word_count(text: Column) -> Column:
    """Number of words in a text; NULL counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int, inverse: int) -> np.ndarray:
    """Rabin-Karp hashes of ascending ranges of ``values``: prefix sums, then one subtraction each.

    Works through pieces that fit the processor's cache, so memory doesn't grow with the text.
    """
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + _PIECE, side="right")))
        piece = values[first : ends[upto - 1]].astype(np.uint64) + np.uint64(1)
        size = max(_PIECE, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _powers(base, size)[: len(piece)], out=sums[1:])
        at, to = starts[done:upto] - first, ends[done:upto] - first
        hashes[done:upto] = (sums[to] - sums[at]) * _powers(inverse, size)[at]
        done = upto
    return scramble(hashes)


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of the windows of ``width`` word hashes that begin at ``starts``."""
    return range_hashes(words, starts, starts + width, _WORD_BASE, _WORD_INVERSE)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of a text column, and where each row's words begin.

    Row ``i`` owns ``hashes[begins[i]:begins[i + 1]]``. NULL and empty texts own none.
    ``lower`` folds A-Z to a-z first. Works through about a megabyte of whole texts at a time, to
    save memory.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)
    hashes, begins, words, row = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0, 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _TEXT, side="right")) - 1)
        found, starts = _hash_words(raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], lower)
        hashes.append(found)
        begins.append(starts[1:] + words)
        words, row = words + len(found), end
    return np.concatenate(hashes), np.concatenate(begins)


def _hash_words(raw: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    if lower:
        raw = _LOWER[raw]
    inside = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(raw), bool), np.ones(len(raw), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    hashes = range_hashes(raw, starts, ends, _BYTE_BASE, _BYTE_INVERSE)
    return hashes, np.searchsorted(starts, offsets)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``most_bytes`` of text, whole rows each."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum(np.asarray(pa.compute.binary_length(texts).fill_null(0), np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def free_memory() -> None:
    """Give memory of arrays that are gone back to the system, where Python's C library can.

    A Python worker serves one task after another and would otherwise keep the most it ever used.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError, TypeError):  # glibc only
        ctypes.CDLL(None).malloc_trim(0)


def pack(values: np.ndarray) -> bytes:
    """The bytes of an integer array, all first bytes first, so that equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The integer array that ``pack`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def pieces(docs: DataFrame, most_bytes: int) -> int:
    """How many pieces of about ``most_bytes`` of text a table has, at least one."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // most_bytes + 1
