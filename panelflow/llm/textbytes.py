"""Words and hashes of whole Arrow text columns, computed on their UTF-8 bytes.

The functions work on all texts of a slice at once, so their cost per word is
a few numpy operations rather than Python calls.  ``offsets`` always has one
entry more than there are texts: text i covers ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


class Texts(NamedTuple):
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def byte_table(excluded: bytes) -> np.ndarray:
    """True for every byte that is not in ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


# ASCII A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words between ASCII white space.
NOT_SPACE = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")


def flat_texts(column: pa.Array) -> Texts:
    """Bytes and offsets of a string column; NULL counts as empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset:]
    if data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64))
    return Texts(np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``max_bytes``; a longer text stands alone, whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = flat_texts(batch.column(column)).offsets[1:]
        first = 0
        while first < batch.num_rows:
            used = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, used + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257))


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in each text."""
    data, offsets = texts
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    filled = offsets[1:] > offsets[:-1]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][filled]] = False
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    lengths = words.ends - words.starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    factors = mix(np.arange(7, 7 + int(lengths.max()))) | np.uint64(1)
    codes = BYTE_CODES[data[place + np.repeat(words.starts, lengths)]]
    return mix(np.add.reduceat(codes * factors[place], first) + lengths.astype(np.uint64))


def windows(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words within a text, and the index of each run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = hashes[:n]
    for k in range(1, length):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n + k])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(text[:n] == text[length - 1:])
    return joined[whole], whole


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text; 0 for an empty one."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, axis=0, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
