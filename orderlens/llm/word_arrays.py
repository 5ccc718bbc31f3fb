"""Words of many texts at once, as numpy arrays over Arrow's string buffers.

Corpus statistics look at every word of every document.  A Python loop over
words costs about a microsecond each; the functions here find and hash the
words of a whole Arrow batch with a few array operations per byte instead.
Words are named by 64-bit hashes, so two different words share a name with a
chance of about one in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Texts are worked on in slices of about this many bytes, which bounds memory; one longer text is a slice of its own."""

_POWER = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))


class Words(NamedTuple):
    """The words of a slice of texts, in text order."""

    hashes: np.ndarray
    """uint64 per word"""
    bounds: np.ndarray
    """Words of text i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray | None = None
    """Where each word starts among the bytes of the slice"""

    ends: np.ndarray | None = None
    """Where it ends"""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each uint64 over all others (a 64-bit finaliser); a bijection."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_table(word_bytes: np.ndarray) -> np.ndarray:
    """Code of each byte inside words, 0 for bytes that separate words; A-Z count as a-z."""
    folded = np.arange(256)
    folded[ord("A") : ord("Z") + 1] += 32
    return np.where(word_bytes[folded], _BYTE_CODES[folded], np.uint64(0))


def _space_separated() -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


def _alphanumeric() -> np.ndarray:
    inside = np.zeros(256, dtype=bool)
    inside[ord("0") : ord("9") + 1] = True
    inside[ord("a") : ord("z") + 1] = True
    inside[0x80:] = True
    return inside


SPACE_SEPARATED = byte_table(_space_separated())
"""Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""

ALPHANUMERIC = byte_table(_alphanumeric())
"""Words are runs of ASCII letters and digits and of any character beyond ASCII."""


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes each."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(last, texts)
        first = min(last, texts)


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Hash every word of the texts in ``data``; ``table`` says which bytes words consist of."""
    size = len(data)
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    codes = table[data]
    inside = codes != 0
    first_bytes = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[first_bytes] = inside[first_bytes]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last_bytes = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last_bytes] = inside[last_bytes]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    # A word is a polynomial in its byte codes: a difference of running sums, moved to position 0.
    powers = np.full(size, _POWER, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    codes *= powers
    np.cumsum(codes, out=codes)
    before = np.where(start > 0, codes[start - 1], np.uint64(0))
    powers.fill(_INVERSE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    hashes = mix((codes[end] - before) * powers[start])
    return Words(hashes, np.searchsorted(start, offsets).astype(np.int64), start, end + 1)


def shingles(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` consecutive words of a text; a shorter text is one run, an empty one none."""
    count = np.diff(words.bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(count)), runs)
    first = words.bounds[text] + np.arange(bounds[-1]) - bounds[text]
    length = np.minimum(count, size)[text]
    hashes = length.astype(np.uint64)
    for k in range(size):
        member = k < length
        hashes[member] = mix(hashes[member] * _POWER + words.hashes[first[member] + k])
    return Words(hashes, bounds)


def distinct(items: Words) -> Words:
    """Each text's hashes in ascending order without repeats."""
    text = np.repeat(np.arange(len(items.bounds) - 1), np.diff(items.bounds))
    hashes = items.hashes.copy()
    for i, j in zip(items.bounds[:-1], items.bounds[1:]):
        hashes[i:j].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Words(hashes[keep], np.concatenate([[0], np.cumsum(keep)])[items.bounds])
