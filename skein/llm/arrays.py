"""Numpy views of text columns: words, lines and their hashes, for whole Arrow columns at once.

A column of texts is one run of UTF-8 bytes with offsets. Working on that run with array
operations costs a few nanoseconds a byte and never builds a Python object per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_LONG_WORD = 64


class Words(NamedTuple):
    """Words of a text column; ``first[r]:first[r + 1]`` are those of row ``r``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offsets in them; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    whole = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = whole.buffers()
    if not len(whole):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offset = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(whole) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offset[0] : offset[-1]], offset - offset[0]


def slices(texts: pa.Array, most_bytes: int) -> list[tuple[int, int]]:
    """Row ranges ``(from, to)`` of at most ``most_bytes`` of text each, or a single longer text."""
    _, offset = text_bytes(texts)
    out, at = [], 0
    while at < len(offset) - 1:
        to = max(at + 1, int(np.searchsorted(offset, offset[at] + most_bytes, "right")) - 1)
        out.append((at, to))
        at = to
    return out


def split_words(data: np.ndarray, offset: np.ndarray) -> Words:
    """Words of each text: runs of bytes other than ASCII white space (as ``bytes.split()``)."""
    solid = ~_SPACE[data]
    full = offset[:-1] < offset[1:]
    begins, lasts = offset[:-1][full], offset[1:][full] - 1
    first_byte, last_byte = solid.copy(), solid.copy()
    first_byte[1:] &= ~solid[:-1]
    first_byte[begins] = solid[begins]
    last_byte[:-1] &= ~solid[1:]
    last_byte[lasts] = solid[lasts]
    start = np.flatnonzero(first_byte)
    return Words(data, start, np.flatnonzero(last_byte) + 1, np.searchsorted(start, offset))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number (zeros after the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words have equal hashes in every task."""
    view, size = eight_bytes(words.data), words.end - words.start
    out = mix(size.astype(np.uint64) ^ mix(view[words.start] & _LOW_BYTES[np.minimum(size, 8)]))
    live = np.flatnonzero(size > 8)
    for done in range(8, _LONG_WORD, 8):
        part = view[words.start[live] + done] & _LOW_BYTES[np.minimum(size[live] - done, 8)]
        out[live] = mix(out[live] * np.uint64(3) ^ part)
        live = live[size[live] > done + 8]
        if not len(live):
            return out
    for k in live:
        out[k] = xxhash.xxh3_64_intdigest(words.data[words.start[k] : words.end[k]].tobytes())
    return out


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive items; position ``i`` stands for items ``i..i+n-1``."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    count = len(hashes) - n + 1
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + count]
    return mix(out)


def run_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions at which a run of ``n`` items starts that stays inside its row."""
    total = int(first[-1])
    inside = np.ones(max(0, total - n + 1), dtype=bool)
    ends = first[1:]
    for back in range(1, n):
        at = ends - back
        at = at[(at >= first[:-1]) & (at < len(inside))]
        inside[at] = False
    return np.flatnonzero(inside)
