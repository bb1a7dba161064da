"""Texts as numpy arrays: word boundaries, word hashes and shingles of whole
Arrow batches at once, without a Python string per word.

Words are maximal runs of characters other than the space and U+0009 to
U+000D. Those are single bytes that never occur inside another UTF-8
character, so everything here works on the raw bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once, so that temporary arrays stay in the CPU
# caches. A longer text forms a piece of its own.
PIECE_BYTES = 1 << 20
# Longer words are hashed one by one rather than eight bytes at a time.
LONG_WORD = 64

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xD6E8FEB86659FD93)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    out = values ^ (values >> np.uint64(32))
    out *= _ODD_2
    out ^= out >> np.uint64(29)
    out *= _ODD_1
    out ^= out >> np.uint64(32)
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Sorting beats numpy's own hash table here."""
    ranked = np.sort(values, axis=None)
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    return ranked[fresh]


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, offsets, bytes)``; row ``i`` of a
    piece is ``bytes[offsets[i]:offsets[i + 1]]``. NULL reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers, size = column.buffers(), np.int64 if wide else np.int32
    if len(column) == 0:
        return
    offsets = np.frombuffer(buffers[1], size, len(column) + 1, column.offset * np.dtype(size).itemsize).astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + (((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5))


def find_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the number of words before it."""
    inside = ((data - np.uint8(9)) > 4) & (data != 32)
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))
    length = ends - starts
    out = mix64(length.astype(np.uint64) * _ODD_1)
    left, at, which = length, starts, None
    while len(at):
        block = eight[at]
        short = left < 8
        block[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        if which is None:
            out = mix64(out ^ block)
            which = np.flatnonzero((left > 8) & (length <= LONG_WORD))
            at, left = at[which] + 8, left[which] - 8
        else:
            out[which] = mix64(out[which] ^ block)
            more = left > 8
            which, at, left = which[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def word_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words inside each text, and their
    positions (index of the first word). ``first`` is as from ``find_words``."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = hashes[:n - size + 1].copy()
    for k in range(1, size):
        out *= _ODD_1
        out += hashes[k:n - size + 1 + k]
    whole = np.ones(n, bool)
    for k in range(1, size):
        cut = first[1:] - k
        whole[cut[cut >= first[:-1]]] = False
    at = np.flatnonzero(whole)
    return mix64(out[at]), at


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted 64-bit hashes, and
    their offsets per text. A text with fewer words has its whole sequence as
    its only shingle; one without words has none."""
    values, at = word_windows(hashes, first, size)
    words = np.diff(first)
    few = np.flatnonzero((words > 0) & (words < size))
    if len(few):
        own = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            more = words[few] > k
            own[more] = mix64(own[more] * _ODD_1 + hashes[first[few[more]] + k])
        at = np.concatenate([at, first[few]])
        order = np.argsort(at, kind="stable")
        at, values = at[order], np.concatenate([values, own])[order]
    bounds = np.searchsorted(at, first)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(values)]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return values[fresh], kept[bounds]
