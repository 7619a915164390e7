"""Texts of an Arrow column as numpy arrays: byte buffers, word spans and window fingerprints.

A fingerprint of a run of symbols is a polynomial over 64-bit integers, so that one running sum
yields the fingerprint of every window of any length; a final mixing step spreads its bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0xA24BAED4963EE407
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE_BYTES = 1 << 17
_tables: dict[str, np.ndarray] = {}

#: Bytes that separate words: the space and the control characters from tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[32, 9, 10, 11, 12, 13]] = True

#: Bytes that separate words when punctuation counts as a separator: ASCII without letters and digits.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts in order: fingerprints, byte spans, and where each text's words begin."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept for the next call."""
    if "up" not in _tables or len(_tables["up"]) < n:
        size = max(n, _SLICE_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables[name] = np.multiply.accumulate(table)
    return _tables["up"][:n], _tables["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset where each begins; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]) if texts.num_chunks else pa.array([], pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at - at[0]


def sums(symbols: np.ndarray) -> np.ndarray:
    """Running sums from which ``window`` takes fingerprints."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], out=out[1:])
    return out


def window(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of the symbols from each start up to its end."""
    return mixed((running[ends] - running[starts]) * powers(len(running))[1][starts])


def _cuts(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of texts of about a slice's bytes each; a longer text stands alone."""
    cuts, a = [], 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + _SLICE_BYTES, "right")) - 1)
        cuts.append((a, b))
        a = b
    return cuts


def words(data: np.ndarray, offsets: np.ndarray, blanks: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """Words of each text: longest runs of bytes that ``blanks`` does not mark, A-Z lowered on request."""
    parts, counts = [], []
    for a, b in _cuts(offsets):
        lo, at = offsets[a], offsets[a : b + 1] - offsets[a]
        raw = data[lo : offsets[b]]
        raw = _LOWER[raw] if lower else raw
        inside = ~blanks[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[at] = True
        begin = inside & edge[:-1]
        begin[1:] |= inside[1:] & ~inside[:-1]
        end = inside & edge[1:]
        end[:-1] |= inside[:-1] & ~inside[1:]
        s, e = np.flatnonzero(begin), np.flatnonzero(end) + 1
        parts.append((window(sums(raw.astype(np.uint64) + np.uint64(1)), s, e), s + lo, e + lo))
        counts.append(np.diff(np.searchsorted(s, at)))
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return Words(*(np.concatenate(x) for x in zip(*parts, strict=True)), first)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word or window, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def grams(codes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of n symbols within one text, and the index where each begins."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(codes))
    starts = np.flatnonzero(left >= n)
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _SLICE_BYTES):
        s = starts[a : a + _SLICE_BYTES]
        lo, hi = int(s[0]), int(s[-1]) + n
        out[a : a + len(s)] = window(sums(codes[lo:hi]), s - lo, s - lo + n)
    return out, starts


def by_bytes(batches: Iterable[pa.RecordBatch], column: int, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose texts hold about ``limit`` bytes; a longer text stands alone."""
    for b in batches:
        size = pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        end, at = np.cumsum(size), 0
        while at < len(b):
            before = int(end[at - 1]) if at else 0
            n = max(1, int(np.searchsorted(end, before + limit, "right")) - at)
            yield b.slice(at, n)
            at += n
