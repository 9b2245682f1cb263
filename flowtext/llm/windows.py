"""Vectorised splitting and hashing of texts, shared by operators that compare passages.

Texts are handled as UTF-8 bytes in one buffer per slice of documents. A word is a
run of characters other than the space and the control characters tab to carriage
return. Hashes are polynomials over random byte values modulo 2^64, the same in
every process, so equal words or windows always have equal hashes and different
ones differ but for a chance of about 2^-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_WRAP = 1 << 64
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, _WRAP)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order and low bits look random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


#: Symbols are weighted in blocks of this many, so that tables of powers stay small for any text.
_BLOCK = 1 << 15


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values)


_BASE_POWERS, _INVERSE_POWERS = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text.

    A longer text makes a slice of its own. The memory of vectorised code then depends
    on the slice (or the longest text), not on a session's batch size.
    """
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
        del batch, offsets
        pa.default_memory_pool().release_unused()  # workers live on after a task and would keep it


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins (one more entry at the end).

    NULL counts as an empty text.
    """
    texts = column.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Pieces:
    """Words or lines of several texts: byte ranges, hashes, and the first piece of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows_inside(self, n: int) -> np.ndarray:
        """Whether the ``n`` pieces from each possible window start lie in one text."""
        count = max(len(self.start) - n + 1, 0)
        limit = np.repeat(self.first[1:], np.diff(self.first))[:count]
        return np.arange(count) + n <= limit


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random 64-bit value that stands for each byte in hashes."""
    return _BYTE_VALUES[data]


def range_hashes(symbols: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Hash of each range of symbols: prefix sums of weighted symbols make every range one subtraction.

    With ``values``, each symbol stands for the value at its index.
    """
    sums, total, scale = np.zeros(len(symbols) + 1, np.uint64), np.uint64(0), 1
    for at in range(0, len(symbols), _BLOCK):
        block = symbols[at : at + _BLOCK]
        weighted = (block if values is None else values[block]) * _INVERSE_POWERS[: len(block)] * np.uint64(scale)
        weighted[:1] += total
        np.cumsum(weighted, out=sums[at + 1 : at + 1 + len(block)])
        total, scale = sums[at + len(block)], scale * pow(_INVERSE, _BLOCK, _WRAP) % _WRAP
    blocks = _powers(pow(_BASE, _BLOCK, _WRAP), len(symbols) // _BLOCK + 1)
    weight = _BASE_POWERS[start % _BLOCK] * blocks[start // _BLOCK]
    return mix((sums[end] - sums[start]) * weight + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Pieces:
    """Words of each text; ``lower`` hashes A-Z as a-z."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # a word never runs on into the next text
    cut = edges[inside[edges] & inside[edges + 1]]
    begins[cut] = ends[cut] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = range_hashes(data, start, end, _LOWER_VALUES if lower else _BYTE_VALUES)
    return Pieces(start, end, hashes, np.searchsorted(start, offsets))


def lines(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Lines of each text, split at line feeds (a text without any is one line)."""
    breaks = np.flatnonzero(data == 10)
    start = np.concatenate([offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    last = np.append(text[1:] != text[:-1], True) if len(text) else np.zeros(0, bool)
    end = np.where(last, offsets[text + 1], np.append(start[1:], 0) - 1)
    return Pieces(start, end, range_hashes(data, start, end, _BYTE_VALUES), np.searchsorted(text, np.arange(len(offsets))))


def window_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Polynomial hash of every window of ``n`` symbols, joined from windows of 1, 2, 4, ... symbols."""
    count = len(symbols) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, power, size = np.zeros(count, np.uint64), 0, symbols, 1
    while done < n:
        shift = np.uint64(pow(_BASE, size, _WRAP))
        if n & size:
            total = total * shift + power[done : done + count]
            done += size
        if done < n:
            power = power[:-size] * shift + power[size:]
            size *= 2
    return total


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    count, size = len(values) - width + 1, 1
    if count <= 0:
        return values[:0]
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size : width - size + count])
