"""Whole batches of texts as numpy arrays: bytes, words, shingles.

All functions work on Arrow batches inside Spark tasks. Texts are handled as
UTF-8 bytes, so that one pass of array operations covers many documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; longer texts are handled alone, but whole.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


@dataclass
class Texts:
    """The texts of some rows: ``data[offsets[i]:offsets[i + 1]]`` is row i's."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def texts_of(column: pa.Array) -> Texts:
    """A string or binary column's bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, n + 1, column.offset * 8).copy() if n else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = offsets[0]
    return Texts(whole[first : offsets[-1]], offsets - first)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Rows in runs of about ``size`` bytes of text, with their texts."""
    for batch in batches:
        texts = texts_of(batch.column(column))
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(texts.offsets, texts.offsets[start] + size, "right")) - 1
            end = max(end, start + 1)
            low, high = texts.offsets[start], texts.offsets[end]
            yield batch.slice(start, end - start), Texts(texts.data[low:high], texts.offsets[start : end + 1] - low)
            start = end


@dataclass
class Words:
    """Words of some texts: bounds in bytes, a hash each, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words_of(texts: Texts, lower: bool = True) -> Words:
    """Runs of bytes that are no ASCII white space; A-Z lower-cased for the hash."""
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    sums = prefix_sums(LOWER[data] if lower else data)
    return Words(starts, ends, span_hashes(sums, starts, ends), np.searchsorted(starts, texts.offsets))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix, modulo 2**64."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each start and end, from their prefix sums."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive bytes, from their prefix sums."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[width:] - sums[:-width]) * powers(_INVERSE, n))


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``width`` consecutive words, and where each row's begin.

    A row with fewer words has one shingle of all its words; one without
    words has none.
    """
    counts = np.diff(words.first)
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(sizes)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(first[-1]) - first[row] + words.first[row]
    last = words.first[row + 1]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    for k in range(width):
        part = padded[at + k] * np.uint64(2 * k + 3) + np.uint64(k + 1)
        total = mix(total + np.where(at + k < last, part, np.uint64(0)))
    return total, first


def groups(batches: Iterator[pa.RecordBatch], keys: list[str], least_rows: int = 1) -> Iterator[pa.Table]:
    """Tables of whole groups from batches that are sorted by ``keys``.

    Each table holds all rows of its groups and has ``least_rows`` rows or
    more, but for the last one.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = _last_start(batch, keys)
        if held and not _same(held[-1], -1, batch, 0, keys):
            if rows >= least_rows:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if cut and rows + cut >= least_rows:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _same(a: pa.RecordBatch, i: int, b: pa.RecordBatch, j: int, keys: list[str]) -> bool:
    i += a.num_rows if i < 0 else 0
    return all(a.column(k)[i].as_py() == b.column(k)[j].as_py() for k in keys)


def _last_start(batch: pa.RecordBatch, keys: list[str]) -> int:
    """Where the batch's last group begins."""
    changes = np.zeros(batch.num_rows, bool)
    for k in keys:
        values = batch.column(k).to_numpy(zero_copy_only=False)
        changes[1:] |= values[1:] != values[:-1]
    found = np.flatnonzero(changes)
    return int(found[-1]) if len(found) else 0
