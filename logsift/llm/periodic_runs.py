"""Stretches of words that repeat over and over, and texts without the repeats.

A run is a longest stretch in which each word equals the one ``period`` words
before it, at least ``LEAST_POWER`` periods long.  Such a run covers that many
neighbouring points of the grid of all multiples of its period, so these grids
give all candidates: a text of n words has about n log n grid points.

How far a candidate reaches is read from a grammar of the texts made by
recompression: runs of one symbol become blocks, then pairs of neighbours
become new symbols, in turns, until little is left.  Equal stretches get equal
symbols but for their edges, so two places are compared in a few steps on
each level, however long they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.textscan import blocks, mix

#: A run has at least so many periods, and so many words.
LEAST_POWER, LEAST_WORDS = 4, 6

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each whole text, and the text with each run's first period only.

    Words are what ASCII white space separates.  A run has its smallest
    period; runs are sorted by start and period.  ``collapsed`` holds the
    words that no run repeats, joined by one space.

    Returns ``doc_id, n_words, runs, collapsed``, one row for each row of
    ``docs``.  A null or empty text has no words, no runs and an empty
    ``collapsed``; a null ``doc_id`` stays null; other columns are left out.
    A text is handled by one task, in memory in proportion to its length.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            words = [texts.raw(i).split() for i in range(len(texts))]
            sizes = np.array([len(w) for w in words], np.int64)
            symbols = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy()
            doc, start, length, period = find_runs(symbols.astype(np.int64), sizes)
            first = np.searchsorted(doc, np.arange(len(words) + 1))
            for i in np.unique(doc).tolist():
                repeats = np.zeros(len(words[i]) + 1, np.int64)
                mine = slice(first[i], first[i + 1])
                np.add.at(repeats, start[mine] + period[mine], 1)
                np.add.at(repeats, start[mine] + length[mine], -1)
                words[i] = [words[i][at] for at in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            collapsed = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs), collapsed],
                ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")


def find_runs(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of each run of texts of the given sizes, which follow each other in ``symbols``."""
    firsts = np.cumsum(sizes) - sizes
    hit = np.zeros(len(sizes), bool)
    for text, _, _ in _grid_candidates(symbols, firsts, sizes):
        hit[text] = True
    # Only texts with candidates need a grammar.  Marks that occur once keep them apart.
    used = np.flatnonzero(hit)
    sizes, place = sizes[used], np.cumsum(sizes[used] + 1) - sizes[used]
    joined = np.arange(-1, -2 - (sizes + 1).sum(), -1)
    word = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined[np.repeat(place, sizes) + word] = symbols[np.repeat(firsts[used], sizes) + word]
    forth, back, last = Grammar.of(joined), Grammar.of(joined[::-1]), len(joined) - 1
    found = [np.zeros((4, 0), np.int64)]
    covered_to, covered_by = np.zeros(len(joined), np.int64), np.ones(len(joined), np.int64)
    for text, at, period in _grid_candidates(joined, place, sizes):
        # Inside a known run, multiples of its period only give that run again.
        new = (covered_to[at] <= at + (LEAST_POWER - 1) * period) | (period % covered_by[at] != 0)
        text, at, period = text[new], at[new], period[new]
        before = back.common(last - at + 1, last - at - period + 1)
        length = before + period + forth.common(at, at + period)
        runs = np.unique(np.stack((text, at - before, length, period)), axis=1)
        # A stretch that two periods fit has the smaller one.
        runs = runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0))[: runs.shape[1]]]
        _, start, length, period = runs = runs[:, runs[2] >= np.maximum(LEAST_POWER * runs[3], LEAST_WORDS)]
        inside = np.repeat(start, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        covered_to[inside], covered_by[inside] = np.repeat(start + length, length), np.repeat(period, length)
        found.append(runs)
    text, start, length, period = np.concatenate(found, axis=1)
    # Where one run covered only the end of another, a multiple may have come through.
    order = np.lexsort((period, length, start))
    text, start, length, period = (x[order] for x in (text, start, length, period))
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    text, start, length, period = (x[new] for x in (text, start, length, period))
    order = np.lexsort((period, start))
    text, start, length, period = (x[order] for x in (text, start, length, period))
    return used[text], start - place[text], length, period


def _grid_candidates(symbols: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, place and period wherever ``LEAST_POWER`` neighbouring points of a period's grid hold equal words."""
    low = 1
    while (open_texts := np.flatnonzero(sizes >= max(LEAST_POWER * low, LEAST_WORDS))).size:
        # Periods from low up to twice as many: fewer grid points than words.
        many = np.minimum(2 * low - 1, sizes[open_texts] // LEAST_POWER) - low + 1
        text = np.repeat(open_texts, many)
        period = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many) + low
        points = (sizes[text] - 1) // period - LEAST_POWER + 2
        step = np.repeat(period, points)
        at = (np.arange(len(step)) - np.repeat(np.cumsum(points) - points, points)) * step + np.repeat(firsts[text], points)
        text = np.repeat(text, points)
        for k in range(1, LEAST_POWER):
            same = symbols[at] == symbols[at + k * step]
            text, at, step = text[same], at[same], step[same]
        yield text, at, step
        low *= 2


@dataclass
class Level:
    """One step of the grammar: each symbol's parent on the next level, and each parent's first child here."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    in_blocks: bool


@dataclass
class Grammar:
    """A sequence's levels, from its symbols up to the last before one symbol is left."""

    levels: list[Level]

    @staticmethod
    def of(symbols: np.ndarray) -> Grammar:
        """Recompress a sequence; its last symbol must occur once."""
        _, symbols = np.unique(symbols, return_inverse=True)
        levels: list[Level] = []
        names = len(symbols)
        while len(symbols) > 1:
            in_blocks = len(levels) % 2 == 0
            if in_blocks:
                joins = symbols[1:] == symbols[:-1]
            else:
                # Half of all symbols may only begin a pair, the others only end one.
                ends = mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 40)) & np.uint64(1) == 1
                joins = ends[1:] & ~ends[:-1]
            opens = np.concatenate(([True], ~joins))
            first = np.flatnonzero(opens)
            levels.append(Level(symbols, np.cumsum(opens) - 1, first, in_blocks))
            size = np.diff(np.append(first, len(symbols)))
            joined = size > 1
            second = size[joined] if in_blocks else symbols[first[joined] + 1]
            symbols = symbols[first]
            found, name = np.unique(symbols[joined] * (names + 1) + second, return_inverse=True)
            symbols[joined] = names + name
            names += len(found)
        return Grammar(levels)

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols agree from each two different places on."""
        a, b = left.copy(), right.copy()
        going, parted = np.arange(len(a)), []
        for level in self.levels:
            up, stopped = [], []
            while len(going):
                same = level.symbols[a[going]] == level.symbols[b[going]]
                stopped.append(going[~same])
                going = going[same]
                # Where both places begin a parent, go on with the parents.
                whole = (level.first[level.parent[a[going]]] == a[going]) & (level.first[level.parent[b[going]]] == b[going])
                up.append(going[whole])
                going = going[~whole]
                _advance(level, a, b, going)
            going = np.concatenate([going, *up])
            a[going], b[going] = level.parent[a[going]], level.parent[b[going]]
            parted.append(np.concatenate([going[:0], *stopped]))
        # Different places never meet at the top, so all have parted; children tell how far they agree.
        for level, here in zip(reversed(self.levels), reversed(parted), strict=True):
            a[going], b[going] = level.first[a[going]], level.first[b[going]]
            going = moving = np.concatenate((going, here))
            while len(moving := moving[level.symbols[a[moving]] == level.symbols[b[moving]]]):
                _advance(level, a, b, moving)
        return a - left


def _advance(level: Level, a: np.ndarray, b: np.ndarray, which: np.ndarray) -> None:
    """Go past symbols that agree: one, or as many of a block as both have left."""
    if level.in_blocks:
        ends = np.append(level.first[1:], len(level.symbols))
        step = np.minimum(ends[level.parent[a[which]]] - a[which], ends[level.parent[b[which]]] - b[which])
    else:
        step = 1
    a[which] += step
    b[which] += step
