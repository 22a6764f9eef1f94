"""Removing long passages that repeat anywhere in a corpus.

A suffix array of all texts shows every repeat, but no single machine holds
one for a large corpus. Here it is built in parts. Of the short strings inside
each window of ``length`` bytes, the one with the smallest hash is the
window's anchor. Equal windows have equal anchors, so all of a repeat's copies
meet in the part of their anchor, and only anchors that occur with different
surroundings need their suffixes sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.llm.textscan import Texts, blocks, groups, mix, prefix_sums, span_hashes, texts_of, window_hashes

#: Bytes of an anchor.
ANCHOR = 40
#: The windows of an anchor with more different surroundings than this are counted instead of sorted.
MOST_KINDS = 20_000
#: Rows whose suffixes are sorted together, at least; their ranks stay in a core's cache.
SORTED_ROWS = 250
#: Bytes of text that are searched or cut together, for the same reason.
SEARCHED_BYTES = 1 << 18

SPAN = "doc_id long, start long, windows int, anchor long, kind long"


def anchored_spans(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: row, first window, number of windows, anchor, hash of the whole run."""
    n, width = len(texts.data), length - ANCHOR + 1
    sums = prefix_sums(texts.data)
    hashes = window_hashes(sums, ANCHOR)
    if len(hashes) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    bits = np.uint64(max(1, n.bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:  # the leftmost smallest hash of each window
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(at)]
    windows = np.flatnonzero(np.arange(len(at)) + length <= texts.offsets[row + 1])
    new = np.ones(len(windows), bool)
    new[1:] = (at[windows[1:]] != at[windows[:-1]]) | (row[windows[1:]] != row[windows[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(windows)))
    start = windows[first]
    whole = mix(span_hashes(sums, start, start + count + length - 1) + count.astype(np.uint64))
    return row[start], start - texts.offsets[row[start]], count, hashes[at[start]].view(np.int64), whole.view(np.int64)


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each position's next ``length`` bytes in alphabetical order; equal strings share a rank.

    Ranks of twice the length come from pairs of ranks. The text counts as
    padded with zero bytes.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    packed = np.zeros(len(data), np.uint64)
    for k in range(8):
        packed = (packed << np.uint64(8)) | padded[k : k + len(data)]
    ranks, done = np.unique(packed, return_inverse=True)[1].astype(np.uint64), 8
    while done < length:
        step = min(done, length - done)
        after = np.concatenate((ranks[step:], np.zeros(min(step, len(ranks)), np.uint64)))
        ranks, done = np.unique((ranks << np.uint64(32)) | after, return_inverse=True)[1].astype(np.uint64), done + step
    return ranks.astype(np.int64)


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the nearest smaller one before it, or -1."""
    values = np.concatenate(([-1], values))
    found = np.maximum(np.arange(len(values)) - 1, 0)
    open_ = np.flatnonzero(values[found] > values)
    while len(open_):
        found[open_] = found[found[open_]]
        open_ = open_[values[found[open_]] > values[open_]]
    return found[1:] - 1


def previous_factors(ranks: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which positions have an equal string at an earlier one, and which at any other.

    ``ranks`` are those of each position's string. In suffix order, the longest
    previous factor of a position is shared with the nearest smaller position
    before or after it, so only these two are looked at.
    """
    order = np.lexsort((positions, ranks))
    place, rank = positions[order], ranks[order]
    before = nearest_smaller(place)
    after = len(place) - 1 - nearest_smaller(place[::-1])[::-1]
    earlier = (before >= 0) & (rank[before] == rank)
    earlier |= (after < len(place)) & (rank[np.minimum(after, len(place) - 1)] == rank)
    equal = rank[1:] == rank[:-1]
    other = np.append(equal, False) | np.insert(equal, 0, False)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return earlier[back], other[back]


def runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true flags begin and end; a run ends with its row, ``flags[offsets[i]:offsets[i + 1]]``."""
    edges = np.zeros(len(flags) + 1, bool)
    edges[offsets] = True
    edges[1:-1] |= flags[1:] != flags[:-1]
    return np.flatnonzero(edges[:-1] & flags), np.flatnonzero(edges[1:] & flags) + 1


def windows_of(spans: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``length`` bytes begins in the spans' data, and the first window of each span."""
    counts = np.diff(spans.offsets) - length + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(first[-1]) + np.repeat(spans.offsets[:-1] - first[:-1], counts), first


def may_repeat(spans: Texts, length: int) -> np.ndarray:
    """Which spans have a window whose hash occurs more than once. No window of the others repeats."""
    at, first = windows_of(spans, length)
    hashes = window_hashes(prefix_sums(spans.data), length)[at]
    _, which, copies = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.logical_or.reduceat(copies[which] > 1, first[:-1])


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Remove passages of ``length`` bytes or more that occur more than once.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    Texts are UTF-8 bytes, and a null text is empty. A byte is removed if it
    lies in a string of ``length`` bytes that also starts elsewhere, in any
    document; with ``keep_first``, only if it also starts earlier, in the order
    of ``doc_id`` and place. Strings are judged on the input.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for every document:
    its bytes, those removed, in how many runs, and the remaining bytes. An
    empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text", SEARCHED_BYTES):
            row, *found = anchored_spans(texts, length)
            start, windows, anchor, kind = found
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(kind)],
                names=["doc_id", "start", "windows", "anchor", "kind"],
            )

    spans = stored(docs.mapInArrow(find_spans, SPAN), "spans")
    kinds = stored(
        spans.repartition("anchor").groupBy("anchor", "kind")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("first"))
        .withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
        .where("kinds > 1 or copies > 1").select("anchor", "kind", "copies", "kinds", "first.*"),
        "kinds",
    )
    alone = kinds.where("kinds = 1").select(
        "anchor", "kind", F.lit(0).alias("low"), F.col("windows").alias("high"), F.lit(False).alias("earlier"))
    compared = _compare_kinds(docs, kinds.where(F.col("kinds").between(2, MOST_KINDS)), length)
    many = kinds.where(F.col("kinds") > MOST_KINDS)
    if not many.isEmpty():
        compared = compared.union(_count_windows(docs, many, length))
    copied = kinds.where("kinds > 1 and copies > 1").select(
        "anchor", "kind", F.lit(0).alias("low"), F.col("windows").alias("high"), F.lit(False).alias("earlier"))
    repeated = alone.union(compared).union(copied)
    if keep_first:
        firsts = kinds.select("anchor", "kind", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start"))
        is_first = (F.col("doc_id") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
        later = spans.join(firsts, ["anchor", "kind"]).where(~is_first).select(
            "doc_id", "start", F.lit(0).alias("low"), F.col("windows").alias("high"))
        matched = repeated.where("earlier").join(firsts, ["anchor", "kind"]).select(
            F.col("first_doc").alias("doc_id"), F.col("first_start").alias("start"), "low", "high")
        cuts = later.union(matched)
    else:
        # Runs with an earlier copy are parts of those with any other.
        cuts = spans.join(repeated.where("not earlier"), ["anchor", "kind"]).select("doc_id", "start", "low", "high")
    cuts = cuts.groupBy("doc_id").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length - 1).alias("high"))).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text", SEARCHED_BYTES):
            found = rows.column("cuts")
            begin = np.repeat(texts.offsets[:-1], found.value_lengths().fill_null(0))
            low, high = (place.to_numpy() for place in found.flatten().flatten())
            edges = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(edges, begin + low, 1)
            np.add.at(edges, begin + high, -1)
            gone = np.cumsum(edges[:-1]) > 0
            before = np.concatenate(([0], np.cumsum(gone)))[texts.offsets]
            n_runs = np.diff(np.searchsorted(runs(gone, texts.offsets)[0], texts.offsets))
            rest = texts.data[~gone].tobytes()
            kept = [rest[a:b] for a, b in pairwise((texts.offsets - before).tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(np.diff(before)), pa.array(n_runs), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return docs.join(cuts, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _with_kinds(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The documents where kinds of span occur first, with these spans."""
    return docs.join(kinds.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "kind")).alias("spans")), "doc_id")


def _kind_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, dict[str, int], bytes]]]:
    """Document, span and bytes of each kind in rows of ``_with_kinds``."""
    for rows, texts in blocks(batches, "text"):
        found = []
        for i, (doc_id, spans) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("spans").to_pylist(), strict=True)):
            text = texts.raw(i)
            found += [(doc_id, s, text[s["start"] : s["start"] + s["windows"] + length - 1]) for s in spans]
        yield found


def _count_windows(docs: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """What ``_compare_kinds`` returns, for anchors with any number of kinds.

    Equal windows are counted by a digest of 16 bytes, combined before they
    are shuffled. Those that repeat are then joined back to their kinds, so
    that no task has to hold all copies of a window.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _kind_texts(batches, length):
            for first in range(0, len(found), 500):
                rows = [
                    (hashlib.blake2b(span[k : k + length], digest_size=16).digest(), doc_id, s["start"] + k, s["anchor"], s["kind"], k)
                    for doc_id, s, span in found[first : first + 500] for k in range(s["windows"])
                ]
                digests, *numbers = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), *(pa.array(c, pa.int64()) for c in numbers)],
                    names=["digest", "doc_id", "start", "anchor", "kind", "at"],
                )

    windows = _with_kinds(docs, kinds).mapInArrow(read, "digest binary, doc_id long, start long, anchor long, kind long, at long")
    # Stored, so that the join can split the copies of one window among tasks.
    repeated = stored(
        windows.groupBy("digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
        .where("copies > 1").select("digest", "first"),
        "windows",
    )
    later = F.struct("doc_id", "start") > F.col("first")
    flags = F.when(later, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    place = F.row_number().over(Window.partitionBy("anchor", "kind", "earlier").orderBy("at"))
    return (
        windows.join(repeated, "digest").select("anchor", "kind", "at", F.explode(flags).alias("earlier"))
        .withColumn("run", F.col("at") - place).groupBy("anchor", "kind", "earlier", "run")
        .agg(F.min("at").cast("int").alias("low"), (F.max("at") + 1).cast("int").alias("high"))
        .select("anchor", "kind", "low", "high", "earlier")
    )


def _compare_kinds(docs: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """Runs of windows in a kind of span that occur in another kind too.

    The text of each kind is taken from its first occurrence. Kinds of one
    anchor go to one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _kind_texts(batches, length):
            columns = list(zip(*((s["anchor"], doc_id, s["start"], s["kind"], span) for doc_id, s, span in found), strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                names=["anchor", "doc_id", "start", "kind", "span"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (batch.slice(i, SORTED_ROWS) for batch in batches for i in range(0, batch.num_rows, SORTED_ROWS))
        for table in groups(few, ["anchor"], SORTED_ROWS):
            table = table.filter(pa.array(may_repeat(texts_of(table.column("span")), length)))
            if not table.num_rows:
                continue
            table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            spans = texts_of(table.column("span"))
            at, first = windows_of(spans, length)
            earlier, other = previous_factors(suffix_ranks(spans.data, length)[at], at)
            anchor, kind = (table.column(c).to_numpy() for c in ("anchor", "kind"))
            for flag, found in ((True, earlier), (False, other)):
                low, high = runs(found, first)
                i = np.searchsorted(first, low, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[i]), pa.array(kind[i]), pa.array((low - first[i]).astype(np.int32)), pa.array((high - first[i]).astype(np.int32)), pa.repeat(flag, len(i))],
                    names=["anchor", "kind", "low", "high", "earlier"],
                )

    return (
        _with_kinds(docs, kinds).mapInArrow(read, "anchor long, doc_id long, start long, kind long, span binary")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, "anchor long, kind long, low int, high int, earlier boolean")
    )
