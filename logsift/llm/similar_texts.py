"""Near-duplicate documents: an exact Jaccard join on sets of word shingles.

The join treats small and large sets differently. A small set has few subsets
that a similar set can share with it in full, so these are enumerated, and two
sets are linked when they meet in one. For a large set an inverted index is
scanned: its lists are keyed by all shingles of one hash range, of which
similar sets must share one in full, so that phrases found in very many
documents make no long lists. ``small_set_bound`` sets the boundary by cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.storage import stored
from logsift.llm.textscan import blocks, groups, mix, shingles_of, words_of

#: Bytes that a key costs in the shuffle, and a shingle in the later check of a candidate.
KEY_BYTES, CHECK_BYTES = 24, 40
#: Documents and shingles of one task that compares sets; larger candidate groups are split.
GROUP_DOCS, GROUP_SHINGLES = 2000, 4_000_000

SETS = "doc_id long, n_shingles long, whole long, subsets array<struct<key:long,size:int,removed:int>>"


def most_differences(total: int, percent: int) -> int:
    """Largest symmetric difference of two similar sets whose sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


def removable(shared: int, percent: int) -> int:
    """Shingles that two similar sets may have besides ``shared`` common ones."""
    return shared * (100 - percent) // percent


@cache
def size_class(size: int) -> tuple[int, int]:
    """Number of a size's class, and the class's largest size. Each class reaches a quarter above its smallest size."""
    number, low = 0, 1
    while True:
        high = max(low, low * 5 // 4)
        if size <= high:
            return number, high
        number, low = number + 1, high + 1


@cache
def range_counts(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """``(class, hash ranges)`` under which a set of this size is listed.

    A set is listed in its own class and in the classes of larger sets that
    may be similar. There are a quarter more ranges than two sets may have
    differences, so that ranges with few shingles can be left out.
    """
    own, last = size_class(size)[0], size_class(size * 100 // percent)[0]
    found, high = [], size_class(size)[1]
    for number in range(own, last + 1):
        found.append((number, (most_differences(2 * high, percent) + 1) * 5 // 4))
        high = size_class(high + 1)[1]
    return tuple(found)


@cache
def small_set_bound(percent: int) -> int:
    """Largest set size for which enumerating subsets costs less than scanning lists."""
    size = 1
    while True:
        subsets = sum(comb(size, r) for r in range(size) if r <= removable(size - r, percent))
        lists = sum(n for _, n in range_counts(size, percent))
        if subsets * KEY_BYTES > lists * KEY_BYTES + size * CHECK_BYTES:
            return size - 1
        size += 1


def range_keys(hashes: np.ndarray, percent: int) -> list[np.ndarray]:
    """A key for the fullest hash ranges of each class, from the sorted hashes in them.

    Each difference between two similar sets spoils one range at most. Every
    set lists one range more than it may have differences, and all others that
    are as full. Of two sets, take the one that stops at fuller ranges: one of
    its ranges is unspoilt, and the other set lists this range too. Ranges
    with one or two shingles, which a common phrase may fill, are thus rarely
    listed.
    """
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
    size, keys = len(hashes), []
    differences = most_differences(size + size * 100 // percent, percent)
    for number, count in range_counts(size, percent):
        edges = np.arange(1, count, dtype=np.uint64) * np.uint64((1 << 64) // count)
        cuts = np.concatenate(([0], np.searchsorted(hashes, edges), [size]))
        full = np.diff(cuts)
        least = np.sort(full)[-min(differences + 1, count)]
        listed = np.flatnonzero(full >= least)
        places = listed.astype(np.uint64) + np.uint64(number << 32)
        keys.append(mix((sums[cuts[listed + 1]] - sums[cuts[listed]]) ^ mix(places)))
    return keys


def subset_keys(hashes: np.ndarray, percent: int) -> list[dict[str, int]]:
    """Every subset that a similar set could share in full: its key, size, and what it leaves out."""
    values = mix(hashes).tolist()
    total, found = sum(values), []
    for removed in range(len(values)):
        if removed > removable(len(values) - removed, percent):
            break
        for left_out in combinations(values, removed):
            key = (total - sum(left_out)) & ((1 << 64) - 1)
            found.append({"key": key - (1 << 64) if key >> 63 else key, "size": len(values) - removed, "removed": removed})
    return found


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's number of distinct shingles, a key of the whole set, and the keys of a small set's subsets."""
    small = small_set_bound(percent)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            sizes, whole, subsets = [], [], []
            for hashes in distinct_shingles(texts, width):
                sizes.append(len(hashes))
                whole.append(mix(np.array([mix(hashes).sum(dtype=np.uint64)]) + np.uint64(len(hashes)))[0].astype(np.int64) if len(hashes) else None)
                subsets.append(subset_keys(hashes, percent) if len(hashes) <= small else [])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(whole, pa.int64()),
                    pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("size", pa.int32()), ("removed", pa.int32())]))),
                ],
                names=["doc_id", "n_shingles", "whole", "subsets"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(make, SETS)


def listed_ranges(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, key`` for every list of the inverted index that holds a document.

    A text has about as many keys as words. They are made from the texts where
    they are needed, so that only the index itself is ever moved.
    """
    listed_from = max((small_set_bound(percent) + 1) * percent // 100, 1)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            keys = [
                np.concatenate(range_keys(hashes, percent)).view(np.int64) if len(hashes) >= listed_from else []
                for hashes in distinct_shingles(texts, width)
            ]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "keys"])

    return docs.select("doc_id", "text").mapInArrow(make, "doc_id long, keys array<long>").select("doc_id", F.explode("keys").alias("key"))


def distinct_shingles(texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = shingles_of(words_of(texts), width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield np.unique(hashes[a:b])


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs without ASCII white space, with A-Z lower-cased. A document's set
    holds its distinct shingles of ``width`` words, or all its words as one if
    it has fewer. Two documents link when the shared part of their sets is at
    least ``percent`` hundredths of the union. A null, empty or blank text has
    an empty set and links with nothing.

    Returns ``doc_id, n_shingles, component_id`` for every document, with the
    smallest ``doc_id`` reachable by links. An empty table gives no rows.
    """
    sets = stored(shingle_sets(docs, width, percent), "shingles")
    same = Window.partitionBy("whole").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    firsts = sets.where("whole is not null").select("doc_id", "n_shingles", "whole").withColumn("first", F.first("doc_id").over(same))
    copies = firsts.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    different = firsts.where("doc_id = first").select("doc_id", "n_shingles")
    small = sets.where(F.size("subsets") > 0).withColumn("first", F.first("doc_id").over(same)).where("doc_id = first")

    # Stored ids are small enough to be sent to the texts, which then stay where they are.
    repeated = stored(copies.select(F.col("a").alias("doc_id")).distinct().join(different, "doc_id", "left_anti"), "repeated-texts")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    index = listed_ranges(texts.join(repeated, "doc_id", "left_anti"), width, percent)
    links = copies.union(_links_by_subset(small, percent)).union(_links_by_range(texts, index, different, width, percent))
    components = connected_components(links)
    return (
        sets.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _links_by_subset(sets: DataFrame, percent: int) -> DataFrame:
    """Link every small set to the one that leaves out least of a subset they share.

    Sets that leave out ``r`` and ``s`` of a common subset are similar if
    ``r + s`` is small enough for its size. Whatever is similar to any set
    with this subset is then similar to the one with the smallest ``r`` too.
    """
    nearest = Window.partitionBy("key", "size").orderBy("removed", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sets.select("doc_id", F.explode("subsets").alias("s")).select("doc_id", "s.*")
        .withColumn("best", F.first(F.struct("removed", "doc_id")).over(nearest))
        .where((F.col("doc_id") != F.col("best.doc_id"))
               & (F.col("removed") + F.col("best.removed") <= F.floor(F.col("size") * (100 - percent) / percent)))
        .select(F.col("doc_id").alias("a"), F.col("best.doc_id").alias("b"))
    )


def _links_by_range(texts: DataFrame, index: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Link large sets that meet in a list of the inverted index and prove similar.

    Sets that meet form candidate groups. Each group's texts are read once
    more and compared in one task, or, for a large group, in one task for each
    pair of its parts.
    """
    in_list = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    meetings = (
        index.withColumn("first", F.first("doc_id").over(in_list))
        .where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    )
    met = connected_components(meetings)
    members = met.union(met.select("component", "component").distinct()).join(
        sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / GROUP_DOCS), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts"))
    members = stored(
        members.join(sizes, "component")
        .select(F.col("node").alias("doc_id"), "component", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part")),
        "candidates",
    )

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            found = pa.array([x.tobytes() for x in distinct_shingles(texts, width)], pa.binary())
            kept = [rows.column(c) for c in ("doc_id", "component", "parts", "part")]
            yield pa.RecordBatch.from_arrays([*kept, found], names=["doc_id", "component", "parts", "part", "hashes"])

    candidates = texts.join(members, "doc_id").select("doc_id", "component", "parts", "part", "text").mapInArrow(
        read_sets, "doc_id long, component long, parts long, part long, hashes binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = candidates.withColumn("other", other).select(
        "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "hashes")
    keys = ["component", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, keys):
            ids = table.column("doc_id").to_numpy()
            group = np.stack([table.column(k).to_numpy() for k in keys])
            starts = np.flatnonzero(np.concatenate(([True], (group[:, 1:] != group[:, :-1]).any(axis=0), [True])))
            hashes, part = table.column("hashes"), table.column("part").to_numpy()
            a, b = [], []
            for i, j in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                sets = [np.frombuffer(hashes[k].as_py(), np.uint64) for k in range(i, j)]
                side = part[i:j] if group[1, i] != group[2, i] else None
                for x, y in similar_pairs(sets, percent, side):
                    a.append(ids[i + x])
                    b.append(ids[i + y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def similar_pairs(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a list, without those between sets already connected.

    With ``side``, only sets of different sides are compared.
    """
    sizes = np.array([len(x) for x in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(places, kind="stable")
    lists, ends = owners[order], np.cumsum(np.bincount(places, minlength=len(values)))
    begins, first = np.concatenate(([0], ends[:-1])), np.concatenate(([0], np.cumsum(sizes)))
    label, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        own = places[first[i] : first[i + 1]]
        low, n = begins[own], ends[own] - begins[own]
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        shared = np.bincount(lists[at], minlength=len(sets))
        near = 100 * shared >= percent * (sizes[i] + sizes - shared)
        near &= label != label[i]
        if side is not None:
            near &= side != side[i]
        for j in np.flatnonzero(near).tolist():
            if label[j] != label[i]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links
