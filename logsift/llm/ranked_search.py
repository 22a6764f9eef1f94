"""The documents that match each of many items best, by their shared terms.

Every document is reduced to its bag: how often it holds each term of the
items.  Documents with the same bag and the same length measure get the same
scores, so they form a class that is scored once; its members are then ranked
by id.  Corpora full of copies and short texts have far fewer classes than
documents.

Items are taken in blocks of bounded size, whose terms every task gets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.storage import stored

#: Bytes of item texts whose terms go to every task at once.
BLOCK_BYTES = 16 << 20
#: Bytes of a document that are cut into terms at once.
PART_BYTES = 1 << 20
#: Scores that are held at once: classes times items.
SCORES = 1 << 21

#: How much a document's length counts, in percent, and how soon repeats of a term stop to, in tenths.
LENGTH_PERCENT, SATURATION = 90, 8

# Terms are runs of letters, digits and any characters beyond ASCII.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 0x20 for b in range(128)).lower() + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``.  A score
    is the sum over the item's distinct terms of ``w * ((10**9 * tf) div
    (1000 * tf + 8 * m))``, where tf counts the term in the document, w is
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and m is ``10 + (90 * n *
    N) div L``; N documents hold terms, L in all, n in this one, and df hold
    this term.

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``, a whole number.
    A null or empty text has no terms.  Items that share an ``item_id``, null
    included, are one item with the terms of all.  Documents without a
    ``doc_id`` count in N, L and df, but aren't returned; each row of a
    repeated document is ranked.  Other columns are left out.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    found = [_rank_block(docs, items.where(block == i), k) for i in range(n_blocks)]
    return reduce(DataFrame.unionByName, found)


@dataclass
class Items:
    """The terms of some items: term t occurs in ``holders[first[t]:first[t + 1]]``."""

    terms: dict[bytes, int]
    first: np.ndarray
    holders: np.ndarray
    ids: pa.Array

    @staticmethod
    def of(table: pa.Table) -> Items:
        distinct = table.column("item_id").unique()
        numbers = {x: i for i, x in enumerate(distinct.to_pylist())}
        terms: dict[bytes, int] = {}
        pairs = set()
        for item, text in zip(table.column("item_id").to_pylist(), table.column("text").to_pylist(), strict=True):
            pairs.update((terms.setdefault(t, len(terms)), numbers[item]) for t in terms_of(text))
        both = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return Items(terms, np.searchsorted(both[:, 0], np.arange(len(terms) + 1)), both[:, 1], distinct)


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(Items.of(items.toArrow()))
    bags = stored(_bags(docs, known), "term-bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(known.value.terms), np.int64)
    for term, df in _document_counts(bags, len(weights)).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    measure = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {n_docs}L) div {max(n_terms, 1)}L")
    classes = _classes(bags.where("doc_id is not null and octet_length(bag) > 0").withColumn("m", measure), k)
    best = _score(classes, known, weights, k, items.schema["item_id"].dataType.simpleString())
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _bags(docs: DataFrame, known) -> DataFrame:
    """``doc_id``, its number of terms ``n`` and its ``bag``: pairs of an item term and its count, as 32-bit integers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.terms.get
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text").to_pylist():
                n, found = 0, [np.zeros(0, np.int32)]
                for part in _parts((text or "").encode("utf-8").translate(_TERM_BYTES)):
                    words = part.split()
                    n += len(words)
                    found.append(np.fromiter(map(number, words, repeat(-1)), np.int32, len(words)))
                term, tf = np.unique(np.concatenate(found), return_counts=True)
                inside = term >= 0
                sizes.append(n)
                bags.append(np.column_stack((term[inside], tf[inside])).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n bigint, bag binary")


def _parts(text: bytes) -> Iterator[bytes]:
    """The text in parts of about ``PART_BYTES`` that end at a space."""
    start = 0
    while len(text) - start > PART_BYTES and (cut := text.find(b" ", start + PART_BYTES)) > 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


def _document_counts(bags: DataFrame, n_terms: int) -> DataFrame:
    """``term, df``: in how many documents each item term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(n_terms, np.int64)
        for batch in batches:
            df += np.bincount(_pairs(batch.column("bag"))[1][:, 0], minlength=n_terms)
        term = np.flatnonzero(df)
        yield pa.RecordBatch.from_pydict({"term": pa.array(term, pa.int32()), "df": df[term]})

    return bags.select("bag").mapInArrow(count, "term int, df bigint").groupBy("term").agg(F.sum("df"))


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many pairs each bag of a column has, and the pairs of all."""
    if not len(column):
        return np.zeros(0, np.int64), np.zeros((0, 2), np.int32)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32, len(column) + 1, column.offset * 4)
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.diff(ends) // 8, values.view(np.int32).reshape(-1, 2)


def _classes(bags: DataFrame, k: int) -> DataFrame:
    """Each distinct ``bag`` and ``m``, with the ``k`` smallest ids of its documents.

    Classes meet by hash, and rows of one hash are told apart by their whole
    bags.  Each task leaves out all but its own ``k`` smallest ids of a class
    before they meet, so large classes cost no more than others.
    """
    key = ["hash", "m", "bag"]
    hashed = bags.select(F.xxhash64("bag", "m").alias("hash"), "m", "bag", F.col("doc_id").cast("bigint"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    first = hashed.withColumn("place", place).where(F.col("place") <= k)
    return first.groupBy(*key).agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids")).drop("hash")


def _score(classes: DataFrame, known, weights: np.ndarray, k: int, item_type: str) -> DataFrame:
    """Each task's ``k`` best documents for each item: ``item_id, doc_id, score``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = known.value
        step = max(1, SCORES // max(1, len(items.ids)))
        best = Best.none(len(items.ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                best.add(_scores(part, items, weights), part.column("doc_ids"))
        yield pa.RecordBatch.from_arrays(
            [items.ids.take(pa.array(best.item)), pa.array(best.doc), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return classes.mapInArrow(score, f"item_id {item_type}, doc_id bigint, score bigint")


def _scores(classes: pa.RecordBatch, items: Items, weights: np.ndarray) -> np.ndarray:
    """The score of each class for each item; sums stay far below 2**53, so doubles hold them exactly."""
    sizes, pairs = _pairs(classes.column("bag"))
    term, tf = pairs[:, 0], pairs[:, 1].astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    m = classes.column("m").to_numpy()[row]
    worth = weights[term] * ((10**9 * tf) // (1000 * tf + SATURATION * m))
    scores = np.zeros(len(sizes) * len(items.ids))
    held = items.first[term + 1] - items.first[term]
    ends = np.cumsum(held)
    # A class meets an item once for each shared term; long bags are added in parts.
    start = 0
    while start < len(term):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + SCORES, "right")))
        each = held[start:end]
        at = np.arange(each.sum()) + np.repeat(items.first[term[start:end]] - (ends[start:end] - each - done), each)
        cell = np.repeat(row[start:end] * len(items.ids), each) + items.holders[at]
        scores += np.bincount(cell, np.repeat(worth[start:end], each), len(scores))
        start = end
    return scores.reshape(len(sizes), len(items.ids))


@dataclass
class Best:
    """The ``k`` best documents so far for each item, and the score that the last of them has."""

    k: int
    item: np.ndarray
    doc: np.ndarray
    score: np.ndarray
    least: np.ndarray

    @staticmethod
    def none(n_items: int, k: int) -> Best:
        return Best(k, *(np.zeros(0, np.int64) for _ in range(3)), np.ones(n_items))

    def add(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Let the members of scored classes take part."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        starts = doc_ids.offsets.to_numpy()
        many = np.diff(starts)[row]
        member = np.arange(many.sum()) + np.repeat(starts[row] - np.cumsum(many) + many, many)
        score = np.concatenate((self.score, np.repeat(scores[row, item].astype(np.int64), many)))
        item = np.concatenate((self.item, np.repeat(item, many)))
        doc = np.concatenate((self.doc, doc_ids.values.to_numpy()[member]))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        keep = place < self.k
        last = place == self.k - 1
        self.least[item[last]] = score[last]
        self.item, self.doc, self.score = item[keep], doc[keep], score[keep]
