"""Approximate nearest neighbours by cosine, from balanced posting lists.

Vectors are kept in lists around centroids. A vector near the border between
lists is kept in several. Centroids are found by walking a graph that links
each to its nearest ones, and a query reads the lists whose centroids are
nearly as close as the closest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.llm.textscan import groups

#: Centroids are fitted to at most this many vectors, those with the smallest hash of their id.
SAMPLE = 20_000
#: Sampled vectors for each list, at least, and vectors of a list that one task reads; longer lists are split.
LEAST_LIST, LIST_PART = 40, 5000
#: Links of each centroid, and centroids held while walking, at least.
DEGREE, LEAST_BEAM = 24, 32


@dataclass
class CentroidGraph:
    """Unit centroids, and the nearest others of each."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, list_size: int = LEAST_LIST) -> CentroidGraph:
        """Halve the vectors until lists are short, each time along their main direction, then link the centroids.

        Halves are of equal size, which keeps the lists balanced.
        """
        parts, done = [vectors], []
        while parts:
            part = parts.pop()
            if len(part) < 2 * list_size:
                done.append(part.mean(axis=0) if len(part) else np.zeros(vectors.shape[1]))
                continue
            centred = part - part.mean(axis=0)
            direction = centred[np.argmax((centred**2).sum(axis=1))]
            for _ in range(8):
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1.0
            order = np.argsort(centred @ direction, kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        centroids = np.stack(done)
        for _ in range(4 if len(vectors) else 0):
            nearest = (vectors @ unit(centroids).T).argmax(axis=1)
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, vectors)
            centroids = np.where(np.bincount(nearest, minlength=len(centroids))[:, None] > 0, sums, centroids)
        centroids = unit(centroids)
        near = centroids @ centroids.T
        np.fill_diagonal(near, -np.inf)
        degree = min(DEGREE, len(centroids) - 1)
        links = np.argsort(-near, axis=1)[:, :degree]
        # One link to the next centroid closes a ring, so that every centroid can be reached.
        return cls(centroids, np.column_stack([links, np.roll(np.arange(len(centroids)), -1)]))

    def nearest(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` near centroids of each vector, nearest first, with their cosines.

        All vectors walk at once. Each step looks at the links of the best
        centroid not yet looked at, and keeps the best ones found.
        """
        n, beam = len(vectors), min(max(LEAST_BEAM, most), len(self.centroids))
        starts = np.linspace(0, len(self.centroids) - 1, beam).astype(np.int64)
        held = np.tile(starts, (n, 1))
        near = vectors @ self.centroids[starts].T
        seen = np.zeros((n, beam), bool)
        rows = np.arange(n)
        for _ in range(2 * beam):
            open_ = np.where(seen, -np.inf, near)
            best = open_.argmax(axis=1)
            if not np.isfinite(open_[rows, best]).any():
                break
            seen[rows, best] = True
            new = self.links[held[rows, best]]
            close = np.einsum("ij,ikj->ik", vectors, self.centroids[new])
            close[(new[:, :, None] == held[:, None, :]).any(axis=2)] = -np.inf
            twice = np.tril(new[:, :, None] == new[:, None, :], -1).any(axis=2)
            close[twice] = -np.inf
            held, near, seen = np.hstack([held, new]), np.hstack([near, close]), np.hstack([seen, np.zeros(new.shape, bool)])
            top = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            held, near, seen = (np.take_along_axis(x, top, axis=1) for x in (held, near, seen))
        order = np.argsort(-near, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(held, order, axis=1), np.take_along_axis(near, order, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that have a direction, in double precision.

    Null, empty and zero vectors and those with a null or non-finite component
    take no part, nor do vectors whose length isn't the most common one.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size("embedding") == F.lit(length["length"] if length else None))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, copies: int = 4, border: float = 1.15, lists: int = 96, reach: float = 1.6
) -> DataFrame:
    """The ``k`` nearest others of each query vector that the index finds.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``, and queries
    are among the vectors; other columns are ignored. Returns ``query_id,
    rank, vec_id, score`` with the cosine in double precision, nearest first
    and ties to the smaller ``vec_id``; fewer rows if there are fewer others.
    See ``usable_vectors`` for vectors that take no part.

    Every vector is indexed, in up to ``copies`` lists whose centroids are at
    most ``border`` times as far as the nearest. A query reads up to ``lists``
    lists within ``reach`` times that distance. Of equal vectors only the
    ``k + 1`` with the smallest ids can be a result, and the others aren't
    compared; equal queries are searched for once.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    entries = vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1).drop("place")
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow().column("embedding")
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = CentroidGraph.fit(unit(sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1)))

    searched = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    # Each vector walks the graph once; what follows reads the lists it found.
    stored_in = stored(_assigned(entries, graph, copies, border), "vector-lists")
    sizes = stored_in.groupBy("list").agg(F.ceil(F.count("*") / LIST_PART).alias("parts"))
    members = stored_in.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).withColumn("asks", F.lit(False))
    readers = (
        stored(_assigned(searched, graph, lists, reach), "query-lists").join(sizes, "list")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("asks", F.lit(True))
    )
    columns = ["list", "part", "asks", "vec_id", "embedding"]
    found = (
        members.select(columns).union(readers.select(columns)).repartition("list", "part").sortWithinPartitions("list", "part")
        .mapInArrow(_compare(k + 1), "asked long, vec_id long, score double").distinct()
    )
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    # The search ends before the joins below begin, so that none of them waits for cores behind it.
    found = stored(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place"), "found-vectors")
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").join(
        searched.select("embedding", F.col("vec_id").alias("asked")), "embedding").drop("embedding")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        asked.join(found, "asked").where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assigned(vectors: DataFrame, graph: CentroidGraph, most: int, ratio: float) -> DataFrame:
    """Each vector once for every list whose centroid is at most ``ratio`` times as far as the nearest."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                lists, near = graph.nearest(unit(_matrix(batch.column("embedding"))), most)
                far = np.sqrt(np.maximum(2 - 2 * near, 0))
                row, place = np.nonzero((far <= ratio * far[:, :1] + 1e-9) & np.isfinite(near))
                picked = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [picked.column("vec_id"), picked.column("embedding"), pa.array(lists[row, place])], names=["vec_id", "embedding", "list"])

    return vectors.select("vec_id", "embedding").mapInArrow(assign, "vec_id long, embedding array<double>, list long")


def _compare(most: int):
    """For each part of a list, the nearest members of each vector that asks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["list", "part"]):
            keys = np.stack([table.column(c).to_numpy() for c in ("list", "part")])
            edges = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True])))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                part = table.slice(a, b - a).combine_chunks()
                asks, ids = part.column("asks").to_numpy(), part.column("vec_id").to_numpy()
                vectors = _matrix(part.column("embedding").combine_chunks())
                members, own, asking, asked = vectors[~asks], ids[~asks], vectors[asks], ids[asks]
                if len(members):
                    order = np.argsort(own)
                    members, own = members[order], own[order]
                    for start in range(0, len(asked), 256):
                        yield _top(asking[start : start + 256], asked[start : start + 256], members, own, most)

    return compare


def _top(asking: np.ndarray, asked: np.ndarray, members: np.ndarray, ids: np.ndarray, most: int) -> pa.RecordBatch:
    """The best members of each asking vector; equal pairs of vectors get equal scores."""
    near = np.round(unit(asking) @ unit(members).T, 12)
    most = min(most, len(members))
    row, place = np.nonzero(near >= np.partition(near, -most, axis=1)[:, -most, None])
    order = np.lexsort((place, -near[row, place], row))
    row, place = row[order], place[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    row, place = row[kept], place[kept]
    a, b = asking[row], members[place]
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return pa.RecordBatch.from_arrays([pa.array(asked[row]), pa.array(ids[place]), pa.array(score)], names=["asked", "vec_id", "score"])
