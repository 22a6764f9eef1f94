"""Find the working resource that a broken link probably meant.

Two texts are near if at most two single characters have to be inserted,
deleted or replaced to make one the other.  Cut into four parts, a text keeps
at least two parts unchanged by two such edits, each moved by two places at
most.  So near texts share a key made of two parts and their place, and only
texts that share a key are compared.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest distance of near texts, and into how many parts a text is cut: two more than that.
MOST_EDITS = 2
PARTS = MOST_EDITS + 2

PAIRS = list(combinations(range(PARTS), 2))
#: How much longer a near text may be, the two unchanged parts, and how far each has moved, with no more edits than allowed.
MOVES = [
    (longer, i, j, a, b)
    for longer, (i, j), a, b in product(range(-MOST_EDITS, MOST_EDITS + 1), PAIRS, *[range(-MOST_EDITS, MOST_EDITS + 1)] * 2)
    if abs(a) + abs(b - a) + abs(longer - b) <= MOST_EDITS
]


def _edge(length: Column, part: Column) -> Column:
    """Where a part of a text of some length begins, from 0."""
    return F.floor(length * part / PARTS).cast("int")


def _keys(texts: DataFrame, column: str, moves: list[tuple[int, ...]]) -> DataFrame:
    """The rows of ``texts`` with each ``key`` that ``column`` has under some moves, taken for an unmoved text's."""
    named = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(move, "dijab", strict=True)]) for move in moves])
    rows = texts.withColumn("_size", F.length(column)).select("*", F.inline(named)).withColumn("_whole", F.col("_size") - F.col("d"))
    parts = []
    for part, moved in (("i", "a"), ("j", "b")):
        start, end = _edge(F.col("_whole"), F.col(part)), _edge(F.col("_whole"), F.col(part) + 1)
        rows = rows.where((start + F.col(moved) >= 0) & (end + F.col(moved) <= F.col("_size")))
        parts.append(F.substring(F.col(column), start + F.col(moved) + 1, end - start))
    return rows.select(*texts.columns, F.xxhash64("_whole", "i", "j", *parts).alias("key"))


def nearest_texts(texts: DataFrame, others: DataFrame) -> DataFrame:
    """For each of ``texts``, the nearest one of ``others`` at distance 1 or 2.

    ``texts`` has ``request``, and ``others`` has ``suggestion`` and
    ``served``.  Of equally near ones the one with most ``served`` is taken,
    then the smallest.  Returns ``request, suggestion, distance``, without
    those that have none.
    """
    # Spark takes keys for no larger than the texts they come from, and would send all of them to every task.
    pairs = _keys(texts.select("request"), "request", MOVES).hint("merge").join(
        _keys(others.select("suggestion", "served"), "suggestion", [(0, i, j, 0, 0) for i, j in PAIRS]), "key")
    distance = F.levenshtein("request", "suggestion", MOST_EDITS)
    near = pairs.select("request", "suggestion", "served", distance.alias("distance")).where(F.col("distance") > 0)
    best = near.groupBy("request").agg(F.min(F.struct("distance", -F.col("served"), "suggestion")).alias("best"))
    return best.select("request", "best.suggestion", "best.distance")
