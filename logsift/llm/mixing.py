"""Interleaving the documents of several sources by target weights."""

from __future__ import annotations

import heapq
from collections import Counter
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.ranking import ranked

#: Slots after which the schedule repeats, at least and at most.
SHORTEST, LONGEST = 1 << 14, 1 << 20


def tempered_weights(docs: DataFrame, power: float = 0.8) -> dict[str | None, float]:
    """A weight for each source: its share of documents to a power below 1.

    Large sources give way to small ones, the more the smaller ``power``. One
    count for each source goes to the driver.
    """
    counts = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    return {source: n**power for source, n in counts.items()}


def exact_shares(weights: dict[str | None, float], longest: int = LONGEST) -> dict[str | None, Fraction]:
    """The weights as exact shares of the mix, which add up to 1.

    A source whose share is below one block in ``longest`` gets that much,
    so that its documents are in the mix at all.
    """
    named = {s: Fraction(w) for s, w in weights.items() if w > 0}
    total, least = sum(named.values()), Fraction(1, max(longest, 2 * len(named)))
    raised = {s for s, w in named.items() if w < least * total}
    rest = sum(w for s, w in named.items() if s not in raised)
    return {s: least if s in raised else w / rest * (1 - least * len(raised)) for s, w in named.items()}


def cycle_length(shares: dict[str | None, Fraction], shortest: int = SHORTEST) -> int:
    """Slots in which every source has a block."""
    return max(shortest, *(-(-x.denominator // x.numerator) for x in shares.values())) if shares else 0


def schedule(shares: dict[str | None, Fraction], cycle: int) -> list[tuple[str | None, int, int]]:
    """``(source, block, slot)`` for one cycle, by earliest deadline first.

    Block k of a source with share w may run from slot ``floor(k / w)`` on and
    must run before slot ``ceil((k + 1) / w)``. One block runs in each slot.
    As the shares sum to 1, every block meets its deadline, and after any
    number of slots each source is less than one block off its exact share.
    """
    slots, names = [], sorted(shares, key=lambda s: (s is not None, s or ""))
    parts = [shares[s].as_integer_ratio() for s in names]
    released: dict[int, list[tuple[int, int, int]]] = {0: [(-(-q // p), i, 0) for i, (p, q) in enumerate(parts)]}
    ready: list[tuple[int, int, int]] = []
    for slot in range(cycle):
        for block in released.pop(slot, ()):
            heapq.heappush(ready, block)
        _, i, k = heapq.heappop(ready)
        slots.append((names[i], k, slot))
        p, q = parts[i]
        following, start = (-(-(k + 2) * q // p), i, k + 1), (k + 1) * q // p
        if start <= slot + 1:
            released.setdefault(slot + 1, []).append(following)
        elif start < cycle:
            released.setdefault(start, []).append(following)
    return slots


def mix_sources(docs: DataFrame, weights: dict[str | None, float], block: int = 8, shortest: int = SHORTEST) -> DataFrame:
    """Give each document a slot, so that sources interleave by their weights.

    ``docs`` needs ``doc_id`` and ``source``; other columns are ignored, and a
    null source is a source like others. Returns both for every row, with
    ``mix_slot``, the place of the document's block of ``block``
    documents in the mix, and ``in_mix``: whether every source still has
    blocks for its slots up to there. Documents with ``in_mix`` hold the
    target weights. After them, the slots of a source that has run out stay
    empty, so that the others go on in proportion to their own weights. A
    source's last block may have fewer documents. Sources without a positive
    weight have a null slot and aren't in the mix.

    The schedule of one cycle is made on the driver. It has ``shortest``
    slots, or as many as give the smallest source a block, and its size doesn't
    depend on the number of documents. In the first cycle each source is
    less than a block off its weight, and each repetition can add as much.
    Documents are ranked within their source in the order of a hash of
    ``doc_id``.
    """
    spark, exact = docs.sparkSession, exact_shares(weights)
    length = cycle_length(exact, shortest)
    planned = schedule(exact, length)
    shares = Counter(source for source, _, _ in planned)
    columns = [pa.array(x) for x in zip(*((s, k, slot, shares[s]) for s, k, slot in planned), strict=True)] or [pa.array([])] * 4
    types = {"slot_source": pa.string(), "cycle_block": pa.int64(), "slot": pa.int64(), "share": pa.int64()}
    slots = spark.createDataFrame(pa.table([c.cast(t) for c, t in zip(columns, types.values(), strict=True)], names=list(types)))
    per_source = spark.createDataFrame(list(shares.items()), "share_source string, share long")
    docs = docs.select("doc_id", "source")
    placed = ranked(docs.withColumn("mix_order", F.xxhash64("doc_id")), "source", ["mix_order", "doc_id"], "mix_rank")
    placed = (
        placed.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("share_source")), "left")
        .withColumn("mix_block", F.floor(F.col("mix_rank") / block))
    )
    in_cycle = F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("mix_block") % F.col("share") == F.col("cycle_block"))
    placed = (
        placed.join(F.broadcast(slots.drop("share")), in_cycle, "left")
        .withColumn("mix_slot", F.floor(F.col("mix_block") / F.col("share")) * length + F.col("slot"))
    )
    end = _first_missing_slot(docs, slots, block, length)
    return (
        placed.crossJoin(F.broadcast(end)).withColumn("in_mix", F.coalesce(F.col("mix_slot") < F.col("end"), F.lit(False)))
        .select("doc_id", "source", "mix_slot", "in_mix")
    )


def _first_missing_slot(docs: DataFrame, slots: DataFrame, block: int, length: int) -> DataFrame:
    """One row: the first slot for which its source has no block left."""
    blocks = docs.groupBy("source").agg(F.ceil(F.count("*") / block).alias("blocks"))
    runs = F.floor(F.coalesce("blocks", F.lit(0)) / F.col("share"))
    left = F.coalesce("blocks", F.lit(0)) % F.col("share")
    turn = runs + F.when(F.col("cycle_block") < left, 1).otherwise(0)
    return (
        slots.join(blocks, F.col("slot_source").eqNullSafe(F.col("source")), "left")
        .agg(F.coalesce(F.min(turn * length + F.col("slot")), F.lit(0)).alias("end"))
    )
