"""Packing documents into training sequences of one length."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.ranking import ranked
from logsift.llm.storage import stored
from logsift.llm.textscan import blocks, groups
from logsift.llm.tokenizer import encoder, read_tokenizer

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Pieces that lie side by side in one sequence, led by the first one's place in the corpus.
BUNDLE = f"first_doc long, first_start long, size long, pieces array<struct<{PIECE.replace(' ', ':').replace(',:', ', ')}, at:long>>"

#: Lengths are planned in steps of so many tokens.
STEP = 16
#: Documents with fewer tokens are bundled, to so many at most.
SHORT = 256
#: How much more sequences than the least possible the plan may use, before rounding.
GAP = 0.001
#: Bundles that are packed together where sequences follow an order.
RANGE = 16_384


def bundle_pieces(lengths: list[int], sequence: int) -> list[list[tuple[int, int, int]]]:
    """Cut documents of these lengths into ``(document, start, length)``, in bundles that are planned as one.

    A document of ``SHORT`` tokens or more is cut every ``sequence`` tokens,
    and each piece is a bundle. Shorter ones, whose lengths would lose too much
    when rounded up to whole steps, follow each other in a bundle. It ends with
    the first document that fills a step exactly, or else by cutting the one
    that reaches beyond ``SHORT`` tokens, which goes on in the next bundle.
    Only the last bundle may end within a step.
    """
    bundles, short, size = [], [], 0
    least = min(SHORT, sequence)
    for i, length in enumerate(lengths):
        if length >= least:
            bundles += [[(i, start, min(sequence, length - start))] for start in range(0, length, sequence)]
            continue
        taken = min(length, least - size)
        short.append((i, 0, taken))
        size += taken
        if size == least or size % STEP == 0:
            bundles.append(short)
            short, size = [(i, taken, length - taken)] if taken < length else [], length - taken
    return [*bundles, short] if short else bundles


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence: int, order: str | None = None) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of at most ``sequence`` ids.

    Returns a row for each bundle of pieces (``bundle_pieces``): ``first_doc,
    first_start, size, pieces``, and with ``order`` that column of its first
    document as ``ordered``. A null or empty text has one piece that holds only
    ``end_id``.
    """
    content = read_tokenizer(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(content)
        for rows, _ in blocks(batches, "text"):
            found = [np.append(x, end_id).astype("<u4") for x in encode_texts.ids([t or "" for t in rows.column("text").to_pylist()])]
            doc_ids, pieces, firsts = rows.column("doc_id").to_pylist(), [], [0]
            bundles = bundle_pieces([len(x) for x in found], sequence)
            for bundle in bundles:
                at = 0
                for i, start, length in bundle:
                    pieces.append((doc_ids[i], start, length, zlib.crc32(found[i][start : start + length]), len(found[i]), at))
                    at += length
                firsts.append(len(pieces))
            columns = [pa.array(x, pa.int64()) for x in zip(*pieces, strict=True)]
            lead, sizes = pa.array(firsts[:-1]), pa.array([sum(length for _, _, length in b) for b in bundles], pa.int64())
            held = pa.StructArray.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "at"])
            out = {
                "first_doc": columns[0].take(lead), "first_start": columns[1].take(lead), "size": sizes,
                "pieces": pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), held),
            }
            if order:
                out["ordered"] = rows.column("ordered").take(pa.array([b[0][0] for b in bundles]))
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    extra = [F.col(order).cast("long").alias("ordered")] if order else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *extra).mapInArrow(cut, BUNDLE + ", ordered long" * bool(order))


def _single_pieces(packed: DataFrame) -> DataFrame:
    """A row for each piece, from bundles with ``sequence_id`` and ``offset``."""
    return packed.select("sequence_id", "offset", F.explode("pieces").alias("piece")).select(
        *(f"piece.{x}" for x in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")), "sequence_id", (F.col("offset") + F.col("piece.at")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, sequence: int = 2048, order: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence`` tokens with little padding.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row for each piece of a document: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``. Each id of a document, and
    ``end_id`` after them, lies in exactly one piece; the pieces of a sequence
    follow each other without a gap. An empty table gives no rows.

    Short documents are bundled first, and few of them cut, so that whole
    steps are full. Only the histogram of bundle lengths, whose size doesn't depend on the
    corpus, goes to the driver. It plans patterns of lengths that fill a
    sequence (``plan_patterns``), and the pieces of each length, ranked by
    document, then take the patterns' places for that length in turn.

    With ``order``, the name of a whole-number column, sequences follow it:
    each run of ``RANGE`` bundles in that order is planned and packed by itself.
    """
    if order:
        return _pack_in_order(stored(cut_documents(docs, tokenizer, end_id, sequence, order), "pieces"), sequence)
    # Stored, since ranking reads its input twice and encoding is what costs most.
    pieces = stored(cut_documents(docs, tokenizer, end_id, sequence), "pieces").withColumn("steps", F.ceil(F.col("size") / STEP))
    placed = ranked(pieces, "steps", ["first_doc", "first_start"], "rank")
    counts = {int(r.steps): int(r.n) for r in placed.groupBy("steps").agg(F.count("*").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        pattern_places(plan_patterns(counts, -(-sequence // STEP))),
        "steps long, low long, high long, each long, sequence long, place long",
    )
    taken = F.col("rank") - F.col("low")
    in_order = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return _single_pieces(
        placed.join(F.broadcast(places), "steps").where("rank >= low and rank < high")
        .withColumn("sequence_id", F.col("sequence") + F.floor(taken / F.col("each")))
        .withColumn("place", F.col("place") + taken % F.col("each"))
        .withColumn("offset", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    )


def _pack_in_order(pieces: DataFrame, sequence: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["run"]):
            table = table.combine_chunks()
            edges = np.flatnonzero(np.diff(table.column("run").to_numpy(), prepend=-1, append=-1)).tolist()
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                run = table.slice(low, high - low)
                number, offset = pack_run(run.column("size").to_numpy(), sequence)
                run = run.append_column("number", pa.array(number, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))
                yield from run.to_batches()

    in_runs = (
        ranked(pieces.withColumn("whole", F.lit(0)), "whole", ["ordered", "first_doc", "first_start"], "rank")
        .select("size", "pieces", "rank", F.floor(F.col("rank") / RANGE).alias("run"))
    )
    packed = stored(
        in_runs.repartition("run").sortWithinPartitions("run", "rank").mapInArrow(
            pack, f"size long, {BUNDLE[BUNDLE.index('pieces'):]}, rank long, run long, number long, offset long"), "packed")
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = packed.groupBy("run").agg((F.max("number") + 1).alias("n")).select("run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return _single_pieces(packed.join(firsts, "run").withColumn("sequence_id", F.col("first") + F.col("number")))


def pack_run(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; sequences are numbered by their first piece, and hold pieces in order."""
    steps = -(-lengths // STEP)
    number = np.zeros(len(lengths), np.int64)
    same = {k: np.flatnonzero(steps == k) for k in np.unique(steps).tolist()}
    for k, low, high, each, first, _ in pattern_places(plan_patterns(Counter(steps.tolist()), -(-sequence // STEP))):
        number[same[k][low:high]] = first + np.arange(high - low) // each
    _, first, number = np.unique(number, return_index=True, return_inverse=True)
    number = np.argsort(np.argsort(first))[number]
    by_sequence = np.argsort(number, kind="stable")
    ends = np.cumsum(lengths[by_sequence]) - lengths[by_sequence]
    offset = np.empty_like(ends)
    offset[by_sequence] = ends - ends[np.searchsorted(number[by_sequence], number[by_sequence])]
    return number, offset


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths, and how often to use each, that hold ``counts`` pieces of each length.

    The cutting-stock linear programme is solved by column generation: its
    prices go to a knapsack over one sequence, whose best filling becomes a
    new column, until the total is within ``GAP`` of the bound that the prices
    give. Slightly uneven counts keep the programme from going in circles.
    Uses are rounded down. What is left fits a number of sequences that depends on
    ``capacity`` alone, and is packed largest first, each piece into the
    fullest sequence with room.
    """
    lengths = np.array(sorted(k for k, n in counts.items() if n), np.int64)
    if not len(lengths):
        return []
    demand = np.array([counts[k] for k in lengths], np.int64)
    uneven = demand + np.random.default_rng(0).uniform(0, 1e-3, len(demand))
    columns = np.diag(capacity // lengths).astype(float)
    for turn in range(50 * len(lengths)):
        if turn % 500 == 0:  # afresh, before small errors add up
            inverse = np.linalg.inv(columns)
        prices, uses = inverse.sum(axis=0), np.maximum(inverse @ uneven, 0)
        column = _best_filling(lengths, prices, capacity)
        if uses.sum() <= (1 + GAP) * (prices @ uneven) / max(1.0, prices @ column):
            break
        change = inverse @ column
        ratio = np.full(len(uses), np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        columns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= change[:, None] * row
        inverse[out] = row
    uses = np.floor(np.maximum(np.linalg.solve(columns, demand), 0) + 1e-6).astype(np.int64)
    left = demand - columns.astype(np.int64) @ uses
    while (left < 0).any():  # a column whose use was rounded up to nothing left too few
        uses[int(np.flatnonzero((columns[left < 0] * (uses > 0)).any(axis=0))[0])] -= 1
        left = demand - columns.astype(np.int64) @ uses
    patterns = [
        ({int(k): int(n) for k, n in zip(lengths, column, strict=True) if n}, int(n_uses))
        for column, n_uses in zip(columns.T, uses, strict=True) if n_uses
    ]
    return patterns + _largest_first(lengths, left, capacity)


def _best_filling(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each length fill one sequence for the highest total price."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fit = int(np.searchsorted(lengths, room, "right"))
        best[room] = best[room - 1]
        if fit:
            values = best[room - lengths[:fit]] + prices[:fit]
            top = int(values.argmax())
            if values[top] > best[room] + 1e-12:
                best[room], last[room] = values[top], top
    column, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if last[room] >= 0:
            column[last[room]] += 1
            room -= int(lengths[last[room]])
        else:
            room -= 1
    return column


def _largest_first(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    by_room: dict[int, list[dict[int, int]]] = {}
    for k, n in zip(lengths[::-1].tolist(), left[::-1].tolist(), strict=True):
        for _ in range(n):
            room = min((r for r, held in by_room.items() if r >= k and held), default=None)
            pattern = by_room[room].pop() if room is not None else {}
            pattern[k] = pattern.get(k, 0) + 1
            by_room.setdefault((capacity if room is None else room) - k, []).append(pattern)
    return [(pattern, 1) for held in by_room.values() for pattern in held]


def pattern_places(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each pattern and length: which ranks it takes, how many a sequence, its first sequence and first place."""
    rows, taken, sequence = [], {}, 0
    for pattern, uses in patterns:
        place = 0
        for steps, each in pattern.items():
            low = taken.get(steps, 0)
            taken[steps] = low + each * uses
            rows.append((steps, low, taken[steps], each, sequence, place))
            place += each
        sequence += uses
    return rows
