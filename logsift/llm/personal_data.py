"""Finding personal data: fixed formats first, then what stands in the same contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.llm.textscan import blocks

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Every number format lies in a run of these characters.
_NUMBERS = re.compile(r"[+0-9][0-9 ().+-]*[0-9]")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens with letters that may identify somebody: codes with digits, and addresses written so that programs miss them.
_CODE = re.compile(r"(?<![\w.@/-])(?=[A-Za-z-]*[0-9])(?=[0-9-]*[A-Za-z])[A-Za-z0-9]+(?:-[A-Za-z0-9]+)*(?![\w@/])")
_SPELT = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[{]at[)\]}] ?[\w-]+(?:(?:\.| ?[(\[{]dot[)\]}] ?)[\w-]+)+", re.I)
#: The two words before an identifier, or one at the start of a line.
_CUE = re.compile(r"(?:\S{1,40}[ \t]+)?\S{1,40}[ \t]*$")

MENTION = "doc_id long, text_hash long, kind string, start int, end int, value string, cue string, slots long"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """Addresses and numbers in a well-known format, as ``(kind, start, end)``."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for m in _IP.finditer(text, *run.span()):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text, *run.span()):
            digits = re.sub("[ -]", "", m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text, *run.span()):
            if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(("phone", *m.span()))
    return found


def open_identifiers(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[None, int, int]]:
    """What else may identify somebody, if its context says so, leftmost first and without overlaps.

    These are numbers of four digits or more that stand alone, codes of
    letters and digits, and spelt-out addresses like "name (at) example.org".
    """
    found = [m.span() for m in _SPELT.finditer(text)] if "at)" in text or "at]" in text or "at}" in text else []
    for m in _NUMBERS.finditer(text):
        start, end = m.span()
        alone = not text[max(0, start - 1) : start].isalnum() and not text[end : end + 1].isalnum()
        if alone and text[start - 1 : start] != "-" and sum(c.isdigit() for c in m.group()) >= 4:
            found.append((start, end))
    found += [m.span() for m in _CODE.finditer(text) if m.end() - m.start() >= 5]
    free, last, fixed = [], 0, sorted((s, e) for _, s, e in taken)
    at = 0
    for start, end in sorted(found, key=lambda x: (x[0], -x[1])):
        while at < len(fixed) and fixed[at][1] <= start:
            at += 1
        if start >= last and not (at < len(fixed) and fixed[at][0] < end):
            free.append((None, start, end))
            last = end
    return free


def mentions(docs: DataFrame) -> DataFrame:
    """Every identifier and possible identifier of each whole text, with its cue.

    The cue is what stands before it. ``slots`` counts where else in the text
    the cue stands, once for each text, so that common phrases prove nothing.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in blocks(batches, "text"):
            out: list[tuple] = []
            for doc_id, text_hash, text in zip(*(rows.column(x).to_pylist() for x in ("doc_id", "text_hash", "text")), strict=True):
                if not text:
                    continue
                found, seen = fixed_formats(text), set()
                for kind, start, end in [*found, *open_identifiers(text, found)]:
                    before = _CUE.search(text[max(0, start - 90) : start])
                    cue = before.group() if before else ""
                    slots = text.count(cue) if cue and cue not in seen else 0
                    seen.add(cue)
                    out.append((doc_id, text_hash, kind, start, end, text[start:end], " ".join(cue.lower().split()), slots))
            columns = list(zip(*out, strict=True)) or [()] * 8
            types = (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "text_hash", "kind", "start", "end", "value", "cue", "slots"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(find, MENTION)


def trusted_cues(found: DataFrame, rounds: int = 4, least_seeds: int = 3, least_trust: float = 0.8) -> DataFrame:
    """``cue, cue_kind``: contexts in which an identifier is personal data.

    Cues and the values they introduce form a graph. Values in a fixed format
    are the first seeds. In each round, a cue is trusted if seeds hold at least
    ``least_trust`` of its places, with ``least_seeds`` different ones; the
    other values behind a trusted cue are then seeds of its kind for the next
    round, and so teach cues behind which no fixed format ever stood.
    """
    edges = stored(
        found.where("cue <> ''").groupBy("cue", "value").agg(F.max("kind").alias("kind"), F.count("*").alias("n"), F.sum("slots").alias("slots")),
        "cues",
    )
    seeds = edges.withColumn("seed", F.col("kind"))
    for step in range(rounds):
        held = F.sum(F.when(F.col("seed").isNotNull(), F.col("n")).otherwise(0)) / F.greatest(F.sum("n"), F.sum("slots"))
        cues = (
            seeds.groupBy("cue").agg(held.alias("trust"), F.count("seed").alias("seeds"), *(F.count_if(F.col("seed") == k).alias(k) for k in KINDS))
            .where((F.col("seeds") >= least_seeds) & (F.col("trust") >= least_trust))
            .select("cue", "trust", F.greatest(*(F.struct(F.col(k).alias("times"), F.lit(k).alias("kind")) for k in KINDS))["kind"].alias("cue_kind"))
        )
        if step + 1 < rounds:
            cues = stored(cues, "trusted-cues")
            learned = (
                edges.where("kind is null").join(cues, "cue").groupBy(F.col("value").alias("known"))
                .agg(F.max(F.struct("trust", "cue_kind"))["cue_kind"].alias("learned"))
            )
            seeds = edges.join(learned, F.col("value") == F.col("known"), "left").withColumn("seed", F.coalesce("kind", "learned"))
    return cues.select("cue", "cue_kind")


def _spans(docs: DataFrame) -> DataFrame:
    """``found_id, found_hash, spans`` for each different text with personal data."""
    found = stored(mentions(docs), "mentions")
    known = found.where("kind is not null").withColumn("fixed", F.lit(True))
    discovered = (
        found.where("kind is null").join(trusted_cues(found), "cue").withColumn("kind", F.col("cue_kind")).withColumn("fixed", F.lit(False))
    )
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("place")
    columns = ["doc_id", "text_hash", "kind", "start", "end", "fixed"]
    return (
        known.select(columns).union(discovered.select(columns)).distinct().groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
        .agg(F.sort_array(F.collect_list(F.struct(place, "start", "end", "kind", "fixed"))).alias("spans"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each document holds personal data.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, spans`` for each row, with an array of ``place, start, end, kind,
    fixed``: the kind's place in ``KINDS``, code points with the end exclusive,
    and whether the format alone tells. Spans of different kinds may overlap.
    The array is sorted, and empty for a null text or one without such data.
    """
    none = F.from_json(F.lit("[]"), "array<struct<place:int,start:int,end:int,kind:string,fixed:boolean>>")
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
        .join(_spans(docs), F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
        .select("doc_id", F.coalesce("spans", none).alias("spans"))
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together, by the kind of the first. A
    column ``n_chars`` is set to the new length. Other columns, and texts
    without personal data, stay as they are. Rows may share a ``doc_id``.
    """
    name = max(docs.columns, key=len) + "_spans"  # longer than any column, so a new one
    spans = _spans(docs).select(F.col("found_id").alias(f"{name}_id"), F.col("found_hash").alias(f"{name}_hash"), F.col("spans").alias(name))
    same = docs["doc_id"].eqNullSafe(F.col(f"{name}_id")) & (F.xxhash64(docs["text"]) == F.col(f"{name}_hash"))
    joined = docs.join(spans, same, "left").drop(f"{name}_id", f"{name}_hash")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in blocks(batches, "text"):
            texts = [
                _replaced(text, found) if text and found else text
                for text, found in zip(rows.column("text").to_pylist(), rows.column(name).to_pylist(), strict=True)
            ]
            rows = rows.drop_columns(name)
            yield rows.set_column(rows.schema.get_field_index("text"), rows.schema.field("text"), pa.array(texts, rows.schema.field("text").type))

    redacted = joined.mapInArrow(replace, docs.schema)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def _replaced(text: str, spans: list[dict]) -> str:
    parts, end = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], s["place"])):
        if s["start"] >= end:
            parts += [text[end : s["start"]], f"<{s['kind'].upper()}>"]
        end = max(end, s["end"])
    return "".join([*parts, text[end:]])
