"""How many tokens each text has, without keeping the tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
space before it, a run of digits, of marks or of white space) and then merges
bytes inside each of them.  So a text's number of tokens is the sum of its
pre-tokens' numbers, which are looked up in two tiers: a table of frequent
pre-tokens that every task gets, and each worker's memory of the others it met.
Texts never leave the task that reads them.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path
from unicodedata import category, ucd_3_2_0

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A pre-token is frequent if some task meets it once in so many; the table holds no more than this.
TABLE_SIZE = 1 << 17
#: Distinct pre-tokens that a task counts, or a worker remembers, at once.
REMEMBERED = 1_000_000
#: Characters that are cut into pre-tokens at once; longer texts are handled in parts.
PART = 1 << 20

#: Pre-tokens of byte-level BPE: English endings, words, numbers, marks, white space.
_PRE_TOKEN = re.compile(r"'(?:[sdmt]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]+|_+)+|\s+(?!\S)|\s+")
#: A single space between other characters, where a pre-token always starts.
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LOADED: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is a file of the tokenizers library (``.json``) or of
    sentencepiece (``.model``).  Counts equal those of the library for whole
    texts, without tokens added at their ends.  Texts other than those of a
    byte-level BPE tokenizer are encoded whole.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row for each row of
    ``docs``: repeated rows are counted again, a null text is empty, a null
    ``doc_id`` stays null, and other columns are left out.
    """
    content = Path(tokenizer).read_bytes()
    texts = docs.select("doc_id", "text")
    lengths = texts.sparkSession.sparkContext.broadcast(_frequent_lengths(texts, content))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(content)
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            numbers = counter.count(column.to_pylist(), lengths.value)
            n_bytes = pc.cast(pc.binary_length(column), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(numbers, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _frequent_lengths(texts: DataFrame, content: bytes) -> dict[str, int]:
    """Tokens of each frequent pre-token: at most ``TABLE_SIZE`` of them.

    Every task counts its own pre-tokens and reports only those that make up
    a ``TABLE_SIZE``-th of them, so few rows meet.  Which ones are in the
    table has no effect on any result.
    """
    counter = token_counter(content)
    if not counter.by_pre_token:
        return {}

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for part in parts(text or ""):
                    counts.update(token_counter(content).pre_tokens(part))
                    if len(counts) > REMEMBERED:
                        counts = Counter(dict(counts.most_common(TABLE_SIZE)))
        least = max(2, counts.total() / TABLE_SIZE)
        found = {word: n for word, n in counts.items() if n >= least}
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    totals = texts.select("text").mapInArrow(frequent, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = [r["word"] for r in totals.orderBy(F.col("n").desc(), "word").limit(TABLE_SIZE).collect()]
    return dict(zip(words, counter.lengths(words), strict=True))


def token_counter(content: bytes) -> TokenCounter:
    """The counter for a tokenizer file's content, loaded once a process."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED[key] = TokenCounter(content)
    return _LOADED[key]


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts of about ``size`` characters that end where a pre-token ends."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_SPACE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class _Tier(dict):
    """Known lengths; the words that it lacks count nothing and are noted in ``missing``."""

    def __init__(self, known: dict[str, int]) -> None:
        super().__init__(known)
        self.missing: list[str] = []

    def __missing__(self, word: str) -> int:
        self.missing.append(word)
        return 0


class TokenCounter:
    """Counts tokens with one tokenizer file."""

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.by_pre_token = False
        self._seen: dict[str, int] = {}
        self._frequent: tuple[int, _Tier] = (0, _Tier({}))
        if not content.lstrip().startswith(b"{"):
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=content)
            self.lengths = lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
            return
        from tokenizers import Tokenizer

        encode = Tokenizer.from_str(content.decode("utf-8")).encode_batch_fast
        self.lengths = lambda texts: [len(x.ids) for x in encode(texts, add_special_tokens=False)]
        rules = json.loads(content)
        cut = rules.get("pre_tokenizer") or {}
        self.by_pre_token = (
            rules["model"]["type"] == "BPE" and not rules.get("normalizer") and not rules.get("truncation")
            and not rules.get("padding")
            and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True)) == ("ByteLevel", False, True)
        )
        self.pre_tokens = _PRE_TOKEN.findall
        self._own_strings = [x["content"] for x in rules.get("added_tokens", [])]

    def _is_plain(self, text: str) -> bool:
        """Whether our pre-tokens are the library's: it takes its own strings out first, and may class some characters otherwise."""
        return not any(x in text for x in self._own_strings) and (text.isascii() and text.isprintable() or _doubtful().isdisjoint(text))

    def count(self, texts: list[str], frequent: dict[str, int]) -> list[int]:
        """Tokens of each text, given the lengths of frequent pre-tokens."""
        whole = [i for i, text in enumerate(texts) if not (self.by_pre_token and self._is_plain(text))]
        numbers = [0] * len(texts)
        for i in whole:
            numbers[i] = self.lengths([texts[i]])[0]
        if self._frequent[0] != id(frequent):
            self._frequent = id(frequent), _Tier(frequent)
        first = self._frequent[1]
        rest = {}
        for i in set(range(len(texts))).difference(whole):
            for part in parts(texts[i]):
                numbers[i] += sum(map(first.__getitem__, self.pre_tokens(part)))
            if first.missing:
                rest[i], first.missing = first.missing, []
        self._learn(set(chain.from_iterable(rest.values())))
        for i, words in rest.items():
            numbers[i] += sum(map(self._seen.__getitem__, words))
        return numbers

    def _learn(self, words: set[str]) -> None:
        fresh = [w for w in words if w not in self._seen]
        if len(self._seen) + len(fresh) > REMEMBERED:
            self._seen, fresh = {}, list(words)
        self._seen.update(zip(fresh, self.lengths(fresh), strict=True))


@cache
def _doubtful() -> frozenset[str]:
    """Characters that Python's patterns, or another version of Unicode, take for another kind of character."""
    characters = map(chr, range(0x40000))  # there are no letters, numbers or spaces beyond
    return frozenset(c for c in characters if len({_kind(c), _KINDS.get(category(c)[0]), _KINDS.get(ucd_3_2_0.category(c)[0])}) > 1
                     and c not in "\t\n\v\f\r\x85")


_KINDS = {"L": "letter", "N": "number", "Z": "space"}


def _kind(c: str) -> str | None:
    if c.isspace():
        return "space"
    return "number" if c.isdecimal() else "letter" if c.isalnum() else None
