"""Token counts, ranked search and periodic runs against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from logsift.llm import periodic_runs, ranked_search, token_counts
from logsift.llm.queries import best_documents, token_counts_of_documents

# Extra columns have names that the operators use inside.
EXTRA = "doc_id long, text string, n int, bag string, runs int, score int, n_tokens int"


def documents(spark, texts):
    """Numbered texts, the last one twice, and one without an id."""
    rows = list(enumerate(texts))
    rows += [rows[-1], (None, "a word a word")] if rows else []
    return spark.createDataFrame([(*r, 1, "x", 2, 3, 4) for r in rows], EXTRA)


# ---------------------------------------------------------------- token counts

@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def tokenizer(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{os.environ['TOKENIZER_DIR']}/{request.param}"


def count_whole(tokenizer, texts):
    if tokenizer.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return [len(x) for x in SentencePieceProcessor(model_file=tokenizer).encode(texts)]
    from tokenizers import Tokenizer

    return [len(x.ids) for x in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]


def mixed_texts(n):
    pick = random.Random(5)
    parts = ["a", "Bé", " ", "  ", "\n", "\n\n", "'s", "'ve", "'", ".", "_", "__x", "x2", "don't", "\t", "\r\n", "×", "日本", "\xa0", "½", "²",
             "\x1c", "\x85", " ", "Ж", "٣", "अ", "ि", "\U0001f600", "\U0001e900", "<|endoftext|>", " the", " of", " words", "12345"]
    return ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(n)]


def test_token_counts_are_those_of_whole_texts(spark, tokenizer):
    texts = [None, "", "word " * 3000, *mixed_texts(3000)]
    docs = documents(spark, texts)
    rows = docs.collect()
    want = count_whole(tokenizer, [r.text or "" for r in rows])
    got = token_counts.count_tokens(docs, tokenizer, limit=20)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert Counter(map(tuple, got.collect())) == Counter(
        (r.doc_id, len((r.text or "").encode()), n, n > 20) for r, n in zip(rows, want, strict=True))


def test_token_counts_do_not_depend_on_what_is_remembered(monkeypatch, tokenizer):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    monkeypatch.setattr(token_counts, "_LOADED", {})
    monkeypatch.setattr(token_counts.parts, "__defaults__", (5,))
    with open(tokenizer, "rb") as file:
        counter = token_counts.token_counter(file.read())
    texts = mixed_texts(2000)
    frequent = {" the": counter.lengths([" the"])[0]}
    got = [n for i in range(0, 2000, 50) for n in counter.count(texts[i : i + 50], frequent)]
    assert got == count_whole(tokenizer, texts)


def test_token_counts_of_no_documents(spark, tokenizer):
    assert token_counts.count_tokens(documents(spark, []), tokenizer).collect() == []


def test_token_counts_of_the_table(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = count_whole(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", [r.text or "" for r in rows])
    got = {r.doc_id: (r.n_tokens, r.over_limit) for r in token_counts_of_documents(spark, sf0001).collect()}
    assert got == {r.doc_id: (n, n > 512) for r, n in zip(rows, want, strict=True)}


# ---------------------------------------------------------------- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k=10):
    """Scores of all pairs, by the formula."""
    bags = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    found = set()
    for item, terms in wanted.items():
        scores = []
        for doc_id, bag in bags:
            m = 100 - 90 + (90 * bag.total() * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * bag[t]) // (1000 * bag[t] + 8 * m))
                        for t in terms if bag[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found.update((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))
    return found


@pytest.mark.parametrize("block", [16 << 20, 40])
def test_ranking_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    pick = random.Random(8)
    words = [f"{x}{i}" for i in range(12) for x in ("W", "é", "ÀB", "9")]
    texts = [None, "", " .,;", "w1 " * 50]
    for _ in range(60):
        text = "".join(pick.choice(words) + pick.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(pick.choice([1, 2, 5, 30])))
        texts += [text] * pick.choice([1, 1, 2, 25])
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 8)))) for i in range(25)]
    items += [(30, None), (31, "nowhere"), (32, "w1"), (32, "w1"), (33, "w2"), (33, "9W3"), (None, "é4 É4")]
    docs = documents(spark, texts)
    got = ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_ranking([(r.doc_id, r.text) for r in docs.collect()], items)


def test_ranking_of_the_tables(spark, sf0001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in best_documents(spark, sf0001).collect()} == plain_ranking(docs, items)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_BYTES", 4)
    parts = list(ranked_search._parts(b"ab cdefgh  i jk"))
    assert len(parts) > 1 and [t for p in parts for t in p.split()] == [b"ab", b"cdefgh", b"i", b"jk"]


def test_ranking_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(documents(spark, []), items).collect() == []
    assert ranked_search.rank_documents(documents(spark, ["a"]), items.where("item_id = 0")).collect() == []


# ---------------------------------------------------------------- periodic runs

def plain_runs(words):
    """Start, length and period of every run, by comparing all words that are a period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and (length := end + period - start) >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_plain_comparison(spark):
    pick = random.Random(3)
    texts = [None, "", " \n ", "a", "la " * 5, "la " * 6, "A a " * 9, "x " * 5000, "né \x0b" * 7 + "né\x85 b"]
    for _ in range(400):
        few = pick.choice([1, 2, 3, 20])
        words = [f"w{pick.randrange(few)}" for _ in range(pick.randint(1, 60))]
        period = pick.randint(1, 9)
        words += (words[-period:] * 12)[: pick.randint(0, 60)] + [f"w{pick.randrange(4)}" for _ in range(pick.randint(0, 8))]
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    got = periodic_runs.collapse_runs(docs)
    assert got.columns == ["doc_id", "n_words", "runs", "collapsed"]
    want = Counter()
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[row.doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in got.collect()) == want


def test_runs_of_no_documents(spark):
    assert periodic_runs.collapse_runs(documents(spark, [])).collect() == []
