"""Token files, packing, mixing and nearest neighbours on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from logsift.llm import mixing, neighbours, packing, token_files
from logsift.llm.tokenizer import Encoder, encoder, read_tokenizer

TEXTS = ["Some words here", None, "", "a  b \n c\td ", " é　x", "word " * 3000, "same", "same", "x <|endoftext|> y"]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def token_ids(tokenizer, end):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    return [[*whole.encode(t or "", add_special_tokens=False).ids, end] for t in TEXTS]


def documents(spark):
    return spark.createDataFrame([(i * 3, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, rank int, ids int")


def test_word_wise_ids_are_those_of_whole_texts(tokenizer):
    from tokenizers import Tokenizer

    pick = random.Random(5)
    parts = ["a", "Bé", " ", "  ", "\n", "\n\n", "'s", "'", ".", "_", "x2", "don't", "\t", "\r\n", "×", "日本", "\xa0", "ɏ", "Ċ", "Ж", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(5000)]
    whole = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder(read_tokenizer(tokenizer)).ids(texts)] == [x.ids for x in whole]


def test_ids_beside_unusual_white_space(tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("logsift.llm.tokenizer.REMEMBERED_BYTES", 20_000)  # so that pieces are forgotten on the way
    pick = random.Random(6)
    parts = ["a", "é", "5", ",", "'re", "…", "Ж", " ", "  ", "\n", "\t ", "\x0b", "\x1c", "\0", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "\u0301", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts[: pick.choice([14, 21])], k=pick.randint(0, 12))) for _ in range(5000)]  # made up for this test
    whole = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    encode = Encoder(read_tokenizer(tokenizer))
    assert [x.tolist() for i in range(0, 5000, 500) for x in encode.ids(texts[i : i + 500])] == [x.ids for x in whole]


def test_known_words_are_not_encoded_again(tokenizer, monkeypatch):
    encode, asked = Encoder(read_tokenizer(tokenizer)), []
    first = encode.ids(["Known words,  in  two texts.\n\n", "Words in two texts"])
    once = encode._encode
    monkeypatch.setattr(encode, "_encode", lambda pieces: asked.extend(pieces) or once(pieces))
    again = encode.ids(["Words in two texts", "Known words,  in  two texts.\n\n", "Known texts, two new"])
    assert [x.tolist() for x in again[:2]] == [x.tolist() for x in first[::-1]]
    assert asked == [" new"]


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    token_files.write_token_files(documents(spark), str(tmp_path / "ids"), tokenizer, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id)
    want = token_ids(tokenizer, 2)
    assert [r.ids for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    digests = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_digests(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect()}
    assert digests == {r.doc_id: (r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows}
    one = token_files.read_token_files(spark, str(tmp_path / "ids")).where("doc_id = 12")
    assert [(r.doc_id, r.start, r.ids) for r in one.collect()] == [tuple(rows[4])]
    scans = [x for x in one._jdf.queryExecution().toString().split("== Physical Plan ==")[1].splitlines() if "FileScan orc" in x]
    assert scans and all("ids:array" not in x or "EqualTo(doc_id,12)" in x for x in scans)


def test_empty_token_files(spark, tokenizer, tmp_path):
    token_files.write_token_files(documents(spark).where("false"), str(tmp_path / "ids"), tokenizer, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


@pytest.mark.parametrize("order", [None, "rank"])
def test_packing_places_every_id_once(spark, tokenizer, monkeypatch, order):
    monkeypatch.setattr(packing, "RANGE", 4)
    ids, sequences, covered = token_ids(tokenizer, 1), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(spark), tokenizer, end_id=1, sequence=2048, order=order).collect():
        own = ids[r.doc_id // 3]
        assert r.doc_tokens == len(own)
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4").tobytes())
        covered[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, total in [(covered[i * 3], len(x)) for i, x in enumerate(ids)] + [(p, None) for p in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == total if total else end <= 2048
    assert packing.pack_documents(documents(spark).where("false"), tokenizer, order=order).count() == 0


@pytest.mark.parametrize("sizes", [(5, 19), (10, 59), (50, 199), (100, 900), (1, 1)])
def test_bundles_hold_every_token_and_round_up_little(sizes):
    pick = random.Random(4)
    lengths = [pick.randint(*sizes) for _ in range(3000)] + [512, 5000]
    bundles, covered = packing.bundle_pieces(lengths, 2048), defaultdict(int)
    for i, start, length in (piece for b in bundles for piece in b):
        assert start == covered[i] and 0 < length <= 2048
        covered[i] += length
    assert [covered[i] for i in range(len(lengths))] == lengths
    full = sum(-(-sum(x[2] for x in b) // packing.STEP) * packing.STEP for b in bundles)
    assert full <= 1.02 * sum(lengths) + packing.STEP


@pytest.mark.parametrize("order", [None, "doc_id"])
def test_short_documents_leave_little_padding(spark, tokenizer, order):
    docs = spark.createDataFrame([(i, "word " * (4 + i * 7 % 14)) for i in range(20_000)], "doc_id long, text string")
    packed = packing.pack_documents(docs, tokenizer, order=order).collect()
    assert sum(r.length for r in packed) >= 0.98 * 2048 * len({r.sequence_id for r in packed})


def test_plan_holds_all_pieces_in_few_sequences():
    pick = random.Random(3)
    for n in (0, 1, 7, 3000):
        counts = Counter(min(64, int(pick.lognormvariate(3, 1)) + 1) for _ in range(n))
        plan, held = packing.plan_patterns(counts, 64), Counter()
        for pattern, uses in plan:
            assert sum(k * m for k, m in pattern.items()) <= 64
            held.update({k: m * uses for k, m in pattern.items()})
        assert held == counts
        assert sum(uses for _, uses in plan) <= 1.02 * sum(k * m for k, m in counts.items()) / 64 + 3


@pytest.mark.parametrize("weights", [
    {"a": 0.6, "b": 0.3, None: 0.07, "c": 0.03, "none": 0}, {"big": 0.997, **{f"s{i}": 0.003 / 5000 * (1 + i % 3) for i in range(5000)}}])
def test_schedule_is_never_a_block_off_the_exact_weights(weights):
    shares = mixing.exact_shares(weights)
    cycle = mixing.cycle_length(shares, 500)
    assert sum(shares.values()) == 1 and all(abs(shares[s] - w / sum(weights.values())) < 0.001 for s, w in weights.items() if w)
    ran, exact = Counter(), {s: float(w) for s, w in shares.items()}
    for source, block, slot in mixing.schedule(shares, cycle):
        assert ran[source] == block and abs(block - slot * exact[source]) < 1 + 1e-6
        ran[source] += 1
        assert abs(ran[source] - (slot + 1) * exact[source]) < 1 + 1e-6
    assert all(abs(ran[s] - cycle * w) < 1 + 1e-6 and ran[s] for s, w in exact.items())


def test_mix_holds_weights_until_a_source_ends(spark):
    rows = [(i, "big" if i % 4 else None, 1) for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, share int"), {"big": 1.0, None: 1.0}, block=4, shortest=10).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(400))
    assert Counter(r.source for r in mixed if r.in_mix) == {"big": 100, None: 100}
    assert set(Counter(r.mix_slot for r in mixed).values()) == {4}
    empty = spark.createDataFrame([], "doc_id long, source string")
    assert mixing.mix_sources(empty, mixing.tempered_weights(empty)).count() == 0


def test_neighbours_of_grouped_vectors(spark):
    make = np.random.default_rng(4)
    vectors = make.normal(size=(40, 16))[make.integers(0, 40, 1500)] + 0.4 * make.normal(size=(1500, 16))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(2000, None, 0), (2050, [0.0] * 16, 0), (2100, [float("nan")] * 16, 0), (2150, [None] * 16, 0), (2200, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = defaultdict(dict)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        got[r.query_id][r.rank] = r.vec_id
    exact = vectors.astype(np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    found = 0
    for q in range(0, 1500, 50):
        near = np.round(exact @ exact[q], 12)
        near[q] = -2
        found += len(set(np.argsort(-near, kind="stable")[:5].tolist()) & set(got[q].values()))
    assert set(got) == set(range(0, 1500, 50)) and found >= 0.9 * 5 * 30
    assert got[100] == {i: 100 + i for i in range(1, 6)}
    assert neighbours.nearest_neighbours(table.where("false"), table).count() == 0


def test_joins_of_found_vectors_begin_after_the_search(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(60)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0"))
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
