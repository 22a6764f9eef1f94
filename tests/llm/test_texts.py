"""Text operators against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logsift.llm import page_text, personal_data, quality_model, quality_rules, repeats
from logsift.llm.repeats import remove_repeats
from logsift.llm.similar_texts import similar_documents
from logsift.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns that operators use inside, as extra columns of the input.
EXTRA = "doc_id long, text string, lang string, source string, spans int, n_words int, component int, rank int"


def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, None, 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, EXTRA)


def varied_texts():
    pick = random.Random(7)
    words = [f"w{i}" for i in range(30)]
    texts = [None, "", " \n\t", "One", "one", "a b", "ab " * 900]
    for size in [3, 5, 9, 10, 12, 18, 20, 22, 40, 150] * 3:
        base = [pick.choice(words) for _ in range(size)]
        for _ in range(pick.randint(1, 8)):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2])):
                copy[pick.randrange(size)] = pick.choice(words)
            texts.append(" ".join(copy) if pick.random() < 0.8 else "\n".join(copy).upper())
    return texts


def shingles(text, width):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, width, percent):
    texts = varied_texts()
    sets, root = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts), width, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_documents_store_less_than_the_texts(spark):
    pick = random.Random(3)
    texts = [" ".join(str(pick.randrange(10**6)) for _ in range(400)) for _ in range(1000)]
    folder = Path(shared_dir(spark))
    before = set(folder.rglob("*.parquet"))
    assert similar_documents(documents(spark, [*texts, texts[0]])).where("component_id <> doc_id").count() == 1
    stored = [f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file() and f not in before]
    assert sum(stored) < sum(map(len, texts)) / 4


def without_repeats(texts, keep_first):
    """Bytes removed and digest of the rest, by looking at every window of 200 bytes."""
    raw, seen = [(t or "").encode() for t in texts], {}
    for i, text in enumerate(raw):
        for at in range(len(text) - 199):
            seen.setdefault(text[at : at + 200], []).append((i, at))
    gone = [bytearray(len(t)) for t in raw]
    for places in seen.values():
        for i, at in places[keep_first:] if len(places) > 1 else ():
            gone[i][at : at + 200] = b"\1" * 200
    return {i: (sum(g), hashlib.sha256(bytes(c for c, x in zip(t, g, strict=True) if not x)).hexdigest()) for i, (t, g) in enumerate(zip(raw, gone, strict=True))}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_match_all_windows(spark, keep_first):
    pick = random.Random(3)
    passages = ["".join(pick.choice("abcdé ") for _ in range(n)) for n in (60, 199, 200, 201, 260, 500)]
    texts = [None, "", "x" * 900] + [
        "".join(pick.choice([pick.choice(passages), f"{pick.random()}"]) for _ in range(pick.randint(0, 8))) for _ in range(60)]
    got = remove_repeats(documents(spark, texts), 200, keep_first).withColumn("sha", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_removed, r.sha) for r in got} == without_repeats(texts, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_copies_of_a_passage_never_meet_in_one_group(spark, monkeypatch, keep_first):
    whole_groups = repeats.groups

    def small_groups(batches, keys, least_rows):
        for table in whole_groups(batches, keys, least_rows):
            assert max(Counter(table.column(keys[0]).to_pylist()).values()) <= 20
            yield table

    monkeypatch.setattr(repeats, "groups", small_groups)
    monkeypatch.setattr(repeats, "MOST_KINDS", 20)
    pick = random.Random(8)
    own = ["".join(pick.choices("abcdefgh", k=300)) for _ in range(80)]
    passage = "".join(pick.choices("ijklmnop", k=230))
    texts = [a + passage + b for a, b in zip(own[:40], own[40:], strict=True)] + [f"{passage[:215]}-{passage[9:]}", "x" * 500]
    got = remove_repeats(documents(spark, texts), 200, keep_first).withColumn("sha", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_removed, r.sha) for r in got} == without_repeats(texts, keep_first)


def test_texts_that_share_only_short_phrases_are_not_sorted(spark, monkeypatch):
    def no_ranks(data, length):
        raise AssertionError("no window repeats")

    monkeypatch.setattr(repeats, "suffix_ranks", no_ranks)
    pick = random.Random(4)
    phrase = "".join(pick.choices("abcdefgh", k=150))
    texts = ["".join(pick.choices("ijklmnop", k=300)) + phrase + "".join(pick.choices("ijklmnop", k=300)) for _ in range(40)]
    assert {r.n_removed for r in remove_repeats(documents(spark, texts), 200, keep_first=False).collect()} == {0}


def test_removed_runs_end_with_their_text(spark):
    pick = random.Random(5)
    a, b = ("".join(pick.choices("abcdefgh", k=250)) for _ in range(2))
    texts = [a, a, None, "", f"{a}-{b}", b, "short"]
    got = remove_repeats(documents(spark, texts), 200, keep_first=False).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == {
        0: (250, 250, 1, b""), 1: (250, 250, 1, b""), 2: (0, 0, 0, b""), 3: (0, 0, 0, b""), 4: (501, 500, 2, b"-"), 5: (250, 250, 1, b""), 6: (5, 0, 0, b"short")}


def test_quality_rules_count_as_plain_code(spark):
    texts = [*varied_texts(), "a # b\n a # b\n\n\nc", "é ü ñ " * 9, "|".join("abcdefg") * 4]
    got = quality_rules.judge_quality(documents(spark, texts)).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert len(got) == len(texts)


def test_quality_rules_drop_outliers_of_their_source(spark):
    texts = [" ".join(f"word{i}x{j}" for j in range(40)) for i in range(60)]
    docs = documents(spark, [*texts, " | ".join(texts[0].split()) + " ###***" * 30])
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == set(range(60))


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_a_source_full_of_junk_does_not_set_its_own_limits(spark, share):
    pick = random.Random(6)

    def text(lang, junk):
        words = ["".join(pick.choices("etaoins", k=pick.randint(2, 8) + 4 * (lang == "de"))) for _ in range(60)]
        return " ".join(w + "%%&" * junk for w in words)

    # Each language has a clean source, one with junk, and one that is mostly copies of a text of long words.
    copied = " ".join(f"longerword{i}" for i in range(30))
    rows = [(lang, source, source == "b" and i < 300 * share, source == "c" and i < 250) for lang in ("en", "de") for source in "aaabc" for i in range(300)]
    docs = spark.createDataFrame(
        [(i, copied if copy else text(lang, junk), lang, source) for i, (lang, source, junk, copy) in enumerate(rows)],
        "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert {i for i, (_, _, junk, copy) in enumerate(rows) if not junk and not copy} <= kept
    assert not kept & {i for i, (_, _, junk, _) in enumerate(rows) if junk}


def test_limits_follow_the_language(spark):
    rows = [(lang, "s", 0.0, 0.0, middle + i / 100) for lang, middle in (("en", 4.0), (None, 7.0)) for i in range(100)]
    limits = quality_rules.adaptive_limits(spark.createDataFrame(rows, "lang string, source string, symbol_rate double, dup_line_rate double, word_length double"))
    found = {r.limit_lang: r for r in limits.collect()}
    assert found["en"].least_word_length < 4 < 5 < found["en"].most_word_length < 9 < found[None].most_word_length
    assert found["en"].most_symbol_rate == pytest.approx(0.1)


def test_quality_model_tells_held_out_texts(spark):
    pick = random.Random(5)
    good = [" ".join("".join(pick.choice("etaoins") for _ in range(pick.randint(2, 9))) for _ in range(pick.randint(20, 90))) + "." for _ in range(120)]
    docs = documents(spark, [t if i % 4 else t.replace(" ", " *** ").upper() for i, t in enumerate(good)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(80)] + [(100, None)], "doc_id long, quality int")
    measured = quality_model.measured_documents(docs)
    scores = {r.doc_id: r.score for r in quality_model.score_documents(measured, quality_model.train(measured, labels)).collect()}
    assert len(scores) == 122 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 4 > 0) for i in range(80, 120))


def test_fixed_formats_match_plain_patterns():
    pick = random.Random(1)
    texts = ["".join(pick.choice("0123456789.@+-( )ab") for _ in range(60)) for _ in range(5000)]
    texts += ["a@b.c@d.e", "@abc.de@x.yz", "1.2.3.4.5.6.7.8 4111 1111 1111 1111", "+1 (222) 333-4444"]  # made-up identifiers
    for text in texts:
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert [x for x in sorted(personal_data.fixed_formats(text)) if x[0] != "card"] == sorted(want)
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_contexts_find_more_personal_data(spark):
    # Made-up numbers: staff numbers appear where phone numbers do.
    texts = [f"Hi. Contact number: +1 (222) 333-44{i:02d} thanks" for i in range(20)] + ["Hi. Contact number: 7345566 now", "about 7345567 rows", None]
    redacted = {r.doc_id: r.text for r in personal_data.redact(documents(spark, texts)).collect()}
    assert redacted[0] == "Hi. Contact number: <PHONE> thanks" and redacted[20] == "Hi. Contact number: <PHONE> now"
    assert redacted[21] == texts[21] and redacted[22] is None


def test_discovered_values_teach_further_contexts(spark):
    # Made-up identifiers: codes first stand where phone numbers do, then behind a second and third cue of their own.
    codes = [f"KX-{4000 + 7 * i}" for i in range(30)]
    texts = [f"Hi. Contact number: +1 (222) 333-44{i:02d} thanks" for i in range(60)] + [f"Hi. Contact number: {c} thanks" for c in codes[:12]]
    texts += [f"staff badge {c} here" for c in codes[:14]] + [f"our colleague {c} here" for c in codes[4:16]] + ["about KX-9999 rows", "staff badge (none)"]
    texts += [f"mail me {x}" for x in ["a.b@example.org", "c@example.org", "d@example.org", "e@example.org", "f (at) example.org"]]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        for code in codes[:16]:
            if code in text:
                assert found[i] == [("phone", code)], text
    assert found[texts.index("about KX-9999 rows")] == [] and found[len(texts) - 1] == [("email", "f (at) example.org")]


def test_each_text_of_a_repeated_id_is_redacted_by_itself(spark):
    rows = [(1, "write to a@example.org"), (1, "nothing in this text at all"), (1, None), (None, "b@example.org"), (1, "write to a@example.org")]
    redacted = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.text) for r in redacted) == ["<EMAIL>", "None", "nothing in this text at all", "write to <EMAIL>", "write to <EMAIL>"]


def test_page_text_keeps_the_article(spark):
    page = (
        "<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div>{}<div id=comments><p>First! A long remark by a reader, to be left out.</p></div>"
        "<form>Your name</form><script>var a='<p>x</p>'</script><footer>&copy; us</footer></body></html>"
    )
    body = "<h1>A &amp; B</h1><p>Some  text\nwith <b>bold</b> words, long enough to be a sentence.</p><!-- no --><p>Yes.</p><p>And <i>more<p>to say here, at some length.</p>"
    want = "A & B\nSome text with bold words, long enough to be a sentence.\nYes.\nAnd more\nto say here, at some length."
    pages = [(1, "u", page.format(f"<article>{body}</article>")), (2, "u", page.format(f"<div>{body}</div>")), (3, None, None), (4, "u", ""), (5, "u", "<p")]
    got = {r.page_id: r.text for r in page_text.extract_page_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == want and got[2] == want and got[3] == got[4] == ""


@pytest.mark.parametrize("silent", [
    "<script>for(i=0;i<n;i++){f(i)}</script>", "<SCRIPT>a='<!--';b<c</Script >", "<style>a{content:'<b'}</style>", "<textarea>x<y \"</textarea>",
    "<svg><style>a{b:'<c'}</style><path d='M0'/></svg>", "<noscript><title>1<n</title></noscript>", "<script src='a.js'></script>"])
def test_page_text_goes_on_after_silent_elements(silent):
    page = "<article><p>Words before it, in a sentence.</p>{}<p>Words after it, in a sentence.</p></article><script>g()</script><p>"
    assert page_text.main_text(page.format(silent)) == "Words before it, in a sentence.\nWords after it, in a sentence."


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}</body>", "<body class=search><div>{}</div></body>", "<div class='content no-sidebar'>{}</div>",
    "<article class='post has-comments'>{}</article>", "<form id=login><main class=menu>{}</main></form>", "<div class=widget><article>{}</article></div>",
    "<article>{}<ul class='related'><li>Another story, told at some length.</ul></article>",
    "<main>{}<ol class=comment-list><li class=comment><article class=comment-body>A long remark by a reader, to be left out.</article></ol></main>",
    "<main>{}</main><div class='site-footer'>Written by us, in this town.</div><div id=sidebar_2>Other things to read, every day.</div>"])
def test_page_text_goes_by_whole_names(page):
    body = "<div class='entry-header'><h1>A heading</h1></div><p>Some words of the article, long enough to be a sentence.</p>"
    assert page_text.main_text(page.format(body)) == "A heading\nSome words of the article, long enough to be a sentence."


@pytest.mark.parametrize("extra", [
    "</article><div class=related-posts><article><p>Another story is told here, at some length.</p></article></div><article>",
    "</article><div class='sidebar'><article><h2>Another story</h2></article></div><article>",
    "<div class='dfp-slot'>Buy our fine shoes, they last for many years.</div>", "<div class=x71><p>We use cookies. Read our privacy policy.</p></div>"])
def test_page_text_leaves_out_teasers_adverts_and_notices(extra):
    page = f"<body><article><p>Some words of the article, long enough to be a sentence.</p>{extra}<p>More words of the article follow here.</p></article>"
    want = "Some words of the article, long enough to be a sentence.\nMore words of the article follow here."
    assert page_text.main_text(page) == want
    if "</article>" not in extra:
        assert page_text.main_text(page.replace("article>", "div>")) == want


def test_blocks_around_a_doubtful_one_decide():
    text = "<p>Some words of a long story, in a sentence that goes on for a while.</p>" * 2
    linked = "<p><a href=/x>See the town.</a></p>"
    assert "See the town." in page_text.main_text(f"<div>{text}{linked}{text}</div>").split("\n")
    assert page_text.main_text(f"<div>{linked}</div>") == ""


@pytest.mark.parametrize("page", [
    "<a " * 350_000, "<svg>" + "<script>" * 120_000, "<div>" * 100_000 + "</span>" * 70_000, "<div>x" * 170_000, "<!" * 500_000, "<a '\"" * 200_000 + ">"])
def test_broken_pages_take_linear_time(page):
    began = time.process_time()
    page_text.main_text(page)
    assert time.process_time() - began < 10


def test_label_blocks_is_the_cheapest_labelling():
    pick = random.Random(2)
    for _ in range(60):
        n = pick.randint(1, 8)
        odds = [pick.uniform(-2, 2) for _ in range(n)]
        links = [(i, j, pick.random()) for i in range(n) for j in range(i) if pick.random() < 0.5]

        def cost(label, odds=odds, links=links):
            return sum(abs(x) for x, one in zip(odds, label, strict=True) if (x > 0) != one) + sum(w for i, j, w in links if label[i] != label[j])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(page_text.label_blocks(odds, links)) == pytest.approx(best)


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    measured = quality_model.measured_documents(docs)
    scored = quality_model.score_documents(measured, quality_model.train(measured, spark.createDataFrame([], "doc_id long, quality int")))
    for found in (similar_documents(docs), remove_repeats(docs), quality_rules.judge_quality(docs), personal_data.redact(docs), page_text.extract_page_text(pages), scored):
        assert found.count() == 0
