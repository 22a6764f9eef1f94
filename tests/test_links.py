"""Suggestions for broken links agree with comparing every pair of texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from logsift.operators import links
from logsift.plans import clf_reports


def distance(a, b, most=2):
    """Edit distance, or more than ``most`` if it is larger."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        if min(row) > most:
            return most + 1
    return row[-1]


def plain_suggestions(texts, served):
    best = {}
    for text in texts:
        near = [(d, -n, other) for other, n in served.items() if 1 <= (d := distance(text, other)) <= 2]
        if near:
            best[text] = (min(near)[2], min(near)[0])
    return best


def test_near_texts(spark):
    # Made-up texts over few letters, so that all kinds of edits and ties occur.
    pick = random.Random(2)

    def edited(text):
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(text))
            text = text[:at] + pick.choice(["", "a", "é", "/"]) + text[at + pick.randint(0, 1):]
        return text

    base = ["".join(pick.choices("abé/", k=pick.choice([0, 1, 2, 3, 5, 8, 9, 17, 40]))) for _ in range(120)]
    served = {edited(pick.choice(base)): pick.randint(1, 3) for _ in range(250)}
    texts = {edited(pick.choice(base)) for _ in range(200)} | {"", "a"}
    found = links.nearest_texts(spark.createDataFrame([(t,) for t in texts], "request string"),
                                spark.createDataFrame(list(served.items()), "suggestion string, served bigint"))
    assert {r.request: (r.suggestion, r.distance) for r in found.collect()} == plain_suggestions(texts, served)


def test_keys_are_not_sent_to_every_task(spark):
    texts = spark.createDataFrame([("a/news.htm",), ("b",)], "request string")
    others = spark.createDataFrame([("a/news.html", 3)], "suggestion string, served bigint")
    found = links.nearest_texts(texts, others)
    assert [tuple(r) for r in found.collect()] == [("a/news.htm", "a/news.html", 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_staged_lines(spark, data_dir):
    served, missing, last = Counter(), defaultdict(list), {}
    for r in clf_reports.clf_records(spark, data_dir).select("request", "date_time", "response_code").collect():
        if r.response_code == 404:
            missing[r.request].append(r.date_time)
        elif r.response_code in (200, 304):
            served[r.request] += 1
            last[r.request] = max(r.date_time, last.get(r.request, r.date_time))
    broken = {q: len(times) for q, times in missing.items() if q not in last or max(times) > last[q]}
    near = plain_suggestions(broken, {q: n for q, n in served.items() if q not in broken})
    got = clf_reports.misspelt_links(spark, data_dir)
    assert got.columns == ["request", "not_found", "suggestion", "distance"]
    assert sorted(map(tuple, got.collect())) == sorted((q, n, *near.get(q, (None, None))) for q, n in broken.items())
