"""Hand-written EDGAR lines with every field they should give, and range ingests that grow."""

from __future__ import annotations

import datetime as dt

import pytest

from logsift.operators.edgar import parse_edgar

# Made-up fields of a line; each case below changes one.
FIELDS = ["10.20.30.xyz", "2024-04-15", "23:59:01", "500.0", "77.0", "0001-24-000007", "-index.htm", "404.0", "12.5", "1.0", "0.0", "0.0",
          "10.0", "0.0", "abc"]
CASES = [
    (0, "10.20.30.40", False), (0, "10.20.30.x_é", True), (0, "1000.2.3.abc", False), (1, "2024-02-31", False), (1, "0000-01-01", False),
    (1, "24-04-15", False), (1, "٢٠٢٤-04-15", True), (2, "24:00:00", False), (2, "٢٣:59:01", True), (2, "1:00:00", False),
    (3, "-500.0", False), (3, "500", True), (4, "", False), (4, "7.", True), (5, "a/b", False), (5, "a_b-c", True), (6, "a b", False),
    (6, "é.txt", True), (7, "200.7", True), (7, "x", False), (8, ".", False), (8, "5.", True), (8, "", True), (9, "2.0", False), (9, "1", True),
    (10, "2", False), (11, "", False), (12, "20.0", False), (12, "19.0", True), (13, "1.5", False), (14, "ABC", False), (14, "abcd", False), (14, "", True),
]


def test_all_fields(spark):
    row = parse_edgar(spark.createDataFrame([(",".join(FIELDS),)], "value string")).first()
    assert row.asDict() == {
        "ok": True, "ip": "10.20.30.xyz", "date": dt.date(2024, 4, 15), "time": "23:59:01", "zone": "500.0", "cik": "77.0",
        "accession": "0001-24-000007", "filename": "-index.htm", "response_code": 404, "content_size": 12.5, "idx": True, "browser": "abc",
    } | {k: v for k, v in row.asDict().items() if k == "value"}


@pytest.mark.parametrize("strict", [False, True])
def test_one_changed_field(spark, strict):
    lines = [(i, ",".join([*FIELDS[:at], text, *FIELDS[at + 1 :]])) for i, (at, text, _) in enumerate(CASES)]
    got = {r["i"]: r["ok"] for r in parse_edgar(spark.createDataFrame(lines, "i int, value string"), strict=strict).select("i", "ok").collect()}
    want = {i: ok and not (strict and at in (8, 14) and not text) for i, (at, text, ok) in enumerate(CASES)}
    assert got == want
