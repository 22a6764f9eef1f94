"""The CLF column expressions agree with a plain-Python parse of every line."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsift.functions.clf import RECORD_FIELDS, line_shape
from logsift.operators import clf as ops
from logsift.plans import clf_reports
from tests import brute


def _lines(data_dir):
    return pq.read_table(f"{data_dir}/access_lines.parquet").to_pylist()


def _spark_rows(df, cols):
    return {(r["path"], r["line_no"], r["_i"]): tuple(r[c] for c in cols) for r in df.collect()}


def _with_index(spark, data_dir):
    rows = _lines(data_dir)
    df = spark.createDataFrame(
        [(r["path"], r["line_no"], i, r["value"]) for i, r in enumerate(rows)],
        "path string, line_no bigint, _i int, value string",
    )
    return rows, df


@pytest.mark.parametrize("grammar", ["basic", "multiword", "with_protocol", "no_protocol"])
def test_single_grammar_matches_python(spark, data_dir, grammar):
    rows, df = _with_index(spark, data_dir)
    got = _spark_rows(ops.parse_clf(df, grammar), ["ok", *RECORD_FIELDS])
    for i, r in enumerate(rows):
        ok, f = brute.clf_parse(r["value"], grammar)
        want = (ok, *[(f[c] if ok else None) for c in RECORD_FIELDS])
        assert got[(r["path"], r["line_no"], i)] == want, r["value"]


def test_host_request_matches_python(spark, data_dir):
    rows, df = _with_index(spark, data_dir)
    got = _spark_rows(ops.parse_host_request(df), ["ok", "host", "request"])
    for i, r in enumerate(rows):
        ok, f = brute.host_request(r["value"])
        assert got[(r["path"], r["line_no"], i)] == (ok, f and f["host"], f and f["request"]), r["value"]


def test_tiered_matches_python(spark, data_dir):
    rows, df = _with_index(spark, data_dir)
    got = _spark_rows(ops.parse_clf_tiered(df), ["raw", "tier", "ok", *RECORD_FIELDS])
    for i, r in enumerate(rows):
        tier, ok, f = brute.clf_tiered(r["value"])
        want = (r["value"], tier, ok, *[(f.get(c) if f else None) for c in RECORD_FIELDS])
        assert got[(r["path"], r["line_no"], i)] == want, r["value"]


# Made-up lines covering each tier's edge cases.
EDGE = [
    ('h - - [05/Jan/2024:23:30:00 -0600] "GET a/b.html HTTP/1.0" 200 77', "with_protocol", "a/b.html", "HTTP"),
    ('h - - [05/Jan/2024:23:30:00 -0600] "GET a/b.html 200 78', "no_protocol", "a/b.html", ""),
    ('h - - [05/Jan/2024:23:30:00 -0600] "GET two small words HTTP/1.0" 404 -', "with_protocol", "two small words", "HTTP"),
    ('h - - [05/Jan/2024:23:30:00 -0600] "get a 1350.0" 200 5', "with_protocol", "a", "1350"),
    ('h - [05/Jan/2024:23:30:00 -0600] "GET a HTTP/1.0" 200 5', "with_protocol", "a", "HTTP"),
    ('h - - [05/Jan/2024:23:30:00 -0600] "GET a" 200 5', "no_protocol", 'a"', ""),
    ('h - - [05/Jan/2024:23:30:00 -0600] "GET a http/1.0" 200 5', "no_protocol", 'a http/1.0"', ""),
    ('h - - [05/Jan/2024:23:30:00 -0600] "GET a HTTP/1.0" 200 5 "-" "agent"', "unparsed", None, None),
    ('h - - [05/Jan/2024:23:30:00 -0600] "GET a HTTP/1.0" 200 abc', "unparsed", None, None),
    ('h - - [31/Feb/2024:23:30:00 -0600] "GET a HTTP/1.0" 200 5', "unparsed", None, None),
    ('h - - [05/Jan/2024:24:30:00 -0600] "GET a HTTP/1.0" 200 5', "unparsed", None, None),
    ("somehost a/page", "host_request", "a/page", None),
    ("somehost 12 a/page", "unparsed", None, None),
    ("", "unparsed", None, None),
    (None, "unparsed", None, None),
]


def test_edge_lines(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_) in enumerate(EDGE)], "line_no int, value string")
    got = {r["line_no"]: r for r in ops.parse_clf_tiered(df).collect()}
    for i, (_, tier, request, protocol) in enumerate(EDGE):
        assert got[i]["tier"] == tier
        assert got[i]["request"] == request
        assert got[i]["protocol"] == protocol


def test_day_ignores_session_zone(spark):
    line = 'h - - [05/Jan/2024:23:30:00 -0600] "GET a HTTP/1.1" 200 5'
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = ops.parse_clf_tiered(spark.createDataFrame([(line,)], "value string"))
        assert df.select(F.to_date("date_time").cast("string")).first()[0] == "2024-01-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Made-up lines, and what the two draft grammars make of them: request and protocol, or None for a rejected line.
DRAFTS = [
    ('h - u [05/Jan/2024:23:30:00 -0600] "GET a/b.html HTTP/1.0" 200 77', ("a/b.html", "HTTP/1.0"), ("a/b.html", "HTTP/1.0")),
    ('h - u [05/Jan/2024:23:30:00 -0600] "GET two words HTTP/1.0" 200 77', None, ("two words", "HTTP/1.0")),
    ('h - u [05/Jan/2024:23:30:00 -0600] "GET a 1350.0" 200 77', ("a", "1350.0"), None),
    ('h - u [05/Jan/2024:23:30:00 -0600] "GET a xhtTpx" 200 77', ("a", "xhtTpx"), ("a", "xhtTpx")),
    ('h - u [05/Jan/2024:23:30:00 -0600] "GET a HTTP/1.0" 200 77 "-" "agent"', ("a", "HTTP/1.0"), None),
    ('h - u [05/Jan/2024:23:30:00 -0600] "GET a HTTP/1.0" 2000 77', None, None),
    ('h - u [31/Feb/2024:23:30:00 -0600] "GET a HTTP/1.0" 200 77', None, None),
    ('h u [05/Jan/2024:23:30:00 -0600] "GET a HTTP/1.0" 200 77', None, None),
]


@pytest.mark.parametrize(("grammar", "column"), [("basic", 1), ("multiword", 2)])
def test_draft_grammars(spark, grammar, column):
    df = spark.createDataFrame([(i, row[0]) for i, row in enumerate(DRAFTS)], "line_no int, value string")
    for r in ops.parse_clf(df, grammar).collect():
        want = DRAFTS[r["line_no"]][column]
        assert ((r["request"], r["protocol"]) if r["ok"] else None) == want, DRAFTS[r["line_no"]][0]
        if r["ok"]:
            assert (r["host"], r["client_id"], r["user_id"], r["method"]) == ("h", "-", "u", "GET")
            assert (str(r["date_time"]), r["response_code"], r["content_size"]) == ("2024-01-05 23:30:00", 200, 77)


def test_line_shapes(spark):
    # Made-up lines.
    shapes = {
        "local 780 index.html": "a 9 a", "": "", "-": "-", "--": "a", "-1 +23 4-5 ٣": "9 9 a a", "9 -9- 9a": "9 a a", "a  b\t": "a  a\t",
        'x - - [31/Feb/2024:01:02:03 -0700] "GET a.gif HTTP/1.0" 200 -': 'a - - [a 9] "a a a" 9 -', "a]b[[7": "a]a[[9", "é\xa0b": "a",
    }
    df = spark.createDataFrame([(x,) for x in shapes], "line string").select("line", line_shape(F.col("line")).alias("shape"))
    assert {r["line"]: r["shape"] for r in df.collect()} == shapes


def test_estimated_requests_are_near_the_exact_number(spark, sf001):
    exact = clf_reports.unique_requests(spark, sf001).first()[0]
    assert abs(clf_reports.approx_unique_requests(spark, sf001).first()[0] - exact) <= 0.05 * exact
