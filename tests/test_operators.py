"""Operators on small hand-built inputs, odd rows included, against brute force."""

from __future__ import annotations

import datetime as dt
import gzip
import random
from collections import Counter

import pytest

from logsift.operators import histograms, reports, sequences, sketches
from logsift.sources.tables import read_lines


def _late_brute(rows):
    out = Counter()
    by_path = {}
    for p, n, t in rows:
        by_path.setdefault(p, []).append((n, t))
    for p, items in by_path.items():
        for n, t in items:
            above = [t2 for n2, t2 in items if n2 < n]
            if above and max(above) > t:
                out[(p, n, t, int((max(above) - t).total_seconds()))] += 1
    return out


@pytest.mark.parametrize("block_size", [1, 3, 1 << 20])
def test_late_lines_any_block_size(spark, block_size):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for p in ("a", "b"):
        for n in range(1, 60):
            t = base + dt.timedelta(minutes=n) - dt.timedelta(minutes=rng.choice([0, 0, 0, 5, 90]))
            rows.append((p, n, t))
            if n % 17 == 0:
                rows.append((p, n, t))  # repeated row: same file, line and stamp
    df = spark.createDataFrame(rows, "path string, line_no bigint, date_time timestamp_ntz")
    got = Counter(tuple(r) for r in sequences.late_lines(df, block_size=block_size).collect())
    assert got == _late_brute(rows)


def test_sessions_cross_midnight_and_copies(spark):
    t = dt.datetime(2024, 3, 1, 23, 50)
    rows = [
        ("a", t), ("a", t), ("a", t + dt.timedelta(minutes=30)),   # exactly 30 minutes: same session
        ("a", t + dt.timedelta(minutes=61)),                        # 31 minutes later: new session
        ("b", t + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, "ip string, instant timestamp_ntz")
    got = sorted(tuple(r) for r in sequences.sessions(df, "ip", "instant", 1800).collect())
    assert got == [
        ("a", t, t + dt.timedelta(minutes=30), 3),
        ("a", t + dt.timedelta(minutes=61), t + dt.timedelta(minutes=61), 1),
        ("b", t + dt.timedelta(days=1), t + dt.timedelta(days=1), 1),
    ]


def test_edge_histogram_bins_and_edges(spark):
    vals = [1, 9, 10, 10 ** 8, 10 ** 8 + 1, 0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    got = [r["n"] for r in histograms.edge_histogram(df, "v", histograms.powers_of_ten()).collect()]
    assert got == [2, 1, 0, 0, 0, 0, 0, 1]


def test_equal_width_histogram(spark):
    df = spark.createDataFrame([(0.0,), (0.47,), (1.0,)], "x double")
    rows = histograms.equal_width_histogram(df, "x", 100).collect()
    assert len(rows) == 100
    assert {r["bin"] for r in rows if r["n"]} == {0, 46, 99}
    assert rows[-1]["hi"] == 1.0
    same = spark.createDataFrame([(0.5,), (0.5,)], "x double")
    assert [tuple(r) for r in histograms.equal_width_histogram(same, "x").collect()] == [(0, 0.5, 0.5, 2)]
    empty = spark.createDataFrame([], "x double")
    assert histograms.equal_width_histogram(empty, "x").count() == 0


def test_size_stats_example_and_empty(spark):
    df = spark.createDataFrame([(v,) for v in [2, 4, 4, 4, 5, 5, 7, 9]], "s bigint")
    r = reports.size_stats(df, "s", "bigint").first()
    assert (r["n"], r["mean"], r["min"], r["max"]) == (8, 5.0, 2, 9)
    assert abs(r["stdev"] - 2.0) < 1e-12
    e = reports.size_stats(df.where("s < 0"), "s", "bigint").first()
    assert (e["n"], e["mean"], e["stdev"], e["min"], e["max"]) == (0, None, None, None, None)


def test_approx_quantiles_rank_bounds(spark):
    rng = random.Random(3)
    vals = [rng.randint(1, 10_000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "s bigint")
    n = len(vals)
    for r in sketches.approx_quantiles(df, "s", [0.5, 0.9, 0.99]).collect():
        below = sum(v < r["size"] for v in vals)
        at_or_below = sum(v <= r["size"] for v in vals)
        assert r["size"] in vals
        assert below <= r["q"] * n + 0.01 * n and at_or_below >= r["q"] * n - 0.01 * n
    assert sketches.approx_quantiles(df.where("s < 0"), "s", [0.5]).count() == 0


def test_heavy_hitters_with_one_hot_key(spark):
    # A third of all rows on one key, a few mid keys, many rare ones.
    rows = ["hot"] * 3000 + [f"mid{i}" for i in range(5) for _ in range(200)] + [f"r{i}" for i in range(5000)]
    df = spark.createDataFrame([(r,) for r in rows], "ip string")
    got = {r["ip"]: r["n_estimate"] for r in sketches.heavy_hitters(df, "ip", 0.01).collect()}
    c, n = Counter(rows), len(rows)
    assert {k for k, v in c.items() if v >= 0.01 * n} <= set(got)
    assert all(c[k] >= 0.005 * n and abs(v - c[k]) <= 0.01 * c[k] for k, v in got.items())


def test_category_counts_lists_every_category(spark):
    df = spark.createDataFrame([("a",), ("a",), ("c",)], "t string")
    got = [tuple(r) for r in reports.category_counts(df, "t", ["a", "b", "c"]).collect()]
    assert got == [("a", 2), ("b", 0), ("c", 1)]


def test_read_lines_numbers_lines_in_text_and_gzip(spark, tmp_path):
    plain = tmp_path / "logs" / "a.log"
    plain.parent.mkdir()
    lines_a = [f"line {i}" for i in range(1, 2001)] + ["", "  trailing\t"]
    plain.write_text("\n".join(lines_a) + "\n")
    with gzip.open(tmp_path / "logs" / "b.log.gz", "wt") as fh:
        fh.write("first\r\nse\rcond\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, str(tmp_path / "logs"), base=str(tmp_path))
        got = {(r["path"], r["line_no"]): r["value"] for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("logs/a.log", i + 1): v for i, v in enumerate(lines_a)}
    want.update({("logs/b.log.gz", 1): "first", ("logs/b.log.gz", 2): "se\rcond"})
    assert got == want


def test_field_domains_numeric_order(spark):
    df = spark.createDataFrame([("GET", 404), ("get", 200), ("GET", 1000)], "method string, code int")
    got = [tuple(r) for r in reports.field_domains(df, ["method", "code"], numeric=["code"]).collect()]
    assert got == [("code", "200"), ("code", "404"), ("code", "1000"), ("method", "GET"), ("method", "get")]


def test_member_lines_terminators():
    import io

    from logsift.sources.archives import member_lines

    def lines(data: bytes):
        found = [[x for block in member_lines(io.BytesIO(data), size) for x in block] for size in (1, 2, 3, 100)]
        assert all(x == found[0] for x in found)
        return found[0]

    assert lines(b"") == [""]
    assert lines(b"a\r\nb\n") == ["a", "b"]
    assert lines(b"a\nb") == ["a", "b"]
    assert lines(b"a\r\n\r\n") == ["a", ""]
    assert lines(b"a\rb\r") == ["a\rb\r"]
    assert lines("é\n".encode()) == ["é"]
    assert lines(b"\n\r\r\nlong line\xff\n") == ["", "\r", "long line\ufffd"]


def test_unzip_skips_notes_and_keeps_empty_members(spark, tmp_path):
    import io
    import zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("log20240101.csv", "h\r\nx,1\r\n")
        zf.writestr("empty.csv", "")
        zf.writestr("README.txt", "a note\n")
    df = spark.createDataFrame([("s/a.zip", buf.getvalue())], "path string, content binary")
    from logsift.sources.archives import unzip_archives

    got = sorted(tuple(r) for r in unzip_archives(df).collect())
    assert got == [("s/a.zip", "empty.csv", 1, ""), ("s/a.zip", "log20240101.csv", 1, "h"),
                   ("s/a.zip", "log20240101.csv", 2, "x,1")]
