"""EDGAR reports over archives and unzipped files agree with a plain-Python run."""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.functions.edgar import RECORD_FIELDS, edgar_reject_reason
from logsift.plans import edgar_reports as E
from tests import brute


@pytest.fixture(scope="module")
def py(request):
    cache = {}

    def get(data_dir):
        if data_dir not in cache:
            parsed = brute.edgar_parsed(data_dir)
            records = [(s, d, src, n, f) for s, d, src, n, _, ok, f in parsed if ok]
            cache[data_dir] = (parsed, records)
        return cache[data_dir]

    return get


def test_unzip(spark, data_dir):
    got = Counter(tuple(r) for r in E.unzip_archives(spark, data_dir).collect())
    assert got == Counter(brute.unzip_rows(data_dir))


def test_day_sources(spark, data_dir):
    got = Counter(tuple(r) for r in E.day_sources(spark, data_dir).collect())
    assert got == Counter(brute.day_source_rows(data_dir))


def test_records_and_rejects(spark, data_dir, py):
    parsed, records = py(data_dir)
    got = Counter(tuple(r) for r in E.edgar_records(spark, data_dir).collect())
    want = Counter((s, d, src, n, *[f[c] for c in RECORD_FIELDS]) for s, d, src, n, f in records)
    assert got == want
    rej = Counter(tuple(r) for r in E.rejects(spark, data_dir).collect())
    assert rej == Counter((s, d, src, n, raw) for s, d, src, n, raw, ok, _ in parsed if not ok)
    summ = E.parse_summary(spark, data_dir).first()
    assert tuple(summ) == (len(parsed), len(records), len(parsed) - len(records))


def test_reject_reasons(spark, data_dir, py):
    parsed, _ = py(data_dir)
    want = defaultdict(list)
    for *_, raw, ok, _ in parsed:
        if not ok:
            want[brute.edgar_reject_reason(raw)].append(raw)
    got = {r["reason"]: (r["n"], r["example"]) for r in E.reject_reasons(spark, data_dir).collect()}
    assert got == {reason: (len(lines), min(lines)) for reason, lines in want.items()} and None not in got


def test_reject_reason_of_each_field(spark):
    # Made-up lines: one field at a time is broken, by its pattern or by its value.
    good = "1.2.3.abc,2024-04-01,10:00:00,500.0,1.0,0001-24-1,a.htm,200.0,10.0,0.0,0.0,0.0,1.0,0.0,"
    bad = [(0, "1.2.3.4"), (1, "2024-02-30"), (1, "0000-01-01"), (2, "24:00:00"), (3, "-1"), (4, ""), (5, "a b"), (6, "a/b"),
           (7, "99999999999"), (7, "x"), (8, "."), (9, "2.0"), (10, "y"), (11, "0.0\n"), (12, "20.0"), (13, ""), (14, "WIN")]
    lines = [good, good + ",", ""]
    for at, value in bad:
        fields = good.split(",")
        lines.append(",".join([*fields[:at], value, *fields[at + 1:]]))
    lines.append(lines[-1].replace("a.htm", "a?b"))
    rows = spark.createDataFrame([(x,) for x in lines], "raw string").select("raw", edgar_reject_reason(F.col("raw")).alias("reason"))
    assert {r.raw: r.reason for r in rows.collect()} == {x: brute.edgar_reject_reason(x) for x in lines}


def plain_recovery(raw):
    """The record that the tolerant grammar makes of a line, by making a good line of it first."""
    fields, field, quoted = [], "", False
    for c in raw:
        if c == '"':
            quoted = not quoted
        elif c == "," and not quoted:
            fields, field = [*fields, field], ""
        else:
            field += c
    fields.append(field)
    if len(fields) != 15 or not fields[6] or not re.fullmatch("[A-Za-z]{0,3}", fields[14]):
        return None
    end = re.fullmatch(r"(.*\.)(\w{1,3})", fields[0])
    ok, f = brute.edgar_parse(",".join([
        end[1] + "abc" if end else "", *fields[1:6], "x", *fields[7:10], "0", "0", "0", "0", fields[14].lower()]))
    return {**f, "ip": fields[0], "filename": fields[6]} if ok else None


def test_server_day_summary(spark, data_dir, py):
    parsed, _ = py(data_dir)
    want = Counter()
    for s, d, src, n, raw, ok, _ in parsed:
        want[(s, d, src, "lines")] += 1
        want[(s, d, src, "accepted")] += ok
    rows = E.server_day_summary(spark, data_dir).collect()
    assert len(rows) == len({k[:3] for k in want})
    for r in rows:
        key = (r["server"], r["day"], r["source"])
        assert (r["lines"], r["accepted"]) == (want[(*key, "lines")], want[(*key, "accepted")])
        assert r["rejected"] == r["lines"] - r["accepted"]
    assert [(r["server"], r["day"]) for r in rows] == sorted((r["server"], r["day"]) for r in rows)


def test_reject_sample_and_preview(spark, data_dir, py):
    parsed, records = py(data_dir)
    want = sorted(((s, d, n, raw) for s, d, src, n, raw, ok, _ in parsed if not ok), key=lambda r: r[:3])[:20]
    got = [tuple(r) for r in E.reject_sample(spark, data_dir).collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    prev = [tuple(r)[:4] for r in E.preview_records(spark, data_dir).collect()]
    assert prev == sorted(((s, d, src, n) for s, d, src, n, _ in records), key=lambda r: (r[0], r[1], r[3]))[:5]


def test_counts(spark, data_dir, py):
    _, records = py(data_dir)
    f = [r[4] for r in records]
    per_ip = Counter(x["ip"] for x in f)
    assert dict((r["ip"], r["n"]) for r in E.hits_per_ip(spark, data_dir).collect()) == per_ip
    ips = defaultdict(set)
    for x in f:
        ips[x["date"]].add(x["ip"])
    assert {r["date"]: r["ips"] for r in E.daily_unique_ips(spark, data_dir).collect()} == {
        k: len(v) for k, v in ips.items()}
    est = {r["date"]: r["ips_estimate"] for r in E.approx_daily_unique_ips(spark, data_dir).collect()}
    assert set(est) == set(ips)
    assert all(abs(est[k] - len(v)) <= 0.05 * len(v) for k, v in ips.items())
    assert {r["browser"]: r["n"] for r in E.browser_counts(spark, data_dir).collect()} == Counter(
        x["browser"] for x in f)
    mism = Counter((r[1], x["date"]) for r, x in zip(records, f) if r[1] != x["date"])
    assert {(r["day"], r["date"]): r["n"] for r in E.file_date_mismatch(spark, data_dir).collect()} == mism
    hourly = Counter((x["date"], int(x["time"][:2])) for x in f)
    assert {(r["date"], r["hour"]): r["n"] for r in E.hourly_traffic(spark, data_dir).collect()} == hourly


def test_top_k(spark, data_dir, py):
    _, records = py(data_dir)
    f = [r[4] for r in records]
    ciks = sorted(Counter(x["cik"] for x in f).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in E.top_ciks(spark, data_dir).collect()] == ciks
    docs = sorted(Counter((x["accession"], x["filename"]) for x in f).items(),
                  key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:10]
    assert [((r[0], r[1]), r[2]) for r in E.top_documents(spark, data_dir).collect()] == docs


def test_status_and_ratios(spark, data_dir, py):
    _, records = py(data_dir)
    f = [r[4] for r in records]
    daily = defaultdict(lambda: [0, 0, 0])
    for x in f:
        c = daily[x["date"]]
        c[0] += 1
        c[1] += x["response_code"] == 200
        c[2] += x["response_code"] == 404
    got = [tuple(r) for r in E.daily_status_counts(spark, data_dir).collect()]
    assert got == [(d, t, o, n, t - o - n) for d, (t, o, n) in sorted(daily.items())]
    per = defaultdict(lambda: [0, 0])
    for x in f:
        per[x["cik"]][0] += x["response_code"] == 404
        per[x["cik"]][1] += 1
    got = {r["cik"]: (r["not_found"], r["total"], r["ratio"]) for r in E.not_found_ratio(spark, data_dir).collect()}
    assert got == {k: (a, b, a / b) for k, (a, b) in per.items()}
    idx = defaultdict(lambda: [0, 0])
    for x in f:
        idx[x["date"]][0] += 1
        idx[x["date"]][1] += x["idx"]
    got = [tuple(r) for r in E.index_page_share(spark, data_dir).collect()]
    assert got == [(d, n, i, i / n) for d, (n, i) in sorted(idx.items())]


def test_sizes(spark, data_dir, py):
    _, records = py(data_dir)
    v = [r[4]["content_size"] for r in records if r[4]["response_code"] == 200 and r[4]["content_size"] > 0]
    s = E.size_stats(spark, data_dir).first()
    assert s["n"] == len(v)
    if v:
        mean = sum(v) / len(v)
        assert math.isclose(s["mean"], mean, rel_tol=1e-9)
        assert math.isclose(s["stdev"], math.sqrt(sum((x - mean) ** 2 for x in v) / len(v)), rel_tol=1e-6)
        assert (s["min"], s["max"]) == (min(v), max(v))
    bins = [0] * 8
    for x in v:
        for i in range(8):
            if 10 ** i <= x < 10 ** (i + 1) or (i == 7 and x == 10 ** 8):
                bins[i] += 1
    assert [r["n"] for r in E.size_histogram(spark, data_dir).collect()] == bins


def test_field_domains(spark, data_dir, py):
    _, records = py(data_dir)
    f = [r[4] for r in records]
    want = [("browser", b) for b in sorted({x["browser"] for x in f})] + [
        ("response_code", str(c)) for c in sorted({x["response_code"] for x in f})]
    assert [tuple(r) for r in E.field_domains(spark, data_dir).collect()] == want


def test_sessions(spark, data_dir, py):
    _, records = py(data_dir)
    by_ip = defaultdict(list)
    for r in records:
        x = r[4]
        by_ip[x["ip"]].append(dt.datetime.combine(x["date"], dt.time.fromisoformat(x["time"])))
    want = Counter()
    for ip, ts in by_ip.items():
        ts.sort()
        start = prev = ts[0]
        hits = 0
        for t in ts:
            if t - prev > dt.timedelta(minutes=30):
                want[(ip, start, prev, hits)] += 1
                start, hits = t, 0
            hits += 1
            prev = t
        want[(ip, start, prev, hits)] += 1
    assert Counter(tuple(r) for r in E.ip_sessions(spark, data_dir).collect()) == want
    buckets = defaultdict(lambda: [0, 0, 0.0])
    for (ip, start, end, hits), times in want.items():
        b = buckets[hits.bit_length() - 1]
        b[0] += times
        b[1] += hits * times
        b[2] += (end - start).total_seconds() * times
    got = [tuple(r) for r in E.session_lengths(spark, data_dir).collect()]
    assert [g[:5] for g in got] == [(k, 2 ** k, 2 ** (k + 1) - 1, n, h) for k, (n, h, _) in sorted(buckets.items())]
    assert all(math.isclose(g[5], buckets[g[0]][2] / buckets[g[0]][0]) for g in got)


def test_heavy_hitters(spark, data_dir, py):
    _, records = py(data_dir)
    c = Counter(r[4]["ip"] for r in records)
    n = sum(c.values())
    got = {r["ip"]: r["n_estimate"] for r in E.approx_top_ips(spark, data_dir).collect()}
    assert {ip for ip, k in c.items() if k >= 0.01 * n} <= set(got)
    assert all(c[ip] >= 0.005 * n and abs(est - c[ip]) <= 0.01 * c[ip] for ip, est in got.items())


def test_day_profile(spark, data_dir):
    day = "2024-03-29"
    lines = [v for s, d, src, n, v in brute.day_source_rows(data_dir) if str(d) == day and v != brute_header()]
    got = {r["grammar"]: r for r in E.day_profile(spark, data_dir, day).collect()}
    for grammar, strict in (("lenient", False), ("strict", True)):
        res = [brute.edgar_parse(v, strict) for v in lines]
        acc = [f for ok, f in res if ok]
        g = got[grammar]
        assert (g["lines"], g["accepted"], g["rejected"]) == (len(lines), len(acc), len(lines) - len(acc))
        assert g["codes"] == sorted({f["response_code"] for f in acc})
        assert g["browsers"] == sorted({f["browser"] for f in acc})


def brute_header():
    from logsift.functions.edgar import HEADER

    return HEADER


def test_raw_tree_reads_like_the_staged_tables(spark, tmp_path):
    import io
    import zipfile

    from logsift.functions.edgar import HEADER
    from logsift.sources.edgar_days import read_day_sources, read_raw_tree

    # Made-up EDGAR lines for the test.
    a = "1.2.3.abc,2024-04-01,10:00:00,500.0,1.0,0001-24-1,a.htm,200.0,10.0,0.0,0.0,0.0,1.0,0.0,"
    b = a.replace("a.htm", "b.htm")
    root = tmp_path / "raw"
    (root / "n0001" / "2024" / "Qtr2").mkdir(parents=True)
    (root / "n0001" / "log20240401.csv").write_text(HEADER + "\n" + a + "\n")
    for day, text in (("20240401", b), ("20240402", b)):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"log{day}.csv", HEADER + "\r\n" + text + "\r\n")
            zf.writestr("README.txt", "note")
        (root / "n0001" / "2024" / "Qtr2" / f"log{day}.zip").write_bytes(buf.getvalue())
    lines, archives = read_raw_tree(spark, str(root))
    got = sorted((r["day"].isoformat(), r["source"], r["line_no"], r["value"])
                 for r in read_day_sources(lines, archives).collect())
    assert got == [("2024-04-01", "csv", 1, HEADER), ("2024-04-01", "csv", 2, a),
                   ("2024-04-02", "zip", 1, HEADER), ("2024-04-02", "zip", 2, b)]


def test_folder_lines_cut_their_path_without_a_pattern(spark, tmp_path):
    from logsift.sources.edgar_days import read_folders

    (tmp_path / "s").mkdir()
    for name in ("log20240401", "log00000401", "log20240231", "log2024", "log202404011", "log-20240401"):
        (tmp_path / "s" / f"{name}.csv").write_text(f"{name}\n")
    lines = read_folders(spark, [str(tmp_path / "s")])
    assert [(r.server, str(r.day), r.source, r.value) for r in lines.collect()] == [("s", "2024-04-01", "csv", "log20240401")]
    assert "regexp_extract(_metadata" not in lines._jdf.queryExecution().optimizedPlan().toString()
