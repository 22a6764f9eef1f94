"""Stream jobs resume from their checkpoints: nothing repeated, nothing lost."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logsift.functions.edgar import HEADER
from logsift.operators import edgar as edgar_ops
from logsift.plans import stream_jobs
from logsift.streaming import edgar_stream as es
from tests import brute


def _stage(feed_rows, folder, parts):
    """Write the feed as ``parts`` files, in arrival order, into ``folder``."""
    import pyarrow as pa

    folder.mkdir(parents=True, exist_ok=True)
    size = -(-len(feed_rows) // parts)
    names = []
    for i in range(parts):
        chunk = feed_rows[i * size:(i + 1) * size]
        name = folder / f"part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(chunk, schema=pa.schema(
            [("seq", pa.int64()), ("received_at", pa.timestamp("us")), ("value", pa.string())])), name)
        names.append(name)
    return names


@pytest.fixture
def feed_rows(data_dir):
    rows = pq.read_table(f"{data_dir}/edgar_feed.parquet").to_pylist()
    return sorted(rows, key=lambda r: r["seq"])


def _expected(spark, feed_rows):
    df = spark.createDataFrame([(r["seq"], r["received_at"], r["value"]) for r in feed_rows],
                               "seq bigint, received_at timestamp_ntz, value string")
    return edgar_ops.parse_edgar(df, keep_raw=True).select(*es.PARSED_COLUMNS)


def test_ingest_restart_exactly_once(spark, feed_rows, tmp_path):
    src = tmp_path / "feed"
    files = _stage(feed_rows, tmp_path / "all", 4)
    src.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for f in files[:2]:
        (src / f.name).write_bytes(f.read_bytes())
    feed = es.read_feed_stream(spark, str(src), max_files_per_trigger=1)
    es.ingest_stream(es.parse_feed(feed), out, ck, available_now=True)
    first = es.read_ingested_stream(spark, out).count()
    assert 0 < first < len(feed_rows)
    for f in files[2:]:
        (src / f.name).write_bytes(f.read_bytes())
    feed = es.read_feed_stream(spark, str(src), max_files_per_trigger=1)
    es.ingest_stream(es.parse_feed(feed), out, ck, available_now=True)
    got = Counter(tuple(r) for r in es.read_ingested_stream(spark, out).collect())
    want = Counter(tuple(r) for r in _expected(spark, feed_rows).collect())
    assert got == want


def test_running_counts_survive_restart(spark, feed_rows, tmp_path):
    src = tmp_path / "feed"
    files = _stage(feed_rows, tmp_path / "all", 3)
    src.mkdir()
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    (src / files[0].name).write_bytes(files[0].read_bytes())
    stream = es.line_counts(es.parse_feed(es.read_feed_stream(spark, str(src))))
    es.run_to_updates(stream, out, ck)
    for f in files[1:]:
        (src / f.name).write_bytes(f.read_bytes())
    stream = es.line_counts(es.parse_feed(es.read_feed_stream(spark, str(src), max_files_per_trigger=1)))
    es.run_to_updates(stream, out, ck)
    es.run_to_updates(stream, out, ck)  # restart with nothing new: the latest counts stay readable
    r = es.read_latest(spark, out, stream.schema, []).first()
    exp = _expected(spark, feed_rows)
    assert (r["lines"], r["accepted"]) == (len(feed_rows), exp.where("ok").count())
    assert r["rejected"] == r["lines"] - r["accepted"]


def test_keyed_running_counts_across_batches(spark, feed_rows, tmp_path):
    src = tmp_path / "feed"
    _stage(feed_rows, src, 4)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    stream = es.status_counts(es.parse_feed(es.read_feed_stream(spark, str(src), max_files_per_trigger=1)))
    es.run_to_updates(stream, out, ck)
    got = {r["response_code"]: r["n"] for r in es.read_latest(spark, out, stream.schema, ["response_code"]).collect()}
    exp = _expected(spark, feed_rows).where("ok").groupBy("response_code").count().collect()
    assert got == {r["response_code"]: r["count"] for r in exp}


def test_company_interest_survives_restart(spark, feed_rows, tmp_path):
    feed = Counter(f["cik"] for ok, f in (brute.edgar_parse(r["value"]) for r in feed_rows) if ok)
    ciks = sorted(feed)
    # Made-up history of four days: one company's requests, another's on one day, and one that the feed lacks.
    history = [(day, ciks[0]) for day in "1234" for _ in range(int(day))] + [("2", ciks[1]), ("3", "none")]
    usual = es.usual_requests(spark.createDataFrame(history, "day string, cik string"))
    _stage(feed_rows, tmp_path / "all", 4)
    (tmp_path / "feed").mkdir()
    for part in range(4):
        name = f"part-{part:03d}.parquet"
        (tmp_path / "feed" / name).write_bytes((tmp_path / "all" / name).read_bytes())
        stream = es.company_interest(es.parse_feed(es.read_feed_stream(spark, str(tmp_path / "feed"))), usual)
        es.run_to_updates(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    mean = {ciks[0]: 2.5, ciks[1]: 0.25}
    got = {tuple(r) for r in es.read_latest(spark, str(tmp_path / "out"), stream.schema, ["cik"]).collect()}
    assert got == {(cik, n, mean.get(cik, 0.0), n / mean[cik] if cik in mean else None) for cik, n in feed.items()}


def test_company_interest_over_stored_logs(spark, data_dir):
    logs = [(day, f["cik"]) for _, day, _, _, _, ok, f in brute.edgar_parsed(data_dir) if ok]
    days, history = len({day for day, _ in logs}), Counter(cik for _, cik in logs)
    lines = pq.read_table(f"{data_dir}/edgar_feed.parquet")["value"].to_pylist()
    feed = Counter(f["cik"] for ok, f in map(brute.edgar_parse, lines) if ok)
    got = {r.cik: (r.n, r.usual, r.ratio) for r in stream_jobs.stream_company_interest(spark, data_dir).collect()}
    assert got == {cik: (n, history[cik] / days, n / (history[cik] / days) if history[cik] else None) for cik, n in feed.items()}


def plain_alerts(rows, limit):
    """``(ip, date) -> (seq, received_at)`` of the line after ``limit`` distinct ones."""
    first, lines = {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        first.setdefault(r["value"], (r["seq"], r["received_at"]))
    for value, arrival in first.items():
        ok, f = brute.edgar_parse(value)
        if ok:
            lines.setdefault((f["ip"], f["date"]), []).append(arrival)
    return {key: sorted(found)[limit] for key, found in lines.items() if len(found) > limit}


def test_robot_alerts(spark, data_dir, feed_rows):
    got = {(r.ip, r.date): (r.seq, r.received_at) for r in stream_jobs.stream_robot_alerts(spark, data_dir).collect()}
    assert got == plain_alerts(feed_rows, 50)


def test_robot_alerts_take_few_columns_and_missing_numbers(spark, tmp_path):
    # Made-up EDGAR lines for the test, some with equal numbers or without a time of arrival.
    line = "1.2.3.abc,2024-04-01,10:00:00,500.0,{},0001-24-1,a.htm,200.0,10.0,0.0,0.0,0.0,1.0,0.0,"
    at = dt.datetime(2024, 4, 1, 10)
    rows = [(1, at, line.format(1)), (1, None, line.format(1)), (2, None, line.format(2)), (2, at, line.format(3)), (4, at, line.format(4))]
    spark.createDataFrame(rows, es.FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "feed"))
    stream = es.robot_alerts(es.parse_feed(es.read_feed_stream(spark, str(tmp_path / "feed"))), requests=3)
    counted = stream._jdf.queryExecution().analyzed().child()
    assert {counted.child().output().apply(i).name() for i in range(counted.child().output().size())} == {"ip", "date", "line"}
    es.run_to_updates(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = es.read_latest(spark, str(tmp_path / "out"), stream.schema, ["ip", "date"]).collect()
    assert [tuple(r) for r in got] == [("1.2.3.abc", dt.date(2024, 4, 1), 4, at)]


def test_robot_alerts_survive_restart_and_disorder(spark, feed_rows, tmp_path):
    # Later lines come first, and the first lines are sent again at the end.
    last = feed_rows[-1]["seq"]
    rows = feed_rows[len(feed_rows) // 2:] + feed_rows[: len(feed_rows) // 2]
    rows += [dict(r, seq=last + 1 + i) for i, r in enumerate(feed_rows[:40])]
    _stage(rows, tmp_path / "all", 3)
    (tmp_path / "feed").mkdir()
    for part in ("part-000.parquet", "part-001.parquet", "part-002.parquet"):
        (tmp_path / "feed" / part).write_bytes((tmp_path / "all" / part).read_bytes())
        stream = es.robot_alerts(es.parse_feed(es.read_feed_stream(spark, str(tmp_path / "feed"))), requests=2)
        es.run_to_updates(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = es.read_latest(spark, str(tmp_path / "out"), stream.schema, ["ip", "date"]).collect()
    want = plain_alerts(rows, 2)
    assert {(r.ip, r.date): (r.seq, r.received_at) for r in got} == want and want


def test_dedup_keeps_first_arrival_across_batches(spark, feed_rows, tmp_path):
    # Made-up resends: the first rows are sent again after the last one, with new sequence numbers.
    last = max(r["seq"] for r in feed_rows)
    resent = [dict(r, seq=last + 1 + i) for i, r in enumerate(feed_rows[:25])]
    rows = feed_rows + resent
    src = tmp_path / "feed"
    _stage(rows, src, 5)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    es.dedup_stream(es.read_feed_stream(spark, str(src), max_files_per_trigger=2), out, ck)
    got = sorted(tuple(r) for r in es.read_deduplicated(spark, out).collect())
    first = {}
    for r in rows:
        if r["value"] == HEADER:
            continue
        if r["value"] not in first or r["seq"] < first[r["value"]][0]:
            first[r["value"]] = (r["seq"], r["received_at"], r["value"])
    assert got == sorted(first.values())


def test_uncommitted_attempt_is_ignored_and_replay_skipped(spark, tmp_path):
    out = str(tmp_path / "out")
    schema = "seq bigint, received_at timestamp_ntz, value string"
    rows = spark.createDataFrame([(1, None, "a"), (2, None, "b")], schema)
    # An attempt that died before its commit record: data files but no commit.
    rows.write.parquet(f"{out}/data/batch=0/attempt=deadbeef")
    es._write_batch(rows.where("seq = 1"), out, 0)
    es._write_batch(rows, out, 0)  # replay of a committed batch: skipped
    es._write_batch(rows.where("seq = 2"), out, 1)
    got = sorted((r["batch"], r["seq"]) for r in es.read_batches(spark, out, schema).collect())
    assert got == [(0, 1), (1, 2)]


def test_text_files_stream_through_the_parse(spark, tmp_path):
    from logsift.functions.edgar import HEADER

    src = tmp_path / "landing"
    src.mkdir()
    # Made-up EDGAR lines for the test.
    good = "1.2.3.abc,2024-04-15,10:00:00,500.0,1.0,0001-24-1,a.htm,200.0,10.0,0.0,0.0,0.0,1.0,0.0,"
    (src / "a.log").write_text(HEADER + "\n" + good + "\n")
    (src / "b.log").write_text(good.replace("200.0", "404.0") + "\nnot a log line\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    parsed = edgar_ops.parse_edgar(es.read_text_stream(spark, str(src), max_files_per_trigger=1), keep_raw=True)
    es.run_to_files(parsed.select("raw", "ok", "response_code"), out, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted([(HEADER, False, None), (good, True, 200),
                          (good.replace("200.0", "404.0"), True, 404), ("not a log line", False, None)])


def test_watermark_finalises_windows_and_drops_very_late_lines(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    def line(t):
        # Made-up EDGAR line stamped at time t.
        return f"1.2.3.abc,2024-04-15,{t},500.0,1.0,0001-24-1,a.htm,200.0,10.0,0.0,0.0,0.0,1.0,0.0,"

    src = tmp_path / "feed"
    src.mkdir()
    schema = pa.schema([("seq", pa.int64()), ("received_at", pa.timestamp("us")), ("value", pa.string())])
    at = dt.datetime(2024, 4, 15, 12, 0)
    batches = [
        ["10:00:00", "10:02:00", "10:21:00"],      # the watermark moves to 10:11
        ["10:12:00", "10:40:00"],                  # [10:00, 10:05) is final; the watermark moves to 10:30
        ["10:03:00"],                              # too late for a final window: dropped
    ]
    seq = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            rows.append({"seq": seq, "received_at": at, "value": line(t)})
            seq += 1
        part = src / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), part)
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))  # the stream takes files in the order of these times
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = es.windowed_hits(es.parse_feed(es.read_feed_stream(spark, str(src), max_files_per_trigger=1)))
    es.run_to_files(stream, out, ck)
    got = {r["window_start"].time().isoformat(): r["n"] for r in spark.read.parquet(out).collect()}
    assert got == {"10:00:00": 2, "10:10:00": 1, "10:20:00": 1}
