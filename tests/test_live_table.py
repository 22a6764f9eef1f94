"""The merged table holds staged logs and, for days without any, the live feed."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logsift.functions.edgar import HEADER, RECORD_FIELDS
from logsift.plans import live_table
from tests import brute

ARCHIVES = "path string, modification_time timestamp_ntz, length bigint, content binary"


def record(values, *before):
    return (*before, *(values[c] for c in RECORD_FIELDS))


def files(folder):
    return {str(p.relative_to(folder)) for part in ("records", "commits") for p in Path(folder, part).rglob("*")}


def test_staged_logs_and_feed(spark, data_dir, tmp_path):
    logs = brute.edgar_parsed(data_dir)
    want = Counter(record(f, day, source) for _, day, source, _, _, ok, f in logs if ok)
    staged_days = {row[1] for row in brute.day_source_rows(data_dir)}
    live = [brute.edgar_parse(v) for v in set(pq.read_table(f"{data_dir}/edgar_feed.parquet")["value"].to_pylist()) - {HEADER}]
    want += Counter(record(f, f["date"], "feed") for ok, f in live if ok and f["date"] not in staged_days)
    merged = live_table.merge_live_records(spark, data_dir, str(tmp_path))
    assert merged.columns == ["day", "source", *RECORD_FIELDS]
    assert Counter(map(tuple, merged.collect())) == want and {key[1] for key in want} == {"csv", "zip", "feed"}
    before = files(tmp_path)
    again = live_table.merge_live_records(spark, data_dir, str(tmp_path))
    assert Counter(map(tuple, again.collect())) == want and files(tmp_path) == before


def line(day, cik):
    """A log line made up for the test."""
    return f"10.1.2.abc,{day},10:00:00,500.0,{cik},0001-24-01,x.htm,200.0,5.0,0.0,0.0,0.0,1.0,0.0,win"


@pytest.fixture
def merge(spark, tmp_path):
    def run(logs, live):
        lines = [(path, i, v) for path, values in logs.items() for i, v in enumerate(values, 1)]
        records = [record(brute.edgar_parse(v)[1]) for v in live]
        schema = ", ".join(x for x in live_table.ROW_SCHEMA.split(", ") if x.split()[0] in RECORD_FIELDS)
        table = live_table.merge_records(
            spark.createDataFrame(lines, "path string, line_no bigint, value string"), spark.createDataFrame([], ARCHIVES),
            spark.createDataFrame(records, schema), str(tmp_path))
        return Counter((str(r.day), r.source, r.cik) for r in table.collect())

    return run


def test_days_are_replaced(merge, tmp_path):
    first, second, third = "2024-04-15", "2024-04-16", "2024-04-17"
    assert merge({}, []) == {}
    # Equal live records are different requests, and all of them count.
    assert merge({}, [line(first, 1), line(first, 1), line(second, 2)]) == {(first, "feed", "1"): 2, (second, "feed", "2"): 1}
    # More arrives for one day: that day's live records are written anew, the other's are kept.
    assert merge({}, [line(first, 1), line(second, 2), line(second, 3)]) == {
        (first, "feed", "1"): 1, (second, "feed", "2"): 1, (second, "feed", "3"): 1}
    # A server's log of the first day is staged, with other lines, and a late line of the day before.
    log = {"n1/log20240415.csv": [HEADER, line(first, 7), line("2024-04-14", 8)]}
    want = {(first, "csv", "7"): 1, (first, "csv", "8"): 1, (second, "feed", "2"): 1}
    assert merge(log, [line(first, 1), line(second, 2)]) == want
    before = files(tmp_path)
    assert merge(log, [line(first, 1), line(second, 2)]) == want and files(tmp_path) == before
    # Another server's log joins it; the first one has grown; a log without good lines still replaces its day.
    log = {"n1/log20240415.csv": [*log["n1/log20240415.csv"], line(first, 9)], "n2/log20240415.csv": [line(first, 7)],
           "n2/log20240416.csv": ["bad"]}
    assert merge(log, [line(first, 1), line(second, 2), line(third, 4)]) == {
        (first, "csv", "7"): 2, (first, "csv", "8"): 1, (first, "csv", "9"): 1, (third, "feed", "4"): 1}


def test_a_run_that_stopped_before_its_commit_is_not_read(spark, merge, tmp_path, monkeypatch):
    day = "2024-04-15"
    want = merge({}, [line(day, 1)])

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(type(spark.range(1)), "coalesce", stop)  # the commit is written as one file
        merge({}, [line(day, 1), line(day, 2)])
    assert len({p.split("/")[1] for p in files(tmp_path) if p.startswith("records/run=")}) == 2
    assert merge({}, [line(day, 1)]) == want
    assert merge({}, [line(day, 1), line(day, 2)]) == {(day, "feed", "1"): 1, (day, "feed", "2"): 1}
