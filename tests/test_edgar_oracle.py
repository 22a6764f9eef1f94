"""EDGAR jobs over staged lines and the feed equal their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from logsift.plans import edgar_reports, stream_jobs
from logsift.plans.edgar_sql import EDGAR_SQL
from tests.oracle import duck, rows_of, same_rows

JOBS = {
    "edgar_drop_header": edgar_reports.drop_header,
    "edgar_parse_lenient": edgar_reports.parse_lenient,
    "edgar_parse_strict": edgar_reports.parse_strict,
    "edgar_stream_ingest": stream_jobs.stream_ingest,
    "edgar_stream_reject_counts": stream_jobs.stream_reject_counts,
    "edgar_stream_status_counts": stream_jobs.stream_status_counts,
    "edgar_stream_minute_hits": stream_jobs.stream_minute_hits,
    "edgar_feed_late_lines": stream_jobs.feed_late_lines,
    "edgar_stream_dedup": stream_jobs.stream_dedup,
    "edgar_stream_late_share": stream_jobs.stream_late_share,
}


def test_every_sql_has_a_job():
    assert set(EDGAR_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, data_dir, name):
    cols, want = duck(data_dir, EDGAR_SQL[name])
    got_cols, got = rows_of(JOBS[name](spark, data_dir))
    assert got_cols == cols
    assert same_rows(got, want)
