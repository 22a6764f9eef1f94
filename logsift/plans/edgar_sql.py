"""Reference SQL for the EDGAR jobs that SQL can state, in DuckDB's dialect.

Views ``edgar_lines`` and ``edgar_feed`` have the staged tables' columns.
Jobs over the zip archives have no constant: the archives must be opened
first, which SQL cannot do; tests check those against a plain-Python run.
"""

from __future__ import annotations

from logsift.functions.edgar import HEADER, LENIENT_FIELDS, STRICT_OVERRIDES, _java_field


def _line_regex(strict: bool) -> str:
    fields = [STRICT_OVERRIDES.get(n, p) if strict else p for n, p in LENIENT_FIELDS]
    return ",".join(_java_field(p) for p in fields).replace("'", "''")


def parse_sql(source: str, keys: str, strict: bool = False) -> str:
    """Parse ``value`` of ``source``: the ``keys`` columns, ``raw``, ``ok`` and the 11 columns."""
    rx = _line_regex(strict)
    clock = ("(try_cast(substr(f[3], 1, 2) AS INTEGER) <= 23 AND try_cast(substr(f[3], 4, 2) AS INTEGER) <= 59 "
             "AND try_cast(substr(f[3], 7, 2) AS INTEGER) <= 59)")
    cols = {
        "ip": "f[1]", "date": "d", "time": "f[3]", "zone": "f[4]", "cik": "f[5]", "accession": "f[6]",
        "filename": "f[7]", "response_code": "code", "content_size": "sz", "idx": "starts_with(f[10], '1')",
        "browser": "CASE WHEN f[15] = '' THEN 'not_found' ELSE f[15] END",
    }
    body = ",\n       ".join(f"CASE WHEN ok THEN {c} END AS {n}" for n, c in cols.items())
    return f"""(WITH p AS (
SELECT {keys}, value, coalesce(regexp_full_match(value, '{rx}'), false) AS m, string_split(value, ',') AS f
FROM {source}),
c AS (
SELECT *, try_cast(f[2] AS DATE) AS d, try_cast(split_part(f[8], '.', 1) AS INTEGER) AS code,
       CASE WHEN f[9] = '' THEN 0.0::DOUBLE ELSE try_cast(f[9] AS DOUBLE) END AS sz, {clock} AS clock
FROM p),
o AS (SELECT *, coalesce(m AND d IS NOT NULL AND clock AND code IS NOT NULL AND sz IS NOT NULL, false) AS ok FROM c)
SELECT {keys}, value AS raw, ok,
       {body}
FROM o)"""


_RECORD = "ip, date, time, zone, cik, accession, filename, response_code, content_size, idx, browser"
_HEADER = HEADER.replace("'", "''")

DROP_HEADER_SQL = f"SELECT path, line_no, value FROM edgar_lines WHERE value IS DISTINCT FROM '{_HEADER}'"
PARSE_LENIENT_SQL = f"SELECT path, line_no, ok, {_RECORD} FROM {parse_sql('edgar_lines', 'path, line_no')}"
PARSE_STRICT_SQL = f"SELECT path, line_no, ok, {_RECORD} FROM {parse_sql('edgar_lines', 'path, line_no', True)}"

_FEED = parse_sql("edgar_feed", "seq, received_at")
_INSTANT = "(date + CAST(time AS TIME))"

STREAM_INGEST_SQL = f"SELECT seq, received_at, ok, raw, {_RECORD} FROM {_FEED}"
STREAM_REJECT_COUNTS_SQL = f"""SELECT count(*)::BIGINT AS lines, count_if(ok)::BIGINT AS accepted,
       count_if(NOT ok)::BIGINT AS rejected FROM {_FEED}"""
STREAM_STATUS_COUNTS_SQL = f"SELECT response_code, count(*)::BIGINT AS n FROM {_FEED} WHERE ok GROUP BY 1"
STREAM_MINUTE_HITS_SQL = f"""SELECT date_trunc('minute', {_INSTANT}) AS window_start, count(*)::BIGINT AS n
FROM {_FEED} WHERE ok GROUP BY 1"""
FEED_LATE_LINES_SQL = f"""SELECT seq, received_at, {_INSTANT} AS instant,
       (epoch_us(received_at) - epoch_us({_INSTANT})) / 1e6 AS delay_seconds
FROM {_FEED} WHERE ok AND received_at - {_INSTANT} > INTERVAL 10 MINUTE"""
STREAM_LATE_SHARE_SQL = f"""SELECT date_trunc('minute', received_at) AS minute, count(*)::BIGINT AS lines,
       count_if(coalesce(ok AND received_at - {_INSTANT} > INTERVAL 10 MINUTE, false))::BIGINT AS late,
       count_if(coalesce(ok AND received_at - {_INSTANT} > INTERVAL 10 MINUTE, false)) / count(*) AS late_share
FROM {_FEED} GROUP BY 1"""
STREAM_DEDUP_SQL = f"""SELECT min(seq) AS seq, arg_min(received_at, seq) AS received_at, value
FROM edgar_feed WHERE value IS DISTINCT FROM '{_HEADER}' GROUP BY value"""

# Query name -> reference SQL.
EDGAR_SQL = {
    "edgar_drop_header": DROP_HEADER_SQL,
    "edgar_parse_lenient": PARSE_LENIENT_SQL,
    "edgar_parse_strict": PARSE_STRICT_SQL,
    "edgar_stream_ingest": STREAM_INGEST_SQL,
    "edgar_stream_reject_counts": STREAM_REJECT_COUNTS_SQL,
    "edgar_stream_status_counts": STREAM_STATUS_COUNTS_SQL,
    "edgar_stream_minute_hits": STREAM_MINUTE_HITS_SQL,
    "edgar_feed_late_lines": FEED_LATE_LINES_SQL,
    "edgar_stream_dedup": STREAM_DEDUP_SQL,
    "edgar_stream_late_share": STREAM_LATE_SHARE_SQL,
}
