"""Reference SQL for the CLF jobs, in DuckDB's dialect.

Each constant states what one CLF job returns, over a view ``access_lines``
with the staged table's columns.  It is an independent restatement of the
job: per-field ``regexp_extract`` with named groups and ``strptime`` instead
of the single-pass rewrite and ``make_timestamp`` used in Spark.  Tests run
both and compare.  Queries whose result SQL cannot state (sketches, ingest
side effects) have no constant.
"""

from __future__ import annotations

from logsift.functions.clf import GRAMMARS

_WS = r"\t\n\v\f\r "
_FIELDS9 = "['host','client_id','user_id','stamp','method','request','protocol','code','size']"


def re2_pattern(grammar: str) -> str:
    """A grammar in RE2 syntax: ASCII whitespace spelt out, ``$`` allowing a final LF."""
    p = GRAMMARS[grammar].replace(r"\S", f"[^{_WS}]").replace(r"\s", f"[{_WS}]")
    if p.endswith("$"):
        p = p[:-1] + r"\n?$"
    return p.replace("'", "''")


def _stamp(s: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(substr({s}, 1, 20), '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(substr({s}, 1, 20), '%d/%b/%Y:%H:%M:%S') END"
    )


def _size(s: str) -> str:
    return f"CASE WHEN {s} = '-' THEN 0::BIGINT WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS BIGINT) END"


def _record_cte(grammar: str, src: str = "access_lines") -> str:
    p = re2_pattern(grammar)
    return f"""
SELECT path, line_no, value,
       coalesce(regexp_matches(value, '{p}'), false) AS m,
       regexp_extract(value, '{p}', {_FIELDS9}) AS g
FROM {src}"""


def _record_select(m: str, g: str) -> tuple[str, dict[str, str]]:
    ok = f"({m} AND {_stamp(g + '.stamp')} IS NOT NULL AND {_size(g + '.size')} IS NOT NULL)"
    cols = {
        "host": f"{g}.host", "client_id": f"{g}.client_id", "user_id": f"{g}.user_id",
        "date_time": _stamp(g + ".stamp"), "method": f"{g}.method", "request": f"{g}.request",
        "protocol": f"{g}.protocol", "response_code": f"TRY_CAST({g}.code AS INTEGER)",
        "content_size": _size(g + ".size"),
    }
    return ok, cols


def single_grammar_sql(grammar: str) -> str:
    """SQL for one record grammar applied on its own: path, line_no, ok and the nine fields."""
    ok, cols = _record_select("r.m", "r.g")
    body = ",\n       ".join(f"CASE WHEN {ok} THEN {c} END AS {n}" for n, c in cols.items())
    return f"""WITH r AS ({_record_cte(grammar)})
SELECT path, line_no, coalesce({ok}, false) AS ok,
       {body}
FROM r"""


HOST_REQUEST_SQL = f"""WITH r AS (
SELECT path, line_no, coalesce(regexp_matches(value, '{re2_pattern("host_request")}'), false) AS m,
       regexp_extract(value, '{re2_pattern("host_request")}', ['host','request']) AS g
FROM access_lines)
SELECT path, line_no, m AS ok, CASE WHEN m THEN g.host END AS host, CASE WHEN m THEN g.request END AS request
FROM r"""

PARSE_BASIC_SQL = single_grammar_sql("basic")
PARSE_MULTIWORD_SQL = single_grammar_sql("multiword")
PARSE_WITH_PROTOCOL_SQL = single_grammar_sql("with_protocol")
PARSE_NO_PROTOCOL_SQL = single_grammar_sql("no_protocol")


def _tiered_cte() -> str:
    p1, p2, p3 = (re2_pattern(g) for g in ("with_protocol", "no_protocol", "host_request"))
    ok1, c1 = _record_select("m1", "g1")
    ok2, c2 = _record_select("m2", "g2")
    fields = []
    for n in c1:
        extra = f" WHEN h3 THEN g3.{n}" if n in ("host", "request") else ""
        fields.append(f"CASE WHEN ok1 THEN {c1[n]} WHEN ok2 THEN {c2[n]}{extra} END AS {n}")
    sep = ",\n       "
    return f"""x AS (
SELECT path, line_no, value AS raw,
       coalesce(regexp_matches(value, '{p1}'), false) AS m1, regexp_extract(value, '{p1}', {_FIELDS9}) AS g1,
       coalesce(regexp_matches(value, '{p2}'), false) AS m2, regexp_extract(value, '{p2}', {_FIELDS9}) AS g2,
       coalesce(regexp_matches(value, '{p3}'), false) AS h3, regexp_extract(value, '{p3}', ['host','request']) AS g3
FROM access_lines),
y AS (SELECT *, coalesce({ok1}, false) AS ok1, coalesce({ok2}, false) AS ok2 FROM x),
parsed AS (
SELECT path, line_no, raw,
       CASE WHEN ok1 THEN 'with_protocol' WHEN ok2 THEN 'no_protocol' WHEN h3 THEN 'host_request' ELSE 'unparsed' END AS tier,
       ok1 OR ok2 AS ok,
       {sep.join(fields)}
FROM y),
records AS (SELECT * FROM parsed WHERE ok)"""


PARSED_CTE = "WITH " + _tiered_cte()

PARSE_TIERED_SQL = PARSED_CTE + """
SELECT path, line_no, raw, tier, ok, host, client_id, user_id, date_time, method, request, protocol,
       response_code, content_size FROM parsed"""

MERGE_TIERS_SQL = PARSED_CTE + """
SELECT path, line_no, tier, host, client_id, user_id, date_time, method, request, protocol, response_code,
       content_size FROM records"""

REJECTS_SQL = PARSED_CTE + "\nSELECT path, line_no, tier, raw FROM parsed WHERE NOT ok"

PARSE_SUMMARY_SQL = PARSED_CTE + """
SELECT count(*)::BIGINT AS total, count_if(ok)::BIGINT AS accepted, count_if(NOT ok)::BIGINT AS rejected FROM parsed"""

TIER_COUNTS_SQL = PARSED_CTE + "\nSELECT tier, count(*)::BIGINT AS lines FROM parsed GROUP BY tier"

REJECT_SAMPLE_SQL = PARSED_CTE + """
SELECT path, line_no, tier, raw FROM parsed WHERE NOT ok ORDER BY path, line_no LIMIT 20"""

GRAMMAR_COMPARISON_SQL = "WITH " + ",\n".join(
    f"g{i} AS ({single_grammar_sql(g)})" for i, g in enumerate(["basic", "multiword", "with_protocol", "no_protocol"])
) + f""",
g4 AS ({HOST_REQUEST_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grammar, count(*)::BIGINT AS lines, count_if(ok)::BIGINT AS accepted, "
    f"count_if(NOT ok)::BIGINT AS rejected FROM g{i}"
    for i, g in enumerate(["basic", "multiword", "with_protocol", "no_protocol", "host_request"])
)

FIELD_DOMAINS_SQL = PARSED_CTE + """
SELECT field, value FROM (
  SELECT DISTINCT 'method' AS field, method AS value, NULL::BIGINT AS k FROM records
  UNION ALL SELECT DISTINCT 'response_code', CAST(response_code AS VARCHAR), response_code FROM records
  UNION ALL SELECT DISTINCT 'protocol', protocol, NULL FROM records)
ORDER BY field, k, value"""

DAILY_STATUS_COUNTS_SQL = PARSED_CTE + """
SELECT CAST(date_time AS DATE) AS day, count(*)::BIGINT AS total,
       count_if(response_code = 200)::BIGINT AS ok, count_if(response_code = 404)::BIGINT AS not_found,
       (count(*) - count_if(response_code = 200) - count_if(response_code = 404))::BIGINT AS others
FROM records GROUP BY 1 ORDER BY 1"""

DAILY_STATUS_SHARES_SQL = PARSED_CTE + """
, d AS (SELECT CAST(date_time AS DATE) AS day, count(*) AS total, count_if(response_code = 200) AS ok,
       count_if(response_code = 404) AS not_found FROM records GROUP BY 1)
SELECT day, ok / total AS ok_share, not_found / total AS not_found_share,
       (total - ok - not_found) / total AS others_share FROM d ORDER BY day"""

WEEKDAY_PROFILE_SQL = PARSED_CTE + """
, d AS (SELECT CAST(date_time AS DATE) AS day, count(*) AS total, count_if(response_code = 404) AS not_found
        FROM records GROUP BY 1)
SELECT CAST(isodow(day) AS INTEGER) AS weekday, count(*)::BIGINT AS days, sum(total)::BIGINT AS total,
       sum(not_found)::BIGINT AS not_found, sum(total) / count(*) AS mean_per_day
FROM d GROUP BY 1 ORDER BY 1"""


HOURLY_PROFILE_SQL = PARSED_CTE + """
SELECT CAST(hour(date_time) AS INTEGER) AS hour, count(*)::BIGINT AS n,
       count_if(response_code = 404)::BIGINT AS not_found
FROM records GROUP BY 1 ORDER BY 1"""


def _value_counts(col: str) -> str:
    return PARSED_CTE + f"\nSELECT {col}, count(*)::BIGINT AS n FROM records GROUP BY {col}"


HITS_PER_HOST_SQL = _value_counts("host")
HITS_PER_USER_SQL = _value_counts("user_id")
HITS_PER_METHOD_SQL = _value_counts("method")
HITS_PER_REQUEST_SQL = _value_counts("request")
HITS_PER_PROTOCOL_SQL = _value_counts("protocol")
HITS_PER_STATUS_SQL = _value_counts("response_code") + " ORDER BY n DESC, response_code"
DISTINCT_CLIENTS_SQL = PARSED_CTE + "\nSELECT DISTINCT client_id FROM records"
UNIQUE_REQUESTS_SQL = PARSED_CTE + "\nSELECT count(DISTINCT request)::BIGINT AS n FROM records"
TOP_REQUESTS_SQL = HITS_PER_REQUEST_SQL + " ORDER BY n DESC, request LIMIT 10"

LATE_LINES_SQL = PARSED_CTE + """
, w AS (SELECT path, line_no, date_time,
        max(date_time) OVER (PARTITION BY path ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above
        FROM records)
SELECT path, line_no, date_time, CAST(epoch(above) - epoch(date_time) AS BIGINT) AS lag_seconds
FROM w WHERE above > date_time"""


def _size_stats(cond: str) -> str:
    return PARSED_CTE + f"""
SELECT count(content_size)::BIGINT AS n, avg(content_size)::DOUBLE AS mean, stddev_pop(content_size)::DOUBLE AS stdev,
       min(content_size)::BIGINT AS min, max(content_size)::BIGINT AS max
FROM records WHERE {cond}"""


SIZE_STATS_NON_OK_SQL = _size_stats("response_code <> 200")
SIZE_STATS_OK_SQL = _size_stats("response_code = 200")
SIZE_STATS_OK_NONZERO_SQL = _size_stats("response_code = 200 AND content_size > 0")

SIZE_HISTOGRAM_SQL = PARSED_CTE + """
, v AS (SELECT CAST(content_size AS DOUBLE) AS x FROM records WHERE response_code = 200 AND content_size > 0),
b AS (SELECT CASE WHEN x >= 1e8 THEN 7 ELSE CAST(floor(log10(x)) AS INTEGER) END AS bin FROM v
      WHERE x >= 1 AND x <= 1e8),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(8) t(i))
SELECT bins.bin, pow(10, bins.bin)::DOUBLE AS lo, pow(10, bins.bin + 1)::DOUBLE AS hi,
       count(b.bin)::BIGINT AS n
FROM bins LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin ORDER BY bins.bin"""

NOT_FOUND_SUMMARY_SQL = PARSED_CTE + """
SELECT count(*)::BIGINT AS n, count(DISTINCT request)::BIGINT AS distinct_requests FROM records WHERE response_code = 404"""

_RATIO = PARSED_CTE + """
, r AS (SELECT request, count_if(response_code = 404)::BIGINT AS not_found, count(*)::BIGINT AS total,
        count_if(response_code = 404) / count(*) AS ratio FROM records GROUP BY request)"""

NOT_FOUND_RATIO_SQL = _RATIO + "\nSELECT request, not_found, total, ratio FROM r"
MOST_FAILING_REQUESTS_SQL = NOT_FOUND_RATIO_SQL + " ORDER BY ratio DESC, request LIMIT 10"
LEAST_FAILING_REQUESTS_SQL = NOT_FOUND_RATIO_SQL + " ORDER BY ratio, request LIMIT 10"
TOP_NOT_FOUND_SQL = PARSED_CTE + """
SELECT request, count(*)::BIGINT AS n FROM records WHERE response_code = 404 GROUP BY request
ORDER BY n DESC, request LIMIT 10"""

TOP_HOSTS_NOT_FOUND_SQL = PARSED_CTE + """
SELECT host, count(*)::BIGINT AS n FROM records WHERE response_code = 404 GROUP BY host
ORDER BY n DESC, host LIMIT 10"""

NOT_FOUND_RATIO_HISTOGRAM_SQL = _RATIO + """
, s AS (SELECT min(ratio) AS lo0, max(ratio) AS hi0, (max(ratio) - min(ratio)) / 100 AS w FROM r),
b AS (SELECT CASE WHEN s.lo0 = s.hi0 THEN 0 ELSE LEAST(CAST(floor((r.ratio - s.lo0) / s.w) AS INTEGER), 99) END AS bin
      FROM r, s),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(100) t(i), s WHERE s.lo0 IS NOT NULL AND (s.lo0 < s.hi0 OR i = 0))
SELECT bins.bin,
       CASE WHEN s.lo0 = s.hi0 THEN s.lo0 ELSE s.lo0 + bins.bin * s.w END AS lo,
       CASE WHEN s.lo0 = s.hi0 OR bins.bin = 99 THEN s.hi0 ELSE s.lo0 + (bins.bin + 1) * s.w END AS hi,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin)::BIGINT AS n
FROM bins, s ORDER BY bins.bin"""

MISSING_RESOURCE_HISTORY_SQL = PARSED_CTE + """
, served AS (SELECT request, max(date_time) AS last_served FROM records WHERE response_code IN (200, 304) GROUP BY request)
SELECT r.request, count(*)::BIGINT AS not_found, any_value(s.last_served) AS last_served,
       count_if(s.last_served IS NULL OR r.date_time > s.last_served)::BIGINT AS failures_since,
       min(r.date_time) FILTER (s.last_served IS NULL OR r.date_time > s.last_served) AS missing_since,
       CASE WHEN any_value(s.last_served) IS NULL THEN 'never served'
            WHEN max(r.date_time) > any_value(s.last_served) THEN 'gone' ELSE 'served again' END AS state
FROM records r LEFT JOIN served s USING (request) WHERE r.response_code = 404 GROUP BY r.request"""

REJECT_SHAPES_SQL = PARSED_CTE + f"""
, cut AS (SELECT raw, regexp_extract_all(raw, '[^{_WS}\\[\\]"]+|[{_WS}\\[\\]"]') AS parts FROM parsed WHERE NOT ok)
SELECT coalesce(array_to_string(list_transform(parts, lambda p:
         CASE WHEN p = '-' OR regexp_full_match(p, '[{_WS}\\[\\]"]') THEN p
              WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN '9' ELSE 'a' END), ''), '') AS shape,
       count(*)::BIGINT AS n, min(raw) AS example
FROM cut GROUP BY 1"""

_SITES = PARSED_CTE + "\n, sites AS (SELECT split_part(path, '/', 1) AS site, * FROM records)"

OUTAGES_SQL = _SITES + """
, t AS (SELECT DISTINCT site, date_time FROM sites),
s AS (SELECT site, lag(date_time) OVER (PARTITION BY site ORDER BY date_time) AS quiet_from, date_time AS quiet_until FROM t),
r AS (SELECT *, date_diff('second', quiet_from, quiet_until)::BIGINT AS seconds FROM s WHERE quiet_from IS NOT NULL)
SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY seconds DESC, quiet_from) AS INTEGER) AS rank,
       quiet_from, quiet_until, seconds FROM r QUALIFY rank <= 10"""

MONTHLY_SITE_REPORT_SQL = _SITES + """
, m AS (SELECT *, CAST(date_trunc('month', date_time) AS DATE) AS month FROM sites),
d AS (SELECT site, month, CAST(date_time AS DATE) AS busiest_day FROM m GROUP BY site, month, busiest_day
      QUALIFY row_number() OVER (PARTITION BY site, month ORDER BY count(*) DESC, busiest_day) = 1),
q AS (SELECT site, month, request AS top_missing FROM m WHERE response_code = 404 GROUP BY site, month, request
      QUALIFY row_number() OVER (PARTITION BY site, month ORDER BY count(*) DESC, request) = 1),
t AS (SELECT site, month, count(*)::BIGINT AS requests, count_if(response_code = 404)::BIGINT AS not_found,
             sum(content_size)::DECIMAL(38, 0) AS bytes, count(DISTINCT request)::BIGINT AS resources FROM m GROUP BY ALL)
SELECT site, month, requests, not_found, bytes, resources, busiest_day, top_missing
FROM t LEFT JOIN d USING (site, month) LEFT JOIN q USING (site, month)"""

READ_LINES_SQL = "SELECT path, line_no, value FROM access_lines"

# Query name -> reference SQL.
CLF_SQL = {
    "clf_read_lines": READ_LINES_SQL,
    "clf_missing_resource_history": MISSING_RESOURCE_HISTORY_SQL,
    "clf_reject_shapes": REJECT_SHAPES_SQL,
    "clf_outages": OUTAGES_SQL,
    "clf_monthly_site_report": MONTHLY_SITE_REPORT_SQL,
    "clf_parse_basic": PARSE_BASIC_SQL,
    "clf_parse_multiword": PARSE_MULTIWORD_SQL,
    "clf_parse_with_protocol": PARSE_WITH_PROTOCOL_SQL,
    "clf_parse_no_protocol": PARSE_NO_PROTOCOL_SQL,
    "clf_parse_host_request": HOST_REQUEST_SQL,
    "clf_parse_tiered": PARSE_TIERED_SQL,
    "clf_merge_tiers": MERGE_TIERS_SQL,
    "clf_rejects": REJECTS_SQL,
    "clf_parse_summary": PARSE_SUMMARY_SQL,
    "clf_tier_counts": TIER_COUNTS_SQL,
    "clf_reject_sample": REJECT_SAMPLE_SQL,
    "clf_grammar_comparison": GRAMMAR_COMPARISON_SQL,
    "clf_field_domains": FIELD_DOMAINS_SQL,
    "clf_daily_status_counts": DAILY_STATUS_COUNTS_SQL,
    "clf_daily_status_shares": DAILY_STATUS_SHARES_SQL,
    "clf_weekday_profile": WEEKDAY_PROFILE_SQL,
    "clf_hourly_profile": HOURLY_PROFILE_SQL,
    "clf_hits_per_host": HITS_PER_HOST_SQL,
    "clf_distinct_clients": DISTINCT_CLIENTS_SQL,
    "clf_hits_per_user": HITS_PER_USER_SQL,
    "clf_hits_per_method": HITS_PER_METHOD_SQL,
    "clf_hits_per_request": HITS_PER_REQUEST_SQL,
    "clf_unique_requests": UNIQUE_REQUESTS_SQL,
    "clf_hits_per_protocol": HITS_PER_PROTOCOL_SQL,
    "clf_hits_per_status": HITS_PER_STATUS_SQL,
    "clf_top_requests": TOP_REQUESTS_SQL,
    "clf_late_lines": LATE_LINES_SQL,
    "clf_size_stats_non_ok": SIZE_STATS_NON_OK_SQL,
    "clf_size_stats_ok": SIZE_STATS_OK_SQL,
    "clf_size_stats_ok_nonzero": SIZE_STATS_OK_NONZERO_SQL,
    "clf_size_histogram": SIZE_HISTOGRAM_SQL,
    "clf_not_found_summary": NOT_FOUND_SUMMARY_SQL,
    "clf_not_found_ratio": NOT_FOUND_RATIO_SQL,
    "clf_not_found_ratio_histogram": NOT_FOUND_RATIO_HISTOGRAM_SQL,
    "clf_top_not_found": TOP_NOT_FOUND_SQL,
    "clf_top_hosts_not_found": TOP_HOSTS_NOT_FOUND_SQL,
    "clf_most_failing_requests": MOST_FAILING_REQUESTS_SQL,
    "clf_least_failing_requests": LEAST_FAILING_REQUESTS_SQL,
}
