"""Every CLF job equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from logsift.plans import clf_reports
from logsift.plans.clf_sql import CLF_SQL
from tests.oracle import duck, rows_of, same_rows

JOBS = {
    "clf_read_lines": clf_reports.read_lines,
    "clf_outages": clf_reports.outages,
    "clf_monthly_site_report": clf_reports.monthly_site_report,
    "clf_missing_resource_history": clf_reports.missing_resource_history,
    "clf_reject_shapes": clf_reports.reject_shapes,
    "clf_parse_basic": clf_reports.parse_basic,
    "clf_parse_multiword": clf_reports.parse_multiword,
    "clf_parse_with_protocol": clf_reports.parse_with_protocol,
    "clf_parse_no_protocol": clf_reports.parse_no_protocol,
    "clf_parse_host_request": clf_reports.parse_host_request,
    "clf_parse_tiered": clf_reports.parse_tiered,
    "clf_merge_tiers": clf_reports.merge_tiers,
    "clf_rejects": clf_reports.rejects,
    "clf_parse_summary": clf_reports.parse_summary,
    "clf_tier_counts": clf_reports.tier_counts,
    "clf_reject_sample": clf_reports.reject_sample,
    "clf_grammar_comparison": clf_reports.grammar_comparison,
    "clf_field_domains": clf_reports.field_domains,
    "clf_daily_status_counts": clf_reports.daily_status_counts,
    "clf_daily_status_shares": clf_reports.daily_status_shares,
    "clf_weekday_profile": clf_reports.weekday_profile,
    "clf_hourly_profile": clf_reports.hourly_profile,
    "clf_hits_per_host": clf_reports.hits_per_host,
    "clf_distinct_clients": clf_reports.distinct_clients,
    "clf_hits_per_user": clf_reports.hits_per_user,
    "clf_hits_per_method": clf_reports.hits_per_method,
    "clf_hits_per_request": clf_reports.hits_per_request,
    "clf_unique_requests": clf_reports.unique_requests,
    "clf_hits_per_protocol": clf_reports.hits_per_protocol,
    "clf_hits_per_status": clf_reports.hits_per_status,
    "clf_top_requests": clf_reports.top_requests,
    "clf_late_lines": clf_reports.late_lines,
    "clf_size_stats_non_ok": clf_reports.size_stats_non_ok,
    "clf_size_stats_ok": clf_reports.size_stats_ok,
    "clf_size_stats_ok_nonzero": clf_reports.size_stats_ok_nonzero,
    "clf_size_histogram": clf_reports.size_histogram,
    "clf_not_found_summary": clf_reports.not_found_summary,
    "clf_not_found_ratio": clf_reports.not_found_ratio,
    "clf_not_found_ratio_histogram": clf_reports.not_found_ratio_histogram,
    "clf_top_not_found": clf_reports.top_not_found,
    "clf_top_hosts_not_found": clf_reports.top_hosts_not_found,
    "clf_most_failing_requests": clf_reports.most_failing_requests,
    "clf_least_failing_requests": clf_reports.least_failing_requests,
}
ORDERED = {"clf_reject_sample", "clf_field_domains", "clf_daily_status_counts", "clf_hits_per_status",
           "clf_top_requests", "clf_size_histogram", "clf_not_found_ratio_histogram", "clf_top_not_found",
           "clf_most_failing_requests", "clf_least_failing_requests", "clf_weekday_profile",
           "clf_daily_status_shares", "clf_hourly_profile", "clf_top_hosts_not_found"}


def test_every_sql_has_a_job():
    assert set(CLF_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, data_dir, name):
    cols, want = duck(data_dir, CLF_SQL[name])
    got_cols, got = rows_of(JOBS[name](spark, data_dir))
    assert got_cols == cols
    assert same_rows(got, want, ordered=name in ORDERED)
