"""Plan shape: each line's regular expressions run once, and scans read only needed columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift.operators import clf as clf_ops
from logsift.operators import edgar as edgar_ops
from logsift.plans import clf_reports


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _lines(spark):
    return spark.createDataFrame([("p", 1, "x")], "path string, line_no bigint, value string")


def test_tiered_parse_runs_each_tier_regex_once_after_filters(spark):
    df = clf_ops.parse_clf_tiered(_lines(spark)).where(F.col("ok")).groupBy(F.to_date("date_time")).count()
    assert _optimized(df).count("regexp_replace(") == 3


def test_single_grammar_regex_once(spark):
    df = clf_ops.parse_clf(_lines(spark), "multiword").where("ok").select("request")
    assert _optimized(df).count("regexp_replace(") == 1


def test_edgar_parse_validates_once(spark):
    df = edgar_ops.parse_edgar(_lines(spark), keep_raw=True).where("ok").select("ip", "browser", "raw")
    plan = _optimized(df)
    assert plan.count("RLIKE") + plan.count("rlike(") == 1
    assert plan.count("split(") == 1


def test_report_scan_reads_only_the_line(spark, sf0001):
    df = clf_reports.hits_per_request(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
