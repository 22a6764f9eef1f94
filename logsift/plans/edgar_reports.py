"""EDGAR jobs over the staged ``edgar_lines`` and ``edgar_archives`` tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Reports run over the accepted records of the range ingest: every server-day's
log (unzipped file first, else the quarter's archive), header lines dropped,
parsed with the production grammar, repeated lines kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.edgar import RECORD_FIELDS, edgar_instant, edgar_record, edgar_reject_reason
from logsift.operators import edgar as edgar_ops
from logsift.operators import histograms, readers, reports, sequences, sketches
from logsift.operators.clf import unpack
from logsift.sources.archives import unzip_archives as unzip
from logsift.sources.edgar_days import read_day_sources, spread_archives
from logsift.sources.tables import read_edgar_archives, read_edgar_lines

KEY_COLUMNS = ("server", "day", "source", "line_no")
SIZE_EDGES = histograms.powers_of_ten(0, 8)
TOP_K = 10
REJECT_SAMPLE_N = 20
PREVIEW_N = 5
SESSION_GAP_SECONDS = 30 * 60
# The day profiled and ingested when no day is given.
EXAMPLE_DAY = "2024-03-29"


# ---------------------------------------------------------------- structuring

def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines without header lines: ``path, line_no, value``."""
    return edgar_ops.drop_header(read_edgar_lines(spark, data_dir))


def parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line parsed with the production grammar (headers are rejected)."""
    return edgar_ops.parse_edgar(read_edgar_lines(spark, data_dir), strict=False)


def parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line parsed with the strict draft grammar."""
    return edgar_ops.parse_edgar(read_edgar_lines(spark, data_dir), strict=True)


def unzip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the ``.csv`` members of every staged archive."""
    return unzip(spread_archives(read_edgar_archives(spark, data_dir).select("path", "content")))


def day_sources(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Lines of each server-day's log, unzipped file preferred over the archive."""
    return read_day_sources(read_edgar_lines(spark, data_dir, deal=False), read_edgar_archives(spark, data_dir),
                            first, last)


def parsed_lines(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Non-header lines of every server-day, parsed: keys, ``raw``, ``ok``, 11 columns."""
    lines = edgar_ops.drop_header(day_sources(spark, data_dir, first, last))
    return edgar_ops.parse_edgar(lines, keep_raw=True)


def edgar_records(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Accepted records keyed by server, file day, source and line number."""
    return parsed_lines(spark, data_dir, first, last).where(F.col("ok")).select(*KEY_COLUMNS, *RECORD_FIELDS)


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines the production grammar rejects, with where they came from."""
    p = parsed_lines(spark, data_dir)
    return p.where(~F.col("ok")).select(*KEY_COLUMNS, "raw")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines by the first field that breaks its rule, with an example."""
    lines = rejects(spark, data_dir).select(edgar_reject_reason(F.col("raw")).alias("reason"), "raw")
    return lines.groupBy("reason").agg(F.count(F.lit(1)).alias("n"), F.min("raw").alias("example"))


def server_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and file day: source, non-header lines, accepted and rejected."""
    p = parsed_lines(spark, data_dir)
    out = p.groupBy("server", "day", "source").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("ok")).cast("bigint").alias("accepted"),
    )
    return out.withColumn("rejected", F.col("lines") - F.col("accepted")).orderBy("server", "day")


def parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: non-header lines, accepted and rejected, over all staged days."""
    return reports.line_summary(parsed_lines(spark, data_dir))


def reject_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rejected lines in file order (server, day, line number), for diagnosis."""
    order = [F.col("server"), F.col("day"), F.col("line_no")]
    return reports.top_k(rejects(spark, data_dir), order, REJECT_SAMPLE_N).select("server", "day", "line_no", "raw")


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first accepted records in file order, repeatable."""
    return reports.preview(edgar_records(spark, data_dir), PREVIEW_N, ["server", "day", "line_no"])


def field_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct status codes (numerically) and browsers of the accepted records."""
    return reports.field_domains(edgar_records(spark, data_dir), ["response_code", "browser"],
                                 numeric=["response_code"])


def day_profile(spark: SparkSession, data_dir: str, day: str = EXAMPLE_DAY) -> DataFrame:
    """Lenient versus strict grammar on one day's lines, in one pass.

    Per grammar: lines, accepted, rejected, and the sorted distinct status
    codes and browsers accepted (a few values each: bounded sets).
    """
    lines = edgar_ops.drop_header(day_sources(spark, data_dir, day, day))
    both = unpack(lines, [], F.struct(
        edgar_record(F.col("value"), strict=False).alias("l"),
        edgar_record(F.col("value"), strict=True).alias("s"),
    ))
    aggs = []
    for g in ("l", "s"):
        ok = F.col(f"{g}.ok")
        aggs += [
            F.count_if(ok).cast("bigint").alias(f"{g}_acc"),
            F.array_sort(F.collect_set(F.when(ok, F.col(f"{g}.response_code")))).alias(f"{g}_codes"),
            F.array_sort(F.collect_set(F.when(ok, F.col(f"{g}.browser")))).alias(f"{g}_browsers"),
        ]
    row = both.agg(F.count(F.lit(1)).alias("lines"), *aggs)
    return row.selectExpr(
        "stack(2, 'lenient', lines, l_acc, l_codes, l_browsers, 'strict', lines, s_acc, s_codes, s_browsers)"
        " as (grammar, lines, accepted, codes, browsers)"
    ).select("grammar", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"),
             "codes", "browsers")


# ---------------------------------------------------------------- traffic

def file_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines logged in another day's file (late lines), per (file day, own date)."""
    r = edgar_records(spark, data_dir).where(F.col("day") != F.col("date"))
    return r.groupBy("day", "date").agg(F.count(F.lit(1)).alias("n"))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record date: total, OK (200), not found (404) and other responses."""
    return reports.status_split(edgar_records(spark, data_dir), "date", "date")


def hits_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per masked client address; one address may hold a large share, combined map-side."""
    return reports.value_counts(edgar_records(spark, data_dir), "ip")


def daily_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client addresses per record date."""
    return edgar_records(spark, data_dir).groupBy("date").agg(F.count_distinct("ip").alias("ips"))


def approx_daily_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per record date (HyperLogLog++, about 1% error)."""
    return sketches.approx_distinct(edgar_records(spark, data_dir), "ip", by=["date"], name="ips_estimate")


def approx_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses making at least 1% of requests, from a frequent-items sketch."""
    return sketches.heavy_hitters(edgar_records(spark, data_dir), "ip", share=0.01)


def top_ciks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested companies (CIK text), ties by CIK."""
    counts = reports.value_counts(edgar_records(spark, data_dir), "cik")
    return reports.top_k(counts, [F.col("n").desc(), F.col("cik")], TOP_K)


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested documents (accession number with file name), ties by both."""
    counts = edgar_records(spark, data_dir).groupBy("accession", "filename").agg(F.count(F.lit(1)).alias("n"))
    return reports.top_k(counts, [F.col("n").desc(), F.col("accession"), F.col("filename")], TOP_K)


def _ok_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.content_sizes(edgar_records(spark, data_dir), "ok_nonzero")


def size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of positive status-200 sizes."""
    return reports.size_stats(_ok_sizes(spark, data_dir), "content_size", "double")


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive status-200 sizes in eight powers-of-ten bins, empty bins included."""
    return histograms.edge_histogram(_ok_sizes(spark, data_dir), "content_size", SIZE_EDGES)


def not_found_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company (CIK): 404 records, all records and their ratio."""
    return reports.not_found_ratio(edgar_records(spark, data_dir), "cik")


def browser_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per browser code, 'not_found' for a missing browser."""
    return reports.value_counts(edgar_records(spark, data_dir), "browser")


def index_page_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record date: requests, index-page requests and their share."""
    out = edgar_records(spark, data_dir).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("idx")).cast("bigint").alias("index_hits"),
    )
    return out.withColumn("index_share", F.col("index_hits") / F.col("n")).orderBy("date")


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per record date and hour of day; hours without records are absent."""
    r = edgar_records(spark, data_dir)
    return r.groupBy("date", F.substring("time", 1, 2).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    ).orderBy("date", "hour")


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's requests in sessions split by more than 30 idle minutes."""
    r = edgar_records(spark, data_dir).select("ip", edgar_instant(F.col("date"), F.col("time")).alias("instant"))
    return sequences.sessions(r, "ip", "instant", SESSION_GAP_SECONDS)


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of sessions by hits per session (power-of-two buckets), with mean duration."""
    return sequences.session_lengths(ip_sessions(spark, data_dir))


# ---------------------------------------------------------------- readers

def reader_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and day: requests, views by people (no robots, index pages or failures), and readers."""
    return readers.company_views(readers.reader_days(edgar_records(spark, data_dir)))


def index_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, how often people who land on a filing's index page open a document of it within half an hour."""
    return readers.index_followups(readers.people_requests(edgar_records(spark, data_dir)))


def related_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every company, the ten others whose filings the same readers view on the same day."""
    return readers.related_companies(readers.reader_days(edgar_records(spark, data_dir)), TOP_K)
