"""Streaming EDGAR jobs over the staged ``edgar_feed`` table.

Each function takes ``(spark, data_dir)``, runs its streaming query over the
whole feed (an available-now trigger, so it stops when the feed is drained)
with a checkpoint in a new folder under the shared folder, and returns what
the query produced.  The same queries run continuously with a processing-time
trigger through :mod:`logsift.streaming.edgar_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.plans.edgar_reports import edgar_records
from logsift.session import fresh_dir
from logsift.sources.tables import table_path
from logsift.streaming import edgar_stream as es


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return es.read_feed_stream(spark, table_path(data_dir, "edgar_feed"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return es.parse_feed(_feed(spark, data_dir))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed as it arrives, save accepted and rejected lines, read both back."""
    base = fresh_dir(spark, "edgar-stream")
    es.ingest_stream(_parsed(spark, data_dir), f"{base}/out", f"{base}/checkpoints", available_now=True)
    return es.read_ingested_stream(spark, f"{base}/out")


def stream_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse plain text lines as they arrive, save accepted and rejected ones, read both back."""
    base = fresh_dir(spark, "edgar-text-stream")
    es.ingest_stream(es.parse_feed(_feed(spark, data_dir).select("value")), f"{base}/out", f"{base}/checkpoint", available_now=True)
    return es.read_ingested_stream(spark, f"{base}/out", numbered=False)


def _running(spark: SparkSession, stream: DataFrame, name: str, keys: list[str]) -> DataFrame:
    base = fresh_dir(spark, name)
    es.run_to_updates(stream, f"{base}/out", f"{base}/checkpoint")
    return es.read_latest(spark, f"{base}/out", stream.schema, keys)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of lines received, accepted and rejected."""
    return _running(spark, es.line_counts(_parsed(spark, data_dir)), "stream-counts", [])


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of accepted lines per response code."""
    return _running(spark, es.status_counts(_parsed(spark, data_dir)), "stream-status", ["response_code"])


def stream_minute_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines per minute of their own time, late lines included."""
    return _running(spark, es.minute_hits(_parsed(spark, data_dir)), "stream-minutes", ["window_start"])


def stream_company_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's requests in the feed beside its daily average in the stored logs."""
    usual = es.usual_requests(edgar_records(spark, data_dir))
    return _running(spark, es.company_interest(_parsed(spark, data_dir), usual), "stream-interest", ["cik"])


def stream_robot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that make more than 50 requests on one day, with the line that took them over the limit."""
    return _running(spark, es.robot_alerts(_parsed(spark, data_dir)), "stream-robots", ["ip", "date"])


def stream_windowed_hits_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute counts finalised under a ten-minute lateness limit."""
    base = fresh_dir(spark, "stream-windows")
    es.run_to_files(es.windowed_hits(_parsed(spark, data_dir)), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, n bigint").parquet(f"{base}/out")


def stream_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of arrival: feed lines, late accepted lines and their share."""
    return _running(spark, es.late_share(_parsed(spark, data_dir)), "stream-late-share", ["minute"])


def feed_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed lines that arrived more than ten minutes after their own time."""
    base = fresh_dir(spark, "stream-late")
    es.run_to_files(es.late_lines(_parsed(spark, data_dir)), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(
        "seq bigint, received_at timestamp_ntz, instant timestamp_ntz, delay_seconds double").parquet(f"{base}/out")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without lines resent after a feeder restart (first arrival kept)."""
    base = fresh_dir(spark, "stream-dedup")
    es.dedup_stream(_feed(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return es.read_deduplicated(spark, f"{base}/out")


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three parsed, accepted and rejected rows of every micro-batch."""
    base = fresh_dir(spark, "stream-preview")
    w = _parsed(spark, data_dir).writeStream.foreachBatch(es.preview_batch_writer(f"{base}/out")).option(
        "checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
    q = w.start()
    q.awaitTermination()
    return es.read_previews(spark, f"{base}/out")
