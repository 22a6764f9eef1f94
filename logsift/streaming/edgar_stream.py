"""EDGAR lines as a stream: parse as they arrive, store, count and clean.

The feed is a replayable file source (a folder, or a glob pattern, of
Parquet files with ``seq``, ``received_at`` and ``value``), so every query
is checkpointed and restartable with exactly-once file output.  Socket input
works for interactive use (``read_socket_lines``) but cannot be replayed.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from logsift.functions.edgar import HEADER, RECORD_FIELDS, edgar_instant
from logsift.operators import edgar as edgar_ops
from logsift.operators.readers import ROBOT_REQUESTS
from logsift.session import is_file, path_exists, staged
from logsift.sources.tables import LF_LINES, without_cr

log = logging.getLogger(__name__)

FEED_SCHEMA = "seq bigint, received_at timestamp_ntz, value string"
PARSED_COLUMNS = ("seq", "received_at", "ok", "raw", *RECORD_FIELDS)
PARSED_SCHEMA = (
    "ok boolean, raw string, ip string, date date, time string, zone string, cik string, accession string, "
    "filename string, response_code int, content_size double, idx boolean, browser string"
)
DEFAULT_INTERVAL = "30 seconds"
DEFAULT_RUN_SECONDS = 120
LATE_AFTER_SECONDS = 600


# ---------------------------------------------------------------- sources

def feed_location(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source reads folders and glob patterns, not a single file; a
    single staged file is addressed by a pattern that matches only its name.
    """
    if is_file(spark, path):
        head, name = path.rstrip("/").rsplit("/", 1)
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live feed as a streaming DataFrame: ``seq, received_at, value``."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(feed_location(spark, path))


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines from text files as they land in a folder: ``value``.

    The replayable, parallel counterpart of a socket: each new file is read
    once, tracked by the checkpoint, so restarts neither repeat nor lose lines.
    """
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.options(**LF_LINES).text(path).select(without_cr("value").alias("value"))


def read_socket_lines(spark: SparkSession, host: str = "localhost", port: int = 8890) -> DataFrame:
    """Lines from a TCP server as ``value`` (not replayable; for interactive use)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each arriving line with the production grammar; headers are rejected.

    ``feed`` needs only ``value``.  Returns ``seq`` and ``received_at`` where
    the feed has them, then ``ok, raw`` and the 11 record columns.
    """
    parsed = edgar_ops.parse_edgar(feed, keep_raw=True)
    return parsed.select(*[c for c in PARSED_COLUMNS if c in parsed.columns])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _run(query: StreamingQuery, available_now: bool, run_seconds: float) -> None:
    """Wait for the feed to drain (``available_now``) or for ``run_seconds``; nothing keeps running."""
    try:
        query.awaitTermination(None if available_now else run_seconds)
    finally:
        query.stop()


# ---------------------------------------------------------------- ingest

def start_ingest(parsed: DataFrame, out_dir: str, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL,
                 available_now: bool = False) -> StreamingQuery:
    """Continuously save accepted records and rejected lines to two outputs.

    One query parses each line once and writes it to ``out_dir/ok=true`` or
    ``out_dir/ok=false``.  The checkpointed file sink is exactly-once, so a
    restart on a replayable source neither loses nor repeats lines.
    """
    w = parsed.writeStream.format("parquet").outputMode("append").partitionBy("ok").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now, interval).start()


def ingest_stream(parsed: DataFrame, out_dir: str, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL,
                  run_seconds: float = DEFAULT_RUN_SECONDS, available_now: bool = False) -> None:
    """Run the ingest every ``interval`` for ``run_seconds`` (or until the feed drains)."""
    _run(start_ingest(parsed, out_dir, checkpoint_dir, interval, available_now), available_now, run_seconds)


def read_ingested_stream(spark: SparkSession, out_dir: str, numbered: bool = True) -> DataFrame:
    """Both outputs of the stream ingest read back: one row per feed row.

    ``numbered``: the feed had ``seq`` and ``received_at``.
    """
    schema = ("seq bigint, received_at timestamp_ntz, " if numbered else "") + PARSED_SCHEMA
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    columns = PARSED_COLUMNS if numbered else PARSED_COLUMNS[2:]
    return spark.read.schema(schema).parquet(out_dir).select(*columns)


# ---------------------------------------------------------------- running counts

def line_counts(parsed: DataFrame) -> DataFrame:
    """Running totals: lines received, accepted, rejected."""
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ok")).cast("bigint").alias("accepted"),
    ).withColumn("rejected", F.col("lines") - F.col("accepted"))


def status_counts(parsed: DataFrame) -> DataFrame:
    """Running count of accepted lines per response code."""
    return parsed.where(F.col("ok")).groupBy("response_code").agg(F.count(F.lit(1)).alias("n"))


def minute_hits(parsed: DataFrame) -> DataFrame:
    """Accepted lines per minute of their own time; late lines still counted.

    No lateness limit applies, so the state keeps one row per minute seen.
    """
    instant = edgar_instant(F.col("date"), F.col("time"))
    return (
        parsed.where(F.col("ok")).groupBy(F.window(instant, "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "n")
    )


def event_time(date_col: str = "date", time_col: str = "time"):
    """The line's own wall clock as an event-time ``timestamp`` (read in UTC, zone-independent)."""
    return F.try_make_timestamp(
        years=F.year(date_col), months=F.month(date_col), days=F.dayofmonth(date_col),
        hours=F.substring(time_col, 1, 2).try_cast("int"), mins=F.substring(time_col, 4, 2).try_cast("int"),
        secs=F.substring(time_col, 7, 2).try_cast("decimal(8,6)"), timezone=F.lit("UTC"),
    )


def windowed_hits(parsed: DataFrame, window: str = "5 minutes", lateness: str = "10 minutes") -> DataFrame:
    """Counts of accepted lines per event-time window, final once the watermark passes.

    The watermark trails the latest event time by ``lateness``.  A window is
    emitted once, when the watermark passes its end, and its state is then
    dropped, which keeps the state bounded; lines arriving later for it are
    dropped (Spark filters incoming rows with the watermark reached by the
    previous micro-batch, so a line is never dropped while it is within
    ``lateness``).  Window bounds are wall-clock ``timestamp_ntz`` values, like the lines' own
    times (the watermark itself runs on the same clock read in UTC).
    """
    return (
        parsed.where(F.col("ok")).select(event_time().alias("event_time"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(_utc_wall_clock(F.col("w.start")).alias("window_start"),
                _utc_wall_clock(F.col("w.end")).alias("window_end"), "n")
    )


def _as_utc_instant(ntz: Column) -> Column:
    """A naive wall clock as an event-time ``timestamp``, read in UTC (zone-independent)."""
    return F.try_make_timestamp(
        years=F.year(ntz), months=F.month(ntz), days=F.dayofmonth(ntz), hours=F.hour(ntz), mins=F.minute(ntz),
        secs=F.date_part(F.lit("SECOND"), ntz), timezone=F.lit("UTC"),
    )


def _utc_wall_clock(ts: Column) -> Column:
    """Back from :func:`_as_utc_instant`: the UTC wall clock of a ``timestamp`` as ``timestamp_ntz``."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    date = F.date_from_unix_date(day.cast("int"))
    rest = (micros - day * F.lit(86_400_000_000)) / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), F.floor(rest / 3600).cast("int"),
        F.floor((rest % 3600) / 60).cast("int"), (rest % 60).cast("decimal(8,6)"),
    )


def late_share(parsed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS,
               lateness: str = "5 minutes") -> DataFrame:
    """Per minute of arrival: feed lines, accepted lines that arrived late, and their share.

    Arrival time only moves forward, so a short watermark on it closes each
    minute soon after it ends and keeps the state to a few minutes.
    """
    instant = edgar_instant(F.col("date"), F.col("time"))
    late = F.col("ok") & (
        F.timestamp_diff("MICROSECOND", instant, F.col("received_at")) > F.lit(late_after_seconds * 1_000_000))
    return (
        parsed.select(_as_utc_instant(F.col("received_at")).alias("arrival"), F.coalesce(late, F.lit(False)).alias("late"))
        .withWatermark("arrival", lateness)
        .groupBy(F.window("arrival", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("late").cast("bigint").alias("late"))
        .select(_utc_wall_clock(F.col("w.start")).alias("minute"), "lines", "late",
                (F.col("late") / F.col("lines")).alias("late_share"))
    )


def usual_requests(records: DataFrame) -> DataFrame:
    """``cik, usual``: each company's stored requests per file day, over all days that have any."""
    per_day = staged(records.groupBy("cik", "day").agg(F.count(F.lit(1)).alias("n")), "company-days")
    days = per_day.agg(F.count_distinct("day")).first()[0]
    return staged(per_day.groupBy("cik").agg((F.sum("n") / F.lit(days)).alias("usual")), "company-history")


def company_interest(parsed: DataFrame, usual: DataFrame) -> DataFrame:
    """Running count of accepted lines per company, beside its usual requests a day and their ratio.

    ``usual`` is a stored table as from :func:`usual_requests`, read again in
    every micro-batch.  A company that it lacks has 0, and no ratio.
    """
    counts = parsed.where(F.col("ok")).groupBy("cik").agg(F.count(F.lit(1)).alias("n"))
    both = counts.join(usual, "cik", "left").select("cik", "n", F.coalesce("usual", F.lit(0.0)).alias("usual"))
    return both.withColumn("ratio", F.when(F.col("usual") > 0, F.col("n") / F.col("usual")))


def late_lines(parsed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Accepted lines that arrived more than ``late_after_seconds`` after their own time."""
    instant = edgar_instant(F.col("date"), F.col("time"))
    delay = F.timestamp_diff("MICROSECOND", instant, F.col("received_at"))
    out = parsed.where(F.col("ok")).select(
        "seq", "received_at", instant.alias("instant"), (delay / F.lit(1_000_000.0)).alias("delay_seconds"),
    )
    return out.where(F.col("delay_seconds") > late_after_seconds)


def run_to_updates(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                   interval: str = DEFAULT_INTERVAL, run_seconds: float = DEFAULT_RUN_SECONDS) -> None:
    """Run a running-count query, committing the rows each micro-batch changed.

    Update mode: the aggregate state lives in the checkpoint, and each
    micro-batch commits only the keys it touched, with their current values,
    so storage grows with the updates rather than with the whole result per
    batch.  :func:`read_latest` rebuilds the current result at any time,
    across restarts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, batch_id)

    w = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    _run(_trigger(w, available_now, interval).start(), available_now, run_seconds)


def read_latest(spark: SparkSession, out_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current result of :func:`run_to_updates`: each key's row from its latest micro-batch."""
    data = read_batches(spark, out_dir, schema)
    values = [n for n in schema.fieldNames() if n not in keys]
    if not keys:
        latest = data.agg(F.max("batch")).scalar()
        return data.where(F.col("batch") == latest).select(*schema.fieldNames())
    out = data.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_files(stream: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True,
                 interval: str = DEFAULT_INTERVAL, run_seconds: float = DEFAULT_RUN_SECONDS) -> None:
    """Run an append-mode streaming query into an exactly-once Parquet file sink."""
    w = stream.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint_dir)
    _run(_trigger(w, available_now, interval).start(), available_now, run_seconds)


# ---------------------------------------------------------------- committed micro-batch outputs

def _committed(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch, attempt`` of every committed micro-batch output under ``out_dir``."""
    path = f"{out_dir}/_commits"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch bigint, attempt string")
    return spark.read.schema("batch bigint, attempt string").option("recursiveFileLookup", "true").parquet(path)


def _write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows once, whatever happened to earlier attempts.

    Rows go to a fresh ``data/batch=N/attempt=ID`` folder; a one-row commit
    record is written after them.  A replayed batch that is already committed
    is skipped; an attempt that died before its commit is never read.
    """
    spark = df.sparkSession
    commit = f"{out_dir}/_commits/{batch_id}"
    if path_exists(spark, f"{commit}/_SUCCESS"):
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{out_dir}/data/batch={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], "batch bigint, attempt string").coalesce(1).write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(commit)


def read_batches(spark: SparkSession, out_dir: str, schema: str | StructType) -> DataFrame:
    """Rows of every committed micro-batch, with their ``batch`` number."""
    if isinstance(schema, StructType):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if not path_exists(spark, f"{out_dir}/data"):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    data = spark.read.schema(f"{schema}, batch bigint, attempt string").option(
        "basePath", f"{out_dir}/data").parquet(f"{out_dir}/data")
    # One commit row per micro-batch: a small side, broadcast by Spark when small.
    return data.join(_committed(spark, out_dir), ["batch", "attempt"], "left_semi").drop("attempt")


# ---------------------------------------------------------------- de-duplication

def first_arrivals(feed: DataFrame, header: str = HEADER) -> DataFrame:
    """Each distinct line with the smallest ``seq`` it arrived under, header lines left out.

    A running minimum, so batch boundaries and the order of arrival don't
    matter.  The state holds every distinct line; the session's state store
    keeps it on disk.
    """
    return (
        feed.where(~F.col("value").eqNullSafe(F.lit(header)))
        .groupBy("value").agg(F.min(F.struct("seq", "received_at")).alias("first"))
        .select("first.seq", "first.received_at", "value")
    )


def dedup_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                 interval: str = DEFAULT_INTERVAL, run_seconds: float = DEFAULT_RUN_SECONDS) -> None:
    """Continuously write the feed without lines resent after a feeder restart."""
    run_to_updates(first_arrivals(feed), out_dir, checkpoint_dir, available_now, interval, run_seconds)


def read_deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated feed written by :func:`dedup_stream`."""
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    return read_latest(spark, out_dir, schema, ["value"]).select("seq", "received_at", "value")


# ---------------------------------------------------------------- robots

ALERT_SCHEMA = "ip string, date date, seq bigint, received_at timestamp_ntz"


def robot_alerts(parsed: DataFrame, requests: int = ROBOT_REQUESTS) -> DataFrame:
    """Addresses that make more than ``requests`` requests on one day, with the line that took them over the limit.

    Resent lines don't count, and lines count by ``seq``, in whatever order
    they arrive.  An address's state on a day is its first lines, one more
    than ``requests`` at most: what comes after them can't change the result.
    An alert is sent again if an earlier line turns up.
    """
    first = requests + 1
    arrived = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("received_at"))
    # Most addresses have few lines, so the columns handed over for each cost more than the lines in them.
    lines = parsed.where("ok").select("ip", "date", F.struct("seq", arrived.alias("micros"), "raw").alias("line"))

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        texts, *arrivals = state.get if state.exists else ([], [], [])
        known = dict(zip(texts, zip(*arrivals, strict=True), strict=True))
        before = sorted(known.values())[first - 1:]
        for batch in batches:
            for line in batch["line"]:
                # A missing number must stay comparable.
                arrival = tuple(math.nan if line[c] is None else line[c] for c in ("seq", "micros"))
                known[line["raw"]] = min(known.get(line["raw"], arrival), arrival)
            known = dict(sorted(known.items(), key=lambda line: line[1])[:first])
        state.update((list(known), [seq for seq, _ in known.values()], [micros for _, micros in known.values()]))
        last = sorted(known.values())[first - 1:]
        if last != before:
            yield pd.DataFrame({"ip": [key[0]], "date": [key[1]], "seq": [last[0][0]], "micros": [last[0][1]]})

    alerts = lines.groupBy("ip", "date").applyInPandasWithState(
        count, "ip string, date date, seq bigint, micros bigint", "texts array<string>, seqs array<bigint>, micros array<bigint>",
        "update", GroupStateTimeout.NoTimeout)
    received = F.timestamp_add("MICROSECOND", F.col("micros"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return alerts.select("ip", "date", "seq", received.alias("received_at"))


# ---------------------------------------------------------------- preview

PREVIEW_SCHEMA = f"kind string, seq bigint, received_at timestamp_ntz, {PARSED_SCHEMA}"


def preview_batch_writer(out_dir: str, n: int = 3):
    """A ``foreachBatch`` function showing the first ``n`` parsed, accepted and rejected rows.

    The rows are printed to the console, as a live preview, and kept per
    micro-batch so that they can be read back.  Rows go by ``seq``; plain
    lines, which have none, go in the order in which they were read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        order = "seq" if "seq" in batch.columns else "_line"
        place = F.row_number().over(Window.partitionBy("ok").orderBy(order))
        numbered = batch.withColumn("_line", F.monotonically_increasing_id()).withColumn("place", place)
        heads = [r.asDict() for r in numbered.where(F.col("place") <= n).orderBy(order).collect()]
        # The first rows of all are among the first of each kind.
        views = {"parsed": heads, "accepted": [r for r in heads if r["ok"]], "rejected": [r for r in heads if not r["ok"]]}
        rows = [(kind, *map(r.get, PARSED_COLUMNS)) for kind, found in views.items() for r in found[:n]]
        shown = batch.sparkSession.createDataFrame(rows, PREVIEW_SCHEMA)
        log.info("batch %s, first %s rows of each kind", batch_id, n)
        shown.show(3 * n, truncate=False)
        _write_batch(shown, out_dir, batch_id)

    return write


def read_previews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The preview rows written by :func:`preview_batch_writer`, with their batch number."""
    return read_batches(spark, out_dir, PREVIEW_SCHEMA)
