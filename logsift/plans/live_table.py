"""One table of EDGAR records for all days: daily logs where staged, the live feed until then.

The table only ever grows on disk.  Each run writes new versions of the logs
and live days that changed, under ``records/run=...``, and then one small
file under ``commits`` that names them.  Readers take the latest version of
every log, and a day's live records only while no log of that day is there.
A run that stops early leaves no commit, so its files are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.edgar import RECORD_FIELDS
from logsift.operators import edgar as edgar_ops
from logsift.session import fresh_dir, path_exists, staged
from logsift.sources.edgar_days import day_logs, read_day_sources
from logsift.sources.tables import read_edgar_archives, read_edgar_lines, table_path
from logsift.streaming import edgar_stream as es

TABLE_COLUMNS = ("day", "source", *RECORD_FIELDS)
VERSION_SCHEMA = "server string, day date, source string, version string, run string"
ROW_SCHEMA = (
    "server string, day date, source string, ip string, date date, time string, zone string, cik string, accession string, "
    "filename string, response_code int, content_size double, idx boolean, browser string, run string"
)
#: The server of live records: the feed doesn't name one.
FEED = ""


def merge_records(lines: DataFrame, archives: DataFrame, live: DataFrame, out_dir: str) -> DataFrame:
    """Bring the table in ``out_dir`` up to date with the staged logs and the live records; return it.

    ``live`` holds accepted records.  They count on days for which no server
    has a log.  Only logs and live days that are new or changed since the
    last run are parsed and written, so a rerun on the same input changes
    nothing.  What is no longer staged stays in the table.
    """
    spark = lines.sparkSession
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    known = current_versions(spark, out_dir)
    logs = staged(day_logs(lines, archives), "edgar-logs")
    new_logs = logs.join(known, ["server", "day", "source", "version"], "left_anti")
    new_lines, new_archives = (table.join(new_logs.select("path"), "path", "left_semi") for table in (lines, archives))
    parsed = edgar_ops.parse_edgar(edgar_ops.drop_header(read_day_sources(new_lines, new_archives)))

    live = live.select(F.lit(FEED).alias("server"), F.col("date").alias("day"), F.lit("feed").alias("source"), *RECORD_FIELDS)
    live = staged(live.join(logs.select("day").distinct(), "day", "left_anti").select("server", *TABLE_COLUMNS), "live-records")
    check = F.sum(F.pmod(F.xxhash64(*RECORD_FIELDS), F.lit(1 << 31)))
    days = live.groupBy("server", "day", "source").agg(F.concat_ws("-", F.count(F.lit(1)), check).alias("version"))
    new_days = days.join(known, ["server", "day", "source", "version"], "left_anti")

    commit = staged(new_logs.drop("path").unionByName(new_days), "edgar-versions")
    if not commit.isEmpty():
        new_live = live.join(commit.where(F.col("server") == FEED), ["server", "day"], "left_semi")
        rows = parsed.where("ok").select("server", *TABLE_COLUMNS).unionByName(new_live)
        rows.write.partitionBy("day").mode("errorifexists").parquet(f"{out_dir}/records/run={run}")
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/commits/run={run}")
    return read_merged(spark, out_dir)


def current_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``server, day, source, version, run`` of each log and live day that makes up the table now."""
    if not path_exists(spark, f"{out_dir}/commits"):
        return spark.createDataFrame([], VERSION_SCHEMA)
    commits = spark.read.schema(VERSION_SCHEMA).parquet(f"{out_dir}/commits")
    latest = commits.groupBy("server", "day").agg(F.max(F.struct("run", "source", "version")).alias("last"))
    latest = latest.select("server", "day", "last.source", "last.version", "last.run")
    logged = latest.where(F.col("server") != FEED)
    return logged.unionByName(latest.where(F.col("server") == FEED).join(logged.select("day").distinct(), "day", "left_anti"))


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table: ``day``, ``source`` (csv, zip or feed) and the 11 record columns."""
    if not path_exists(spark, f"{out_dir}/records"):
        return spark.createDataFrame([], ROW_SCHEMA).select(*TABLE_COLUMNS)
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{out_dir}/records")
    return rows.join(current_versions(spark, out_dir), ["run", "server", "day"], "left_semi").select(*TABLE_COLUMNS)


def merge_live_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the staged logs and the feed of a data folder into the table in ``out_dir``; return it.

    The feed is de-duplicated as a stream whose checkpoint lies beside the
    table, so a later run only reads what has arrived since.
    """
    out_dir = out_dir or fresh_dir(spark, "edgar-merged")
    es.dedup_stream(es.read_feed_stream(spark, table_path(data_dir, "edgar_feed")), f"{out_dir}/feed", f"{out_dir}/feed-checkpoint")
    live = edgar_ops.parse_edgar(es.read_deduplicated(spark, f"{out_dir}/feed")).where("ok")
    return merge_records(read_edgar_lines(spark, data_dir, deal=False), read_edgar_archives(spark, data_dir), live, out_dir)
