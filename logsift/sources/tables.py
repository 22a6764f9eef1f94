"""Staged log tables and raw log files.

A data folder holds one Parquet dataset per table: ``access_lines`` (CLF
lines with file and line number), ``edgar_lines`` (unzipped EDGAR daily
files, line by line), ``edgar_archives`` (zip archives as a binary-file
listing) and ``edgar_feed`` (lines captured from a live feed).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMAS = {
    "access_lines": "path string, line_no bigint, value string",
    "edgar_lines": "path string, line_no bigint, value string",
    "edgar_archives": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "edgar_feed": "seq bigint, received_at timestamp_ntz, value string",
}


#: Options of the text source: lines end at LF only, not at a CR inside them.
LF_LINES = {"lineSep": "\n"}


def without_cr(line: str) -> Column:
    """A line without the CR that a CRLF leaves at its end."""
    return F.when(F.col(line).endswith("\r"), F.expr(f"left({line}, length({line}) - 1)")).otherwise(F.col(line))


def table_path(data_dir: str, name: str) -> str:
    """Location of one staged table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def dealt(df: DataFrame) -> DataFrame:
    """Deal lines over as many tasks as the session setting ``logsift.input.partitions`` says.

    Parsing is CPU-bound, so this helps where a table lies in fewer row groups
    than there are cores.  Unset, lines are parsed where they are read.
    """
    tasks = df.sparkSession.conf.get("logsift.input.partitions", None)
    return df.repartition(int(tasks)) if tasks else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one staged table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLF lines: ``path``, ``line_no``, ``value``, every row as stored."""
    return dealt(read_table(spark, data_dir, "access_lines").select("path", "line_no", "value"))


def read_edgar_lines(spark: SparkSession, data_dir: str, deal: bool = True) -> DataFrame:
    """Staged lines of unzipped EDGAR daily files: ``path``, ``line_no``, ``value``."""
    lines = read_table(spark, data_dir, "edgar_lines").select("path", "line_no", "value")
    return dealt(lines) if deal else lines


def read_edgar_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged EDGAR zip archives: ``path``, ``modification_time``, ``length``, ``content``."""
    return read_table(spark, data_dir, "edgar_archives")


def read_edgar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines captured from the live EDGAR feed, as a batch: ``seq``, ``received_at``, ``value``."""
    return dealt(read_table(spark, data_dir, "edgar_feed").select("seq", "received_at", "value"))


def read_lines(spark: SparkSession, paths: str | Sequence[str], base: str | None = None, names: str | None = None) -> DataFrame:
    """Raw text log files as ``path``, ``line_no``, ``value`` (gzip read too).

    Lines are read with Spark's splittable text source and end at LF or CRLF.  Line numbers are
    1-based within each file: rows keep file order inside a split, so a
    row's number is its position inside its split plus the lines of the
    file's earlier splits.  The per-split counts are one row per split,
    summed with a small window; no file is ever read by a single task unless
    its compression forbids splitting.  ``path`` is the file's location,
    relative to ``base`` when given.  With ``names``, a pattern, files of
    that name are read from all folders below ``paths``, maybe none.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", names) if names else spark.read
    raw = reader.options(**LF_LINES).text(list(paths)).select(
        without_cr("value").alias("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    out = raw.join(splits, ["_file", "_start"])
    path = F.col("_file")
    if base is not None:
        # Spark reports files as URIs (``file:/...``, ``s3a://...``): cut
        # everything up to and including the base folder.
        path = F.regexp_replace(path, "^.*?" + re.escape(base.rstrip("/")) + "/", "")
    return out.select(
        path.alias("path"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )
