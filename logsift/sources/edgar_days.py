"""Locate each EDGAR server's log for each day and return its lines.

A server-day ``(S, D)`` is staged either as an unzipped file
``S/logYYYYMMDD.csv`` or as the quarter's archive
``S/YYYY/QtrQ/logYYYYMMDD.zip`` (``Q`` the calendar quarter of ``D``).  The
unzipped file wins; an archive is opened only for server-days that have no
unzipped file.  Deciding that needs only file names: a partial aggregate over
the ``path`` column of the lines and the archive listing without its
content, so archives that are not used are never read or shipped.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.sources.archives import unzip_archives
from logsift.sources.tables import LF_LINES, dealt, without_cr

CSV_PATH = r"^[^/]+/log(?!0000)[0-9]{8}\.csv$"
ZIP_PATH = r"^([^/]+)/([0-9]{4})/Qtr([1-4])/log([0-9]{8})\.zip$"
SOURCE_COLUMNS = ("server", "day", "source", "line_no", "value")


def _day(digits: Column) -> Column:
    return F.try_to_date(digits, "yyyyMMdd")


def _in_range(day: Column, first: dt.date | str | None, last: dt.date | str | None) -> Column:
    cond = day.isNotNull()
    if first is not None:
        cond = cond & (day >= F.lit(first).cast("date"))
    if last is not None:
        cond = cond & (day <= F.lit(last).cast("date"))
    return cond


def _one_day(first, last) -> dt.date | None:
    if first is not None and last is not None and str(first) == str(last):
        return dt.date.fromisoformat(str(first))
    return None


def csv_lines(lines: DataFrame, first=None, last=None) -> DataFrame:
    """Lines of unzipped daily files with ``server`` and ``day`` from the file name."""
    p = F.col("path")
    day = _one_day(first, last)
    if day is not None:
        # A plain suffix test on the file name reaches the scan as a pushed filter.
        lines = lines.where(p.endswith(f"/log{day:%Y%m%d}.csv"))
    # One pattern for each line; the rest is plain cutting, as the name's end has a fixed length.
    digits = [F.substring(p, start, size) for start, size in ((-12, 4), (-8, 2), (-6, 2))]
    out = lines.where(p.rlike(CSV_PATH)).select(
        F.substring_index(p, "/", 1).alias("server"), F.concat_ws("-", *digits).try_cast("date").alias("day"), "line_no", "value")
    return out.where(_in_range(F.col("day"), first, last))


def archive_days(archives: DataFrame, first=None, last=None) -> DataFrame:
    """Archive listing (no content): ``path``, ``server``, ``day`` of well-named archives."""
    p = F.col("path")
    day = _one_day(first, last)
    if day is not None:
        archives = archives.where(p.endswith(f"/log{day:%Y%m%d}.zip"))
    out = archives.select(
        "path",
        F.regexp_extract(p, ZIP_PATH, 1).alias("server"),
        F.regexp_extract(p, ZIP_PATH, 2).try_cast("int").alias("_year"),
        F.regexp_extract(p, ZIP_PATH, 3).try_cast("int").alias("_q"),
        _day(F.regexp_extract(p, ZIP_PATH, 4)).alias("day"),
    )
    ok = (
        (F.col("server") != "") & (F.col("_year") == F.year("day")) & (F.col("_q") == F.quarter("day"))
        & _in_range(F.col("day"), first, last)
    )
    return out.where(ok).select("path", "server", "day")


def day_logs(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """The log of each server and day: ``server, day, source, path, version``.

    ``source`` is ``csv`` or ``zip`` as in :func:`read_day_sources`.
    ``version`` changes when the log does: the number of lines of an unzipped
    file, or the bytes of an archive.  Contents aren't read.
    """
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("line_no")).withColumn("value", F.col("path"))
    csv = csv_lines(counts).select("server", "day", F.lit("csv").alias("source"), F.col("value").alias("path"),
                                   F.col("line_no").cast("string").alias("version"))
    sizes = archives.select("path", F.col("length").cast("string").alias("version"))
    zipped = archive_days(archives).join(csv, ["server", "day"], "left_anti").join(sizes, "path")
    return csv.unionByName(zipped.select("server", "day", F.lit("zip").alias("source"), "path", "version"))


def read_raw_tree(spark, root: str) -> tuple[DataFrame, DataFrame]:
    """A folder of raw EDGAR logs as ``(lines, archives)`` in the staged-table shapes.

    ``root/S/logYYYYMMDD.csv`` files become ``path, line_no, value`` rows
    (numbered with the splittable text reader), and ``root/S/YYYY/QtrQ/*.zip``
    archives a binary-file listing ``path, modification_time, length,
    content``.  Paths are relative to ``root``, so :func:`read_day_sources`
    applies unchanged.  Files and quarter folders that lie in ``root`` itself
    belong to a server named like ``root``.  Only the listing is read eagerly; archive bytes are
    read when an archive is chosen.
    """
    from logsift.sources.tables import read_lines

    base = root.rstrip("/")
    lines = read_lines(spark, base, base=base, names="log*.csv")
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "log*.zip").option("recursiveFileLookup", "true")
        .load(base)
    )
    prefix = F.regexp_replace(F.col("path"), "^.*?" + re.escape(base) + "/", "")
    archives = archives.select(
        _with_server(prefix, base).alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length", "content",
    )
    return lines.withColumn("path", _with_server(F.col("path"), base)), archives


def read_folders(spark, folders: list[str]) -> DataFrame:
    """The lines of each server's log for each day, from one folder a server, as in :func:`read_day_sources`.

    A folder ``S`` holds ``S/logYYYYMMDD.csv`` files, archives
    ``S/YYYY/QtrQ/logYYYYMMDD.zip``, or both.  A file that is there wins over
    the archive, even if it is empty.  Lines aren't numbered.
    """
    servers = [f.rstrip("/").rsplit("/", 1)[-1] for f in folders]
    if len(set(servers)) < len(servers):
        raise ValueError("two folders have the same name")
    below = {"recursiveFileLookup": "true"}
    archives = spark.read.format("binaryFile").options(pathGlobFilter="log*.zip", **below).load(folders)
    lines = spark.read.options(pathGlobFilter="log*.csv", **below, **LF_LINES).text(folders)
    # Reading skips empty files; Spark's own list of the files has them.
    listing = spark.createDataFrame([(path,) for path in lines.inputFiles()], "path string")
    # Plain cutting, as this runs several times for each line; read_day_sources checks the names.
    csv_path = F.substring_index("path", "/", -2).alias("path")
    zip_path = F.regexp_extract("path", r"([^/]+/[0-9]{4}/Qtr[1-4]/log[0-9]{8}\.zip)$", 1).alias("path")
    known = F.substring_index("path", "/", 1).isin(servers)
    return read_day_sources(
        lines.select(F.col("_metadata.file_path").alias("path"), F.lit(0).alias("line_no"), without_cr("value").alias("value"))
        .withColumn("path", csv_path).where(known),
        archives.select(zip_path, "content").where(known), csv_paths=listing.select(csv_path).where(known),
    ).drop("line_no")


def _with_server(path: Column, base: str) -> Column:
    inside = path.rlike(r"^(log[0-9]{8}\.csv|[0-9]{4}/Qtr[1-4]/[^/]+)$")
    return F.when(inside, F.concat(F.lit(base.rsplit("/", 1)[-1] + "/"), path)).otherwise(path)


def spread_archives(archives: DataFrame) -> DataFrame:
    """Archives dealt over as many tasks as the session shuffles to, which Spark then leaves as they are.

    Compressed bytes are the cheapest form of the data to move, and a zip
    member cannot be split.  Each archive's lines are parsed in the task that
    unzips them.  The key isn't the path itself: after a join by path Spark
    would leave this step out, and might then read many archives in one task.
    """
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("path"))


def by_day(lines: DataFrame) -> DataFrame:
    """Lines in as many tasks as the session shuffles to, each with a stretch of days.

    Writing by day sorts what a task holds. A task that reads a compressed
    file part would hold millions of lines of all days.
    """
    return lines.repartitionByRange(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "day", "server", "line_no")


def read_day_sources(
    lines: DataFrame, archives: DataFrame, first=None, last=None, csv_paths: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """Every line of every server-day in ``[first, last]``: ``server, day, source, line_no, value``.

    ``source`` is ``csv`` for an unzipped file (line numbers as stored,
    repeats and headers kept) or ``zip`` for an archive's ``.csv`` members
    (lines numbered from 1).  Bounds are inclusive; ``None`` is open.
    ``csv_paths`` lists the unzipped files in ``path`` where some of them may
    hold no line; by default they are taken from ``lines``.  ``ordered``
    brings the lines of a day together, for writing them by day.
    """
    csv = csv_lines(lines, first, last)
    listed = csv if csv_paths is None else csv_lines(csv_paths.selectExpr("path", "0 AS line_no", "'' AS value"), first, last)
    csv_days = listed.select("server", "day").distinct()
    listing = archive_days(archives, first, last)
    use_zip = listing.join(csv_days, ["server", "day"], "left_anti")
    chosen = archives.select("path", "content").join(use_zip, "path")
    zipped = unzip_archives(spread_archives(chosen.select("path", "content"))).select(
        F.regexp_extract("path", ZIP_PATH, 1).alias("server"),
        _day(F.regexp_extract("path", ZIP_PATH, 4)).alias("day"),
        F.lit("zip").alias("source"), "line_no", "value",
    )
    # Only the lines that go on to be parsed are spread over the cores; the
    # day listing above aggregates file names where they were read.
    csv = csv.select("server", "day", F.lit("csv").alias("source"), "line_no", "value")
    csv = by_day(csv) if ordered else dealt(csv)
    return csv.unionByName(zipped)
