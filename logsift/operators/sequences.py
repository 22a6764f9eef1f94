"""Order-dependent jobs: out-of-order lines and sessions.

A single log file or a single client address may hold a large share of all
rows, so neither job puts a whole file or a whole address in one window
partition.  Both split the ordered sequence into bounded chunks, solve each
chunk in parallel, and combine chunk summaries (one row per chunk) in a
second, small window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def late_lines(
    records: DataFrame, group: str = "path", order: str = "line_no", ts: str = "date_time",
    block_size: int = 1 << 20,
) -> DataFrame:
    """Records stamped earlier than some record above them in the same file.

    A record is late when a record with a smaller ``order`` value in the same
    ``group`` has a strictly later ``ts``; ``lag_seconds`` is the latest such
    stamp minus this one.  Copies share their line number, so they never
    count against each other.

    Lines are cut into blocks of ``block_size`` line numbers.  Each block's
    maximum stamp is one row; a running maximum over those rows gives every
    block the latest stamp above it, and a window within the block finishes
    the job.  No task holds more than one block of one file.
    """
    r = records.select(group, order, ts).withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    block = Window.partitionBy(group, "_blk")
    within = block.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    # Both windows share one partitioning: the records are shuffled once.
    r = r.withColumn("_above", F.max(ts).over(within)).withColumn("_blk_max", F.max(ts).over(block))
    # One row per block.  Like any parallel prefix computation this is a
    # second pass over the records (block maxima first, then their running
    # maximum is applied), the price of never windowing a whole file at once.
    per_block = r.groupBy(group, "_blk").agg(F.max("_blk_max").alias("_blk_max"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(group, "_blk", F.max("_blk_max").over(before).alias("_prior"))
    # The records are already partitioned by (group, block), so only the
    # per-block rows move; adaptive execution broadcasts them when small.
    r = r.join(per_block, [group, "_blk"], "left")
    latest = F.greatest("_above", "_prior")
    lag = F.timestamp_diff("SECOND", F.col(ts), latest)
    return r.where(latest > F.col(ts)).select(group, order, ts, lag.cast("bigint").alias("lag_seconds"))


def quiet_spans(records: DataFrame, group: str = "site", ts: str = "date_time", k: int = 10) -> DataFrame:
    """The ``k`` longest spans without any record between two records, per group.

    Output: ``group``, ``rank``, ``quiet_from``, ``quiet_until`` and
    ``seconds``; equal spans rank by their start.  A day's spans are compared
    within the day, so only its longest ones and its last record meet those
    of the group's other days.
    """
    times = records.select(group, ts).distinct().withColumn("_day", F.unix_date(F.to_date(ts)))
    day = Window.partitionBy(group, "_day")
    times = times.withColumn("_from", F.lag(ts).over(day.orderBy(ts))).withColumn("_last", F.max(ts).over(day))
    length = F.timestamp_diff("SECOND", F.col("_from"), F.col(ts))
    # A day's first record has no span yet, and leads the day's list.
    longest = day.orderBy(length.desc_nulls_first(), ts)
    times = times.withColumn("_place", F.row_number().over(longest)).where(F.col("_place") <= k + 1)
    before = F.max("_last").over(Window.partitionBy(group).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1))
    spans = times.select(group, F.coalesce("_from", before).alias("quiet_from"), F.col(ts).alias("quiet_until"))
    spans = spans.where(F.col("quiet_from").isNotNull()).withColumn(
        "seconds", F.timestamp_diff("SECOND", F.col("quiet_from"), F.col("quiet_until")))
    order = Window.partitionBy(group).orderBy(F.col("seconds").desc(), "quiet_from")
    ranked = spans.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(group, "rank", "quiet_from", "quiet_until", "seconds")


def missing_history(records: DataFrame, key: str = "request", ts: str = "date_time") -> DataFrame:
    """What became of each key that was answered 404: never served, gone, or served again.

    A key is served when the answer is 200 or 304; other answers than these
    and 404 don't count.  Output: ``key``; ``not_found``, its 404 records;
    ``last_served``, the latest time it was served, or null;
    ``failures_since``, its 404 records later than that, or all of them;
    ``missing_since``, the earliest of those, or null; and ``state``.

    Records are first counted per second, then seconds are compared within a
    key's day, and days within a key.  So no task holds more of a popular key
    than one day's seconds or its days.
    """
    code = F.col("response_code")
    seconds = records.where(code.isin(200, 304, 404)).groupBy(key, ts).agg(
        F.count_if(code == 404).cast("bigint").alias("_missing"), F.bool_or(code != 404).alias("_served"))
    day = Window.partitionBy(key, "_day")
    served = F.max(F.when(F.col("_served"), F.col(ts))).over(day)
    seconds = seconds.withColumn("_day", F.to_date(ts)).withColumn("_last", served)
    since = (F.col("_missing") > 0) & (F.col("_last").isNull() | (F.col(ts) > F.col("_last")))
    days = seconds.groupBy(key, "_day").agg(
        F.max("_last").alias("_last"), F.sum("_missing").alias("_missing"),
        F.coalesce(F.sum(F.when(since, F.col("_missing"))), F.lit(0)).alias("_since"), F.min(F.when(since, F.col(ts))).alias("_first"))
    # Only the day on which the key was last served, and later ones, tell what happened since.
    days = days.withColumn("_end", F.max("_last").over(Window.partitionBy(key)))
    later = F.col("_end").isNull() | (F.col("_day") >= F.to_date("_end"))
    out = days.groupBy(key).agg(
        F.sum("_missing").alias("not_found"), F.max("_end").alias("last_served"),
        F.coalesce(F.sum(F.when(later, F.col("_since"))), F.lit(0)).alias("failures_since"),
        F.min(F.when(later, F.col("_first"))).alias("missing_since"))
    state = F.when(F.col("last_served").isNull(), "never served").when(F.col("failures_since") > 0, "gone").otherwise("served again")
    return out.where(F.col("not_found") > 0).withColumn("state", state)


def sessions(
    records: DataFrame, key: str, instant: str, gap_seconds: int = 1800,
) -> DataFrame:
    """Group each key's events into sessions split by gaps longer than ``gap_seconds``.

    Output: ``key``, ``session_start``, ``session_end``, ``hits``.  A gap of
    exactly ``gap_seconds`` stays within the session.

    Events are first counted per (key, instant), which bounds a key's rows by
    the number of distinct instants however many events it has.  Sessions are
    then built within each (key, day) in parallel, and the partial sessions
    of a key (a handful per day) are stitched across days.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    points = records.groupBy(key, instant).agg(F.count(F.lit(1)).alias("_hits"))
    points = points.withColumn("_day", F.to_date(instant))
    w_day = Window.partitionBy(key, "_day").orderBy(instant)
    points = points.withColumn(
        "_new", F.coalesce((F.col(instant) - F.lag(instant).over(w_day)) > gap, F.lit(True)).cast("int")
    ).withColumn("_sid", F.sum("_new").over(w_day.rowsBetween(Window.unboundedPreceding, 0)))
    partial = points.groupBy(key, "_day", "_sid").agg(
        F.min(instant).alias("_start"), F.max(instant).alias("_end"), F.sum("_hits").alias("_hits"),
    )
    w_key = Window.partitionBy(key).orderBy("_start")
    partial = partial.withColumn(
        "_new", F.coalesce((F.col("_start") - F.lag("_end").over(w_key)) > gap, F.lit(True)).cast("int")
    ).withColumn("_gid", F.sum("_new").over(w_key.rowsBetween(Window.unboundedPreceding, 0)))
    return partial.groupBy(key, "_gid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_hits").cast("bigint").alias("hits"),
    ).drop("_gid")


def session_lengths(sessions_df: DataFrame, hits: str = "hits", start: str = "session_start",
                    end: str = "session_end") -> DataFrame:
    """Sessions by size: one row per power-of-two bucket of hits per session.

    ``bucket`` k holds sessions with 2^k to 2^(k+1) - 1 hits (``lo``, ``hi``);
    per bucket: ``sessions``, their ``hits`` and ``mean_seconds``, the mean
    time from first to last request.  Long, busy sessions are crawlers; short
    ones are people.  The bucket is the number of binary digits of the hit
    count minus one, exact for any count, and the aggregate has at most 64
    groups.
    """
    k = (F.length(F.conv(F.col(hits).cast("string"), 10, 2)) - 1).cast("int")
    seconds = F.timestamp_diff("SECOND", F.col(start), F.col(end))
    out = sessions_df.groupBy(k.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(hits).cast("bigint").alias("hits"),
        F.avg(seconds).alias("mean_seconds"),
    )
    return out.select(
        "bucket", F.expr("shiftleft(1L, bucket)").alias("lo"), F.expr("shiftleft(1L, bucket + 1) - 1").alias("hi"),
        "sessions", "hits", "mean_seconds",
    ).orderBy("bucket")
