"""Aggregate reports over typed log records.

All of these are declarative aggregates: Spark runs a partial aggregate in
every task before the shuffle, so a hot key (one resource, one address) is
combined map-side and never lands whole in one task.  Global one-row results
use a single partial/final aggregate without a shuffle on any key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_summary(parsed: DataFrame, ok: str = "ok") -> DataFrame:
    """One row: ``total``, ``accepted`` and ``rejected`` lines of a parse."""
    return parsed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(ok)).cast("bigint").alias("accepted"),
        F.count_if(~F.col(ok)).cast("bigint").alias("rejected"),
    )


def category_counts(
    df: DataFrame, column: str, categories: Sequence[str], name: str = "lines", keep_empty: bool = True,
) -> DataFrame:
    """Rows per category of a low-cardinality column, all known categories listed.

    One global aggregate of ``count_if`` per category, then ``stack`` turns
    the single row into one row per category: no shuffle on the category, no
    join with a category table.  With ``keep_empty=False`` zero rows are dropped.
    """
    aggs = [F.count_if(F.col(column) == F.lit(c)).cast("bigint").alias(f"_c{i}") for i, c in enumerate(categories)]
    stack_args = ", ".join(f"'{c}', _c{i}" for i, c in enumerate(categories))
    out = df.agg(*aggs).selectExpr(f"stack({len(categories)}, {stack_args}) as ({column}, {name})")
    return out if keep_empty else out.where(F.col(name) > 0)


def value_counts(records: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per distinct value of ``column`` (``n``), every repeat counted."""
    return records.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def distinct_values(records: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column."""
    return records.select(column).distinct()


def distinct_count(records: DataFrame, column: str, name: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-null values of ``column``."""
    return records.agg(F.count_distinct(column).alias(name))


SIZE_SUBSETS = ("non_ok", "ok", "ok_nonzero")


def content_sizes(records: DataFrame, subset: str, code: str = "response_code",
                  size: str = "content_size") -> DataFrame:
    """Content sizes of non-200 (``non_ok``), 200 (``ok``) or positive 200 (``ok_nonzero``) responses."""
    c, s = F.col(code), F.col(size)
    conds = {"non_ok": c != 200, "ok": c == 200, "ok_nonzero": (c == 200) & (s > 0)}
    if subset not in conds:
        raise ValueError(f"subset must be one of {SIZE_SUBSETS}")
    return records.where(conds[subset]).select(size)


def not_found_requests(records: DataFrame, key: str = "request", code: str = "response_code") -> DataFrame:
    """The ``key`` of every 404 record, repeats kept."""
    return records.where(F.col(code) == 404).select(key)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, repeatable when ``order_by`` is given (a bounded top-k)."""
    return df.orderBy(*[_col(c) for c in order_by]).limit(n) if order_by else df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def status_split(records: DataFrame, key: str | Column, key_name: str, code: str = "response_code") -> DataFrame:
    """Per key: ``total``, ``ok`` (200), ``not_found`` (404), ``others``, ordered by key."""
    out = records.groupBy(_col(key).alias(key_name)).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(code) == 200).cast("bigint").alias("ok"),
        F.count_if(F.col(code) == 404).cast("bigint").alias("not_found"),
    )
    out = out.withColumn("others", F.col("total") - F.col("ok") - F.col("not_found"))
    return out.orderBy(key_name)


def status_shares(counts: DataFrame, key_name: str) -> DataFrame:
    """Shares (fractions 0-1) of OK, not-found and other responses per key."""
    total = F.col("total")
    return counts.select(
        key_name,
        (F.col("ok") / total).alias("ok_share"),
        (F.col("not_found") / total).alias("not_found_share"),
        (F.col("others") / total).alias("others_share"),
    ).orderBy(key_name)


def weekday_profile(daily: DataFrame, day: str = "day") -> DataFrame:
    """Per ISO weekday (1 Monday .. 7 Sunday): active days, records, 404s, mean per day."""
    out = daily.groupBy((F.weekday(day) + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total").cast("bigint").alias("total"),
        F.sum("not_found").cast("bigint").alias("not_found"),
    )
    return out.withColumn("mean_per_day", F.col("total") / F.col("days")).orderBy("weekday")


def size_stats(values: DataFrame, column: str, value_type: str) -> DataFrame:
    """One row: ``n``, ``mean``, population ``stdev``, ``min``, ``max`` (nulls but n=0 when empty)."""
    c = F.col(column)
    return values.agg(
        F.count(c).alias("n"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_pop(c).cast("double").alias("stdev"),
        F.min(c).cast(value_type).alias("min"),
        F.max(c).cast(value_type).alias("max"),
    )


def not_found_ratio(records: DataFrame, key: str, code: str = "response_code") -> DataFrame:
    """Per key: ``not_found`` (404s), ``total`` and ``ratio`` = not_found / total."""
    out = records.groupBy(key).agg(
        F.count_if(F.col(code) == 404).cast("bigint").alias("not_found"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.withColumn("ratio", F.col("not_found") / F.col("total"))


def monthly_report(records: DataFrame, group: str = "site") -> DataFrame:
    """Per group and calendar month: load, volume, distinct resources, busiest day and the most missed resource.

    Records are counted per day and per resource in one pass, and a month is
    put together from these counts.  The busiest day is the earliest of
    equals, and ``top_missing`` the smallest of equals, null if nothing was
    missing.
    """
    day, missing = F.to_date("date_time"), F.col("response_code") == 404
    views = F.inline(F.array(F.struct(F.col("_date").alias("day"), F.lit(None).cast("string").alias("resource")),
                             F.struct(F.lit(None).cast("date").alias("day"), F.col("request").alias("resource"))))
    counts = (
        records.select(group, day.alias("_date"), "request", missing.cast("int").alias("_missing"), "content_size")
        .select(group, F.trunc("_date", "month").alias("month"), "_missing", "content_size", views)
        .groupBy(group, "month", "day", "resource")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_missing").alias("missing"), F.sum(F.col("content_size").cast("decimal(20,0)")).alias("bytes"))
    )
    per_day = F.col("day").isNotNull()
    missed = F.when(F.col("missing") > 0, F.struct(-F.col("missing"), "resource"))
    return counts.groupBy(group, "month").agg(
        F.sum(F.when(per_day, F.col("n"))).alias("requests"),
        F.sum(F.when(per_day, F.col("missing"))).alias("not_found"),
        F.sum(F.when(per_day, F.col("bytes"))).cast("decimal(38,0)").alias("bytes"),
        F.count("resource").alias("resources"),
        F.min_by("day", F.when(per_day, F.struct(-F.col("n"), "day"))).alias("busiest_day"),
        F.min_by("resource", F.when(~per_day, missed)).alias("top_missing"),
    )


def field_domains(records: DataFrame, fields: Iterable[str], numeric: Iterable[str] = ()) -> DataFrame:
    """Sorted distinct values of several fields: ``field``, ``value`` as text.

    One scan: each record is exploded into one (field, value) pair per field,
    then de-duplicated with a partial aggregate.  Numeric fields sort
    numerically, the others by code point.
    """
    fields = list(fields)
    numeric = set(numeric)
    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields
    ])
    out = records.select(F.explode(pairs).alias("_p")).select("_p.field", "_p.value").distinct()
    num_key = F.when(F.col("field").isin(list(numeric)), F.col("value").try_cast("bigint")) if numeric else F.lit(None)
    return out.orderBy("field", num_key, "value")
