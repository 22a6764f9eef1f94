"""Histograms with the semantics of PySpark's ``RDD.histogram``.

Bins are half-open ``[lo, hi)`` except the last, which is closed; values
outside the range and nulls are dropped; empty bins are reported with n = 0.
Counting is a partial aggregate on the bin number (at most a few hundred
groups), and empty bins are filled by joining a bin table whose size is the
number of bins, a parameter, never the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def powers_of_ten(first: int = 0, last: int = 8) -> list[float]:
    """Bin edges 10^first .. 10^last."""
    return [float(10 ** e) for e in range(first, last + 1)]


def _edge_bin(x: Column, edges: Sequence[float]) -> Column:
    """Bin index for explicit ascending edges: a CASE chain of exact comparisons."""
    c = None
    for i, hi in enumerate(edges[1:-1]):
        c = F.when(x < F.lit(hi), F.lit(i)) if c is None else c.when(x < F.lit(hi), F.lit(i))
    last = len(edges) - 2
    c = F.when(x <= F.lit(edges[-1]), F.lit(last)) if c is None else c.when(x <= F.lit(edges[-1]), F.lit(last))
    return F.when(x >= F.lit(edges[0]), c)


def edge_histogram(values: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Counts of ``column`` over explicit edges: ``bin, lo, hi, n``, every bin present."""
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must be at least two strictly ascending numbers")
    spark = values.sparkSession
    counts = (
        values.select(_edge_bin(F.col(column).cast("double"), edges).alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    )
    bins = spark.createDataFrame(
        [(i, float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))],
        "bin int, lo double, hi double",
    )
    # The bin table has len(edges) - 1 rows: a bounded, parameter-sized broadcast.
    return (
        F.broadcast(bins).join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin")
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal bins between the observed minimum and maximum.

    The bounds are one aggregate (two numbers) computed first, as
    ``RDD.histogram`` does; a value then falls in
    ``least(floor((x - lo0) / w), bins - 1)``, a partial aggregate on at most
    ``bins`` groups.  If all values are equal there is a single bin; with no
    values there are no rows.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    spark: SparkSession = values.sparkSession
    x = F.col(column).cast("double")
    present = values.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    lo0, hi0 = present.agg(F.min("x"), F.max("x")).first()
    table = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo0 is None:
        return table.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                            F.lit(0).cast("bigint").alias("n")).limit(0)
    if lo0 == hi0:
        return present.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(0).alias("bin"), F.lit(lo0).alias("lo"), F.lit(hi0).alias("hi"), "n")
    width = (hi0 - lo0) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo0)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = present.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    lo = F.lit(lo0) + F.col("bin") * F.lit(width)
    hi = F.when(F.col("bin") == bins - 1, F.lit(hi0)).otherwise(F.lit(lo0) + (F.col("bin") + 1) * F.lit(width))
    # The bin table has ``bins`` rows: a bounded, parameter-sized broadcast.
    return (
        F.broadcast(table).join(counts, "bin", "left")
        .select("bin", lo.alias("lo"), hi.alias("hi"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin")
    )
