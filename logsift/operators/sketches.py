"""Approximate reports from mergeable sketches.

Each sketch is built per task and merged, so only sketches cross the
network: HyperLogLog++ for distinct counts, a quantile summary for
percentiles and a frequent-items sketch for heavy hitters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(records: DataFrame, column: str, by: Sequence[str] = (), rsd: float = 0.01,
                    name: str = "n_estimate") -> DataFrame:
    """Estimated distinct count of ``column`` (overall, or per ``by`` group), as a double.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch.
    """
    est = F.approx_count_distinct(column, rsd).cast("double").alias(name)
    return records.groupBy(*by).agg(est) if by else records.agg(est)


def approx_quantiles(values: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10_000,
                     value_type: str = "bigint") -> DataFrame:
    """One row per quantile ``q``: ``q`` and ``size``, an actual value of ``column``.

    The rank error is at most ``1 / accuracy`` of the number of values.  No
    rows when there are no values.
    """
    qs = [float(q) for q in qs]
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return (
        est.select(F.posexplode("_v").alias("_i", "_s"))
        .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
                F.col("_s").cast(value_type).alias("size"))
        .where(F.col("size").isNotNull())
    )


def heavy_hitters(records: DataFrame, column: str, share: float = 0.01, slack: float = 0.25,
                  max_items: int = 100_000, name: str = "n_estimate") -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with estimated counts.

    A frequent-items sketch tracking ``max_items`` counters bounds the count
    error by a small fraction of the row count N (about 3.5 N / max_items),
    far below ``share``.  Values whose estimate reaches ``(1 - slack) * share * N``
    are reported, so every value at or above ``share`` is found and none far
    below it is.
    """
    k = int(1.0 / (share * (1.0 - slack))) + 1
    agg = records.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({column}, {k}, {int(max_items)})").alias("_top"),
    )
    return (
        agg.select("_n", F.explode("_top").alias("_t"))
        .where(F.col("_t.count") >= F.lit((1.0 - slack) * share) * F.col("_n"))
        .select(F.col("_t.item").alias(column), F.col("_t.count").cast("double").alias(name))
    )
