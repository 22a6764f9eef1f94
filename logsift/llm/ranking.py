"""Numbering rows in order without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.storage import stored


def ranked(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with each row's place within its group, from 0, as column ``name``.

    Rows are range-partitioned by group and order, so that a group with a
    large share of all rows is spread over many tasks. Each row's place is its
    place in its task plus the rows of its group in the tasks before, which
    come from one count for each task and group. ``order`` should be unique
    within a group; ties are broken once, when the sorted rows are stored.
    Rows whose group is null form a group of their own.
    """
    at, part, before, first = (f"{name}_{x}" for x in ("at", "part", "before", "first"))
    placed = stored(
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn(at, F.monotonically_increasing_id()).withColumn(part, F.shiftright(at, 33)),
        "ranked",
    )
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        placed.groupBy(group, part).agg(F.count("*").alias("rows"), F.min(at).alias(first))
        .withColumn(before, F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .select(F.col(group).alias("counted"), F.col(part).alias("counted_part"), before, first)
    )
    same = F.col(group).eqNullSafe(F.col("counted")) & (F.col(part) == F.col("counted_part"))
    return (
        placed.join(counts, same)
        .withColumn(name, F.col(before) + F.col(at) - F.col(first))
        .drop(at, part, before, first, "counted", "counted_part")
    )
