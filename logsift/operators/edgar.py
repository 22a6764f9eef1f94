"""EDGAR structuring jobs: header removal and the lenient or strict parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.edgar import (
    HEADER, edgar_match, edgar_record, edgar_split, tolerant_match, tolerant_split,
)
from logsift.operators.clf import unpack


def drop_header(lines: DataFrame, header: str = HEADER, value_col: str = "value") -> DataFrame:
    """Drop every line exactly equal to the known header, wherever it appears.

    Comparing with the known header, rather than taking each file's first
    line as its header, means a file without a header loses no data line.
    """
    return lines.where(~F.col(value_col).eqNullSafe(F.lit(header)))


def recover_rejects(rejects: DataFrame, raw: str = "raw") -> DataFrame:
    """Parse rejected lines again with the tolerant grammar: the input columns, ``recovered``, then 11 typed columns."""
    keep = rejects.columns
    cut = rejects.select(*keep, tolerant_split(F.col(raw)).alias("_f"))
    cut = cut.select(*keep, "_f", tolerant_match(F.col("_f")).alias("_m"))
    return unpack(cut, keep, edgar_record(F.col(raw), matched=F.col("_m"), fields=F.col("_f"))).withColumnRenamed("ok", "recovered")


def parse_edgar(
    lines: DataFrame, strict: bool = False, value_col: str = "value", keep_raw: bool = False,
) -> DataFrame:
    """Structure EDGAR lines: the other input columns, ``ok``, then 11 typed columns.

    ``strict=False`` is the production grammar; ``strict=True`` also rejects
    an empty size and a browser that is not three letters.  With
    ``keep_raw`` the line itself is kept as ``raw`` before ``ok``.
    """
    keep = [c for c in lines.columns if c != value_col]
    # The regex and the split are columns of their own, evaluated once per line.
    staged = lines.select(
        *keep, F.col(value_col).alias("_line"),
        edgar_match(F.col(value_col), strict).alias("_m"), edgar_split(F.col(value_col)).alias("_f"),
    )
    rec = edgar_record(F.col("_line"), strict, matched=F.col("_m"), fields=F.col("_f"))
    if keep_raw:
        staged, keep = staged.withColumn("raw", F.col("_line")), [*keep, "raw"]
    return unpack(staged, keep, rec)
