"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsift.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder, and read from there.

    The result has no lineage before the table, so a lost executor costs no
    more than reading files again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
