"""CLF structuring jobs: one grammar at a time, or the three tiers in order.

Every function takes a DataFrame of raw lines (a ``value`` string column plus
any other columns, such as ``path`` and ``line_no``) and returns a DataFrame
with those other columns passed through.  Nothing is cached or collected;
each tier's regular expression runs once per line, and later tiers run only
on the lines earlier tiers rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.clf import (
    RECORD_FIELDS, RECORD_GRAMMARS, UNPARSED, clf_parts, clf_record, host_request_record,
)


def _others(lines: DataFrame, value_col: str) -> list[str]:
    return [c for c in lines.columns if c != value_col]


def unpack(df: DataFrame, keep: list[str], record: Column) -> DataFrame:
    """Expand a record struct into columns through a one-element ``inline``.

    The generator is a plan boundary for filter push-down: a later
    ``where(ok)`` stays above it instead of being rewritten, field by field,
    into copies of the regular expressions that compute ``ok``.  The struct
    itself is computed in a projection below the generator, where generated
    code evaluates shared subexpressions (such as ``ok``) once per row.
    """
    staged = df.select(*keep, record.alias("_record"))
    return staged.select(*keep, F.inline(F.array(F.col("_record"))))


def parse_clf(lines: DataFrame, grammar: str, value_col: str = "value") -> DataFrame:
    """Structure each line with one record grammar.

    Output: the other input columns, ``ok`` (matched and converted), then the
    nine typed fields (null when ``ok`` is false).  One row per input row.
    """
    if grammar not in RECORD_GRAMMARS:
        raise ValueError(f"unknown record grammar {grammar!r}; expected one of {RECORD_GRAMMARS}")
    keep = _others(lines, value_col)
    # The regex pass is its own column so that the optimizer evaluates it once.
    parts = lines.select(*keep, clf_parts(F.col(value_col), grammar).alias("_parts"))
    return unpack(parts, keep, clf_record(F.col("_parts")))


def parse_host_request(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Recognise two-token ``host request`` lines: the other columns, ``ok``, ``host``, ``request``."""
    keep = _others(lines, value_col)
    parts = lines.select(*keep, clf_parts(F.col(value_col), "host_request").alias("_parts"))
    return unpack(parts, keep, host_request_record(F.col("_parts")))


def parse_clf_tiered(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Give every line its first accepting tier and that tier's fields.

    Tiers are tried in order: ``with_protocol``, ``no_protocol``,
    ``host_request``; a line none accepts (or a null line) is ``unparsed``.
    A line that matches a grammar but fails conversion falls through.
    ``ok`` is true for the first two tiers, which yield records.

    Output: the other input columns, ``raw`` (the line), ``tier``, ``ok`` and
    the nine record fields (host and request only for ``host_request``).
    """
    keep = _others(lines, value_col)
    raw = F.col(value_col).alias("raw")
    s1 = lines.select(*keep, raw, clf_parts(F.col(value_col), "with_protocol").alias("_p1"))
    s1 = s1.select(*keep, "raw", clf_record(F.col("_p1")).alias("_t1"))
    t1_ok = F.col("_t1.ok")
    s2 = s1.select(
        *keep, "raw", "_t1",
        F.when(~t1_ok, clf_parts(F.col("raw"), "no_protocol")).alias("_p2"),
    )
    s2 = s2.select(*keep, "raw", "_t1", clf_record(F.col("_p2")).alias("_t2"))
    t2_ok = F.col("_t2.ok")
    s3 = s2.select(
        *keep, "raw", "_t1", "_t2",
        F.when(~t1_ok & ~t2_ok, clf_parts(F.col("raw"), "host_request")).alias("_p3"),
    )
    s3 = s3.select(*keep, "raw", "_t1", "_t2", host_request_record(F.col("_p3")).alias("_t3"))
    t3_ok = F.col("_t3.ok")
    tier = (
        F.when(t1_ok, F.lit("with_protocol"))
        .when(t2_ok, F.lit("no_protocol"))
        .when(t3_ok, F.lit("host_request"))
        .otherwise(F.lit(UNPARSED))
    )

    def field(name: str) -> Column:
        c = F.when(t1_ok, F.col(f"_t1.{name}")).when(t2_ok, F.col(f"_t2.{name}"))
        if name in ("host", "request"):
            c = c.when(t3_ok, F.col(f"_t3.{name}"))
        return c.alias(name)

    record = F.struct(
        F.col("raw"), tier.alias("tier"), (t1_ok | t2_ok).alias("ok"), *[field(n) for n in RECORD_FIELDS],
    )
    return unpack(s3, keep, record)


def merge_tiers(*record_sets: DataFrame) -> DataFrame:
    """Union record sets by column name, duplicates kept (no shuffle)."""
    out = record_sets[0]
    for other in record_sets[1:]:
        out = out.unionByName(other)
    return out


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` of a parse: rows with ``ok`` true, and the others."""
    return records(parsed), rejects(parsed)


def records(parsed: DataFrame) -> DataFrame:
    """Accepted rows of a parse (for the tiered parse, tiers ``with_protocol`` and ``no_protocol``)."""
    return parsed.where(F.col("ok"))


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected rows of a parse, kept raw (with the tier reached, for the tiered parse)."""
    return parsed.where(~F.col("ok"))
