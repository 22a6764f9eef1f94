"""Column expressions that structure Common Log Format (CLF) lines.

A CLF line reads ``host ident user [dd/Mon/yyyy:HH:mm:ss -zzzz] "METHOD request
PROTOCOL" status size``.  Real logs are dirty, so several grammars exist, each
accepting a different family of lines.  Every grammar is applied with a single
regular-expression pass per line: the match is rewritten into a space-separated
record by ``regexp_replace`` and cut with ``split``, instead of running one
``regexp_extract`` per field.  All work stays inside the JVM and whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five line grammars, in Python ``re`` syntax, matched from the start of
# the line.  Groups: host, client_id, user_id, stamp, method, request,
# protocol, code, size (the host/request grammar has host and request only).
# \s means ASCII whitespace; \w and \d are ASCII; "." is any character but LF.
GRAMMARS: dict[str, str] = {
    # first draft: one-token request and protocol, text after the size ignored
    "basic": r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+)',
    # second draft: requests with spaces, protocol is a token containing "tp"
    "multiword": r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+.*) (\S+[Tt][Pp]\S*)" (\d{3}) (\S+)$',
    # tier 1: protocol prefix HTTP or 1350 kept, version dropped, user may be empty
    "with_protocol": r'^(\S+) (\S+) (\S*)\s*\[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+.*) (HTTP|1350)\S*" (\d{3}) (\S+)$',
    # tier 2: no usable protocol or no closing quote; protocol always empty
    "no_protocol": r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+.*)() (\d{3}) (\S+)$',
    # tier 3: two-token noise, "host request"
    "host_request": r"^(\S+)\s+(\S+)$",
}

RECORD_GRAMMARS = ("basic", "multiword", "with_protocol", "no_protocol")
TIERS = ("with_protocol", "no_protocol", "host_request")
UNPARSED = "unparsed"

# Three-letter English month abbreviations, in calendar order (matched
# case-insensitively, as strptime's %b does).
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

RECORD_FIELDS = (
    "host", "client_id", "user_id", "date_time", "method",
    "request", "protocol", "response_code", "content_size",
)

_MARK_IN, _MARK_HIT = "A", "B"

# Adjacent overlapping repeats backtrack quadratically on long junk lines.
# These rewrites match the same lines and capture the same text: a group
# that starts with \S+ and continues with .* spans exactly what \S.* spans,
# and the protocol token's end is fixed by the closing quote that must
# follow it, so a lazy inner repeat finds the same token.
LINEAR_FORMS = (
    (r"(\S+.*)", r"(\S.*)"),
    (r"(\S+[Tt][Pp]\S*)", r"(\S\S*?[Tt][Pp]\S*)"),
)


def _single_pass_pattern(grammar: str) -> tuple[str, int]:
    """Java form of a grammar that rewrites a whole matching line.

    The stamp group is narrowed to its ``[\\w:/]+`` head (its first 20
    characters are all that is converted; the head holds no whitespace), a
    trailing ``$`` becomes ``\\n?\\z`` so that the rewritten text keeps nothing
    after the size, and a grammar without ``$`` swallows the rest of the line.
    The value is prefixed with a marker so that a match is recognisable.
    """
    pattern = GRAMMARS[grammar]
    n_groups = re.compile(pattern).groups
    for slow, fast in LINEAR_FORMS:
        pattern = pattern.replace(slow, fast)
    if grammar != "host_request":
        pattern = pattern.replace(r"([\w:/]+\s[+\-]\d{4})", r"([\w:/]+)\s[+\-]\d{4}")
    body = pattern[1:]
    body = body[:-1] + r"\n?\z" if body.endswith("$") else body + r"(?s:.*)"
    return "(?d)^" + _MARK_IN + body, n_groups


def clf_parts(line: Column, grammar: str) -> Column:
    """One regex pass: ``[mark, host, client, user, stamp, method, protocol, code, size, request]``.

    The request, the only field that may hold spaces, goes last so that a
    space-separated split with a limit keeps it whole.  For ``host_request``
    the array is ``[mark, host, request]``.  The first element equals the hit
    mark only when the line matched.
    """
    pattern, _ = _single_pass_pattern(grammar)
    if grammar == "host_request":
        replacement, limit = _MARK_HIT + " $1 $2", 3
    else:
        replacement, limit = _MARK_HIT + " $1 $2 $3 $4 $5 $7 $8 $9 $6", 10
    rewritten = F.regexp_replace(F.concat(F.lit(_MARK_IN), line), pattern, replacement)
    return F.split(rewritten, " ", limit)


def clf_stamp_to_timestamp(stamp: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from the first 20 characters of a CLF stamp.

    ``dd/Mon/yyyy:HH:mm:ss``; the UTC offset is ignored, so the value does not
    depend on any session time zone.  Invalid dates (31 Feb), hours, minutes
    or seconds give null.
    """
    s = F.substring(stamp, 1, 20)

    def num(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.substring(s, 4, 3)))
    shape_ok = (
        (F.length(stamp) >= 20)
        & (F.substring(s, 3, 1) == "/") & (F.substring(s, 7, 1) == "/")
        & (F.substring(s, 12, 1) == ":") & (F.substring(s, 15, 1) == ":")
        & (F.substring(s, 18, 1) == ":")
    )
    sec = num(19, 2)
    year = num(8, 4)
    ts = F.try_make_timestamp_ntz(
        years=year, months=month.cast("int"), days=num(1, 2),
        hours=num(13, 2), mins=num(16, 2), secs=sec.cast("decimal(8,6)"),
    )
    return F.when(shape_ok & (sec < 60) & (year >= 1) & (month > 0), ts)


def clf_size_to_long(size: Column) -> Column:
    """``-`` is a missing size and becomes 0; otherwise a decimal integer within bigint."""
    return F.when(size == "-", F.lit(0).cast("bigint")).when(
        size.rlike(r"^[+-]?[0-9]+$"), size.try_cast("bigint")
    )


def line_shape(line: Column) -> Column:
    """A line with each word replaced by ``9``, if it is a whole number, or by ``a``; the word ``-`` stays.

    Words are what ASCII white space, brackets and double quotes separate.
    """
    inner = r'[^ \t\n\x0B\f\r\[\]"]'
    numbers = F.regexp_replace(line, rf"(?<!{inner})[+-]?[0-9]++(?!{inner})", "9")
    return F.regexp_replace(numbers, rf"(?<!{inner})(?![-9](?!{inner})){inner}++", "a")


def clf_record(parts: Column) -> Column:
    """Struct ``ok`` plus the nine typed fields, from the array of :func:`clf_parts`.

    ``ok`` is true when the line matched and every field converts; all
    fields are null otherwise.  A null array (grammar not tried) gives
    ``ok`` false.
    """
    matched = F.coalesce(F.get(parts, 0) == _MARK_HIT, F.lit(False))
    date_time = clf_stamp_to_timestamp(F.get(parts, 4))
    size = clf_size_to_long(F.get(parts, 8))
    ok = matched & F.coalesce(date_time.isNotNull() & size.isNotNull(), F.lit(False))
    fields = {
        "host": F.get(parts, 1),
        "client_id": F.get(parts, 2),
        "user_id": F.get(parts, 3),
        "date_time": date_time,
        "method": F.get(parts, 5),
        "request": F.get(parts, 9),
        "protocol": F.get(parts, 6),
        "response_code": F.get(parts, 7).try_cast("int"),
        "content_size": size,
    }
    return F.struct(
        ok.alias("ok"),
        *[F.when(ok, c).alias(name) for name, c in fields.items()],
    )


def host_request_record(parts: Column) -> Column:
    """Struct ``ok, host, request`` from the ``host_request`` array of :func:`clf_parts`."""
    ok = F.coalesce(F.get(parts, 0) == _MARK_HIT, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.get(parts, 1)).alias("host"),
        F.when(ok, F.get(parts, 2)).alias("request"),
    )
