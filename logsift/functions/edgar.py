"""Column expressions that structure SEC EDGAR access-log lines.

An EDGAR log line is 15 comma-separated fields.  The production (lenient)
grammar validates all 15 and outputs 11 typed columns; the strict draft also
demands a size and a three-letter browser.  A line is validated by one
whole-line regular expression and then cut with ``split`` (no field holds a
comma), so each line costs one regex pass and one split, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header line of the daily EDGAR log files.
HEADER = "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler,browser"

# Field grammars of the production format, in Python ``re`` syntax, in field
# order.  \w and \d are Unicode here, as in Python 3.
LENIENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("ip", r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\w{3}"),
    ("date", r"\d{4}\-\d{2}\-\d{2}"),
    ("time", r"\d{2}:\d{2}:\d{2}"),
    ("zone", r"\d+\.?\d*"),
    ("cik", r"\d+\.?\d*"),
    ("accession", r"[\w\-]+"),
    ("extention", r"[\w\-\.]+"),
    ("code", r"\d+\.?\d*"),
    ("size", r"\d*\.?\d*"),
    ("idx", r"[01]\.?0?"),
    ("norefer", r"[01]\.?0?"),
    ("noagent", r"[01]\.?0?"),
    ("find", r"1?[0-9]\.?0?"),
    ("crawler", r"[01]\.?0?"),
    ("browser", r"[a-z]{0,3}"),
)

# The strict draft differs in two fields: size must be a number and the
# browser exactly three lower-case letters.
STRICT_OVERRIDES = {"size": r"\d+\.?\d*", "browser": r"[a-z]{3}"}

RECORD_FIELDS = (
    "ip", "date", "time", "zone", "cik", "accession", "filename",
    "response_code", "content_size", "idx", "browser",
)

# Python's Unicode \w is letters, numbers and underscore; \d is a decimal digit.
_UNICODE_CLASSES = ((r"\w", r"\p{L}\p{N}_"), (r"\d", r"\p{Nd}"))


def _java_field(pattern: str) -> str:
    """Spell Python's Unicode ``\\w`` and ``\\d`` as explicit Java classes."""
    out, i = [], 0
    in_class = False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            tok = pattern[i:i + 2]
            repl = dict(_UNICODE_CLASSES).get(tok)
            if repl is not None:
                out.append(repl if in_class else "[" + repl + "]")
            else:
                out.append(tok)
            i += 2
            continue
        if ch == "[":
            in_class = True
        elif ch == "]":
            in_class = False
        out.append(ch)
        i += 1
    return "".join(out)


def line_pattern(strict: bool = False) -> str:
    """Whole-line Java pattern for the lenient or strict grammar."""
    fields = [STRICT_OVERRIDES.get(name, p) if strict else p for name, p in LENIENT_FIELDS]
    return "(?d)^" + ",".join(_java_field(p) for p in fields) + "$"


# Decimal digits of other scripts, which the grammar accepts, and their values.
_OTHER_DIGITS = "".join(c for c in map(chr, range(128, 0x20000)) if c.isdecimal())
_THEIR_VALUES = "".join(str(int(c)) for c in _OTHER_DIGITS)


def _ascii_digits(text: Column) -> Column:
    """The text with decimal digits of any script as 0-9."""
    return F.when(F.octet_length(text) > F.length(text), F.translate(text, _OTHER_DIGITS, _THEIR_VALUES)).otherwise(text)


def _clock_ok(t: Column) -> Column:
    """``HH:mm:ss`` within 00:00:00-23:59:59."""
    h = F.substring(t, 1, 2).try_cast("int")
    m = F.substring(t, 4, 2).try_cast("int")
    s = F.substring(t, 7, 2).try_cast("int")
    return (h <= 23) & (m <= 59) & (s <= 59)


def edgar_match(line: Column, strict: bool = False) -> Column:
    """Whether a line matches the whole-line grammar (false for null)."""
    return F.coalesce(line.rlike(line_pattern(strict)), F.lit(False))


def edgar_split(line: Column) -> Column:
    """The comma-separated fields of a line."""
    return F.split(line, ",")


def edgar_record(line: Column, strict: bool = False, matched: Column | None = None,
                 fields: Column | None = None) -> Column:
    """Struct ``ok`` plus the 11 typed EDGAR columns (null when ``ok`` is false).

    ``matched`` and ``fields`` may be given as columns computed earlier with
    :func:`edgar_match` and :func:`edgar_split`, so that the regex and the
    split run once per line.

    Conversions: ``date`` must be a real date; ``time`` a real clock time,
    kept as text; ``response_code`` is the integer part of the code and must
    fit an int; ``content_size`` is a double, an empty size being 0.0;
    ``idx`` is true when the field starts with ``1``; an empty browser is
    ``not_found``.  Zone, cik, accession and file name stay text.
    """
    matched = edgar_match(line, strict) if matched is None else matched
    f = edgar_split(line) if fields is None else fields

    def field(i: int) -> Column:
        return F.get(f, i)

    date = _ascii_digits(field(1)).try_cast("date")
    date = F.when(F.year(date) >= 1, date)
    code = F.substring_index(_ascii_digits(field(7)), ".", 1).try_cast("int")
    size_text = _ascii_digits(field(8))
    size = F.when(size_text == "", F.lit(0.0)).otherwise(size_text.try_cast("double"))
    converted = date.isNotNull() & _clock_ok(_ascii_digits(field(2))) & code.isNotNull() & size.isNotNull()
    ok = matched & F.coalesce(converted, F.lit(False))
    browser = field(14)
    values = {
        "ip": field(0),
        "date": date,
        "time": field(2),
        "zone": field(3),
        "cik": field(4),
        "accession": field(5),
        "filename": field(6),
        "response_code": code,
        "content_size": size,
        "idx": field(9).startswith("1"),
        "browser": F.when(browser == "", F.lit("not_found")).otherwise(browser),
    }
    return F.struct(ok.alias("ok"), *[F.when(ok, c).alias(n) for n, c in values.items()])


def edgar_reject_reason(line: Column) -> Column:
    """The first field, in header order, that breaks its rule in the production grammar; null for a good line.

    ``field count`` stands for a line that isn't cut into 15 fields.
    """
    fields = edgar_split(line)
    text = [F.get(fields, i) for i in range(len(LENIENT_FIELDS))]
    digits = {i: _ascii_digits(text[i]) for i in (1, 2, 7, 8)}
    converts = {
        "date": F.year(digits[1].try_cast("date")) >= 1,
        "time": _clock_ok(digits[2]),
        "code": F.substring_index(digits[7], ".", 1).try_cast("int").isNotNull(),
        "size": (digits[8] == "") | digits[8].try_cast("double").isNotNull(),
    }
    reason = F.when(F.coalesce(F.size(fields) != len(LENIENT_FIELDS), F.lit(True)), "field count")
    for value, (name, pattern) in zip(text, LENIENT_FIELDS, strict=True):
        end = "$" if name == LENIENT_FIELDS[-1][0] else r"\z"
        good = value.rlike(f"(?d)^{_java_field(pattern)}{end}")
        if name in converts:
            good = good & F.coalesce(converts[name], F.lit(False))
        reason = reason.when(~good, name)
    return reason


# The tolerant grammar's differences: shorter address ends, any file name, any
# text in fields that no record keeps, upper-case browsers.
TOLERANT_OVERRIDES = {
    "ip": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\w{1,3}", "extention": r"(?s).+", "norefer": r"(?s).*", "noagent": r"(?s).*",
    "find": r"(?s).*", "crawler": r"(?s).*", "browser": r"[A-Za-z]{0,3}",
}


def tolerant_split(line: Column) -> Column:
    """A line's fields where commas between double quotes don't count, the quotes removed and the browser in lower case."""
    # A line never holds a LF, which stands for quoted commas until the line is cut.
    parts = F.transform(F.split(line, '"'), lambda part, i: F.when(i % 2 == 1, F.translate(part, ",", "\n")).otherwise(part))
    fields = F.transform(F.split(F.array_join(parts, ""), ","), lambda field: F.translate(field, "\n", ","))
    return F.transform(fields, lambda field, i: F.when(i == len(LENIENT_FIELDS) - 1, F.lower(field)).otherwise(field))


def tolerant_match(fields: Column) -> Column:
    """Whether the fields of :func:`tolerant_split` keep to the tolerant grammar."""
    good = F.size(fields) == len(LENIENT_FIELDS)
    for i, (name, pattern) in enumerate(LENIENT_FIELDS):
        good = good & F.get(fields, i).rlike(f"^{_java_field(TOLERANT_OVERRIDES.get(name, pattern))}\\z")
    return F.coalesce(good, F.lit(False))


def edgar_instant(date: Column, time: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a record's own date and time."""
    time = _ascii_digits(time)
    return F.try_make_timestamp_ntz(
        years=F.year(date), months=F.month(date), days=F.dayofmonth(date),
        hours=F.substring(time, 1, 2).try_cast("int"),
        mins=F.substring(time, 4, 2).try_cast("int"),
        secs=F.substring(time, 7, 2).try_cast("decimal(8,6)"),
    )
