"""Plain-Python line parsers used as brute-force references in tests.

They apply the grammars with Python's ``re`` module one line at a time, the
slow and obvious way, so that the Spark column expressions can be checked
against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import re

from logsift.functions.clf import GRAMMARS
from logsift.functions.edgar import LENIENT_FIELDS, STRICT_OVERRIDES

_CLF = {g: re.compile(p, re.ASCII) for g, p in GRAMMARS.items()}
_MONTHS = {m: i + 1 for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}


def clf_stamp(stamp: str):
    s = stamp[:20]
    m = re.fullmatch(r"(\d\d)/([A-Za-z]{3})/(\d{4}):(\d\d):(\d\d):(\d\d)", s, re.ASCII)
    if not m or m.group(2).lower() not in _MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(3)), _MONTHS[m.group(2).lower()], int(m.group(1)),
                           int(m.group(4)), int(m.group(5)), int(m.group(6)))
    except ValueError:
        return None


def clf_size(size: str):
    if size == "-":
        return 0
    if re.fullmatch(r"[+-]?[0-9]+", size):
        v = int(size)
        if -(2 ** 63) <= v < 2 ** 63:
            return v
    return None


def clf_parse(line, grammar):
    """(ok, fields dict) for one record grammar."""
    if line is None:
        return False, None
    m = _CLF[grammar].match(line)
    if not m:
        return False, None
    host, client, user, stamp, method, request, protocol, code, size = m.groups()
    ts, sz = clf_stamp(stamp), clf_size(size)
    if ts is None or sz is None:
        return False, None
    return True, dict(host=host, client_id=client, user_id=user, date_time=ts, method=method,
                      request=request, protocol=protocol, response_code=int(code), content_size=sz)


def host_request(line):
    if line is None:
        return False, None
    m = _CLF["host_request"].match(line)
    return (True, dict(host=m.group(1), request=m.group(2))) if m else (False, None)


def clf_tiered(line):
    """(tier, ok, fields) for the tiered parse."""
    for tier in ("with_protocol", "no_protocol"):
        ok, f = clf_parse(line, tier)
        if ok:
            return tier, True, f
    ok, f = host_request(line)
    if ok:
        return "host_request", False, f
    return "unparsed", False, None


def _edgar_regex(strict: bool) -> re.Pattern:
    fields = [STRICT_OVERRIDES.get(n, p) if strict else p for n, p in LENIENT_FIELDS]
    return re.compile("^" + ",".join(f"({p})" for p in fields) + "$")


_EDGAR = {False: _edgar_regex(False), True: _edgar_regex(True)}


def edgar_parse(line, strict=False):
    if line is None:
        return False, None
    m = _EDGAR[strict].search(line)
    if not m:
        return False, None
    g = m.groups()
    try:
        date = dt.datetime.strptime(g[1], "%Y-%m-%d").date()
        dt.datetime.strptime(g[2], "%H:%M:%S")
        size = float(g[8]) if g[8] else 0.0
        code = int(g[7].split(".")[0])
    except ValueError:
        return False, None
    if not -(2 ** 31) <= code < 2 ** 31:
        return False, None
    return True, dict(ip=g[0], date=date, time=g[2], zone=g[3], cik=g[4], accession=g[5], filename=g[6],
                      response_code=code, content_size=size, idx=g[9].startswith("1"),
                      browser=g[14] if g[14] else "not_found")


def edgar_reject_reason(line):
    """The first field that makes a line fail, found by putting it in a good line."""
    fields = line.split(",")
    if len(fields) != len(LENIENT_FIELDS):
        return "field count"
    good = "1.2.3.abc,2024-04-01,10:00:00,500.0,1.0,0001-24-1,a.htm,200.0,10.0,0.0,0.0,0.0,1.0,0.0,".split(",")
    for i, (name, _) in enumerate(LENIENT_FIELDS):
        if not edgar_parse(",".join([*good[:i], fields[i], *good[i + 1:]]))[0]:
            return name
    return None


# ---------------------------------------------------------------- EDGAR day sources

def _read(data_dir, name):
    import pyarrow.parquet as pq

    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def unzip_rows(data_dir):
    """(path, member, line_no, value) of every .csv member line of every archive."""
    import io
    import zipfile

    out = []
    for a in _read(data_dir, "edgar_archives"):
        with zipfile.ZipFile(io.BytesIO(a["content"])) as zf:
            for info in zf.infolist():
                if not info.filename.endswith(".csv"):
                    continue
                data = zf.read(info)
                parts = data.split(b"\n")
                if data.endswith(b"\n"):
                    parts = parts[:-1]
                for n, raw in enumerate(parts, start=1):
                    if raw.endswith(b"\r") and (n < len(parts) or data.endswith(b"\n")):
                        raw = raw[:-1]
                    out.append((a["path"], info.filename, n, raw.decode("utf-8", errors="replace")))
    return out


def day_source_rows(data_dir):
    """(server, day, source, line_no, value) by the unzipped-file-first rule."""
    csv_re = re.compile(r"^([^/]+)/log([0-9]{8})\.csv$")
    zip_re = re.compile(r"^([^/]+)/([0-9]{4})/Qtr([1-4])/log([0-9]{8})\.zip$")

    def day(s):
        try:
            return dt.datetime.strptime(s, "%Y%m%d").date()
        except ValueError:
            return None

    out, csv_days = [], set()
    for r in _read(data_dir, "edgar_lines"):
        m = csv_re.match(r["path"])
        if m and day(m.group(2)):
            d = day(m.group(2))
            csv_days.add((m.group(1), d))
            out.append((m.group(1), d, "csv", r["line_no"], r["value"]))
    use = {}
    for a in _read(data_dir, "edgar_archives"):
        m = zip_re.match(a["path"])
        if not m or not day(m.group(4)):
            continue
        d = day(m.group(4))
        if int(m.group(2)) == d.year and int(m.group(3)) == (d.month - 1) // 3 + 1 and (m.group(1), d) not in csv_days:
            use[a["path"]] = (m.group(1), d)
    for path, _member, n, value in unzip_rows(data_dir):
        if path in use:
            out.append((*use[path], "zip", n, value))
    return out


def edgar_parsed(data_dir):
    """(server, day, source, line_no, raw, ok, fields) of non-header day-source lines."""
    from logsift.functions.edgar import HEADER

    out = []
    for server, day, source, n, value in day_source_rows(data_dir):
        if value == HEADER:
            continue
        ok, f = edgar_parse(value)
        out.append((server, day, source, n, value, ok, f))
    return out
