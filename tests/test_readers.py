"""Views by people and companies read together agree with a plain-Python count."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

from logsift.operators import readers
from logsift.plans import edgar_reports
from tests import brute


def plain_views(records, limit=50):
    """``(cik, date) -> (requests, views, readers)`` and each reader-day's companies."""
    load = Counter((r["ip"], r["date"]) for r in records)
    requests = Counter((r["cik"], r["date"]) for r in records)
    views, people, days = Counter(), defaultdict(set), defaultdict(set)
    for r in records:
        if load[r["ip"], r["date"]] <= limit and r["response_code"] == 200 and not r["idx"]:
            views[r["cik"], r["date"]] += 1
            people[r["cik"], r["date"]].add(r["ip"])
            days[r["ip"], r["date"]].add(r["cik"])
    return {key: (n, views[key], len(people[key])) for key, n in requests.items()}, days


def plain_related(days, k=10):
    seen = Counter(c for ciks in days.values() for c in ciks)
    together = Counter(pair for ciks in days.values() for pair in permutations(ciks, 2))
    peers = defaultdict(list)
    for (cik, peer), n in together.items():
        peers[cik].append((-n, peer))
    return {(cik, rank, peer, -n, -n / seen[cik])
            for cik, found in peers.items() for rank, (n, peer) in enumerate(sorted(found)[:k], 1)}


def plain_followups(records, limit=50, seconds=1800):
    load = Counter((r["ip"], r["date"]) for r in records)
    views, landings = defaultdict(list), []
    for r in records:
        if load[r["ip"], r["date"]] <= limit and r["response_code"] == 200:
            at = dt.datetime.combine(r["date"], dt.time.fromisoformat(r["time"]))
            if r["idx"]:
                landings.append((r["cik"], r["ip"], r["accession"], at))
            else:
                views[r["ip"], r["accession"]].append(at)
    found = defaultdict(list)
    for cik, ip, accession, at in landings:
        found[cik].append(any(0 <= (v - at).total_seconds() <= seconds for v in views[ip, accession]))
    return {(cik, len(x), sum(x), sum(x) / len(x)) for cik, x in found.items()}


def check(records, got_views, got_related, limit=50, k=10):
    views, days = plain_views(records, limit)
    rows = got_views.collect()
    assert {(r.cik, r.date): (r.requests, r.views, r.readers) for r in rows} == views and len(rows) == len(views)
    rows = [tuple(r) for r in got_related.collect()]
    assert set(rows) == plain_related(days, k) and len(rows) == len(set(rows))


def test_staged_logs(spark, data_dir):
    records = [fields for *_, ok, fields in brute.edgar_parsed(data_dir) if ok]
    views, related = edgar_reports.reader_views(spark, data_dir), edgar_reports.related_companies(spark, data_dir)
    assert views.columns == ["cik", "date", "requests", "views", "readers"]
    assert related.columns == ["cik", "rank", "peer", "together", "share"]
    check(records, views, related)
    assert {tuple(r) for r in edgar_reports.index_followups(spark, data_dir).collect()} == plain_followups(records)


def test_busy_days(spark):
    # Made-up requests: few addresses and companies, so that limits, ties and long lists of peers occur.
    pick = random.Random(4)
    day = dt.date(2024, 3, 1)
    records = [
        {"ip": f"10.0.0.{pick.randrange(40)}", "date": day + dt.timedelta(pick.randrange(8)), "cik": str(pick.randrange(12)),
         "response_code": pick.choice([200, 200, 200, 404, 304]), "idx": pick.random() < 0.2} for _ in range(1500)]
    records += [{"ip": ip, "date": day, "cik": "1", "response_code": 200, "idx": False} for ip, n in (("at", 5), ("over", 6)) for _ in range(n)]
    df = spark.createDataFrame([tuple(r.values()) for r in records], "ip string, date date, cik string, response_code int, idx boolean")
    days = readers.reader_days(df, robot_requests=5)
    check(records, readers.company_views(days), readers.related_companies(days, k=3), limit=5, k=3)
    assert {r.ip: r.views for r in days.where("ip in ('at', 'over')").collect()} == {"at": 5, "over": 0}


def test_landings_that_are_followed(spark):
    # Made-up requests around midnight, few of each kind, so that all distances occur.
    pick = random.Random(6)
    start, records = dt.datetime(2024, 3, 1, 23, 0), []
    for _ in range(1200):
        at = start + dt.timedelta(minutes=pick.choice([0, 1, 15, 30, 45, 60, 75]), seconds=pick.choice([0, 0, 1]))
        records.append({"ip": f"10.0.0.{pick.randrange(150)}", "date": at.date(), "time": at.time().isoformat(), "cik": str(pick.randrange(5)),
                        "accession": str(pick.randrange(4)), "response_code": pick.choice([200, 200, 200, 404]), "idx": pick.random() < 0.4})
    df = spark.createDataFrame([tuple(r.values()) for r in records],
                               "ip string, date date, time string, cik string, accession string, response_code int, idx boolean")
    got = readers.index_followups(readers.people_requests(df, robot_requests=6))
    want = plain_followups(records, limit=6)
    assert {tuple(r) for r in got.collect()} == want and any(0 < x[3] < 1 for x in want)


def test_no_records(spark):
    empty = spark.createDataFrame([], "ip string, date date, cik string, response_code int, idx boolean")
    days = readers.reader_days(empty)
    assert readers.company_views(days).collect() == readers.related_companies(days).collect() == []
