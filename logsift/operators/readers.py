"""Who reads what: people's views of companies' filings, and companies read together.

An address that makes more than a number of requests on one day is a robot on
that day.  This bounds what everybody else does in a day, so a reader's day
is always small, however large the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.edgar import edgar_instant

#: More requests than this on one day make an address a robot on that day.
ROBOT_REQUESTS = 50


def reader_days(records: DataFrame, robot_requests: int = ROBOT_REQUESTS) -> DataFrame:
    """``ip, date, cik, requests, views``: what each address asked of each company on each day.

    A view is a successful request (200) for anything but an index page.  A
    robot's requests are counted, but none of them is a view.  Requests are
    counted per company before an address's day comes together, so that a
    robot's day is as large as the number of companies it asked for.
    """
    view = (F.col("response_code") == 200) & ~F.col("idx")
    asked = records.groupBy("ip", "date", "cik").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(view).cast("bigint").alias("views"))
    robot = F.sum("requests").over(Window.partitionBy("ip", "date")) > robot_requests
    return asked.withColumn("views", F.when(robot, F.lit(0).cast("bigint")).otherwise(F.col("views")))


def people_requests(records: DataFrame, robot_requests: int = ROBOT_REQUESTS) -> DataFrame:
    """The records of everyone who isn't a robot on the record's day.

    Every task keeps at most one request more than the limit of an address
    and day before they meet, which is enough to know a robot.
    """
    day = Window.partitionBy("ip", "date")
    first = records.withColumn("_place", F.row_number().over(day.orderBy("time"))).where(F.col("_place") <= robot_requests + 1)
    return first.withColumn("_place", F.max("_place").over(day)).where(F.col("_place") <= robot_requests).drop("_place")


def index_followups(people: DataFrame, seconds: int = 1800) -> DataFrame:
    """Per company: landings on index pages, and how many led to a document of the same filing.

    A landing is followed if the same address successfully asks for anything
    but an index page under the same ``accession`` at that time or up to
    ``seconds`` later.  ``people`` are those of :func:`people_requests`.
    """
    instant = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), edgar_instant(F.col("date"), F.col("time")))
    seen = people.where(F.col("response_code") == 200).select("ip", "accession", "cik", "idx", instant.alias("instant"))
    after = Window.partitionBy("ip", "accession").orderBy("instant").rangeBetween(0, seconds)
    landings = seen.withColumn("read", F.bool_or(~F.col("idx")).over(after)).where("idx")
    out = landings.groupBy("cik").agg(F.count(F.lit(1)).alias("landings"), F.count_if("read").cast("bigint").alias("followed"))
    return out.withColumn("share", F.col("followed") / F.col("landings"))


def company_views(days: DataFrame) -> DataFrame:
    """Per company and day: all requests, views by people, and how many people.

    ``days`` are those of :func:`reader_days`.
    """
    return days.groupBy("cik", "date").agg(
        F.sum("requests").alias("requests"), F.sum("views").alias("views"),
        F.count_if(F.col("views") > 0).cast("bigint").alias("readers"))


def related_companies(days: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies that most often are viewed on the same day by the same reader, for each company.

    ``together`` counts reader-days with views of both companies, and
    ``share`` is its part of all reader-days with views of ``cik``.  Equal
    counts rank by ``peer``.

    A reader's day holds few companies, so pairs are listed day by day.  Each
    pair is counted once, a company with itself included: that is the number
    of its reader-days, which leads its list.  Every task keeps only the
    first ``k`` peers of a company before they meet.
    """
    viewed = days.where(F.col("views") > 0).groupBy("ip", "date").agg(F.collect_set("cik").alias("ciks"))
    left = viewed.select("ciks", F.explode("ciks").alias("a"))
    pairs = left.select("a", F.explode(F.filter("ciks", lambda b: b >= F.col("a"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    forth = F.struct(F.col("a").alias("cik"), F.col("b").alias("peer"))
    back = F.struct(F.col("b").alias("cik"), F.col("a").alias("peer"))
    both = F.when(F.col("a") == F.col("b"), F.array(forth)).otherwise(F.array(forth, back))
    ways = counts.select("together", F.inline(both))
    order = Window.partitionBy("cik").orderBy((F.col("peer") == F.col("cik")).desc(), F.col("together").desc(), "peer")
    first = ways.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    share = F.col("together") / F.first("together").over(order)
    return (
        first.withColumn("share", share).where(F.col("place") > 1)
        .select("cik", (F.col("place") - 1).cast("int").alias("rank"), "peer", "together", "share")
    )
