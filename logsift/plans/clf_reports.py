"""CLF jobs over the ``access_lines`` table of a data folder.

Each function takes ``(spark, data_dir)``, reads the raw lines, structures
them and returns a lazy DataFrame.  Reports run over the accepted records of
the tiered parse (tiers ``with_protocol`` and ``no_protocol``), repeated
lines counted every time, as a log analyst expects from raw server logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.clf import RECORD_FIELDS, RECORD_GRAMMARS, TIERS, UNPARSED, line_shape
from logsift.operators import clf as clf_ops
from logsift.operators import histograms, links, reports, sequences, sketches
from logsift.session import staged
from logsift.sources.tables import read_access_lines

ALL_TIERS = (*TIERS, UNPARSED)
SIZE_EDGES = histograms.powers_of_ten(0, 8)
TOP_K = 10
REJECT_SAMPLE_N = 20


# ---------------------------------------------------------------- structuring

def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CLF lines with their file and line number, exactly as stored."""
    return read_access_lines(spark, data_dir)


def _parse_one(spark: SparkSession, data_dir: str, grammar: str) -> DataFrame:
    return clf_ops.parse_clf(read_access_lines(spark, data_dir), grammar)


def parse_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-draft grammar: one-token request and protocol; trailing text ignored."""
    return _parse_one(spark, data_dir, "basic")


def parse_multiword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-draft grammar: requests with spaces, misspelt protocols."""
    return _parse_one(spark, data_dir, "multiword")


def parse_with_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 1 on its own: lines with an HTTP or 1350 protocol; only its name is kept."""
    return _parse_one(spark, data_dir, "with_protocol")


def parse_no_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 2 on its own: lines without a usable protocol or closing quote."""
    return _parse_one(spark, data_dir, "no_protocol")


def parse_host_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 3 on its own: two-token ``host request`` noise lines."""
    return clf_ops.parse_host_request(read_access_lines(spark, data_dir))


def parse_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its first accepting tier and that tier's fields."""
    return clf_ops.parse_clf_tiered(read_access_lines(spark, data_dir))


def clf_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of the tiered parse, repeats kept."""
    return clf_ops.records(parse_tiered(spark, data_dir))


def merge_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-1 records plus tier-2 records recovered from tier-1 failures.

    Equal to the accepted rows of the tiered parse, which evaluates each
    line's tiers in one pass instead of re-reading tier-1 failures.
    """
    parsed = parse_tiered(spark, data_dir)
    return clf_ops.records(parsed).select("path", "line_no", "tier", *RECORD_FIELDS)


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that yield no record: ``path, line_no, tier, raw``."""
    return clf_ops.rejects(parse_tiered(spark, data_dir)).select("path", "line_no", "tier", "raw")


def reject_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines by shape, with an example: the most frequent shapes are worth a grammar of their own."""
    shaped = rejects(spark, data_dir).select(line_shape(F.col("raw")).alias("shape"), "raw")
    return shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("raw").alias("example"))


def parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total lines, accepted records and rejected lines."""
    return reports.line_summary(parse_tiered(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per tier that has at least one line."""
    return reports.category_counts(parse_tiered(spark, data_dir), "tier", ALL_TIERS, "lines", keep_empty=False)


def reject_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rejected lines in file order, for diagnosis."""
    return reports.top_k(rejects(spark, data_dir), [F.col("path"), F.col("line_no")], REJECT_SAMPLE_N)


def grammar_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each of the five grammars accepts on its own, in one scan."""
    lines = read_access_lines(spark, data_dir)
    from logsift.functions.clf import clf_parts, clf_record, host_request_record

    names = [*RECORD_GRAMMARS, "host_request"]
    staged = lines.select(*[clf_parts(F.col("value"), g).alias(f"_p{i}") for i, g in enumerate(names)])
    flags = staged.select(*[
        (host_request_record(F.col(f"_p{i}")) if g == "host_request" else clf_record(F.col(f"_p{i}")))
        .getField("ok").alias(f"_ok{i}") for i, g in enumerate(names)
    ])
    counts = flags.agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count_if(F.col(f"_ok{i}")).cast("bigint").alias(f"_a{i}") for i in range(len(names))],
    )
    stack = ", ".join(f"'{g}', _lines, _a{i}" for i, g in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (grammar, lines, accepted)").withColumn(
        "rejected", F.col("lines") - F.col("accepted")
    )


# ---------------------------------------------------------------- traffic

def field_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct methods, status codes and protocols of the records."""
    return reports.field_domains(clf_records(spark, data_dir), ["method", "response_code", "protocol"],
                                 numeric=["response_code"])


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stamped day: total, OK (200), not found (404) and other records."""
    return reports.status_split(clf_records(spark, data_dir), F.to_date("date_time"), "day")


def daily_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stamped day: shares of OK, not-found and other records."""
    return reports.status_shares(daily_status_counts(spark, data_dir), "day")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per day of week: active days, records, 404s and mean records per active day."""
    return reports.weekday_profile(daily_status_counts(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load curve: records and 404 records per hour of day (0-23) of the stamp, over all days."""
    r = clf_records(spark, data_dir)
    return r.groupBy(F.hour("date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("response_code") == 404).cast("bigint").alias("not_found"),
    ).orderBy("hour")


def hits_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per client host, repeats counted."""
    return reports.value_counts(clf_records(spark, data_dir), "host")


def distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client identities (the ident field), '-' included."""
    return reports.distinct_values(clf_records(spark, data_dir), "client_id")


def hits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per authenticated user; '-' and the empty user are values too."""
    return reports.value_counts(clf_records(spark, data_dir), "user_id")


def hits_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per HTTP method, case kept ('get' differs from 'GET')."""
    return reports.value_counts(clf_records(spark, data_dir), "method")


def hits_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per requested resource, compared exactly (not decoded)."""
    return reports.value_counts(clf_records(spark, data_dir), "request")


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct requested resources."""
    return reports.distinct_count(clf_records(spark, data_dir), "request")


def hits_per_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per protocol: 'HTTP', '1350' or the empty protocol of tier 2."""
    return reports.value_counts(clf_records(spark, data_dir), "protocol")


def hits_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per status code, most frequent first."""
    return reports.value_counts(clf_records(spark, data_dir), "response_code").orderBy(
        F.col("n").desc(), F.col("response_code")
    )


def top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested resources, ties by resource."""
    return reports.top_k(hits_per_request(spark, data_dir), [F.col("n").desc(), F.col("request")], TOP_K)


def _site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records with their web server, the first folder of ``path``."""
    return clf_records(spark, data_dir).withColumn("site", F.substring_index("path", "/", 1))


def monthly_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web server and month: requests, 404s, bytes, distinct resources, busiest day, most missed resource."""
    return reports.monthly_report(_site_records(spark, data_dir))


def outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web server's ten longest spans without any request: it was probably down."""
    return sequences.quiet_spans(_site_records(spark, data_dir), k=TOP_K)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped earlier than a record above them in the same file."""
    # Stamps are read twice, so they are stored, and lines are parsed once.
    return sequences.late_lines(staged(clf_records(spark, data_dir).select("path", "line_no", "date_time"), "stamps"))


# ---------------------------------------------------------------- sizes

def _sizes(spark: SparkSession, data_dir: str, subset: str) -> DataFrame:
    return reports.content_sizes(clf_records(spark, data_dir), subset)


def size_stats_non_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size statistics of non-200 responses: do they carry content?"""
    return reports.size_stats(_sizes(spark, data_dir, "non_ok"), "content_size", "bigint")


def size_stats_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size statistics of status-200 responses, zero and missing sizes included."""
    return reports.size_stats(_sizes(spark, data_dir, "ok"), "content_size", "bigint")


def size_stats_ok_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size statistics of status-200 responses with a positive size."""
    return reports.size_stats(_sizes(spark, data_dir, "ok_nonzero"), "content_size", "bigint")


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive status-200 sizes in eight powers-of-ten bins from 1 byte to 100 MB."""
    return histograms.edge_histogram(_sizes(spark, data_dir, "ok_nonzero"), "content_size", SIZE_EDGES)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive status-200 sizes."""
    return sketches.approx_quantiles(_sizes(spark, data_dir, "ok_nonzero"), "content_size", [0.5, 0.9, 0.99])


def approx_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct requests (HyperLogLog++)."""
    return sketches.approx_distinct(clf_records(spark, data_dir), "request")


# ---------------------------------------------------------------- not found

def not_found_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """404 records and distinct missing resources."""
    nf = reports.not_found_requests(clf_records(spark, data_dir))
    return nf.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("request").alias("distinct_requests"))


def not_found_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource: 404 records, all records and their ratio."""
    return reports.not_found_ratio(clf_records(spark, data_dir), "request")


def not_found_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources in 100 equal bins of 404 ratio between the observed extremes."""
    # The extremes come first, so the ratios are stored, and lines are parsed once.
    ratios = staged(not_found_ratio(spark, data_dir).select("ratio"), "not-found-ratios")
    return histograms.equal_width_histogram(ratios, "ratio", 100)


def missing_resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each resource answered 404 never existed, disappeared or came back, and since when it is missing."""
    return sequences.missing_history(clf_records(spark, data_dir))


def misspelt_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every resource that is missing, the working one that its link probably meant, if any is near."""
    asked = clf_records(spark, data_dir).select("request", "date_time", "response_code").where(F.col("response_code").isin(200, 304, 404))
    asked = staged(asked, "asked-resources")
    history = sequences.missing_history(asked).where(F.col("state") != "served again")
    broken = staged(history.select("request", "not_found"), "broken-links")
    served = asked.where(F.col("response_code") != 404).groupBy("request").agg(F.count(F.lit(1)).alias("served"))
    working = served.join(broken, "request", "left_anti").withColumnRenamed("request", "suggestion")
    return broken.join(links.nearest_texts(broken, working), "request", "left").select("request", "not_found", "suggestion", "distance")


def top_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten resources with the most 404 records, ties by resource."""
    nf = reports.not_found_requests(clf_records(spark, data_dir))
    return reports.top_k(reports.value_counts(nf, "request"), [F.col("n").desc(), F.col("request")], TOP_K)


def top_hosts_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hosts drawing the most 404 responses, ties by host: crawlers probing for missing pages."""
    nf = reports.not_found_requests(clf_records(spark, data_dir), key="host")
    return reports.top_k(reports.value_counts(nf, "host"), [F.col("n").desc(), F.col("host")], TOP_K)


def most_failing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten resources with the highest 404 ratio, ties by resource."""
    return reports.top_k(not_found_ratio(spark, data_dir), [F.col("ratio").desc(), F.col("request")], TOP_K)


def least_failing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten resources with the lowest 404 ratio (zero included), ties by resource."""
    return reports.top_k(not_found_ratio(spark, data_dir), [F.col("ratio"), F.col("request")], TOP_K)

