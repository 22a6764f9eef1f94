"""Rule-based quality filtering with thresholds that adapt to each source.

Everything here is DataFrame expressions. Texts are measured once; quantile
sketches of the measures for each language and source, which merge without
another look at the texts, then give the thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: For each measure, the least distance from the median at which a text can be an outlier.
LEAST_REACH = {"symbol_rate": 0.1, "dup_line_rate": 0.4, "word_length": 1.25}
#: Where outliers begin otherwise: so many times the distance from the median to the nearer quartile.
FENCE = 12.0
#: A source's own sketch counts as much as its language's when it has so many texts.
EVEN_TEXTS = 200
#: The mean word length of texts with fewer words varies more, and may.
STEADY_WORDS = 100


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole text; a null text has none of anything.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier line) and
    ``n_repeat_words`` (words in windows of eight that occur twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("words", F.filter(F.split(text, SPACE), lambda x: x != "")).withColumn("lines", lines)
    counted = (
        split.withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .drop("words", "lines")
    )
    return _count_repeats(counted).drop("word_hashes")


def _count_repeats(counted: DataFrame) -> DataFrame:
    """Words under windows that occur again, from the array ``word_hashes``."""

    def window(at: Column) -> Column:
        return F.xxhash64(*(F.get("word_hashes", at + k) for k in range(WINDOW)))

    def covered(state: Column, start: Column) -> Column:
        end = start + WINDOW
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(start, state["end"])).alias("n"))

    enough = F.size("word_hashes") >= WINDOW
    starts = F.sequence(F.lit(0), F.size("word_hashes") - WINDOW)
    windows = counted.withColumn("windows", F.when(enough, F.transform(starts, window)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    windows = windows.withColumn("sorted", F.when(repeats, in_order)).drop("windows")

    def again(x: Column, i: Column) -> Column:
        before = F.get("sorted", i - 1)["hash"].eqNullSafe(x["hash"])
        return before | F.get("sorted", i + 1)["hash"].eqNullSafe(x["hash"])

    found = F.array_sort(F.transform(F.filter("sorted", again), lambda x: x["at"]))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    total = F.aggregate(found, none, covered, lambda state: state["n"])
    return windows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("sorted")


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """The limits of each measure for each ``lang`` and ``source``, as ``least_`` and ``most_`` columns.

    Texts are usual around the median, as far as ``FENCE`` times the distance
    to the nearer quartile. Junk on one side moves neither much while it makes
    up less than half. What a source's sketch and its language's say is mixed
    by their numbers of texts. A source can widen its language's limits, at
    most to double their distance, but not narrow them, so that neither a
    source full of junk nor one full of copies sets its own rules. Language
    sketches are merged from those of the sources.
    """
    names = list(LEAST_REACH)
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(x).alias(x) for x in names))
    languages = groups.groupBy(F.col("lang").alias("whole_lang")).agg(*(F.kll_merge_agg_double(x).alias(f"whole_{x}") for x in names))
    both = groups.join(languages, F.col("lang").eqNullSafe(F.col("whole_lang")))
    own = F.col("n") / (F.col("n") + EVEN_TEXTS)

    def usual(name: str, sketch: str) -> tuple[Column, Column]:
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        return middle, F.greatest(FENCE * F.least(middle - low, high - middle), F.lit(LEAST_REACH[name]))

    def limits(name: str) -> list[Column]:
        (middle, reach), (whole_middle, whole_reach) = usual(name, name), usual(name, f"whole_{name}")
        shift = own * (middle - whole_middle)
        mixed = own * reach + (1 - own) * whole_reach
        up, down = (F.greatest(whole_reach, F.least(mixed + x, 2 * whole_reach)) for x in (shift, -shift))
        return [(whole_middle - down).alias(f"least_{name}"), (whole_middle + up).alias(f"most_{name}")]

    return both.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *(c for x in names for c in limits(x)))


def judge_quality(docs: DataFrame, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored, and null languages and sources are groups like others. A text
    fails outright (``base_failed``) with fewer than ``least_words`` words or
    more than ``most_repeated`` percent of them in repeated windows. Of the
    others, those with a measure outside the limits of their language and source
    (``adaptive_limits``) are not ``kept`` either. Returns one row for each row
    of ``docs``.
    """
    measured = measure_texts(docs.select("doc_id", "text", "lang", "source")).drop("text")

    def rate(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    measured = stored(
        measured.withColumn("symbol_rate", rate("n_symbols", "word_chars")).withColumn("dup_line_rate", rate("n_dup_lines", "n_lines"))
        .withColumn("word_length", rate("word_chars", "n_words"))
        .withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))),
        "measured",
    )
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    within = F.lit(True)
    for x in LEAST_REACH:
        least, most = F.col(f"least_{x}"), F.col(f"most_{x}")
        n_words = F.greatest(F.lit(1), F.least("n_words", F.lit(STEADY_WORDS)))
        more = (most - least) / 2 * (F.sqrt(STEADY_WORDS / n_words) - 1) if x == "word_length" else F.lit(0.0)
        within &= F.col(x).between(least - more, most + more)
    return (
        measured.join(adaptive_limits(measured.where("not base_failed")), same, "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "n_lines", *LEAST_REACH)
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    good = judge_quality(docs).where("kept").select(F.col("doc_id").alias("good_id"))
    return docs.join(good, docs["doc_id"].eqNullSafe(F.col("good_id")), "left_semi")
