"""A learned quality score: quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored
from logsift.llm.textscan import Texts, blocks, mix, shingles_of, words_of

STATISTICS = (
    "words", "mean_word", "letters", "capitals", "digits", "sentence_marks", "other_marks", "echoes", "phrase_repeats", "word_ends",
)

_MARKS = np.zeros((4, 256), bool)
_MARKS[0, [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_MARKS[1, [*b"0123456789"]] = True
_MARKS[2, [*b".,;:!?"]] = True
_MARKS[3, [*b"#*$%&|<>{}[]()/\\=+-_~^@\"'`"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True


def text_statistics(texts: Texts) -> np.ndarray:
    """A row for each text: shares and lengths, transformed to spread evenly.

    Counts go through a logarithm and shares through a square root. A text
    without words has zeros.
    """
    words, data = words_of(texts), texts.data
    n_words = np.diff(words.first)
    some = np.maximum(n_words, 1)

    def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[first[1:]] - sums[first[:-1]]

    word_bytes = per_text(words.ends - words.starts, words.first)
    chars = np.maximum(word_bytes, 1)
    row = np.repeat(np.arange(len(texts)), n_words)
    echo = np.zeros(len(row), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    shingles, first = shingles_of(words, 3)
    n_shingles = np.diff(first)
    own = np.repeat(np.arange(len(texts)), n_shingles)
    distinct = np.unique(mix(shingles + own.astype(np.uint64)), return_index=True)[1]
    n_distinct = np.bincount(own[distinct], minlength=len(texts))
    capitals, digits, sentence, other = (per_text(m[data], texts.offsets) / chars for m in _MARKS)
    ends = per_text(~_LETTER[data[words.ends - 1]], words.first) / some if len(row) else np.zeros(len(texts))
    shares = [
        per_text(_LETTER[data], texts.offsets) / chars, capitals, digits, sentence, other,
        per_text(echo, words.first) / some, 1 - n_distinct / np.maximum(n_shingles, 1), ends,
    ]
    return np.column_stack([np.log1p(n_words), np.log1p(word_bytes / some), *(np.sqrt(np.maximum(x, 0)) for x in shares)]) * (n_words > 0)[:, None]


@dataclass
class QualityModel:
    """Two normal distributions, for good and bad texts, and the share of good ones."""

    means: np.ndarray
    factors: np.ndarray
    good: float

    @classmethod
    def fit(cls, moments: dict[int, tuple[int, np.ndarray, np.ndarray]], toward_pooled: float = 0.1, ridge: float = 1e-3) -> QualityModel:
        """From each label's count, sum and sum of outer products.

        Each covariance is drawn toward the pooled one, and toward a multiple
        of the identity, so that it has an inverse even for few rows. A label
        without rows gets the other's distribution.
        """
        size = len(STATISTICS)
        total = sum(n for n, _, _ in moments.values())
        if not total:
            return cls(np.zeros((2, size)), np.stack([np.eye(size)] * 2), 0.5)
        means, spreads = {}, {}
        for label, (n, sums, products) in moments.items():
            if n:
                means[label] = sums / n
                spreads[label] = products / n - np.outer(means[label], means[label])
        pooled = sum(moments[k][0] * s for k, s in spreads.items()) / total
        only = next(iter(means))
        factors = [
            np.linalg.cholesky((1 - toward_pooled) * spreads.get(k, pooled) + toward_pooled * pooled + ridge * np.eye(size)) for k in (0, 1)
        ]
        good = (moments.get(1, (0,))[0] + 1) / (total + 2)
        return cls(np.stack([means.get(k, means[only]) for k in (0, 1)]), np.stack(factors), good)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability that a text is good, from the difference of log-densities."""
        logs = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            scaled = np.linalg.solve(factor, (statistics - mean).T)
            logs.append(-0.5 * (scaled**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1] - np.log(self.good / (1 - self.good)), -500, 500)))


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; null texts count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            found = text_statistics(texts)
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), values], names=["doc_id", "statistics"])

    return stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, statistics array<double>"),
        "statistics",
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))


def train(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to all rows of ``labels`` (``doc_id, quality``) whose label is 0 or 1.

    Each task sums up its rows; the driver gets these sums, added up by label.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + len(STATISTICS) * (1 + len(STATISTICS))))
        for batch in batches:
            quality = batch.column("quality").to_numpy()
            for label in (0, 1):
                x = _matrix(batch)[quality == label]
                sums[label] += np.concatenate(([len(x)], x.sum(axis=0), (x.T @ x).ravel()))
        cells = np.arange(sums.shape[1])
        for label in (0, 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cells), label)), pa.array(cells), pa.array(sums[label])], names=["label", "cell", "value"])

    rows = (
        measured.join(labels.select("doc_id", F.col("quality").cast("long").alias("quality")).where("quality in (0, 1)"), "doc_id")
        .select("quality", "statistics").mapInArrow(add_up, "label long, cell long, value double")
        .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect()
    )
    size = len(STATISTICS)
    sums = np.zeros((2, 1 + size * (1 + size)))
    for r in rows:
        sums[r.label, r.cell] = r.value
    return QualityModel.fit({k: (int(sums[k, 0]), sums[k, 1 : size + 1], sums[k, size + 1 :].reshape(size, size)) for k in (0, 1)})


def score_documents(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each measured document, from 0 to 1 and higher for better texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch)))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
