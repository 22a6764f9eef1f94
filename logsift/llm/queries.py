"""Ready-made corpus jobs: each reads whole tables of a data folder and returns one row for each result.

The operators keep texts, spans and ids; most jobs here return digests of
them, which show whether two runs agree without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (
    mixing, neighbours, packing, page_text, personal_data, quality_model, quality_rules, ranked_search, repeats, similar_texts,
    token_counts, token_files,
)
from logsift.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def held_out(doc_id: str) -> Column:
    """A fifth of all documents, by their id alone, on which a model is judged."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of documents that aren't held out."""
    measured = quality_model.measured_documents(table(spark, data_dir, "documents"))
    model = quality_model.train(measured, table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return quality_model.score_documents(measured, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids, and return what reading them gives."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=2)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % alike."""
    return similar_texts.similar_documents(table(spark, data_dir, "documents"), width=3, percent=90)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data, with counts and a digest of those in fixed formats."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.spans_text(fixed), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.spans_text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_page_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of every document in a mix where large sources give way to small ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path(), end_id=1, sequence=2048)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, and whether the quality rules keep it."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    left = repeats.remove_repeats(table(spark, data_dir, "documents"), length=200, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see which of them the corpus gives away."""
    return ranked_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path(), limit=512)
