"""Corpora as ORC files of token ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.textscan import blocks
from logsift.llm.tokenizer import encoder, read_tokenizer

#: Bytes of text encoded at once: the more, the fewer words are looked up again.
ENCODED_BYTES = 8 << 20

SCHEMA = "doc_id long, block int, block_start long, n_ids int, ids array<int>"

#: Integers of a stripe are run-length encoded; readers skip stripes and runs
#: of rows by their value ranges and by the Bloom filters on ``doc_id``.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write each document's token ids, and ``end_id`` after them, as ORC files.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a
    null text is empty. ``tokenizer`` is the path of a byte-level BPE file.
    Rows lie in ascending ``doc_id`` order over all files, which hold
    ``doc_id, block, block_start, n_ids, ids``: the file's number in that
    order, the ids before the document in its file, and those of the document. An empty table gives files
    without rows; ``path`` must not exist.
    """
    content = read_tokenizer(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, block, start = encoder(content), TaskContext.get().partitionId(), 0
        for rows, texts in blocks(batches, "text", ENCODED_BYTES):
            ids, offsets = encode_texts.joined_ids(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.full(len(rows), block, np.int32)),
                    pa.array(start + offsets[:-1].astype(np.int64)),
                    pa.array(np.diff(offsets).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                ],
                names=["doc_id", "block", "block_start", "n_ids", "ids"],
            )
            start += len(ids)

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, SCHEMA)
        .write.options(**ORC_OPTIONS).orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` from the files; ``start`` counts the ids of all documents before.

    The number of ids in each file is summed first, without reading the ids.
    There are as many sums as files. A filter on ``doc_id`` reaches the scan of
    the ids, which then skips stripes and runs of rows.
    """
    files = spark.read.schema(SCHEMA).orc(path)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        files.groupBy("block").agg(F.max(F.col("block_start") + F.col("n_ids")).alias("n"))
        .select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    return files.join(F.broadcast(starts), "block").select("doc_id", (F.col("before") + F.col("block_start")).alias("start"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: a checksum of ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            column = rows.column("ids")
            offsets, ids = column.offsets.to_numpy(), column.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("start"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
