"""Zip archives of log files turned into log lines.

Spark's text source does not read zip, so archives arrive as binary rows
(``path``, ``content``), for example from ``spark.read.format("binaryFile")``.
Each archive is opened inside a task with ``mapInArrow``; members are read,
cut into lines and handed on in blocks of bounded size, so an archive of
hundreds of megabytes never becomes one Python list.  Parallelism is one
task per group of archives: a zip member cannot be split.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the task, so executors need not have the
# library installed; it depends only on the standard library and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = "path string, member string, line_no bigint, value string"
_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("value", pa.string()),
])


#: Bytes of a member that are read at once.
BLOCK_BYTES = 1 << 20


def member_lines(stream: io.BufferedIOBase, size: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """Lines of a byte stream split at LF or CRLF, terminators removed, in lists of about ``size`` bytes.

    No line follows a final terminator; a lone CR stays in its line.  The
    line count is the number of terminators, plus one when the data does not
    end with one (so empty data is one empty line).  Bytes are decoded as
    UTF-8, undecodable bytes replaced.
    """
    begun, empty = [], True
    while block := stream.read(size):
        empty = False
        cut = block.rfind(b"\n") + 1
        if cut:
            whole = b"".join([*begun, block[:cut]]).decode("utf-8", errors="replace")
            yield whole.replace("\r\n", "\n").split("\n")[:-1]
            begun = []
        begun.append(block[cut:])
    rest = b"".join(begun)
    if rest or empty:
        yield [rest.decode("utf-8", errors="replace")]


def _unzip_batches(batches: Iterator[pa.RecordBatch], suffix: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = batch.column("content")
        for i, path in enumerate(batch.column("path").to_pylist()):
            blob = contents[i].as_py()
            if blob is None:
                continue
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or not info.filename.endswith(suffix):
                        continue
                    with zf.open(info) as member:
                        before = 0
                        for lines in member_lines(member):
                            n = len(lines)
                            yield pa.RecordBatch.from_arrays([
                                pa.repeat(pa.scalar(path, pa.string()), n), pa.repeat(info.filename, n),
                                pa.array(range(before + 1, before + n + 1), pa.int64()), pa.array(lines, pa.string()),
                            ], schema=_ARROW_SCHEMA)
                            before += n


def unzip_archives(archives: DataFrame, suffix: str = ".csv") -> DataFrame:
    """One row per line of every archive member whose name ends in ``suffix``.

    Input: ``path`` and ``content`` (binary) columns.  Output: ``path``,
    ``member``, ``line_no`` (1-based within the member), ``value``.  Other
    members, such as notes, give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _unzip_batches(batches, suffix)

    return archives.select("path", "content").mapInArrow(run, LINE_SCHEMA)
