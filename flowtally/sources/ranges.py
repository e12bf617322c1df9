"""Byte ranges of stored files, read without loading the files.

Spark lists the files; each task then opens only the ranges it was given.  A
file of any size is split into blocks that tasks read side by side.

Tasks open files with Arrow, which knows local and shared folders, HDFS, S3,
Google and Azure storage.  For another storage, pass an Arrow ``filesystem``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from flowtally.functions.charsets import _codec, decode_lenient
from flowtally.sources.files import inventory_of

BLOCK_BYTES = 16 << 20
SEARCH_BYTES = 64 << 10
MAX_TASKS = 100_000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``length`` of every file below ``path`` that is not empty; no file is opened."""
    return inventory_of(spark, path)


def open_file(path: str, filesystem: fs.FileSystem | None = None) -> pa.NativeFile:
    """The file that Spark lists as ``path``, open for reading anywhere in it."""
    if filesystem is not None:
        return filesystem.open_input_file(path)
    scheme, _, rest = path.partition(":/")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    host, _, key = rest.lstrip("/").partition("/")
    found, base = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return found.open_input_file(f"{base.rstrip('/')}/{key}")


def read_heads(files: DataFrame, n_bytes: int = 100, charset: str = "UTF-16BE",
               filesystem: fs.FileSystem | None = None) -> DataFrame:
    """``files`` with ``text``: the first ``n_bytes`` bytes of the file at each ``path``, decoded.

    No more than these bytes is asked for, however long the file is.
    Malformed bytes become U+FFFD.
    """
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch["path"].to_pylist():
                with open_file(path, filesystem) as file:
                    found.append(file.read(n_bytes))
            yield batch.append_column("_head", pa.array(found, pa.binary()))

    schema = StructType([*files.schema.fields, StructField("_head", BinaryType())])
    return files.mapInArrow(heads, schema).select(*files.columns, decode_lenient(F.col("_head"), charset).alias("text"))


def _line_start(file: pa.NativeFile, at: int, length: int, newline: bytes) -> int:
    """Where the first line begins that begins at ``at`` or later; the file's end if none does."""
    if at == 0:
        return 0
    unit, at = len(newline), at - len(newline)
    while at < length:
        file.seek(at)
        piece = file.read(SEARCH_BYTES)
        found = piece.find(newline)
        while found % unit and found >= 0:
            found = piece.find(newline, found + 1)
        if found >= 0:
            return at + found + unit
        at += SEARCH_BYTES
    return length


def _per_block(make: Callable[[dict, bytes], pa.RecordBatch], newline: bytes, filesystem: fs.FileSystem | None):
    """Calls ``make`` with every block and the bytes of the lines that begin in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                with open_file(block["path"], filesystem) as file:
                    begin, end = (_line_start(file, min(at, block["length"]), block["length"], newline)
                                  for at in (block["start"], block["start"] + block["size"]))
                    file.seek(begin)
                    yield make(block, file.read(end - begin))

    return run


def read_encoded_lines(spark: SparkSession, path: str, charset: str = "UTF-8", numbered: bool = True,
                       block_bytes: int = BLOCK_BYTES, filesystem: fs.FileSystem | None = None) -> DataFrame:
    """Lines of the files below ``path``, decoded from ``charset``: (path, line_no, value).

    Lines end at newlines only; the text after the last newline is a line when
    it is not empty.  A line belongs to the block of ``block_bytes`` (a multiple
    of four) in which it begins, so a task holds one block and at most one line
    beyond it.  Numbers count from 1 and cost a first pass that counts the
    lines of every block; without ``numbered``, ``line_no`` is left out.
    """
    if block_bytes % 4:
        raise ValueError("block_bytes must be a multiple of 4")
    codec = _codec(charset)
    newline = "\n".encode(codec)
    kind = f"u{len(newline)}"

    def count(block: dict, data: bytes) -> pa.RecordBatch:
        ends = int((np.frombuffer(data, kind, len(data) // len(newline)) == np.frombuffer(newline, kind)).sum())
        block["lines"] = ends + bool(data and not data.endswith(newline))
        return pa.RecordBatch.from_pylist([block])

    def lines(block: dict, data: bytes) -> pa.RecordBatch:
        values = data.decode(codec).split("\n")
        if not values[-1]:
            values.pop()
        columns = {"path": pa.array([block["path"]] * len(values), pa.string())}
        if numbered:
            columns["line_no"] = pa.array(np.arange(len(values)) + block["before"] + 1, pa.int64())
        return pa.RecordBatch.from_pydict(columns | {"value": pa.array(values, pa.string())})

    files = list_files(spark, path)
    n_blocks = files.agg(F.sum(F.ceil(F.col("length") / block_bytes))).first()[0] or 0
    tasks = max(1, min(int(n_blocks), MAX_TASKS))
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_bytes).cast("bigint"))
    blocks = (files.where("length > 0").select("path", "length", F.explode(starts).alias("start"),
                                               F.lit(block_bytes).cast("bigint").alias("size")).repartition(tasks))
    if numbered:
        earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (blocks.mapInArrow(_per_block(count, newline, filesystem),
                                    "path string, length bigint, start bigint, size bigint, lines bigint")
                  .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).repartition(tasks))
    return blocks.mapInArrow(_per_block(lines, newline, filesystem),
                             f"path string, {'line_no bigint, ' if numbered else ''}value string")
