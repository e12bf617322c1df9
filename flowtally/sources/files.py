"""Stored byte files as tables: heads and sizes.

Files are read with Spark's ``binaryFile`` source, one row per file with
``path``, ``modificationTime``, ``length`` and ``content``.  Listing sizes
never selects ``content``, so no file body is read for it.  To read parts of
long files, see ``sources.ranges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.charsets import decode_lenient


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as (path, modification_time, length, content)."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))
    return df.select("path", F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def file_heads(files: DataFrame, n_bytes: int = 100, charset: str = "UTF-16BE") -> DataFrame:
    """``path`` and ``text``: the first ``n_bytes`` bytes decoded in ``charset``.

    Only the head is cut out of ``content`` in the JVM; malformed bytes in it
    become U+FFFD.  An empty file gives an empty string.
    """
    head = F.substring(F.col("content"), 1, n_bytes)
    return files.select("path", decode_lenient(head, charset).alias("text"))


def file_inventory(files: DataFrame) -> DataFrame:
    """``path`` and ``length`` of every file row."""
    return files.select("path", F.col("length").cast("bigint").alias("length"))


def inventory_of(spark: SparkSession, path: str) -> DataFrame:
    """Path and byte size of every file below ``path``.

    ``binaryFile`` does not list zero-length files.
    """
    return file_inventory(read_files(spark, path))
