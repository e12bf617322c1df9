"""Reports over stored byte files kept in a table (path, length, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.sources import files as fs
from flowtally.sources.tables import read_table

FILES_TABLE = "file_blobs"


def file_heads(spark: SparkSession, data_dir: str, n_bytes: int = 100, charset: str = "UTF-16BE") -> DataFrame:
    """First ``n_bytes`` bytes of every stored file decoded: path, text."""
    return fs.file_heads(read_table(spark, data_dir, FILES_TABLE), n_bytes, charset)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path and byte size of every stored file; content is not read."""
    return fs.file_inventory(read_table(spark, data_dir, FILES_TABLE).select("path", "length"))
