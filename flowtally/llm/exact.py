"""Exact deduplication by progressive refinement.

Equal texts have equal length and an equal beginning.  Both are cheap, narrow
keys, so documents are first grouped by length, then by a hash of the first
characters, and the hash of the whole text is compared only for documents that
still share a group.  Texts count as equal when they differ in whitespace runs
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.shared import written
from flowtally.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 128


def normalised(text: Column) -> Column:
    """The text with every whitespace run as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def text_hash(text: Column) -> Column:
    """SHA-256 of the normalised text, in lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def repeated_texts(keys: DataFrame) -> DataFrame:
    """One row for every text that several rows hold: (text_sha256, keep_id, group_size).

    ``keys`` has id, length, prefix and text_sha256.  Rows whose length, or
    length and prefix, no other row has leave before whole texts are compared.
    """
    lengths = keys.groupBy("length").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length")
    starts = (keys.join(lengths, "length", "left_semi")
              .groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length", "prefix"))
    return (keys.join(starts, ["length", "prefix"], "left_semi")
            .groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text.

    Returns (id, keep_id, group_size, kept, text_sha256), ``keep_id`` being the
    smallest id with that text.  A text that occurs once stands for itself.
    Null texts are equal to empty ones, and null ids are never kept before
    others.  Of repeated rows with the same id all are kept with it or dropped
    with it.  Other columns are ignored, and an empty table gives no rows.

    The result holds the hash of every text, so one scan computes all keys and
    the texts are not read again.
    """
    text = normalised(F.col(text_col))
    keys = written(docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
        text_hash(F.col(text_col)).alias("text_sha256")), "text-keys")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return keys.join(repeated_texts(keys), "text_sha256", "left").select(
        "id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when every text is kept once."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
