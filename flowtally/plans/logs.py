"""Word counts and file round trips over collector log lines.

The log table holds (file_path, line_no, value) rows, one per line of a
collector log file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators import text as tx
from flowtally.operators.relational import top_n
from flowtally.sinks.files import pair_text, write_encoded_lines, write_pairs
from flowtally.sources.ranges import read_encoded_lines, read_heads
from flowtally.session import scratch_path
from flowtally.sources.tables import read_table
from flowtally.sources.text import read_lines

LOG_TABLE = "log_lines"


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: file_path, line_no, position, word."""
    lines = read_log_lines(spark, data_dir)
    return tx.tokenize(lines, "value", keep=["file_path", "line_no"], with_position=True)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over all log lines: word, n."""
    return tx.word_count(read_log_lines(spark, data_dir).select("value"))


def word_count_job(spark: SparkSession, lines_path: str, out_path: str | None = None, partitions: int = 2,
                   min_partitions: int | None = 3) -> DataFrame:
    """Count the tokens of the text files under ``lines_path`` and save them.

    The counts are saved as ``(word,n)`` lines in ``partitions`` files,
    hash-partitioned by word; the save fails if ``out_path`` exists (default:
    a fresh folder below the checkpoint folder).  Returns the counts (word,
    n), persisted, so saving and returning them costs one computation.
    """
    out_path = out_path or scratch_path(spark, "word-count")
    counts = tx.word_count(read_lines(spark, lines_path, min_partitions)).persist()
    write_pairs(counts, out_path, "word", "n", partitions)
    return counts


def word_count_pairs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts rendered as ``(word,n)`` text: value."""
    return pair_text(word_count(spark, data_dir), "word", "n")


def word_count_pairs_text_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Save the token counts as text files of ``(word,n)`` lines and return the lines: value.

    Fails if ``out_path`` exists; by default a fresh folder below the
    checkpoint folder.
    """
    out_path = out_path or scratch_path(spark, "word-pairs")
    write_pairs(word_count(spark, data_dir), out_path, "word", "n")
    return read_lines(spark, out_path)


def word_count_top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens: rank, word, n (ties by word)."""
    counts = word_count(spark, data_dir)
    return top_n(counts, n, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies per log file: file_path, word, n."""
    lines = read_log_lines(spark, data_dir)
    return tx.count_tokens(tx.tokenize(lines, "value", keep=["file_path"]), keys=["file_path"])


def approx_distinct_tokens(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens: distinct_est."""
    words = tx.tokenize(read_log_lines(spark, data_dir).select("value"), "value")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_est"))


def write_encoded_lines_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                            charset: str = "UTF-16BE") -> DataFrame:
    """Write every log line to ``out_path`` in ``charset`` and read them back.

    Without ``out_path`` a fresh folder below the checkpoint folder is used.
    Returns the lines read back from the written files (column ``value``).
    """
    out_path = out_path or scratch_path(spark, "encoded-lines")
    write_encoded_lines(read_log_lines(spark, data_dir).select("value"), out_path, charset)
    return read_encoded_lines(spark, out_path, charset, numbered=False).select("value")


def file_roundtrip_job(spark: SparkSession, data_dir: str, out_path: str | None = None, n_bytes: int = 100,
                       charset: str = "UTF-16BE") -> DataFrame:
    """Write each log file's lines as one encoded file, then read heads and sizes.

    Lines are hash-partitioned by file and sorted by line number inside each
    task, and the writer creates one folder per source file, so each source
    file becomes exactly one written file.  Reading back lists the written
    files with their size and decodes their first ``n_bytes`` bytes; no more
    of a file is read.  Columns: file_path, length,
    head.
    """
    out_path = out_path or scratch_path(spark, "file-roundtrip")
    lines = read_log_lines(spark, data_dir)
    ordered = (lines.repartition("file_path")
               .sortWithinPartitions("file_path", "line_no")
               .select("file_path", "value"))
    write_encoded_lines(ordered, out_path, charset, max_lines_per_file=0, partition_by=["file_path"])
    written = spark.read.format("binaryFile").load(out_path).select("file_path", "path", F.col("length").cast("bigint"))
    return read_heads(written, n_bytes, charset).select("file_path", "length", F.col("text").alias("head"))
