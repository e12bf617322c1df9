"""Packing the small files of daily indexes once these no longer grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 128 << 20


def index_files(spark: SparkSession, store: str, time_col: str = "indexed_at") -> DataFrame:
    """Documents, data files, their bytes and the latest write of every daily index of a store.

    Reads one column and the files' metadata.  Columns: index_name, docs, files,
    bytes, latest.
    """
    per_file = (spark.read.parquet(store).groupBy("index_name", "_metadata.file_path", "_metadata.file_size")
                .agg(F.count(F.lit(1)).alias("docs"), F.max(time_col).alias("latest")))
    return per_file.groupBy("index_name").agg(
        F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"),
        F.max("latest").alias("latest"))


def compact_closed_indexes(spark: SparkSession, store: str, time_col: str = "indexed_at", quiet_hours: int = 24,
                           file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the closed daily indexes of a store in place, into files of about ``file_bytes``.

    ``store`` is a Parquet folder partitioned by ``index_name`` alone.  An index
    is closed if its latest ``time_col`` lies ``quiet_hours`` before the latest
    one of the store.  Spark replaces a day's files only after all new ones are
    written, so a failed run leaves every document once.  Indexes that are open
    or already have few files are not touched.  Returns (index_name, closed,
    docs, files_before, files_after).
    """
    # One row per daily index: a few thousand after ten years.
    before = index_files(spark, store, time_col).collect()
    newest = max((r.latest for r in before if r.latest is not None), default=None)

    def closed(row) -> bool:
        return row.latest is None or (newest - row.latest).total_seconds() >= quiet_hours * 3600

    wanted = {r.index_name: 1 + r.bytes // file_bytes for r in before}
    packed, n_files = [], 0
    for r in before:
        if closed(r) and r.files > wanted[r.index_name]:
            packed.append((r.index_name, n_files, wanted[r.index_name]))
            n_files += wanted[r.index_name]
    if packed:
        files = F.broadcast(spark.createDataFrame(packed, "index_name string, first_file int, n_files int"))
        rows = spark.read.parquet(store).where(F.col("index_name").isin([name for name, *_ in packed]))
        # One task writes one file.
        number = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "index_name"]), F.col("n_files")).cast("int")
        (rows.join(files, "index_name").repartitionById(n_files, F.col("first_file") + number).drop("first_file", "n_files")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("index_name").parquet(store))
    report = spark.createDataFrame([(r.index_name, closed(r), r.files) for r in before],
                                   "index_name string, closed boolean, files_before long")
    after = index_files(spark, store, time_col).select("index_name", "docs", F.col("files").alias("files_after"))
    return report.join(after, "index_name").select("index_name", "closed", "docs", "files_before", "files_after")
