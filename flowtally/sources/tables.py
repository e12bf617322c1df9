"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name, as ``<folder>/<name>.parquet``
(a file or a folder of part files).  Scans stay lazy so that column pruning
and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when its input has fewer splits than cores.

    JSON decoding costs far more per row than reading, so an input that
    arrives in fewer partitions than the session's default parallelism (a
    single small file, one row group) is redistributed round-robin before
    decoding.  A large input already has at least that many splits and is
    returned unchanged, with no exchange added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
