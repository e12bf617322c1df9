"""Partition-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows in each non-empty partition of ``df``: partition_id, n_rows.

    Counting happens inside each partition before the small exchange of one
    row per partition, so the report costs a scan and not a shuffle of rows.
    """
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("n_rows")))
