"""Monthly reports from stored daily results, so that no month is read again document by document.

Every exporter and UTC day has one row of sums and a sketch of its addresses.
Sketches of days merge into that of a month, so an address active on several
days counts once, in whatever order days are processed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.flowjson import parse_timestamp, utc_date
from flowtally.operators.traffic import two_sided
from flowtally.session import scratch_path
from flowtally.sources.messages import decoded_documents

# 8 KB at most per exporter and day; relative standard error of about 1 %.
SKETCH_BITS = 13


def daily_results(docs: DataFrame) -> DataFrame:
    """day, host, flows, bytes and the sketch ``addresses`` from decoded documents.

    ``docs`` has @timestamp, host, in_bytes and both addresses; documents
    without a readable time are left out.
    """
    timed = docs.withColumn("day", utc_date(parse_timestamp(F.col("`@timestamp`")))).where("day is not null")
    # Both ends of a flow are rows of their own; only the first one counts the flow.
    ends = two_sided(timed.select("day", "host", "in_bytes", "ipv4_src_addr", "ipv4_dst_addr"),
                     "ipv4_src_addr", "ipv4_dst_addr", "ip")
    first = F.col("side") == "src"
    return ends.groupBy("day", "host").agg(
        F.count_if(first).alias("flows"),
        F.coalesce(F.sum(F.when(first, F.col("in_bytes").cast("long"))), F.lit(0)).alias("bytes"),
        F.hll_sketch_agg("ip", SKETCH_BITS).alias("addresses"))


def store_daily_results(spark: SparkSession, data_dir: str, path: str, days: Iterable[str] | None = None) -> None:
    """Compute the daily results of all documents, or of the ``days`` (yyyy-MM-dd) that late ones belong to.

    A day's stored results are replaced; other days stay as they are.
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp", "host", "in_bytes", "ipv4_src_addr", "ipv4_dst_addr"], keep=[])
    results = daily_results(docs)
    if days is not None:
        results = results.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    (results.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def months_from_days(daily: DataFrame) -> DataFrame:
    """month, host, flows, bytes, busiest_day and addresses_est from stored daily results alone."""
    # Of equal days the earliest wins.
    order = F.struct("bytes", (-F.unix_date("day")).alias("earlier"))
    return (daily.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "host")
            .agg(F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"), F.max_by("day", order).alias("busiest_day"),
                 F.hll_sketch_estimate(F.hll_union_agg("addresses")).cast("double").alias("addresses_est")))


def monthly_exporter_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Flows, bytes, busiest day and estimated addresses per exporter and month."""
    path = path or scratch_path(spark, "daily-results")
    store_daily_results(spark, data_dir, path)
    return months_from_days(spark.read.parquet(path))
