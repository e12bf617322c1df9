"""Learned reports over stored flow documents: anomalies, forecasts, guesses.

All three work on small per-key aggregates (address-hours, exporter-hours,
address-area votes) built with partial aggregation, so a hot key costs one
pre-aggregated row per task; windows only ever see those aggregates, whose
size per key is bounded by the number of hours or areas, not by flows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.flowjson import parse_timestamp, utc_hour
from flowtally.operators import traffic as tr
from flowtally.operators.joins import broadcast_if_small
from flowtally.sources.messages import decoded_documents, read_lookup


def _hourly_address_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = decoded_documents(spark, data_dir, ["@timestamp", "ipv4_src_addr", "ipv4_dst_addr", "in_bytes"], keep=[])
    ts = parse_timestamp(F.col("`@timestamp`"))
    timed = docs.where(ts.isNotNull()).withColumn("hour", utc_hour(ts))
    credits = tr.endpoint_bytes(timed, keep=["hour"]).where(F.col("ip").isNotNull())
    # Read twice (profile and scores); kept so the documents are decoded once.
    return (credits.groupBy("ip", "hour").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("flows"))
            .persist(StorageLevel.MEMORY_AND_DISK))


def traffic_anomaly_scores(spark: SparkSession, data_dir: str, min_hours: int = 1) -> DataFrame:
    """Score each address-hour against that address's own hourly profile.

    The profile is the mean and standard deviation of the address's bytes
    over its active hours; the score is the z-score of the hour (0 when the
    profile has no spread), computed for addresses active in at least
    ``min_hours`` hours.  Columns: ip, hour, bytes, flows, mean_bytes,
    std_bytes, z_score.
    """
    hourly = _hourly_address_bytes(spark, data_dir)
    profile = (hourly.groupBy("ip")
               .agg(F.avg("bytes").alias("mean_bytes"), F.stddev_pop("bytes").alias("std_bytes"),
                    F.count(F.lit(1)).alias("hours"))
               .where(F.col("hours") >= min_hours))
    scored = hourly.join(profile, "ip")
    z = F.when(F.col("std_bytes") > 0, (F.col("bytes") - F.col("mean_bytes")) / F.col("std_bytes")).otherwise(0.0)
    return scored.select("ip", "hour", "bytes", "flows", "mean_bytes", "std_bytes", z.alias("z_score"))


def exporter_traffic_forecast(spark: SparkSession, data_dir: str, history_days: int | None = None) -> DataFrame:
    """Forecast each exporter's bytes for every hour of the day after its last one.

    Seasonal-naive with smoothing: the forecast for an hour of day is the
    mean of that hour over all days since the exporter's first, or its last
    ``history_days`` only (a missing hour counts as zero traffic).  Columns: host, hour,
    forecast_bytes, history_days_used.
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp", "host", "in_bytes"], keep=[])
    ts = parse_timestamp(F.col("`@timestamp`"))
    hourly = (docs.where(ts.isNotNull() & F.col("host").isNotNull())
              .groupBy("host", utc_hour(ts).alias("hour"))
              .agg(F.coalesce(F.sum(F.col("in_bytes").cast("bigint")), F.lit(0)).alias("bytes")))
    day = F.floor(F.unix_seconds("hour") / 86400)
    hod = (F.unix_seconds("hour") % 86400 / 3600).cast("int")
    # Read three times below; kept so the documents are decoded once.
    with_day = (hourly.withColumn("day", day).withColumn("hod", hod)
                .persist(StorageLevel.MEMORY_AND_DISK))
    last = with_day.groupBy("host").agg(F.max("day").alias("last_day"))
    recent = with_day.join(last, "host")
    if history_days is not None:
        recent = recent.where(F.col("day") > F.col("last_day") - history_days)
    first_day = recent.groupBy("host").agg(F.min("day").alias("first_day"))
    per_hod = recent.groupBy("host", "hod").agg(F.sum("bytes").alias("total"))
    hods = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod")
    grid = last.join(first_day, "host").select("host", "last_day", "first_day", hods)
    days_used = F.col("last_day") - F.col("first_day") + 1
    return (grid.join(per_hod, ["host", "hod"], "left")
            .select("host",
                    F.timestamp_seconds((F.col("last_day") + 1) * 86400 + F.col("hod") * 3600).alias("hour"),
                    (F.coalesce(F.col("total"), F.lit(0)) / days_used).alias("forecast_bytes"),
                    days_used.cast("int").alias("history_days_used")))


def labelled_areas(lookup: DataFrame) -> DataFrame:
    """Area (first path segment) of every address named by a lookup key.

    An address may be named bare or with a port; its area is the most
    frequent non-empty first segment among its keys' paths (ties by name).
    """
    address = F.regexp_extract(F.col("ip"), r"^(.*?)(_[^_]*)?$", 1)
    area = F.split(F.col("pdb"), "/").getItem(0)
    votes = (lookup.where(F.col("ip").isNotNull() & F.col("pdb").isNotNull())
             .select(address.alias("ip"), area.alias("area"))
             .where((F.col("area") != "") & (F.col("ip") != "null"))
             .groupBy("ip", "area").agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy("ip").orderBy(F.col("n").desc(), F.col("area"))
    return votes.withColumn("r", F.row_number().over(best)).where("r = 1").select("ip", "area")


def guess_areas(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Guess the area of unlabelled addresses from their labelled peers.

    ``edges`` has (ip, peer, bytes); ``labels`` has (ip, area).  Each
    labelled peer votes for its area with the bytes exchanged; the guess is
    the area with the most bytes (ties by name) and ``confidence`` its share
    of the votes.  Columns: ip, guessed_area, confidence, evidence_bytes.
    """
    peer_labels = broadcast_if_small(labels.select(F.col("ip").alias("peer"), "area"))
    known = broadcast_if_small(labels.select("ip"))
    votes = (edges.join(peer_labels, "peer")
             .join(known, "ip", "left_anti")
             .groupBy("ip", "area").agg(F.sum("bytes").alias("votes")))
    totals = votes.groupBy("ip").agg(F.sum("votes").alias("evidence_bytes"))
    best = Window.partitionBy("ip").orderBy(F.col("votes").desc(), F.col("area"))
    top = votes.withColumn("r", F.row_number().over(best)).where("r = 1")
    return (top.join(totals, "ip")
            .select("ip", F.col("area").alias("guessed_area"),
                    F.when(F.col("evidence_bytes") > 0, F.col("votes") / F.col("evidence_bytes"))
                    .otherwise(F.lit(None).cast("double")).alias("confidence"),
                    "evidence_bytes"))


def address_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ip, peer, bytes) in both directions, summed over all documents."""
    docs = decoded_documents(spark, data_dir, ["ipv4_src_addr", "ipv4_dst_addr", "in_bytes"], keep=[])
    pairs = (docs.where(F.col("ipv4_src_addr").isNotNull() & F.col("ipv4_dst_addr").isNotNull()
                        & (F.col("ipv4_src_addr") != F.col("ipv4_dst_addr")))
             .groupBy("ipv4_src_addr", "ipv4_dst_addr")
             .agg(F.coalesce(F.sum(F.col("in_bytes").cast("bigint")), F.lit(0)).alias("bytes"))
             .persist(StorageLevel.MEMORY_AND_DISK))  # both directions read it; decoded once
    both = pairs.select(F.col("ipv4_src_addr").alias("ip"), F.col("ipv4_dst_addr").alias("peer"), "bytes") \
        .unionByName(pairs.select(F.col("ipv4_dst_addr").alias("ip"), F.col("ipv4_src_addr").alias("peer"), "bytes"))
    return both.groupBy("ip", "peer").agg(F.sum("bytes").alias("bytes"))


def endpoint_product_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guessed product area of every address that no lookup key names."""
    labels = labelled_areas(read_lookup(spark, data_dir))
    return guess_areas(address_edges(spark, data_dir), labels)
