"""Capacity reports: traffic per business area, interface load, outages, conversations.

Every stored document counts, copies under other ids included, except in
:func:`exporter_outages`, which reads the raw messages.  Rows are summed per
small time slot before any window function, so a busy exporter or pair of
addresses reaches a task as its slots and not as its flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions import flowjson as fj
from flowtally.session import checkpoint_root
from flowtally.sources.messages import decoded_documents, decoded_messages

SLOT_SECONDS = 300


def _bytes() -> Column:
    return F.coalesce(F.sum(F.col("in_bytes").cast("bigint")), F.lit(0)).alias("bytes")


def _event_time() -> Column:
    return fj.parse_timestamp(F.col("`@timestamp`"))


def daily_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per UTC day and product area on each side of the flow.

    The area is the product path up to its first ``/``.  A missing time, path
    or area is a group of its own.  Columns: day, side, area, flows, bytes.
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp", "src_product_path", "dst_product_path", "in_bytes"],
                             keep=[])
    sides = F.array(*[F.struct(F.lit(side).alias("side"),
                               F.substring_index(f"{side}_product_path", "/", 1).alias("area"))
                      for side in ("src", "dst")])
    return (docs.select(fj.utc_date(_event_time()).alias("day"), "in_bytes", F.inline(sides))
            .groupBy("day", "side", "area").agg(F.count(F.lit(1)).alias("flows"), _bytes()))


def interface_peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per exporter interface and UTC hour, as a share of its busiest hour.

    The share is null for an interface whose busiest hour has no bytes.
    Columns: host, input_snmp, hour, bytes, share.
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp", "host", "input_snmp", "in_bytes"], keep=[])
    hours = (docs.select("host", "input_snmp", fj.utc_hour(_event_time()).alias("hour"), "in_bytes")
             .where("hour is not null").groupBy("host", "input_snmp", "hour").agg(_bytes()))
    busiest = F.max("bytes").over(Window.partitionBy("host", "input_snmp"))
    return (hours.withColumn("busiest", busiest)
            .select("host", "input_snmp", "hour", "bytes",
                    F.when(F.col("busiest") > 0, F.col("bytes") / F.col("busiest")).alias("share")))


def interface_billing_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """95th-percentile rate of every exporter interface per month and direction.

    Months (UTC) are cut into five-minute slots; slots without flows count as
    zero.  The percentile is the k-th smallest of the month's N slot rates,
    k being 0.95 N rounded up, so it is the (N - k + 1)-th largest.
    Columns: month, host, interface, direction, bytes, peak_bps, p95_bps.
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp", "host", "input_snmp", "output_snmp", "in_bytes"], keep=[])
    sides = F.array(F.struct(F.col("input_snmp").alias("interface"), F.lit("in").alias("direction")),
                    F.struct(F.col("output_snmp").alias("interface"), F.lit("out").alias("direction")))
    ts = _event_time()
    slots = (docs.select("host", "in_bytes", fj.utc_date(ts).alias("day"),
                         F.floor(F.unix_seconds(ts) / SLOT_SECONDS).alias("slot"), F.inline(sides))
             .where("host is not null and interface is not null and slot is not null")
             .groupBy("host", "interface", "direction", F.trunc("day", "month").alias("first_day"), "slot").agg(_bytes()))
    n = F.dayofmonth(F.last_day("first_day")) * (86_400 // SLOT_SECONDS)
    # A month has at most 8,928 slots, which bounds the list of one interface.
    months = (slots.groupBy("first_day", "host", "interface", "direction")
              .agg(F.sum("bytes").alias("bytes"), F.collect_list("bytes").alias("busy")))
    empty = F.array_repeat(F.lit(0).cast("bigint"), n - F.size("busy"))
    ranked = months.withColumn("slots", F.sort_array(F.concat("busy", empty), asc=False))

    def bps(rank_from_top: Column) -> Column:
        return F.get("slots", rank_from_top) * 8 / F.lit(float(SLOT_SECONDS))

    return ranked.select(F.date_format("first_day", "yyyy-MM").alias("month"), "host", "interface", "direction", "bytes",
                         bps(F.lit(0)).alias("peak_bps"),
                         bps((n - F.ceil(n * 19 / 20)).cast("int")).alias("p95_bps"))


def exporter_outages(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Periods of more than ``limit_seconds`` in which an exporter recorded no flows.

    An exporter whose last flow lies that far before the newest flow of all
    has a row without an end.  Columns: host, silent_from, silent_until,
    silent_s.
    """
    flows = fj.valid(decoded_messages(spark, data_dir, ["host"])).where("host is not null")
    # Neighbours further apart than the limit are never in one slot of its
    # length, so first and last instant of each slot find every gap.
    slots = (flows.groupBy("host", F.floor(F.unix_seconds("event_ts") / limit_seconds).alias("slot"))
             .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("silent_from")))
    # Read twice below; the slots are few, the messages behind them are not.
    checkpoint_root(spark)
    slots = slots.checkpoint()
    newest = F.lit(slots.agg(F.max(F.unix_micros("silent_from"))).first()[0]).cast("bigint")
    following = F.lead("first").over(Window.partitionBy("host").orderBy("slot"))
    gaps = slots.select("host", "silent_from", following.alias("silent_until"))
    micros = F.coalesce(F.unix_micros("silent_until"), newest) - F.unix_micros("silent_from")
    return (gaps.where(micros > limit_seconds * 1_000_000)
            .select("host", "silent_from", "silent_until", F.floor(micros / 1_000_000).cast("bigint").alias("silent_s")))


def conversation_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Flows stitched into conversations between two addresses.

    Flows of a pair belong together when they overlap or at most
    ``gap_minutes`` lie between them.  ``ip_a`` is the smaller address; a flow
    to itself counts in ``bytes_ab``.  Flows without both addresses, or without
    a start that is not after their end, are left out.  Columns: ip_a, ip_b,
    started, ended, flows, bytes_ab, bytes_ba.
    """
    docs = decoded_documents(spark, data_dir, ["ipv4_src_addr", "ipv4_dst_addr", "first_switched", "last_switched",
                                               "in_bytes"], keep=[])
    src, dst, size = F.col("ipv4_src_addr"), F.col("ipv4_dst_addr"), F.col("in_bytes").cast("bigint")
    flows = docs.select(F.least(src, dst).alias("ip_a"), F.greatest(src, dst).alias("ip_b"),
                        fj.parse_timestamp(F.col("first_switched")).alias("started"),
                        fj.parse_timestamp(F.col("last_switched")).alias("ended"),
                        F.when(src <= dst, size).alias("ab"), F.when(src > dst, size).alias("ba")
                        ).where(src.isNotNull() & dst.isNotNull() & (F.col("started") <= F.col("ended")))
    totals = [F.max("ended").alias("ended"), F.sum("flows").alias("flows"),
              F.coalesce(F.sum("ab"), F.lit(0)).alias("ab"), F.coalesce(F.sum("ba"), F.lit(0)).alias("ba")]
    # Flows that start within one gap of each other always belong together, so
    # a pair is first reduced to one row per slot of that length.
    gap = gap_minutes * 60_000_000
    slot = F.floor(F.unix_micros("started") / gap)
    slots = (flows.withColumn("flows", F.lit(1)).groupBy("ip_a", "ip_b", slot.alias("slot"))
             .agg(F.min("started").alias("started"), *totals))
    pair = Window.partitionBy("ip_a", "ip_b").orderBy("slot")
    reached = F.max("ended").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("started") - F.unix_micros(reached) > gap, F.lit(True))
    numbered = (slots.withColumn("opens", opens.cast("int"))
                .withColumn("conversation", F.sum("opens").over(pair)))
    return (numbered.groupBy("ip_a", "ip_b", "conversation").agg(F.min("started").alias("started"), *totals)
            .select("ip_a", "ip_b", "started", "ended", "flows", F.col("ab").alias("bytes_ab"),
                    F.col("ba").alias("bytes_ba")))
