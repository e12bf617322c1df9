"""Traffic accounting over decoded flows.

Every aggregation here is a plain ``groupBy`` with partial aggregation, so
each task totals its own rows before the one exchange on the grouping keys:
a hot exporter or address costs one pre-aggregated row per task, not all of
its flows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.operators.relational import filter_terms

# Exporters and input interfaces of the traffic-per-address report.
DEFAULT_HOSTS = ("198.51.100.180", "198.51.100.181")
DEFAULT_INTERFACES = (25, 26, 49, 50)


def half_bytes(in_bytes: Column) -> Column:
    """``in_bytes`` divided by 2, truncated toward zero, as a 64-bit value."""
    # x - x % 2 is even and % truncates toward zero, so the halving is exact.
    wide = in_bytes.cast("bigint")
    return ((wide - wide % 2) / 2).cast("bigint")


def select_exporters(flows: DataFrame, hosts: Iterable[str] = DEFAULT_HOSTS,
                     interfaces: Iterable[int] = DEFAULT_INTERFACES) -> DataFrame:
    """Flows from the chosen exporters on the chosen input interfaces."""
    return filter_terms(flows, {"host": list(hosts), "input_snmp": list(interfaces)})


def endpoint_bytes(flows: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Two rows per flow with ``in_bytes``: its source and its destination.

    Each gets ``in_bytes`` halved and truncated toward zero, so an odd count
    loses one byte.  A flow to itself credits its address twice; a missing
    address gives a null ``ip``.  Columns: keep..., side, ip, bytes.
    """
    keep = list(keep)
    half = half_bytes(F.col("in_bytes"))
    sides = F.array(
        F.struct(F.lit("src").alias("side"), F.col("ipv4_src_addr").alias("ip")),
        F.struct(F.lit("dst").alias("side"), F.col("ipv4_dst_addr").alias("ip")))
    return (flows.where(F.col("in_bytes").isNotNull())
            .select(*[F.col(c) for c in keep], half.alias("bytes"), F.inline(sides))
            .select(*keep, "side", "ip", "bytes"))


def sum_by_key(df: DataFrame, key: str | list[str], value: str, out: str | None = None) -> DataFrame:
    """64-bit sum of ``value`` per key; a null key is its own group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out or value))


def traffic_by_ip(flows: DataFrame, hosts: Iterable[str] = DEFAULT_HOSTS,
                  interfaces: Iterable[int] = DEFAULT_INTERFACES,
                  per: Iterable[str] = ()) -> DataFrame:
    """Bytes per address over the chosen exporters and interfaces.

    Filter, fan out to both endpoints, then one aggregation: the plan has a
    single exchange, after the partial sums.  ``per`` adds grouping columns
    (such as ``index_name``) in front of ``ip``.
    """
    per = list(per)
    credits = endpoint_bytes(select_exporters(flows, hosts, interfaces), keep=per)
    return sum_by_key(credits, per + ["ip"], "bytes")


def flow_totals(df: DataFrame, keys: list[str | Column], packets: bool = True) -> DataFrame:
    """Flows (rows), and 64-bit sums of packets and bytes, per group.

    A missing packet or byte count adds nothing; a group whose counts are
    all missing sums to 0.
    """
    aggs = [F.count(F.lit(1)).alias("flows")]
    if packets:
        aggs.append(F.coalesce(F.sum(F.col("in_pkts").cast("bigint")), F.lit(0)).cast("bigint").alias("packets"))
    aggs.append(F.coalesce(F.sum(F.col("in_bytes").cast("bigint")), F.lit(0)).cast("bigint").alias("bytes"))
    return df.groupBy(*keys).agg(*aggs)


def two_sided(df: DataFrame, src: str, dst: str, out: str) -> DataFrame:
    """Each row twice: side 'src' with column ``src``, side 'dst' with ``dst``."""
    rest = [c for c in df.columns if c not in (src, dst)]
    sides = F.array(F.struct(F.lit("src").alias("side"), F.col(src).alias(out)),
                    F.struct(F.lit("dst").alias("side"), F.col(dst).alias(out)))
    return df.select(*[F.col(f"`{c}`") for c in rest], F.inline(sides))


def path_prefixes(path: Column) -> Column:
    """Array of (level, prefix) structs for a '/'-separated path.

    ``a/b/c`` gives (1, a), (2, a/b), (3, a/b/c); empty segments are kept.
    """
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.struct(i.alias("level"),
                           F.array_join(F.slice(parts, 1, i), "/").alias("prefix")))
