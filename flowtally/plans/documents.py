"""Reports over the flow documents already stored in the daily indexes.

Every function takes the session and the folder holding the tables and
returns a lazy DataFrame.  Each report decodes only the flow fields it
reads from the document JSON, then aggregates with partial aggregation
before its single exchange.  Every stored document counts, including a
document stored twice under two ids.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.flowjson import field_value, index_name_for_day, parse_timestamp, utc_date, utc_hour
from flowtally.operators import graph
from flowtally.operators import traffic as tr
from flowtally.operators.frequent import column_profile
from flowtally.operators.joins import broadcast_if_small
from flowtally.operators.lookup import enrich_with_lookup, reduce_lookup
from flowtally.operators.relational import top_n
from flowtally.schemas import FLOW_FIELD_NAMES
from flowtally.session import scratch_path
from flowtally.sinks.files import write_pairs
from flowtally.sources.messages import decoded_documents, read_documents, read_lookup
from flowtally.sources.tables import spread

ENDPOINT_FIELDS = ["ipv4_src_addr", "ipv4_dst_addr", "in_bytes"]
SELECTION_FIELDS = ["host", "input_snmp"] + ENDPOINT_FIELDS
PATHS = {"src": "src_product_path", "dst": "dst_product_path"}


def traffic_by_ip(spark: SparkSession, data_dir: str,
                  hosts: Iterable[str] = tr.DEFAULT_HOSTS,
                  interfaces: Iterable[int] = tr.DEFAULT_INTERFACES) -> DataFrame:
    """Bytes per address over flows of the chosen exporters and interfaces.

    Each selected document credits half its ``in_bytes`` (truncated) to its
    source and to its destination address.  Columns: ip, bytes.
    """
    docs = decoded_documents(spark, data_dir, SELECTION_FIELDS, keep=[])
    return tr.traffic_by_ip(docs, hosts, interfaces)


def traffic_by_ip_job(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      quarantine_path: str | None = None,
                      hosts: Iterable[str] = tr.DEFAULT_HOSTS,
                      interfaces: Iterable[int] = tr.DEFAULT_INTERFACES,
                      partitions: int = 36) -> DataFrame:
    """Traffic per address as a job: scan, quarantine, total and save.

    Selected documents lacking ``in_bytes`` are appended to
    ``quarantine_path`` (doc_id, index_name, source, reason).  The totals
    are saved as ``(ip,bytes)`` text lines in ``partitions`` files,
    hash-partitioned by address; the save fails if ``out_path`` exists.
    Paths default to fresh folders below the checkpoint folder.  Every
    document is read and parsed once.  Returns the totals (ip, bytes).
    """
    out_path = out_path or scratch_path(spark, "traffic-by-ip")
    quarantine_path = quarantine_path or scratch_path(spark, "traffic-quarantine")
    docs = decoded_documents(spark, data_dir, SELECTION_FIELDS, keep=["doc_id", "index_name", "source"])
    # The chosen flows are kept once as narrow rows; only those without a byte
    # count carry their text.
    uncounted = F.col("in_bytes").isNull()
    path = scratch_path(spark, "selected-flows")
    (tr.select_exporters(docs, hosts, interfaces)
     .select("doc_id", "index_name", *ENDPOINT_FIELDS, F.when(uncounted, F.col("source")).alias("source"))
     .write.parquet(path))
    selected = spark.read.parquet(path)
    (selected.where(uncounted)
     .select("doc_id", "index_name", "source", F.lit("missing_in_bytes").alias("reason"))
     .write.mode("append").parquet(quarantine_path))
    path = scratch_path(spark, "traffic-totals")
    tr.sum_by_key(tr.endpoint_bytes(selected), "ip", "bytes").write.parquet(path)
    totals = spark.read.parquet(path)
    write_pairs(totals, out_path, "ip", "bytes", partitions)
    return totals


def endpoint_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of each document's bytes per side: doc_id, side, ip, bytes."""
    docs = decoded_documents(spark, data_dir, ENDPOINT_FIELDS, keep=["doc_id"])
    return tr.endpoint_bytes(docs, keep=["doc_id"])


def filter_exporter_interfaces(spark: SparkSession, data_dir: str,
                               hosts: Iterable[str] = tr.DEFAULT_HOSTS,
                               interfaces: Iterable[int] = tr.DEFAULT_INTERFACES) -> DataFrame:
    """Documents of the chosen exporters and interfaces: doc_id, index_name, host, input_snmp."""
    docs = decoded_documents(spark, data_dir, ["host", "input_snmp"])
    return tr.select_exporters(docs, hosts, interfaces).select("doc_id", "index_name", "host", "input_snmp")


def read_index_range(spark: SparkSession, data_dir: str, first: str = "flows-2024.12.30",
                     last: str = "flows-2025.01.02") -> DataFrame:
    """Raw JSON of the documents in the indexes ``first`` to ``last`` (by name).

    The range test reaches the Parquet scan as a pushed filter, so row
    groups outside the range are skipped; document ids are not returned.
    """
    docs = read_documents(spark, data_dir)
    return (docs.where(F.col("index_name").between(first, last))
            .select("index_name", F.col("source").alias("value")))


def _address_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = decoded_documents(spark, data_dir, ENDPOINT_FIELDS, keep=[])
    credits = tr.endpoint_bytes(docs).where(F.col("ip").isNotNull())
    return tr.sum_by_key(credits, "ip", "bytes")


def top_talkers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` addresses credited with the most bytes: rank, ip, bytes."""
    totals = _address_credits(spark, data_dir)
    return top_n(totals, n, [F.col("bytes").desc(), F.col("ip").asc()]).select("rank", "ip", "bytes")


def index_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and bytes per daily index: index_name, docs, bytes."""
    docs = decoded_documents(spark, data_dir, ["in_bytes"], keep=["index_name"])
    return tr.flow_totals(docs, ["index_name"], packets=False).select(
        "index_name", F.col("flows").alias("docs"), "bytes")


def traffic_by_ip_per_day(spark: SparkSession, data_dir: str,
                          hosts: Iterable[str] = tr.DEFAULT_HOSTS,
                          interfaces: Iterable[int] = tr.DEFAULT_INTERFACES) -> DataFrame:
    """Bytes per (index_name, ip) for the chosen exporters and interfaces."""
    docs = decoded_documents(spark, data_dir, SELECTION_FIELDS, keep=["index_name"])
    return tr.traffic_by_ip(docs, hosts, interfaces, per=["index_name"])


def traffic_by_exporter_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, packets and bytes per (host, input_snmp)."""
    docs = decoded_documents(spark, data_dir, ["host", "input_snmp", "in_pkts", "in_bytes"], keep=[])
    return tr.flow_totals(docs, ["host", "input_snmp"])


def traffic_by_product_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, packets and bytes per (side, product_path)."""
    docs = decoded_documents(spark, data_dir, ["src_product_path", "dst_product_path", "in_pkts", "in_bytes"],
                             keep=[])
    sided = tr.two_sided(docs, "src_product_path", "dst_product_path", "product_path")
    return tr.flow_totals(sided, ["side", "product_path"])


def product_path_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, packets and bytes per (src_product_path, dst_product_path)."""
    docs = decoded_documents(spark, data_dir, ["src_product_path", "dst_product_path", "in_pkts", "in_bytes"],
                             keep=[])
    return tr.flow_totals(docs, ["src_product_path", "dst_product_path"])


def misrouted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose index is not the UTC day of their own ``@timestamp``.

    Columns: doc_id, index_name, expected_index (null when the time is
    missing or does not parse).
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp"])
    expected = index_name_for_day(utc_date(parse_timestamp(F.col("`@timestamp`"))))
    return (docs.select("doc_id", "index_name", expected.alias("expected_index"))
            .where(F.col("expected_index").isNull() | (F.col("expected_index") != F.col("index_name"))))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose source text is stored more than once.

    Copies are grouped by a SHA-256 digest of the source, so the exchanges
    carry 32-byte keys instead of whole documents.  The groups are totalled
    with partial aggregation (a huge group of copies is pre-counted in every
    task) and joined back; the group table is broadcast only under a
    checked size.  Columns: doc_id, index_name, keep_id, copies.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "index_name",
                                                  F.sha2("source", 256).alias("digest"))
    groups = (docs.groupBy("digest")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return (docs.join(broadcast_if_small(groups), "digest")
            .select("doc_id", "index_name", "keep_id", "copies"))


def scan_suspects(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Sources with at least ``threshold`` distinct destinations: ip, peers, flows.

    Distinct pairs are formed first (partial aggregation collapses repeats
    in every task), then counted per source.
    """
    docs = decoded_documents(spark, data_dir, ["ipv4_src_addr", "ipv4_dst_addr"], keep=[])
    pairs = (docs.where(F.col("ipv4_src_addr").isNotNull() & F.col("ipv4_dst_addr").isNotNull())
             .groupBy("ipv4_src_addr", "ipv4_dst_addr").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy(F.col("ipv4_src_addr").alias("ip"))
            .agg(F.count(F.lit(1)).alias("peers"), F.sum("n").cast("bigint").alias("flows"))
            .where(F.col("peers") >= threshold))


def product_path_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per source product-path prefix: level, prefix, flows, bytes."""
    docs = decoded_documents(spark, data_dir, ["src_product_path", "in_bytes"], keep=[])
    prefixes = (docs.where(F.col("src_product_path").isNotNull())
                .select("in_bytes", F.inline(tr.path_prefixes(F.col("src_product_path")))))
    return tr.flow_totals(prefixes, ["level", "prefix"], packets=False)


def top_conversations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` (src, dst) pairs with the most bytes: rank, src, dst, flows, bytes."""
    docs = decoded_documents(spark, data_dir, ENDPOINT_FIELDS, keep=[])
    pairs = (docs.where(F.col("ipv4_src_addr").isNotNull() & F.col("ipv4_dst_addr").isNotNull())
             .select(F.col("ipv4_src_addr").alias("src"), F.col("ipv4_dst_addr").alias("dst"), "in_bytes"))
    totals = tr.flow_totals(pairs, ["src", "dst"], packets=False)
    order = [F.col("bytes").desc(), F.col("src").asc(), F.col("dst").asc()]
    return top_n(totals, n, order).select("rank", "src", "dst", "flows", "bytes")


def port_protocol_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per (protocol, l4_dst_port)."""
    docs = decoded_documents(spark, data_dir, ["protocol", "l4_dst_port", "in_bytes"], keep=[])
    return tr.flow_totals(docs, ["protocol", "l4_dst_port"], packets=False)


def traffic_by_country_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per (src_country_code2, dst_country_code2)."""
    docs = decoded_documents(spark, data_dir, ["src_country_code2", "dst_country_code2", "in_bytes"], keep=[])
    return tr.flow_totals(docs, ["src_country_code2", "dst_country_code2"], packets=False)


def traffic_by_asn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per (side, asn)."""
    docs = decoded_documents(spark, data_dir, ["src_asn", "dst_asn", "in_bytes"], keep=[])
    return tr.flow_totals(tr.two_sided(docs, "src_asn", "dst_asn", "asn"), ["side", "asn"], packets=False)


def hourly_exporter_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per (host, UTC hour of the event)."""
    docs = decoded_documents(spark, data_dir, ["@timestamp", "host", "in_bytes"], keep=[])
    ts = parse_timestamp(F.col("`@timestamp`"))
    hours = docs.where(ts.isNotNull()).select("host", utc_hour(ts).alias("hour"), "in_bytes")
    return tr.flow_totals(hours, ["host", "hour"], packets=False)


def approx_distinct_peers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct destinations per source: ip, peers_est.

    At 3 % the sketches are an eighth of the size, but two of an address's few
    peers can then fall together, which puts a count of 4 off by a quarter.
    """
    docs = decoded_documents(spark, data_dir, ["ipv4_src_addr", "ipv4_dst_addr"], keep=[])
    return (docs.where(F.col("ipv4_src_addr").isNotNull() & F.col("ipv4_dst_addr").isNotNull())
            .groupBy(F.col("ipv4_src_addr").alias("ip"))
            .agg(F.approx_count_distinct("ipv4_dst_addr", rsd).cast("double").alias("peers_est")))


def approx_bytes_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of ``in_bytes`` per host, with the exact count n.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so a
    hot exporter costs one sketch per task, never its raw values.
    """
    docs = decoded_documents(spark, data_dir, ["host", "in_bytes"], keep=[])
    q = F.percentile_approx("in_bytes", [0.5, 0.9, 0.99], accuracy)
    return (docs.where(F.col("in_bytes").isNotNull()).groupBy("host")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("host", "n", *[F.col("q")[i].cast("bigint").alias(name)
                                   for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses credited with at least ``share`` of all credited bytes.

    The per-address totals are exact (partial aggregation per task, one
    exchange); the grand total is a single number read back from them.
    Columns: ip, bytes_est.
    """
    totals = _address_credits(spark, data_dir).persist()
    grand = totals.agg(F.sum("bytes")).first()[0] or 0
    return (totals.where(F.col("bytes") >= F.lit(share) * F.lit(grand))
            .select("ip", F.col("bytes").alias("bytes_est")))


def sampled_traffic_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    """Bytes per exporter estimated from a Bernoulli sample of documents.

    Sampling happens on the raw rows, before any JSON is decoded.
    Columns: host, sampled, bytes_est.
    """
    docs = read_documents(spark, data_dir).select("source").sample(False, fraction, seed)
    decoded = decoded_documents(spark, data_dir, ["host", "in_bytes"], keep=[], docs=docs)
    return (decoded.groupBy("host")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 (F.coalesce(F.sum(F.col("in_bytes").cast("bigint")), F.lit(0)) / F.lit(fraction))
                 .cast("double").alias("bytes_est")))


def flow_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every flow field is filled, its distinct values and those of at least 1 % of all documents."""
    return column_profile(decoded_documents(spark, data_dir, FLOW_FIELD_NAMES, keep=[]))


def _address_graph(spark: SparkSession, data_dir: str):
    docs = decoded_documents(spark, data_dir, ["ipv4_src_addr", "ipv4_dst_addr"], keep=[])
    # Nodes and edges both come from the distinct pairs; kept so the
    # documents are decoded once.
    pairs = (docs.groupBy(F.col("ipv4_src_addr").alias("src"), F.col("ipv4_dst_addr").alias("dst"))
             .agg(F.count(F.lit(1)).alias("n")).drop("n").persist(StorageLevel.MEMORY_AND_DISK))
    nodes = (pairs.select(F.col("src").alias("node"))
             .unionByName(pairs.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    return nodes, pairs


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected address graph: ip, component, size."""
    nodes, pairs = _address_graph(spark, data_dir)
    comps = graph.connected_components(nodes, graph.undirected_edges(pairs))
    return comps.select(F.col("node").alias("ip"), "component", "size")


def address_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every address in the directed flow graph: ip, rank."""
    nodes, pairs = _address_graph(spark, data_dir)
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    ranks = graph.pagerank(nodes, edges, damping=damping)
    return ranks.select(F.col("node").alias("ip"), "rank")


def reenrich_indexed_documents(spark: SparkSession, data_dir: str, lookup: DataFrame | None = None,
                               docs: DataFrame | None = None) -> DataFrame:
    """Apply the current lookup table to the stored documents, or to ``docs``.

    Columns: doc_id, index_name, source_new (the document with its new paths)
    and changed (whether either product path differs from the stored one).
    Documents are taken apart into their own fields, so fields outside the flow
    record and values that do not decode stay as they are; only nulls, empty
    strings and empty arrays are left out.  A text that is not a JSON object is
    returned unchanged.
    """
    docs = docs if docs is not None else read_documents(spark, data_dir)
    parsed = spread(docs.select("doc_id", "index_name", "source")).withColumn(
        "fields", F.from_json("source", "map<string,variant>"))
    # As in the flow decoder, the generator keeps the parse from being repeated.
    parsed = parsed.select(F.inline(F.array(F.struct("*"))))

    def text(name: str) -> Column:
        return F.try_variant_get(F.try_element_at("fields", F.lit(name)), "$", "string")

    flows = parsed.select("*", *[field_value(text(name), name).alias(name) for name in (
        "ipv4_src_addr", "l4_src_port", "ipv4_dst_addr", "l4_dst_port", *PATHS.values())])
    flows = flows.withColumns({f"old_{side}": F.col(path) for side, path in PATHS.items()})
    reduced = reduce_lookup(lookup if lookup is not None else read_lookup(spark, data_dir))
    after = enrich_with_lookup(flows, reduced, keep_outcome=True)
    changed = reduce(or_, [~F.col(path).eqNullSafe(F.col(f"old_{side}")) for side, path in PATHS.items()])
    found = F.map_from_entries(F.array_compact(F.array(*[
        F.when(F.col(f"{side}_pdb").isNotNull(), F.struct(F.lit(path).alias("key"), F.col(f"{side}_pdb").cast("variant").alias("value")))
        for side, path in PATHS.items()])))
    merged = F.map_concat(F.map_filter("fields", lambda k, _: ~F.map_contains_key("found", k)), F.col("found"))
    filled = F.map_filter(merged, lambda _, v: ~F.coalesce(F.to_json(v), F.lit("null")).isin("null", '""', "[]"))
    return (after.withColumn("found", found)
            .select("doc_id", "index_name", F.coalesce(F.to_json(filled), "source").alias("source_new"),
                    (changed & F.col("fields").isNotNull()).alias("changed")))
