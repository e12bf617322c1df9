"""Reports for incident response and network inventory, and an export for outside analysts.

They read the documents of the daily indexes; every stored document counts,
copies under other ids included.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import flowjson as fj
from flowtally.functions.anonymize import anonymized
from flowtally.operators.frequent import frequent_patterns
from flowtally.operators.graph import earliest_arrivals
from flowtally.session import scratch_path
from flowtally.sources.messages import decoded_documents, read_documents
from flowtally.sources.tables import spread

PATTERN_FIELDS = ["host", "input_snmp", "protocol", "ipv4_src_addr", "ipv4_dst_addr", "l4_src_port", "l4_dst_port"]
ADDRESS_FIELDS = ["host", "ipv4_src_addr", "ipv4_dst_addr", "ipv4_next_hop"]

# Used by exports that name no secret, so that those of one process agree.
_PROCESS_SECRET = secrets.token_hex(32)


def contact_trace(spark: SparkSession, data_dir: str, start: str = "10.0.0.1",
                  since: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Every address that a compromised one may have reached, directly or through others.

    Times rise along every chain of flows.  Columns: ip, reached_at, and via,
    the sender of the flow that reached it; null for ``start`` itself.
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp", "ipv4_src_addr", "ipv4_dst_addr"], keep=[])
    contacts = docs.select(F.col("ipv4_src_addr").alias("src"), F.col("ipv4_dst_addr").alias("dst"),
                           fj.parse_timestamp(F.col("`@timestamp`")).alias("at"))
    return (earliest_arrivals(contacts, start, fj.parse_timestamp(F.lit(since)))
            .select(F.col("node").alias("ip"), F.col("at").alias("reached_at"), "via"))


def service_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which address serves which port, to how many clients, and since when.

    The server is the side with the lower port, the destination if both are
    equal.  Flows without both addresses and both ports are left out.
    Columns: ip, port, protocol, clients, flows, bytes_in, bytes_out (to and by
    the server), first_seen, last_seen.
    """
    docs = decoded_documents(spark, data_dir, ["@timestamp", "protocol", "in_bytes", "ipv4_src_addr", "l4_src_port",
                                               "ipv4_dst_addr", "l4_dst_port"], keep=[])
    to_server = F.col("l4_dst_port") <= F.col("l4_src_port")
    size = F.col("in_bytes").cast("bigint")
    flows = docs.dropna(subset=["ipv4_src_addr", "l4_src_port", "ipv4_dst_addr", "l4_dst_port"]).select(
        F.when(to_server, F.col("ipv4_dst_addr")).otherwise(F.col("ipv4_src_addr")).alias("ip"),
        F.when(to_server, F.col("ipv4_src_addr")).otherwise(F.col("ipv4_dst_addr")).alias("client"),
        F.least("l4_src_port", "l4_dst_port").alias("port"), "protocol",
        F.when(to_server, size).alias("bytes_in"), F.when(~to_server, size).alias("bytes_out"),
        fj.parse_timestamp(F.col("`@timestamp`")).alias("at"))
    service = ["ip", "port", "protocol"]
    # One row per client first: a busy service then spreads over tasks by its clients.
    clients = flows.groupBy(*service, "client").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes_in").alias("bytes_in"), F.sum("bytes_out").alias("bytes_out"),
        F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    return clients.groupBy(*service).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("flows").alias("flows"),
        F.coalesce(F.sum("bytes_in"), F.lit(0)).alias("bytes_in"),
        F.coalesce(F.sum("bytes_out"), F.lit(0)).alias("bytes_out"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def frequent_flow_patterns(spark: SparkSession, data_dir: str, percent: int = 2) -> DataFrame:
    """Combinations of exporter, interface, protocol, addresses and ports in at least ``percent`` % of all documents.

    Columns: the seven fields, null where a pattern leaves one open, flows and
    bytes.
    """
    path = scratch_path(spark, "pattern-fields")
    # Read three times below, so the documents are parsed once and kept as narrow rows.
    decoded_documents(spark, data_dir, [*PATTERN_FIELDS, "in_bytes"], keep=[]).write.parquet(path)
    patterns = frequent_patterns(spark.read.parquet(path), PATTERN_FIELDS, "in_bytes", percent)
    return patterns.select(*PATTERN_FIELDS, F.col("rows").alias("flows"), F.col("total").alias("bytes"))


def anonymized_flow_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The documents with all addresses replaced, for analysts outside.

    An address gets the same replacement everywhere and in every export under
    the same ``secret``; networks stay recognisable (see
    ``functions.anonymize``).  Without a secret, one is drawn for this process
    and forgotten with it.  Address fields that hold anything else are removed,
    other fields stay.  Columns: doc_id, index_name, document (null for a text
    that is not a JSON object).
    """
    secret = secret or _PROCESS_SECRET
    docs = spread(read_documents(spark, data_dir).select("doc_id", "index_name", "source"))
    # As in the flow decoder, the end marker finds text after the object, and
    # the generator keeps the parse from being repeated.
    marked = F.concat(F.lit("["), "source", F.lit(',{"_end":1}]'))
    parsed = F.from_json(marked, "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    docs = docs.select("doc_id", "index_name", parsed.alias("parsed"))
    fields = F.when((F.size("parsed") == 2) & F.map_contains_key(F.get("parsed", F.lit(1)), F.lit("_end")), F.get("parsed", F.lit(0)))
    docs = docs.select(F.inline(F.array(F.struct("doc_id", "index_name", fields.alias("fields")))))
    old = [F.try_variant_get(F.try_element_at("fields", F.lit(name)), "$", "string") for name in ADDRESS_FIELDS]
    docs = docs.select("*", *[anonymized(text, secret).alias(name) for text, name in zip(old, ADDRESS_FIELDS)])

    def replaced(key, value):
        for name in ADDRESS_FIELDS:
            value = F.when(key == name, F.col(name).cast("variant")).otherwise(value)
        return value

    changed = F.map_filter(F.transform_values("fields", replaced),
                           lambda key, value: ~key.isin(ADDRESS_FIELDS) | value.isNotNull())
    return docs.select("doc_id", "index_name", F.to_json(changed).alias("document"))
