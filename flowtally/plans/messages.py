"""Jobs over the raw flow messages: validation, routing, lookup and enrichment.

Redelivered copies share (topic, kafka_partition, msg_offset) and are one
message.  Copies are dropped after decoding, so the deduplicating exchange
moves only the decoded fields a job needs, not the raw JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions import flowjson as fj
from flowtally.operators.lookup import (MATCH_NONE, enrich_flows_as_of, enrich_with_lookup, key_conflicts,
                                        label_endpoint, lookup_endpoints, prepare_lookup, reduce_lookup)
from flowtally.operators.profile import partition_profile as profile
from flowtally.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from flowtally.schemas import FLOW_FIELD_NAMES, MESSAGE_COORDINATES, SEARCH_FIELDS
from flowtally.plans.documents import reenrich_indexed_documents
from flowtally.sinks.files import counted, write_routed
from flowtally.sinks.store import create_store, merge_documents, read_store, store_exists
from flowtally.session import scratch_path
from flowtally.sources.messages import (BACKFILL_BATCH, decoded_messages, message_values, parse_topics, read_documents,
                                        read_if_stored, read_index, read_lookup, read_messages)
from flowtally.sources.tables import spread

COORDS = list(MESSAGE_COORDINATES)
DEFAULT_TOPICS = "flow-export-east,flow-export-west"
ENDPOINT_FIELDS = ["ipv4_src_addr", "l4_src_port", "ipv4_dst_addr", "l4_dst_port"]


def topic_message_values(spark: SparkSession, data_dir: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Messages of the subscribed topics without their key: coordinates and value."""
    return message_values(read_messages(spark, data_dir, parse_topics(topics)))


def partition_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty input partition of the raw message table."""
    return profile(read_messages(spark, data_dir).select("topic"))


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded or routed, with raw text and first reason."""
    decoded = decoded_messages(spark, data_dir, [], extra=["value"])
    return (fj.rejected(decoded)
            .select(*COORDS, F.col("value").alias("raw_value"), F.col("reject_reason").alias("reason")))


def message_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per (topic, outcome): 'valid' or the first reject reason."""
    decoded = decoded_messages(spark, data_dir, [])
    outcome = F.coalesce(F.col("reject_reason"), F.lit("valid"))
    return decoded.groupBy("topic", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def route_by_event_day(spark: SparkSession, data_dir: str, prefix: str = "flows-") -> DataFrame:
    """Index name from the event's UTC day, for objects with a parsable time."""
    decoded = decoded_messages(spark, data_dir, [])
    return (decoded.where(F.col("is_object") & F.col("event_ts").isNotNull())
            .select(*COORDS, fj.index_name_for_day(fj.utc_date(F.col("event_ts")), prefix).alias("index_name")))


def processing_day_index(as_of: str, prefix: str = "flows-"):
    """Index name for the UTC day of the ``as_of`` instant (ISO-8601 text)."""
    return fj.index_name_for_day(fj.utc_date(fj.parse_timestamp(F.lit(as_of))), prefix)


def route_by_processing_day(spark: SparkSession, data_dir: str, as_of: str | None = "2025-01-05T12:00:00Z",
                            prefix: str = "flows-") -> DataFrame:
    """Index name from the processing day, pinned by ``as_of`` for replays.

    With ``as_of=None`` the current UTC date at query time is used.
    """
    decoded = decoded_messages(spark, data_dir, [])
    day = (processing_day_index(as_of, prefix) if as_of is not None
           else fj.index_name_for_day(fj.utc_date(F.current_timestamp()), prefix))
    return decoded.where(F.col("is_object")).select(*COORDS, day.alias("index_name"))


def encode_flow_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable message rendered as a compact JSON document."""
    decoded = fj.decodable(decoded_messages(spark, data_dir, FLOW_FIELD_NAMES))
    return fj.encode_flows(decoded, keep=COORDS)


def reduce_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lookup key: ip, pdb (smallest non-null), n_rows."""
    return reduce_lookup(read_lookup(spark, data_dir))


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding two or more distinct paths: ip, n_rows, pdbs, has_null."""
    return key_conflicts(read_lookup(spark, data_dir))


def enrich_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both product paths of every decodable message after the lookup."""
    fields = ENDPOINT_FIELDS + ["src_product_path", "dst_product_path"]
    decoded = fj.decodable(decoded_messages(spark, data_dir, fields))
    return (enrich_with_lookup(decoded, reduce_lookup(read_lookup(spark, data_dir)))
            .select(*COORDS, "src_product_path", "dst_product_path"))


def _endpoints(decoded: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Two rows per message: (side, address, port) of source and destination."""
    keep = list(keep)
    sides = F.array(
        F.struct(F.lit("src").alias("side"), F.col("ipv4_src_addr").alias("address"),
                 F.col("l4_src_port").alias("port")),
        F.struct(F.lit("dst").alias("side"), F.col("ipv4_dst_addr").alias("address"),
                 F.col("l4_dst_port").alias("port")))
    return decoded.select(*keep, F.inline(sides))


def endpoint_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (address, port) endpoint of decodable messages, labelled.

    Endpoints are made distinct before the lookup, so the joins see each
    endpoint once however many flows use it.  Columns: address, port,
    matched, pdb.
    """
    decoded = fj.decodable(decoded_messages(spark, data_dir, ENDPOINT_FIELDS))
    endpoints = _endpoints(decoded).select("address", "port").distinct()
    table = prepare_lookup(reduce_lookup(read_lookup(spark, data_dir)))
    return lookup_endpoints(endpoints, table)


def _valid_endpoint_outcomes(spark: SparkSession, data_dir: str, extra_fields: Iterable[str] = ()) -> DataFrame:
    """Endpoints of valid messages (two rows per message) with their lookup outcome.

    Each endpoint row is labelled in place through the size-checked lookup
    joins, so the decoded messages are read once and never regrouped.
    """
    decoded = fj.valid(decoded_messages(spark, data_dir, ENDPOINT_FIELDS + list(extra_fields)))
    eps = _endpoints(decoded, keep=COORDS + ["event_ts"])
    table = prepare_lookup(reduce_lookup(read_lookup(spark, data_dir)))
    return (label_endpoint(eps, table, "address", "port", "e")
            .select(*COORDS, "event_ts", "side", "address", "port", F.col("e_matched").alias("matched")))


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with unlabelled endpoints: address, misses, flows."""
    outcomes = _valid_endpoint_outcomes(spark, data_dir)
    misses = outcomes.where((F.col("matched") == MATCH_NONE) & F.col("address").isNotNull())
    per_msg = misses.groupBy("address", *COORDS).agg(F.count(F.lit(1)).alias("m"))
    return per_msg.groupBy("address").agg(F.sum("m").cast("bigint").alias("misses"),
                                          F.count(F.lit(1)).alias("flows"))


def lookup_outcome_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-message endpoints per (UTC day, side, matched): n."""
    outcomes = _valid_endpoint_outcomes(spark, data_dir)
    return (outcomes.groupBy(fj.utc_date(F.col("event_ts")).alias("day"), "side", "matched")
            .agg(F.count(F.lit(1)).alias("n")))


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered coordinates and re-exported values: kind, coordinates, copies.

    Re-exported values are grouped by a SHA-256 digest of the text, so the
    exchange carries fixed-size keys; the smallest coordinate of a group is
    found with ``min`` over a (topic, partition, offset) struct.
    """
    msgs = read_messages(spark, data_dir)
    redelivered = (msgs.groupBy(*COORDS).agg(F.count(F.lit(1)).alias("copies"))
                   .where(F.col("copies") >= 2)
                   .select(F.lit("redelivered").alias("kind"), *COORDS, "copies"))
    distinct_coords = (msgs.where(F.col("value").isNotNull())
                       .select(*COORDS, F.sha2("value", 256).alias("digest"))
                       .dropDuplicates(COORDS))
    re_exported = (distinct_coords.groupBy("digest")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*COORDS)).alias("first"))
                   .where(F.col("copies") >= 2)
                   .select(F.lit("re_exported").alias("kind"),
                           *[F.col("first").getField(c).alias(c) for c in COORDS], "copies"))
    return redelivered.unionByName(re_exported)


def late_index_writes(spark: SparkSession, data_dir: str, prefix: str = "flows-") -> DataFrame:
    """Per event day, valid messages that arrived on a later UTC day.

    Columns: index_name, late, max_delay_s.
    """
    decoded = fj.valid(decoded_messages(spark, data_dir, [], extra=["kafka_ts"]))
    event_day = fj.utc_date(F.col("event_ts"))
    late = decoded.where(fj.utc_date(F.col("kafka_ts")) > event_day)
    delay = F.unix_micros(F.col("kafka_ts")) - F.unix_micros(F.col("event_ts"))
    return (late.groupBy(fj.index_name_for_day(event_day, prefix).alias("index_name"))
            .agg(F.count(F.lit(1)).alias("late"),
                 F.max(F.floor(delay / 1_000_000)).cast("bigint").alias("max_delay_s")))


def exporter_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost export records per exporter, seen as gaps in its flow sequence numbers.

    Works on distinct (host, seq) pairs without ordering them: a number s
    opens a gap exactly when s + 1 is absent and s is not the host's last,
    which an anti-join on (host, s + 1) finds.  The join keys include the
    sequence number, so a host that sends a third of all flows still
    spreads over every task.  Columns: host, first_seq, last_seq,
    distinct_seqs, gaps, missing.
    """
    return sequence_gaps(fj.valid(decoded_messages(spark, data_dir, ["host", "flow_seq_num"])))


def sequence_gaps(valid_flows: DataFrame) -> DataFrame:
    """Sequence-number gaps per host over decoded valid flows (see above)."""
    # Read three times below; kept so the messages are decoded once.
    seqs = (valid_flows.where(F.col("host").isNotNull() & F.col("flow_seq_num").isNotNull())
            .select("host", F.col("flow_seq_num").alias("seq")).distinct()
            .persist(StorageLevel.MEMORY_AND_DISK))
    stats = seqs.groupBy("host").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                     F.count(F.lit(1)).alias("distinct_seqs"))
    nxt = seqs.select("host", (F.col("seq") - 1).alias("seq"), F.lit(True).alias("has_next"))
    ends = seqs.join(nxt, ["host", "seq"], "left_anti")
    gap_starts = (ends.join(stats.select("host", "last_seq"), "host")
                  .where(F.col("seq") < F.col("last_seq"))
                  .groupBy("host").agg(F.count(F.lit(1)).alias("gaps")))
    return stats.join(gap_starts, "host", "left").select(
        "host", "first_seq", "last_seq", "distinct_seqs",
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("distinct_seqs")).cast("bigint").alias("missing"))


def exporter_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monitoring row per exporter: volume, rejects, late arrivals, lost records.

    The exporter is the record's ``host``, or for a message that cannot be
    decoded the address the producer keyed it by (``msg_key``).  Columns:
    exporter, messages, valid, null_value, malformed_json, bad_integer,
    bad_decimal, bad_timestamp, late (valid messages arriving after their event's UTC
    day), gaps and missing (from the sequence numbers of valid messages).
    All counts come from one decode of the messages.
    """
    decoded = decoded_messages(spark, data_dir, ["host", "flow_seq_num"], extra=["msg_key", "kafka_ts"]).persist(
        StorageLevel.MEMORY_AND_DISK)
    exporter = F.coalesce(F.col("host"), F.col("msg_key"))
    late = (F.col("reject_reason").isNull()
            & (fj.utc_date(F.col("kafka_ts")) > fj.utc_date(F.col("event_ts"))))

    def reason_count(reason: str):
        return F.count(F.when(F.col("reject_reason") == reason, 1)).alias(reason)

    counts = (decoded.groupBy(exporter.alias("exporter"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("valid"),
                   reason_count(fj.REASON_NULL_VALUE), reason_count(fj.REASON_MALFORMED),
                   reason_count(fj.REASON_BAD_INTEGER), reason_count(fj.REASON_BAD_DECIMAL),
                   reason_count(fj.REASON_BAD_TIMESTAMP),
                   F.count(F.when(late, 1)).alias("late")))
    gaps = sequence_gaps(fj.valid(decoded)).select(F.col("host").alias("exporter"), "gaps", "missing")
    return (counts.join(gaps, counts.exporter.eqNullSafe(gaps.exporter), "left")
            .select(counts.exporter, "messages", "valid", "null_value", "malformed_json", "bad_integer",
                    "bad_decimal", "bad_timestamp", "late", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
                    F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing")))


def index_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records delivered by the message bus against those stored, per UTC day and exporter.

    A record is a distinct text of a valid message or document, so deliveries,
    re-exports and documents that repeat change nothing.  The exchange carries
    digests instead of texts.  Columns: day, host, delivered, stored, difference
    (negative where records are lost).
    """
    texts = (read_messages(spark, data_dir).select("value", F.lit(True).alias("delivered"))
             .unionByName(read_documents(spark, data_dir).select(F.col("source").alias("value"), F.lit(False).alias("delivered")))
             .withColumn("digest", F.unhex(F.sha2("value", 256))))
    valid = fj.valid(fj.decode_flows(spread(texts), "value", ["host"], keep=["digest", "delivered"]))
    records = (valid.groupBy(fj.utc_date(F.col("event_ts")).alias("day"), "host", "digest")
               .agg(F.max(F.col("delivered").cast("int")).alias("delivered"),
                    F.max((~F.col("delivered")).cast("int")).alias("stored")))
    return (records.groupBy("day", "host").agg(F.sum("delivered").alias("delivered"), F.sum("stored").alias("stored"))
            .withColumn("difference", F.col("stored") - F.col("delivered")))


def _enriched_documents(spark: SparkSession, data_dir: str, lookup: DataFrame | None = None,
                        prefix: str = "flows-", history: DataFrame | None = None) -> DataFrame:
    """Every valid message decoded, enriched, routed and rendered (see ``enrich_decoded``)."""
    decoded = decoded_messages(spark, data_dir, FLOW_FIELD_NAMES)
    if history is not None:
        return render_documents(enrich_flows_as_of(fj.valid(decoded), history), prefix)
    reduced = reduce_lookup(lookup if lookup is not None else read_lookup(spark, data_dir))
    return enrich_decoded(fj.valid(decoded), reduced, prefix)


def enrich_decoded(valid_flows: DataFrame, reduced_lookup: DataFrame, prefix: str = "flows-",
                   max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Enrich valid decoded flows and render them.

    Returns the coordinates, index_name, the fields that indexes store as typed
    columns, and document.  ``reduced_lookup`` is the lookup reduced to one row per key; the join
    plan follows its checked size (see ``enrich_with_lookup``).
    """
    return render_documents(enrich_with_lookup(valid_flows, reduced_lookup, max_broadcast_rows), prefix)


def render_documents(enriched: DataFrame, prefix: str = "flows-") -> DataFrame:
    """Enriched flows as routed documents, with the columns that ``enrich_decoded`` returns."""
    routed = enriched.withColumn("index_name", fj.index_name_for_day(fj.utc_date(F.col("event_ts")), prefix))
    return fj.encode_flows(routed, keep=COORDS + ["index_name", *SEARCH_FIELDS])


def flow_enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched, routed documents of every valid stored message.

    Columns: topic, kafka_partition, msg_offset, index_name, document.
    """
    return _enriched_documents(spark, data_dir).select(*COORDS, "index_name", "document")


def flow_enrichment_backfill_job(spark: SparkSession, data_dir: str, store_path: str | None = None,
                                 quarantine_path: str | None = None, lookup: DataFrame | None = None,
                                 history: DataFrame | None = None,
                                 counts: dict[str, int] | None = None) -> DataFrame:
    """Replay the enrichment over all stored messages into the daily indexes.

    Documents go to ``<store>/index_name=<day>/batch=backfill/``, replacing
    what an earlier backfill wrote for that day, so a rerun leaves no
    duplicates; messages that a stream has already stored there are left out,
    and a stream leaves out what a backfill has stored.
    Rejected messages go to ``quarantine_path/batch=backfill/``
    with raw value and reason, replaced in the same way.
    Endpoints get their current product paths or, with a lookup ``history`` (ip,
    pdb, valid_from, valid_to), those that were valid when the flow happened.
    ``counts``, if given, receives the ``documents`` and ``rejects`` of this run,
    counted while they are written.
    Paths default to fresh folders below the checkpoint folder.  Returns the
    documents as stored: topic, kafka_partition, msg_offset, index_name,
    document.
    """
    store_path = store_path or scratch_path(spark, "backfill-indexes")
    quarantine_path = quarantine_path or scratch_path(spark, "backfill-quarantine")
    stored = read_if_stored(spark, store_path)
    rejected, rejects = quarantine_invalid_messages(spark, data_dir), None
    if counts is not None:
        rejected, rejects = counted(rejected)
    (rejected.withColumn("batch", F.lit(BACKFILL_BATCH))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine_path))
    docs = _enriched_documents(spark, data_dir, lookup, history=history)
    if stored is not None:
        others = stored.where(F.col("batch").cast("string") != BACKFILL_BATCH)
        if not others.isEmpty():
            docs = docs.join(others.select(*COORDS), COORDS, "left_anti")
    documents = write_routed(docs, store_path, batch=BACKFILL_BATCH, count=counts is not None)
    if counts is not None:
        counts.update(documents=documents, rejects=rejects.get["n"])
    return read_index(spark, store_path).select(*COORDS, "index_name", "document")


def index_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly enriched messages into the stored documents by stable id.

    New documents get ``doc_id = topic/partition/offset``; a new document
    replaces a stored one with the same id, other stored documents stay.
    The merge is an anti-join of the store against the new ids plus the new
    documents, so it is idempotent.  The new documents are persisted and
    their ids broadcast when their count is under the bound, so the store
    itself is only scanned, never shuffled.  Columns: doc_id, index_name,
    document.
    """
    new = _enriched_documents(spark, data_dir).select(
        F.concat_ws("/", "topic", F.col("kafka_partition").cast("string"),
                    F.col("msg_offset").cast("string")).alias("doc_id"),
        "index_name", "document").persist()
    stored = read_documents(spark, data_dir).select("doc_id", "index_name", F.col("source").alias("document"))
    kept = stored.join(broadcast_if_small(new.select("doc_id")), "doc_id", "left_anti")
    return kept.unionByName(new)


def _new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_documents(spark, data_dir).select(
        F.concat_ws("/", *[F.col(c).cast("string") for c in COORDS]).alias("doc_id"), "index_name", "document")


def _stored_documents(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """The documents of a store; one that does not exist yet starts with those of ``data_dir``."""
    if store_exists(spark, store):
        return read_store(spark, store)
    return read_documents(spark, data_dir).select("doc_id", "index_name", F.col("source").alias("document"))


def _change_store(spark: SparkSession, data_dir: str, store: str, changes: DataFrame) -> DataFrame:
    """The store after ``changes`` were merged into it."""
    if store_exists(spark, store):
        merge_documents(spark, store, changes)
    else:
        create_store(store, _stored_documents(spark, data_dir, store), changes)
    return read_store(spark, store)


def _quarantine(spark: SparkSession, data_dir: str, path: str | None) -> None:
    """Rejected messages with raw value and reason, replacing those of the last run."""
    quarantine_invalid_messages(spark, data_dir).write.mode("overwrite").parquet(path or scratch_path(spark, "quarantine"))


def index_document_upsert_job(spark: SparkSession, data_dir: str, store_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Upsert newly enriched messages into a document store, in place.

    Only days with new or changed documents are rewritten, and a second run
    changes nothing.  Rejected messages go to ``quarantine_path`` with raw
    value and reason.  A store that does not exist yet starts with the stored
    documents; paths default to fresh folders below the checkpoint folder.
    Returns the store: doc_id, index_name, document.
    """
    _quarantine(spark, data_dir, quarantine_path)
    return _change_store(spark, data_dir, store_path or scratch_path(spark, "document-store"),
                         _new_documents(spark, data_dir))


def document_store_sync(spark: SparkSession, data_dir: str, store_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Bring a document store up to date, in place.

    New messages are merged by id.  Of the other documents, copies of one text
    are reduced to the smallest id, and a document in the wrong daily index
    moves to the day of its own ``@timestamp``.  Store, quarantine and result
    are those of :func:`index_document_upsert_job`.
    """
    store = store_path or scratch_path(spark, "document-store")
    _quarantine(spark, data_dir, quarantine_path)
    path = scratch_path(spark, "new-documents")
    _new_documents(spark, data_dir).write.parquet(path)
    new = spark.read.parquet(path)
    older = _stored_documents(spark, data_dir, store).join(new.select("doc_id"), "doc_id", "left_anti")
    # Texts are grouped by their digest, pre-aggregated in every task.
    digest = F.sha2("document", 256)
    first = older.groupBy(digest.alias("digest")).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copies = (older.select("doc_id", digest.alias("digest"))
              .join(broadcast_if_small(first.where("digest is not null and n > 1")), "digest")
              .where("doc_id != first_id").select("doc_id", F.lit(True).alias("is_copy")))
    timed = fj.decode_flows(older, "document", ["@timestamp"], keep=["doc_id", "index_name", "document"], validate=False)
    day = fj.index_name_for_day(fj.utc_date(fj.parse_timestamp(F.col("`@timestamp`"))))
    cleaned = (timed.join(copies, "doc_id", "left")
               .select("doc_id", F.coalesce(day, "index_name").alias("day"), "index_name", "is_copy", "document")
               .where("is_copy or day != index_name")
               .select("doc_id", F.col("day").alias("index_name"),
                       F.when(F.col("is_copy").isNull(), F.col("document")).alias("document")))
    return _change_store(spark, data_dir, store, new.unionByName(cleaned))


def reenrich_job(spark: SparkSession, data_dir: str, store_path: str | None = None,
                 lookup: DataFrame | None = None) -> DataFrame:
    """Apply the current lookup table to a document store and rewrite the documents it changes, in place.

    The store is that of :func:`index_document_upsert_job`.  Returns the report
    of this run: doc_id, index_name, source_new, changed.
    """
    store = store_path or scratch_path(spark, "document-store")
    docs = _stored_documents(spark, data_dir, store).withColumnRenamed("document", "source")
    path = scratch_path(spark, "reenriched")
    reenrich_indexed_documents(spark, data_dir, lookup, docs).write.parquet(path)
    report = spark.read.parquet(path)
    _change_store(spark, data_dir, store, report.where("changed").select(
        "doc_id", "index_name", F.col("source_new").alias("document")))
    return report
