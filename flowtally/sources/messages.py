"""Flow messages and flow documents as DataFrames.

Messages are (topic, kafka_partition, msg_offset, msg_key, value, kafka_ts)
rows as read from the message bus.  A redelivered message repeats all of
its columns, so the coordinates (topic, kafka_partition, msg_offset)
identify it.  Documents are (doc_id, index_name, source, indexed_at) rows
of the daily indexes, ``source`` being the flow record as JSON.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.flowjson import decode_flows
from flowtally.operators.joins import DEFAULT_BROADCAST_ROWS
from flowtally.schemas import MESSAGE_COORDINATES
from flowtally.sources.tables import read_table, spread

MESSAGES_TABLE = "flow_messages"
DOCUMENTS_TABLE = "flow_docs"
LOOKUP_TABLE = "ip_port_pdb"
# Folder name of what a backfill writes into a daily index.
BACKFILL_BATCH = "backfill"


def parse_topics(topics: str | Iterable[str]) -> list[str]:
    """A comma-separated topic list (or an iterable) as a clean list."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t and t.strip()]


def read_messages(spark: SparkSession, data_dir: str,
                  topics: str | Iterable[str] | None = None) -> DataFrame:
    """Stored messages, optionally only those of the subscribed topics."""
    df = read_table(spark, data_dir, MESSAGES_TABLE)
    if topics is not None:
        df = df.where(F.col("topic").isin(parse_topics(topics)))
    return df


def message_values(messages: DataFrame) -> DataFrame:
    """Drop the message key; keep coordinates and the payload as text."""
    return messages.select(*MESSAGE_COORDINATES, F.col("value").cast("string").alias("value"))


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per message.

    A redelivered copy repeats every column of its message, so dropping
    equal rows drops exactly the copies.  ``distinct`` groups on all columns,
    which Spark runs as a hash aggregation with partial aggregation in every
    task, where ``dropDuplicates`` on the coordinates would keep the other
    columns in a sort-based ``first`` aggregation.
    """
    return df.distinct()


def without_copies(messages: DataFrame, columns: Iterable[str],
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``columns`` of a stored message table, one row per message, without moving payloads.

    Only the coordinates are grouped.  Of a redelivered message the copy at the
    smallest place (file and row) stays; the few repeated coordinates are
    broadcast after their number is checked.  Beyond the bound, whole rows are
    compared through a shuffle, with the same result.
    """
    place = F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    repeated = (messages.groupBy(*[F.col(c).alias(f"_{c}") for c in MESSAGE_COORDINATES])
                .agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first")).where("_n > 1").drop("_n").persist())
    if repeated.count() > max_broadcast_rows:
        repeated.unpersist()
        return unique_messages(messages.select(*columns))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MESSAGE_COORDINATES])
    return (spread(messages.select(*columns, place.alias("_place"))).join(F.broadcast(repeated), same, "left")
            .where(F.col("_first").isNull() | (F.col("_place") == F.col("_first"))).select(*columns))


# Up to this many decoded columns, copies are dropped after decoding.
NARROW_DECODE_FIELDS = 12


def decoded_messages(spark: SparkSession, data_dir: str, fields: Iterable[str],
                     extra: Iterable[str] = (), validate: bool = True) -> DataFrame:
    """Decoded messages, one row per message, with verdict columns.

    A redelivered copy repeats every column of its message, so it also
    decodes to an identical row; dropping equal rows is exact before or
    after decoding.  When only a few fields are wanted and the raw text is
    not, copies are dropped after decoding, so the exchange carries the
    narrow decoded rows instead of whole JSON messages.  Otherwise copies are
    found by their coordinates first (see :func:`without_copies`), and each
    message is decoded once.
    """
    fields = list(fields)
    keep = list(MESSAGE_COORDINATES) + [c for c in extra if c not in MESSAGE_COORDINATES]
    msgs = read_messages(spark, data_dir)
    columns = keep if "value" in keep else [*keep, "value"]
    if "value" not in keep and len(fields) <= NARROW_DECODE_FIELDS:
        return unique_messages(decode_flows(spread(msgs.select(*columns)), "value", fields=fields, keep=keep,
                                            validate=validate))
    return decode_flows(without_copies(msgs, columns), "value", fields=fields, keep=keep, validate=validate)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS_TABLE)


def decoded_documents(spark: SparkSession, data_dir: str, fields: Iterable[str],
                      keep: Iterable[str] = ("doc_id", "index_name"),
                      docs: DataFrame | None = None) -> DataFrame:
    """Documents with the requested flow fields.

    A table that stores the fields as typed columns beside the JSON (see
    ``plans.typed``) is read by column, so filters on them reach the scan.
    Otherwise they are decoded from ``source``.  Every stored document counts,
    copies under other ids included.  Integer values that do not decode are null.
    """
    docs = docs if docs is not None else read_documents(spark, data_dir)
    fields, keep = list(fields), list(keep)
    if set(fields) <= set(docs.columns):
        return docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, *fields])])
    return decode_flows(spread(docs), "source", fields=fields, keep=keep, validate=False)


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_TABLE).select("ip", "pdb")


def key_bounds_query(table: str, key: str, parts: int) -> str:
    """SQL for the smallest key of each of ``parts`` equal parts of a table, in the database's own order."""
    return (f"SELECT part, MIN({key}) AS bound FROM (SELECT {key}, NTILE({parts}) OVER (ORDER BY {key}) AS part "
            f"FROM {table} WHERE {key} IS NOT NULL) keyed GROUP BY part")


def key_ranges(key: str, bounds: Iterable[str]) -> list[str]:
    """SQL conditions that split a table at the ascending ``bounds``; every row meets exactly one.

    Null keys go with the first range.
    """
    quoted = ["'" + b.replace("'", "''") + "'" for b in dict.fromkeys(bounds)]
    if not quoted:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(quoted, quoted[1:])]
    return [f"{key} < {quoted[0]} OR {key} IS NULL", *between, f"{key} >= {quoted[-1]}"]


def read_dimension(spark: SparkSession, url: str, table: str, parts: int = 1, **options: str) -> DataFrame:
    """Load the lookup table over JDBC (``ip``, ``pdb``).

    With several ``parts``, the database is first asked for the addresses that
    cut the table into equal parts, and one task reads each part.  Rows that
    change in between are read as they are then, each at most once unless its
    address changes.  ``options`` go to Spark's JDBC source; ``fetchsize`` sets
    the rows per round trip.
    """
    reader = spark.read.format("jdbc").options(url=url, **options)
    if parts <= 1:
        return reader.option("dbtable", table).load().select("ip", "pdb")
    # Databases differ in the case of unquoted column names, so columns are taken by place.
    found = sorted(tuple(r) for r in reader.option("query", key_bounds_query(table, "ip", parts)).load().collect())
    bounds = [bound for _, bound in found[1:]]
    return spark.read.jdbc(url, table, predicates=key_ranges("ip", bounds), properties=options).select("ip", "pdb")


def read_index(spark: SparkSession, store_path: str, first: str | None = None,
               last: str | None = None, source: str = "parquet", **options: str) -> DataFrame:
    """Documents of a routed store written by ``write_routed``.

    ``first``/``last`` bound the index names (inclusive); the bound prunes
    whole index folders before any file is opened.  ``source`` and ``options``
    name another Spark data source that holds the store.
    """
    df = spark.read.format(source).options(**options).load(store_path)
    if first is not None:
        df = df.where(F.col("index_name") >= first)
    if last is not None:
        df = df.where(F.col("index_name") <= last)
    return df


def read_if_stored(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def without_backfilled(docs: DataFrame, store_path: str, indexes: DataFrame) -> DataFrame:
    """``docs`` without messages that a backfill has stored in the same daily indexes.

    Only the backfill's folders of the days in ``indexes`` (the index_name of
    every document, cheaper to compute than the documents) are read, and of
    them only the message coordinates.
    """
    stored = read_if_stored(docs.sparkSession, f"{store_path}/index_name=*/batch={BACKFILL_BATCH}", basePath=store_path)
    if stored is None:
        return docs
    days = [r.index_name for r in indexes.distinct().collect()]
    return docs.join(stored.where(F.col("index_name").isin(days)).select(*MESSAGE_COORDINATES),
                     list(MESSAGE_COORDINATES), "left_anti")
