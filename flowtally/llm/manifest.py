"""Merkle manifest of a dataset: one hash per row, reduced to one root hash.

Rows of one group (a language, say) are leaves in the order of their ids.  The
places of the leaves come from bitmaps, not from sorting rows: every 64 ids in a
row share one word of bits, a directory holds how many ids lie before each word,
and the bits below an id's own give the rest.  Levels are then reduced by place:
eight consecutive nodes fill the slots of one array, whose hash is their parent.

With the hashes beside its path to the root, any row can be checked against the
root alone, wherever it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.shared import held, running_total
from flowtally.sources.tables import read_table

# Bits by which an id is shortened from one directory level to the next: words
# of 64 ids, then steps under which no level lists more than 65,536 entries.
WORD_BITS = 6
DIRECTORY_BITS = (10, 16, 16)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def joined_hash(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def row_hash(*columns: Column) -> Column:
    """Hash of a row: every value as its length in bytes and its text, ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return joined_hash(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                  for t in texts]))


def _earlier(counts: DataFrame, steps: tuple[int, ...]) -> DataFrame:
    """``counts`` (group, key, total) with ``before``: the total of all smaller keys of the group.

    Keys are shortened level by level, so no task orders more than the keys
    under one prefix.
    """
    prefix = F.shiftright("key", steps[0]) if steps else F.lit(0).cast("long")
    counts = counts.withColumn("prefix", prefix)
    window = Window.partitionBy("group", "prefix").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("before", F.coalesce(F.sum("total").over(window), F.lit(0)))
    if not steps:
        return inside.drop("prefix")
    upper = _earlier(counts.groupBy("group", F.col("prefix").alias("key")).agg(F.sum("total").alias("total")), steps[1:])
    upper = upper.select("group", F.col("key").alias("prefix"), F.col("before").alias("offset"))
    return (inside.join(upper, ["group", "prefix"])
            .withColumn("before", F.col("before") + F.col("offset")).drop("prefix", "offset"))


def id_bitmaps(rows: DataFrame) -> DataFrame:
    """Bitmaps of the ids of every group, with their directory, from (group, id).

    Returns (group, key, bits, copies, before, n): the ids ``64 * key`` onwards
    as bits, further rows of repeated ids, the rows before this word and those
    of the whole group.
    """
    ids = rows.groupBy("group", "id").agg(F.count(F.lit(1)).alias("rows"))
    low = F.col("id").bitwiseAND(63).cast("int")
    words = held(ids.groupBy("group", F.shiftright("id", WORD_BITS).alias("key")).agg(
        F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits"), F.sum("rows").alias("total"),
        F.collect_list(F.when(F.col("rows") > 1, F.struct(low.alias("bit"), (F.col("rows") - 1).alias("more")))).alias("copies")))
    sizes = words.groupBy("group").agg(F.sum("total").alias("n"))
    before = _earlier(words.select("group", "key", "total"), DIRECTORY_BITS).drop("total")
    return words.drop("total").join(before, ["group", "key"]).join(sizes, "group")


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, id, digest, ...) with ``at``, the place in the group from 0, and ``n``, the group's size.

    Rows that share an id stand in the order of a hash of their digests.
    """
    words = held(id_bitmaps(leaves.select("group", "id")))
    low = F.col("id").bitwiseAND(63).cast("int")
    copies = F.aggregate(F.filter("copies", lambda x: x["bit"] < low), F.lit(0).cast("long"), lambda n, x: n + x["more"])
    rank = F.bit_count(F.expr("shiftleft(bits, 63 - cast(id & 63 as int))")) - 1
    found = (leaves.withColumn("key", F.shiftright("id", WORD_BITS)).join(words, ["group", "key"])
             .withColumn("at", F.col("before") + rank + copies))
    out = found.select(*leaves.columns, "at", "n")
    if words.where(F.size("copies") > 0).isEmpty():
        return out
    repeated = F.exists("copies", lambda x: x["bit"] == low)
    # A place stands for one id of one group here.
    same_id = held(found.where(repeated).select(*leaves.columns, "at", "n", F.concat_ws("/", "at", "group").alias("place"),
                                                F.lit(1).alias("one")))
    moved = running_total(same_id, "place", ["digest"], "one", "earlier").withColumn("at", F.col("at") + F.col("earlier"))
    return found.where(~repeated).select(*out.columns).unionByName(moved.select(*out.columns))


def _parent(digests: Column, n: Column) -> Column:
    return F.when(n == 1, digests[0]).otherwise(joined_hash(F.array_join(digests, "")))


def tree_paths(nodes: DataFrame, width: int = 8) -> tuple[DataFrame, DataFrame]:
    """Reduce the ``nodes`` (group, at, n, digest, row) of every group to one.

    Every ``width`` nodes in a row have one parent, the last ones fewer.
    Returns the last node of each group as (group, digest) and, for every node
    of the start, (group, row, path): the hashes before and after it and its
    ancestors, level by level.
    """
    levels, n = [], None
    while n is None or n > 1:
        slots = F.array_sort(F.collect_list(F.struct("at", "digest", "row")))
        level = held(nodes.groupBy("group", "n", F.floor(F.col("at") / width).alias("run")).agg(slots.alias("slots")))
        levels.append(level)
        nodes = level.select("group", F.col("run").alias("at"), F.ceil(F.col("n") / width).alias("n"),
                             _parent(F.col("slots.digest"), F.col("n")).alias("digest"), F.lit(None).alias("row"))
        n = nodes.agg(F.max("n")).first()[0] or 0
    tops = nodes.select("group", "digest")
    paths = nodes.select("group", F.col("at").alias("run"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    for level in reversed(levels):
        digests = F.col("slots.digest")
        beside = F.struct(F.array_join(F.slice(digests, 1, F.col("i")), "").alias("before"),
                          F.array_join(F.slice(digests, F.col("i") + 2, width), "").alias("after"))
        path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(beside), F.col("path")))
        paths = (level.join(paths, ["group", "run"]).select("*", F.posexplode("slots").alias("i", "slot"))
                 .select("group", F.col("slot.at").alias("run"), F.col("slot.row").alias("row"), path.alias("path")))
    return tops, paths.drop("run")


def build_manifest(leaves: DataFrame, id_col: str = "id", group_col: str = "group", digest_col: str = "digest") -> DataFrame:
    """Every row of ``leaves`` with its group's hash, the dataset's hash and its path between them.

    Adds ``subroot``, ``root`` and ``path`` to the columns, replacing any of
    these names.  Leaves of a group ascend by id, null ids as the smallest of
    all; groups ascend by name, the null group first, and form a tree of their
    own.  Repeated rows are leaves of their own, side by side.  An empty table
    gives no rows.  One row per group passes through one task.
    """
    named = leaves.drop("subroot", "root", "path")
    # A prefix sets the null group apart from one without a name.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    keyed = named.select(group.alias("group"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                         F.col(digest_col).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in named.columns]).alias("row"))
    subroots, paths = tree_paths(placed(keyed))
    subroots = held(subroots)
    everything = Window.partitionBy(F.lit(0))
    tops, upper = tree_paths(subroots.select(
        F.lit("").alias("group"), (F.row_number().over(everything.orderBy("group")) - 1).alias("at"),
        F.count(F.lit(1)).over(everything).alias("n"), "digest", F.struct("group", "digest").alias("row")))
    root = tops.first()
    upper = held(upper.select("row.group", F.col("row.digest").alias("subroot"), F.col("path").alias("upper")))
    return paths.join(upper, "group").select(
        "row.*", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
        F.concat("path", "upper").alias("path"))


def root_from(digest: Column, path: Column) -> Column:
    """The root hash that a row's hash and its path lead to."""
    return F.aggregate(path, digest, lambda h, beside: joined_hash(F.concat(beside["before"], h, beside["after"])))


def path_hash(path: Column) -> Column:
    """Hash of all hashes on a path, from the leaf up and from left to right."""
    return joined_hash(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""))


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, and whether it notices changed rows.

    In a third of the documents, chosen by a checksum of the id, capital letters
    are made small; their paths then must not lead to the root any more.
    """
    def leaf(text: Column) -> Column:
        return row_hash(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", UPPER, UPPER.lower())).otherwise(F.col("text"))
    leaves = read_table(spark, data_dir, "documents").select("doc_id", "lang", leaf(F.col("text")).alias("leaf"),
                                                             leaf(text).alias("found"))
    manifest = build_manifest(leaves, "doc_id", "lang", "leaf")
    checked = manifest.withColumn("folded_root", root_from(F.col("found"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
