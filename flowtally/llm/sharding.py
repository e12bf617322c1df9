"""Placing documents into shards by a tree of weighted hash draws.

Shards sit in racks and racks in regions.  A row descends the tree: at every
level each child draws a number from a hash of the row's key and the child's
name, scaled by the child's weight, and the smallest draw wins.  A child wins
in proportion to its weight, the outcome depends on the key and the tree alone,
and a change of weights moves rows only into or out of the changed subtrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.shared import running_total
from flowtally.sources.tables import read_table

RACK_SHARDS = 4
REGION_RACKS = 2
ROW_OVERHEAD = 16

# region -> rack -> {shard number: weight}
Tree = list[list[dict[int, float]]]


def plan_tree(shards: int) -> Tree:
    """A tree of ``shards`` equal shards, eight to a region in racks of four."""
    racks = [{s: 1.0 for s in range(i, min(i + RACK_SHARDS, shards))} for i in range(0, shards, RACK_SHARDS)]
    return [racks[i:i + REGION_RACKS] for i in range(0, len(racks), REGION_RACKS)]


def grow_tree(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, which opens a region of its own.

    Every old region keeps its weight, so the rows that move go to the new
    shard and no row moves between old ones.
    """
    return [*tree, [{1 + max((s for region in tree for rack in region for s in rack), default=-1): weight}]]


def _draw(key: Column, children: Column) -> Column:
    """Number of the child that wins the weighted draw for ``key``."""
    def score(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, score))["id"]


def _children(named: list[tuple[str, int, float]]) -> Column:
    return F.array(*(F.struct(F.lit(n).alias("name"), F.lit(i).alias("id"), F.lit(float(w)).alias("weight"))
                     for n, i, w in named if w > 0))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of ``key`` in ``tree``; a null key is placed like any other.

    Shards of weight zero take no rows.
    """
    key = F.coalesce(key.cast("string"), F.lit(""))
    total = [[sum(rack.values()) for rack in region] for region in tree]
    region = _draw(key, _children([(f"region {r}", r, sum(t)) for r, t in enumerate(total)]))
    racks = F.create_map(*(x for r, t in enumerate(total) if sum(t) for x in (
        F.lit(r), _children([(f"region {r} rack {k}", r * 100_000 + k, w) for k, w in enumerate(t)]))))
    rack = _draw(key, racks[region])
    shards = F.create_map(*(x for r, t in enumerate(total) for k, w in enumerate(t) if w for x in (
        F.lit(r * 100_000 + k), _children([(f"shard {s}", s, v) for s, v in tree[r][k].items()]))))
    return _draw(key, shards[rack])


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text",
                  carry: bool = False) -> DataFrame:
    """Shard and position of every row of ``docs``.

    Returns (id, size, text_crc32, shard, slot): ``size`` is the text's UTF-8
    bytes plus a row overhead of 16, a null text counts as empty, and ``slot``
    numbers a shard's rows from 0 without gaps.  With ``carry``, a further
    column ``row`` holds the whole input row.  Rows of equal id share a shard
    and take a slot each; rows of null id are placed together.  An empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), tree).alias("shard"),
        F.lit(1).alias("one"),
        *([F.struct(*docs.columns).alias("row")] if carry else []),
    )
    return running_total(placed, "shard", ["id", "text_crc32", "size"], "one", "slot").drop("one")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot and size of every document, and its shard after one more is added."""
    tree = plan_tree(shards)
    placed = assign_shards(read_table(spark, data_dir, "documents"), tree)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", shard_of(F.col("id"), grow_tree(tree)).alias("grown_shard"))
