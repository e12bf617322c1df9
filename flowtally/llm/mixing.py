"""Mixing sources to target weights by apportioning equal blocks of words.

The mix is made of blocks of equally many words.  Sainte-Laguë's method awards
the blocks one by one to the source with the highest quotient target/(2k+1),
k being the blocks it has.  The sequence of awards is cut into equal shards,
which gives whole-number quotas for each source and shard.  Sources that are
too small for these blocks share smaller ones among themselves.  Each source's
documents stand in a seeded random order, and its quota is read from that
order, again from the start once it is through.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.shared import WORD, held, running_total
from flowtally.sources.tables import read_table

BLOCKS_PER_SOURCE = 1_000
LEAST_BLOCKS = 100  # a target of fewer blocks is met in smaller ones
MAX_REPEATS = 3


@dataclass(frozen=True)
class SourceShare:
    """What the mix takes of one source: its size, target and words per shard."""

    source: str | None
    size: int
    target: float
    quotas: list[int]


def level_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Targets that share the whole size by weight, none above its limit.

    A source whose share exceeds ``max_repeats`` times its size stops there,
    and the others share the excess by weight, until none is above.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, w in enumerate(weights) if w > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def apportion(targets: list[float], blocks: int, shards: int = 1) -> list[list[int]]:
    """Blocks of every source in each shard, awarded by highest quotients.

    Ties go to the source that comes first.  Shard ``j`` gets the awards from
    ``j * blocks / shards`` on, so quotas are whole numbers and every prefix of
    shards is itself a fair apportionment.
    """
    quotas = [[0] * shards for _ in targets]
    have = [0] * len(targets)
    queue = [(-t, i) for i, t in enumerate(targets) if t > 0]
    heapq.heapify(queue)
    for award in range(blocks if queue else 0):
        _, i = queue[0]
        have[i] += 1
        quotas[i][award * shards // blocks] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * have[i] + 1), i))
    return quotas


def plan_mix(sizes: dict[str | None, int], weights: dict[str | None, float], shards: int = 1,
             blocks_per_source: int = BLOCKS_PER_SOURCE) -> list[SourceShare]:
    """Each source's share of the mix, in words.

    Sources with a target under ``LEAST_BLOCKS`` blocks are apportioned again
    among themselves, in blocks that fit their own targets, down to single words.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = level_targets([sizes[s] for s in names], [weights.get(s, 0.0) for s in names])
    quotas = [[0] * shards for _ in names]
    open_ = [i for i, t in enumerate(targets) if t > 0]
    block = sum(sizes.values()) // max(1, blocks_per_source * len(names))
    while open_:
        block = max(1, block)
        wanted = [targets[i] for i in open_]
        awards = apportion(wanted, round(sum(wanted) / block), shards)
        for i, blocks in zip(open_, awards, strict=True):
            quotas[i] = [n * block for n in blocks]
        open_ = [i for i in open_ if block > 1 and targets[i] < LEAST_BLOCKS * block]
        block = min(block // 2, int(sum(targets[i] for i in open_)) // max(1, blocks_per_source * len(open_)))
    return [SourceShare(s, sizes[s], t, q) for s, t, q in zip(names, targets, quotas, strict=True)]


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mix_sources(docs: DataFrame, weigh, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 7) -> DataFrame:
    """How many words of every document the mix takes.

    ``weigh`` maps the sorted source names (code points, null last) to weights.
    Returns (id, source, size, source_size, target, start, taken): ``size``
    counts the text's words, ``taken`` the words in the mix with repeats, and
    ``start`` is the document's place in its source's order.  All of a source
    but the document at the end of its quota is taken a whole number of times.
    A null source is a source of its own; null and empty texts have no words.
    The list of sources, one total each, is planned on Spark's driver.
    """
    spark = docs.sparkSession
    sized = held(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), _source_key(F.col(source_col)).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    shares = plan_mix(sizes, dict(zip(names, weigh(names), strict=True)))
    quotas = spark.createDataFrame(
        [("" if s.source is None else f"={s.source}", s.size, s.target,
          min(sum(s.quotas), MAX_REPEATS * s.size)) for s in shares],
        "key string, source_size long, target double, quota long")
    placed = running_total(sized, "key", ["id", "size"], "size", "start", seed).join(quotas, "key")
    passes = F.when(F.col("source_size") > 0, F.expr("quota div source_size")).otherwise(0)
    rest = F.col("quota") - passes * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.select("id", "source", "size", "source_size", "target", "start",
                         (passes * F.col("size") + part).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as the mix takes them, repeats as rows of their own.

    A document that is taken in part ends after its last word taken.  Documents
    without words taken are left out, as are rows of null id.
    """
    taken = mixed.where("taken > 0").groupBy("id").agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    # The row travels as one value, so its columns may have any names.
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")).join(taken, "id").select(
        "row", "taken", "size", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy"))
    whole = F.col("row")[text_col]
    pieces = F.split(whole, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.when(words == F.col("size"), whole).otherwise(F.array_join(F.slice(pieces, 1, words), ""))
    return rows.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def cycle_weights(names: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating, in the order of the names."""
    return [1.0 + i % 3 for i in range(len(names))]


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents with source weights 1, 2, 3, repeating."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), cycle_weights)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
