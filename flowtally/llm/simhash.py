"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint sums up a text's word shingles in 64 bits, and texts that share
most shingles differ in few bits.  The 64 bits are cut into more blocks than
bits may differ, so a close pair agrees on several whole blocks.  Fingerprints
are joined on every choice of that many blocks, and the Hamming distance of
those that meet decides.  Links lead to groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.shared import held, in_small_batches
from flowtally.operators.graph import star_edges
from flowtally.sources.tables import read_table

HASH_SEED = 42
# Fingerprints of one block choice that a task compares with each other; a
# larger bucket is cut into parts, and every pair of parts becomes a task's work.
BUCKET_PART = 16_384


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII whitespace.  A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(tokens)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones, count = np.zeros(64, np.int64), len(ends)
    for at in range(0, count, 65_536):
        part = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at:], ends[at:at + 65_536])], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """(id, bits): the fingerprint of every row, as a signed 64-bit number."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return in_small_batches(docs).select(F.col(id_col).alias("id"), F.arrow_udf(run, "long")(text_col).alias("bits"))


def block_masks(distance: int, rows: int) -> list[int]:
    """Masks of which every pair within ``distance`` bits agrees on at least one.

    More blocks make each mask wider and the buckets smaller, at the price of
    more masks.  The number of blocks rises until a bucket of random
    fingerprints holds few of ``rows``.
    """
    blocks = distance + 1
    while blocks < distance + 5 and rows >> (64 * (blocks - distance) // blocks) > 1:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _spanning_links(bits: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever close pairs connect, at most one per member."""
    left, right, rest = [], [], np.arange(len(bits))
    while len(rest):
        wave, rest = [rest[0]], rest[1:]
        while wave and len(rest):
            at = wave.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= distance
            found = rest[near]
            left += [at] * len(found)
            right += found.tolist()
            wave += found.tolist()
            rest = rest[~near]
    return left, right


def _link_buckets(distance: int):
    def links(bits: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        """Links within every run of equal ``bucket``."""
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(bits)]
        size = ends - starts
        a, b = [], []
        for step in range(1, 16):  # small buckets: all their pairs at once
            at = np.flatnonzero(np.repeat((size > step) & (size <= 16), size))
            at = at[at + step < len(bits)]
            at = at[bucket[at] == bucket[at + step]]
            if not len(at):
                break
            near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
            a.append(bits[near])
            b.append(bits[near + step])
        for s, e in zip(starts[size > 16], ends[size > 16]):
            left, right = _spanning_links(bits[s:e], distance)
            a.append(bits[s:e][left])
            b.append(bits[s:e][right])
        a, b = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["node", "nbr"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, bucket = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            bits = np.r_[bits, batch["bits"].to_numpy().view(np.uint64)]
            bucket = np.r_[bucket, batch["bucket"].to_numpy()]
            cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if cut:  # the last bucket may go on in the next batch
                yield links(bits[:cut], bucket[:cut])
                bits, bucket = bits[cut:], bucket[cut:]
        if len(bits):
            yield links(bits, bucket)

    return run


def close_links(prints: DataFrame, distance: int = 4, bucket_part: int = BUCKET_PART) -> DataFrame:
    """(node, nbr): links that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct ``bits``.  Of a bucket's close pairs as many are
    returned as connect its members, so copies are not expanded into all pairs.
    """
    masks = block_masks(distance, prints.count())
    keyed = prints.select("bits", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(masks)))).alias("bucket"))
    large = (keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_part)
             .select("bucket", F.ceil(F.col("n") / bucket_part).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))
    cells = keyed.join(large, "bucket", "left").withColumn("other", other)
    mine = F.coalesce(part, F.lit(0))
    cells = cells.select("bits", F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least(mine, "other"), F.greatest(mine, "other"))).alias("bucket"))
    return (cells.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_link_buckets(distance), "node long, nbr long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    distance: int = 4) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and group.

    Returns (id, bits, component): ``component`` is the smallest id reachable
    over fingerprints that differ in at most ``distance`` bits.  Null and empty
    texts have fingerprint 0 and link like any other.  Null ids get the group's
    smallest id too.  Other columns are ignored; an empty table gives no rows.
    """
    prints = held(fingerprints(docs, id_col, text_col, words))
    links = close_links(prints.select("bits").distinct(), distance)
    stars = star_edges(links)
    rooted = (prints.join(stars.withColumnRenamed("node", "bits"), "bits", "left")
              .select("id", "bits", F.coalesce("root", "bits").alias("root")))
    first = rooted.groupBy("root").agg(F.min("id").alias("component"))
    return rooted.join(first, "root").select("id", "bits", "component")


def hex_bits(bits: Column) -> Column:
    """A signed 64-bit number as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, four bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4, distance=4)
    return found.select(F.col("id").alias("doc_id"), hex_bits(F.col("bits")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
