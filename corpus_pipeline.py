"""From raw documents to training shards, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark items go, the sources are mixed to their weights, and the
rows are placed into shards.  Every stage works on all rows that the one
before it kept.

Null and empty texts are scored by the toxicity classifier's bias alone, are
near copies of each other, hold no benchmark item, and have no words to mix, so
the mix leaves them out.  Rows without an id pass the near-duplicate stage; the
other stages judge them like all rows.  Rows that repeat each other under one id
share every decision.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.decontaminate import contaminated
from flowtally.llm.labelled import score_column
from flowtally.llm.mixing import apply_mix, cycle_weights, mix_sources
from flowtally.llm.shared import written
from flowtally.llm.sharding import assign_shards, plan_tree
from flowtally.llm.simhash import near_duplicates
from flowtally.llm.toxicity import fit_toxicity
from flowtally.sources.tables import read_table

SHARDS = 40


ROW_KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every different row, also where ids are null or repeated."""
    return docs.withColumn(ROW_KEY, F.struct("doc_id", F.xxhash64("source", "text").alias("content")))


def _without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``; rows of null id stay."""
    return docs.join(ids, docs[id_col] == ids["id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores under one half."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(score_column("text", model.score) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id from each group of near duplicates."""
    groups = near_duplicates(docs, words=4, distance=4)
    return _without(docs, written(groups.where("id != component").select("id"), "near-duplicates"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    found = contaminated(keyed, read_table(spark, data_dir, "benchmark"), id_col=ROW_KEY)
    return _without(keyed, written(found.select("id").distinct(), "contaminated"), ROW_KEY).drop(ROW_KEY)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the source weights 1, 2, 3, repeating, ask for."""
    keyed = _keyed(docs)
    return apply_mix(keyed, mix_sources(keyed, cycle_weights, id_col=ROW_KEY), id_col=ROW_KEY).drop(ROW_KEY)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every row with its shard and its slot there, replacing columns of these names."""
    placed = assign_shards(docs, plan_tree(SHARDS), carry=True)
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*columns, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages applied to all documents, each one's result written as a table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
