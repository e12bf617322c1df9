"""A folder of documents, one per id, that jobs change in place.

Documents lie in one subfolder per daily index.  A change rewrites the days it
touches and no others, by Spark's dynamic partition overwrite: the new content
is written beside the old one, which stays in place until every task is done.
A run that fails before that changes nothing.  If the driver itself is lost
while it swaps the finished days, those not swapped yet keep their old content
or lie in the folder ``.spark-staging-*`` of the store; run the job again after
moving them back.  One run may change a store at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.session import scratch_path

DOCUMENT_SCHEMA = "doc_id string, document string, index_name string"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current documents: doc_id, index_name, document."""
    # A day that lost all its documents holds one row without an id.
    return (spark.read.schema(DOCUMENT_SCHEMA).parquet(store).where("doc_id is not null")
            .select("doc_id", "index_name", "document"))


def store_exists(spark: SparkSession, store: str) -> bool:
    try:
        spark.read.schema(DOCUMENT_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _write_days(docs: DataFrame, store: str) -> None:
    # Adaptive execution splits large days over several tasks and merges small ones.
    (docs.select("doc_id", "document", "index_name").hint("rebalance", "index_name").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("index_name").parquet(store))


def create_store(store: str, docs: DataFrame, changes: DataFrame) -> None:
    """A new store of ``docs`` with ``changes`` merged in, written once."""
    kept = docs.join(changes.select("doc_id"), "doc_id", "left_anti")
    _write_days(kept.unionByName(changes.where("document is not null")), store)


def merge_documents(spark: SparkSession, store: str, changes: DataFrame) -> None:
    """Put ``changes`` (doc_id, index_name, document; one row per id) into the store.

    A change replaces the stored document of its id, in whatever day that lies;
    one with a null document removes it.  Changes that leave a document as it is
    are skipped, so repeating a merge rewrites nothing.
    """
    path = scratch_path(spark, "store-changes")
    changes.select("doc_id", "index_name", "document").write.parquet(path)
    changes = spark.read.parquet(path)
    stored = read_store(spark, store)
    old = stored.select("doc_id", F.col("index_name").alias("old_index"), F.sha2("document", 256).alias("old_hash"))
    new = changes.select("doc_id", "index_name", F.sha2("document", 256).alias("new_hash"))
    moved = ~F.col("old_index").eqNullSafe(F.col("index_name")) | ~F.col("old_hash").eqNullSafe(F.col("new_hash"))
    real = (new.join(old, "doc_id", "left")
            .where((F.col("new_hash").isNotNull() & moved) | (F.col("new_hash").isNull() & F.col("old_index").isNotNull()))
            .select("doc_id", F.when(F.col("new_hash").isNotNull(), F.col("index_name")).alias("day"), "old_index")
            .persist(StorageLevel.MEMORY_AND_DISK))
    # One name per daily index: a few thousand after ten years.
    days = [r.day for r in real.select(F.explode(F.array_compact(F.array("day", "old_index"))).alias("day")).distinct().collect()]
    if days:
        kept = stored.where(F.col("index_name").isin(days)).join(real, "doc_id", "left_anti")
        put = changes.join(real.where("day is not null"), "doc_id", "left_semi")
        markers = spark.createDataFrame([(None, day, None) for day in days], "doc_id string, index_name string, document string")
        _write_days(reduce(DataFrame.unionByName, [kept, put, markers]), store)
    real.unpersist()
