"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.session import checkpoint_root, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 2_500
BATCH_BYTES = 4 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after telling its session to hand texts to Python a few megabytes at a time.

    Spark's own limit counts rows first, and ten thousand long texts are more
    than a worker should hold.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def held(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a reliable checkpoint.

    Used for narrow tables that several later steps read.  The checkpoint lies
    in the shared folder of the session, so a lost executor costs no rework.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the session's shared folder, and read again.

    Unlike a checkpoint, the table has a known size, by which Spark picks the
    plan of later joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, group: str, order: list[str], weight: str, out: str, seed: int = 0,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``df`` with the sum of ``weight`` over all earlier rows of the same group.

    A group's rows stand in the order of a seeded hash of the first ``order``
    column; the other ones settle ties.  The hash range is cut into buckets of
    about ``rows_per_bucket`` rows.  Sums over buckets give each bucket's
    offset, and a window inside each bucket gives the rest, so no task sorts a
    whole group however many rows it has.  ``group`` must not hold nulls.
    """
    buckets = 1 + df.count() // rows_per_bucket
    place = F.xxhash64(order[0], F.lit(seed))
    cut = df.withColumns({"_place": place, "_bucket": F.pmod(place, F.lit(buckets))})
    sums = cut.groupBy(group, "_bucket").agg(F.sum(weight).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(group, "_bucket").orderBy("_place", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .join(offsets, [group, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_inside"))
            .select(*df.columns, out))
