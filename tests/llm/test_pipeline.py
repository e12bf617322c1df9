"""Every stage of the corpus pipeline on rows without id, repeated ids, odd texts and clashing column names.

All texts here are made up for the tests.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "seven wizards brew strong tea at noon while the brown fox naps under the old stone bridge"
SCHEMA = "doc_id long, text string, source string, id string, size string, taken string, copy int, _copy int, component int"


def row(doc_id, text, source="a"):
    return (doc_id, text, source, "i", "s", "t", 7, 8, 9)


@pytest.fixture(scope="module")
def inputs(spark):
    from flowtally.session import scratch_path

    path = scratch_path(spark, "pipeline-inputs")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_contaminated_rows_go_whatever_their_id(spark, inputs):
    docs = spark.createDataFrame([row(None, f"so {ITEM}"), row(None, "clean"), row(4, ITEM), row(4, "clean too"), row(5, None),
                                  row(6, "")], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, docs, inputs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(
        [row(None, "clean"), row(4, "clean too"), row(5, None), row(6, "")])


def test_mix_keeps_rows_without_id(spark, inputs):
    docs = spark.createDataFrame([row(None, "one two three"), row(None, "four five six"), row(1, "seven eight nine"),
                                  row(1, "ten eleven twelve"), row(2, None), row(3, "")], SCHEMA)
    mixed = corpus_pipeline.mix(spark, docs, inputs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.where("length(text) > 0").collect()))


def test_near_duplicates_and_shards(spark, inputs):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([row(3, text), row(1, text), row(2, f"{text} more"), row(9, "another text altogether, quite short"),
                                  row(None, text), row(7, None)], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, inputs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 7, 9]
    placed = corpus_pipeline.shard(spark, docs, inputs)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert Counter(map(tuple, placed.drop("shard", "slot").collect())) == Counter(map(tuple, docs.collect()))


def test_toxic_documents_go(spark, inputs):
    texts = [f"{'vile rotten scum' if i % 4 == 1 else 'pleasant river walk'} number {i}" for i in range(200)]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)] + [row(None, texts[1]), row(None, texts[2]), row(900, None)],
                                 SCHEMA)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 == 1).cast("int").alias("toxic"))
    labels.write.parquet(f"{inputs}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, inputs).collect()
    assert not [r for r in kept if r.text and "vile" in r.text]
    assert len(kept) == 152


def test_no_documents(spark, inputs):
    none = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.mix,
                  corpus_pipeline.shard):
        assert stage(spark, none, inputs).count() == 0
