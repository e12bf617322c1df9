"""The document store: merges in place, failed runs, and documents with unknown fields."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowtally.plans import messages as M
from flowtally.plans.documents import reenrich_indexed_documents
from flowtally.sinks import store as S

SCHEMA = "doc_id string, index_name string, document string"


def _content(spark, path):
    return sorted(tuple(r) for r in S.read_store(spark, path).collect())


def _files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith("parquet"))


def _new_store(spark, path, rows):
    S.create_store(path, spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA))


def test_merge_replaces_moves_and_removes(spark, scratch):
    _new_store(spark, scratch, [("a", "d1", "1"), ("b", "d1", "2"), ("c", "d2", "3"), ("d", "d3", "4")])
    untouched = [f for f in _files(scratch) if "index_name=d3" in f]
    changes = spark.createDataFrame(
        [("a", "d1", "new"), ("c", "d1", "3"), ("d", "d3", "4"), ("b", None, None), ("x", None, None), ("e", "d4", "5")],
        SCHEMA)
    S.merge_documents(spark, scratch, changes)
    expected = [("a", "d1", "new"), ("c", "d1", "3"), ("d", "d3", "4"), ("e", "d4", "5")]
    assert _content(spark, scratch) == expected
    assert untouched == [f for f in _files(scratch) if "index_name=d3" in f]
    files = _files(scratch)
    S.merge_documents(spark, scratch, changes)
    assert _content(spark, scratch) == expected and _files(scratch) == files


def test_new_store_takes_changes_along(spark, scratch):
    S.create_store(scratch, spark.createDataFrame([("a", "d1", "1"), ("b", "d1", "2"), ("c", "d2", "3")], SCHEMA),
                   spark.createDataFrame([("a", "d2", "new"), ("b", None, None)], SCHEMA))
    assert _content(spark, scratch) == [("a", "d2", "new"), ("c", "d2", "3")]


def test_failed_run_changes_nothing(spark, scratch):
    before = [("a", "d1", "1"), ("b", "d2", "2")]
    _new_store(spark, scratch, before)
    broken = spark.createDataFrame([("c", "d1", "3"), ("d", "d2", "x")], SCHEMA).withColumn(
        "document", F.when(F.col("document") == "x", F.raise_error(F.lit("lost"))).otherwise(F.col("document")))
    with pytest.raises(Exception, match="lost"):
        S._write_days(S.read_store(spark, scratch).unionByName(broken), scratch)
    assert _content(spark, scratch) == before


def test_reenriched_documents_keep_unknown_fields(spark, sf_small, scratch):
    # Made-up documents with fields and values outside the flow record.
    sources = {
        "a": '{"ipv4_src_addr":"1.1.1.1","l4_src_port":"80","extra_tag":{"k":[1,2.50]},"in_bytes":"12x","tos":"","dst_location":[]}',
        "b": '{"ipv4_src_addr":"2.2.2.2","l4_src_port":7.9,"src_product_path":"old","big":12345678901234567890}',
        "c": '{"ipv4_dst_addr":"1.1.1.1","dst_product_path":"x/y"}', "d": "not json"}
    docs = spark.createDataFrame([(k, "d1", v) for k, v in sources.items()], "doc_id string, index_name string, source string")
    lookup = spark.createDataFrame([("1.1.1.1_80", "web"), ("2.2.2.2_7", "p/q"), ("1.1.1.1", "x/y")], "ip string, pdb string")
    for turn in range(2):
        got = {r.doc_id: r for r in reenrich_indexed_documents(spark, sf_small, lookup, docs).collect()}
        assert [got[k].changed for k in "abcd"] == [not turn, not turn, False, False]
        assert json.loads(got["a"].source_new) == {"ipv4_src_addr": "1.1.1.1", "l4_src_port": "80", "in_bytes": "12x",
                                                   "extra_tag": {"k": [1, 2.5]}, "src_product_path": "web"}
        assert json.loads(got["b"].source_new) == {"ipv4_src_addr": "2.2.2.2", "l4_src_port": 7.9, "src_product_path": "p/q",
                                                   "big": 12345678901234567890}
        assert json.loads(got["c"].source_new) == json.loads(sources["c"]) and got["d"].source_new == "not json"
        docs = spark.createDataFrame([(k, "d1", got[k].source_new) for k in "abcd"], docs.schema)


def test_backfill_refuses_another_layout(spark, sf_small, scratch):
    spark.range(3).withColumn("index_name", F.lit("d")).write.partitionBy("index_name").parquet(scratch)
    with pytest.raises(AnalysisException):
        M.flow_enrichment_backfill_job(spark, sf_small, scratch, f"{scratch}-q")
