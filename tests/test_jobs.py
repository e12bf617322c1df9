"""Jobs that write: pair files, quarantines, routed indexes, reruns."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowtally.plans import documents as D, logs as L, messages as M, trips as TR
from flowtally.sinks.store import read_store
from flowtally.sources.messages import read_index


def test_traffic_job_writes_36_hash_partitioned_files(spark, sf_small, scratch):
    out = f"{scratch}/traffic"
    totals = D.traffic_by_ip_job(spark, sf_small, out, f"{scratch}/quarantine")
    expected = sorted(D.traffic_by_ip(spark, sf_small).collect())
    assert sorted(totals.collect()) == expected
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(f"({r.ip if r.ip is not None else 'null'},{r.bytes})" for r in expected)
    files = spark.read.format("binaryFile").load(out).where(F.col("path").contains("part-")).count()
    assert files <= 36
    with pytest.raises(AnalysisException):
        D.traffic_by_ip_job(spark, sf_small, out, f"{scratch}/quarantine")


def test_word_count_job_saves_pairs_once(spark, sf_small, scratch):
    src = f"{scratch}/lines"
    spark.read.parquet(f"{sf_small}/log_lines.parquet").select("value").write.text(src)
    counts = L.word_count_job(spark, src, f"{scratch}/counts")
    saved = spark.read.text(f"{scratch}/counts")
    assert saved.count() == counts.count()
    assert sorted(r.value for r in saved.collect()) == sorted(r.value for r in L.word_count_pairs_text(spark, sf_small).collect())
    with pytest.raises(AnalysisException):
        L.word_count_job(spark, src, f"{scratch}/counts")


def test_backfill_rerun_leaves_no_duplicates(spark, sf_small, scratch):
    store, quarantine = f"{scratch}/indexes", f"{scratch}/quarantine"
    counts = {}
    for _ in range(2):
        returned = M.flow_enrichment_backfill_job(spark, sf_small, store, quarantine, counts=counts)
    docs = read_index(spark, store)
    expected = M.flow_enrichment_backfill(spark, sf_small)
    assert docs.count() == expected.count() == returned.count()
    assert docs.select("topic", "kafka_partition", "msg_offset").distinct().count() == docs.count()
    assert spark.read.parquet(quarantine).count() == M.quarantine_invalid_messages(spark, sf_small).count()
    assert counts == {"documents": docs.count(), "rejects": spark.read.parquet(quarantine).count()}
    files = docs.select("index_name", F.input_file_name().alias("file")).distinct().groupBy("index_name").count()
    assert files.agg(F.max("count")).first()[0] == 1
    one_day = read_index(spark, store, "flows-2024.12.25", "flows-2024.12.25")
    assert one_day.select("index_name").distinct().count() <= 1


def test_reenrich_job_rewrites_changed_documents_in_place(spark, sf_small, scratch):
    report = M.reenrich_job(spark, sf_small, f"{scratch}/store")
    assert report.where("changed").count() == D.reenrich_indexed_documents(spark, sf_small).where("changed").count() > 0
    stored = {r.doc_id: r.document for r in read_store(spark, f"{scratch}/store").collect()}
    assert len(stored) == report.count()
    assert all(stored[r.doc_id] == r.source_new for r in report.where("changed").collect())
    assert M.reenrich_job(spark, sf_small, f"{scratch}/store").where("changed").count() == 0


def test_trip_index_appends(spark, sf_small, scratch):
    first = TR.trip_indexing_job(spark, sf_small, f"{scratch}/trips").count()
    second = TR.trip_indexing_job(spark, sf_small, f"{scratch}/trips").count()
    assert second == 2 * first == 2 * spark.read.parquet(f"{sf_small}/trips.parquet").count()


def test_upsert_is_idempotent(spark, sf_small, scratch):
    merged = sorted(M.index_document_upsert(spark, sf_small).select("doc_id", "index_name", "document").collect())
    for _ in range(2):
        stored = M.index_document_upsert_job(spark, sf_small, f"{scratch}/store", f"{scratch}/q")
        assert sorted(stored.collect()) == merged
        assert spark.read.parquet(f"{scratch}/q").count() == M.quarantine_invalid_messages(spark, sf_small).count()


def test_store_sync_cleans_once_and_loses_no_text(spark, sf_small, scratch):
    first = sorted(M.document_store_sync(spark, sf_small, f"{scratch}/store", f"{scratch}/q").collect())
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_small}/flow_docs.parquet").collect()}
    new = {r.doc_id: r for r in M.index_document_upsert(spark, sf_small).collect() if "/" in r.doc_id}
    keep = {}
    for r in docs.values():
        keep[r.source] = min(keep.get(r.source, r.doc_id), r.doc_id)
    assert {r.doc_id for r in first} == set(new) | set(keep.values())
    moved = {r.doc_id: r.expected_index for r in D.misrouted_documents(spark, sf_small).collect() if r.expected_index}
    for r in first:
        old = docs.get(r.doc_id)
        expected = (new[r.doc_id].index_name, new[r.doc_id].document) if old is None else (
            moved.get(r.doc_id, old.index_name), old.source)
        assert (r.index_name, r.document) == expected
    assert sorted(M.document_store_sync(spark, sf_small, f"{scratch}/store", f"{scratch}/q").collect()) == first


def test_encoded_lines_job_round_trips_every_line(spark, sf_mid, scratch):
    from collections import Counter

    back = L.write_encoded_lines_job(spark, sf_mid, f"{scratch}/enc")
    source = spark.read.parquet(f"{sf_mid}/log_lines.parquet")
    assert Counter(r.value for r in back.collect()) == Counter(r.value for r in source.collect())


def test_file_roundtrip_job_sizes_and_heads(spark, sf_mid, scratch):
    lines = {}
    for r in spark.read.parquet(f"{sf_mid}/log_lines.parquet").collect():
        lines.setdefault(r.file_path, []).append((r.line_no, r.value))
    got = {r.file_path: r for r in L.file_roundtrip_job(spark, sf_mid, f"{scratch}/files").collect()}
    assert got.keys() == lines.keys()
    for path, rows in lines.items():
        data = "".join(v + "\n" for _, v in sorted(rows)).encode("utf-16-be")
        assert got[path].length == len(data) and got[path].length % 2 == 0
        assert got[path].head == data[:100].decode("utf-16-be", errors="replace")
