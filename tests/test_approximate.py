"""Approximate reports stay inside their error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from flowtally.operators.traffic import endpoint_bytes
from flowtally.plans import documents as D, logs as L
from flowtally.operators.text import tokenize
from flowtally.sources.messages import decoded_documents


def test_distinct_peers(spark, sf_mid):
    docs = decoded_documents(spark, sf_mid, ["ipv4_src_addr", "ipv4_dst_addr"], keep=[]).where(
        "ipv4_src_addr is not null and ipv4_dst_addr is not null")
    exact = {r.ipv4_src_addr: r.n for r in docs.groupBy("ipv4_src_addr").agg(
        F.countDistinct("ipv4_dst_addr").alias("n")).collect()}
    est = {r.ip: r.peers_est for r in D.approx_distinct_peers(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    for ip, n in exact.items():
        assert (1 <= est[ip] <= 2) if n == 1 else abs(est[ip] - n) <= 0.15 * n


def test_percentiles(spark, sf_mid):
    docs = decoded_documents(spark, sf_mid, ["host", "in_bytes"], keep=[]).where("in_bytes is not null").collect()
    values = {}
    for r in docs:
        values.setdefault(r.host, []).append(r.in_bytes)
    for r in D.approx_bytes_percentiles(spark, sf_mid).collect():
        v = sorted(values[r.host])
        assert r.n == len(v) and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - rank) <= 0.01 * len(v) + 1e-9 for k in ranks)


def test_heavy_hitters(spark, sf_mid):
    docs = decoded_documents(spark, sf_mid, ["ipv4_src_addr", "ipv4_dst_addr", "in_bytes"], keep=[])
    credits = endpoint_bytes(docs).where("ip is not null").groupBy("ip").agg(F.sum("bytes").alias("b")).collect()
    total = sum(r.b for r in credits)
    got = {r.ip: r.bytes_est for r in D.approx_heavy_hitters(spark, sf_mid).collect()}
    for r in credits:
        if r.b >= 0.01 * total:
            assert abs(got[r.ip] - r.b) <= 0.001 * total
        if r.b < 0.009 * total:
            assert r.ip not in got


def test_distinct_tokens(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/log_lines.parquet")
    exact = tokenize(lines, "value").select("word").distinct().count()
    est = L.approx_distinct_tokens(spark, sf_mid).first().distinct_est
    assert abs(est - exact) <= 0.05 * exact


def test_sampled_estimate_scales_the_sample(spark, sf_mid):
    from flowtally.sources.messages import read_documents

    rows = D.sampled_traffic_estimate(spark, sf_mid).collect()
    total_docs = read_documents(spark, sf_mid).count()
    sampled = sum(r.sampled for r in rows)
    # A 1% Bernoulli sample: within five standard deviations of its mean.
    mean = 0.01 * total_docs
    assert abs(sampled - mean) <= 5 * (mean * 0.99) ** 0.5 + 1
    for r in rows:
        assert r.bytes_est >= 0 and r.sampled > 0
    again = {r.host: (r.sampled, r.bytes_est) for r in D.sampled_traffic_estimate(spark, sf_mid).collect()}
    assert again == {r.host: (r.sampled, r.bytes_est) for r in rows}
