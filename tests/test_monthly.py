"""Monthly reports from daily results, and column profiles, against plain counting."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from flowtally.functions.flowjson import parse_timestamp, utc_date
from flowtally.operators.frequent import column_profile
from flowtally.plans.documents import flow_field_profile
from flowtally.plans.monthly import months_from_days, monthly_exporter_report, store_daily_results
from flowtally.sources.messages import decoded_documents
from pyspark.sql import functions as F


def test_months_equal_plain_totals(spark, sf_mid):
    fields = ["@timestamp", "host", "in_bytes", "ipv4_src_addr", "ipv4_dst_addr"]
    docs = decoded_documents(spark, sf_mid, fields, keep=[])
    days = defaultdict(Counter)
    flows, seen = Counter(), defaultdict(set)
    for r in docs.withColumn("day", utc_date(parse_timestamp(F.col("`@timestamp`")))).where("day is not null").collect():
        key = r.day.strftime("%Y-%m"), r.host
        flows[key] += 1
        days[key][r.day] += r.in_bytes or 0
        seen[key] |= {r.ipv4_src_addr, r.ipv4_dst_addr} - {None}
    got = {(r.month, r.host): r for r in monthly_exporter_report(spark, sf_mid).collect()}
    assert got.keys() == flows.keys()
    for key, r in got.items():
        busiest = min(days[key], key=lambda d: (-days[key][d], d))
        assert (r.flows, r.bytes, r.busiest_day) == (flows[key], sum(days[key].values()), busiest)
        assert abs(r.addresses_est - len(seen[key])) <= max(1, 0.1 * len(seen[key]))


def test_late_documents_redo_their_own_days(spark, sf_small, scratch):
    store_daily_results(spark, sf_small, scratch)
    before = {r.day: r.file for r in spark.read.parquet(scratch).select("day", F.input_file_name().alias("file")).collect()}
    expected = sorted(months_from_days(spark.read.parquet(scratch)).collect(), key=str)
    store_daily_results(spark, sf_small, scratch, days=["2025-01-02"])
    after = {r.day: r.file for r in spark.read.parquet(scratch).select("day", F.input_file_name().alias("file")).collect()}
    assert {d for d in before if before[d] != after[d]} == {dt.date(2025, 1, 2)}
    assert sorted(months_from_days(spark.read.parquet(scratch)).collect(), key=str) == expected


def test_profile_of_small_columns(spark):
    rows = [("a" if i % 2 else f"v{i}", Decimal("1.50") if i < 30 else Decimal(i), [Decimal("2.0"), None] if i < 5 else [],
             None, "" if i % 3 else "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "s string, d decimal(38,18), l array<decimal(38,18)>, n int, e string").repartition(5)
    got = {r.field: r for r in column_profile(df).collect()}
    assert {f: r.filled for f, r in got.items()} == {"s": 1000, "d": 1000, "l": 5, "n": 0, "e": 334}
    assert {f: r.frequent for f, r in got.items()} == {"s": ["a"], "d": ["1.5"], "l": [], "n": [], "e": ["x"]}
    assert abs(got["s"].distinct_est - 501) < 25 and got["n"].distinct_est == 0


def test_profile_of_documents(spark, sf_mid):
    docs = decoded_documents(spark, sf_mid, ["host", "in_bytes", "protocol_desc"], keep=[]).collect()
    got = {r.field: r for r in flow_field_profile(spark, sf_mid).collect()}
    assert len(got) == 63
    for field in ("host", "in_bytes", "protocol_desc"):
        counts = Counter(str(r[field]) for r in docs if r[field] not in (None, ""))
        assert got[field].filled == sum(counts.values())
        assert abs(got[field].distinct_est - len(counts)) <= max(1, 0.1 * len(counts))
        assert {v for v, n in counts.items() if n >= 0.01 * len(docs)} <= set(got[field].frequent)
        assert all(counts[v] >= 0.009 * len(docs) for v in got[field].frequent)
