"""Capacity reports against plain-Python counts over small made-up flows."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from flowtally.plans import capacity

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _iso(minute):
    return (START + timedelta(minutes=minute)).isoformat().replace("+00:00", "Z")


def _write(spark, folder, flows):
    docs = [(str(i), "flows-2025.01.01", json.dumps(f), i) for i, f in enumerate(flows)]
    table = spark.createDataFrame(docs, "doc_id string, index_name string, source string, n long")
    table.drop("n").write.parquet(f"{folder}/flow_docs.parquet")
    (table.select(F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("n").alias("msg_offset"),
                  F.lit(None).cast("string").alias("msg_key"), F.col("source").alias("value"),
                  F.current_timestamp().alias("kafka_ts")).write.parquet(f"{folder}/flow_messages.parquet"))


def _minutes(name):
    return ((F.unix_seconds(name) - int(START.timestamp())) / 60).cast("int").alias(name)


def test_conversations(spark, scratch):
    rng = random.Random(3)
    flows, pairs = [], defaultdict(list)
    for _ in range(300):
        src, dst, size = rng.choice("abc"), rng.choice("abc"), rng.choice([None, 5, 7])
        first = rng.randrange(4000)
        last = first + rng.choice([0, 3, 50, 200, -1])
        flows.append({"ipv4_src_addr": src, "ipv4_dst_addr": dst, "in_bytes": size,
                      "first_switched": _iso(first), "last_switched": _iso(last)})
        if last >= first:
            pairs[min(src, dst), max(src, dst)].append((first, last, src <= dst, size or 0))
    flows += [{"ipv4_src_addr": "a"}, {"ipv4_src_addr": "a", "ipv4_dst_addr": "b"}]
    expected = []
    for pair, rows in pairs.items():
        current = None
        for first, last, forward, size in sorted(rows):
            if current is None or first - current[3] > 30:
                current = [*pair, first, last, 0, 0, 0]
                expected.append(current)
            current[3] = max(current[3], last)
            current[4] += 1
            current[5 if forward else 6] += size
    _write(spark, scratch, flows)
    got = capacity.conversation_sessions(spark, scratch).select(
        "ip_a", "ip_b", _minutes("started"), _minutes("ended"), "flows", "bytes_ab", "bytes_ba")
    assert sorted(list(r) for r in got.collect()) == sorted(expected)


def test_outages_and_peak_share(spark, scratch):
    rng = random.Random(4)
    flows = [{"host": rng.choice("hij"), "@timestamp": _iso(rng.randrange(3000)), "in_bytes": rng.randrange(9),
              "input_snmp": 1} for _ in range(150)]
    flows += [{"host": "early", "@timestamp": _iso(0)}, {"host": "early", "@timestamp": _iso(60)},
              {"host": "none"}, {"@timestamp": _iso(5)}]
    times, hours = defaultdict(set), defaultdict(int)
    for f in flows:
        if "@timestamp" in f:
            minute = int((datetime.fromisoformat(f["@timestamp"]) - START).total_seconds() // 60)
            times[f.get("host")].add(minute)
            hours[f.get("host"), f.get("input_snmp"), minute // 60] += f.get("in_bytes", 0)
    newest = max(max(t) for host, t in times.items() if host)
    silent = []
    for host, found in times.items():
        found = sorted(found)
        silent += [(host, a, b, (b - a) * 60) for a, b in zip(found, found[1:]) if host and b - a > 60]
        if host and newest - found[-1] > 60:
            silent.append((host, found[-1], None, (newest - found[-1]) * 60))
    _write(spark, scratch, flows)
    got = capacity.exporter_outages(spark, scratch).select("host", _minutes("silent_from"), _minutes("silent_until"), "silent_s")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(silent, key=str)

    peaks = defaultdict(int)
    for (host, interface, _), size in hours.items():
        peaks[host, interface] = max(peaks[host, interface], size)
    shares = capacity.interface_peak_share(spark, scratch).select(
        "host", "input_snmp", (_minutes("hour") / 60).cast("int"), "bytes", "share")
    expected = [(*k, size, size / peaks[k[:2]] if peaks[k[:2]] else None) for k, size in hours.items()]
    assert sorted(map(tuple, shares.collect()), key=str) == sorted(expected, key=str)
