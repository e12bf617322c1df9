"""Security and inventory reports against plain-Python statements over made-up flows."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from flowtally.functions.anonymize import replace_address
from flowtally.operators.graph import earliest_arrivals
from flowtally.plans import messages, security
from reference_python import decode

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _write_documents(spark, folder, sources):
    rows = [(str(i), "flows-2025.01.01", s) for i, s in enumerate(sources)]
    spark.createDataFrame(rows, "doc_id string, index_name string, source string").write.parquet(f"{folder}/flow_docs.parquet")


@pytest.mark.parametrize("bound", [0, 1000])
def test_arrivals_follow_rising_times(spark, bound):
    rng = random.Random(bound)
    contacts = [(rng.choice("abcdefghijkl"), rng.choice("abcdefghijkl"), rng.randrange(-5, 40)) for _ in range(60)]
    contacts += [(None, "b", 1), ("a", None, 1), ("a", "z", None), ("x", "y", 3), contacts[0]]
    reached = {"a": (0, None)}
    # In order of time, and per instant from what was reached before it.
    for at in range(1, 40):
        now = {}
        for src, dst, t in contacts:
            if t == at and src in reached and dst is not None and dst not in reached:
                now[dst] = min(now.get(dst, src), src)
        reached |= {dst: (at, via) for dst, via in now.items()}
    table = (spark.createDataFrame(contacts, "src string, dst string, s long")
             .select("src", "dst", F.timestamp_seconds("s").alias("at")))
    got = earliest_arrivals(table, "a", F.timestamp_seconds(F.lit(0)), max_broadcast_rows=bound)
    assert {r.node: (r.s, r.via) for r in got.select("node", F.unix_seconds("at").alias("s"), "via").collect()} == reached


def test_contact_trace_of_an_unseen_address(spark, sf_small):
    assert [r.asDict() for r in security.contact_trace(spark, sf_small, "no address").select("ip", "via").collect()] == [
        {"ip": "no address", "via": None}]


def test_service_inventory(spark, scratch):
    rng = random.Random(2)
    flows = []
    for _ in range(300):
        minute = rng.randrange(9)
        flow = {"ipv4_src_addr": rng.choice("ab"), "ipv4_dst_addr": rng.choice("abc"), "l4_src_port": rng.choice([1, 2, 900]),
                "l4_dst_port": rng.choice([1, 2, 901]), "protocol": rng.choice([6, None]), "in_bytes": rng.choice([None, 2**31 - 1]),
                "@timestamp": rng.choice(["soon", (START + timedelta(minutes=minute)).isoformat()])}
        flow.pop(rng.choice([*flow, "none"]), None)
        flows.append(flow)
    services = defaultdict(lambda: [set(), 0, 0, 0, []])
    for f in flows:
        src, dst = [(f.get(f"l4_{s}_port"), f.get(f"ipv4_{s}_addr")) for s in ("src", "dst")]
        if None in src + dst:
            continue
        inward = dst[0] <= src[0]
        (port, ip), (_, client) = (dst, src) if inward else (src, dst)
        row = services[ip, port, f.get("protocol")]
        row[0].add(client)
        row[1] += 1
        row[2 if inward else 3] += f.get("in_bytes") or 0
        if f.get("@timestamp", "soon") != "soon":
            row[4].append(int(datetime.fromisoformat(f["@timestamp"]).timestamp()))
    expected = {(*k, len(c), n, i, o, min(t, default=None), max(t, default=None)) for k, (c, n, i, o, t) in services.items()}
    _write_documents(spark, scratch, [json.dumps(f) for f in flows])
    got = security.service_inventory(spark, scratch)
    seconds = [F.unix_seconds(c).alias(c) for c in ("first_seen", "last_seen")]
    rows = got.select(*[c for c in got.columns if not c.endswith("_seen")], *seconds).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_frequent_patterns(spark, scratch):
    rng = random.Random(5)
    fields = security.PATTERN_FIELDS
    flows = []
    for _ in range(200):
        flow = {f: rng.choice([1, 1, 2, rng.randrange(3, 99)]) for f in fields} | {"in_bytes": rng.choice([None, 7])}
        flow = {f: str(v) if f == "host" or f.startswith("ipv4") else v for f, v in flow.items()}
        flow.pop(rng.choice(fields))
        flows.append(flow)
    flows.append({})
    counts, sizes = Counter(), Counter()
    for f in flows:
        held = [(name, f[name]) for name in fields if f.get(name) is not None]
        for n in range(1, len(held) + 1):
            for pattern in combinations(held, n):
                counts[pattern] += 1
                sizes[pattern] += f.get("in_bytes") or 0
    expected = {(*[dict(p).get(name) for name in fields], n, sizes[p]) for p, n in counts.items() if n * 100 >= 2 * len(flows)}
    _write_documents(spark, scratch, [json.dumps(f) for f in flows])
    rows = security.frequent_flow_patterns(spark, scratch).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_frequent_patterns_without_documents(spark, scratch):
    _write_documents(spark, scratch, [])
    assert security.frequent_flow_patterns(spark, scratch).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_completeness(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    expected = defaultdict(lambda: [0, 0])
    for side, (table, column) in enumerate([("flow_messages", "value"), ("flow_docs", "source")]):
        for text, in duckdb.sql(f"SELECT DISTINCT {column} FROM '{data_dir}/{table}.parquet'").fetchall():
            reason, record, at = decode(text)
            if reason is None:
                expected[at.astimezone(timezone.utc).date(), record.get("host")][side] += 1
    got = messages.index_completeness(spark, data_dir).collect()
    assert {(r.day, r.host): [r.delivered, r.stored] for r in got} == expected
    assert len(got) == len(expected) and all(r.difference == r.stored - r.delivered for r in got)


def _bits(address):
    return "".join(f"{int(octet):08b}" for octet in address.split("."))


def _shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(_bits(a), _bits(b))) if x != y), 32)


def test_replacements_keep_networks():
    rng = random.Random(6)
    known = ["0.0.0.0", "255.255.255.255", "10.0.0.1", "10.0.0.2", "10.0.1.1"]
    known += [".".join(str(rng.choice([0, 1, 10, rng.randrange(256)])) for _ in range(4)) for _ in range(150)]
    new = {a: replace_address(a, b"key") for a in known}
    assert all(_shared(a, b) == _shared(new[a], new[b]) for a, b in combinations(new, 2))
    assert all(a != b for a, b in new.items())
    assert new != {a: replace_address(a, b"other key") for a in known}
    for text in ["", "1.2.3", "1.2.3.4.5", "01.2.3.4", "256.1.1.1", "1.2.3.4\n", " 1.2.3.4", "١.2.3.4", None]:
        assert replace_address(text, b"key") is None


def test_anonymized_export(spark, scratch):
    # Made-up documents, some of them damaged on purpose.
    objects = [
        {"host": "10.0.0.1", "ipv4_src_addr": "10.0.0.1", "ipv4_dst_addr": "10.0.0.9", "ipv4_next_hop": "router"},
        {"host": None, "ipv4_src_addr": 7, "ipv4_dst_addr": {"host": "10.0.0.1"}, "empty": None, "text": "", "list": []},
        {"nested": {"host": "x", "n": None}, "n": 12345678901234567890, "x": 0.1, "y": 1e30, "ok": True, "é\"\n": "ü\\"},
        {},
    ]
    broken = ["", "[]", "7", "null", '{"host":"10.0.0.1"} junk', '{"a":1},{"b":2}', "{'a':1}", '{"a":', None]
    _write_documents(spark, scratch, [*map(json.dumps, objects), *broken])
    got = {int(r.doc_id): r.document for r in security.anonymized_flow_export(spark, scratch, "secret").collect()}
    assert got == {int(r.doc_id): r.document for r in security.anonymized_flow_export(spark, scratch, "secret").collect()}
    assert [got.pop(len(objects) + i) for i in range(len(broken))] == [None] * len(broken)
    first = json.loads(got[0])
    assert first["host"] == first["ipv4_src_addr"] != "10.0.0.1" and set(first) == {"host", "ipv4_src_addr", "ipv4_dst_addr"}
    assert _shared(first["host"], first["ipv4_dst_addr"]) == _shared("10.0.0.1", "10.0.0.9")
    for i in (1, 2, 3):
        assert json.loads(got[i]) == {k: v for k, v in objects[i].items() if k not in security.ADDRESS_FIELDS}


def test_secret_stays_out_of_the_plan(spark, sf_small):
    export = security.anonymized_flow_export(spark, sf_small, "a very secret text")
    assert "very secret" not in export._jdf.queryExecution().toString()
