"""Message jobs against plain-Python statements of the same rules."""

import pytest

import reference_python as ref
from flowtally.plans import messages as M

DIRS = ["sf0.001", "odd"]


def _messages(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/flow_messages.parquet").collect()
    unique = {}
    for r in rows:
        unique[(r.topic, r.kafka_partition, r.msg_offset)] = r
    return unique


def _lookup(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/ip_port_pdb.parquet").collect()
    return ref.reduce_lookup([(r.ip, r.pdb) for r in rows])


@pytest.mark.parametrize("name", DIRS)
def test_quarantine_reasons(spark, test_data_dir, name):
    d = f"{test_data_dir}/{name}"
    expected = {}
    for coord, r in _messages(spark, d).items():
        reason, _, _ = ref.decode(r.value)
        if reason:
            expected[coord] = (r.value, reason)
    got = {(r.topic, r.kafka_partition, r.msg_offset): (r.raw_value, r.reason)
           for r in M.quarantine_invalid_messages(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("name", DIRS)
def test_route_by_event_day(spark, test_data_dir, name):
    d = f"{test_data_dir}/{name}"
    expected = {}
    for coord, r in _messages(spark, d).items():
        reason, _, ts = ref.decode(r.value)
        if reason in (None, "bad_integer") and ts is not None:
            expected[coord] = ref.utc_index(ts)
    got = {(r.topic, r.kafka_partition, r.msg_offset): r.index_name
           for r in M.route_by_event_day(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("name", DIRS)
def test_enrich_flows(spark, test_data_dir, name):
    d = f"{test_data_dir}/{name}"
    table = _lookup(spark, d)
    expected = {}
    for coord, r in _messages(spark, d).items():
        reason, rec, _ = ref.decode(r.value)
        if reason in (None, "bad_timestamp"):
            paths = []
            for side in ("src", "dst"):
                _, pdb = ref.lookup(table, rec.get(f"ipv4_{side}_addr"), rec.get(f"l4_{side}_port"))
                paths.append(pdb if pdb is not None else rec.get(f"{side}_product_path"))
            expected[coord] = tuple(paths)
    got = {(r.topic, r.kafka_partition, r.msg_offset): (r.src_product_path, r.dst_product_path)
           for r in M.enrich_flows(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("name", DIRS)
def test_endpoint_lookup(spark, test_data_dir, name):
    d = f"{test_data_dir}/{name}"
    table = _lookup(spark, d)
    expected = {}
    for r in _messages(spark, d).values():
        reason, rec, _ = ref.decode(r.value)
        if reason in (None, "bad_timestamp"):
            for side in ("src", "dst"):
                ep = (rec.get(f"ipv4_{side}_addr"), rec.get(f"l4_{side}_port"))
                expected[ep] = ref.lookup(table, *ep)
    got = {(r.address, r.port): (r.matched, r.pdb) for r in M.endpoint_lookup(spark, d).collect()}
    assert got == expected


def test_sequence_gap_law(spark, sf_small):
    for r in M.exporter_sequence_gaps(spark, sf_small).collect():
        assert r.last_seq - r.first_seq + 1 == r.distinct_seqs + r.missing
        assert r.gaps <= r.missing


def test_validation_summary_matches_quarantine(spark, sf_small):
    summary = {(r.topic, r.outcome): r.n for r in M.message_validation_summary(spark, sf_small).collect()}
    rejected = sum(n for (_, outcome), n in summary.items() if outcome != "valid")
    assert rejected == M.quarantine_invalid_messages(spark, sf_small).count()


def _as_numbers(doc):
    def norm(v):
        if isinstance(v, bool) or not isinstance(v, (int, float, str, list)):
            return v
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, (int, float)):
            return round(float(v), 9)
        return v
    return {k: norm(v) for k, v in doc.items()}


@pytest.mark.parametrize("name", DIRS)
def test_backfill_documents(spark, test_data_dir, name):
    import json

    from flowtally.schemas import FLOW_TYPES
    from pyspark.sql import types as T

    d = f"{test_data_dir}/{name}"
    table = _lookup(spark, d)
    expected = {}
    for coord, r in _messages(spark, d).items():
        reason, rec, ts = ref.decode(r.value)
        if reason is None:
            # String fields carry JSON numbers as their text, as the typed record does.
            rec = {k: (json.dumps(v) if isinstance(v, (int, float)) and not isinstance(v, bool)
                       and isinstance(FLOW_TYPES.get(k), T.StringType) else v) for k, v in rec.items()}
            expected[coord] = (ref.utc_index(ts), _as_numbers(ref.document(rec, table)))
    got = {(r.topic, r.kafka_partition, r.msg_offset): (r.index_name, _as_numbers(json.loads(r.document)))
           for r in M.flow_enrichment_backfill(spark, d).collect()}
    assert got.keys() == expected.keys()
    bad = [c for c in expected if got[c] != expected[c]]
    assert not bad, (bad[:1], got[bad[0]] if bad else None, expected[bad[0]] if bad else None)


@pytest.mark.parametrize("name", DIRS)
def test_exporter_health_report_adds_up(spark, test_data_dir, name):
    d = f"{test_data_dir}/{name}"
    rows = M.exporter_health_report(spark, d).collect()
    summary = {}
    for r in M.message_validation_summary(spark, d).collect():
        summary[r.outcome] = summary.get(r.outcome, 0) + r.n
    assert sum(r.messages for r in rows) == sum(summary.values())
    assert sum(r.valid for r in rows) == summary.get("valid", 0)
    for reason in ("null_value", "malformed_json", "bad_integer", "bad_timestamp"):
        assert sum(r[reason] for r in rows) == summary.get(reason, 0)
    for r in rows:
        assert r.messages == r.valid + r.null_value + r.malformed_json + r.bad_integer + r.bad_timestamp
    gaps = {r.host: (r.gaps, r.missing) for r in M.exporter_sequence_gaps(spark, d).collect()}
    assert {r.exporter: (r.gaps, r.missing) for r in rows if r.exporter in gaps} == gaps
    late = sum(r.late for r in M.late_index_writes(spark, d).collect())
    assert sum(r.late for r in rows) == late


def test_processing_day_defaults_to_today_utc(spark, sf_small):
    import datetime as dt

    today = "flows-" + dt.datetime.now(dt.timezone.utc).strftime("%Y.%m.%d")
    names = {r.index_name for r in M.route_by_processing_day(spark, sf_small, as_of=None).collect()}
    assert names == {today}
    pinned = {r.index_name for r in M.route_by_processing_day(spark, sf_small).collect()}
    assert pinned == {"flows-2025.01.05"}


def test_hourly_exporter_traffic_matches_python(spark, sf_small):
    import datetime as dt
    import json

    from flowtally.plans import documents as D

    expected = {}
    for r in spark.read.parquet(f"{sf_small}/flow_docs.parquet").collect():
        doc = json.loads(r.source)
        ts = ref.parse_ts(doc.get("@timestamp"))
        if ts is None:
            continue
        hour = ts.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        _, b = ref.int_value(doc.get("in_bytes"), "in_bytes")
        flows, total = expected.get((doc.get("host"), hour), (0, 0))
        expected[(doc.get("host"), hour)] = (flows + 1, total + (b or 0))
    got = {}
    for r in D.hourly_exporter_traffic(spark, sf_small).collect():
        hour = r.hour.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.hour.tzinfo else r.hour
        got[(r.host, hour)] = (r.flows, r.bytes)
    assert got == expected
