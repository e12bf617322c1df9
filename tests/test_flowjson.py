import json

import pytest

from flowtally.functions.flowjson import decode_flows, encode_flows, index_name_for_day, parse_timestamp, utc_date
from flowtally.schemas import FLOW_FIELD_NAMES

# Message text -> document after decode and encode (None: the message is rejected).
CASES = [
    ('{"host":"h","extra":1}', {"host": "h"}),
    ('{"host":"","src_location":[],"in_bytes":0,"tos":null}', {"in_bytes": 0}),
    ('{"in_bytes":"25","tos":7}', {"tos": "7", "in_bytes": 25}),
    ('{"in_bytes":25.7}', {"in_bytes": 25}),
    ('{"in_bytes":-25.7}', {"in_bytes": -25}),
    ('{"in_bytes":""}', {}),
    ('{"HOST":"h"}', {}),
    ('{"version":5,"@version":"1"}', {"version": 5, "@version": "1"}),
    ('{"src_location":[116.3883,39.9289],"flow_speed":"1.5"}', {"src_location": [116.3883, 39.9289], "flow_speed": 1.5}),
    ('{"flow_seq_num":3000000000}', {"flow_seq_num": 3000000000}),
    ('{"in_bytes":3000000000}', None),
    ('{"in_bytes":"x"}', None),
    ('{"in_bytes":"x12"}', None),
    ('{bad', None),
    ('', None),
    ('[1,2]', None),
    ('not json at all', None),
    ('{"src_latitude":"","dst_location":"","flow_speed":null}', {}),
    ('{"src_location":[ "1.5", 2 ],"src_latitude":1e1}', {"src_location": [1.5, 2], "src_latitude": 10}),
    ('{"src_latitude":"north"}', None),
    ('{"src_location":["north"]}', None),
    ('{"src_location":5}', None),
    ('{"host":"h"} trailing', None),
    ('{"host":"h"}{"host":"h"}', None),
    ('{"host":"h"},{"host":"h"}', None),
    ('{"host":"h"}] trailing', None),
    ("{'host':'h'}", None),
    ('"text"', None),
    ('null', None),
]


def _decoded(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, value string")
    return decode_flows(df, "value", FLOW_FIELD_NAMES, keep=["id"])


def _numbers_as_float(doc):
    return {k: ([float(x) for x in v] if isinstance(v, list) else float(v) if isinstance(v, (int, float)) else v)
            for k, v in doc.items()}


def test_decode_then_encode(spark):
    decoded = _decoded(spark)
    docs = {r.id: r.document for r in encode_flows(decoded.where("is_object and numbers_ok"), keep=["id"]).collect()}
    for i, (_, expected) in enumerate(CASES):
        if expected is None:
            assert i not in docs, CASES[i]
        else:
            assert _numbers_as_float(json.loads(docs[i])) == _numbers_as_float(expected), CASES[i]


def test_reject_reasons(spark):
    reasons = {r.id: r.reject_reason for r in _decoded(spark).collect()}
    assert reasons[10] == "bad_integer" and reasons[11] == "bad_integer"
    assert reasons[13] == reasons[14] == reasons[15] == reasons[16] == "malformed_json"
    assert reasons[0] == "bad_timestamp"
    nulls = decode_flows(spark.createDataFrame([(None,)], "value string"), "value", [])
    assert nulls.first().reject_reason == "null_value"


def test_encode_round_trip_is_stable(spark):
    decoded = _decoded(spark).where("is_object and numbers_ok")
    once = encode_flows(decoded, keep=["id"])
    again = encode_flows(decode_flows(once, "document", FLOW_FIELD_NAMES, keep=["id"]), keep=["id"])
    first = {r.id: json.loads(r.document) for r in once.collect()}
    second = {r.id: json.loads(r.document) for r in again.collect()}
    assert first == second


@pytest.mark.parametrize("fields", [[], ["host"], ["src_latitude", "src_location"]])
def test_verdict_does_not_depend_on_the_fields(spark, fields):
    times = [(text.replace("{", '{"@timestamp":"2025-01-01T00:00Z",', 1).replace(",}", "}"),) for text, _ in CASES]
    df = spark.createDataFrame(times, "value string")
    full = decode_flows(df, "value", FLOW_FIELD_NAMES).select("value", "reject_reason").collect()
    assert decode_flows(df, "value", fields).select("value", "reject_reason").collect() == full
    assert {r.reject_reason for r in full} == {None, "malformed_json", "bad_integer", "bad_decimal"}


@pytest.mark.parametrize("tz", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_routing_uses_the_utc_day(spark, tz):
    cases = [("2024-12-30T23:30:00.000Z", "flows-2024.12.30"), ("2025-01-01T01:00:00+08:00", "flows-2024.12.31"),
             ("2025-01-01T01:00:00Z", "flows-2025.01.01"), ("yesterday", None), ("1735689600000", None),
             ("2025-01-01T01:00:00", None), ("2025-01-01T01:00Z", "flows-2025.01.01"),
             ("2025-01-01T01:00:00+08", "flows-2024.12.31"), ("2025-01-01T01:00:00.123456789+0800", "flows-2024.12.31"),
             ("2025-02-30T01:00:00Z", None)]
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame(cases, "ts string, expected string")
        from pyspark.sql import functions as F
        got = df.select("expected", index_name_for_day(utc_date(parse_timestamp(F.col("ts")))).alias("got")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for row in got:
        assert row.got == row.expected
