"""Property tests: laws that hold for any input, on generated small tables."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowtally.functions.flowjson import decode_flows, encode_flows
from flowtally.operators.text import tokenize
from flowtally.operators.traffic import traffic_by_ip
from flowtally.schemas import FLOW_FIELD_NAMES

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# Small alphabets so that keys collide often.
addresses = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "10.0.0.1", "a "]))
ports = st.one_of(st.none(), st.sampled_from([80, 443, 53]))
paths = st.one_of(st.none(), st.sampled_from(["", "x/y", "p/q/r", "old"]))
keys = st.one_of(st.none(), st.sampled_from(["A", "B", "A_80", "B_443", "C_null", "null_53", "10.0.0.1_80"]))


def _flows(spark, rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "id int, ipv4_src_addr string, l4_src_port int, src_product_path string, "
        "ipv4_dst_addr string, l4_dst_port int, dst_product_path string")


ints = st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1))


@SETTINGS
@given(rows=st.lists(st.tuples(addresses, addresses, ints, st.sampled_from(["h", "g", None]),
                               st.sampled_from([25, 26, 1, None])), max_size=40))
def test_traffic_total_law(spark, rows):
    df = spark.createDataFrame(rows, "ipv4_src_addr string, ipv4_dst_addr string, in_bytes int, host string, "
                                     "input_snmp int")
    got = sum(r.bytes for r in traffic_by_ip(df, ["h"], [25, 26]).collect())
    selected = [b for _, _, b, h, i in rows if h == "h" and i in (25, 26) and b is not None]
    assert got == sum(2 * int(b / 2) for b in selected)


def _java_tokens(line):
    if line == "":
        return [""]
    if line.strip(" ") == "":
        return []
    return line.rstrip(" ").split(" ")


@SETTINGS
@given(lines=st.lists(st.text(alphabet=["a", "B", " ", "\t", "\r", "é", ","], max_size=8), max_size=40))
def test_tokens_match_single_space_split(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "id int, value string")
    got = {}
    for r in tokenize(df, keep=["id"], with_position=True).collect():
        got.setdefault(r.id, []).append((r.position, r.word))
    for i, line in enumerate(lines):
        assert [w for _, w in sorted(got.get(i, []))] == _java_tokens(line)


field_values = st.fixed_dictionaries({}, optional={
    "host": st.one_of(st.none(), st.sampled_from(["", "h1", "198.51.100.180"])),
    "in_bytes": st.one_of(st.none(), st.just(""), st.integers(-2 ** 31, 2 ** 31 - 1),
                          st.integers(0, 10 ** 6).map(str), st.floats(0, 1e6, allow_nan=False).map(lambda f: round(f, 1))),
    "flow_seq_num": st.integers(0, 2 ** 63 - 1),
    "src_location": st.lists(st.decimals(-180, 180, places=4, allow_nan=False).map(float), max_size=2),
    "flow_speed": st.decimals(0, 10 ** 6, places=3, allow_nan=False).map(str),
    "@timestamp": st.sampled_from(["2024-12-30T23:30:00.000Z", "2025-01-01T01:00:00+08:00"]),
    "extra": st.integers(),
})


@SETTINGS
@given(records=st.lists(field_values, max_size=20))
def test_decode_encode_round_trip(spark, records):
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, value string")
    docs = encode_flows(decode_flows(df, "value", FLOW_FIELD_NAMES, keep=["id"]), keep=["id"])
    again = encode_flows(decode_flows(docs, "document", FLOW_FIELD_NAMES, keep=["id"]), keep=["id"])
    first = {r.id: json.loads(r.document) for r in docs.collect()}
    second = {r.id: json.loads(r.document) for r in again.collect()}
    assert first == second and len(first) == len(records)
    for i, rec in enumerate(records):
        assert "extra" not in first[i]
        if isinstance(rec.get("in_bytes"), (int, float)):
            assert first[i]["in_bytes"] == int(rec["in_bytes"])


# Values an integer field may carry on the wire, clean and dirty (made up for the test).
dirty_ints = st.one_of(
    st.none(), st.just(""), st.booleans(), st.integers(-2 ** 40, 2 ** 40), st.integers(-2 ** 70, 2 ** 70),
    st.integers(-10 ** 6, 10 ** 6).map(str), st.floats(-1e10, 1e10, allow_nan=False).map(lambda f: round(f, 2)),
    st.sampled_from(["x12", " 25 ", "+5", "1e3", "-0", "0x1F", "NaN", "25.7", "-25.7", "3000000000", "[1]"]),
    st.lists(st.integers(0, 9), max_size=2))
timestamps = st.one_of(st.none(), st.sampled_from([
    "2024-12-30T23:30:00.000Z", "2025-01-01T01:00:00+08:00", "2025-01-01T01:00:00Z", "2025-01-01T01:00:00.123456-05:30",
    "yesterday", "n/a", "2025-01-01 01:00:00Z", "2025-01-01T01:00:00", "2025-13-01T00:00:00Z", ""]),
    st.integers(0, 2 ** 41))


@SETTINGS
@given(records=st.lists(st.fixed_dictionaries({}, optional={
    "in_bytes": dirty_ints, "input_snmp": dirty_ints, "flow_seq_num": dirty_ints, "@timestamp": timestamps,
    "host": st.sampled_from(["h", "", None])}), max_size=25),
       raw=st.lists(st.sampled_from(["{bad", "", "not json at all", "[1,2]", "123", "null", '"s"', "{}"]), max_size=4))
def test_reject_reasons_match_the_rules(spark, records, raw):
    import reference_python as ref

    texts = [json.dumps(r) for r in records] + raw + [None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, value string")
    got = {r.id: r.reject_reason for r in decode_flows(df, "value", ["in_bytes"], keep=["id"]).collect()}
    for i, text in enumerate(texts):
        assert got[i] == ref.decode(text)[0], text
