from flowtally.operators.traffic import endpoint_bytes, traffic_by_ip

SCHEMA = "ipv4_src_addr string, ipv4_dst_addr string, in_bytes int, host string, input_snmp int"


def test_byte_attribution(spark):
    rows = [("A", "B", 100), ("A", "B", 7), ("A", "B", 1), ("A", "B", -7), ("A", "A", 10), (None, "B", 10),
            ("A", "B", None)]
    df = spark.createDataFrame([(s, d, b, "h", 25) for s, d, b in rows], SCHEMA)
    got = sorted((r.side, r.ip or "", r.bytes) for r in endpoint_bytes(df).collect())
    expected = sorted([("src", "A", 50), ("dst", "B", 50), ("src", "A", 3), ("dst", "B", 3),
                       ("src", "A", 0), ("dst", "B", 0), ("src", "A", -3), ("dst", "B", -3),
                       ("src", "A", 5), ("dst", "A", 5), ("src", "", 5), ("dst", "B", 5)])
    assert got == expected


def test_totals_need_64_bits(spark):
    big = 2147483647
    df = spark.createDataFrame([("A", "B", big, "h", 25)] * 3, SCHEMA)
    got = {r.ip: r.bytes for r in traffic_by_ip(df, ["h"], [25]).collect()}
    assert got == {"A": 3 * (big // 2), "B": 3 * (big // 2)}


def test_selection_requires_both_fields(spark):
    rows = [("A", "B", 10, "h", 25), ("A", "B", 10, "h", 99), ("A", "B", 10, None, 25), ("A", "B", 10, "h", None),
            ("A", "B", 10, "g", 26)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.ip: r.bytes for r in traffic_by_ip(df, ["h", "g"], [25, 26]).collect()}
    assert got == {"A": 10, "B": 10}
    everything = {r.ip: r.bytes for r in traffic_by_ip(df, [], []).collect()}
    assert everything == {"A": 25, "B": 25}
