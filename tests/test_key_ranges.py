import pytest

from flowtally.sources.messages import key_bounds_query, key_ranges

KEYS = ["10.0.0.1", "10.0.0.1_443", "10.0.0.2", "o'brien", "", "192.0.2.7", "2001:db8::1", "é", None, None] + ["10.9.9.9"] * 20


@pytest.fixture(scope="module")
def lookup(spark):
    spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)], "ip string, pdb int").createOrReplaceTempView("lookup_keys")
    return spark.table("lookup_keys")


@pytest.mark.parametrize("parts", [1, 2, 5, 40])
def test_every_row_is_in_one_range(spark, lookup, parts):
    found = sorted(tuple(r) for r in spark.sql(key_bounds_query("lookup_keys", "ip", parts)).collect())
    ranges = key_ranges("ip", [bound for _, bound in found[1:]])
    read = [r.pdb for condition in ranges for r in lookup.where(condition).collect()]
    assert sorted(read) == list(range(len(KEYS)))
    assert len(ranges) <= parts and (parts == 1 or len(ranges) > 1)


def test_ranges_of_an_empty_table(spark, lookup):
    assert key_ranges("ip", []) == ["1 = 1"]
    assert spark.sql(key_bounds_query("(SELECT * FROM lookup_keys WHERE pdb < 0) none", "ip", 4)).count() == 0
