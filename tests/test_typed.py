"""Reports over typed columns give what the JSON gives, and push their filters into the scan."""

import pytest

from compare import diff, rows_of_spark
from flowtally.plans import capacity, documents as D, messages as M
from flowtally.plans.typed import typed_flow_table, write_typed_documents
from flowtally.schemas import FLOW_FIELD_NAMES, SEARCH_FIELDS
from flowtally.session import scratch_path
from flowtally.sources.messages import decoded_documents, read_index


@pytest.fixture(scope="module")
def typed(spark, sf_small) -> str:
    path = scratch_path(spark, "typed")
    write_typed_documents(spark, sf_small, path)
    return path


@pytest.mark.parametrize("report", [
    D.traffic_by_ip, D.top_talkers, D.traffic_by_ip_per_day, D.port_protocol_traffic, D.product_path_rollup,
    D.misrouted_documents, D.hourly_exporter_traffic, D.duplicate_documents, capacity.interface_billing_p95])
def test_reports_equal_those_from_json(spark, sf_small, typed, report):
    expected, actual = (rows_of_spark(report(spark, path)) for path in (sf_small, typed))
    assert actual == expected, diff(expected, actual)


def test_traffic_filter_reaches_the_scan(spark, typed, capsys):
    D.traffic_by_ip(spark, typed).explain("formatted")
    plan = capsys.readouterr().out
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "In(host" in pushed and "In(input_snmp" in pushed and "IsNotNull(in_bytes)" in pushed
    assert "source" not in next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "from_json" not in plan


def test_typed_table_holds_every_document(spark, sf_small):
    table = typed_flow_table(spark, sf_small)
    assert table.columns == ["doc_id", "index_name", *FLOW_FIELD_NAMES]
    assert rows_of_spark(table) == rows_of_spark(decoded_documents(spark, sf_small, FLOW_FIELD_NAMES))


def test_backfilled_indexes_carry_the_search_fields(spark, sf_small, scratch):
    M.flow_enrichment_backfill_job(spark, sf_small, f"{scratch}/indexes", f"{scratch}/q")
    stored = read_index(spark, f"{scratch}/indexes").withColumnRenamed("document", "source")
    again = decoded_documents(spark, sf_small, SEARCH_FIELDS, keep=["msg_offset"], docs=stored.drop(*SEARCH_FIELDS))
    assert rows_of_spark(stored.select("msg_offset", *SEARCH_FIELDS)) == rows_of_spark(again)
