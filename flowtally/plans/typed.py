"""Documents with their flow fields as typed columns beside the JSON.

A folder written here serves every document report: filters on fields reach the
Parquet scan, and only the columns a report needs are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.flowjson import decode_flows
from flowtally.schemas import FLOW_FIELD_NAMES
from flowtally.session import scratch_path
from flowtally.sources.messages import DOCUMENTS_TABLE, read_documents
from flowtally.sources.tables import read_table, spread, table_path


def write_typed_documents(spark: SparkSession, data_dir: str, out_dir: str,
                          fields: Iterable[str] = FLOW_FIELD_NAMES) -> None:
    """Write the documents of ``data_dir`` to ``out_dir`` with ``fields`` as typed columns.

    The JSON is parsed once.  Documents lie in one folder per daily index,
    sorted by exporter and interface, so a scan for a few of them skips most row
    groups by their statistics.  Fails if ``out_dir`` already holds documents.
    """
    docs = spread(read_documents(spark, data_dir))
    typed = decode_flows(docs, "source", list(fields), keep=docs.columns, validate=False)
    order = [c for c in ("index_name", "host", "input_snmp") if c in typed.columns]
    (typed.hint("rebalance", "index_name").sortWithinPartitions(*order)
     .write.partitionBy("index_name").parquet(table_path(out_dir, DOCUMENTS_TABLE)))


def typed_flow_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored document as a row of typed columns: doc_id, index_name and the 63 flow fields."""
    out_dir = out_dir or scratch_path(spark, "typed-documents")
    write_typed_documents(spark, data_dir, out_dir)
    return read_table(spark, out_dir, DOCUMENTS_TABLE).select(
        "doc_id", "index_name", *[F.col(f"`{c}`") for c in FLOW_FIELD_NAMES])
