"""Trip records: route counts and indexing as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.relational import count_by
from flowtally.schemas import TRIP_SCHEMA
from flowtally.session import scratch_path
from flowtally.sinks.files import write_index
from flowtally.sources.messages import read_index
from flowtally.sources.tables import read_table

TRIPS_TABLE = "trips"
TRIP_INDEX = "spark"


def from_records(spark: SparkSession, rows, schema=TRIP_SCHEMA) -> DataFrame:
    """Typed local records as a distributed table."""
    return spark.createDataFrame(rows, schema)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS_TABLE).select("departure", "arrival")


def trip_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (departure, arrival), nulls as their own values: n."""
    return count_by(read_trips(spark, data_dir), "departure", "arrival")


def trip_documents(trips: DataFrame, index: str = TRIP_INDEX) -> DataFrame:
    """Each trip as a JSON document (null values omitted): index_name, document."""
    return trips.select(F.lit(index).alias("index_name"),
                        F.to_json(F.struct("departure", "arrival")).alias("document"))


def trip_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_documents(read_trips(spark, data_dir))


def trip_indexing_job(spark: SparkSession, data_dir: str, store_path: str | None = None,
                      index: str = TRIP_INDEX) -> DataFrame:
    """Append every trip to ``index`` under ``store_path`` and read the index back.

    The index folder is created on first write; the store defaults to a
    fresh folder below the checkpoint folder.  Returns index_name, document.
    """
    store_path = store_path or scratch_path(spark, "trip-index")
    write_index(read_trips(spark, data_dir), store_path, index)
    return read_index(spark, store_path, index, index).select("index_name", "document")
