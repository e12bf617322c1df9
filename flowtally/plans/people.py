"""Queries over the people JSON records (name, age and optional keys).

Two ways in: :func:`read_people_file` reads JSON-lines files and infers the
schema from every line, as a user does with ``spark.read.json``;
:func:`parse_people` parses a column of JSON lines with the fixed
(age bigint, name string) schema.  Lines that are not a JSON object give no
row either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.operators.relational import count_by, derive, filter_rows, format_rows, project, run_sql
from flowtally.schemas import PEOPLE_SCHEMA
from flowtally.session import scratch_path
from flowtally.sources.tables import read_table
from flowtally.sources.text import parse_objects, read_json_lines

PEOPLE_TABLE = "people_lines"

# Teenagers: ages 13 to 19 inclusive.
TEEN_NAMES_SQL = "SELECT name FROM people WHERE age >= 13 AND age <= 19"


def read_people_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """People rows (columns alphabetical, schema inferred) and malformed lines."""
    return read_json_lines(spark, path)


def read_people_reporting(spark: SparkSession, path: str, malformed_path: str | None = None) -> DataFrame:
    """People rows of a JSON-lines file; lines that are not JSON objects are
    written to ``malformed_path`` (default: a fresh folder below the
    checkpoint folder) as a report, and give no row."""
    rows, malformed = read_people_file(spark, path)
    malformed.write.mode("errorifexists").text(malformed_path or scratch_path(spark, "people-malformed"))
    return rows


def people_rows_text(people: DataFrame, sep: str = ";") -> DataFrame:
    """Every people row as one ``sep``-joined line (nulls as ``null``)."""
    return format_rows(people, sep)


def parse_people(lines: DataFrame, col: str = "line") -> DataFrame:
    """Parse JSON lines into age and name; lines that are not one object are skipped.

    An age that is not an integer is null.
    """
    raw = [T.StructField(f.name, T.StringType()) for f in PEOPLE_SCHEMA.fields]
    parsed = parse_objects(lines.select(col), col, raw).where("record is not null")
    return parsed.select(*[F.col("record")[f.name].try_cast(f.dataType).alias(f.name) for f in PEOPLE_SCHEMA.fields])


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_people(read_table(spark, data_dir, PEOPLE_TABLE))


def people_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every parsed person row."""
    return project(read_people(spark, data_dir), "name")


def people_age_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """name and age_plus_1 (null when the age is)."""
    return derive(read_people(spark, data_dir), age_plus_1=F.col("age") + 1).select("name", "age_plus_1")


def people_over_21(spark: SparkSession, data_dir: str) -> DataFrame:
    """People older than 21: name, age."""
    return filter_rows(read_people(spark, data_dir), F.col("age") > 21).select("name", "age")


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per age, the null age included: age, n."""
    return count_by(read_people(spark, data_dir), "age")


def teen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of people aged 13 to 19, through SQL over the ``people`` view."""
    return run_sql(spark, TEEN_NAMES_SQL, people=read_people(spark, data_dir))
