"""Line-oriented text and JSON-lines sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"
_END = "_end"


def parse_objects(lines: DataFrame, col: str, fields: list[T.StructField]) -> DataFrame:
    """``lines`` with ``record``, the JSON object that ``col`` holds, null if it is anything else.

    The line is parsed as the first element of an array that ends in a marker,
    so text after the object makes it malformed, whatever it is.
    """
    marked = F.concat(F.lit("["), col, F.lit(f',{{"{_END}":"1"}}]'))
    kind = T.ArrayType(T.StructType([*fields, T.StructField(_END, T.StringType())]))
    parsed = F.from_json(marked, kind, {"allowSingleQuotes": "false"})

    def element(i: int) -> Column:
        return F.get("_parsed", F.lit(i))

    # The generator keeps the parse from being repeated for every field.
    found = lines.select(F.inline(F.array(F.struct(*lines.columns, parsed.alias("_parsed")))))
    single = F.ltrim(col).startswith("{") & (F.size("_parsed") == 2) & (element(1)[_END] == "1")
    return found.select(*lines.columns, F.when(single, element(0)).alias("record"))


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None,
               line_sep: str | None = "\n") -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``).

    Lines end at ``line_sep`` only (default ``\n``), so a carriage return
    stays part of its line; ``line_sep=None`` also splits at ``\r`` and
    ``\r\n``.  ``min_partitions`` asks for at least that many input
    splits; the files are split by size as usual otherwise.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files, inferring the schema from every line.

    Returns ``(rows, malformed)``: the parsed records with their columns in
    alphabetical order (absent keys are null), and the lines that are not one
    JSON object, as ``value``.  An array of objects is not an object.
    """
    if schema is None:
        schema = spark.read.option("allowSingleQuotes", "false").json(path).schema
    fields = [f for f in schema.fields if f.name != CORRUPT_COLUMN]
    lines = parse_objects(read_lines(spark, path), "value", fields)
    rows = lines.where("record is not null").select(*[F.col("record")[f.name].alias(f.name) for f in fields])
    return rows, lines.where("record is null").select("value")
