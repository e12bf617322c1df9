"""General table operators: projection, filters, counts, SQL and row text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def derive(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Add or replace columns from expressions (SQL text or Columns)."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which the predicate is true; a null verdict drops the row."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def run_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword and run ``sql``."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


def filter_terms(df: DataFrame, terms: Mapping[str, Iterable]) -> DataFrame:
    """AND of set-membership tests, one per column.

    A row lacking a value for a tested column fails that test.  An empty
    list of values, or no terms at all, puts no condition on the column.
    """
    cond = F.lit(True)
    for name, values in terms.items():
        values = list(values)
        if values:
            cond = cond & F.col(f"`{name}`").isin(values)
    return df.where(cond)


def count_by(df: DataFrame, *keys: str, out: str = "n") -> DataFrame:
    """Rows per group of ``keys``; nulls form their own groups."""
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias(out))


def preview(df: DataFrame, n: int = 10, order_by: list[Column | str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` in that order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def format_rows(df: DataFrame, sep: str = ";", out: str = "value") -> DataFrame:
    """Join every column of each row into one text line, without quoting.

    Nulls are written as ``null`` and numbers in plain decimal.
    """
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("null")) for c in df.columns]
    return df.select(F.concat_ws(sep, *parts).alias(out))


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed
    by one merge of at most n rows per partition, so no full sort happens;
    the rank is numbered over those n rows only.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
