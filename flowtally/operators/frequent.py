"""How columns are filled, from one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values that a summary follows at a time.  Its counts are off by under 0.05 % of all rows.
TRACKED = 10_000
SKETCH_BITS = 13
SLICES = 64


def value_text(column: Column, kind: T.DataType) -> Column:
    """A value as text: numbers in plain decimals without trailing zeros, lists joined by commas, empty ones null."""
    if isinstance(kind, T.ArrayType):
        return F.when(F.size(column) > 0, F.array_join(F.transform(column, lambda x: value_text(x, kind.elementType)), ",", "null"))
    if isinstance(kind, T.DecimalType):
        return F.when(column == 0, "0").otherwise(F.regexp_replace(column.cast("string"), r"\.?0+$", ""))
    return F.nullif(column.cast("string"), F.lit(""))


def column_profile(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Per column of ``df``: field, filled, distinct_est and ``frequent``, the values that ``share`` of all rows hold.

    Counts of filled rows are exact; nulls, empty strings and empty lists are
    not filled.  ``frequent`` may hold values down to nine tenths of ``share``.
    Every task sums up its own rows, slices of tasks are merged next, and only
    then the columns, so neither hot values nor many tasks burden one task.
    """
    total = df.count()
    pairs = F.array(*[F.struct(F.lit(f.name).alias("field"), value_text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
                      for f in df.schema.fields])
    values = df.select(F.spark_partition_id().alias("task"), F.inline(pairs))
    parts = values.groupBy("field", (F.col("task") % SLICES).alias("slice")).agg(
        F.count("value").alias("filled"), F.hll_sketch_agg("value", SKETCH_BITS).alias("distinct"),
        F.expr(f"approx_top_k_accumulate(value, {TRACKED})").alias("top"))
    most = int(1 / (0.9 * share)) + 2
    merged = parts.groupBy("field").agg(
        F.sum("filled").alias("filled"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).cast("double").alias("distinct_est"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(top, {TRACKED}), {most})").alias("top"))
    often = F.filter("top", lambda x: x["item"].isNotNull() & (x["count"] >= 0.95 * share * total))
    return merged.select("field", "filled", "distinct_est", F.transform(often, lambda x: x["item"]).alias("frequent"))


def frequent_patterns(df: DataFrame, fields: list[str], measure: str, percent: int) -> DataFrame:
    """Combinations of field values that at least ``percent`` % of the rows of ``df`` hold.

    Returns ``fields``, null where a pattern leaves a field open, ``rows`` and
    ``total``, the 64-bit sum of ``measure``.  A null matches no value.  A
    pattern can be frequent only if each of its values is, and a field has at
    most 100 / ``percent`` such values.  All others are blanked first, which
    leaves few distinct rows to combine.
    """
    needed = percent * df.count()
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    often = (df.select(F.inline(pairs)).where("value is not null").groupBy("field", "value")
             .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") * 100 >= needed).collect())
    kept = {f: [r.value for r in often if r.field == f] for f in fields}
    blanked = (df.groupBy(*[F.when(F.col(f).cast("string").isin(kept[f]), F.col(f)).alias(f) for f in fields])
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(measure).cast("bigint")).alias("total")))
    # A pattern of a row is a non-empty set of its filled fields, one bit each.
    filled = sum((F.when(F.col(f).isNotNull(), 1 << i).otherwise(0) for i, f in enumerate(fields)), F.lit(0))
    sets = F.filter(F.sequence(F.lit(1), F.lit((1 << len(fields)) - 1)), lambda s: s.bitwiseAND(F.col("filled")) == s)
    patterns = (blanked.withColumn("filled", filled).select("*", F.explode(sets).alias("set"))
                .select(*[F.when(F.col("set").bitwiseAND(F.lit(1 << i)) != 0, F.col(f)).alias(f)
                          for i, f in enumerate(fields)], "rows", "total"))
    return (patterns.groupBy(*fields)
            .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"))
            .where(F.col("rows") * 100 >= needed))
