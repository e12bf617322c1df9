"""Decode and encode flow records carried as JSON text.

A flow record arrives as one JSON object per message.  Decoding follows the
typed record: unknown keys are ignored, keys are case-sensitive, integer
fields accept integers, numeric text and fractions (truncated toward zero),
and ``""`` or ``null`` stand for a missing value in every field.  Junk text or
a value outside the field's range makes the whole record invalid.

Everything is one pass of ``from_json`` that reads each field as its raw JSON
text; ``try_cast`` then yields both the typed value and the verdict on it, so
the verdict never depends on the fields a job asks for.  The text is parsed as
the first element of an array that ends in a marker: only a single complete
JSON value leaves exactly that array, so trailing text is found too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.schemas import DECIMAL, DECIMAL_FIELDS, FLOW_FIELD_NAMES, FLOW_TYPES, INTEGER_FIELDS, LOCATION_FIELDS

# Reasons a message is rejected, in the order they are tested.
REASON_NULL_VALUE = "null_value"
REASON_MALFORMED = "malformed_json"
REASON_BAD_INTEGER = "bad_integer"
REASON_BAD_DECIMAL = "bad_decimal"
REASON_BAD_TIMESTAMP = "bad_timestamp"

# ISO-8601 date-time with a "Z" or numeric offset; seconds and fraction are optional.
ISO_TIMESTAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)$"

# A JSON array of numbers, numeric texts and nulls.
_ITEM = r'\s*(null|"?-?\d{1,20}(\.\d+)?([eE][+-]?\d)?"?)\s*'
LOCATION = rf"^\[({_ITEM}(,{_ITEM})*|\s*)\]$"

_END = "_end"
_PARSED = "_flow"


def parse_schema(fields: Iterable[str]) -> T.ArrayType:
    """The record and the end marker, every field as raw text."""
    return T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in [*fields, _END]]))


def _integer(raw: Column, kind: T.DataType) -> Column:
    """Typed value of integer text (null if missing or invalid)."""
    # Plain integer text takes the cheap direct cast; only fractions,
    # exponents and junk fall through to the decimal route.
    return F.coalesce(raw.try_cast(kind), raw.try_cast(DECIMAL).try_cast(kind))


def _location_items(raw: Column) -> Column:
    """The numbers of a JSON array, as text."""
    inner = F.translate(raw, '[]" \t\r\n', "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ","))


def field_value(raw: Column, name: str) -> Column:
    """Typed value of a field from its raw text; null if missing or invalid."""
    if name in INTEGER_FIELDS:
        return _integer(raw, FLOW_TYPES[name])
    if name in DECIMAL_FIELDS:
        return raw.try_cast(DECIMAL)
    if name in LOCATION_FIELDS:
        return F.when(raw.startswith("["), F.transform(_location_items(raw), lambda x: x.try_cast(DECIMAL)))
    return raw


def _all_decode(raws: list[Column], good: Callable[[Column], Column]) -> Column:
    """Whether each raw text is missing or ``good``.

    One check runs over an array of the texts: generated code that repeats it
    for every field grows past the size that the JVM compiles.
    """
    return F.forall(F.array(*raws), lambda x: x.isNull() | (x == "") | good(x))


def parse_timestamp(text: Column) -> Column:
    """Instant of an ISO-8601 text with zone; null when it does not parse."""
    # The cast wants seconds; a text without them has its zone at position 17.
    full = F.when(F.substring(text, 17, 1) == ":", text).otherwise(F.overlay(text, F.lit(":00"), 17, 0))
    return F.when(text.rlike(ISO_TIMESTAMP), full.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def decode_flows(df: DataFrame, col: str = "value", fields: Iterable[str] | None = None,
                 keep: Iterable[str] | None = None, validate: bool = True) -> DataFrame:
    """Decode a JSON text column into typed flow columns.

    Returns ``keep`` columns (default: all input columns), then the requested
    flow ``fields`` (default: all 63) under their wire names, then, when
    ``validate`` is set, the verdict columns:

    - ``is_object``: the text is a JSON object
    - ``numbers_ok``: every integer, decimal and location field of the record decodes
    - ``event_ts``: the instant of ``@timestamp``, null if missing or bad
    - ``reject_reason``: null for a valid record, else the first failing
      reason of null_value, malformed_json, bad_integer, bad_decimal,
      bad_timestamp.

    With ``validate`` off only the requested fields are parsed; values that
    do not decode become null.
    """
    wanted = list(fields) if fields is not None else list(FLOW_FIELD_NAMES)
    keep = list(keep) if keep is not None else [c for c in df.columns]
    parse_fields = list(wanted)
    if validate:
        parse_fields += [*INTEGER_FIELDS, *DECIMAL_FIELDS, *LOCATION_FIELDS, "@timestamp"]
    parse_fields = [n for n in FLOW_FIELD_NAMES if n in parse_fields]
    marked = F.concat(F.lit("["), F.col(col), F.lit(f',{{"{_END}":"1"}}]'))
    parsed = df.select(
        *[F.col(f"`{c}`") for c in keep],
        F.col(col).isNull().alias("__missing"),
        F.from_json(marked, parse_schema(parse_fields), {"allowSingleQuotes": "false"}).alias(_PARSED),
    )
    # The optimizer would otherwise inline the parse into every field
    # reference and into filters pushed below it, parsing each record once
    # per field.  A one-element generator is a barrier it does not collapse
    # or push filters through, so the text is parsed exactly once.
    parsed = parsed.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in parsed.columns]))))

    def raw(name: str) -> Column:
        return F.get(_PARSED, F.lit(0)).getField(name)

    out = [F.col(f"`{c}`") for c in keep] + [field_value(raw(name), name).alias(name) for name in wanted]
    if validate:
        is_object = F.coalesce((F.size(_PARSED) == 2) & F.get(_PARSED, F.lit(0)).isNotNull()
                               & (F.get(_PARSED, F.lit(1)).getField(_END) == "1"), F.lit(False))
        by_type = {t: [raw(n) for n in INTEGER_FIELDS if FLOW_TYPES[n] == t] for t in (T.IntegerType(), T.LongType())}
        integers_ok = reduce(Column.__and__, [_all_decode(raws, lambda x, t=t: _integer(x, t).isNotNull())
                                              for t, raws in by_type.items()])
        decimals_ok = (_all_decode([raw(n) for n in DECIMAL_FIELDS], lambda x: x.try_cast(DECIMAL).isNotNull())
                       & _all_decode([raw(n) for n in LOCATION_FIELDS], lambda x: x.rlike(LOCATION)))
        event_ts = parse_timestamp(raw("@timestamp"))
        reason = (F.when(F.col("__missing"), F.lit(REASON_NULL_VALUE))
                  .when(~is_object, F.lit(REASON_MALFORMED))
                  .when(~integers_ok, F.lit(REASON_BAD_INTEGER))
                  .when(~decimals_ok, F.lit(REASON_BAD_DECIMAL))
                  .when(event_ts.isNull(), F.lit(REASON_BAD_TIMESTAMP)))
        out += [is_object.alias("is_object"), (integers_ok & decimals_ok).alias("numbers_ok"),
                event_ts.alias("event_ts"), reason.alias("reject_reason")]
    return parsed.select(*out)


def decodable(df: DataFrame) -> DataFrame:
    """Records that are JSON objects whose number fields all decode."""
    return df.where(F.col("is_object") & F.col("numbers_ok"))


def valid(df: DataFrame) -> DataFrame:
    """Records that decode and carry a parsable ``@timestamp``."""
    return df.where(F.col("reject_reason").isNull())


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col("reject_reason").isNotNull())


def _compact(name: str) -> Column:
    """The field with empty strings and empty arrays turned into null."""
    c = F.col(f"`{name}`")
    t = FLOW_TYPES[name]
    if isinstance(t, T.StringType):
        return F.when(c != "", c)
    if isinstance(t, T.ArrayType):
        return F.when(F.size(c) > 0, c)
    return c


def encode_flows(df: DataFrame, keep: Iterable[str] = (), fields: Iterable[str] | None = None,
                 out: str = "document") -> DataFrame:
    """Render typed flow columns as compact JSON documents.

    Null values, empty strings and empty arrays are left out; zeros stay.
    ``keep`` columns are carried beside the document.
    """
    names = [n for n in (fields or FLOW_FIELD_NAMES) if n in df.columns]
    doc = F.to_json(F.struct(*[_compact(n).alias(n) for n in names]))
    return df.select(*[F.col(f"`{c}`") for c in keep], doc.alias(out))


def index_name_for_day(day: Column, prefix: str = "flows-") -> Column:
    """Index name for a date: the prefix and the date as yyyy.MM.dd."""
    return F.concat(F.lit(prefix), F.translate(day.cast("string"), "-", "."))
