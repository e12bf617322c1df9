"""Byte <-> text conversions for stored files."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Charsets that encode each line on its own, without a byte-order mark, and
# whose encoded newline ends in a single ASCII byte.
LINE_CHARSETS = ("UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16BE", "UTF-16LE", "UTF-32BE", "UTF-32LE")

_PY_CODEC = {"UTF-8": "utf-8", "US-ASCII": "ascii", "ISO-8859-1": "latin-1",
             "UTF-16BE": "utf-16-be", "UTF-16LE": "utf-16-le",
             "UTF-32BE": "utf-32-be", "UTF-32LE": "utf-32-le"}


def _codec(charset: str) -> str:
    key = charset.upper()
    if key not in _PY_CODEC:
        raise ValueError(f"unsupported charset {charset!r}; use one of {LINE_CHARSETS}")
    return _PY_CODEC[key]


def decode_lenient(binary: Column, charset: str) -> Column:
    """Decode bytes, replacing malformed sequences with U+FFFD.

    Spark's ``decode`` raises on malformed input, so this runs as an
    Arrow-batched pandas function; it is meant for short byte strings such
    as file heads.  A byte-order mark is kept as U+FEFF.
    """
    codec = _codec(charset)

    @pandas_udf("string")
    def _decode(values: pd.Series) -> pd.Series:
        return values.map(lambda b: None if b is None else bytes(b).decode(codec, errors="replace"))

    return _decode(binary)


def encoded_line_payload(text: Column, charset: str) -> tuple[Column, str]:
    """Bytes of ``text`` plus a newline in ``charset``, for the text writer.

    Spark's text writer writes a string's bytes as they are and appends its
    line separator.  The payload holds the encoded text and every byte of the
    encoded newline but the last; that last byte, an ASCII character, becomes
    the writer's separator.  The file then holds exactly the encoded lines.
    Returns the payload column (typed string, raw bytes) and the separator.
    """
    codec = _codec(charset)
    newline = "\n".encode(codec)
    last = newline[-1]
    if last >= 0x80:
        raise ValueError(f"charset {charset} ends a newline with a non-ASCII byte")
    head = newline[:-1]
    payload = F.encode(text, charset.upper())
    if head:
        payload = F.concat(payload, F.unhex(F.lit(head.hex())))
    return payload.cast("string"), chr(last)
