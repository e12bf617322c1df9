"""Replacing IPv4 addresses under a secret, with networks kept recognisable.

Two addresses share as many leading bits as their replacements do, so a
network stays a network of the same size.  Every bit is flipped or not by a
keyed hash of the bits before it; the first bit is always flipped, so no
address keeps its value.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = re.compile(rf"{_OCTET}(?:\.{_OCTET}){{3}}")


@lru_cache(maxsize=100_000)
def _replace_octet(key: bytes, before: bytes, octet: int) -> int:
    # One hash holds the flips of all 255 bit prefixes within an octet,
    # numbered like the nodes of a binary tree.
    flips = int.from_bytes(hashlib.blake2b(before, key=key, digest_size=32).digest(), "big")
    if not before:
        flips |= 2
    out, node = 0, 1
    for shift in range(7, -1, -1):
        bit = octet >> shift & 1
        out = out << 1 | bit ^ (flips >> node & 1)
        node = node << 1 | bit
    return out


def replace_address(address: str | None, key: bytes) -> str | None:
    """The replacement of a dotted address; None for any other text."""
    if address is None or not ADDRESS.fullmatch(address):
        return None
    octets = bytes(map(int, address.split(".")))
    return ".".join(str(_replace_octet(key, octets[:i], octet)) for i, octet in enumerate(octets))


def anonymized(address: Column, secret: str) -> Column:
    """Replacement of an address column; null for text that is no dotted address.

    The secret reaches the tasks inside the serialised function only.  As a
    literal of a Spark expression it would show in query plans and event logs.
    """
    key = hashlib.sha256(secret.encode()).digest()

    @F.pandas_udf("string")
    def replacement(addresses: pd.Series) -> pd.Series:
        return addresses.map({a: replace_address(a, key) for a in addresses.dropna().unique()}).astype(object)

    return replacement(address)
