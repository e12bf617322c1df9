"""Plain-Python statements of the message rules, used to check the Spark jobs.

They run on the driver over small test tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

from flowtally.schemas import FLOW_TYPES, INTEGER_FIELDS
from pyspark.sql import types as T

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def parse_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    head, _, rest = text.partition(".")
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        zone = rest[len(digits):]
        text = head + "." + (digits + "000000")[:6] + zone
    text = text.replace("Z", "+00:00")
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def int_value(v, name):
    """(ok, value) for an integer field's JSON value."""
    if v is None or v == "":
        return True, None
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        return False, None
    try:
        d = Decimal(v.strip()) if isinstance(v, str) else Decimal(str(v))
        n = int(d)
    except (InvalidOperation, ValueError, OverflowError):
        return False, None
    bits = 64 if FLOW_TYPES[name] == T.LongType() else 32
    if not -(2 ** (bits - 1)) <= n < 2 ** (bits - 1):
        return False, None
    return True, n


def decode(value):
    """(reason or None, record dict with integer fields typed, event instant)."""
    if value is None:
        return "null_value", None, None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed_json", None, None
    if not isinstance(obj, dict):
        return "malformed_json", None, None
    rec = dict(obj)
    for name in INTEGER_FIELDS:
        ok, n = int_value(obj.get(name), name)
        if not ok:
            return "bad_integer", None, parse_ts(obj.get("@timestamp"))
        rec[name] = n
    ts = parse_ts(obj.get("@timestamp"))
    if ts is None:
        return "bad_timestamp", rec, None
    return None, rec, ts


def utc_index(ts):
    return "flows-" + ts.astimezone(dt.timezone.utc).strftime("%Y.%m.%d")


def reduce_lookup(rows):
    table = {}
    for ip, pdb in rows:
        if ip is None:
            continue
        cur = table.get(ip, ("missing",))
        if cur == ("missing",):
            table[ip] = pdb
        elif pdb is not None and (cur is None or pdb < cur):
            table[ip] = pdb
    return table


def lookup(table, address, port):
    key = f"{'null' if address is None else address}_{'null' if port is None else port}"
    if key in table:
        return "specific", table[key]
    if address is not None and address in table:
        return "address", table[address]
    return "none", None


def document(rec, table):
    """The enriched document of a decoded record, as a dict of wire names."""
    from flowtally.schemas import FLOW_FIELD_NAMES

    out = {}
    for side in ("src", "dst"):
        _, pdb = lookup(table, rec.get(f"ipv4_{side}_addr"), rec.get(f"l4_{side}_port"))
        if pdb is not None:
            rec = {**rec, f"{side}_product_path": pdb}
    for name in FLOW_FIELD_NAMES:
        v = rec.get(name)
        if v is None or v == "" or v == []:
            continue
        out[name] = v
    return out
