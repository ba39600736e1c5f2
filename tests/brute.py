"""Plain-Python statements of the record rules, used to check the Spark jobs row by row.

Everything here runs on the driver over small test tables; it is a
brute-force restatement of the rules, not a second implementation to ship.
"""

from __future__ import annotations

import datetime
import json
import re

import pyarrow.parquet as pq

DIGITS = re.compile(r"[0-9]+\Z")
INT64 = (-(2**63), 2**63 - 1)
MISSING = object()


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    """The JSON value of ``text`` or MISSING; repeated keys keep the last value."""
    if text is None:
        return MISSING
    try:
        return json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return MISSING


def is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and INT64[0] <= x <= INT64[1]


def event_ms(obj):
    t = obj.get("timestamp_ms", MISSING)
    if is_int(t):
        return t
    if isinstance(t, str) and DIGITS.match(t) and int(t) <= INT64[1]:
        return int(t)
    return None


def as_text(x):
    if x is MISSING:
        return None
    if x is None:
        return "null"
    if isinstance(x, str):
        return x
    if isinstance(x, (dict, list)):
        return ""
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x)


def user_lang(obj):
    u = obj.get("user", MISSING)
    if isinstance(u, dict) and "lang" in u:
        return True, as_text(u["lang"])
    return False, None


def words(text: str) -> list[str]:
    """Split on single spaces; leading and interior empty words kept, trailing ones dropped."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _naive_utc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(path: str, columns=None) -> list[dict]:
    """Rows of a Parquet table; zoned timestamps become naive UTC, as Spark returns them."""
    return [{k: _naive_utc(v) for k, v in r.items()} for r in pq.read_table(path, columns=columns).to_pylist()]


def distinct_messages(path: str) -> list[dict]:
    seen = {}
    for r in rows(path):
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def decoded(path: str) -> list[dict]:
    """One dict per distinct record: partition, offset, msg_ts, value, obj (or None), event_ms."""
    out = []
    for r in distinct_messages(path):
        v = parse(r["value"])
        obj = v if isinstance(v, dict) else None
        out.append({**r, "obj": obj, "event_ms": event_ms(obj) if obj is not None else None})
    return out


def floor_to(ms: int, size: int) -> int:
    return ms - ms % size
