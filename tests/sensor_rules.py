"""Row-at-a-time statement of the sensor rules, used only to check the Spark jobs."""

from __future__ import annotations

import datetime
import json
import re

FIELDS = ("sensor_id", "temperatura", "umidade", "data_hora", "localizacao")
UUID_RE = re.compile(
    r"^(?:\{)?([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})(?:\})?$"
)
ISO_RE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|[+-]\d{2}:\d{2})?)?$"
)
DEC_RE = re.compile(r"^-?\d+(\.\d+)?$")
MISSING = object()


def parse_object(payload: str):
    """List of (name, value) pairs when the payload is one JSON object, else None."""
    try:
        value = json.loads(payload, object_pairs_hook=lambda kv: ("__obj__", kv))
    except ValueError:
        return None
    if isinstance(value, tuple) and value[0] == "__obj__":
        return value[1]
    return None


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def unique_ci(pairs) -> bool:
    names = [k.lower() for k, _ in pairs]
    return len(set(names)) == len(names)


def field(pairs, name):
    for k, v in pairs:
        if k.lower() == name:
            return v
    return MISSING


def canonical(raw):
    if not isinstance(raw, str):
        return None
    m = UUID_RE.match(raw)
    if not m or (raw.startswith("{") != raw.endswith("}")):
        return None
    d = raw.strip("{}").replace("-", "").lower()
    return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}"


def iso_time(text):
    if not isinstance(text, str):
        return None
    m = ISO_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime.datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "").ljust(6, "0"))
        )
    except ValueError:
        return None


def number(v):
    if is_number(v):
        return float(v)
    if isinstance(v, str) and DEC_RE.match(v):
        return float(v)
    return None


def reason(payload: str):
    pairs = parse_object(payload)
    if pairs is None or not unique_ci(pairs):
        return "malformed"
    if any(k.lower() not in FIELDS for k, _ in pairs):
        return "unknown_field"
    sid = field(pairs, "sensor_id")
    if sid is MISSING or sid is None:
        return "null_key"
    if canonical(sid) is None:
        return "bad_uuid"
    for name in ("temperatura", "umidade"):
        v = field(pairs, name)
        if v is not MISSING and v is not None and number(v) is None:
            return "bad_value"
    t = field(pairs, "data_hora")
    if t is not MISSING and t is not None and iso_time(t) is None:
        return "bad_value"
    loc = field(pairs, "localizacao")
    if isinstance(loc, str) and len(loc.rstrip(" ")) > 100:
        return "too_long"
    return None


def stored_values(payload: str):
    pairs = parse_object(payload)

    def get(name):
        v = field(pairs, name)
        return None if v is MISSING else v

    loc = get("localizacao")
    loc = loc if isinstance(loc, str) else None
    if loc is not None and len(loc) > 100:
        loc = loc[:100]
    return (
        canonical(get("sensor_id")),
        number(get("temperatura")),
        number(get("umidade")),
        iso_time(get("data_hora")),
        loc,
    )


def outcomes(messages, stored_keys):
    """messages: (partition, offset, published_at, payload); returns {(p, o): outcome} and winners."""
    taken = set(stored_keys)
    result, winners = {}, []
    for p, o, pub, payload in sorted(messages, key=lambda m: (m[2], m[0], m[1])):
        r = reason(payload)
        if r is not None:
            result[(p, o)] = r
            continue
        values = stored_values(payload)
        if values[0] in taken:
            result[(p, o)] = "duplicate_key"
        else:
            taken.add(values[0])
            result[(p, o)] = "stored"
            winners.append((p, o, *values))
    return result, winners
