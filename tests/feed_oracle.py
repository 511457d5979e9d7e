"""Brute-force, row-at-a-time statement of the kiosk record rules.

Used only by the tests: each record is checked in plain Python with the
standard JSON reader, independently of the Spark expressions under test.
"""

import json
import re
from datetime import datetime, timedelta, timezone

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(Z|([+-])(\d{2}):(\d{2}))?)?"
)


def parse_at(text):
    """(wall_clock naive, instant aware, offset_kind) or None."""
    if not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m or not text.isascii():
        return None
    y, mo, d, hh, mi, ss, frac, zone, sign, oh, om = m.groups()
    try:
        wall = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                        int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone is None:
        off, kind = timedelta(0), "none"
    elif zone == "Z":
        off, kind = timedelta(0), "z"
    else:
        if int(oh) > 23 or int(om) > 59:
            return None
        off = timedelta(hours=int(oh), minutes=int(om)) * (-1 if sign == "-" else 1)
        kind = "offset"
    instant = (wall - off).replace(tzinfo=timezone.utc)
    return wall, instant, kind


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def check(value, as_of=AS_OF):
    """Everything the rules say about one payload (bytes or None)."""
    out = {"reason": None, "decode": None, "structure": None, "doc": None}
    if value is None:
        out.update(reason="null_payload", decode="null_payload")
        return out
    try:
        text = bytes(value).decode("utf-8")
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError, RecursionError):
        out.update(reason="undecodable", decode="undecodable")
        return out
    out["doc"] = doc
    if not isinstance(doc, dict):
        out.update(reason="not_object", structure="not_object")
        return out
    if "at" not in doc or "site" not in doc or "val" not in doc:
        out.update(reason="missing_field", structure="missing_field")
        return out
    at = parse_at(doc["at"])
    out["at"] = at
    if at is None:
        out["reason"] = "bad_timestamp"
        return out
    wall, instant, _ = at
    if instant > as_of + timedelta(minutes=5):
        out["reason"] = "future"
        return out
    tod = wall.time()
    if not (tod >= datetime(2000, 1, 1, 8, 45).time() and tod <= datetime(2000, 1, 1, 18, 15).time()):
        out["reason"] = "outside_hours"
        return out
    val = doc["val"]
    if not _is_int(val) or val < -1 or val > 4:
        out["reason"] = "bad_val"
        return out
    typ = doc.get("type")
    if val == -1:
        if isinstance(typ, bool) or not isinstance(typ, (int, float)) or typ not in (0, 1):
            out["reason"] = "bad_type"
            return out
    site = doc["site"]
    if isinstance(site, bool):
        out["reason"] = "site_boolean"
        return out
    if isinstance(site, str):
        if site and all("0" <= ch <= "9" for ch in site):
            site = int(site)
        else:
            out["reason"] = "site_not_digits"
            return out
    if not _is_int(site):
        out["reason"] = "site_wrong_type"
        return out
    if site < 0 or site > 5:
        out["reason"] = "site_out_of_range"
        return out
    out["event"] = (instant, site, val, int(typ) if val == -1 else None)
    return out
