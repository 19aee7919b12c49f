"""Plain-Python statements of the lending rules, used as brute-force references.

Each function handles one value or one ISBN's history at a time, exactly
as the rules are worded; the Spark jobs must agree with them row for row.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

WHITESPACE = "".join(
    chr(c)
    for c in list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
BIGINT_MAX = 2**63 - 1


class DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse_object(text):
    """The dict of ``text`` when it is one JSON object without repeated keys, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def quantity(present, value):
    """Normalised quantity of a ``quantite`` field."""
    if not present:
        return 1
    q = None
    if isinstance(value, bool):
        q = None
    elif isinstance(value, int):
        q = value
    elif isinstance(value, float):
        q = int(value) if math.isfinite(value) else None
    elif isinstance(value, str):
        s = value.strip(WHITESPACE)
        if re.fullmatch(r"[+-]?[0-9]+", s):
            q = int(s)
    if q is None or q < 1 or q > BIGINT_MAX:
        return 1
    return q


def parse_utc(text):
    if not isinstance(text, str):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) if "+" not in text[10:] and not text.endswith("Z") else None
    except ValueError:
        return None


def decode(payload):
    """(isbn, action, login, quantite, timestamp) of a usable payload, else None."""
    obj = parse_object(payload)
    if obj is None or not isinstance(obj.get("isbn"), str) or "isbn" not in obj:
        return None

    def text(name):
        v = obj.get(name)
        return v if isinstance(v, str) else None

    return (obj["isbn"], text("action"), text("login"), quantity("quantite" in obj, obj.get("quantite")), parse_utc(obj.get("timestamp")))


def reason(payload):
    obj = parse_object(payload)
    if obj is None:
        return "malformed"
    if not isinstance(obj.get("isbn"), str):
        return "bad_isbn"
    if obj.get("action") not in ("pret", "retour") or not isinstance(obj.get("action"), str):
        return "unknown_action"
    return None


def fold(start, events):
    """Stock after each event of one ISBN, events given as (action, quantite) in log order."""
    s = start
    out = []
    for action, q in events:
        if action == "pret":
            s = max(s - q, 0)
        elif action == "retour":
            s = s + q
        out.append(s)
    return out


def falsy(value):
    return value is None or value == "" or value is False or value == [] or value == {} or (
        isinstance(value, (int, float)) and not isinstance(value, bool) and value == 0
    )


def post_status(body):
    """(status, fields) of a posted body."""
    obj = parse_object(body)
    if not obj:
        return "no_data", []
    required = ["isbn", "action", "login"]
    missing = [f for f in required if f not in obj]
    if missing:
        return "missing_fields", missing
    empty = [f for f in required if falsy(obj[f])]
    if empty:
        return "empty_fields", empty
    if not isinstance(obj["isbn"], str):
        return "bad_isbn", ["isbn"]
    return "accepted", []
