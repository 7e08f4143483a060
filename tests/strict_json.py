"""A plain-Python statement of the message rules, used as a brute-force check."""

import json


class Raw(str):
    pass


def _reject(name):
    raise ValueError(name)


def compact(value):
    """Nested values as compact JSON with sorted keys, numbers as written."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Raw):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(compact(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(value[k]) for k in sorted(value)) + "}"


def field_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return str(value)
    return compact(value)


def classify(text, fields):
    """(kind, rows) of one message, rows as tuples of field texts."""
    if text is None or not text.strip():
        return "empty", None
    try:
        doc = json.loads(text, parse_float=Raw, parse_int=Raw, parse_constant=_reject)
    except ValueError:
        return "broken", None
    if doc is None:
        return "empty", None
    if not isinstance(doc, list):
        return "not_array", None
    if not doc:
        return "empty", None
    for e in doc:
        if e is None:
            return "null_element", None
        if not isinstance(e, dict):
            return "bad_element", None
    return "ok", [tuple(field_text(e.get(f)) for f in fields) for e in doc]


def usable_age(text):
    """Integer value of an age text, or None when unusable."""
    if text is None:
        return None
    try:
        from decimal import Decimal, InvalidOperation
        value = int(Decimal(text.strip()))
    except (InvalidOperation, ValueError, ArithmeticError):
        return None
    if value < -2**31 or value > 2**31 - 1:
        return None
    return value
