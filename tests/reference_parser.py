"""A plain-Python statement of the message rules, used to check the Spark parser.

It reads one message at a time with Python's json module, so it is a
brute-force reference, independent of the Spark expressions.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

MEMBERS = ("unix_time", "category_id", "ip", "type")
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799
_NUMBER = re.compile(r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$")


class _Num(str):
    """The JSON text of a number."""


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_float=_Num, parse_int=_Num, parse_constant=_reject_constant)


def repair(value: str) -> str:
    return (value.replace('"{', "{").replace('}"', "}").replace("\\", "")
            .replace('""', '"'))


def clean_line(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return re.sub(r"[ \t\n\x0b\f\r]+$", "", line)


def parse(text: str):
    """(event tuple or None, reason or None) for repaired text."""
    s = text.lstrip(" \t\n\r")
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    if any(k not in MEMBERS for k in obj):
        return None, "unknown_field"
    if any(isinstance(v, (dict, list)) for v in obj.values()):
        return None, "bad_value"
    t = obj.get("unix_time")
    if t is None:
        seconds = 0
    elif isinstance(t, bool):
        return None, "bad_value"
    elif isinstance(t, _Num) or (isinstance(t, str) and _NUMBER.match(t)):
        try:
            seconds = int(Decimal(t.strip()))
        except (InvalidOperation, ValueError):
            return None, "bad_value"
        if not MIN_SECONDS <= seconds <= MAX_SECONDS:
            return None, "bad_value"
    else:
        return None, "bad_value"

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    return (seconds, text_of(obj.get("category_id")), text_of(obj.get("ip")),
            text_of(obj.get("type"))), None
