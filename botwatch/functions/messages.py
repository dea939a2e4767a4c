"""Repair, parse, reject and serialize partner event messages.

A partner message is one JSON object such as::

    {"unix_time":"1700000000", "category_id":42, "ip":"10.0.0.1", "type":"view"}

The connector that forwards partner logs wraps messages as JSON strings
(escaped quotes) or CSV fields (doubled quotes), and partners send many
variants: the time as a number, a decimal or a quoted number, the category
as a string, members missing or null, stray quotes and commas, truncated
messages, envelopes and extra members.

``repair`` undoes the quoting with four literal replacements.  ``parse``
turns the repaired text into a struct holding the typed event and, for a
message that cannot be accepted, the reason:

* ``malformed``: not a single JSON object in double quotes (blank, ``null``,
  an array, single quotes, cut off, or broken by the repair);
* ``unknown_field``: a member other than the four event members;
* ``bad_value``: a time that is not a number or lies outside the years 1 to
  9999, or a member that holds an object or array.

Everything is one ``from_json`` call reading each member as a VARIANT, so
the parser can tell a string from a number or a nested object without any
Python code.  A VARIANT holds a number's value only; its text is taken from
the message.  Most messages have just the four members in wire order and plain
form; these need no such care and are read as text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Members of an event message, in wire order.
EVENT_MEMBERS = ("unix_time", "category_id", "ip", "type")

# Reasons a message is rejected, in the order they are tested.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
REASONS = (MALFORMED, UNKNOWN_FIELD, BAD_VALUE)

# Event times must fall between 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799

# A time sent as text must hold a JSON-style number.
_NUMBER_TEXT = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

_RAW_SCHEMA = ("unix_time variant, category_id variant, ip variant, type variant, "
               "_corrupt string")

# A number without an exponent: its whole part is cut off as text, so no digit is rounded.
_PLAIN_NUMBER = r"^\s*(-?[0-9]+)(\.[0-9]+)?\s*$"

# The usual form: each member once, in wire order, with a time of up to 11 digits.  Text has no
# control characters, which JSON forbids.
_TEXT = r'"[^"\\\x00-\x1f]*"'
_USUAL = (r'^\{"unix_time": ?(?:"[0-9]{1,11}"|0|[1-9][0-9]{0,10}), ?"category_id": ?(?:0|[1-9][0-9]*|' + _TEXT
          + r'), ?"ip": ?' + _TEXT + r', ?"type": ?' + _TEXT + r'\}\z')

# Strict JSON: the lenient defaults of Spark's reader would accept single
# quotes and bare NaN, which partners' messages must not contain.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair(text: Column | str) -> Column:
    """Undo the connector's quoting with four ordered, global, literal replacements.

    ``"{`` becomes ``{``, then ``}"`` becomes ``}``, then every backslash is
    dropped, then ``""`` becomes ``"``.  The repair is lossy by design: an
    empty string member and every escape are broken by it.
    """
    t = _col(text)
    t = F.replace(t, F.lit('"{'), F.lit("{"))
    t = F.replace(t, F.lit('}"'), F.lit("}"))
    t = F.replace(t, F.lit("\\"), F.lit(""))
    return F.replace(t, F.lit('""'), F.lit('"'))


def clean_line(line: Column | str) -> Column:
    """Prepare one line of a partner log file for parsing.

    Drops one byte-order mark at the start of the line and trailing white
    space, including the carriage return of a CR-LF line end.
    """
    t = F.regexp_replace(_col(line), "^﻿", "")
    return F.regexp_replace(t, r"\s+$", "")


def is_blank_line(line: Column | str) -> Column:
    """True for a line that is empty after removing white space and a byte-order mark."""
    return F.regexp_replace(_col(line), "﻿", "").rlike(r"^\s*$")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_nested(v: Column) -> Column:
    k = _kind(v)
    return F.coalesce(k.startswith("OBJECT") | k.startswith("ARRAY"), F.lit(False))


def _member_text(v: Column, name: str, message: Column) -> Column:
    """A string member as is, a number or boolean as its JSON text, null when null.

    Text members of a repaired message hold no quote, so the quoted name
    followed by a number can only be the member itself.  Of a repeated member
    the last value counts.
    """
    sent = F.regexp_extract(message, rf'(?s).*"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return (F.when(v.isNull() | (_kind(v) == "VOID"), F.lit(None).cast("string"))
            .when(~_kind(v).isin("STRING", "BOOLEAN") & (sent != ""), sent).otherwise(v.cast("string")))


def read(text: Column | str) -> Column:
    """The members of a repaired message, read but not yet judged; ``event`` takes the result."""
    t = _col(text)
    return F.struct(F.from_json(t, _RAW_SCHEMA, _JSON_OPTIONS).alias("raw"),
                    t.alias("message"), F.json_object_keys(t).alias("keys"))


def parse(text: Column | str) -> Column:
    """Parse repaired message text in one expression: ``event`` of what ``read`` gives."""
    return _each(_col(text), lambda t: F.when(t.rlike(_USUAL), _usual_event(t)).otherwise(
        _each(read(t), lambda m: event(m))))


def _usual_event(t: Column) -> Column:
    """The event of a message of the usual form, which is always accepted."""
    def judged(m: Column) -> Column:
        seconds = m["unix_time"].cast("bigint")
        return F.struct(seconds.alias("unix_time"), m["category_id"].alias("category"), m["ip"].alias("ip"),
                        m["type"].alias("type"), F.timestamp_seconds(seconds).alias("event_time"),
                        F.lit(None).cast("string").alias("reason"))

    return _each(F.from_json(t, ", ".join(f"{m} string" for m in EVENT_MEMBERS), _JSON_OPTIONS), judged)


def event(members: Column, strict: bool = True) -> Column:
    """Turn the members of a message into an event struct with a reject reason.

    Unless ``strict``, members other than the event's are ignored.

    Fields: ``unix_time`` (BIGINT, 0 when missing or null; a fraction is
    truncated toward zero), ``category``, ``ip``, ``type`` (STRING, null when
    missing or null), ``event_time`` (TIMESTAMP of ``unix_time``) and
    ``reason`` (null when the message is accepted).  Event fields are null
    for a rejected message.  Surrounding white space and anything after the
    first complete JSON value are ignored.
    """
    raw, message, keys = members["raw"], members["message"], members["keys"]
    unknown = F.lit(strict) & F.coalesce(
        F.exists(keys, lambda k: ~k.isin(*EVENT_MEMBERS)), F.lit(False))
    found = F.struct(
        (raw.isNull() | raw["_corrupt"].isNotNull()).alias("malformed"), unknown.alias("unknown"),
        _kind(raw["unix_time"]).alias("time_kind"),
        *[_member_text(raw[m], m, message).alias(m) for m in EVENT_MEMBERS],
        reduce(Column.__or__, [_is_nested(raw[m]) for m in EVENT_MEMBERS]).alias("nested"))
    return _each(_each(_each(found, _with_time), _with_reason), _judged)


def _each(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f`` of a value that is worked out once, however often ``f`` names it."""
    return F.transform(F.array(value), f)[0]


def _with_time(m: Column) -> Column:
    """Add the time in whole seconds, null if it is none."""
    kind, text = m["time_kind"], m["unix_time"]
    missing = kind.isNull() | (kind == "VOID")
    numeric = (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
               | kind.startswith("DECIMAL") | ((kind == "STRING") & text.rlike(_NUMBER_TEXT)))
    whole = F.when(text.rlike(_PLAIN_NUMBER),
                   F.regexp_extract(text, _PLAIN_NUMBER, 1).try_cast("bigint")).otherwise(
        F.when(numeric, text.try_cast("decimal(38,24)")).try_cast("bigint"))
    return F.struct(m.alias("m"), F.when(missing, F.lit(0).cast("bigint")).otherwise(whole).alias("seconds"))


def _with_reason(t: Column) -> Column:
    """Add why the message is rejected, null if it is accepted."""
    m = t["m"]
    time_ok = F.coalesce(t["seconds"].between(MIN_SECONDS, MAX_SECONDS), F.lit(False))
    reason = (F.when(m["malformed"], F.lit(MALFORMED))
              .when(m["unknown"], F.lit(UNKNOWN_FIELD))
              .when(~time_ok | m["nested"], F.lit(BAD_VALUE)))
    return F.struct(m.alias("m"), F.when(reason.isNull(), t["seconds"]).alias("seconds"), reason.alias("reason"))


def _judged(r: Column) -> Column:
    m, ok = r["m"], r["reason"].isNull()
    return F.struct(
        r["seconds"].alias("unix_time"),
        F.when(ok, m["category_id"]).alias("category"),
        F.when(ok, m["ip"]).alias("ip"),
        F.when(ok, m["type"]).alias("type"),
        F.timestamp_seconds(r["seconds"]).alias("event_time"),
        r["reason"].alias("reason"),
    )


def unwrapped(text: Column | str) -> Column:
    """The event object of a repaired message: its ``payload`` if that is an object, else itself.

    Null when the object has none of the event members.  One level is unwrapped.
    """
    t = _col(text)
    payload = F.from_json(t, "payload variant", _JSON_OPTIONS)["payload"]
    # The payload as it was sent, so that numbers keep their text; what follows it is ignored.
    # Other objects may have a member of that name, so the first and the last one are tried.
    anew = F.to_json(payload)
    keys = F.array_sort(F.json_object_keys(anew))
    sent = [F.regexp_extract(t, rf'(?s){skip}"payload"\s*:\s*(\{{.*)', 1) for skip in ("", ".*")]
    inner = F.coalesce(*[F.when(F.array_sort(F.json_object_keys(s)) == keys, s) for s in sent], anew)
    whole = F.when(_kind(payload).startswith("OBJECT"), inner).otherwise(t)
    return F.when(F.exists(F.json_object_keys(whole), lambda k: k.isin(*EVENT_MEMBERS)), whole)


def serialize(ip: Column | str = "ip", type_: Column | str = "type",
              unix_time: Column | str = "unix_time",
              category: Column | str = "category") -> Column:
    """Compact JSON of an event with members ordered ip, type, unix_time, category_id.

    Text members become JSON strings (or null), the time a JSON integer.
    """
    return F.to_json(
        F.struct(
            _col(ip).cast("string").alias("ip"),
            _col(type_).cast("string").alias("type"),
            _col(unix_time).cast("bigint").alias("unix_time"),
            _col(category).cast("string").alias("category_id"),
        ),
        {"ignoreNullFields": "false"},
    )
