"""Checks on IP address text.

Stored IPs are opaque text: partners send what they like, blanks included.
These expressions tell real IPv4 and IPv6 addresses from malformed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 number, 0 to 255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Dotted IPv4: four decimal numbers 0 to 255 joined by dots, nothing else.
IPV4_PATTERN = rf"^({_OCTET}\.){{3}}{_OCTET}\z"

_H = "[0-9a-fA-F]{1,4}"
# IPv6 text forms 1 (eight hex groups) and 2 (one '::' standing for zero
# groups), RFC 4291 section 2.2.  Each alternative places the '::' at a
# different position.
IPV6_PATTERN = "^(" + "|".join([
    rf"({_H}:){{7}}{_H}",
    rf"({_H}:){{1,7}}:",
    rf"({_H}:){{1,6}}:{_H}",
    rf"({_H}:){{1,5}}(:{_H}){{1,2}}",
    rf"({_H}:){{1,4}}(:{_H}){{1,3}}",
    rf"({_H}:){{1,3}}(:{_H}){{1,4}}",
    rf"({_H}:){{1,2}}(:{_H}){{1,5}}",
    rf"{_H}:(:{_H}){{1,6}}",
    rf":((:{_H}){{1,7}}|:)",
]) + r")\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ipv4(ip: Column | str) -> Column:
    """True when the text is a dotted IPv4 address with no blanks."""
    return F.coalesce(_col(ip).rlike(IPV4_PATTERN), F.lit(False))


def is_ipv6(ip: Column | str) -> Column:
    """True when the text is an IPv6 address in full or '::'-compressed form."""
    return F.coalesce(_col(ip).rlike(IPV6_PATTERN), F.lit(False))


def ipv4_subnet24(ip: Column | str) -> Column:
    """The first three numbers of a dotted IPv4 address, as written; null otherwise."""
    c = _col(ip)
    return F.when(is_ipv4(c), F.regexp_extract(c, r"^([0-9]+\.[0-9]+\.[0-9]+)\.", 1))
