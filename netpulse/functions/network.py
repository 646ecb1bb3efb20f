"""IPv4 and MAC address expressions.

Spark has no IP type, so addresses are handled as text and as unsigned 32-bit
values held in a long.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
# Four parts of one to three digits, each at most 255; parts may begin with zeros.
_PADDED_OCTET = r"(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"
IPV4_ANY_ZEROS = rf"\A{_PADDED_OCTET}\.{_PADDED_OCTET}\.{_PADDED_OCTET}\.{_PADDED_OCTET}\z"
CIDR_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(/([0-9]{{1,2}}))?$"

# Private and carrier-grade NAT blocks as inclusive [start, end] numbers:
# 10.0.0.0/8, 172.16.0.0/12, 192.168.0.0/16 and 100.64.0.0/10.
PRIVATE_RANGES = [
    (167772160, 184549375),
    (2886729728, 2887778303),
    (3232235520, 3232301055),
    (1681915904, 1686110207),
]


def _octets_to_long(text: Column, pattern: str) -> Column:
    total = F.lit(0).cast("long")
    for i, shift in zip(range(1, 5), (24, 16, 8, 0)):
        octet = F.regexp_extract(text, pattern, i).try_cast("long")
        total = total + F.shiftleft(octet, shift)
    return total


def ipv4_parts(text: Column) -> Column:
    """Dot-separated parts of an IPv4 address for ipv4_from_parts, NULL for other text."""
    return F.when(text.rlike(IPV4_ANY_ZEROS), F.split(text, r"\.", 5))


def ipv4_from_parts(parts: Column) -> Column:
    """IPv4 number from ipv4_parts.

    Hot paths materialise `parts` as a column first, so that an address is split
    once per row.  No function here takes a lambda: Spark compiles all of it.
    """
    first, second, third, fourth = (F.get(parts, F.lit(i)).try_cast("long") for i in range(4))
    return ((first * 256 + second) * 256 + third) * 256 + fourth


def ipv4_to_long(text: Column) -> Column:
    """Dotted IPv4 text as a number, NULL when the text is not an IPv4 address."""
    return F.when(text.rlike(IPV4_PATTERN), _octets_to_long(text, IPV4_PATTERN))


def ipv4_or_zero(text: Column) -> Column:
    """As ipv4_to_long, but anything that is not IPv4 (IPv6, junk) becomes 0."""
    return F.coalesce(ipv4_to_long(text), F.lit(0).cast("long"))


def long_to_ipv4(num: Column) -> Column:
    """Unsigned 32-bit number back to dotted text."""
    parts = [F.shiftright(num, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.concat_ws(".", *parts)


def is_private(text: Column) -> Column:
    """True when the text is an IPv4 address inside a private or CGNAT block."""
    return is_private_number(ipv4_to_long(text))


def is_private_number(n: Column) -> Column:
    """True when an IPv4 number (NULL: not IPv4) lies in a private or CGNAT block."""
    return F.coalesce(reduce(or_, [n.between(lo, hi) for lo, hi in PRIVATE_RANGES]), F.lit(False))


def cidr_bounds(text: Column) -> Column:
    """Parse 'a.b.c.d/p' (or a bare address as /32) into struct(ip_start, ip_end, prefix).

    Host bits are masked.  The result is NULL for text that is not an IPv4 CIDR
    with a prefix of 0-32.
    """
    prefix = F.when(
        F.regexp_extract(text, CIDR_PATTERN, 6) == "", F.lit(32)
    ).otherwise(F.regexp_extract(text, CIDR_PATTERN, 6).try_cast("int"))
    addr = _octets_to_long(text, CIDR_PATTERN)
    host_bits = F.lit(32) - prefix
    size = F.pow(F.lit(2.0), host_bits).cast("long")
    start = addr - F.pmod(addr, size)
    valid = text.rlike(CIDR_PATTERN) & prefix.between(0, 32)
    return F.when(
        valid,
        F.struct(
            start.alias("ip_start"),
            (start + size - 1).alias("ip_end"),
            prefix.alias("prefix"),
        ),
    )


def canonical_mac(text: Column) -> Column:
    """Lower-case colon form of a MAC written with dots or colons.

    Twelve hex characters after dropping '.' and ':' are regrouped as
    aa:bb:cc:dd:ee:ff; anything else keeps the input as given; empty is NULL.
    """
    bare = F.lower(F.translate(text, ".:", ""))
    grouped = F.regexp_replace(bare, r"^(..)(..)(..)(..)(..)(..)$", "$1:$2:$3:$4:$5:$6")
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("string"))
        .when(F.length(bare) == 12, grouped)
        .otherwise(text)
    )
