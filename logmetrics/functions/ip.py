"""IPv4 addresses as text and as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One part: one to three ASCII digits of value 0-255, leading zeros allowed.
_OCTET = r"([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])"
# Exactly four such parts separated by '.', nothing else.
IPV4_SHAPE = "^" + r"\.".join([_OCTET] * 4) + r"\z"


def ipv4_is_valid(ip: Column) -> Column:
    """True for a dotted IPv4 address whose four parts are 0-255.

    Leading zeros are allowed ('01.002.3.4'); spaces, signs, IPv6 and any
    other text are not. NULL input gives false. One regular expression
    checks shape and range together.
    """
    return F.coalesce(ip.rlike(IPV4_SHAPE), F.lit(False))


def valid_ipv4_to_number(ip: Column) -> Column:
    """a.b.c.d -> a*2^24 + b*2^16 + c*2^8 + d as a bigint, for addresses already found valid."""
    parts = F.split(ip, r"\.", -1)
    a, b, c, d = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    return a * 16777216 + b * 65536 + c * 256 + d


def ipv4_to_number(ip: Column) -> Column:
    """The number of an address as in :func:`valid_ipv4_to_number`; NULL when invalid."""
    return F.when(ipv4_is_valid(ip), valid_ipv4_to_number(ip))


def ipv4_from_number(num: Column) -> Column:
    """The canonical dotted form of an address number, without leading zeros."""
    return F.concat_ws(
        ".",
        *[(F.shiftright(num, s) % 256).cast("string") for s in (24, 16, 8, 0)],
    )
