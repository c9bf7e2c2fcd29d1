"""Dotted IPv4 text to its 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def ipv4_to_long(ip: Column) -> Column:
    """The address as a bigint, NULL unless four decimal parts 0-255."""
    parts = F.split(ip, r"\.")
    octets = [parts.getItem(i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(_IPV4) & in_range, value)
