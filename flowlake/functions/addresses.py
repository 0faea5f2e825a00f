"""Private-address tests and traffic direction.

The jobs use four notions of an internal address. Three are prefix tests on the
address text, as each report defines it; ``rfc1918`` is the exact test of the
three private IPv4 networks and is the one to use for real traffic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address prefixes treated as internal under each prefix profile. Note that
# "172.2" has no trailing dot, so the stream profile also matches 172.2.x and
# 172.200.x to 172.255.x.
PROFILES = {
    "runbook": ("10.", "192.168."),
    "batch": ("10.", "192.168.", "172.16."),
    "stream": ("10.", "192.168.", "172.16.", "172.17.", "172.18.", "172.19.",
               "172.2", "172.30.", "172.31."),
}

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Dotted-quad IPv4 addresses in 10.0.0.0/8, 172.16.0.0/12 or 192.168.0.0/16.
RFC1918_PATTERN = (
    r"^(10(\." + _OCTET + r"){3}"
    r"|172\.(1[6-9]|2[0-9]|3[01])(\." + _OCTET + r"){2}"
    r"|192\.168(\." + _OCTET + r"){2})$"
)

ALL_PROFILES = ("runbook", "batch", "stream", "rfc1918")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_private(ip, profile: str = "rfc1918") -> Column:
    """True when the address is internal under ``profile``; NULL for a NULL address."""
    ip = _col(ip)
    if profile == "rfc1918":
        return ip.rlike(RFC1918_PATTERN)
    try:
        prefixes = PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown private-address profile {profile!r}") from None
    return reduce(lambda a, b: a | b, [ip.startswith(p) for p in prefixes])


def ip_type(ip, profile: str = "runbook") -> Column:
    """'Internal' or 'External'; a NULL address is External."""
    return F.when(is_private(ip, profile), F.lit("Internal")).otherwise(F.lit("External"))


def direction_id(src, dst, profile: str) -> Column:
    """2 when the source is internal, else 1 when the destination is, else 0.

    The source is tested first, so internal-to-internal traffic is outbound. A
    NULL address is not internal.
    """
    return (F.when(is_private(src, profile), F.lit(2))
            .when(is_private(dst, profile), F.lit(1))
            .otherwise(F.lit(0)))


def direction(src, dst, profile: str) -> Column:
    """'Outbound', 'Inbound' or 'Unknown', matching :func:`direction_id`."""
    return (F.when(is_private(src, profile), F.lit("Outbound"))
            .when(is_private(dst, profile), F.lit("Inbound"))
            .otherwise(F.lit("Unknown")))
