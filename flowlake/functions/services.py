"""Service names for destination ports and IANA protocol numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Friendly names the traffic reports give well-known destination ports.
SERVICE_NAMES = {
    443: "HTTPS", 80: "HTTP", 53: "DNS", 22: "SSH", 853: "DNS-over-TLS",
    5353: "mDNS", 123: "NTP", 137: "NetBIOS", 138: "NetBIOS", 0: "ICMP/Other",
}

# IANA protocol numbers by lower-case protocol name.
PROTOCOL_NUMBERS = {"tcp": 6, "udp": 17, "icmp": 1, "igmp": 2, "gre": 47, "esp": 50}

# Lower-case names for the protocol numbers the NetFlow v5 decoder labels.
PROTOCOL_NAMES = {6: "tcp", 17: "udp", 1: "icmp"}

# Destination ports that carry DNS: plain, over TLS, and multicast DNS.
DNS_PORTS = (53, 853, 5353)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(key: Column, table: dict) -> Column:
    expr = None
    for k, v in table.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None
                else expr.when(key == F.lit(k), F.lit(v)))
    return expr


def service_name(port) -> Column:
    """Named service, else 'Port <n>'; a NULL port stays NULL."""
    port = _col(port)
    return _lookup(port, SERVICE_NAMES).otherwise(F.concat(F.lit("Port "), port.cast("string")))


def protocol_number(name, fallback=None) -> Column:
    """Protocol number from its name (case-insensitive), else ``fallback``, else NULL."""
    by_name = _lookup(F.lower(_col(name)), PROTOCOL_NUMBERS)
    if fallback is None:
        return by_name
    return F.coalesce(by_name, _col(fallback).cast("int"))


def protocol_label(number) -> Column:
    """Lower-case name of protocol numbers 6, 17 and 1; NULL otherwise."""
    return _lookup(_col(number), PROTOCOL_NAMES)
