"""Column expressions shared by the operators. All run inside the JVM."""

from flowlake.functions.addresses import PROFILES, direction, direction_id, ip_type, is_private
from flowlake.functions.services import DNS_PORTS, protocol_number, service_name
from flowlake.functions.units import gb, kb, mb, rounded

__all__ = [
    "PROFILES", "direction", "direction_id", "ip_type", "is_private",
    "DNS_PORTS", "protocol_number", "service_name", "gb", "kb", "mb", "rounded",
]
