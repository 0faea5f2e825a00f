"""Declared schemas of the landing tables and the OCSF event tables.

Every column is nullable and no table declares keys or partitioning: rows land
as they arrive and every write is an append.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (name, type, comment) for the flow table, one NetFlow record per row.
FLOW_COLUMNS = [
    ("src_ip", "string", "Source IPv4 or IPv6 address"),
    ("dst_ip", "string", "Destination address"),
    ("src_port", "int", "Source transport port"),
    ("dst_port", "int", "Destination transport port"),
    ("protocol", "int", "IANA protocol number"),
    ("protocol_name", "string", "Protocol name as exported"),
    ("in_bytes", "bigint", "Bytes in the flow"),
    ("in_packets", "bigint", "Packets in the flow"),
    ("flow_duration_ms", "bigint", "Flow duration in milliseconds"),
    ("src_as", "int", "Source autonomous system"),
    ("dst_as", "int", "Destination autonomous system"),
    ("input_snmp", "int", "Input interface index"),
    ("output_snmp", "int", "Output interface index"),
    ("next_hop", "string", "Next-hop router address"),
    ("tcp_flags", "int", "Cumulative TCP flags"),
    ("tos", "int", "Type of service byte"),
    ("agent_host", "string", "Exporting router"),
    ("flow_start_ms", "bigint", "Flow start, epoch milliseconds"),
    ("flow_end_ms", "bigint", "Flow end, epoch milliseconds"),
    ("ingestion_time", "timestamp", "Arrival time"),
    ("host", "string", "Collector host"),
]

# One syslog message per row.
LOG_COLUMNS = [
    ("severity", "int", "Severity code 0-7"),
    ("severity_name", "string", "Severity keyword"),
    ("facility", "int", "Facility code 0-23"),
    ("facility_name", "string", "Facility keyword"),
    ("hostname", "string", "Device host name"),
    ("app_name", "string", "Application name"),
    ("proc_id", "string", "Process id"),
    ("msg_id", "string", "Message type id"),
    ("message", "string", "Free-form message"),
    ("structured_data", "string", "Structured data as JSON"),
    ("event_timestamp", "timestamp", "Device clock time"),
    ("ingestion_time", "timestamp", "Arrival time"),
    ("host", "string", "Collector host"),
    ("source", "string", "Device address"),
]

# One SNMP trap per row.
TRAP_COLUMNS = [
    ("trap_oid", "string", "Trap OID"),
    ("trap_name", "string", "Trap name"),
    ("trap_type", "string", "Trap type"),
    ("agent_address", "string", "Sending agent address"),
    ("community", "string", "Community string (a shared secret)"),
    ("version", "string", "SNMP version"),
    ("varbinds", "string", "Trap variables as a JSON object"),
    ("trap_timestamp", "bigint", "Agent uptime in timeticks"),
    ("ingestion_time", "timestamp", "Arrival time"),
    ("host", "string", "Collector host"),
    ("source", "string", "Device address"),
]

ENDPOINT = "struct<ip:string,port:int,autonomous_system:struct<number:int>>"

# Nested OCSF 1.3.0 Network Activity event.
OCSF_COLUMNS = [
    ("activity_id", "int", "OCSF activity id"),
    ("activity_name", "string", "OCSF activity"),
    ("category_uid", "int", "OCSF category id"),
    ("category_name", "string", "OCSF category"),
    ("class_uid", "int", "OCSF class id"),
    ("class_name", "string", "OCSF class"),
    ("type_uid", "bigint", "class_uid * 100 + activity_id"),
    ("severity_id", "int", "OCSF severity id"),
    ("severity", "string", "OCSF severity"),
    ("status_id", "int", "OCSF status id"),
    ("status", "string", "OCSF status"),
    ("time", "bigint", "Event time, epoch milliseconds"),
    ("duration", "bigint", "Flow duration in milliseconds"),
    ("src_endpoint", ENDPOINT, "Source endpoint"),
    ("dst_endpoint", ENDPOINT, "Destination endpoint"),
    ("connection_info",
     "struct<protocol_num:int,protocol_name:string,direction_id:int,direction:string,tcp_flags:int>",
     "Protocol and direction"),
    ("traffic", "struct<bytes_in:bigint,packets_in:bigint>", "Volume"),
    ("metadata",
     "struct<version:string,logged_time:bigint,"
     "product:struct<name:string,vendor_name:string,feature:struct<name:string>>>",
     "Schema version and producing product"),
    ("raw_data", "string", "Source record as JSON"),
]


_ATOMIC = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
           "timestamp": T.TimestampType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
           "binary": T.BinaryType()}


def parse_type(text: str) -> T.DataType:
    """DataType of a simple type string such as ``struct<ip:string,port:int>``."""
    text = text.strip()
    if text in _ATOMIC:
        return _ATOMIC[text]
    if text.startswith("struct<") and text.endswith(">"):
        fields, depth, start, body = [], 0, 0, text[7:-1]
        for i, ch in enumerate(body + ","):
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            elif ch == "," and depth == 0:
                name, kind = body[start:i].split(":", 1)
                fields.append(T.StructField(name, parse_type(kind), True))
                start = i + 1
        return T.StructType(fields)
    raise ValueError(f"unsupported type {text!r}")


def struct_type(columns) -> T.StructType:
    """StructType of (name, type, comment) triples, all nullable."""
    return T.StructType([
        T.StructField(name, parse_type(kind), True, {"comment": comment})
        for name, kind, comment in columns
    ])


def ddl(columns) -> str:
    """Column list for CREATE TABLE, with comments."""
    def quote(text):
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"`{name}` {kind} COMMENT {quote(comment)}" for name, kind, comment in columns)


FLOWS = struct_type(FLOW_COLUMNS)
LOGS = struct_type(LOG_COLUMNS)
TRAPS = struct_type(TRAP_COLUMNS)
OCSF = struct_type(OCSF_COLUMNS)

FLOW_NAMES = [c[0] for c in FLOW_COLUMNS]
LOG_NAMES = [c[0] for c in LOG_COLUMNS]
TRAP_NAMES = [c[0] for c in TRAP_COLUMNS]
OCSF_NAMES = [c[0] for c in OCSF_COLUMNS]

# The landing and event tables by name.
TABLES = {
    "netflow_v9": FLOW_COLUMNS,
    "event_logs": LOG_COLUMNS,
    "snmp_traps": TRAP_COLUMNS,
    "netflow_ocsf": OCSF_COLUMNS,
}
