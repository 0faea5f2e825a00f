"""NetFlow v5 datagrams to flow rows.

A datagram is a 24-byte header followed by ``count`` 48-byte records, all
big-endian and unsigned. Decoding is column expressions only (``substring`` on
the binary, ``hex`` and ``conv`` to integers) plus one ``posexplode`` per
datagram, so it runs as a narrow, codegen-friendly map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.services import protocol_label

HEADER_BYTES = 24
RECORD_BYTES = 48
MAX_RECORDS = 30
WRAP = 1 << 32

# Header fields: name -> (offset, width) in bytes.
HEADER = {"version": (0, 2), "count": (2, 2), "sysuptime": (4, 4), "unix_secs": (8, 4),
          "unix_nsecs": (12, 4), "flow_sequence": (16, 4), "engine_type": (20, 1),
          "engine_id": (21, 1), "sampling_interval": (22, 2)}

# Record fields: name -> (offset, width) within each 48-byte record.
RECORD = {"src": (0, 4), "dst": (4, 4), "nexthop": (8, 4), "input": (12, 2), "output": (14, 2),
          "packets": (16, 4), "bytes": (20, 4), "first": (24, 4), "last": (28, 4),
          "src_port": (32, 2), "dst_port": (34, 2), "tcp_flags": (37, 1), "protocol": (38, 1),
          "tos": (39, 1), "src_as": (40, 2), "dst_as": (42, 2), "src_mask": (44, 1),
          "dst_mask": (45, 1)}

DECODED_COLUMNS = ("datagram_id", "record_index", "exporter", "src_ip", "dst_ip", "next_hop",
                   "input_snmp", "output_snmp", "in_packets", "in_bytes", "flow_start_ms",
                   "flow_end_ms", "src_port", "dst_port", "tcp_flags", "protocol", "tos", "src_as",
                   "dst_as", "src_mask", "dst_mask")


def dotted(packet: Column, base: Column, offset: int) -> Column:
    return F.concat_ws(".", *[F.conv(F.hex(F.substring(packet, base + F.lit(offset + 1 + i), F.lit(1))), 16, 10)
                              for i in range(4)])


def with_header(datagrams: DataFrame, packet: str = "packet") -> DataFrame:
    """Adds the header fields, the byte length and ``error`` (NULL for a valid datagram)."""
    p = F.col(packet)
    cols = {name: F.when(F.octet_length(p) >= off + width,
                         F.conv(F.hex(F.substring(p, off + 1, width)), 16, 10).cast("bigint"))
            for name, (off, width) in HEADER.items()}
    length = F.octet_length(p)
    expected = F.lit(HEADER_BYTES) + F.lit(RECORD_BYTES) * cols["count"]
    error = (F.when(length < HEADER_BYTES, F.lit("short"))
             .when(cols["version"] != 5, F.lit("wrong version"))
             .when(cols["count"] > MAX_RECORDS, F.lit("too many records"))
             .when(length < expected, F.lit("short"))
             .when(length > expected, F.lit("length mismatch")))
    return datagrams.select("*", *[c.alias(n) for n, c in cols.items()],
                            length.alias("length"), error.alias("error"))


def decode_netflow_v5(datagrams: DataFrame, packet: str = "packet", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per record of every valid datagram (invalid ones give none).

    Start and end times are absolute: the export time minus the record's
    uptime offset, modulo 2^32 so a wrapped uptime counter still gives the
    right instant. Sampling is not applied. ``keep`` names header fields to add.
    """
    headed = with_header(datagrams, packet).where(F.col("error").isNull() & (F.col("count") > 0))
    records = headed.select(
        "*", F.posexplode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("record_index", "_i"))
    p = F.col(packet)
    base = F.lit(HEADER_BYTES) + F.lit(RECORD_BYTES) * F.col("record_index")

    def field(name: str) -> Column:
        off, width = RECORD[name]
        return F.conv(F.hex(F.substring(p, base + F.lit(off + 1), F.lit(width))), 16, 10).cast("bigint")

    export_ms = F.col("unix_secs") * 1000 + F.floor(F.col("unix_nsecs") / 1_000_000)
    start = export_ms - F.pmod(F.col("sysuptime") - field("first"), F.lit(WRAP))
    end = export_ms - F.pmod(F.col("sysuptime") - field("last"), F.lit(WRAP))
    return records.select(
        "datagram_id", F.col("record_index").cast("int").alias("record_index"), "exporter",
        dotted(p, base, 0).alias("src_ip"), dotted(p, base, 4).alias("dst_ip"),
        dotted(p, base, 8).alias("next_hop"),
        field("input").cast("int").alias("input_snmp"), field("output").cast("int").alias("output_snmp"),
        field("packets").alias("in_packets"), field("bytes").alias("in_bytes"),
        start.cast("bigint").alias("flow_start_ms"), end.cast("bigint").alias("flow_end_ms"),
        field("src_port").cast("int").alias("src_port"), field("dst_port").cast("int").alias("dst_port"),
        field("tcp_flags").cast("int").alias("tcp_flags"), field("protocol").cast("int").alias("protocol"),
        field("tos").cast("int").alias("tos"), field("src_as").cast("int").alias("src_as"),
        field("dst_as").cast("int").alias("dst_as"), field("src_mask").cast("int").alias("src_mask"),
        field("dst_mask").cast("int").alias("dst_mask"), *keep)


def datagram_flows(decoded: DataFrame, now, collector: str) -> DataFrame:
    """Decoded records in the flow table's 21 columns."""
    from flowlake.operators.common import as_time

    duration = F.pmod(F.col("flow_end_ms") - F.col("flow_start_ms"), F.lit(WRAP))
    return decoded.select(
        "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
        protocol_label("protocol").alias("protocol_name"), "in_bytes", "in_packets",
        duration.cast("bigint").alias("flow_duration_ms"), "src_as", "dst_as", "input_snmp",
        "output_snmp", "next_hop", "tcp_flags", "tos", F.col("exporter").alias("agent_host"),
        "flow_start_ms", "flow_end_ms", as_time(now).alias("ingestion_time"),
        F.lit(collector).alias("host"))


def rejected_datagrams(datagrams: DataFrame, packet: str = "packet") -> DataFrame:
    """Invalid datagrams with their id and the reason."""
    return (with_header(datagrams, packet).where(F.col("error").isNotNull())
            .select("datagram_id", "exporter", "received_at", F.col("error").alias("reason")))
