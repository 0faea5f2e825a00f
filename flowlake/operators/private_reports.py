"""Traffic and threat reports under the exact rule for private networks, in one table.

The single reports take an address for internal by its text prefix, which
mislabels some public addresses. Here an address is internal only if it lies in
one of the three private IPv4 networks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import ip_type, mb
from flowlake.operators import detect, traffic
from flowlake.operators.common import asc_first, desc_last
from flowlake.operators.ocsf import to_ocsf
from flowlake.operators.profiles import CONVERSATION, conversation_profile, source_profile

KEYS = {"src_ip": "string", "dst_ip": "string", "dst_port": "int", "protocol_name": "string"}


def ranked(name: str, report: DataFrame, keys: tuple[str, ...], *order: Column) -> DataFrame:
    """The rows of a top-k ``report`` in the common columns, numbered in its order.

    The window has no partition: it only ever sees the report's few rows.
    """
    def kind(key: str) -> Column:
        return ip_type(key, "rfc1918") if key in keys else F.lit(None).cast("string")

    rows = report.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    rows = rows.withColumns({key: F.lit(None).cast(dtype) for key, dtype in KEYS.items() if key not in keys})
    return rows.select(F.lit(name).alias("report"), "rank", "src_ip", kind("src_ip").alias("src_type"),
                       "dst_ip", kind("dst_ip").alias("dst_type"), "dst_port", "protocol_name", "flow_count", "total_mb")


def private_network_reports(flows: DataFrame, now=None) -> DataFrame:
    """Eight top-k reports, one row for each of their rows: (report, rank) and the report's keys, flows and megabytes.

    ``src_type`` and ``dst_type`` are Internal or External, and null where the
    report has no such address. Reports by source rank one profile and those by
    conversation another, so their branches share two aggregates of the flows.
    """
    sources, conversations = source_profile(flows), conversation_profile(flows)
    by_size = (desc_last("total_mb"), *asc_first(*CONVERSATION))
    by_ports = (F.col("unique_dst_ports").desc(), *asc_first("src_ip"))
    talkers = traffic.top_talkers(flows, now).withColumn("total_mb", mb(F.col("total_bytes")))
    threats = detect.top_threats_of(sources, digits=2).withColumnsRenamed(
        {"flows": "flow_count", "unique_ports": "unique_dst_ports"})
    inbound = detect.suspicious_inbound(to_ocsf(flows, profile="rfc1918", now=now)).withColumnRenamed("external_ip", "src_ip")
    talker = ("src_ip", "dst_ip", "protocol_name")
    return reduce(DataFrame.unionByName, [
        ranked("top_talkers", talkers, talker, desc_last("total_bytes"), *asc_first(*talker)),
        ranked("top_sources", traffic.top_sources_of(sources), ("src_ip",), desc_last("total_mb"), *asc_first("src_ip")),
        ranked("top_destinations", traffic.top_destinations(flows), ("dst_ip",), desc_last("total_mb"), *asc_first("dst_ip")),
        ranked("port_scans", detect.port_scans_of(sources), ("src_ip",), *by_ports),
        ranked("exfiltration", detect.exfiltration_of(conversations, profile="rfc1918"), CONVERSATION, *by_size),
        ranked("large_conversations", detect.large_conversations(flows, conversations=conversations), CONVERSATION, *by_size),
        ranked("top_threats", threats, ("src_ip",), *by_ports),
        ranked("suspicious_inbound", inbound, ("src_ip",), F.col("flow_count").desc(), *asc_first("src_ip")),
    ])
