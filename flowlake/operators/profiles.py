"""Shared per-source and per-conversation profiles of the flow table.

Several reports rank the same grouped measures: port scans, top threats, top
sources and the posture's scan and DNS counts all group flows by source;
exfiltration, large and top conversations and triage all group by
conversation. Each profile is one aggregate (one scan and one shuffle, with
partial aggregation before it), so a job running many of these reports can
build the profile once, write it, and rank the much smaller result many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions import DNS_PORTS

# A conversation: source, destination, destination port and protocol name.
CONVERSATION = ("src_ip", "dst_ip", "dst_port", "protocol_name")


def source_profile(flows: DataFrame) -> DataFrame:
    """Per src_ip (NULL a group): flows, bytes, distinct destinations and ports, DNS flows."""
    return flows.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("flow_count"),
        F.sum("in_bytes").alias("bytes"),
        F.count_distinct("dst_ip").alias("unique_dst_ips"),
        F.count_distinct("dst_port").alias("unique_dst_ports"),
        F.count_if(F.col("dst_port").isin(*DNS_PORTS)).alias("dns_flows"),
    )


def conversation_profile(flows: DataFrame) -> DataFrame:
    """Per conversation: flows, bytes, packets and the number of flows with a byte count."""
    return flows.groupBy(*CONVERSATION).agg(
        F.count(F.lit(1)).alias("flow_count"),
        F.sum("in_bytes").alias("bytes"),
        F.sum("in_packets").alias("packets"),
        F.count("in_bytes").alias("bytes_n"),
    )


def hourly_profile(flows: DataFrame) -> DataFrame:
    """Per 'yyyy-MM-dd HH:00' arrival hour (NULL times one group): flows, bytes, packets
    and distinct sources, destinations and destination ports."""
    return flows.groupBy(F.date_format(F.col("ingestion_time"), "yyyy-MM-dd HH:00").alias("hour")).agg(
        F.count(F.lit(1)).alias("flow_count"),
        F.sum("in_bytes").alias("bytes"),
        F.sum("in_packets").alias("total_packets"),
        F.count_distinct("src_ip").alias("unique_src_ips"),
        F.count_distinct("dst_ip").alias("unique_dst_ips"),
        F.count_distinct("dst_port").alias("unique_dst_ports"),
    )
