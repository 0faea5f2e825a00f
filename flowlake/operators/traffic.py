"""Traffic reports over flows and OCSF events: totals, shares, trends and top-k lists.

Each report is one aggregation: Spark computes partial aggregates before the
shuffle, so a hot source or port collapses on its own map task, and every top-k
keeps ``orderBy`` next to ``limit`` so it runs as a per-partition top-k merge
instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import gb, ip_type, mb, service_name
from flowlake.operators.common import asc_first, desc_last, since, top
from flowlake.operators.profiles import CONVERSATION, conversation_profile, hourly_profile, source_profile


def hour_label(ts: str = "ingestion_time"):
    """'yyyy-MM-dd HH:00' of an arrival time, in the (UTC) session zone."""
    return F.date_format(F.col(ts), "yyyy-MM-dd HH:00")


def top_talkers(flows: DataFrame, now=None, k: int = 10) -> DataFrame:
    """Source, destination and protocol combinations with the most bytes in the last hour."""
    agg = (flows.where(since("ingestion_time", now, "1 HOUR"))
           .groupBy("src_ip", "dst_ip", "protocol_name")
           .agg(F.count(F.lit(1)).alias("flow_count"),
                F.sum("in_bytes").alias("total_bytes"),
                F.sum("in_packets").alias("total_packets")))
    return top(agg, k, desc_last("total_bytes"), *asc_first("src_ip", "dst_ip", "protocol_name"))


# The *_SQL constants state each query's expected rows in DuckDB SQL over the
# landing tables; the tests compare the Spark results with them.
TOP_TALKERS_SQL = """
SELECT src_ip, dst_ip, protocol_name, COUNT(*) AS flow_count,
       CAST(SUM(in_bytes) AS BIGINT) AS total_bytes, CAST(SUM(in_packets) AS BIGINT) AS total_packets
FROM netflow_v9
WHERE ingestion_time > TIMESTAMPTZ '2026-04-20 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY src_ip, dst_ip, protocol_name
ORDER BY total_bytes DESC NULLS LAST, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST,
         protocol_name ASC NULLS FIRST
LIMIT 10
"""


def top_conversations(flows: DataFrame, k: int = 10) -> DataFrame:
    """Conversations (source, destination, port, protocol) that moved the most bytes."""
    return top_conversations_of(conversation_profile(flows), k)


def top_conversations_of(profile: DataFrame, k: int = 10) -> DataFrame:
    rows = profile.select(*CONVERSATION, F.col("bytes").alias("total_bytes"))
    return top(rows, k, desc_last("total_bytes"), *asc_first(*CONVERSATION))


TOP_CONVERSATIONS_SQL = """
SELECT src_ip, dst_ip, dst_port, protocol_name, CAST(SUM(in_bytes) AS BIGINT) AS total_bytes
FROM netflow_v9
GROUP BY src_ip, dst_ip, dst_port, protocol_name
ORDER BY total_bytes DESC NULLS LAST, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST,
         dst_port ASC NULLS FIRST, protocol_name ASC NULLS FIRST
LIMIT 10
"""


def syslog_by_severity(logs: DataFrame, now=None) -> DataFrame:
    """Recent syslog messages per severity name and host, busiest first."""
    return (logs.where(since("ingestion_time", now, "1 HOUR"))
            .groupBy("severity_name", "hostname")
            .agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.col("event_count").desc(), *asc_first("severity_name", "hostname")))


SYSLOG_BY_SEVERITY_SQL = """
SELECT severity_name, hostname, COUNT(*) AS event_count
FROM event_logs
WHERE ingestion_time > TIMESTAMPTZ '2026-04-20 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY severity_name, hostname
ORDER BY event_count DESC, severity_name ASC NULLS FIRST, hostname ASC NULLS FIRST
"""


def traps_by_type(traps: DataFrame, now=None) -> DataFrame:
    """Recent SNMP traps per trap name and agent, with the newest arrival."""
    return (traps.where(since("ingestion_time", now, "1 HOUR"))
            .groupBy("trap_name", "agent_address")
            .agg(F.count(F.lit(1)).alias("trap_count"), F.max("ingestion_time").alias("latest"))
            .orderBy(F.col("trap_count").desc(), *asc_first("trap_name", "agent_address")))


TRAPS_BY_TYPE_SQL = """
SELECT trap_name, agent_address, COUNT(*) AS trap_count, MAX(ingestion_time) AS latest
FROM snmp_traps
WHERE ingestion_time > TIMESTAMPTZ '2026-04-20 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY trap_name, agent_address
ORDER BY trap_count DESC, trap_name ASC NULLS FIRST, agent_address ASC NULLS FIRST
"""


def event_fields(ocsf: DataFrame, **fields: str) -> DataFrame:
    """Selected nested event fields as flat columns.

    Projecting fields before aggregating lets Catalyst fold each field access
    into the struct that built it, so only the source columns behind these
    fields are read from the scan.
    """
    return ocsf.select(*[F.col(path).alias(name) for name, path in fields.items()])


def direction_totals(ocsf: DataFrame) -> DataFrame:
    """Flows, bytes and packets per OCSF traffic direction."""
    events = event_fields(ocsf, direction="connection_info.direction", bytes_in="traffic.bytes_in",
                          packets_in="traffic.packets_in")
    return (events.groupBy("direction")
            .agg(F.count(F.lit(1)).alias("flow_count"),
                 F.sum("bytes_in").alias("total_bytes"),
                 F.sum("packets_in").alias("total_packets"))
            .orderBy(desc_last("total_bytes"), *asc_first("direction")))


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """Hourly trend of flows, gigabytes, packets and distinct addresses."""
    return hourly_traffic_of(hourly_profile(flows))


def hourly_traffic_of(profile: DataFrame) -> DataFrame:
    """:func:`hourly_traffic` from an hourly profile."""
    return (profile.select("hour", "flow_count", gb(F.col("bytes")).alias("total_gb"), "total_packets",
                           "unique_src_ips", "unique_dst_ips")
            .orderBy(*asc_first("hour")))


HOURLY_TRAFFIC_SQL = """
SELECT strftime(ingestion_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:00') AS hour,
       COUNT(*) AS flow_count,
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1073741824.0, 2) AS total_gb,
       CAST(SUM(in_packets) AS BIGINT) AS total_packets,
       COUNT(DISTINCT src_ip) AS unique_src_ips, COUNT(DISTINCT dst_ip) AS unique_dst_ips
FROM netflow_v9
GROUP BY 1
ORDER BY hour ASC NULLS FIRST
"""


def protocol_share(flows: DataFrame) -> DataFrame:
    """Traffic per protocol name with its share of all flows.

    The share divides by a window total over the aggregated rows, one per
    protocol name, so the single-partition window never sees raw flows.
    """
    agg = (flows.groupBy("protocol_name")
           .agg(F.count(F.lit(1)).alias("flow_count"),
                gb(F.sum("in_bytes")).alias("total_gb"),
                F.sum("in_packets").alias("total_packets")))
    share = 100.0 * F.col("flow_count") / F.sum("flow_count").over(Window.partitionBy())
    return (agg.withColumn("pct_of_flows", F.round(share, 1))
            .orderBy(F.col("flow_count").desc(), *asc_first("protocol_name")))


PROTOCOL_SHARE_SQL = """
SELECT protocol_name, COUNT(*) AS flow_count,
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1073741824.0, 2) AS total_gb,
       CAST(SUM(in_packets) AS BIGINT) AS total_packets,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 1) AS pct_of_flows
FROM netflow_v9
GROUP BY protocol_name
ORDER BY flow_count DESC, protocol_name ASC NULLS FIRST
"""


def top_sources(flows: DataFrame, k: int = 20) -> DataFrame:
    """Source addresses sending the most data, with their fan-out."""
    return top_sources_of(source_profile(flows), k)


def top_sources_of(profile: DataFrame, k: int = 20) -> DataFrame:
    rows = profile.select("src_ip", ip_type("src_ip").alias("ip_type"), "flow_count",
                          mb(F.col("bytes")).alias("total_mb"),
                          F.col("unique_dst_ips").alias("unique_destinations"), "unique_dst_ports")
    return top(rows, k, desc_last("total_mb"), *asc_first("src_ip"))


TOP_SOURCES_SQL = """
SELECT src_ip,
       CASE WHEN starts_with(src_ip, '10.') OR starts_with(src_ip, '192.168.')
            THEN 'Internal' ELSE 'External' END AS ip_type,
       COUNT(*) AS flow_count,
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1048576.0, 2) AS total_mb,
       COUNT(DISTINCT dst_ip) AS unique_destinations, COUNT(DISTINCT dst_port) AS unique_dst_ports
FROM netflow_v9
GROUP BY src_ip
ORDER BY total_mb DESC NULLS LAST, src_ip ASC NULLS FIRST
LIMIT 20
"""


def top_destinations(flows: DataFrame, k: int = 20) -> DataFrame:
    """Destination addresses receiving the most data, with their number of sources."""
    return top_destinations_of(flows.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("flow_count"), F.sum("in_bytes").alias("bytes"),
        F.count_distinct("src_ip").alias("unique_sources")), k)


def top_destinations_of(profile: DataFrame, k: int = 20) -> DataFrame:
    """:func:`top_destinations` from flows, bytes and distinct sources per dst_ip."""
    rows = profile.select("dst_ip", ip_type("dst_ip").alias("ip_type"), "flow_count",
                          mb(F.col("bytes")).alias("total_mb"), "unique_sources")
    return top(rows, k, desc_last("total_mb"), *asc_first("dst_ip"))


TOP_DESTINATIONS_SQL = """
SELECT dst_ip,
       CASE WHEN starts_with(dst_ip, '10.') OR starts_with(dst_ip, '192.168.')
            THEN 'Internal' ELSE 'External' END AS ip_type,
       COUNT(*) AS flow_count,
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1048576.0, 2) AS total_mb,
       COUNT(DISTINCT src_ip) AS unique_sources
FROM netflow_v9
GROUP BY dst_ip
ORDER BY total_mb DESC NULLS LAST, dst_ip ASC NULLS FIRST
LIMIT 20
"""


def top_services(flows: DataFrame, k: int = 25) -> DataFrame:
    """Busiest destination port and protocol pairs, with friendly service names."""
    return top_services_of(flows.groupBy("dst_port", "protocol_name").agg(
        F.count(F.lit(1)).alias("flow_count"), F.sum("in_bytes").alias("bytes"),
        F.sum("in_packets").alias("total_packets")), k)


def top_services_of(profile: DataFrame, k: int = 25) -> DataFrame:
    """:func:`top_services` from flows, bytes and packets per port and protocol."""
    rows = profile.select("dst_port", service_name("dst_port").alias("service_name"), "protocol_name",
                          "flow_count", mb(F.col("bytes")).alias("total_mb"), "total_packets")
    return top(rows, k, F.col("flow_count").desc(), *asc_first("dst_port", "protocol_name"))


SERVICE_NAME_SQL_CASE = """CASE dst_port WHEN 443 THEN 'HTTPS' WHEN 80 THEN 'HTTP' WHEN 53 THEN 'DNS'
            WHEN 22 THEN 'SSH' WHEN 853 THEN 'DNS-over-TLS' WHEN 5353 THEN 'mDNS'
            WHEN 123 THEN 'NTP' WHEN 137 THEN 'NetBIOS' WHEN 138 THEN 'NetBIOS'
            WHEN 0 THEN 'ICMP/Other' ELSE 'Port ' || CAST(dst_port AS VARCHAR) END"""

TOP_SERVICES_SQL = f"""
SELECT dst_port, {SERVICE_NAME_SQL_CASE} AS service_name, protocol_name,
       COUNT(*) AS flow_count,
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1048576.0, 2) AS total_mb,
       CAST(SUM(in_packets) AS BIGINT) AS total_packets
FROM netflow_v9
GROUP BY dst_port, protocol_name
ORDER BY flow_count DESC, dst_port ASC NULLS FIRST, protocol_name ASC NULLS FIRST
LIMIT 25
"""


def direction_by_protocol(ocsf: DataFrame) -> DataFrame:
    """OCSF events per direction and protocol, with volume and distinct endpoints."""
    events = event_fields(ocsf, direction="connection_info.direction",
                          protocol="connection_info.protocol_name", bytes_in="traffic.bytes_in",
                          packets_in="traffic.packets_in", src="src_endpoint.ip", dst="dst_endpoint.ip")
    return (events.groupBy("direction", "protocol")
            .agg(F.count(F.lit(1)).alias("flow_count"),
                 gb(F.sum("bytes_in")).alias("total_gb"),
                 F.sum("packets_in").alias("total_packets"),
                 F.count_distinct("src").alias("unique_src_ips"),
                 F.count_distinct("dst").alias("unique_dst_ips"))
            .orderBy(desc_last("total_gb"), *asc_first("direction", "protocol")))


LATEST_FLOW_COLUMNS = ("ingestion_time", "src_ip", "dst_ip", "src_port", "dst_port",
                       "protocol_name", "in_bytes", "in_packets", "tcp_flags", "next_hop",
                       "agent_host")


def latest_flows(flows: DataFrame, k: int = 20) -> DataFrame:
    """The newest flow records with their key fields."""
    rows = flows.select(*LATEST_FLOW_COLUMNS)
    return top(rows, k, desc_last("ingestion_time"), *asc_first(*LATEST_FLOW_COLUMNS[1:]))


LATEST_FLOWS_SQL = """
SELECT ingestion_time, src_ip, dst_ip, src_port, dst_port, protocol_name, in_bytes, in_packets,
       tcp_flags, next_hop, agent_host
FROM netflow_v9
ORDER BY ingestion_time DESC NULLS LAST, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST,
         src_port ASC NULLS FIRST, dst_port ASC NULLS FIRST, protocol_name ASC NULLS FIRST,
         in_bytes ASC NULLS FIRST, in_packets ASC NULLS FIRST, tcp_flags ASC NULLS FIRST,
         next_hop ASC NULLS FIRST, agent_host ASC NULLS FIRST
LIMIT 20
"""


def _event_view(ocsf: DataFrame, *first) -> DataFrame:
    return ocsf.select(
        *first,
        F.col("src_endpoint.ip").alias("src_ip"), F.col("src_endpoint.port").alias("src_port"),
        F.col("dst_endpoint.ip").alias("dst_ip"), F.col("dst_endpoint.port").alias("dst_port"),
        F.col("connection_info.protocol_name").alias("protocol"),
        F.col("connection_info.direction").alias("direction"),
        F.col("traffic.bytes_in").alias("bytes_in"), F.col("traffic.packets_in").alias("packets_in"),
        F.col("metadata.product.vendor_name").alias("vendor"))


def latest_events(ocsf: DataFrame, k: int = 20) -> DataFrame:
    """The newest OCSF events in readable form."""
    rows = _event_view(ocsf, F.timestamp_millis("time").alias("event_time"), "activity_name",
                       "severity", "status")
    return top(rows, k, desc_last("event_time"), *asc_first(*rows.columns[1:]))


def largest_events(ocsf: DataFrame, k: int = 10) -> DataFrame:
    """The OCSF events that carried the most bytes."""
    rows = _event_view(ocsf, "time").select("time", "src_ip", "src_port", "dst_ip", "dst_port",
                                            "protocol", "direction", "bytes_in", "packets_in",
                                            "vendor")
    others = [c for c in rows.columns if c != "bytes_in"]
    return top(rows, k, desc_last("bytes_in"), *asc_first(*others))


def largest_flat_events(gold: DataFrame, k: int = 10) -> DataFrame:
    """The flat OCSF rows that carried the most bytes, without the raw record."""
    rows = gold.drop("raw_data")
    others = [c for c in rows.columns if c != "traffic__bytes_in"]
    return top(rows, k, desc_last("traffic__bytes_in"), *asc_first(*others))
