"""Report and detection jobs over the landing tables in ``tables_dir``.

Each returns a lazy DataFrame; nothing is collected to the driver. Reports that
look back from "now" take it as a parameter whose default is the end of the
telemetry window the jobs are normally run over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import (capacity, detect, exporters, flagged, health, intrusion, outages, patterns,
                                private_reports, rollup, sessions, silence, traffic, watched)
from flowlake.functions.addresses import PROFILES
from flowlake.operators.ocsf import VENDOR_NAME, to_ocsf
from flowlake.session import ensure_utc, run_dir
from flowlake.sources.tables import landing_tables, scan_table, spread

# Report time used by the look-back reports when none is given.
DEFAULT_NOW = "2026-04-20 00:00:00"


def flows_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow table as a lazy scan, in a UTC session."""
    ensure_utc(spark)
    return scan_table(spark, "netflow_v9", tables_dir)


def batch_events(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Nested OCSF events of the flow table as a backfill writes them (profile batch)."""
    return to_ocsf(flows_of(spark, tables_dir), profile="batch", now=now)


def stream_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested OCSF events as the flow stream maps them (profile stream).

    The stream mapping is stateless, so over a finished stream the events equal
    this batch projection (apart from the clock used for rows without a time).
    """
    return to_ocsf(flows_of(spark, tables_dir), profile="stream")


# -- ingestion checks -------------------------------------------------------

def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each landing table."""
    ensure_utc(spark)
    return health.row_counts(landing_tables(spark, tables_dir))


def freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest arrival time in each landing table."""
    ensure_utc(spark)
    return health.freshness(landing_tables(spark, tables_dir))


def ingestion_rate(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Flows per minute over the thirty minutes before ``now``."""
    return health.ingestion_rate(flows_of(spark, tables_dir), now)


def table_health(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Rows, time span and gigabytes of the flow table and its OCSF events."""
    flows = flows_of(spark, tables_dir)
    return health.table_health(flows, to_ocsf(flows, profile="batch", now=now))


def ocsf_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per OCSF label combination (one row for a sound mapping)."""
    return health.ocsf_consistency(batch_events(spark, tables_dir))


def top_talkers(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Ten source, destination and protocol groups with the most bytes in the last hour."""
    return traffic.top_talkers(flows_of(spark, tables_dir), now)


def private_network_reports(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Traffic and threat reports under the exact rule for private networks, in one table."""
    return private_reports.private_network_reports(flows_of(spark, tables_dir), now)


def syslog_by_severity(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Recent syslog messages per severity name and host."""
    ensure_utc(spark)
    return traffic.syslog_by_severity(scan_table(spark, "event_logs", tables_dir), now)


def traps_by_type(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Recent SNMP traps per trap name and agent, with the newest arrival."""
    ensure_utc(spark)
    return traffic.traps_by_type(scan_table(spark, "snmp_traps", tables_dir), now)


# -- traffic reports --------------------------------------------------------

def top_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten conversations that moved the most bytes."""
    return traffic.top_conversations(flows_of(spark, tables_dir))


def direction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows, bytes and packets per OCSF traffic direction."""
    return traffic.direction_totals(batch_events(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly flows, gigabytes, packets and distinct addresses."""
    return traffic.hourly_traffic(flows_of(spark, tables_dir))


def protocol_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per protocol name with its share of all flows."""
    return traffic.protocol_share(flows_of(spark, tables_dir))


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty sources sending the most data, with their fan-out."""
    return traffic.top_sources(flows_of(spark, tables_dir))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty destinations receiving the most data."""
    return traffic.top_destinations(flows_of(spark, tables_dir))


def top_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-five busiest destination ports and protocols, with service names."""
    return traffic.top_services(flows_of(spark, tables_dir))


def direction_by_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCSF events per direction and protocol with volume and endpoints."""
    return traffic.direction_by_protocol(stream_events(spark, tables_dir))


def latest_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest flow records with their key fields."""
    return traffic.latest_flows(flows_of(spark, tables_dir))


def latest_events(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Newest OCSF events in readable form."""
    return traffic.latest_events(batch_events(spark, tables_dir, now))


def largest_events(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """OCSF events that carried the most bytes."""
    return traffic.largest_events(batch_events(spark, tables_dir, now))


# -- detections -------------------------------------------------------------

def port_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources contacting many distinct destination ports, with a risk label."""
    return detect.port_scans(flows_of(spark, tables_dir))


def all_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the intrusion reports need of the flows of the main site and of its branches."""
    columns = ["src_ip", "dst_ip", "dst_port", "in_bytes", "ingestion_time"]
    return flows_of(spark, tables_dir).select(*columns).unionByName(
        scan_table(spark, "branch_flows", tables_dir).select(*columns))


def lateral_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internal hosts that reach many other internal hosts on remote-administration ports."""
    return intrusion.lateral_movement(all_flows(spark, tables_dir))


def beaconing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small flows from one source to one destination and port at regular intervals."""
    return intrusion.beaconing(all_flows(spark, tables_dir))


def site_and_branch_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flows of the main site and of its branches."""
    return flows_of(spark, tables_dir).unionByName(scan_table(spark, "branch_flows", tables_dir))


def flow_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 15_000) -> DataFrame:
    """Whole sessions from the records that routers export piecemeal."""
    return sessions.flow_sessions(site_and_branch_flows(spark, tables_dir), gap_ms)


def interface_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and average, 95th-percentile and peak rate of every router interface in each direction."""
    return capacity.interface_load(site_and_branch_flows(spark, tables_dir))


def intrusion_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every internal host within reach of the sources that lateral movement names."""
    return intrusion.intrusion_spread(site_and_branch_flows(spark, tables_dir), run_dir(spark, "intrusion-spread"))


def log_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patterns of all device log messages, with their spread, severity and bursts."""
    ensure_utc(spark)
    return patterns.log_patterns(scan_table(spark, "event_logs", tables_dir))


def logged_address_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic of every address that device logs name, within an hour of the times they name it."""
    return watched.logged_address_traffic(scan_table(spark, "event_logs", tables_dir), site_and_branch_flows(spark, tables_dir))


def telemetry_gaps(spark: SparkSession, tables_dir: str, factor: float = 20, min_seconds: float = 300) -> DataFrame:
    """Every period in which a device fell silent that normally sends flows, logs or traps."""
    arrivals = lambda rows, kind, device: rows.select(
        F.lit(kind).alias("kind"), F.col(device).alias("device"), F.col("ingestion_time").alias("at"))
    return silence.telemetry_gaps(
        arrivals(site_and_branch_flows(spark, tables_dir), "flows", "agent_host")
        .unionByName(arrivals(scan_table(spark, "event_logs", tables_dir), "logs", "source"))
        .unionByName(arrivals(scan_table(spark, "snmp_traps", tables_dir), "traps", "agent_address")), factor, min_seconds)


def link_outage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interface outage with its length and the device's error messages during it."""
    ensure_utc(spark)
    return outages.outage_report(scan_table(spark, "snmp_traps", tables_dir), scan_table(spark, "event_logs", tables_dir))


def exporter_flow_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow records that each exporter sent and that never arrived."""
    return exporters.exporter_flow_loss(spread(scan_table(spark, "flow_datagrams", tables_dir)))


def sampled_traffic_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exporter's hourly traffic, scaled up where its router samples packets."""
    ensure_utc(spark)
    return exporters.sampled_traffic(spread(scan_table(spark, "flow_datagrams", tables_dir)))


def flagged_ip_feed(spark: SparkSession, tables_dir: str, view: str = "flagged_ip_feed") -> DataFrame:
    """Publish every flagged address with its findings as the catalog view ``view``, and return it."""
    feed = flagged.flagged_addresses(site_and_branch_flows(spark, tables_dir))
    return flagged.publish(spark, feed, f"{run_dir(spark, 'flagged-ip-feed')}/feed", view)


def hourly_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the main site's flows, write five reports from the summary, add the branches' flows.

    Returns the hours, days and total of the stored summary. The reports lie
    beside it, in a folder each.
    """
    folder = run_dir(spark, "hourly-rollup")
    rollup.add_load(spark, f"{folder}/summary", "main site", flows_of(spark, tables_dir))
    for name, report in rollup.reports_of(rollup.summary(spark, f"{folder}/summary")).items():
        report.write.parquet(f"{folder}/reports/{name}")
    rollup.add_load(spark, f"{folder}/summary", "branches", scan_table(spark, "branch_flows", tables_dir))
    return rollup.periods(rollup.summary(spark, f"{folder}/summary"))


def exfiltration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internal-to-external conversations above ten million bytes."""
    return detect.exfiltration(flows_of(spark, tables_dir))


def dns_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DNS volume and mean flow size per source."""
    return detect.dns_anomalies(flows_of(spark, tables_dir))


def hourly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours above the all-hours mean by one or two sample deviations."""
    return detect.hourly_anomalies(flows_of(spark, tables_dir))


def suspicious_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External sources sending many inbound flows to internal hosts."""
    return detect.suspicious_inbound(stream_events(spark, tables_dir))


def top_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten sources with many ports or more than a hundred million bytes."""
    return detect.top_threats(flows_of(spark, tables_dir))


def large_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-five largest conversations above five million bytes."""
    return detect.large_conversations(flows_of(spark, tables_dir))


def security_posture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of whole-table security figures."""
    return detect.security_posture(flows_of(spark, tables_dir))


# -- expected results in DuckDB SQL for the reports over OCSF events ---------

def _private_sql(column: str, prefixes) -> str:
    return "(" + " OR ".join(f"starts_with({column}, '{p}')" for p in prefixes) + ")"


_BATCH = PROFILES["batch"]
_STREAM = PROFILES["stream"]


def _direction_names_sql(prefixes) -> str:
    return (f"CASE WHEN {_private_sql('src_ip', prefixes)} THEN 'Outbound' "
            f"WHEN {_private_sql('dst_ip', prefixes)} THEN 'Inbound' ELSE 'Unknown' END")


DIRECTION_TOTALS_SQL = f"""
SELECT {_direction_names_sql(_BATCH)} AS direction, COUNT(*) AS flow_count,
       CAST(SUM(in_bytes) AS BIGINT) AS total_bytes, CAST(SUM(in_packets) AS BIGINT) AS total_packets
FROM netflow_v9
GROUP BY 1
ORDER BY total_bytes DESC NULLS LAST, direction ASC NULLS FIRST
"""

DIRECTION_BY_PROTOCOL_SQL = f"""
SELECT {_direction_names_sql(_STREAM)} AS direction, lower(protocol_name) AS protocol,
       COUNT(*) AS flow_count, ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1073741824.0, 2) AS total_gb,
       CAST(SUM(in_packets) AS BIGINT) AS total_packets,
       COUNT(DISTINCT src_ip) AS unique_src_ips, COUNT(DISTINCT dst_ip) AS unique_dst_ips
FROM netflow_v9
GROUP BY 1, 2
ORDER BY total_gb DESC NULLS LAST, direction ASC NULLS FIRST, protocol ASC NULLS FIRST
"""

SUSPICIOUS_INBOUND_SQL = f"""
SELECT src_ip AS external_ip, COUNT(DISTINCT dst_ip) AS internal_targets,
       COUNT(DISTINCT dst_port) AS unique_ports_hit, COUNT(*) AS flow_count,
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1048576.0, 2) AS total_mb,
       CAST(SUM(in_packets) AS BIGINT) AS total_packets
FROM netflow_v9
WHERE {_direction_names_sql(_STREAM)} = 'Inbound'
GROUP BY src_ip
HAVING COUNT(*) > 50
ORDER BY flow_count DESC, external_ip ASC NULLS FIRST
LIMIT 20
"""

def _asc(columns) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in columns)


_EVENT_COLUMNS = f"""src_ip, src_port, dst_ip, dst_port, lower(protocol_name) AS protocol,
       {_direction_names_sql(_BATCH)} AS direction, in_bytes AS bytes_in, in_packets AS packets_in,
       '{VENDOR_NAME}' AS vendor"""

LATEST_EVENTS_SQL = f"""
SELECT date_trunc('millisecond', COALESCE(ingestion_time, TIMESTAMPTZ '2026-04-20 00:00:00+00'))
         AS event_time,
       'Traffic' AS activity_name, 'Informational' AS severity, 'Success' AS status,
       {_EVENT_COLUMNS}
FROM netflow_v9
ORDER BY event_time DESC NULLS LAST, {_asc(("activity_name", "severity", "status", "src_ip",
    "src_port", "dst_ip", "dst_port", "protocol", "direction", "bytes_in", "packets_in", "vendor"))}
LIMIT 20
"""

LARGEST_EVENTS_SQL = f"""
SELECT (epoch_us(COALESCE(ingestion_time, TIMESTAMPTZ '2026-04-20 00:00:00+00')) // 1000) AS time,
       {_EVENT_COLUMNS}
FROM netflow_v9
ORDER BY bytes_in DESC NULLS LAST, {_asc(("time", "src_ip", "src_port", "dst_ip", "dst_port",
    "protocol", "direction", "packets_in", "vendor"))}
LIMIT 10
"""
