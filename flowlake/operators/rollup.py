"""A stored hourly summary of flows, which takes new loads without reading old ones and answers reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import detect, traffic
from flowlake.sources.once import read_once, write_once

#: What rows of the summary stand for. It keeps addresses and ports, so distinct numbers stay exact over any period.
GRAIN = ("hour", "src_ip", "dst_ip", "dst_port", "protocol_name")
TABLE = "hourly_flows"


def summarize(flows: DataFrame) -> DataFrame:
    """Flows, bytes and packets for each hour, source, destination, port and protocol."""
    return flows.withColumn("hour", F.date_trunc("hour", "ingestion_time")).groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("flow_count"), F.sum("in_bytes").alias("bytes"), F.sum("in_packets").alias("packets"))


def add_load(spark: SparkSession, base: str, load: str, flows: DataFrame) -> bool:
    """Add the flows of one load to the summary below ``base``; a load that is there already changes nothing.

    Only the new flows are read. Late ones add to their own hour, as reports
    sum over all loads.
    """
    return write_once(spark, base, load, {TABLE: summarize(flows)})


def summary(spark: SparkSession, base: str) -> DataFrame:
    """The stored summary; an hour may have rows of several loads, which add up."""
    return read_once(spark, base, TABLE)


def periods(rows: DataFrame) -> DataFrame:
    """(grain, period, flow_count, sums and distinct numbers) for every hour, every day and all time."""
    nothing = F.lit(None).cast("timestamp")
    grains = F.array(*[F.struct(F.lit(grain).alias("grain"), period.alias("period")) for grain, period in (
        ("hour", F.col("hour")), ("day", F.date_trunc("day", "hour")), ("all", nothing))])
    return (rows.select(F.explode(grains).alias("of"), "*").groupBy("of.grain", "of.period").agg(
        F.sum("flow_count").alias("flow_count"), F.sum("bytes").alias("total_bytes"), F.sum("packets").alias("total_packets"),
        *[F.count_distinct(c).alias(f"unique_{c}s") for c in ("src_ip", "dst_ip", "dst_port")]))


def reports_of(rows: DataFrame) -> dict[str, DataFrame]:
    """The traffic reports and port scans, from the summary instead of the flows."""
    flows, size, packets = F.sum("flow_count").alias("flow_count"), F.sum("bytes").alias("bytes"), F.sum("packets").alias("total_packets")
    distinct = lambda column, name: F.count_distinct(column).alias(name)
    sources = rows.groupBy("src_ip").agg(flows, size, distinct("dst_ip", "unique_dst_ips"), distinct("dst_port", "unique_dst_ports"))
    hours = rows.groupBy(F.date_format("hour", "yyyy-MM-dd HH:00").alias("hour")).agg(
        flows, size, packets, distinct("src_ip", "unique_src_ips"), distinct("dst_ip", "unique_dst_ips"))
    return {
        "hourly_traffic": traffic.hourly_traffic_of(hours), "top_sources": traffic.top_sources_of(sources),
        "top_destinations": traffic.top_destinations_of(rows.groupBy("dst_ip").agg(flows, size, distinct("src_ip", "unique_sources"))),
        "top_services": traffic.top_services_of(rows.groupBy("dst_port", "protocol_name").agg(flows, size, packets)),
        "port_scans": detect.port_scans_of(sources)}


PERIODS_SQL = """
WITH flows AS (SELECT src_ip, dst_ip, dst_port, in_bytes, in_packets, ingestion_time FROM netflow_v9
               UNION ALL SELECT src_ip, dst_ip, dst_port, in_bytes, in_packets, ingestion_time FROM branch_flows),
of_periods AS (SELECT 'hour' AS grain, date_trunc('hour', ingestion_time) AS period, * FROM flows
               UNION ALL SELECT 'day', date_trunc('day', ingestion_time), * FROM flows
               UNION ALL SELECT 'all', NULL, * FROM flows)
SELECT grain, period, COUNT(*) AS flow_count, CAST(SUM(in_bytes) AS BIGINT) AS total_bytes,
       CAST(SUM(in_packets) AS BIGINT) AS total_packets, COUNT(DISTINCT src_ip) AS unique_src_ips,
       COUNT(DISTINCT dst_ip) AS unique_dst_ips, COUNT(DISTINCT dst_port) AS unique_dst_ports
FROM of_periods
GROUP BY grain, period
"""
