"""Whole sessions from the flow records that routers export piecemeal for one connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONNECTION = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol", "agent_host")
#: Sessions are first put together within stretches of this length, then across them.
STRETCH_MS = 3_600_000


def _joined(parts: DataFrame, by: list[str], gap_ms: int) -> DataFrame:
    """Parts (start, end and sums) that follow each other within ``gap_ms``, joined within each group of ``by``."""
    order = Window.partitionBy(*by).orderBy("session_start_ms", "session_end_ms")
    latest = F.max("session_end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.when(F.col("session_start_ms") <= latest + gap_ms, 0).otherwise(1)
    return (parts.withColumn("begins", breaks).withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "number").agg(
                F.min("session_start_ms").alias("session_start_ms"), F.max("session_end_ms").alias("session_end_ms"),
                *[F.sum(c).alias(c) for c in ("records", "total_bytes", "total_packets")]).drop("number"))


def flow_sessions(flows: DataFrame, gap_ms: int = 15_000) -> DataFrame:
    """One row per session: its connection, first start, last end, records, bytes and packets.

    A flow goes on with a session of its connection if it starts at most
    ``gap_ms`` after the latest end so far. Copies of a record that differ only
    in their arrival time count once. Flows without a start or end, or that end
    before they start, are left out; NULL addresses and ports are values of
    their own.

    The pieces of an hour are joined first, then the hours of a connection. So
    a connection that holds a large part of all flows is shared out by hours,
    and one shuffle serves both the removal of copies and the first join.
    """
    whole = flows.where("flow_start_ms <= flow_end_ms").withColumn("stretch", F.floor(F.col("flow_start_ms") / STRETCH_MS))
    by = [*CONNECTION, "stretch"]
    once = whole.repartition(*by).groupBy(*[c for c in whole.columns if c != "ingestion_time"]).agg(F.lit(1).alias("records"))
    parts = once.select(*by, F.col("flow_start_ms").alias("session_start_ms"), F.col("flow_end_ms").alias("session_end_ms"),
                        "records", F.col("in_bytes").alias("total_bytes"), F.col("in_packets").alias("total_packets"))
    return _joined(_joined(parts, by, gap_ms).drop("stretch"), list(CONNECTION), gap_ms).select(
        *CONNECTION, "session_start_ms", "session_end_ms", "records", "total_bytes", "total_packets")


FLOW_SESSIONS_SQL = """
WITH flows AS (SELECT DISTINCT * EXCLUDE (ingestion_time)
               FROM (SELECT * FROM netflow_v9 UNION ALL BY NAME SELECT * FROM branch_flows)
               WHERE flow_start_ms <= flow_end_ms),
marked AS (SELECT *, CASE WHEN flow_start_ms <= 15000 + MAX(flow_end_ms) OVER (
             PARTITION BY src_ip, dst_ip, src_port, dst_port, protocol, agent_host ORDER BY flow_start_ms, flow_end_ms
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS begins FROM flows),
numbered AS (SELECT *, SUM(begins) OVER (
               PARTITION BY src_ip, dst_ip, src_port, dst_port, protocol, agent_host ORDER BY flow_start_ms, flow_end_ms
               ROWS UNBOUNDED PRECEDING) AS number FROM marked)
SELECT src_ip, dst_ip, src_port, dst_port, protocol, agent_host, MIN(flow_start_ms) AS session_start_ms,
       MAX(flow_end_ms) AS session_end_ms, COUNT(*) AS records, CAST(SUM(in_bytes) AS BIGINT) AS total_bytes,
       CAST(SUM(in_packets) AS BIGINT) AS total_packets
FROM numbered
GROUP BY src_ip, dst_ip, src_port, dst_port, protocol, agent_host, number
"""
