"""Ingestion and quality checks over the landing and OCSF tables.

Each check is a handful of global aggregates; the per-table results are one row
each and are stacked with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions import gb
from flowlake.operators.common import since


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats and NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return _stack(parts)


def freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Latest arrival time of each named table; NULL when it has none."""
    parts = [df.agg(F.max("ingestion_time").alias("latest_record"))
             .select(F.lit(name).alias("table_name"), "latest_record")
             for name, df in tables.items()]
    return _stack(parts)


def ingestion_rate(flows: DataFrame, now=None) -> DataFrame:
    """Flows arriving per minute over the last thirty minutes, in time order."""
    return (flows.where(since("ingestion_time", now, "30 MINUTES"))
            .groupBy(F.date_trunc("minute", "ingestion_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"))
            .orderBy("minute"))


def reconcile_counts(flows: DataFrame, ocsf: DataFrame) -> DataFrame:
    """Source and target row counts after a backfill."""
    return row_counts({"netflow_v9 (source)": flows, "netflow_ocsf (target)": ocsf})


def table_health(flows: DataFrame, ocsf: DataFrame, ocsf_name: str = "netflow_ocsf_stream") -> DataFrame:
    """Rows, time span and gigabytes of the raw flow table and the OCSF events."""
    raw = flows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("ingestion_time").alias("earliest_record"),
        F.max("ingestion_time").alias("latest_record"),
        gb(F.sum("in_bytes")).alias("total_gb"),
    ).select(F.lit("netflow_v9").alias("table_name"), "*")
    events = ocsf.select("time", F.col("traffic.bytes_in").alias("bytes_in")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.timestamp_millis(F.min("time")).alias("earliest_record"),
        F.timestamp_millis(F.max("time")).alias("latest_record"),
        gb(F.sum("bytes_in")).alias("total_gb"),
    ).select(F.lit(ocsf_name).alias("table_name"), "*")
    return raw.unionByName(events)


def ocsf_consistency(ocsf: DataFrame) -> DataFrame:
    """Events per combination of OCSF labels; a sound mapping gives one row."""
    keys = ["activity_name", "category_name", "class_name", "severity", "status"]
    return (ocsf.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), *keys))


def mapping_parity(ocsf: DataFrame, silver: DataFrame) -> DataFrame:
    """Row count, bytes and distinct sources of the nested and preset mappings."""
    nested = (ocsf.select(F.col("traffic.bytes_in").alias("bytes_in"), F.col("src_endpoint.ip").alias("src"))
              .agg(F.count(F.lit(1)).alias("row_count"),
                   F.sum("bytes_in").alias("total_bytes"),
                   F.count_distinct("src").alias("unique_sources")))
    preset = silver.agg(F.count(F.lit(1)).alias("row_count"),
                        F.sum("in_bytes").alias("total_bytes"),
                        F.count_distinct("src_ip").alias("unique_sources"))
    return (nested.select(F.lit("nested").alias("approach"), "*")
            .unionByName(preset.select(F.lit("preset").alias("approach"), "*")))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The *_SQL constants state each query's expected rows in DuckDB SQL over the
# landing tables; the tests compare the Spark results with them.
ROW_COUNTS_SQL = """
SELECT 'netflow_v9' AS table_name, COUNT(*) AS row_count FROM netflow_v9
UNION ALL SELECT 'event_logs', COUNT(*) FROM event_logs
UNION ALL SELECT 'snmp_traps', COUNT(*) FROM snmp_traps
"""

FRESHNESS_SQL = """
SELECT 'netflow_v9' AS table_name, MAX(ingestion_time) AS latest_record FROM netflow_v9
UNION ALL SELECT 'event_logs', MAX(ingestion_time) FROM event_logs
UNION ALL SELECT 'snmp_traps', MAX(ingestion_time) FROM snmp_traps
"""

INGESTION_RATE_SQL = """
SELECT date_trunc('minute', ingestion_time) AS minute, COUNT(*) AS records
FROM netflow_v9
WHERE ingestion_time > TIMESTAMPTZ '2026-04-20 00:00:00+00' - INTERVAL 30 MINUTE
GROUP BY 1
ORDER BY 1
"""

RECONCILE_COUNTS_SQL = """
SELECT 'netflow_v9 (source)' AS table_name, COUNT(*) AS row_count FROM netflow_v9
UNION ALL SELECT 'netflow_ocsf (target)', COUNT(*) FROM netflow_v9
"""

TABLE_HEALTH_SQL = """
SELECT 'netflow_v9' AS table_name, COUNT(*) AS total_rows,
       MIN(ingestion_time) AS earliest_record, MAX(ingestion_time) AS latest_record,
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1073741824.0, 2) AS total_gb
FROM netflow_v9
UNION ALL
SELECT 'netflow_ocsf_stream', COUNT(*),
       date_trunc('millisecond', MIN(COALESCE(ingestion_time, TIMESTAMPTZ '2026-04-20 00:00:00+00'))),
       date_trunc('millisecond', MAX(COALESCE(ingestion_time, TIMESTAMPTZ '2026-04-20 00:00:00+00'))),
       ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1073741824.0, 2)
FROM netflow_v9
"""

OCSF_CONSISTENCY_SQL = """
SELECT 'Traffic' AS activity_name, 'Network Activity' AS category_name,
       'Network Activity' AS class_name, 'Informational' AS severity, 'Success' AS status,
       COUNT(*) AS cnt
FROM netflow_v9
"""

MAPPING_PARITY_SQL = """
SELECT 'nested' AS approach, COUNT(*) AS row_count, CAST(SUM(in_bytes) AS BIGINT) AS total_bytes,
       COUNT(DISTINCT src_ip) AS unique_sources FROM netflow_v9
UNION ALL
SELECT 'preset', COUNT(*), CAST(SUM(in_bytes) AS BIGINT), COUNT(DISTINCT src_ip) FROM netflow_v9
"""
