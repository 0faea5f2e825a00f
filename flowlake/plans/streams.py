"""Stream jobs over the flow table in ``tables_dir``, run to completion.

Each job streams ``netflow_v9`` (read as an append-only file source) into sink
folders under a fresh run folder, drains what is available, and returns the
resulting sink table or its row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.session import ensure_utc, run_dir
from flowlake.sources.tables import table_path
from flowlake.streaming import alerts
from flowlake.streaming import flows as flow_streams
from flowlake.streaming.ingest import sink_counts


def _source(spark: SparkSession, tables_dir: str, table: str = "netflow_v9") -> str:
    """A flow table as a stream source path.

    A file stream source lists a folder; when the table is a single Parquet
    file, a glob matching just that file makes its folder the base path.
    """
    ensure_utc(spark)
    path = table_path(tables_dir, table)
    return path[:-1] + "[" + path[-1] + "]"


def stream_bronze_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the flow table into a bronze copy and return it."""
    folder = run_dir(spark, "stream-bronze")
    flow_streams.stream_bronze(spark, _source(spark, tables_dir), f"{folder}/netflow_stream",
                               f"{folder}/_checkpoints/netflow_stream").awaitTermination()
    return spark.read.parquet(f"{folder}/netflow_stream")


def stream_ocsf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the flow table through the OCSF mapping and return the events."""
    folder = run_dir(spark, "stream-ocsf")
    flow_streams.stream_ocsf(spark, _source(spark, tables_dir), f"{folder}/netflow_ocsf_stream",
                             f"{folder}/_checkpoints/netflow_ocsf_stream").awaitTermination()
    return spark.read.parquet(f"{folder}/netflow_ocsf_stream")


def ocsf_streaming_job(spark: SparkSession, tables_dir: str, mode: str = "triggered") -> DataFrame:
    """Run bronze copy then OCSF mapping (triggered, or continuous until drained)."""
    base = run_dir(spark, "ocsf-pipeline")
    queries = flow_streams.run_pipeline(spark, _source(spark, tables_dir), base, mode)
    if mode == "continuous":
        flow_streams.drain(queries)
    return sink_counts(spark, f"{base}/v1", ["netflow_stream", "netflow_ocsf_stream"])


def stream_dedup_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the flow table through watermark de-duplication."""
    folder = run_dir(spark, "stream-dedup")
    flow_streams.stream_dedup_flows(spark, _source(spark, tables_dir), f"{folder}/netflow_dedup",
                                    f"{folder}/_checkpoints/netflow_dedup").awaitTermination()
    return spark.read.parquet(f"{folder}/netflow_dedup")


def stream_flat_ocsf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the flow preset to flat OCSF rows."""
    folder = run_dir(spark, "stream-flat-ocsf")
    flow_streams.stream_flat_ocsf(spark, _source(spark, tables_dir), f"{folder}/network_activity",
                                  f"{folder}/_checkpoints/network_activity").awaitTermination()
    return spark.read.parquet(f"{folder}/network_activity")


# The *_SQL constants state each query's expected rows in DuckDB SQL over the
# landing tables; the tests compare the Spark results with them.

STREAM_BRONZE_COPY_SQL = "SELECT * FROM netflow_v9"

OCSF_STREAMING_JOB_SQL = """
SELECT 'netflow_stream' AS table_name, COUNT(*) AS row_count FROM netflow_v9
UNION ALL SELECT 'netflow_ocsf_stream', COUNT(*) FROM netflow_v9
"""


def stream_scan_alerts(spark: SparkSession, tables_dir: str, threshold: int = 20, lateness: str = "14 days") -> DataFrame:
    """Stream the flows of the main site and its branches and return the port-scan alerts that they raise."""
    folder = run_dir(spark, "scan-alerts")
    sources = [_source(spark, tables_dir, table) for table in ("netflow_v9", "branch_flows")]
    alerts.stream_scan_alerts(spark, sources, f"{folder}/alerts", f"{folder}/_checkpoints/alerts",
                              threshold, lateness).awaitTermination()
    return spark.read.schema(alerts.ALERTS).parquet(f"{folder}/alerts")


#: The sources and hours that must be alerted; the number of ports depends on when an alert is raised.
SCAN_ALERTS_SQL = """
SELECT src_ip, date_trunc('hour', ingestion_time) AS hour
FROM (SELECT src_ip, dst_port, ingestion_time FROM netflow_v9
      UNION ALL SELECT src_ip, dst_port, ingestion_time FROM branch_flows)
WHERE src_ip IS NOT NULL AND dst_port IS NOT NULL AND ingestion_time IS NOT NULL
GROUP BY ALL
HAVING COUNT(DISTINCT dst_port) > 20
"""
