"""Batch ingest jobs: collector payloads, NetFlow v5 datagrams and syslog frames.

Each job parses its input once, writes the parsed form to a staging folder (so
three landing tables do not re-parse the same JSON, and a lost executor costs
a task rather than the lineage), then appends clean rows to the landing tables
and rejects to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake import schemas
from flowlake.operators import ingest
from flowlake.plans.reports import DEFAULT_NOW
from flowlake.session import ensure_utc, run_dir
from flowlake.sources import payloads as payload_source
from flowlake.sources import netflow_v5, sinks, syslog
from flowlake.sources.tables import scan_table, spread

LANDING_NAMES = {"netflow_v9": schemas.FLOW_NAMES, "event_logs": schemas.LOG_NAMES,
                 "snmp_traps": schemas.TRAP_NAMES}

QUARANTINE_COLUMNS = "payload_id bigint, metric_index int, target string, reason string, record string"


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spread(scan_table(spark, "metric_payloads", tables_dir))


def stage_metrics(payloads: DataFrame, staging: str) -> DataFrame:
    """Parse and route every body once and write (payload_id, malformed, metric_index, metric, body, error, target).

    Each landing table's metrics have a folder of their own, so that a table is
    made without reading the others' metrics.
    ``staging`` must be a new folder; an existing one is an error, never replaced.
    """
    rows = ingest.with_route(payload_source.unwrapped(payloads).where("malformed OR metric_index IS NOT NULL"))
    rows = rows.select("payload_id", "malformed", "metric_index", "metric", "body", "error", "target")
    rows.write.partitionBy("target").parquet(staging)
    return payloads.sparkSession.read.schema(rows.schema).parquet(staging)


def quarantine_rows(staged: DataFrame, typed: dict[str, DataFrame]) -> DataFrame:
    """Malformed payloads, non-object metrics and untypeable metrics, each with a reason."""
    parts = [
        staged.where("target IS NULL AND malformed").select(
            "payload_id", "metric_index", F.lit(None).cast("string").alias("target"),
            F.when(F.octet_length("body") >= payload_source.LARGEST_BODY, "body is too large to parse")
            .otherwise("body is not valid JSON").alias("reason"), F.col("body").alias("record")),
        staged.where("target IS NULL AND NOT malformed").where(~payload_source.is_object()).select(
            "payload_id", "metric_index", F.lit(None).cast("string").alias("target"),
            F.lit("metric is not an object").alias("reason"), F.to_json("metric").alias("record")),
    ]
    for target, rows in typed.items():
        parts.append(rows.where(F.col("error").isNotNull()).select(
            "payload_id", "metric_index", F.lit(target).alias("target"),
            F.col("error").alias("reason"), F.lit(None).cast("string").alias("record")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_payloads(payloads: DataFrame, targets: dict[str, str], quarantine: str, staging: str,
                    now=None, fmt: str = "parquet") -> DataFrame:
    """Append typed flows, logs and traps to ``targets``; quarantine the rest.

    Returns per landing table the metrics received, rows sent and errors. A
    table that can't be written has sent none, and the others are still
    written; a quarantine that can't be written is an error after that.
    """
    staged = stage_metrics(payloads, staging)
    routed = ingest.route_metrics(staged.where(~F.col("malformed")))
    typed = {t: ingest.typed_rows(routed, t, now) for t in ingest.ROUTES.values()}
    outputs = {t: ingest.landing_rows(rows, LANDING_NAMES[t]) for t, rows in typed.items()}
    failures = sinks.write_routed(outputs, targets, fmt)
    sinks.raise_failures(sinks.write_routed(
        {"quarantine": quarantine_rows(staged, typed)}, {"quarantine": quarantine}, fmt))
    counts = None
    for target, rows in typed.items():
        part = rows.agg(F.count(F.lit(1)).alias("received"),
                        F.count_if(F.col("error").isNull() & F.lit(failures[target] is None)).alias("sent"))
        part = part.select(F.lit(target).alias("table_name"), "received", "sent",
                           (F.col("received") - F.col("sent")).alias("errors"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def payload_ingest_job(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Ingest every landed payload into new landing tables and report the counts."""
    folder = run_dir(spark, "payload-ingest")
    targets = {t: f"{folder}/{t}" for t in ingest.ROUTES.values()}
    return ingest_payloads(_payloads(spark, tables_dir), targets, f"{folder}/quarantine",
                           f"{folder}/staging", now)


def unwrap_metric_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per metric of every landed payload."""
    return payload_source.unwrap_batches(_payloads(spark, tables_dir))


def split_malformed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write payloads whose body is not JSON to a quarantine table and return them."""
    folder = run_dir(spark, "malformed-payloads")
    _, bad = payload_source.split_malformed(_payloads(spark, tables_dir))
    bad.select(*payload_source.PAYLOAD_COLUMNS).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def route_metric_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics routed to their landing table by telemetry type."""
    metrics = payload_source.metrics_of(_payloads(spark, tables_dir))
    return ingest.route_metrics(metrics).select("payload_id", "metric_index", "kind", "target")


# Global tags the collector adds to every metric, and its host name.
COLLECTOR_TAGS = {"collector": "flowlake", "environment": "production"}
COLLECTOR_HOST = "flowlake-collector"


def tag_metrics(spark: SparkSession, tables_dir: str, global_tags=None, host=COLLECTOR_HOST,
                now=DEFAULT_NOW) -> DataFrame:
    """Metrics with the collector's global tags, host and ingestion-time text."""
    metrics = payload_source.metrics_of(_payloads(spark, tables_dir))
    tags = COLLECTOR_TAGS if global_tags is None else global_tags
    return ingest.tag_metrics(metrics, tags, host, now)


def _typed_job(spark: SparkSession, tables_dir: str, target: str, now) -> DataFrame:
    routed = ingest.route_metrics(payload_source.metrics_of(_payloads(spark, tables_dir)))
    rows = ingest.typed_rows(routed, target, now)
    return rows.where(F.col("error").isNull()).drop("error")


def flows_from_payloads(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Netflow metrics typed as flow rows."""
    return _typed_job(spark, tables_dir, "netflow_v9", now)


def logs_from_payloads(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Syslog metrics typed as log rows."""
    return _typed_job(spark, tables_dir, "event_logs", now)


def traps_from_payloads(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """SNMP trap metrics typed as trap rows."""
    return _typed_job(spark, tables_dir, "snmp_traps", now)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload: metrics received, rows sent and errors."""
    return ingest.ingest_counts(_payloads(spark, tables_dir))


def archive_metrics(spark: SparkSession, tables_dir: str, k: int = 100_000) -> DataFrame:
    """Archive every metric of every valid payload as JSON lines, at most ``k`` per file."""
    folder = run_dir(spark, "metric-archive")
    metrics = payload_source.metrics_of(_payloads(spark, tables_dir)).select(
        "payload_id", "metric_index", F.to_json("metric").alias("metric"))
    staged = f"{folder}/metrics"
    metrics.write.parquet(staged)
    archived = spark.read.parquet(staged)
    sinks.archive_metrics(archived, f"{folder}/archive", k)
    return archived




# -- NetFlow v5 datagrams and syslog frames ----------------------------------

# Collector name written to the ``host`` column of decoded flows and parsed logs.
COLLECTOR_NAME = "flowlake-collector"


def decode_netflow_v5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per record of every valid NetFlow v5 datagram."""
    ensure_utc(spark)
    return netflow_v5.decode_netflow_v5(spread(scan_table(spark, "flow_datagrams", tables_dir)))


def ingest_datagrams(datagrams: DataFrame, flows_target: str, quarantine: str, now=None,
                     collector: str = COLLECTOR_NAME, fmt: str = "parquet") -> None:
    """Append one flow row per valid record; quarantine invalid datagrams with a reason."""
    flows = netflow_v5.datagram_flows(netflow_v5.decode_netflow_v5(datagrams), now, collector)
    sinks.raise_failures(sinks.write_routed(
        {"flows": flows, "quarantine": netflow_v5.rejected_datagrams(datagrams)},
        {"flows": flows_target, "quarantine": quarantine}, fmt))


def datagram_ingest_job(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Decode every captured datagram into a new flow table and return the rows appended."""
    ensure_utc(spark)
    folder = run_dir(spark, "datagram-ingest")
    ingest_datagrams(spread(scan_table(spark, "flow_datagrams", tables_dir)), f"{folder}/netflow_v9",
                     f"{folder}/quarantine", now)
    return spark.read.parquet(f"{folder}/netflow_v9")


def parse_syslog_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields of every syslog frame, with a parsed flag."""
    ensure_utc(spark)
    frames = spread(scan_table(spark, "syslog_frames", tables_dir))
    return syslog.parse_syslog(frames).select("frame_id", "parsed", *syslog.PARSED_COLUMNS)


def ingest_frames(frames: DataFrame, logs_target: str, quarantine: str, now=None,
                  collector: str = COLLECTOR_NAME, fmt: str = "parquet") -> None:
    """Append one log row per parsed frame; quarantine the rest with their text."""
    parsed_frames = syslog.parse_syslog(frames)
    rejects = parsed_frames.where(~F.col("parsed")).select(
        "frame_id", "peer", "received_at", "frame",
        F.lit("not an RFC 5424 version 1 frame").alias("reason"))
    sinks.raise_failures(sinks.write_routed(
        {"logs": syslog.syslog_logs(parsed_frames, now, collector), "quarantine": rejects},
        {"logs": logs_target, "quarantine": quarantine}, fmt))


def syslog_ingest_job(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Parse every received frame into a new log table and return the rows appended."""
    ensure_utc(spark)
    folder = run_dir(spark, "syslog-ingest")
    ingest_frames(spread(scan_table(spark, "syslog_frames", tables_dir)), f"{folder}/event_logs",
                  f"{folder}/quarantine", now)
    return spark.read.parquet(f"{folder}/event_logs")


# The *_SQL constants state each query's expected rows in DuckDB SQL over the
# landing tables; the tests compare the Spark results with them.

SPLIT_MALFORMED_PAYLOADS_SQL = """
SELECT payload_id, received_at, body FROM metric_payloads WHERE NOT json_valid(body)
"""


def _v5_field(offset: int, width: int, record: bool = True) -> str:
    start = f"49 + 96 * record_index + {2 * offset}" if record else str(2 * offset + 1)
    return f"CAST(CAST('0x' || substring(h, {start}, {2 * width}) AS UBIGINT) AS BIGINT)"


def _v5_ip(offset: int) -> str:
    return " || '.' || ".join(f"CAST({_v5_field(offset + i, 1)} AS VARCHAR)" for i in range(4))


_V5_RECORDS = f"""
WITH d AS (
  SELECT datagram_id, exporter, hex(packet) AS h, octet_length(packet) AS len FROM flow_datagrams
), hd AS (
  SELECT *, {_v5_field(0, 2, False)} AS version, {_v5_field(2, 2, False)} AS cnt,
         {_v5_field(4, 4, False)} AS uptime, {_v5_field(8, 4, False)} AS secs,
         {_v5_field(12, 4, False)} AS nsecs
  FROM d WHERE len >= 24
), v AS (
  SELECT *, unnest(range(cnt)) AS record_index
  FROM hd WHERE version = 5 AND cnt BETWEEN 1 AND 30 AND len = 24 + 48 * cnt
), r AS (
  SELECT datagram_id, CAST(record_index AS INTEGER) AS record_index, exporter,
         {_v5_ip(0)} AS src_ip, {_v5_ip(4)} AS dst_ip, {_v5_ip(8)} AS next_hop,
         CAST({_v5_field(12, 2)} AS INTEGER) AS input_snmp, CAST({_v5_field(14, 2)} AS INTEGER) AS output_snmp,
         {_v5_field(16, 4)} AS in_packets, {_v5_field(20, 4)} AS in_bytes,
         secs * 1000 + nsecs // 1000000 AS export_ms, uptime,
         {_v5_field(24, 4)} AS first_up, {_v5_field(28, 4)} AS last_up,
         CAST({_v5_field(32, 2)} AS INTEGER) AS src_port, CAST({_v5_field(34, 2)} AS INTEGER) AS dst_port,
         CAST({_v5_field(37, 1)} AS INTEGER) AS tcp_flags, CAST({_v5_field(38, 1)} AS INTEGER) AS protocol,
         CAST({_v5_field(39, 1)} AS INTEGER) AS tos, CAST({_v5_field(40, 2)} AS INTEGER) AS src_as,
         CAST({_v5_field(42, 2)} AS INTEGER) AS dst_as, CAST({_v5_field(44, 1)} AS INTEGER) AS src_mask,
         CAST({_v5_field(45, 1)} AS INTEGER) AS dst_mask
  FROM v
), t AS (
  SELECT *, export_ms - (((uptime - first_up) % 4294967296) + 4294967296) % 4294967296 AS flow_start_ms,
         export_ms - (((uptime - last_up) % 4294967296) + 4294967296) % 4294967296 AS flow_end_ms
  FROM r
)"""

DECODE_NETFLOW_V5_SQL = _V5_RECORDS + """
SELECT datagram_id, record_index, exporter, src_ip, dst_ip, next_hop, input_snmp, output_snmp,
       in_packets, in_bytes, flow_start_ms, flow_end_ms, src_port, dst_port, tcp_flags, protocol, tos,
       src_as, dst_as, src_mask, dst_mask
FROM t
"""

DATAGRAM_INGEST_JOB_SQL = _V5_RECORDS + f"""
SELECT src_ip, dst_ip, src_port, dst_port, protocol,
       CASE protocol WHEN 6 THEN 'tcp' WHEN 17 THEN 'udp' WHEN 1 THEN 'icmp' END AS protocol_name,
       in_bytes, in_packets,
       (((flow_end_ms - flow_start_ms) % 4294967296) + 4294967296) % 4294967296 AS flow_duration_ms,
       src_as, dst_as, input_snmp, output_snmp, next_hop, tcp_flags, tos, exporter AS agent_host,
       flow_start_ms, flow_end_ms, TIMESTAMPTZ '{DEFAULT_NOW}+00' AS ingestion_time,
       '{COLLECTOR_NAME}' AS host
FROM t
"""


_METRICS_SQL = """
WITH p AS (
  SELECT payload_id, CAST(body AS JSON) AS doc FROM metric_payloads WHERE json_valid(body)
), a AS (
  SELECT payload_id,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.metrics') = 'ARRAY'
                THEN json_extract(doc, '$.metrics')
              WHEN json_type(doc) = 'ARRAY' THEN doc
              WHEN json_type(doc) = 'OBJECT' THEN CAST('[' || CAST(doc AS VARCHAR) || ']' AS JSON)
         END AS arr
  FROM p
), m AS (
  SELECT payload_id, CAST(i AS INTEGER) AS metric_index, json_extract(arr, '$[' || i || ']') AS metric
  FROM (SELECT payload_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM a WHERE arr IS NOT NULL)
)"""

ROUTE_METRIC_KINDS_SQL = _METRICS_SQL + """
SELECT payload_id, metric_index, kind,
       CASE kind WHEN 'netflow' THEN 'netflow_v9' WHEN 'syslog' THEN 'event_logs'
                 WHEN 'snmp_trap' THEN 'snmp_traps' END AS target
FROM (SELECT *, json_extract_string(metric, '$.tags.telemetry_type') AS kind
      FROM m WHERE json_type(metric) = 'OBJECT')
WHERE kind IN ('netflow', 'syslog', 'snmp_trap')
"""
