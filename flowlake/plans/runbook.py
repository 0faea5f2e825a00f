"""The daily runbook and its forecast, digest and triage jobs over ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import approx, forecast, triage
from flowlake.plans.reports import flows_of


def forecast_traffic(spark: SparkSession, tables_dir: str, hours: int = 12, width: float = 0.95) -> DataFrame:
    """Hourly flow count and gigabyte forecasts for the next hours."""
    return forecast.forecast_traffic(flows_of(spark, tables_dir), hours, width)


def forecast_by_protocol(spark: SparkSession, tables_dir: str, hours: int = 12,
                         width: float = 0.90) -> DataFrame:
    """Hourly flow count forecasts per protocol name."""
    return forecast.forecast_by_protocol(flows_of(spark, tables_dir), hours, width)


def threat_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top threats as text lines and a shift-handoff prompt."""
    return triage.threat_digest(flows_of(spark, tables_dir))


def posture_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security posture lines and an executive-summary prompt."""
    return triage.posture_digest(flows_of(spark, tables_dir))


def classify_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large conversations described and given a risk class."""
    return triage.classify_conversations(flows_of(spark, tables_dir))


def approx_port_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port-scanning sources from sketch-estimated distinct ports."""
    return approx.approx_port_scans(flows_of(spark, tables_dir))


def approx_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trend with sketch-estimated distinct addresses."""
    return approx.approx_hourly_traffic(flows_of(spark, tables_dir))


# The *_SQL constants state each query's expected rows in DuckDB SQL over the
# landing tables; the tests compare the Spark results with them.
CLASSIFY_CONVERSATIONS_SQL = """
WITH g AS (
  SELECT src_ip, dst_ip, dst_port, protocol_name, COUNT(*) AS flow_count, SUM(in_bytes) AS bytes,
         ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1048576.0, 2) AS total_mb,
         CASE WHEN starts_with(src_ip, '10.') OR starts_with(src_ip, '192.168.') THEN 'Internal'
              ELSE 'External' END AS src_type,
         CASE WHEN starts_with(dst_ip, '10.') OR starts_with(dst_ip, '192.168.') THEN 'Internal'
              ELSE 'External' END AS dst_type
  FROM netflow_v9 GROUP BY src_ip, dst_ip, dst_port, protocol_name HAVING SUM(in_bytes) > 5000000
  ORDER BY total_mb DESC NULLS LAST, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST,
           dst_port ASC NULLS FIRST, protocol_name ASC NULLS FIRST
  LIMIT 25
)
SELECT src_ip, dst_ip, dst_port, protocol_name, flow_count, total_mb, src_type, dst_type,
       src_type || ' IP ' || src_ip || ' sent ' || CAST(CAST(total_mb AS DECIMAL(38, 2)) AS VARCHAR)
         || ' MB to ' || dst_type || ' IP ' || dst_ip || ' on port ' || CAST(dst_port AS VARCHAR) || '/'
         || protocol_name || ' across ' || CAST(flow_count AS VARCHAR) || ' flows' AS description,
       CASE WHEN dst_port IN (53, 853, 5353) THEN 'DNS Anomaly'
            WHEN src_type = 'Internal' AND dst_type = 'External' AND bytes > 10000000
              THEN 'Potential Data Exfiltration'
            WHEN src_type = 'Internal' AND dst_type = 'External' AND flow_count > 50
              AND dst_port NOT IN (443, 80, 53, 22, 853, 5353, 123, 137, 138, 0)
              THEN 'Possible C2 Communication'
            WHEN bytes > 10000000 THEN 'High Volume - Investigate'
            ELSE 'Normal Traffic' END AS risk_class
FROM g
ORDER BY total_mb DESC NULLS LAST, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST,
         dst_port ASC NULLS FIRST, protocol_name ASC NULLS FIRST
"""


def _write_reports(spark: SparkSession, folder: str, outputs: dict[str, DataFrame],
                   parallelism: int = 4) -> DataFrame:
    """Write each report under ``folder`` and return (report, row_count, path) rows.

    The reports are independent, so up to ``parallelism`` of them are submitted
    at once from driver threads; their small final stages then overlap instead
    of leaving executors idle between jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, df = item
        path = f"{folder}/{name}"
        df.write.parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = list(pool.map(write, outputs.items()))
    index = None
    for name, path in written:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count", F.lit(path).alias("path"))
        index = part if index is None else index.unionByName(part)
    return index


def ingestion_validation_job(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Row counts, freshness, top talkers, syslog by severity, traps by type and ingestion rate.

    Each check is written as its own small table under a run folder; the
    result lists them with their row counts.
    """
    from flowlake.plans import reports
    from flowlake.session import run_dir

    now = reports.DEFAULT_NOW if now is None else now
    checks = {
        "row_counts": reports.row_counts(spark, tables_dir),
        "freshness": reports.freshness(spark, tables_dir),
        "top_talkers": reports.top_talkers(spark, tables_dir, now),
        "syslog_by_severity": reports.syslog_by_severity(spark, tables_dir, now),
        "traps_by_type": reports.traps_by_type(spark, tables_dir, now),
        "ingestion_rate": reports.ingestion_rate(spark, tables_dir, now),
    }
    return _write_reports(spark, run_dir(spark, "ingestion-validation"), checks)


def daily_runbook(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """The daily NOC/SOC runbook: reports, detections, forecasts, digests and summaries.

    The per-source, per-conversation and hourly profiles are built once and
    written first; the ten reports that rank them read those small tables
    instead of rescanning the flows. The other reports scan the flow table, each pruned to
    the columns it needs. Model-written summaries are produced only when a
    ``model`` (see :func:`flowlake.operators.triage.generate_text`) is given.
    """
    from flowlake.operators import detect, profiles, traffic
    from flowlake.plans import reports
    from flowlake.session import run_dir

    from concurrent.futures import ThreadPoolExecutor

    folder = run_dir(spark, "daily-runbook")
    flows = flows_of(spark, tables_dir)
    built = {"sources": profiles.source_profile(flows), "conversations": profiles.conversation_profile(flows),
             "hours": profiles.hourly_profile(flows)}
    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(lambda item: item[1].write.parquet(f"{folder}/_profiles/{item[0]}"), built.items()))
    sources = spark.read.parquet(f"{folder}/_profiles/sources")
    conversations = spark.read.parquet(f"{folder}/_profiles/conversations")
    hours = spark.read.parquet(f"{folder}/_profiles/hours")
    outputs = {
        "table_health": reports.table_health(spark, tables_dir),
        "latest_flows": reports.latest_flows(spark, tables_dir),
        "latest_events": reports.latest_events(spark, tables_dir),
        "ocsf_consistency": reports.ocsf_consistency(spark, tables_dir),
        "hourly_traffic": traffic.hourly_traffic_of(hours),
        "protocol_share": reports.protocol_share(spark, tables_dir),
        "top_sources": traffic.top_sources_of(sources),
        "top_destinations": reports.top_destinations(spark, tables_dir),
        "top_services": reports.top_services(spark, tables_dir),
        "top_conversations": traffic.top_conversations_of(conversations),
        "direction_by_protocol": reports.direction_by_protocol(spark, tables_dir),
        "port_scans": detect.port_scans_of(sources),
        "exfiltration": detect.exfiltration_of(conversations),
        "dns_anomalies": reports.dns_anomalies(spark, tables_dir),
        "hourly_anomalies": detect.hourly_anomalies_of(hours),
        "suspicious_inbound": reports.suspicious_inbound(spark, tables_dir),
        "top_threats": detect.top_threats_of(sources),
        "large_conversations": detect.large_conversations(flows, conversations=conversations),
        "security_posture": detect.security_posture(flows, sources=sources),
        "forecast_traffic": forecast.forecast_traffic(flows),
        "forecast_by_protocol": forecast.forecast_by_protocol(flows),
        "threat_digest": triage.threat_digest(flows, sources=sources),
        "posture_digest": triage.posture_digest(flows, sources=sources),
        "classify_conversations": triage.classify_conversations(flows, conversations=conversations),
    }
    if model is not None:
        outputs["threat_narrative"] = triage.generate_text(
            outputs["threat_digest"], "prompt", model, "soc_threat_narrative", temperature=0.3)
        outputs["posture_summary"] = triage.generate_text(
            outputs["posture_digest"], "prompt", model, "security_posture_summary", temperature=0.2)
    return _write_reports(spark, folder, outputs, parallelism=6)


_THREATS_SQL = """
SELECT src_ip, COUNT(DISTINCT dst_port) AS unique_ports, COUNT(DISTINCT dst_ip) AS unique_targets,
       COUNT(*) AS flows, ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1048576.0, 1) AS total_mb,
       CASE WHEN starts_with(src_ip, '10.') OR starts_with(src_ip, '192.168.') THEN 'Internal'
            ELSE 'External' END AS ip_type
FROM netflow_v9
GROUP BY src_ip
HAVING COUNT(DISTINCT dst_port) > 50 OR SUM(in_bytes) > 100000000
ORDER BY unique_ports DESC, src_ip ASC NULLS FIRST
LIMIT 10
"""


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


THREAT_DIGEST_SQL = f"""
WITH t AS ({_THREATS_SQL}), lines AS (
  SELECT row_number() OVER (ORDER BY unique_ports DESC, src_ip ASC NULLS FIRST) AS rank,
         'IP: ' || src_ip || ' (' || ip_type || ') - ' || CAST(unique_ports AS VARCHAR) || ' unique ports, '
           || CAST(unique_targets AS VARCHAR) || ' targets, '
           || CAST(CAST(total_mb AS DECIMAL(38, 1)) AS VARCHAR) || ' MB transferred, '
           || CAST(flows AS VARCHAR) || ' flows' AS line
  FROM t
), f AS (
  SELECT COALESCE(string_agg(line, chr(10) ORDER BY rank), '') AS findings FROM lines WHERE line IS NOT NULL
)
SELECT findings, {_sql_text(triage.THREAT_INSTRUCTION)} || chr(10) || chr(10) || 'FINDINGS:' || chr(10) || findings
       AS prompt
FROM f
"""


def _instant_sql(c: str) -> str:
    text = f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
    return f"regexp_replace(regexp_replace({text}, '0+$', ''), '\\.$', '')"


POSTURE_DIGEST_SQL = f"""
WITH per_source AS (
  SELECT src_ip, COUNT(DISTINCT dst_port) AS ports,
         COUNT(*) FILTER (WHERE dst_port IN (53, 853, 5353)) AS dns
  FROM netflow_v9 GROUP BY src_ip
), p AS (
  SELECT COUNT(*) AS total_flows,
         ROUND(CAST(SUM(in_bytes) AS DOUBLE) / 1073741824.0, 2) AS total_gb,
         COUNT(DISTINCT src_ip) AS unique_src_ips, COUNT(DISTINCT dst_ip) AS unique_dst_ips,
         COUNT(DISTINCT dst_port) AS unique_ports,
         COUNT(*) FILTER (WHERE dst_port IN (53, 853, 5353)) AS dns_flows,
         COUNT(*) FILTER (WHERE dst_port = 443) AS https_flows,
         MIN(ingestion_time) AS first_seen, MAX(ingestion_time) AS last_seen,
         (SELECT COUNT(*) FROM per_source WHERE ports > 50) AS scan_candidates,
         (SELECT COUNT(*) FROM per_source WHERE dns > 1000) AS dns_heavy_hitters
  FROM netflow_v9
), d AS (
  SELECT 'TIME WINDOW: ' || {_instant_sql('first_seen')} || ' to ' || {_instant_sql('last_seen')} || chr(10)
    || 'TOTAL FLOWS: ' || CAST(total_flows AS VARCHAR) || chr(10)
    || 'TOTAL BANDWIDTH: ' || CAST(CAST(total_gb AS DECIMAL(38, 2)) AS VARCHAR) || ' GB' || chr(10)
    || 'UNIQUE SOURCE IPs: ' || CAST(unique_src_ips AS VARCHAR) || chr(10)
    || 'UNIQUE DEST IPs: ' || CAST(unique_dst_ips AS VARCHAR) || chr(10)
    || 'UNIQUE DEST PORTS: ' || CAST(unique_ports AS VARCHAR) || chr(10)
    || 'HTTPS FLOWS: ' || CAST(https_flows AS VARCHAR) || ' ('
    || CAST(CAST(ROUND(100.0 * https_flows / NULLIF(total_flows, 0), 1) AS DOUBLE) AS VARCHAR) || '%)' || chr(10)
    || 'DNS FLOWS: ' || CAST(dns_flows AS VARCHAR) || chr(10)
    || 'PORT SCAN CANDIDATES (>50 ports): ' || CAST(scan_candidates AS VARCHAR) || chr(10)
    || 'DNS HEAVY HITTERS (>1000 queries): ' || CAST(dns_heavy_hitters AS VARCHAR) AS digest
  FROM p
)
SELECT digest, {_sql_text(triage.POSTURE_INSTRUCTION)} || chr(10) || chr(10) || digest AS prompt FROM d
"""


def _forecast_sql(keyed: bool, values: list[str], hours: int, width: float) -> str:
    """DuckDB SQL of the forecast: zero-filled hours, line fit, hour-of-day profile, interval."""
    from statistics import NormalDist

    z = repr(NormalDist().inv_cdf((1 + width) / 2))
    key = "protocol_name" if keyed else "0"
    same = "a.k IS NOT DISTINCT FROM b.k"
    sums = {"flow_count": "CAST(COUNT(*) AS DOUBLE)",
            "total_gb": "CAST(SUM(in_bytes) AS DOUBLE) / 1073741824.0"}
    fits = ", ".join(f"regr_slope({v}, t) AS b_{v}, regr_intercept({v}, t) AS a_{v}, MAX({v}) AS m_{v}"
                     for v in values)
    resid = ", ".join(f"{v} - (a_{v} + b_{v} * t) AS r_{v}" for v in values)
    prof = ", ".join(f"AVG(r_{v}) AS s_{v}" for v in values)
    sd = ", ".join(f"SQRT(AVG(POWER(r_{v} - COALESCE(s_{v}, 0), 2))) AS sd_{v}" for v in values)
    outs = []
    for v in values:
        point = f"(a_{v} + b_{v} * t + COALESCE(s_{v}, 0))"
        outs.append(f"GREATEST(CASE WHEN n = 1 THEN m_{v} ELSE {point} END, 0) AS {v}_forecast")
        outs.append(f"CASE WHEN n > 1 THEN GREATEST({point} - {z} * sd_{v}, 0) END AS {v}_lower")
        outs.append(f"CASE WHEN n > 1 THEN GREATEST({point} + {z} * sd_{v}, 0) END AS {v}_upper")
    horizon = ("(SELECT MAX(ds) FROM obs)" if keyed else "last") + f" + INTERVAL {hours} HOUR"
    return f"""
WITH obs AS (
  SELECT {key} AS k, date_trunc('hour', ingestion_time) AS ds,
         {", ".join(f"{sums[v]} AS {v}" for v in values)}
  FROM netflow_v9 WHERE ingestion_time IS NOT NULL GROUP BY 1, 2
), bounds AS (
  SELECT k, MIN(ds) AS first, MAX(ds) AS last FROM obs GROUP BY k
), grid AS (
  SELECT k, first, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS ds FROM bounds
), filled AS (
  SELECT a.k, a.ds, (epoch(a.ds) - epoch(a.first)) / 3600.0 AS t, hour(a.ds AT TIME ZONE 'UTC') AS hod,
         {", ".join(f"COALESCE(b.{v}, 0.0) AS {v}" for v in values)}
  FROM grid a LEFT JOIN obs b ON {same} AND a.ds = b.ds
), fit AS (
  SELECT k, COUNT(*) AS n, {fits} FROM filled GROUP BY k
), resid AS (
  SELECT a.k, a.hod, b.n, {resid} FROM filled a JOIN fit b ON {same}
), prof AS (
  SELECT k, hod, {prof} FROM resid WHERE n >= {forecast.SEASONAL_MIN_POINTS} GROUP BY k, hod
), spread AS (
  SELECT a.k, {sd} FROM resid a LEFT JOIN prof b ON {same} AND a.hod = b.hod GROUP BY a.k
), future AS (
  SELECT k, first, unnest(generate_series(last + INTERVAL 1 HOUR, {horizon}, INTERVAL 1 HOUR)) AS ds
  FROM bounds
), steps AS (
  SELECT a.k, a.ds, (epoch(a.ds) - epoch(a.first)) / 3600.0 AS t, hour(a.ds AT TIME ZONE 'UTC') AS hod
  FROM future a
)
SELECT {"a.k AS protocol_name, " if keyed else ""}a.ds, {", ".join(outs)}
FROM steps a JOIN fit f ON f.k IS NOT DISTINCT FROM a.k JOIN spread s ON s.k IS NOT DISTINCT FROM a.k
LEFT JOIN prof p ON p.k IS NOT DISTINCT FROM a.k AND p.hod = a.hod
ORDER BY {"a.k ASC NULLS FIRST, " if keyed else ""}a.ds
"""


FORECAST_TRAFFIC_SQL = _forecast_sql(False, ["flow_count", "total_gb"], 12, 0.95)
FORECAST_BY_PROTOCOL_SQL = _forecast_sql(True, ["flow_count"], 12, 0.90)
