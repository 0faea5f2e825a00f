"""Physical plans: filters reach the Parquet scan and reports stay inside the JVM."""

import contextlib
import io

import pytest

from flowlake.plans import mapping, reports, runbook


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job,pushed", [
    (reports.top_talkers, "GreaterThan(ingestion_time"),
    (reports.dns_anomalies, "In(dst_port"),
    (reports.exfiltration, "StringStartsWith(src_ip,10.)"),
    (reports.ingestion_rate, "GreaterThan(ingestion_time"),
])
def test_filters_reach_the_scan(spark, sf01, job, pushed):
    assert pushed in formatted(job(spark, sf01))


@pytest.mark.parametrize("job,columns", [
    (reports.top_sources, {"src_ip", "dst_ip", "dst_port", "in_bytes"}),
    (reports.direction_totals, {"src_ip", "dst_ip", "in_bytes", "in_packets"}),
    (reports.suspicious_inbound, {"src_ip", "dst_ip", "dst_port", "in_bytes", "in_packets"}),
    (mapping.mapping_parity, {"src_ip", "in_bytes"}),
])
def test_scans_read_only_needed_columns(spark, sf01, job, columns):
    plan = formatted(job(spark, sf01))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    for line in schemas:
        read = {part.split(":")[0] for part in line.split("struct<", 1)[1].rstrip(">").split(",")}
        assert read <= columns


@pytest.mark.parametrize("name", ["top_sources", "port_scans", "security_posture", "hourly_anomalies",
                                  "direction_by_protocol", "latest_events", "protocol_share"])
def test_no_python_evaluation_in_reports(spark, sf01, name):
    plan = formatted(getattr(reports, name)(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("name", ["forecast_traffic", "forecast_by_protocol", "threat_digest",
                                  "posture_digest", "classify_conversations"])
def test_runbook_jobs_use_no_cross_join(spark, sf01, name):
    plan = formatted(getattr(runbook, name)(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
