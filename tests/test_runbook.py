"""Forecasts, digests, triage and sketches against independent computations."""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowlake.operators import approx, forecast, triage
from flowlake.plans import reports, runbook
from tests.helpers import assert_rows_equal, rows_of_spark, rows_of_sql


def brute_forecast(values, hours, width, last_index=None):
    """Least squares on hour index plus hour-of-day residual means (48+ points)."""
    z = NormalDist().inv_cdf((1 + width) / 2)
    n = len(values)
    t = np.arange(n, dtype=float)
    y = np.array([v for _, v in values], dtype=float)
    start = values[0][0]
    last = n - 1 if last_index is None else last_index
    if n == 1:
        return {start + dt.timedelta(hours=h): (max(y[0], 0.0), None, None) for h in range(1, last + hours + 1)}
    b, a = np.polyfit(t, y, 1)
    r = y - (a + b * t)
    season = {}
    if n >= 48:
        hod = np.array([(start + dt.timedelta(hours=i)).hour for i in range(n)])
        season = {h: r[hod == h].mean() for h in set(hod)}
        r = r - np.array([season[h] for h in hod])
    sd = float(np.sqrt(np.mean(r ** 2)))
    out = {}
    for i in range(n, last + hours + 1):
        ds = start + dt.timedelta(hours=i)
        f = a + b * i + season.get(ds.hour, 0.0)
        out[ds] = (max(f, 0.0), max(f - z * sd, 0.0), max(f + z * sd, 0.0))
    return out


def hourly(rows, key=None):
    series = {}
    for r in rows:
        if r["ingestion_time"] is None:
            continue
        ts = r["ingestion_time"].astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
        k = r[key] if key else None
        s = series.setdefault(k, {})
        s[ts] = s.get(ts, 0) + 1
    filled = {}
    for k, s in series.items():
        first, last = min(s), max(s)
        n = int((last - first).total_seconds() // 3600) + 1
        filled[k] = [(first + dt.timedelta(hours=i), s.get(first + dt.timedelta(hours=i), 0)) for i in range(n)]
    return filled


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_forecast_traffic_matches_numpy(spark, sf01):
    rows = pq.read_table(f"{sf01}/netflow_v9.parquet", columns=["ingestion_time"]).to_pylist()
    want = brute_forecast(hourly(rows)[None], 12, 0.95)
    got = runbook.forecast_traffic(spark, sf01).collect()
    assert len(got) == 12
    for r in got:
        w = want[r.ds]
        assert close(r.flow_count_forecast, w[0]) and close(r.flow_count_lower, w[1]) and close(r.flow_count_upper, w[2])


def test_forecast_by_protocol_matches_numpy(spark, sf01):
    rows = pq.read_table(f"{sf01}/netflow_v9.parquet", columns=["ingestion_time", "protocol_name"]).to_pylist()
    series = hourly(rows, "protocol_name")
    latest = max(s[-1][0] for s in series.values())
    got = {(r.protocol_name, r.ds): r for r in runbook.forecast_by_protocol(spark, sf01).collect()}
    count = 0
    for name, s in series.items():
        last_index = int((latest - s[0][0]).total_seconds() // 3600) + 12
        for ds, w in brute_forecast(s, 0, 0.90, last_index).items():
            r = got[(name, ds)]
            count += 1
            assert close(r.flow_count_forecast, w[0]), (name, ds)
            assert close(r.flow_count_lower, w[1]) and close(r.flow_count_upper, w[2]), (name, ds)
    assert count == len(got)


def test_forecast_recovers_a_line_and_floors(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    hist = spark.createDataFrame([(start + dt.timedelta(hours=i), float(10 - 2 * i)) for i in range(4)],
                                 "ds timestamp, v double")
    out = forecast.forecast_series(hist, [], ["v"], hours=8, width=0.9).collect()
    assert [round(r.v_forecast, 9) for r in out] == [max(10 - 2 * i, 0) for i in range(4, 12)]
    assert all(r.v_lower == r.v_forecast for r in out)
    one = spark.createDataFrame([(start, 5.0)], "ds timestamp, v double")
    single = forecast.forecast_series(one, [], ["v"], hours=3).collect()
    assert [r.v_forecast for r in single] == [5.0] * 3 and all(r.v_upper is None for r in single)


def test_classify_conversations_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_rows_equal(rows_of_spark(runbook.classify_conversations(spark, d)),
                          rows_of_sql(d, runbook.CLASSIFY_CONVERSATIONS_SQL))


def test_classifier_model_hook_keeps_label_set(spark, odd):
    flows = spark.read.parquet(f"{odd}/netflow_v9.parquet")

    def model(descriptions):  # a stand-in model: labels by a word in the text
        return ["DNS Anomaly" if d and "/udp" in d else "not a label" for d in descriptions]

    rows = triage.classify_conversations(flows, classifier=model).collect()
    assert rows and all(r.risk_class in (None, "DNS Anomaly") for r in rows)


def test_threat_digest_lines_follow_top_threats(spark, sf01):
    threats = reports.top_threats(spark, sf01).collect()
    digest = runbook.threat_digest(spark, sf01).collect()[0]
    lines = [f"IP: {t.src_ip} ({t.ip_type}) - {t.unique_ports} unique ports, {t.unique_targets} targets, "
             f"{t.total_mb:.1f} MB transferred, {t.flows} flows" for t in threats if t.src_ip is not None]
    assert digest.findings == "\n".join(lines)
    assert digest.prompt.endswith("\n\nFINDINGS:\n" + digest.findings)


def test_digests_of_empty_table(spark, sf01):
    empty = spark.read.parquet(f"{sf01}/netflow_v9.parquet").where(F.lit(False))
    t = triage.threat_digest(empty).collect()
    assert len(t) == 1 and t[0].findings == ""
    p = triage.posture_digest(empty).collect()
    assert len(p) == 1 and p[0].digest is None and p[0].prompt is None


def test_generate_text_runs_caller_model(spark, sf01):
    def model(prompts, max_tokens, temperature):  # a stand-in model for the test
        return [f"{len(p)}:{max_tokens}:{temperature}" for p in prompts]

    out = triage.generate_text(runbook.posture_digest(spark, sf01), "prompt", model, "summary",
                               max_tokens=64, temperature=0.2).collect()[0]
    assert out.summary == f"{len(out.prompt)}:64:0.2"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_reports_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    flows = spark.read.parquet(f"{d}/netflow_v9.parquet")
    exact = {r.hour: r for r in reports.hourly_traffic(spark, d).collect()}
    for r in approx.approx_hourly_traffic(flows).collect():
        e = exact[r.hour]
        assert (r.flow_count, r.total_gb, r.total_packets) == (e.flow_count, e.total_gb, e.total_packets)
        for est, true in ((r.est_src_ips, e.unique_src_ips), (r.est_dst_ips, e.unique_dst_ips)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true
    ports = {r.src_ip: r.n for r in flows.groupBy("src_ip").agg(F.count_distinct("dst_port").alias("n")).collect()}
    got = {r.src_ip: r for r in approx.approx_port_scans(flows).collect()}
    for ip, n in ports.items():
        if n > 21:
            assert ip in got
        if n < 19:
            assert ip not in got
    for ip, r in got.items():
        assert abs(r.est_dst_ports - ports[ip]) <= max(0.05 * ports[ip], 0)


def test_daily_runbook_reports_equal_standalone_reports(spark, odd):
    index = {r.report: r for r in runbook.daily_runbook(spark, odd).collect()}
    for name in ("top_sources", "port_scans", "exfiltration", "top_threats", "large_conversations",
                 "top_conversations", "security_posture", "dns_anomalies", "hourly_traffic",
                 "hourly_anomalies"):
        written = spark.read.parquet(index[name].path)
        standalone = getattr(reports, name)(spark, odd)
        assert written.exceptAll(standalone).count() == 0 and standalone.exceptAll(written).count() == 0, name
    digest = spark.read.parquet(index["threat_digest"].path).collect()[0]
    assert digest.findings == runbook.threat_digest(spark, odd).collect()[0].findings
