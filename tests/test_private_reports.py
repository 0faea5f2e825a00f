"""The combined reports over small made-up flows, with written-out rows."""

import datetime as dt

from flowlake.operators.private_reports import private_network_reports
from flowlake.plans import reports

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
MB = 1 << 20


def test_172_addresses_are_told_apart(spark, sf01):
    schema = reports.flows_of(spark, sf01).schema
    # 172.31 is private and 172.200 is not, whatever their text begins with.
    made = [("172.31.0.1", "172.200.0.1", 443, 10 * MB)] + [("172.200.0.1", "172.31.0.1", 22, 1)] * 51
    rows = [tuple({"src_ip": s, "dst_ip": d, "dst_port": p, "in_bytes": b, "protocol_name": "TCP", "protocol": 6,
                   "ingestion_time": NOW}.get(f.name) for f in schema) for s, d, p, b in made]
    found = {}
    for r in private_network_reports(spark.createDataFrame(rows, schema), NOW).collect():
        found.setdefault(r.report, []).append(tuple(r)[1:])
    big = (1, "172.31.0.1", "Internal", "172.200.0.1", "External", 443, "TCP", 1, 10.0)
    assert found == {
        "top_talkers": [(1, "172.31.0.1", "Internal", "172.200.0.1", "External", None, "TCP", 1, 10.0),
                        (2, "172.200.0.1", "External", "172.31.0.1", "Internal", None, "TCP", 51, 0.0)],
        "top_sources": [(1, "172.31.0.1", "Internal", None, None, None, None, 1, 10.0),
                        (2, "172.200.0.1", "External", None, None, None, None, 51, 0.0)],
        "top_destinations": [(1, None, None, "172.200.0.1", "External", None, None, 1, 10.0),
                             (2, None, None, "172.31.0.1", "Internal", None, None, 51, 0.0)],
        "exfiltration": [big],
        "large_conversations": [big],
        "suspicious_inbound": [(1, "172.200.0.1", "External", None, None, None, None, 51, 0.0)],
    }


def test_rows_are_those_of_the_single_reports(spark, sf01):
    got = {}
    for r in reports.private_network_reports(spark, sf01).orderBy("report", "rank").collect():
        got.setdefault(r.report, []).append(r)
    for name in ("top_sources", "port_scans", "top_threats"):
        assert [r.src_ip for r in got.get(name, [])] == [r.src_ip for r in getattr(reports, name)(spark, sf01).collect()]
    assert [r.dst_ip for r in got["top_destinations"]] == [r.dst_ip for r in reports.top_destinations(spark, sf01).collect()]
