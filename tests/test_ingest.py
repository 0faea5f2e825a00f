"""Payload unwrapping and typing agree with a plain-Python reading of the same bodies."""

import json

import pyarrow.parquet as pq
import pytest

from flowlake.plans import ingest

PROTOCOLS = {"tcp": 6, "udp": 17, "icmp": 1, "igmp": 2, "gre": 47, "esp": 50}
BAD = object()


def metrics_of(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("metrics"), list):
        return doc["metrics"]
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        return [doc]
    return []


def as_int(fields, key):
    if key not in fields or fields[key] is None:
        return None
    v = fields[key]
    if isinstance(v, bool):
        return BAD
    if isinstance(v, (int, float)):
        return int(v)
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return BAD
    return BAD


def as_text(d, key):
    v = d.get(key)
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def expected(tables_dir):
    rows = pq.read_table(f"{tables_dir}/metric_payloads.parquet").to_pylist()
    flows, logs, traps = {}, {}, {}
    for p in rows:
        for i, m in enumerate(metrics_of(p["body"]) or []):
            if not isinstance(m, dict):
                continue
            tags = m.get("tags") if isinstance(m.get("tags"), dict) else {}
            fields = m.get("fields") if isinstance(m.get("fields"), dict) else {}
            key = (p["payload_id"], i)
            kind = tags.get("telemetry_type")
            if kind == "netflow":
                name = fields.get("protocol")
                if name is not None and not isinstance(name, str):
                    continue
                name = name or ""
                ints = [as_int(fields, k) for k in ("src_port", "dst_port", "in_bytes", "in_packets")]
                proto = PROTOCOLS.get(name.lower())
                if proto is None:
                    proto = as_int(fields, "protocol_number")
                if BAD in ints or proto is BAD:
                    continue
                flows[key] = (as_text(fields, "src"), as_text(fields, "dst"), *ints[:2], proto, name,
                              *ints[2:], as_text(tags, "source"), as_text(tags, "host"))
            elif kind == "syslog":
                sev, fac = as_int(fields, "severity_code"), as_int(fields, "facility_code")
                if BAD in (sev, fac):
                    continue
                host = as_text(tags, "hostname") if "hostname" in tags else as_text(fields, "hostname")
                app = as_text(fields, "appname") if "appname" in fields else as_text(tags, "appname")
                logs[key] = (sev, as_text(fields, "severity"), fac, as_text(fields, "facility"), host, app,
                             as_text(fields, "procid"), as_text(fields, "msgid"), as_text(fields, "message"),
                             as_text(tags, "host"), as_text(tags, "source"))
            elif kind == "snmp_trap":
                def pick(k, tags=tags, fields=fields):
                    return as_text(tags, k) if k in tags else as_text(fields, k)
                varbinds = {k: v for k, v in fields.items() if k != "ingestion_time"}
                traps[key] = (pick("oid"), pick("name"), as_text(tags, "type"), as_text(tags, "source"),
                              as_text(tags, "community"), as_text(tags, "version"),
                              json.loads(json.dumps(varbinds)), as_text(tags, "host"), as_text(tags, "source"))
    return flows, logs, traps


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_typed_rows_match_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    flows, logs, traps = expected(tables_dir)
    got_flows = {(r.payload_id, r.metric_index): (r.src_ip, r.dst_ip, r.src_port, r.dst_port, r.protocol,
                                                 r.protocol_name, r.in_bytes, r.in_packets, r.agent_host, r.host)
                 for r in ingest.flows_from_payloads(spark, tables_dir).collect()}
    assert got_flows == flows
    got_logs = {(r.payload_id, r.metric_index): (r.severity, r.severity_name, r.facility, r.facility_name,
                                                r.hostname, r.app_name, r.proc_id, r.msg_id, r.message,
                                                r.host, r.source)
                for r in ingest.logs_from_payloads(spark, tables_dir).collect()}
    assert got_logs == logs
    got_traps = {(r.payload_id, r.metric_index): (r.trap_oid, r.trap_name, r.trap_type, r.agent_address,
                                                 r.community, r.version, json.loads(r.varbinds), r.host,
                                                 r.source)
                 for r in ingest.traps_from_payloads(spark, tables_dir).collect()}
    assert got_traps == traps
    for r in ingest.traps_from_payloads(spark, tables_dir).limit(50).collect():
        keys = list(json.loads(r.varbinds))
        assert keys == sorted(keys) and ": " not in r.varbinds


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_unwrap_and_counts_match_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = pq.read_table(f"{tables_dir}/metric_payloads.parquet").to_pylist()
    want = {}
    for p in rows:
        for i, m in enumerate(metrics_of(p["body"]) or []):
            want[(p["payload_id"], i)] = isinstance(m, dict)
    got = {(r.payload_id, r.metric_index): r.is_object
           for r in ingest.unwrap_metric_batches(spark, tables_dir).collect()}
    assert got == want
    bad = {p["payload_id"] for p in rows if metrics_of(p["body"]) is None}
    got_bad = {r.payload_id for r in ingest.split_malformed_payloads(spark, tables_dir).collect()}
    assert got_bad == bad
    flows, logs, traps = expected(tables_dir)
    counts = {r.table_name: r for r in ingest.payload_ingest_job(spark, tables_dir).collect()}
    assert counts["netflow_v9"].sent == len(flows)
    assert counts["event_logs"].sent == len(logs)
    assert counts["snmp_traps"].sent == len(traps)
    per_payload = ingest.ingest_counts(spark, tables_dir).collect()
    assert sum(r.sent for r in per_payload) == len(flows) + len(logs) + len(traps)
    assert {r.payload_id for r in per_payload if r.malformed} == bad
    for r in per_payload:
        assert r.errors == r.received - r.sent
