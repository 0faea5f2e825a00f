"""Round trips: encode generated records, decode with Spark, get them back (inputs made up)."""

import datetime as dt
import gzip
import json
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowlake.operators import ingest
from flowlake.sources import netflow_v5, payloads

u8, u16, u32 = (st.integers(0, 2**n - 1) for n in (8, 16, 32))
record = st.tuples(u32, u32, u32, u16, u16, u32, u32, u32, u32, u16, u16, u8, u8, u8, u16, u16, u8, u8)
datagram = st.tuples(st.lists(record, max_size=30), u32, u32, st.integers(0, 999_999_999))


def encode(records, uptime, secs, nsecs):
    head = struct.pack(">HHIIIIBBH", 5, len(records), uptime, secs, nsecs, 7, 0, 0, 0)
    body = b"".join(struct.pack(">IIIHHIIIIHHBBBBHHBBH", r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8],
                                r[9], r[10], 0, r[11], r[12], r[13], r[14], r[15], r[16], r[17], 0)
                    for r in records)
    return head + body


def dotted(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(datagram, min_size=1, max_size=20))
def test_netflow_v5_round_trip(spark, batch):
    rows = [(i, "10.255.0.1", dt.datetime(2026, 4, 1), encode(*d)) for i, d in enumerate(batch)]
    n = len(batch)
    rows.append((n, "x", dt.datetime(2026, 4, 1), encode(*batch[0])[:-1]))  # cut short
    rows.append((n + 1, "x", dt.datetime(2026, 4, 1), b"\x00\x09" + encode(*batch[0])[2:]))  # version 9
    df = spark.createDataFrame(rows, "datagram_id bigint, exporter string, received_at timestamp, packet binary")
    got = {(r.datagram_id, r.record_index): r for r in netflow_v5.decode_netflow_v5(df).collect()}
    want = 0
    for i, (records, uptime, secs, nsecs) in enumerate(batch):
        export = secs * 1000 + nsecs // 1_000_000
        for j, rec in enumerate(records):
            r = got[(i, j)]
            want += 1
            assert (r.src_ip, r.dst_ip, r.next_hop) == (dotted(rec[0]), dotted(rec[1]), dotted(rec[2]))
            assert (r.input_snmp, r.output_snmp, r.in_packets, r.in_bytes) == rec[3:7]
            assert r.flow_start_ms == export - (uptime - rec[7]) % 2**32
            assert r.flow_end_ms == export - (uptime - rec[8]) % 2**32
            assert (r.src_port, r.dst_port, r.tcp_flags, r.protocol, r.tos, r.src_as, r.dst_as,
                    r.src_mask, r.dst_mask) == rec[9:]
    assert len(got) == want
    reasons = {r.datagram_id: r.reason for r in netflow_v5.rejected_datagrams(df).collect()}
    assert reasons == {len(batch): "short", len(batch) + 1: "wrong version"}


SEV = "emerg alert crit err warning notice info debug".split()
token = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=126, exclude_characters="-"),
                min_size=1, max_size=12)
value = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF, exclude_categories=("Cs",)),
                max_size=10)
sd_name = st.text(alphabet="abcdefghijklmnopqrstuvwxyz@0123456789", min_size=1, max_size=8)
frame_fields = st.tuples(st.integers(0, 191), st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1)),
                         st.sampled_from(["Z", "+02:00", "-05:00"]), token, token, token, token,
                         st.dictionaries(sd_name, st.dictionaries(sd_name, value, max_size=3), max_size=2),
                         st.one_of(st.none(), value))


def render(pri, when, zone, host, app, proc, msgid, sd, msg):
    offset = {"Z": 0, "+02:00": 2, "-05:00": -5}[zone]
    stamp = when.strftime("%Y-%m-%dT%H:%M:%S.%f") + zone
    def esc(v):
        return v.replace("\\", "\\\\").replace('"', '\\"').replace("]", "\\]")
    sd_text = "".join(f"[{k}" + "".join(f' {p}="{esc(v)}"' for p, v in params.items()) + "]"
                      for k, params in sd.items()) or "-"
    body = f"<{pri}>1 {stamp} {host} {app} {proc} {msgid} {sd_text}" + ("" if msg is None else f" {msg}")
    utc = (when - dt.timedelta(hours=offset))
    return f"{len(body.encode())} {body}", utc


# Collector payloads made up for the test: three batch shapes, empty and broken bodies.
METRIC = {"tags": {"telemetry_type": "netflow", "source": "10.255.0.1", "host": "c1"},
          "fields": {"src": "10.0.0.1", "dst": "8.8.8.8", "src_port": "80", "dst_port": 53,
                     "protocol": "UDP", "in_bytes": 7.9, "in_packets": 1}}
BODIES = {
    1: json.dumps({"metrics": [METRIC]}),
    2: json.dumps([METRIC]),
    3: json.dumps(METRIC, indent=2),
    4: json.dumps({"metrics": []}),
    5: '{"metrics": [',
    6: "<html>oops</html>",
    7: "null",
    8: json.dumps([METRIC, 5, {**METRIC, "tags": {**METRIC["tags"], "telemetry_type": "other"}}]),
    9: json.dumps({**METRIC, "fields": {**METRIC["fields"], "src_port": "x"}}),
    10: json.dumps({**METRIC, "fields": {"dst": None, "protocol": "sctp", "protocol_number": 132}}),
    11: json.dumps({"tags": {"telemetry_type": "syslog", "hostname": ""},
                    "fields": {"hostname": "dev1", "severity_code": "3", "appname": "sshd"}}),
    12: json.dumps({"tags": {"telemetry_type": "snmp_trap", "oid": ".1.3", "source": "10.1.1.1"},
                    "fields": {"oid": "ignored", "name": "linkDown", "z": 1, "a": {"b": [1, 2.5]},
                               "ingestion_time": "drop"}}),
}


def test_payload_shapes_and_typing(spark):
    df = spark.createDataFrame(list(BODIES.items()), "payload_id bigint, body string")
    good, bad = payloads.split_malformed(df)
    assert {r.payload_id for r in bad.collect()} == {5, 6}
    metrics = payloads.unwrap_batches(df).collect()
    assert {(r.payload_id, r.metric_index) for r in metrics} == {
        (1, 0), (2, 0), (3, 0), (8, 0), (8, 1), (8, 2), (9, 0), (10, 0), (11, 0), (12, 0)}
    routed = ingest.route_metrics(payloads.metrics_of(df))
    flows = {r.payload_id: r for r in ingest.typed_rows(routed, "netflow_v9").collect()}
    for pid in (1, 2, 3, 8):
        r = flows[pid]
        assert (r.src_port, r.dst_port, r.protocol, r.protocol_name, r.in_bytes, r.error) == (80, 53, 17, "UDP", 7, None)
    assert flows[9].error == "untypeable src_port"
    assert (flows[10].src_ip, flows[10].dst_ip, flows[10].src_port, flows[10].protocol) == ("", "", None, 132)
    log = ingest.typed_rows(routed, "event_logs").collect()[0]
    assert (log.hostname, log.severity, log.app_name, log.error) == ("", 3, "sshd", None)
    trap = ingest.typed_rows(routed, "snmp_traps").collect()[0]
    assert (trap.trap_oid, trap.trap_name, trap.agent_address, trap.source) == (".1.3", "linkDown", "10.1.1.1", "10.1.1.1")
    assert trap.varbinds == '{"a":{"b":[1,2.5]},"name":"linkDown","oid":"ignored","z":1}'


def test_gzip_payload_files_read_like_plain(spark, tmp_path):
    for pid, body in ((21, BODIES[1]), (22, BODIES[2])):
        folder = tmp_path / f"payload_id={pid}"
        folder.mkdir()
        if pid == 22:
            (folder / "body.json.gz").write_bytes(gzip.compress(body.encode()))
        else:
            (folder / "body.json").write_text(body)
    read = {r.payload_id: r.body for r in payloads.read_payloads(spark, str(tmp_path)).collect()}
    assert read == {21: BODIES[1], 22: BODIES[2]}


def test_small_payload_files_are_read_without_the_text_reader(spark, tmp_path):
    """The text reader copies the whole configuration for each file, one task at a time."""
    import bz2
    import zlib

    # Bodies made up for the test; one is not UTF-8 and one has two gzip members.
    files = {"payload-1.json": b'\xef\xbb\xbf{"a": 1}\r\n', "payload-2.json.gz": gzip.compress(b'{"b"') + gzip.compress(b": 2}"),
             "payload-3.bz2": bz2.compress(b"[3]"), "payload-4.deflate": zlib.compress(b"[4]"), "payload-5": b"\xff\xfea"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    read = payloads.read_payloads(spark, str(tmp_path))
    text = spark.read.text(str(tmp_path), wholetext=True)
    expected = text.selectExpr("int(regexp_extract(_metadata.file_name, '[0-9]', 0))", "hex(binary(value))").collect()
    assert sorted(map(tuple, read.selectExpr("payload_id", "hex(binary(body))").collect())) == sorted(map(tuple, expected))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "FileScan binaryFile" in plan and "FileScan text" not in plan


def test_each_landing_table_reads_its_own_metrics_only(spark, tmp_path):
    from flowlake.plans.ingest import stage_metrics

    # Bodies made up for the test.
    kinds = {"netflow": "netflow_v9", "syslog": "event_logs", "snmp_trap": "snmp_traps"}
    bodies = [(n, f'{{"tags": {{"telemetry_type": "{kind}"}}, "fields": {{}}}}') for n, kind in enumerate(kinds)]
    frame = spark.createDataFrame([*bodies, (3, "not JSON"), (4, "[5]")], "payload_id bigint, body string")
    staged = stage_metrics(frame, str(tmp_path / "staged"))
    assert staged.count() == 5
    routed = ingest.route_metrics(staged.where("NOT malformed"))
    for number, target in enumerate(kinds.values()):
        rows = ingest.typed_rows(routed, target)
        assert [r.payload_id for r in rows.collect()] == [number]
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert f"= {target})" in plan.split("PartitionFilters: [")[1].split("]")[0]
