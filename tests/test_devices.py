"""Sessions, outages, exporter losses, sampled traffic and the flagged feed against SQL and plain Python."""

import collections
import datetime as dt
import json
import struct

import pytest
from pyspark.sql import functions as F

from flowlake.operators import exporters, outages, sessions
from flowlake.plans import reports
from tests.helpers import assert_rows_equal, duck, rows_of_spark, rows_of_sql

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["odd", "sf01"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_sessions_equal_sql(spark, tables):
    assert_rows_equal(rows_of_spark(reports.flow_sessions(spark, tables)), rows_of_sql(tables, sessions.FLOW_SESSIONS_SQL), ordered=False)


def test_sessions_of_nested_resent_and_hour_long_flows(spark):
    """Made-up flows: (source, start, end, bytes, arrival)."""
    hour = sessions.STRETCH_MS
    rows = [("a", 0, 5 * hour, 1, 0), ("a", 10, 20, 2, 0), ("a", 3 * hour, 3 * hour, None, 0), ("a", 5 * hour + 100, 5 * hour + 200, 4, 0),
            ("a", 5 * hour + 301, 5 * hour + 301, 8, 0), ("a", 5 * hour + 301, 5 * hour + 301, 8, 9), ("b", 7, 6, 1, 0), ("b", None, 6, 1, 0),
            (None, 0, 1, None, 0), (None, 1, 2, None, 0)]
    flows = spark.createDataFrame(rows, "src_ip string, flow_start_ms bigint, flow_end_ms bigint, in_bytes bigint, ingestion_time int")
    flows = flows.withColumns({c: F.lit(None).cast("int") for c in ("dst_ip", "src_port", "dst_port", "protocol", "agent_host", "in_packets")})
    got = sessions.flow_sessions(flows, gap_ms=100).select("src_ip", "session_start_ms", "session_end_ms", "records", "total_bytes")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [("a", 0, 5 * hour + 200, 4, 7), ("a", 5 * hour + 301, 5 * hour + 301, 1, 8), (None, 0, 2, 2, None)], key=repr)


def plain_outages(traps, logs):
    """Each interface's traps one after the other, and each outage's messages counted one by one."""
    links = collections.defaultdict(list)
    for oid, name, agent, varbinds, at in traps:
        kind = {".1.3.6.1.6.3.1.1.5.3": "linkDown", ".1.3.6.1.6.3.1.1.5.4": "linkUp"}.get(oid) if oid else name
        index = json.loads(varbinds or "{}").get("ifIndex")
        if kind in ("linkDown", "linkUp") and None not in (agent, index, at):
            links[agent, index].append((at, kind == "linkUp"))
    for (agent, index), seen in links.items():
        down = None
        for at, is_up in [*sorted(seen), (None, True)]:
            if down is None and not is_up:
                down = at
            elif down is not None and is_up:
                errors = sum(s == agent and v is not None and v <= 3 and t is not None and down <= t and (at is None or t < at) for v, s, t in logs)
                yield agent, index, down, at, None if at is None else (at - down) // dt.timedelta(seconds=1), errors
                down = None


def test_outages_equal_plain_python(spark, tables):
    con = duck(tables)
    traps = con.execute("SELECT trap_oid, trap_name, agent_address, varbinds, ingestion_time::TIMESTAMP FROM snmp_traps").fetchall()
    logs = con.execute("SELECT severity, source, ingestion_time::TIMESTAMP FROM event_logs WHERE severity <= 3").fetchall()
    want = list(plain_outages(traps, logs))
    assert any(w[3] is None for w in want) and any(w[5] for w in want)
    assert_rows_equal(rows_of_spark(reports.link_outage_report(spark, tables)), want, ordered=False)


def test_outages_with_repeated_traps(spark):
    """Made-up traps of one interface, some twice or at the same time."""
    at = lambda s: START + dt.timedelta(seconds=s)
    traps = [(None, kind, "d", '{"ifIndex": 7}', at(s)) for kind, s in [
        ("linkUp", 0), ("linkDown", 5), ("linkDown", 5), ("linkDown", 8), ("linkUp", 9), ("linkUp", 9.5), ("linkDown", 20), ("linkUp", 20), ("linkDown", 90_000)]]
    traps += [("", "linkDown", "d", "{}", at(1)), ("", "linkDown", None, '{"ifIndex": 7}', at(1)), ("x", "linkDown", "d", '{"ifIndex": 7}', at(1))]
    logs = [(3, "d", at(s)) for s in (4, 5, 5, 8, 9, 20, 90_000, 200_000)] + [(4, "d", at(6)), (None, "d", at(6)), (1, "e", at(6))]
    got = outages.outage_report(
        spark.createDataFrame(traps, "trap_oid string, trap_name string, agent_address string, varbinds string, ingestion_time timestamp"),
        spark.createDataFrame(logs, "severity int, source string, ingestion_time timestamp"))
    assert sorted((r.duration_seconds, r.error_logs) for r in got.where("up_at IS NOT NULL").collect()) == [(0, 0), (4, 3)]
    assert [(r.duration_seconds, r.error_logs) for r in got.where("up_at IS NULL").collect()] == [(None, 2)]


def header(packet):
    """(count, unix_secs, unix_nsecs, flow_sequence, sampling) of a valid datagram, else None."""
    if len(packet) < 24:
        return None
    version, count, _, secs, nanos, sequence, _, _, sampling = struct.unpack(">HHIIIIBBH", packet[:24])
    return (count, secs, nanos, sequence, sampling) if version == 5 and count <= 30 and len(packet) == 24 + 48 * count else None


def plain_loss(datagrams):
    sent = collections.defaultdict(list)
    for datagram_id, exporter, packet in datagrams:
        if h := header(packet):
            sent[exporter].append((h[1], h[2], datagram_id, h[3], h[0]))
    for exporter, rows in sent.items():
        rows.sort()
        jumps = [(b[3] - a[3] - a[4]) % 2 ** 32 for a, b in zip(rows, rows[1:])]
        gaps = [j for j in jumps if 0 < j < 2 ** 31]
        received, lost = sum(r[4] for r in rows), sum(gaps)
        yield (exporter, len(rows), received, len(gaps), lost, sum(j >= 2 ** 31 for j in jumps),
               (20_000 * lost + received + lost) // (2 * (received + lost)) / 100 if received + lost else None)


def test_losses_equal_plain_python(spark, tables):
    datagrams = duck(tables).execute("SELECT datagram_id, exporter, packet FROM flow_datagrams").fetchall()
    assert_rows_equal(rows_of_spark(reports.exporter_flow_loss(spark, tables)), list(plain_loss(datagrams)), ordered=False)


def test_losses_across_wraps_restarts_and_empty_datagrams(spark):
    """Made-up datagrams: (exporter, seconds, sequence, count)."""
    rows = [("wrap", 1, 2 ** 32 - 3, 2), ("wrap", 4000, 1, 2), ("wrap", 4001, 3, 0), ("wrap", 9000, 3, 1),
            ("restart", 1, 500, 2), ("restart", 2, 0, 2), ("restart", 7300, 12, 0), ("empty", 5, 9, 0)]
    packets = [(i, e, struct.pack(">HHIIIIBBH", 5, n, 0, s, 0, q, 0, 0, 0) + bytes(48 * n)) for i, (e, s, q, n) in enumerate(rows)]
    frame = spark.createDataFrame(packets, "datagram_id bigint, exporter string, packet binary")
    got = sorted(map(tuple, exporters.exporter_flow_loss(frame).collect()))
    assert got == sorted(plain_loss(packets))
    assert {r[0]: r[3:6] for r in got} == {"wrap": (1, 2, 0), "restart": (1, 10, 1), "empty": (0, 0, 0)}


def test_sampled_traffic_scales_each_record(spark, tables):
    want = collections.defaultdict(lambda: [0] * 6)
    for exporter, packet in duck(tables).execute("SELECT exporter, packet FROM flow_datagrams").fetchall():
        if not (h := header(packet)):
            continue
        uptime = struct.unpack(">I", packet[4:8])[0]
        for i in range(h[0]):
            packets, octets, _, last = struct.unpack(">IIII", packet[40 + 48 * i:56 + 48 * i])
            end = h[1] * 1000 + h[2] // 1_000_000 - (uptime - last) % 2 ** 32
            rate = max(1, h[4] & 0x3FFF)
            hour = dt.datetime(1970, 1, 1) + dt.timedelta(hours=end // 3_600_000)
            want[exporter, hour] = [a + b for a, b in zip(want[exporter, hour], (1, rate > 1, octets, packets, octets * rate, packets * rate))]
    got = rows_of_spark(reports.sampled_traffic_estimate(spark, tables))
    assert_rows_equal(got, [(*key, *values) for key, values in want.items()], ordered=False)
    assert any(r[3] for r in got) and all(r[4] == r[6] for r in got if not r[3])


def test_flagged_feed_holds_all_findings(spark, odd):
    flows = reports.site_and_branch_flows(spark, odd)
    rows = {r.ip: r for r in reports.flagged_ip_feed(spark, odd).collect()}
    ports = flows.where("src_ip <> ''").groupBy("src_ip").agg(F.count_distinct("dst_port").alias("n")).where("n > 20").collect()
    assert {r.src_ip for r in ports} == {ip for ip, r in rows.items() if "port_scans" in r.findings} and len(ports) > 0
    assert all(r.findings == sorted(set(r.findings)) and r.finding_count == len(r.findings) > 0 for r in rows.values())
    some = next(iter(rows.values()))
    assert flows.where(F.col("src_ip") == some.ip).count() == some.flow_count
