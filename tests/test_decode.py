"""NetFlow v5 decoding and syslog parsing agree with plain-Python decoders."""

import datetime as dt
import json
import re
import struct

import pyarrow.parquet as pq
import pytest

from flowlake.plans import ingest

SEVERITIES = "emerg alert crit err warning notice info debug".split()
FACILITIES = ("kern user mail daemon auth syslog lpr news uucp cron authpriv ftp ntp security console "
              "solaris-cron local0 local1 local2 local3 local4 local5 local6 local7").split()


def decode(packet):
    if len(packet) < 24:
        return None
    version, count, uptime, secs, nsecs = struct.unpack(">HHIII", packet[:16])
    if version != 5 or count > 30 or len(packet) != 24 + 48 * count:
        return None
    export = secs * 1000 + nsecs // 1_000_000
    rows = []
    for i in range(count):
        r = packet[24 + 48 * i: 72 + 48 * i]
        src, dst, hop = (".".join(str(b) for b in r[o:o + 4]) for o in (0, 4, 8))
        inp, out, pk, by, first, last, sp, dp = struct.unpack(">HHIIIIHH", r[12:36])
        flags, proto, tos = r[37], r[38], r[39]
        sas, das = struct.unpack(">HH", r[40:44])
        rows.append((i, src, dst, hop, inp, out, pk, by, export - (uptime - first) % 2**32,
                     export - (uptime - last) % 2**32, sp, dp, flags, proto, tos, sas, das, r[44], r[45]))
    return rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_matches_struct(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = {}
    for d in pq.read_table(f"{tables_dir}/flow_datagrams.parquet").to_pylist():
        for row in decode(d["packet"]) or []:
            want[(d["datagram_id"], row[0])] = row[1:]
    got = {(r.datagram_id, r.record_index): (r.src_ip, r.dst_ip, r.next_hop, r.input_snmp, r.output_snmp,
                                            r.in_packets, r.in_bytes, r.flow_start_ms, r.flow_end_ms,
                                            r.src_port, r.dst_port, r.tcp_flags, r.protocol, r.tos,
                                            r.src_as, r.dst_as, r.src_mask, r.dst_mask)
           for r in ingest.decode_netflow_v5(spark, tables_dir).collect()}
    assert got == want
    flows = ingest.datagram_ingest_job(spark, tables_dir)
    assert flows.count() == len(want) and len(flows.columns) == 21


ESC = r'(?:[^"\\]|\\.)*'
SD_ELEMENT = re.compile(r'\[([^\s\]=]+)((?: [^\s=\]"]+="' + ESC + r'")*)\]')
SD_PARAM = re.compile(r'([^\s=\]"]+)="(' + ESC + ')"')
STAMP = r'-|\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)'
HEADER = re.compile(r'\d+ <(\d{1,3})>1 (' + STAMP + r') (\S+) (\S+) (\S+) (\S+) ', re.S)


def parse(frame):
    m = HEADER.match(frame)
    if not m or int(m.group(1)) > 191:
        return None
    rest = frame[m.end():]
    sd = None
    if rest.startswith("-"):
        rest = rest[1:]
    else:
        sd, pos = {}, 0
        while True:
            e = SD_ELEMENT.match(rest, pos)
            if not e:
                break
            sd[e.group(1)] = {p.group(1): re.sub(r'\\(["\\\]])', r"\1", p.group(2))
                              for p in SD_PARAM.finditer(e.group(2))}
            pos = e.end()
        if pos == 0:
            return None
        rest = rest[pos:]
    if rest and not rest.startswith(" "):
        return None
    message = rest[1:].removeprefix("\ufeff") if rest else None
    pri = int(m.group(1))
    stamp = None
    if m.group(2) != "-":
        stamp = dt.datetime.fromisoformat(m.group(2).replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        stamp = stamp.replace(tzinfo=None)
    def nil(v):
        return None if v == "-" else v
    return (pri % 8, SEVERITIES[pri % 8], pri // 8, FACILITIES[pri // 8], nil(m.group(3)), nil(m.group(4)),
            nil(m.group(5)), nil(m.group(6)), message, sd, stamp)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_parse_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = {f["frame_id"]: parse(f["frame"]) for f in pq.read_table(f"{tables_dir}/syslog_frames.parquet").to_pylist()}
    got = {}
    for r in ingest.parse_syslog_frames(spark, tables_dir).collect():
        if not r.parsed:
            got[r.frame_id] = None
            continue
        sd = json.loads(r.structured_data) if r.structured_data is not None else None
        got[r.frame_id] = (r.severity, r.severity_name, r.facility, r.facility_name, r.hostname, r.app_name,
                           r.proc_id, r.msg_id, r.message, sd, r.event_timestamp)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])
    logs = ingest.syslog_ingest_job(spark, tables_dir)
    assert logs.count() == sum(v is not None for v in want.values()) and len(logs.columns) == 14
