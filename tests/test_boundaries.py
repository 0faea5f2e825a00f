"""Threshold edges and NULL handling on small flows built here (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlake import schemas
from flowlake.functions import protocol_number, service_name
from flowlake.operators import ocsf, presets, traffic

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 19, 12, 0, tzinfo=UTC)


def flows(spark, rows):
    """Flow rows from dicts; unspecified columns are NULL."""
    names = schemas.FLOW_NAMES
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.FLOWS)


def scanner(ip, ports, **extra):
    return [dict(src_ip=ip, dst_ip="203.0.113.9", dst_port=p, in_bytes=100, ingestion_time=T0, **extra)
            for p in range(1, ports + 1)]


def test_look_back_is_strict_with_no_upper_bound(spark):
    now = dt.datetime(2026, 4, 20, tzinfo=UTC)
    rows = [dict(src_ip="a", dst_ip="b", protocol_name="tcp", in_bytes=1, ingestion_time=now - dt.timedelta(hours=1)),
            dict(src_ip="c", dst_ip="d", protocol_name="tcp", in_bytes=2, ingestion_time=now + dt.timedelta(days=1)),
            dict(src_ip="e", dst_ip="f", protocol_name="tcp", in_bytes=3, ingestion_time=None)]
    got = [r.src_ip for r in traffic.top_talkers(flows(spark, rows), now).collect()]
    assert got == ["c"]


def test_direction_rules(spark):
    rows = [dict(src_ip="10.0.0.1", dst_ip="192.168.0.1"), dict(src_ip=None, dst_ip="10.0.0.1"),
            dict(src_ip="8.8.8.8", dst_ip="1.1.1.1"), dict(src_ip="8.8.8.8", dst_ip=None)]
    got = [r.connection_info.direction for r in ocsf.to_ocsf(flows(spark, rows)).collect()]
    assert got == ["Outbound", "Inbound", "Unknown", "Unknown"]


def test_protocol_and_service_lookups(spark):
    df = spark.createDataFrame([("TCP", None, 443), ("sctp", 132, 5353), ("sctp", None, None), ("", 17, 3389)],
                               "name string, fallback int, port int")
    got = df.select(protocol_number("name", "fallback").alias("n"), service_name("port").alias("s")).collect()
    assert [(r.n, r.s) for r in got] == [(6, "HTTPS"), (132, "mDNS"), (None, None), (17, "Port 3389")]


def test_null_arrival_time_in_nested_and_flat_events(spark):
    rows = [dict(src_ip="10.0.0.1", dst_ip="8.8.8.8", protocol="6", ingestion_time=None, tcp_flags=None)]
    df = flows(spark, [{**r, "protocol": 6} for r in rows])
    now = dt.datetime(2026, 4, 20, tzinfo=UTC)
    nested = ocsf.to_ocsf(df, now=now).collect()[0]
    assert nested.time == int(now.timestamp() * 1000) and "tcp_flags" not in nested.raw_data
    flat = presets.preset_gold(presets.preset_silver(presets.preset_bronze(df))).collect()[0]
    assert flat.time is None and flat.metadata__logged_time is None and "tcp_flags" not in flat.raw_data


@pytest.mark.parametrize("copies", [1, 3])
def test_dedup_survivor_rule(spark, copies):
    base = dict(src_ip="10.0.0.1", dst_ip="8.8.8.8", src_port=1, dst_port=53, protocol=17, ingestion_time=T0)
    rows = ([{**base, "in_bytes": None, "host": "a"}] + [{**base, "in_bytes": 10, "host": "z"}] * copies
            + [{**base, "in_bytes": 10, "host": None}, {**base, "in_bytes": 5, "host": "b"},
               {**base, "ingestion_time": T0 + dt.timedelta(seconds=5), "in_bytes": 1}])
    out = presets.dedup_flows(flows(spark, rows)).orderBy("ingestion_time").collect()
    assert [(r.in_bytes, r.host) for r in out] == [(10, None), (1, None)]
    nulls = flows(spark, [dict(src_ip=None, in_bytes=1), dict(src_ip=None, in_bytes=2)])
    assert [r.in_bytes for r in presets.dedup_flows(nulls).collect()] == [2]


def test_protocol_share_sums_to_about_100(spark, odd):
    df = spark.read.parquet(f"{odd}/netflow_v9.parquet")
    total = traffic.protocol_share(df).agg(F.sum("pct_of_flows")).collect()[0][0]
    assert abs(total - 100) < 1
