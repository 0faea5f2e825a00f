"""Lookups, presets, de-duplication and OCSF-derived reports agree with their SQL statements."""

import json

import pytest
from pyspark.sql import functions as F

from flowlake.functions import addresses
from flowlake.plans import mapping, reports
from tests.helpers import assert_rows_equal, rows_of_spark, rows_of_sql

CASES = [
    (mapping.private_address_flags, mapping.PRIVATE_ADDRESS_FLAGS_SQL, False),
    (mapping.flow_direction, mapping.FLOW_DIRECTION_SQL, False),
    (mapping.service_names, mapping.SERVICE_NAMES_SQL, False),
    (mapping.protocol_numbers, mapping.PROTOCOL_NUMBERS_SQL, False),
    (mapping.dedup_flows, mapping.DEDUP_FLOWS_SQL, False),
    (mapping.preset_bronze, mapping.PRESET_BRONZE_SQL, False),
    (mapping.preset_silver, mapping.PRESET_SILVER_SQL, False),
    (mapping.largest_flat_events, mapping.LARGEST_FLAT_EVENTS_SQL, True),
    (reports.direction_totals, reports.DIRECTION_TOTALS_SQL, True),
    (reports.direction_by_protocol, reports.DIRECTION_BY_PROTOCOL_SQL, True),
    (reports.suspicious_inbound, reports.SUSPICIOUS_INBOUND_SQL, True),
    (reports.latest_events, reports.LATEST_EVENTS_SQL, True),
    (reports.largest_events, reports.LARGEST_EVENTS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_mapping_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_rows_equal(rows_of_spark(job(spark, tables_dir)), rows_of_sql(tables_dir, sql), ordered)


def test_private_profiles_on_edge_addresses(spark):
    ips = ["172.15.0.1", "172.16.0.1", "172.31.0.1", "172.32.0.1", "172.2.0.1", "172.217.14.99",
           "100.1.1.1", "fe80::1", "", None, "10.0.0.256", "010.1.1.1", "192.168.1.1"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = {r.ip: r for r in df.select(
        "ip", *[addresses.is_private("ip", p).alias(p) for p in addresses.ALL_PROFILES]).collect()}
    import ipaddress
    nets = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]
    for ip in ips:
        row = got[ip]
        if ip is None:
            assert all(row[p] is None for p in addresses.ALL_PROFILES)
            continue
        try:
            addr = ipaddress.IPv4Address(ip)
            want = any(addr in n for n in nets)
        except ValueError:
            want = False
        assert row["rfc1918"] == want, ip
        for p, prefixes in addresses.PROFILES.items():
            assert row[p] == any(ip.startswith(x) for x in prefixes), (ip, p)
    assert got["172.217.14.99"]["stream"] and not got["172.217.14.99"]["rfc1918"]
    assert got["172.16.0.1"]["batch"] and not got["172.16.0.1"]["runbook"]


def test_raw_record_json_omits_nulls(spark, odd):
    rows = mapping.raw_record_json(spark, odd).collect()
    flows = spark.read.parquet(f"{odd}/netflow_v9.parquet").collect()
    assert len(rows) == len(flows)
    for raw, flow in zip(rows, flows):
        want = {k: flow[k] for k in mapping.ocsf.RAW_KEYS if flow[k] is not None}
        assert json.loads(raw.raw_data) == want


def test_backfill_append_twice_doubles_and_overwrite_keeps_one(spark, odd, tmp_path):
    flows = spark.read.parquet(f"{odd}/netflow_v9.parquet")
    target = str(tmp_path / "ocsf")
    mapping.backfill_ocsf(flows, target)
    mapping.backfill_ocsf(flows, target)
    assert spark.read.parquet(target).count() == 2 * flows.count()
    mapping.backfill_ocsf(flows, target, mode="overwrite")
    events = spark.read.parquet(target)
    assert events.count() == flows.count()
    assert events.where(F.col("time").isNull()).count() == 0


def test_preset_flow_job_equals_dedup_then_gold(spark, odd):
    gold = mapping.preset_flow_job(spark, odd)
    assert gold.count() == mapping.dedup_flows(spark, odd).count()
    assert len(gold.columns) == 32


def test_apply_preset_yaml_matches_gold(spark, odd):
    a = mapping.apply_preset(spark, odd).drop("raw_data")
    b = mapping.preset_gold(spark, odd).drop("raw_data")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
