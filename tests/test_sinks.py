"""Sinks: isolated appends, bounded archive files, and nested versus flat OCSF."""

import glob
import json

from pyspark.sql import functions as F

from flowlake.operators import ocsf, presets
from flowlake.plans import ingest


def test_one_failing_table_does_not_stop_the_others(spark, odd, tmp_path):
    blocked = tmp_path / "not_a_folder"
    blocked.write_text("a file where a table folder should be")
    targets = {"netflow_v9": str(blocked / "netflow_v9"), "event_logs": str(tmp_path / "event_logs"),
               "snmp_traps": str(tmp_path / "snmp_traps")}
    body = spark.read.parquet(f"{odd}/metric_payloads.parquet")
    counts = {r.table_name: r.sent for r in ingest.ingest_payloads(
        body, targets, str(tmp_path / "quarantine"), str(tmp_path / "staging")).collect()}
    assert spark.read.parquet(targets["event_logs"]).count() == counts["event_logs"]
    assert spark.read.parquet(targets["snmp_traps"]).count() == counts["snmp_traps"]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0


def test_nested_equals_flat_apart_from_raw_data_and_null_times(spark, odd):
    flows = spark.read.parquet(f"{odd}/netflow_v9.parquet").where(F.col("ingestion_time").isNotNull())
    nested = ocsf.to_ocsf(flows, profile="stream")
    flat_from_nested = nested.select(
        *[c for c in ocsf.constant_columns()], "time", "duration",
        F.col("src_endpoint.ip"), F.col("src_endpoint.port"), F.col("src_endpoint.autonomous_system.number"),
        F.col("dst_endpoint.ip"), F.col("dst_endpoint.port"), F.col("dst_endpoint.autonomous_system.number"),
        F.col("connection_info.protocol_num"), F.col("connection_info.protocol_name"),
        F.col("connection_info.direction_id"), F.col("connection_info.direction"),
        F.col("connection_info.tcp_flags"), F.col("traffic.bytes_in"), F.col("traffic.packets_in"),
        F.col("metadata.version"), F.col("metadata.logged_time"), F.col("metadata.product.name"),
        F.col("metadata.product.vendor_name"), F.col("metadata.product.feature.name"))
    gold = presets.preset_gold(presets.preset_silver(presets.preset_bronze(flows))).drop("raw_data")
    a = flat_from_nested.toDF(*gold.columns)
    assert a.exceptAll(gold).count() == 0 and gold.exceptAll(a).count() == 0
