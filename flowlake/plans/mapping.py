"""Mapping jobs: lookups, OCSF backfill, presets and de-duplication over ``tables_dir``."""

from __future__ import annotations

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions import addresses, protocol_number, service_name
from flowlake.operators import health, ocsf, presets, traffic
from flowlake.plans.reports import flows_of
from flowlake.session import run_dir
from flowlake.sources import sinks
from flowlake.sources.tables import landing_tables


def private_address_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address seen in flows, labelled under each private-address profile."""
    flows = flows_of(spark, tables_dir)
    ips = (flows.select(F.col("src_ip").alias("ip"))
           .union(flows.select(F.col("dst_ip").alias("ip")))
           .where(F.col("ip").isNotNull()).distinct())
    return ips.select("ip", *[F.coalesce(addresses.is_private("ip", p), F.lit(False)).alias(p)
                              for p in addresses.ALL_PROFILES],
                      addresses.ip_type("ip").alias("ip_type"))


def flow_direction(spark: SparkSession, tables_dir: str, profile: str = "batch") -> DataFrame:
    """Direction of every distinct source-destination pair under ``profile``."""
    pairs = flows_of(spark, tables_dir).select("src_ip", "dst_ip").distinct()
    return pairs.select("src_ip", "dst_ip",
                        addresses.direction_id("src_ip", "dst_ip", profile).alias("direction_id"),
                        addresses.direction("src_ip", "dst_ip", profile).alias("direction"))


def service_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service name of every destination port seen in flows."""
    ports = flows_of(spark, tables_dir).select("dst_port").distinct()
    return ports.select("dst_port", service_name("dst_port").alias("service_name"))


def protocol_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IANA number of every protocol name and number pair seen in flows."""
    pairs = flows_of(spark, tables_dir).select("protocol_name", "protocol").distinct()
    return pairs.select("protocol_name", "protocol",
                        protocol_number("protocol_name", "protocol").alias("protocol_number"))


def raw_record_json(spark: SparkSession, tables_dir: str, keys=ocsf.RAW_KEYS) -> DataFrame:
    """Each flow's chosen columns as a JSON record without NULLs."""
    return ocsf.raw_record_json(flows_of(spark, tables_dir), keys)


def backfill_ocsf(flows: DataFrame, target: str, mode: str = "append", now=None,
                  fmt: str = "parquet", **names) -> None:
    """Map every flow row to a nested OCSF event and write it to ``target``.

    Appending twice doubles every event, as rerunning a plain insert does;
    ``mode="overwrite"``, only when the caller asks for it, replaces the
    target's events so one copy remains. A ``rebalance`` hint evens out the
    written file sizes; it stands before the mapping, where rows are narrower.
    """
    events = ocsf.to_ocsf(flows.hint("rebalance"), profile="batch", now=now, **names)
    sinks.write_table(events, target, mode, fmt)


def backfill_ocsf_job(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Backfill the flow table into a new OCSF events table and return its rows."""
    target = f"{run_dir(spark, 'backfill-ocsf')}/netflow_ocsf"
    backfill_ocsf(flows_of(spark, tables_dir), target, now=now)
    return spark.read.parquet(target)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and target row counts after one backfill into an empty events table."""
    events = backfill_ocsf_job(spark, tables_dir)
    return health.reconcile_counts(flows_of(spark, tables_dir), events)


def create_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Create the telemetry schema in a new folder, load the landing tables, list the columns.

    Creation skips tables that exist, so only the first run creates and loads.
    """
    folder = run_dir(spark, "telemetry-db")
    database = database or "telemetry_" + folder.rsplit("-", 1)[-1]
    existing = {t.name for t in spark.catalog.listTables(database)} \
        if spark.catalog.databaseExists(database) else set()
    listing = sinks.create_tables(spark, database, location=folder)
    for name, df in landing_tables(spark, tables_dir).items():
        if name not in existing:
            df.write.insertInto(f"`{database}`.`{name}`")
    return listing


def dedup_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flow per arrival time and 5-tuple, with a deterministic survivor."""
    return presets.dedup_flows(flows_of(spark, tables_dir))


def preset_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stage of the flow preset over the flow table."""
    return presets.preset_bronze(flows_of(spark, tables_dir))


def preset_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stage (lower-cased protocol, direction) over bronze."""
    return presets.preset_silver(preset_bronze(spark, tables_dir))


def preset_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat 32-column OCSF rows over silver."""
    return presets.preset_gold(preset_silver(spark, tables_dir))


def largest_flat_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Flat OCSF rows that carried the most bytes, without the raw record."""
    return traffic.largest_flat_events(preset_gold(spark, tables_dir), k)


def mapping_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, bytes and sources of the nested and preset mappings."""
    flows = flows_of(spark, tables_dir)
    nested = ocsf.to_ocsf(flows, profile="batch")
    silver = presets.preset_silver(presets.preset_bronze(flows))
    return health.mapping_parity(nested, silver)


def preset_flow_job(spark: SparkSession, tables_dir: str, spec=None) -> DataFrame:
    """Run the flow preset end to end and return the gold rows written.

    Flows are de-duplicated on the preset key before bronze renames
    ``protocol``; silver is written as ``netflow_normalized`` and gold, built
    from the written silver table, as ``network_activity``.
    """
    spec = presets.load_preset(spec) if spec is not None else presets.flow_preset()
    folder = run_dir(spark, "preset-flow")
    stages = presets.apply_preset(flows_of(spark, tables_dir), spec, deduplicate=True)
    silver_name = spec["silver"]["transform"][0]["output"]
    gold_stage = spec["gold"][0]
    stages[silver_name].write.parquet(f"{folder}/{silver_name}")
    silver = spark.read.parquet(f"{folder}/{silver_name}")
    presets.run_fields(silver, gold_stage["fields"]).write.parquet(f"{folder}/{gold_stage['output']}")
    return spark.read.parquet(f"{folder}/{gold_stage['output']}")


def apply_preset(spark: SparkSession, tables_dir: str, preset: str | None = None) -> DataFrame:
    """Apply a preset given as YAML text or a file (the built-in flow preset by default)."""
    text = preset if preset is not None else yaml.safe_dump(presets.flow_preset(), sort_keys=False)
    spec = presets.load_preset(text)
    outputs = presets.apply_preset(flows_of(spark, tables_dir), spec)
    return outputs[spec["gold"][-1]["output"]]


# The *_SQL constants state each query's expected rows in DuckDB SQL over the
# landing tables; the tests compare the Spark results with them.
def _private_sql(column: str, profile: str) -> str:
    return "(" + " OR ".join(f"starts_with({column}, '{p}')"
                             for p in addresses.PROFILES[profile]) + ")"


def _direction_sql(profile: str, values=("2", "1", "0")) -> str:
    return (f"CASE WHEN {_private_sql('src_ip', profile)} THEN {values[0]} "
            f"WHEN {_private_sql('dst_ip', profile)} THEN {values[1]} ELSE {values[2]} END")


_DIRECTION_NAMES = ("'Outbound'", "'Inbound'", "'Unknown'")

PRIVATE_ADDRESS_FLAGS_SQL = f"""
WITH ips AS (SELECT src_ip AS ip FROM netflow_v9 UNION SELECT dst_ip FROM netflow_v9)
SELECT ip,
       {_private_sql('ip', 'runbook')} AS runbook,
       {_private_sql('ip', 'batch')} AS batch,
       {_private_sql('ip', 'stream')} AS stream,
       regexp_full_match(ip, '{addresses.RFC1918_PATTERN}') AS rfc1918,
       CASE WHEN {_private_sql('ip', 'runbook')} THEN 'Internal' ELSE 'External' END AS ip_type
FROM ips WHERE ip IS NOT NULL
"""

FLOW_DIRECTION_SQL = f"""
SELECT src_ip, dst_ip, {_direction_sql('batch')} AS direction_id,
       {_direction_sql('batch', _DIRECTION_NAMES)} AS direction
FROM (SELECT DISTINCT src_ip, dst_ip FROM netflow_v9)
"""

SERVICE_NAMES_SQL = f"""
SELECT dst_port, {traffic.SERVICE_NAME_SQL_CASE} AS service_name
FROM (SELECT DISTINCT dst_port FROM netflow_v9)
"""

PROTOCOL_NUMBERS_SQL = """
SELECT protocol_name, protocol,
       COALESCE(CASE lower(protocol_name) WHEN 'tcp' THEN 6 WHEN 'udp' THEN 17 WHEN 'icmp' THEN 1
                WHEN 'igmp' THEN 2 WHEN 'gre' THEN 47 WHEN 'esp' THEN 50 END, protocol)
         AS protocol_number
FROM (SELECT DISTINCT protocol_name, protocol FROM netflow_v9)
"""

DEDUP_FLOWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ingestion_time, src_ip, dst_ip, src_port, dst_port, protocol
    ORDER BY in_bytes DESC NULLS LAST, protocol_name ASC NULLS FIRST, in_packets ASC NULLS FIRST,
             flow_duration_ms ASC NULLS FIRST, src_as ASC NULLS FIRST, dst_as ASC NULLS FIRST,
             input_snmp ASC NULLS FIRST, output_snmp ASC NULLS FIRST, next_hop ASC NULLS FIRST,
             tcp_flags ASC NULLS FIRST, tos ASC NULLS FIRST, agent_host ASC NULLS FIRST,
             flow_start_ms ASC NULLS FIRST, flow_end_ms ASC NULLS FIRST, host ASC NULLS FIRST) AS rn
  FROM netflow_v9)
WHERE rn = 1
"""

PRESET_BRONZE_SQL = """
SELECT ingestion_time, src_ip, dst_ip, src_port, dst_port, protocol AS protocol_num, protocol_name,
       in_bytes, in_packets, tcp_flags, tos, flow_duration_ms, src_as, dst_as, agent_host,
       host AS collector_host
FROM netflow_v9
"""

PRESET_SILVER_SQL = f"""
SELECT src_ip, dst_ip, src_port, dst_port, protocol AS protocol_num, lower(protocol_name) AS protocol_name,
       in_bytes, in_packets, tcp_flags, tos, flow_duration_ms, src_as, dst_as, agent_host,
       host AS collector_host, ingestion_time,
       {_direction_sql('stream')} AS direction_id,
       {_direction_sql('stream', _DIRECTION_NAMES)} AS direction
FROM netflow_v9
"""

_FLAT_COLUMNS = [f["name"] for f in presets.flow_preset()["gold"][0]["fields"]][:-1]

LARGEST_FLAT_EVENTS_SQL = f"""
SELECT 6 AS activity_id, 'Traffic' AS activity_name, 4 AS category_uid,
       'Network Activity' AS category_name, 4001 AS class_uid, 'Network Activity' AS class_name,
       CAST(400106 AS BIGINT) AS type_uid, 1 AS severity_id, 'Informational' AS severity,
       1 AS status_id, 'Success' AS status, (epoch_us(ingestion_time) // 1000) AS time,
       flow_duration_ms AS duration, src_ip AS src_endpoint__ip, src_port AS src_endpoint__port,
       src_as AS src_endpoint__autonomous_system__number, dst_ip AS dst_endpoint__ip,
       dst_port AS dst_endpoint__port, dst_as AS dst_endpoint__autonomous_system__number,
       protocol AS connection_info__protocol_num, lower(protocol_name) AS connection_info__protocol_name,
       {_direction_sql('stream')} AS connection_info__direction_id,
       {_direction_sql('stream', _DIRECTION_NAMES)} AS connection_info__direction,
       tcp_flags AS connection_info__tcp_flags, in_bytes AS traffic__bytes_in,
       in_packets AS traffic__packets_in, '1.3.0' AS metadata__version,
       (epoch_us(ingestion_time) // 1000) AS metadata__logged_time,
       '{ocsf.PRODUCT_NAME}' AS metadata__product__name,
       '{ocsf.VENDOR_NAME}' AS metadata__product__vendor_name,
       '{ocsf.FEATURE_NAME}' AS metadata__product__feature__name
FROM netflow_v9
ORDER BY traffic__bytes_in DESC NULLS LAST, {", ".join(
    f"{c} ASC NULLS FIRST" for c in _FLAT_COLUMNS if c != "traffic__bytes_in")}
LIMIT 10
"""
