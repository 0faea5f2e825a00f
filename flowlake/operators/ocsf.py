"""Flows to OCSF 1.3.0 Network Activity events.

One ``select`` builds the nested event, so the mapping is a single projection
that whole-stage codegen fuses with the scan; batch backfills and streams use
the same function with different profiles and clocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import direction, direction_id
from flowlake.operators.common import as_time

# OCSF Network Activity constants: activity 6 Traffic in category 4 and class
# 4001, type_uid = class_uid * 100 + activity_id, informational and successful.
OCSF_VERSION = "1.3.0"
ACTIVITY = (6, "Traffic")
CATEGORY = (4, "Network Activity")
CLASS = (4001, "Network Activity")
TYPE_UID = 400106
SEVERITY = (1, "Informational")
STATUS = (1, "Success")

# The exporting product named in event metadata: the router vendor's flow export.
PRODUCT_NAME = "Cisco NetFlow"
VENDOR_NAME = "Cisco"
FEATURE_NAME = "Flexible NetFlow"

# Source columns kept in the nested events' raw_data.
RAW_KEYS = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol", "protocol_name",
            "in_bytes", "in_packets", "tcp_flags", "tos", "agent_host", "host")


def raw_json(keys=RAW_KEYS) -> Column:
    """JSON object of the named columns; NULL values are left out."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def raw_record_json(flows: DataFrame, keys=RAW_KEYS) -> DataFrame:
    """One ``raw_data`` JSON record per flow."""
    return flows.select(raw_json(keys).alias("raw_data"))


def constant_columns() -> list[Column]:
    return [
        F.lit(ACTIVITY[0]).alias("activity_id"), F.lit(ACTIVITY[1]).alias("activity_name"),
        F.lit(CATEGORY[0]).alias("category_uid"), F.lit(CATEGORY[1]).alias("category_name"),
        F.lit(CLASS[0]).alias("class_uid"), F.lit(CLASS[1]).alias("class_name"),
        F.lit(TYPE_UID).cast("bigint").alias("type_uid"),
        F.lit(SEVERITY[0]).alias("severity_id"), F.lit(SEVERITY[1]).alias("severity"),
        F.lit(STATUS[0]).alias("status_id"), F.lit(STATUS[1]).alias("status"),
    ]


def _endpoint(prefix: str) -> Column:
    return F.struct(
        F.col(f"{prefix}_ip").alias("ip"),
        F.col(f"{prefix}_port").alias("port"),
        F.struct(F.col(f"{prefix}_as").alias("number")).alias("autonomous_system"),
    )


def to_ocsf(flows: DataFrame, profile: str = "batch", now=None,
            product: str = PRODUCT_NAME, vendor: str = VENDOR_NAME,
            feature: str = FEATURE_NAME, raw_keys=RAW_KEYS) -> DataFrame:
    """One nested OCSF event per flow row, repeats included.

    ``time`` is the arrival time in epoch milliseconds; a flow without one takes
    ``now`` (the current time by default, which in a stream is the micro-batch's
    processing time). Direction follows the private-address ``profile``.
    """
    # Derived values are computed as plain columns first, so every struct field
    # below is a column reference: Catalyst can then fold a report's field
    # accesses back to these columns and prune the scan to what it uses.
    derived = flows.select(
        *[F.col(c) for c in flows.columns],
        F.unix_millis(F.coalesce(F.col("ingestion_time"), as_time(now))).alias("_time"),
        F.lower("protocol_name").alias("_protocol_name"),
        direction_id("src_ip", "dst_ip", profile).alias("_direction_id"),
        direction("src_ip", "dst_ip", profile).alias("_direction"),
        raw_json(raw_keys).alias("_raw_data"),
    )
    time = F.col("_time")
    return derived.select(
        *constant_columns(),
        time.alias("time"),
        F.col("flow_duration_ms").alias("duration"),
        _endpoint("src").alias("src_endpoint"),
        _endpoint("dst").alias("dst_endpoint"),
        F.struct(
            F.col("protocol").alias("protocol_num"),
            F.col("_protocol_name").alias("protocol_name"),
            F.col("_direction_id").alias("direction_id"),
            F.col("_direction").alias("direction"),
            F.col("tcp_flags").alias("tcp_flags"),
        ).alias("connection_info"),
        F.struct(F.col("in_bytes").alias("bytes_in"),
                 F.col("in_packets").alias("packets_in")).alias("traffic"),
        F.struct(
            F.lit(OCSF_VERSION).alias("version"),
            time.alias("logged_time"),
            F.struct(F.lit(product).alias("name"), F.lit(vendor).alias("vendor_name"),
                     F.struct(F.lit(feature).alias("name")).alias("feature")).alias("product"),
        ).alias("metadata"),
        F.col("_raw_data").alias("raw_data"),
    )
