"""Approximate distinct counts for reports at scale.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``). A
sketch is exact while a group is small (it keeps the hashed values themselves)
and never grows past 2^lg_k registers, so memory per group is bounded however
hot the group is, and partial sketches merge before and after the shuffle.
With the default lg_k = 14 the relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions import gb
from flowlake.operators.detect import scan_risk
from flowlake.operators.traffic import hour_label

LG_K = 14


def approx_distinct(column: str, lg_k: int = LG_K, text: bool = False):
    """Estimated distinct non-NULL values of ``column``.

    Sketches skip empty strings, so text values get a one-character prefix:
    the mapping is one-to-one, keeps NULL as NULL and counts '' like any value.
    """
    value = F.concat(F.lit("~"), F.col(column)) if text else F.col(column)
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def approx_port_scans(flows: DataFrame, threshold: int = 20, medium: int = 20, high: int = 50,
                      critical: int = 100, lg_k: int = LG_K) -> DataFrame:
    """Every source whose estimated distinct destination ports exceed ``threshold``."""
    agg = (flows.groupBy("src_ip")
           .agg(approx_distinct("dst_port", lg_k).alias("est_dst_ports"),
                F.count(F.lit(1)).alias("flow_count"))
           .where(F.col("est_dst_ports") > threshold))
    return agg.select("src_ip", "est_dst_ports", "flow_count",
                      scan_risk(F.col("est_dst_ports"), medium, high, critical).alias("scan_risk"))


def approx_hourly_traffic(flows: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Hourly trend with exact counts and sums and estimated distinct addresses."""
    return (flows.groupBy(hour_label().alias("hour"))
            .agg(F.count(F.lit(1)).alias("flow_count"),
                 gb(F.sum("in_bytes")).alias("total_gb"),
                 F.sum("in_packets").alias("total_packets"),
                 approx_distinct("src_ip", lg_k, text=True).alias("est_src_ips"),
                 approx_distinct("dst_ip", lg_k, text=True).alias("est_dst_ips"))
            .orderBy(F.col("hour").asc_nulls_first()))
