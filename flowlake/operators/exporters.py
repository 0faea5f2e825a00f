"""What NetFlow v5 exporters sent: records lost on the way, and the traffic behind sampled flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.sources.netflow_v5 import WRAP, decode_netflow_v5, with_header

#: Datagrams are compared within stretches of so many seconds, then the stretches' edges.
STRETCH_SECONDS = 3600
#: The low bits of the sampling field are the rate, the others the mode.
RATE_BITS = (1 << 14) - 1


def exporter_flow_loss(datagrams: DataFrame) -> DataFrame:
    """Per exporter: datagrams, received and lost records, gaps and restarts, and the share lost in percent.

    A datagram's header says how many records its exporter had sent before,
    modulo 2^32. What the next one says beyond this one's records was lost. A
    jump of 2^31 and more is a restarted counter and loses nothing. Datagrams
    are taken by export time; invalid ones don't count, so their records are lost.

    Neighbours are compared within an hour first, then the last datagram of an
    hour with the first of the next, so a busy exporter is many tasks' work.
    """
    valid = with_header(datagrams).where("error IS NULL").select(
        "exporter", F.floor(F.col("unix_secs") / STRETCH_SECONDS).alias("stretch"),
        F.struct("unix_secs", "unix_nsecs", "datagram_id", "flow_sequence", "count").alias("sent"))
    in_order = Window.partitionBy("exporter", "stretch").orderBy("sent")
    within = valid.withColumn("next", F.lead("sent").over(in_order))
    stretches = within.groupBy("exporter", "stretch").agg(
        F.count(F.lit(1)).alias("datagrams"), F.sum("sent.count").alias("received_records"), *_losses(),
        F.min("sent").alias("first"), F.max("sent").alias("last"))
    edges = stretches.withColumn("next", F.lead("first").over(Window.partitionBy("exporter").orderBy("stretch")))
    jump = _jump("last")
    total = F.col("received_records") + F.col("lost_records")
    return (edges.groupBy("exporter").agg(
        F.sum("datagrams").alias("datagrams"), F.sum("received_records").alias("received_records"),
        (F.sum("gaps") + F.count_if(_is_gap(jump))).alias("gaps"),
        (F.sum("lost_records") + F.coalesce(F.sum(F.when(_is_gap(jump), jump)), F.lit(0))).alias("lost_records"),
        (F.sum("restarts") + F.count_if(jump >= WRAP // 2)).alias("restarts"))
        # Whole numbers round halves up without error.
        .withColumn("loss_pct", F.when(total > 0, F.floor((20_000 * F.col("lost_records") + total) / (2 * total)) / 100)))


def _jump(sent: str) -> Column:
    return F.pmod(F.col("next.flow_sequence") - F.col(f"{sent}.flow_sequence") - F.col(f"{sent}.count"), F.lit(WRAP))


def _is_gap(jump: Column) -> Column:
    return (jump > 0) & (jump < WRAP // 2)


def _losses() -> list[Column]:
    jump = _jump("sent")
    return [F.count_if(_is_gap(jump)).alias("gaps"),
            F.coalesce(F.sum(F.when(_is_gap(jump), jump)), F.lit(0)).alias("lost_records"),
            F.count_if(jump >= WRAP // 2).alias("restarts")]


def sampled_traffic(datagrams: DataFrame) -> DataFrame:
    """Per exporter and hour of flow end: flows, bytes and packets as reported, and scaled up by the sampling rate.

    A router that samples one packet in ``n`` says so in the header of its
    datagrams. Rate 0 means no sampling. Numbers of flows are not scaled, as a
    sampled flow still is one flow.
    """
    rate = F.greatest(F.col("sampling_interval").bitwiseAND(RATE_BITS), F.lit(1))
    records = decode_netflow_v5(datagrams, keep=("sampling_interval",)).withColumn("rate", rate)
    return records.groupBy("exporter", F.date_trunc("hour", F.timestamp_millis("flow_end_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("flow_count"), F.count_if(F.col("rate") > 1).alias("sampled_flows"),
        F.sum("in_bytes").alias("reported_bytes"), F.sum("in_packets").alias("reported_packets"),
        F.sum(F.col("in_bytes") * F.col("rate")).alias("estimated_bytes"),
        F.sum(F.col("in_packets") * F.col("rate")).alias("estimated_packets"))
