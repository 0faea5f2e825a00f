"""Port-scan alerts while flows arrive: one for each source and hour, as soon as the hour's ports pass a limit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlake.streaming.flows import read_flow_stream

ALERTS = "src_ip string, hour timestamp, unique_dst_ports bigint"


def scan_alerts(flows: DataFrame, threshold: int = 20, lateness: str = "14 days") -> DataFrame:
    """The sources and UTC hours with flows to more than ``threshold`` distinct ports, as soon as they have them.

    ``flows`` is a stream, and the result one for output mode update: an hour
    comes again whenever more of its flows arrive. Late flows count towards
    their own hour, unless they are more than ``lateness`` behind the latest
    arrival. The state of a source and hour is its distinct ports, and is
    dropped when no flow can reach the hour any more. Repeated ports are thrown
    out before the shuffle, so a busy source sends few rows to the task that
    keeps its state. Flows without source, port or arrival time don't count.
    """
    # Times are the starts of hours here, so the watermark leaves an hour more.
    return (flows.select("src_ip", "dst_port", F.date_trunc("hour", "ingestion_time").alias("hour")).dropna()
            .withWatermark("hour", f"{lateness} 1 hour").groupBy("src_ip", "hour")
            .agg(F.size(F.collect_set("dst_port")).cast("bigint").alias("unique_dst_ports"))
            .where(F.col("unique_dst_ports") > threshold))


def add_alerts(found: DataFrame, target: str) -> None:
    """Append the sources and hours in ``found`` that the alert table at ``target`` lacks.

    So an alert is raised once, also when a batch is repeated after a failure.
    """
    raised = found.sparkSession.read.schema(ALERTS).parquet(target)
    found.join(raised, ["src_ip", "hour"], "left_anti").write.mode("append").parquet(target)


def stream_scan_alerts(spark: SparkSession, sources: Sequence[str], target: str, checkpoint: str,
                       threshold: int = 20, lateness: str = "14 days", trigger: dict | None = None,
                       max_files: int | None = None) -> StreamingQuery:
    """Add :func:`scan_alerts` over the flow folders ``sources`` to the alert table at ``target``, each once.

    ``unique_dst_ports`` is the number known when the alert was raised.
    ``trigger`` defaults to draining what has landed. A restart with the same
    ``checkpoint`` goes on where the last run ended and repeats no alert.
    """
    spark.createDataFrame([], ALERTS).write.mode("ignore").parquet(target)
    flows = reduce(DataFrame.unionByName, [read_flow_stream(spark, s, max_files) for s in sources])
    return (scan_alerts(flows, threshold, lateness).writeStream.outputMode("update")
            .foreachBatch(lambda found, _: add_alerts(found, target))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
