"""Checkpointed ingest streams over landed payload, datagram and syslog files.

A micro-batch is processed exactly as the batch jobs do, with
``ingestion_time`` the micro-batch's processing time. Payloads are parsed once
for all tables, by one query that adds each batch to them once. Datagrams and
frames have a query, checkpoint and file sink for each table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlake.operators import ingest
from flowlake.plans.ingest import COLLECTOR_NAME, LANDING_NAMES, quarantine_rows, stage_metrics
from flowlake.sources import netflow_v5, payloads, syslog
from flowlake.sources.once import write_once
from flowlake.streaming.flows import start_sink

DATAGRAM_SCHEMA = "datagram_id bigint, exporter string, received_at timestamp, packet binary"
FRAME_SCHEMA = "frame_id bigint, peer string, received_at timestamp, frame string"


def _now():
    return F.current_timestamp()


def read_payload_stream(spark: SparkSession, landing: str, max_files: int = 100) -> DataFrame:
    raw = (spark.readStream.schema(payloads.FILE_SCHEMA).option("maxFilesPerTrigger", max_files)
           .option("recursiveFileLookup", True).format("binaryFile").load(landing))
    return payloads.payloads_of_files(raw)


def take_payloads(batch: DataFrame, number: int, base: str) -> None:
    """Add one micro-batch of payloads to the landing tables and the quarantine below ``base``.

    The bodies are parsed once, into a staging folder that all four tables are
    made from. A batch that the stream repeats after a failure adds no row twice.
    """
    now = dt.datetime.now(dt.timezone.utc)
    staged = stage_metrics(batch, f"{base}/staging/{number}-{uuid.uuid4().hex}")
    routed = ingest.route_metrics(staged.where("NOT malformed"))
    typed = {t: ingest.typed_rows(routed, t, now) for t in ingest.ROUTES.values()}
    outputs = {t: ingest.landing_rows(rows, LANDING_NAMES[t]) for t, rows in typed.items()}
    write_once(batch.sparkSession, base, str(number), outputs | {"quarantine": quarantine_rows(staged, typed)})


def trigger_for(mode: str = "triggered", interval: str = "10 seconds") -> dict:
    """``triggered`` drains what is available and stops; ``continuous`` runs every ``interval``."""
    if mode == "triggered":
        return {"availableNow": True}
    if mode == "continuous":
        return {"processingTime": interval}
    raise ValueError(f"mode must be triggered or continuous, not {mode!r}")


def _start_all(outputs: dict[str, DataFrame], base: str, trigger: dict | None) -> list[StreamingQuery]:
    return [start_sink(df, f"{base}/{name}", f"{base}/_checkpoints/{name}", trigger, name=None)
            for name, df in outputs.items()]


def stream_payload_ingest(spark: SparkSession, landing: str, base: str, trigger: dict | None = None,
                          max_files: int = 100) -> list[StreamingQuery]:
    """Ingest payload files as they land; ``trigger`` defaults to draining and stopping.

    Read the tables with :func:`flowlake.sources.once.read_once`, which leaves
    out what a failed attempt has written.
    """
    stream = read_payload_stream(spark, landing, max_files)
    return [stream.writeStream.foreachBatch(lambda batch, number: take_payloads(batch, number, base))
            .option("checkpointLocation", f"{base}/_checkpoints/payloads")
            .trigger(**(trigger or {"availableNow": True})).start()]


def stream_datagram_ingest(spark: SparkSession, landing: str, base: str, trigger: dict | None = None,
                           max_files: int = 10, collector: str = COLLECTOR_NAME) -> list[StreamingQuery]:
    """Decode datagram files as they land into flows, rejecting invalid datagrams."""
    stream = (spark.readStream.schema(DATAGRAM_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(landing))
    flows = netflow_v5.datagram_flows(netflow_v5.decode_netflow_v5(stream), _now(), collector)
    return _start_all({"netflow_v9": flows, "quarantine": netflow_v5.rejected_datagrams(stream)},
                      base, trigger)


def stream_syslog_ingest(spark: SparkSession, landing: str, base: str, trigger: dict | None = None,
                         max_files: int = 10, collector: str = COLLECTOR_NAME) -> list[StreamingQuery]:
    """Parse syslog frame files (JSON lines) as they land into logs; quarantine the rest."""
    stream = (spark.readStream.schema(FRAME_SCHEMA).option("maxFilesPerTrigger", max_files)
              .json(landing))
    parsed = syslog.parse_syslog(stream)
    rejects = parsed.where(~F.col("parsed")).select(
        "frame_id", "peer", "received_at", "frame", F.lit("not an RFC 5424 version 1 frame").alias("reason"))
    return _start_all({"event_logs": syslog.syslog_logs(parsed, _now(), collector), "quarantine": rejects},
                      base, trigger)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def read_sink(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A file sink's table, read through its commit log."""
    return spark.read.parquet(f"{base}/{name}")


def sink_counts(spark: SparkSession, base: str, names, read=read_sink) -> DataFrame:
    """Row count of each table below ``base``."""
    parts = [read(spark, base, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
