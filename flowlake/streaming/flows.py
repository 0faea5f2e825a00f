"""Flow streams: bronze copy, OCSF mapping, de-duplication and the flat preset.

Sources and targets are folders: a stream reads a folder of Parquet files (a
landing folder or another stream's sink) and appends to a Parquet file sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlake import schemas
from flowlake.operators import ocsf, presets

DEDUP_WATERMARK = "1 hour"


def read_flow_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """New flow rows under ``source`` as an append-only stream with the declared schema."""
    reader = spark.readStream.schema(schemas.FLOWS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def start_sink(df: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
               name: str | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet file sink; ``trigger`` defaults to availableNow."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(target)


def stream_bronze(spark: SparkSession, source: str, target: str, checkpoint: str,
                  trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Copy new flow rows, unchanged, into the bronze stream table."""
    return start_sink(read_flow_stream(spark, source, max_files), target, checkpoint, trigger)


def stream_ocsf(spark: SparkSession, source: str, target: str, checkpoint: str,
                trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Map new flow rows to nested OCSF events (profile stream), stateless and append-only.

    Rows without an arrival time take the micro-batch's processing time.
    """
    events = ocsf.to_ocsf(read_flow_stream(spark, source, max_files), profile="stream")
    return start_sink(events, target, checkpoint, trigger)


def pipeline_paths(base: str, version: str = "v1") -> dict[str, str]:
    return {
        "netflow_stream": f"{base}/{version}/netflow_stream",
        "netflow_ocsf_stream": f"{base}/{version}/netflow_ocsf_stream",
        "bronze_checkpoint": f"{base}/{version}/_checkpoints/netflow_stream",
        "ocsf_checkpoint": f"{base}/{version}/_checkpoints/netflow_ocsf_stream",
    }


def run_pipeline(spark: SparkSession, source: str, base: str, mode: str = "triggered",
                 version: str = "v1", interval: str = "10 seconds") -> list[StreamingQuery]:
    """Bronze copy, then OCSF mapping of the bronze table.

    ``triggered`` drains what is available through both stages and stops;
    ``continuous`` starts both stages on a processing-time trigger and returns
    the running queries.
    """
    paths = pipeline_paths(base, version)
    if mode == "triggered":
        bronze = stream_bronze(spark, source, paths["netflow_stream"], paths["bronze_checkpoint"])
        bronze.awaitTermination()
        mapped = stream_ocsf(spark, paths["netflow_stream"], paths["netflow_ocsf_stream"],
                             paths["ocsf_checkpoint"])
        mapped.awaitTermination()
        return [bronze, mapped]
    if mode == "continuous":
        trigger = {"processingTime": interval}
        bronze = stream_bronze(spark, source, paths["netflow_stream"], paths["bronze_checkpoint"], trigger)
        mapped = stream_ocsf(spark, paths["netflow_stream"], paths["netflow_ocsf_stream"],
                             paths["ocsf_checkpoint"], trigger)
        return [bronze, mapped]
    raise ValueError(f"mode must be triggered or continuous, not {mode!r}")


def drain(queries: list[StreamingQuery]) -> None:
    """Let running queries consume everything available, in order, then stop them."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()


def resume_pipeline(spark: SparkSession, source: str, base: str, full_refresh: bool = False,
                    version: str = "v1") -> str:
    """Restart the pipeline from its checkpoints, or rebuild it under a new version.

    A full refresh never touches the old folders: it writes new targets and
    checkpoints under a fresh version and returns that version.
    """
    if full_refresh:
        version = f"refresh-{uuid.uuid4().hex[:8]}"
    run_pipeline(spark, source, base, "triggered", version)
    return version


def dedup_stream(flows: DataFrame, key=presets.DEDUP_KEY, watermark: str = DEDUP_WATERMARK) -> DataFrame:
    """Drop repeats of the preset key within the watermark, keeping the first arrival.

    The key includes the event-time column, so Spark evicts a key's state once
    the watermark passes it; rows older than the watermark are dropped.
    """
    return flows.withWatermark("ingestion_time", watermark).dropDuplicates(list(key))


def stream_dedup_flows(spark: SparkSession, source: str, target: str, checkpoint: str,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    return start_sink(dedup_stream(read_flow_stream(spark, source, max_files)), target, checkpoint, trigger)


def stream_flat_ocsf(spark: SparkSession, source: str, target: str, checkpoint: str,
                     trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """The flow preset as a stream: watermark dedup, bronze, silver and flat gold."""
    deduped = dedup_stream(read_flow_stream(spark, source, max_files))
    gold = presets.preset_gold(presets.preset_silver(presets.preset_bronze(deduped)))
    return start_sink(gold, target, checkpoint, trigger)
