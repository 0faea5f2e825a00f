"""Streams equal their batch counterparts and resume without loss or repeats."""

from pyspark.sql import functions as F

from flowlake.operators import ocsf, presets
from flowlake.plans import mapping, streams
from flowlake.streaming import flows as flow_streams


def test_bronze_copy_is_the_source(spark, odd):
    source = spark.read.parquet(f"{odd}/netflow_v9.parquet")
    copy = streams.stream_bronze_copy(spark, odd)
    assert copy.schema.simpleString() == source.schema.simpleString()
    assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0


def test_stream_ocsf_equals_batch_mapping(spark, odd):
    got = streams.stream_ocsf(spark, odd).drop("time", "metadata")
    flows = spark.read.parquet(f"{odd}/netflow_v9.parquet")
    want = ocsf.to_ocsf(flows, profile="stream").drop("time", "metadata")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pipeline_modes_agree(spark, odd):
    n = spark.read.parquet(f"{odd}/netflow_v9.parquet").count()
    for mode in ("triggered", "continuous"):
        rows = {r.table_name: r.row_count for r in streams.ocsf_streaming_job(spark, odd, mode).collect()}
        assert rows == {"netflow_stream": n, "netflow_ocsf_stream": n}


def test_stream_dedup_has_unique_keys(spark, odd):
    out = streams.stream_dedup_flows(spark, odd)
    keyed = out.where(F.col("ingestion_time").isNotNull())
    assert keyed.count() == keyed.select(*presets.DEDUP_KEY).distinct().count()
    batch = mapping.dedup_flows(spark, odd).where(F.col("ingestion_time").isNotNull())
    assert keyed.count() == batch.count()


def test_flat_stream_matches_batch_gold(spark, odd):
    got = streams.stream_flat_ocsf(spark, odd).where(F.col("time").isNotNull())
    assert got.count() == mapping.preset_flow_job(spark, odd).where(F.col("time").isNotNull()).count()


def test_restart_adds_only_new_rows(spark, odd, tmp_path):
    flows = spark.read.parquet(f"{odd}/netflow_v9.parquet")
    landing, base = str(tmp_path / "landing"), str(tmp_path / "pipeline")
    first = flows.where(F.coalesce(F.col("src_port") < 30000, F.lit(True)))
    second = flows.where(~F.coalesce(F.col("src_port") < 30000, F.lit(True)))
    first.write.parquet(landing)
    flow_streams.run_pipeline(spark, landing, base)
    flow_streams.resume_pipeline(spark, landing, base)
    assert spark.read.parquet(f"{base}/v1/netflow_ocsf_stream").count() == first.count()
    second.write.mode("append").parquet(landing)
    flow_streams.resume_pipeline(spark, landing, base)
    assert spark.read.parquet(f"{base}/v1/netflow_stream").count() == flows.count()
    assert spark.read.parquet(f"{base}/v1/netflow_ocsf_stream").count() == flows.count()


def test_continuous_payload_stream_stops_cleanly(spark, odd, tmp_path):
    from flowlake.streaming import ingest as ingest_streams

    body = spark.read.parquet(f"{odd}/metric_payloads.parquet").select("payload_id", "body")
    landing = str(tmp_path / "landing")
    body.write.partitionBy("payload_id").text(landing)
    queries = ingest_streams.stream_payload_ingest(spark, landing, str(tmp_path / "tables"),
                                                   trigger=ingest_streams.trigger_for("continuous", "1 second"))
    flow_streams.drain(queries)
    counts = {r.table_name: r.row_count for r in ingest_streams.sink_counts(
        spark, str(tmp_path / "tables"), ["netflow_v9", "event_logs", "snmp_traps", "quarantine"]).collect()}
    assert counts["netflow_v9"] > 0 and counts["quarantine"] > 0
