"""The command-line runner lists jobs and writes a job's result."""

from flowlake.__main__ import jobs, main


def test_jobs_include_reports_and_ingest():
    names = set(jobs())
    assert {"port_scans", "payload_ingest_job", "daily_runbook", "stream_ocsf"} <= names


def test_run_writes_result(spark, odd, tmp_path, capsys):
    out = str(tmp_path / "scans")
    assert main(["run", "port_scans", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("src_ip").distinct().count()
    assert main(["run", "no_such_job", odd]) == 2


def test_ingest_stamps_the_time_given(spark, odd, tmp_path):
    out = str(tmp_path / "flows")
    assert main(["run", "flows_from_payloads", odd, "--out", out, "--now", "2027-01-02T03:04:05"]) == 0
    stamps = spark.read.parquet(out).selectExpr("cast(ingestion_time as string) t").distinct().collect()
    assert [r.t for r in stamps] == ["2027-01-02 03:04:05"]
