"""Damaged and extreme input, all of it made up for the tests, with written-out results."""

import datetime as dt

import pytest

from flowlake.plans import ingest
from flowlake.sources import payloads

METRIC = '{"tags": {"telemetry_type": "netflow"}, "fields": {"src": "10.0.0.1", "dst": "10.0.0.2", "src_port": %s, "dst_port": 80}}'


def bodies(spark, texts):
    rows = [(i, dt.datetime(2026, 4, 6), "peer", "application/json", body) for i, body in enumerate(texts)]
    return spark.createDataFrame(
        rows, "payload_id bigint, received_at timestamp, sender string, content_type string, body string")


def test_a_body_is_one_complete_json_value(spark):
    good = ["null", "{}", "[1, 2]", '{"a": 1, "a": 2}', ' "text" ', "503", '["~end~"]']
    bad = ["", None, "503 Service Unavailable", '{"a": 1} xyz', "[1,2] ]", '{"metrics": []}{"metrics": []}', "1, 2",
           '1, "~end~"', "[1", "<html>", '{"a": 1}, ']
    kept, rejected = payloads.split_malformed(bodies(spark, good + bad))
    assert sorted(r.payload_id for r in kept.collect()) == list(range(len(good)))
    assert sorted(r.payload_id for r in rejected.collect()) == list(range(len(good), len(good) + len(bad)))
    assert kept.where("payload_id = 3").selectExpr("try_variant_get(doc, '$.a', 'int') AS a").first().a == 2


def run_ingest(spark, frame, folder, targets=None):
    targets = {t: str(folder / t) for t in ("netflow_v9", "event_logs", "snmp_traps")} | (targets or {})
    counts = ingest.ingest_payloads(frame, targets, str(folder / "quarantine"), str(folder / "staging"))
    return {r.table_name: (r.received, r.sent, r.errors) for r in counts.collect()}


def test_true_is_no_port(spark, tmp_path):
    counts = run_ingest(spark, bodies(spark, [METRIC % "443", METRIC % "true", METRIC % '"80"']), tmp_path)
    assert counts["netflow_v9"] == (3, 2, 1)
    assert {r.src_port for r in spark.read.parquet(str(tmp_path / "netflow_v9")).collect()} == {443, 80}
    assert spark.read.parquet(str(tmp_path / "quarantine")).select("payload_id").first()[0] == 1


def test_a_failed_table_has_sent_nothing(spark, tmp_path):
    (tmp_path / "file").write_text("a file where a table folder should be")
    blocked = str(tmp_path / "file" / "table")
    frame = bodies(spark, [METRIC % "443"] * 3)
    assert run_ingest(spark, frame, tmp_path, {"netflow_v9": blocked})["netflow_v9"] == (3, 0, 3)
    with pytest.raises(RuntimeError, match="quarantine"):
        ingest.ingest_payloads(frame, {t: str(tmp_path / f"more_{t}") for t in ("netflow_v9", "event_logs", "snmp_traps")},
                               blocked, str(tmp_path / "more_staging"))
