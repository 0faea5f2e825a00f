"""Batches that are added once: payload micro-batches and loads of the hourly summary."""

import pytest
from pyspark.sql import functions as F

from flowlake.operators import rollup
from flowlake.plans import ingest, reports
from flowlake.sources.once import read_once, write_once
from flowlake.streaming import ingest as ingest_streams
from tests.helpers import assert_rows_equal, rows_of_spark, rows_of_sql
from tests.test_plans import formatted

TABLES = ["netflow_v9", "event_logs", "snmp_traps", "quarantine"]


def test_failed_attempts_are_not_seen(spark, tmp_path):
    base, broken = str(tmp_path), spark.range(1).select(F.raise_error(F.lit("broken on purpose")).alias("id"))
    with pytest.raises(Exception, match="broken on purpose"):
        write_once(spark, base, "a", {"first": spark.range(3), "second": broken})
    assert write_once(spark, base, "a", {"first": spark.range(3), "second": spark.range(5)})
    assert not write_once(spark, base, "a", {"first": spark.range(7), "second": spark.range(7)})
    assert write_once(spark, base, "it's b", {"first": spark.range(10, 12), "second": spark.range(0)})
    assert sorted(r.id for r in read_once(spark, base, "first").collect()) == [0, 1, 2, 10, 11]
    assert read_once(spark, base, "second").count() == 5


def test_repeated_micro_batch_adds_no_rows(spark, odd, tmp_path):
    base, payloads = str(tmp_path), spark.read.parquet(f"{odd}/metric_payloads.parquet")
    counts = lambda: {r.table_name: r.row_count for r in ingest_streams.sink_counts(spark, base, TABLES, read_once).collect()}
    ingest_streams.take_payloads(payloads, 0, base)
    first = counts()
    ingest_streams.take_payloads(payloads, 0, base)
    assert counts() == first
    sent = {r.table_name: r.sent for r in ingest.payload_ingest_job(spark, odd).collect()}
    assert {n: first[n] for n in sent} == sent and first["quarantine"] > 0


def test_bodies_are_read_once(spark, odd):
    assert formatted(ingest.ingest_counts(spark, odd)).count("ReadSchema") == 1


@pytest.mark.parametrize("tables", ["odd", "sf01"])
def test_summary_equals_all_flows_at_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_rows_equal(rows_of_spark(reports.hourly_rollup_job(spark, folder)), rows_of_sql(folder, rollup.PERIODS_SQL), ordered=False)


def test_reports_from_the_summary_equal_those_from_flows(spark, odd, tmp_path):
    flows, base = reports.flows_of(spark, odd), str(tmp_path)
    late = F.coalesce(F.col("src_port") % 3 == 0, F.lit(True))
    for load, part in (("late", late), ("first", ~late), ("late", late)):  # in any order; one is run again
        rollup.add_load(spark, base, load, flows.where(part))
    for name, report in rollup.reports_of(rollup.summary(spark, base)).items():
        assert_rows_equal(rows_of_spark(report), rows_of_spark(getattr(reports, name)(spark, odd)))
