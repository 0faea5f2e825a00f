"""Port-scan alerts: the right hours, once each, also across restarts and for late flows."""

import datetime as dt

import pytest

from flowlake import schemas
from flowlake.plans import streams
from flowlake.streaming import alerts
from tests.helpers import rows_of_spark, rows_of_sql

START = dt.datetime(2026, 4, 1, 10, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["odd", "sf01"])
def test_alerts_are_the_hours_with_many_ports(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = rows_of_spark(streams.stream_scan_alerts(spark, folder))
    want = rows_of_sql(folder, streams.SCAN_ALERTS_SQL)
    assert sorted(r[:2] for r in got) == sorted(want) and want
    assert min(r[2] for r in got) > 20


def test_restarts_and_late_flows(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "alerts", "checkpoint"))

    def land(*rows):
        """Made-up flows of one file: (source, port, minutes after the start)."""
        flows = spark.createDataFrame([(s, p, None if m is None else START + dt.timedelta(minutes=m)) for s, p, m in rows],
                                      "src_ip string, dst_port int, ingestion_time timestamp")
        missing = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.FLOWS.fields if f.name not in flows.columns]
        flows.selectExpr("*", *missing).select(*schemas.FLOWS.names).coalesce(1).write.mode("append").parquet(landing)

    def alerted():
        alerts.stream_scan_alerts(spark, [landing], target, checkpoint, threshold=3, lateness="2 hours", max_files=1).awaitTermination()
        return sorted((r.src_ip, r.hour.replace(tzinfo=dt.timezone.utc), r.unique_dst_ports)
                      for r in spark.read.schema(alerts.ALERTS).parquet(target).collect())

    land(("a", 1, 0), ("a", 2, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 0), (None, 9, 0), ("a", None, 0), ("a", 9, None))
    assert alerted() == []
    land(("a", 4, 59), ("b", 2, 59), ("b", 3, 60), ("b", 4, 61))
    first = [("a", START, 4)]
    assert alerted() == first
    assert alerted() == first  # nothing new
    land(("a", 5, 5), ("a", 6, 6), ("c", 1, 150))  # an alert is raised once
    assert alerted() == first
    land(("b", 8, 30), ("b", 9, 31))  # late, yet within two hours of the latest
    assert alerted() == [*first, ("b", START, 4)]
    land(("d", 1, 600))
    alerted()
    land(*(("e", p, 0) for p in range(9)))  # far too late
    assert alerted() == [*first, ("b", START, 4)]


def test_hours_are_counted_without_python(spark, tmp_path):
    """There are millions of sources and hours, too many for a Python call each."""
    spark.createDataFrame([], schemas.FLOWS).write.parquet(str(tmp_path / "flows"))
    stream = alerts.scan_alerts(alerts.read_flow_stream(spark, str(tmp_path / "flows")))
    plan = stream._jdf.queryExecution().logical().toString()
    assert "Aggregate" in plan and "InPandas" not in plan


def test_a_repeated_batch_adds_no_alert(spark, tmp_path):
    target = str(tmp_path / "alerts")
    found = spark.createDataFrame([("a", START, 4), ("b", START, 5)], alerts.ALERTS)
    found.where("src_ip = 'a'").write.parquet(target)  # all that a failed attempt wrote
    for _ in range(2):
        alerts.add_alerts(found, target)
        assert sorted((r.src_ip, r.unique_dst_ports) for r in spark.read.parquet(target).collect()) == [("a", 4), ("b", 5)]
