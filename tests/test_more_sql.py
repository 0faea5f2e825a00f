"""Decoding, digests, malformed payloads and stream copies agree with their SQL statements."""

import pytest

from flowlake.plans import ingest, runbook, streams
from tests.helpers import assert_rows_equal, rows_of_spark, rows_of_sql

CASES = [
    (ingest.split_malformed_payloads, ingest.SPLIT_MALFORMED_PAYLOADS_SQL, False),
    (ingest.decode_netflow_v5, ingest.DECODE_NETFLOW_V5_SQL, False),
    (ingest.datagram_ingest_job, ingest.DATAGRAM_INGEST_JOB_SQL, False),
    (runbook.threat_digest, runbook.THREAT_DIGEST_SQL, True),
    (runbook.posture_digest, runbook.POSTURE_DIGEST_SQL, True),
    (streams.stream_bronze_copy, streams.STREAM_BRONZE_COPY_SQL, False),
    (streams.ocsf_streaming_job, streams.OCSF_STREAMING_JOB_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_rows_equal(rows_of_spark(job(spark, tables_dir)), rows_of_sql(tables_dir, sql), ordered)


@pytest.mark.parametrize("job,sql", [(runbook.forecast_traffic, runbook.FORECAST_TRAFFIC_SQL),
                                     (runbook.forecast_by_protocol, runbook.FORECAST_BY_PROTOCOL_SQL)],
                         ids=["forecast_traffic", "forecast_by_protocol"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_forecast_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    got, want = rows_of_spark(job(spark, tables_dir)), rows_of_sql(tables_dir, sql)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_routing_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_rows_equal(rows_of_spark(ingest.route_metric_kinds(spark, tables_dir)),
                      rows_of_sql(tables_dir, ingest.ROUTE_METRIC_KINDS_SQL), ordered=False)
