"""Silent devices, log patterns, interface load and the reach of intruders against SQL and plain Python."""

import collections
import datetime as dt

import pytest

from flowlake.operators import  patterns, silence, watched

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.fixture(params=["odd", "sf01"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_gaps_within_and_across_days_and_to_the_end(spark):
    """Made-up arrivals every ten seconds, with a silence inside a day, one over midnight and one that lasts."""
    times = [*range(0, 3600, 10), *range(5400, 7200, 10), *range(85_000, 86_400, 10), *range(88_000, 90_000, 10)]
    rows = [("logs", "a", at(s)) for s in times + times[:9]] + [("logs", "b", at(100_000)), ("logs", "", at(1)), ("logs", None, at(200_000)), ("logs", "a", None)]
    got = silence.telemetry_gaps(spark.createDataFrame(rows, "kind string, device string, at timestamp"))
    assert sorted((int(r.silent_from.timestamp() - START.timestamp()), r.silent_until is None, r.silent_seconds, r.usual_seconds) for r in got.collect()) == [
        (3590, False, 1810, 10.0), (7190, False, 77_810, 10.0), (86_390, False, 1610, 10.0), (89_990, True, 10_010, 10.0)]


def test_patterns_drop_numbers_and_repeats(spark):
    """Made-up messages, most of them in one hour of many."""
    rows = [("link  Gi0/1 down down", "a", 3, at(0)), ("link\tGi0/2 down", "b", 2, None), ("10.0.0.1 7", None, None, at(90_000)), ("", "a", 5, at(0)), (None, "a", 0, at(0))]
    rows += [("fan failed", "a", 4, at(7200 + i)) for i in range(20)] + [("fan failed", "a", 4, at(20_000))]
    frame = spark.createDataFrame(rows, "message string, source string, severity int, ingestion_time timestamp")
    got = {r.pattern: (r.messages, r.devices, r.worst_severity, r.burst_hours) for r in patterns.log_patterns(frame).collect()}
    assert got == {"link down": (2, 2, 2, 1), "": (2, 1, 5, 2), "fan failed": (21, 1, 4, 1)}
    assert patterns.log_patterns(frame.limit(0)).count() == 0


def plain_spread(connections, suspects):
    """Earliest times by trying every connection until nothing changes, fewest hops level by level."""
    own = {s: min(t for a, _, t in connections if a == s) for s in suspects if any(a == s for a, _, _ in connections)}
    time, hops, level = dict(own), dict.fromkeys(own, 0), 0
    while True:
        level += 1
        new = dict(time)
        for a, b, t in connections:
            if a in time and time[a] <= t and b not in own and t < new.get(b, dt.datetime.max.replace(tzinfo=t.tzinfo)):
                new[b] = t
                hops.setdefault(b, level)
        if new == time:
            break
        time = new
    sources = collections.defaultdict(set)
    for a, b, t in connections:
        if a in time and b not in own and time[a] <= t == time.get(b):
            sources[b].add(a)
    return {ip: (time[ip], hops[ip], min(sources[ip]) if ip in sources else None) for ip in time}


def test_threats_by_period_and_network(spark):
    """Made-up list and flows: overlapping periods, a wide and a narrow network, both ends inside, a host without a name."""
    listed = [("198.18.5.0/24", at(0), at(100)), ("198.18.5.0/24", at(50), at(90_000)), ("198.18.5.7/32", at(0), at(10)), ("0.0.0.0/0", at(5), at(6)),
              ("nonsense", at(0), at(9)), ("198.18.6.0/24", None, at(9)), ("198.18.6.0/24", at(9), at(9)), (None, at(0), at(9))]
    flows = [("198.18.5.7", "a", 1, at(0)), ("a", "198.18.5.7", None, at(10)), ("198.18.5.7", "198.18.5.8", 4, at(89_999)), ("198.18.5.8", None, 8, at(60)),
             ("198.18.5.9", "198.18.5.9", 16, at(60)), ("198.18.5.9", "b", 1, at(90_000)), ("198.18.6.1", "c", 1, at(7)), ("198.18.5.9", "d", 1, None), ("9.9.9.9", "e", 2, at(5))]
    frame = spark.createDataFrame(flows, "src_ip string, dst_ip string, in_bytes bigint, ingestion_time timestamp")
    periods = spark.createDataFrame(listed, "network string, listed_from timestamp, listed_until timestamp")
    got = {(r.network, r.host): (r.flow_count, r.total_bytes) for r in watched.threat_matches(frame, periods).collect()}
    assert got == {("198.18.5.0/24", "a"): (2, 1), ("198.18.5.7/32", "a"): (1, 1), ("198.18.5.0/24", "198.18.5.8"): (1, 4), ("198.18.5.0/24", "198.18.5.7"): (1, 4),
                   ("198.18.5.0/24", None): (1, 8), ("198.18.5.0/24", "198.18.5.9"): (1, 16), ("0.0.0.0/0", "e"): (1, 2)}
    assert watched.threat_matches(frame, periods.limit(0)).count() == 0


def test_named_addresses(spark):
    """Made-up messages with addresses and texts that only look like some."""
    rows = [("from 10.0.0.1. to 10.0.0.1:22 (8.8.8.8)",), ("v1.2.3.4.5 300.1.1.1 01.2.3.4 1..2.3.4 1.2.3",), ("",)]
    found = spark.createDataFrame(rows, "message string").select(watched.named_addresses("message").alias("ips")).collect()
    assert [r.ips for r in found] == [["10.0.0.1", "8.8.8.8"], [], []]


def test_gaps_are_sought_within_hours(spark):
    """A busy device's day is too much for one task."""
    arrivals = spark.createDataFrame([], "kind string, device string, at timestamp")
    plan = silence.telemetry_gaps(arrivals)._jdf.queryExecution().analyzed().toString()
    assert "Window" in plan and "date_trunc(hour" in plan and "as date" not in plan and "to_date" not in plan
