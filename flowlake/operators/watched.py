"""Traffic of addresses and networks that are of interest at certain times only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000
_NUMBER = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Four decimal numbers from 0 to 255 without leading zeros.
IPV4 = rf"^{_NUMBER}(?:\.{_NUMBER}){{3}}$"


def address_number(ip: Column) -> Column:
    """An IPv4 address as a number, NULL for any other text."""
    return F.when(ip.rlike(IPV4), F.aggregate(F.split(ip, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.cast("bigint")))


def days_apart(periods: DataFrame, *by: str) -> DataFrame:
    """``periods`` (since, until, in microseconds) cut at midnight, those that touch or overlap joined: (by, day, since, until).

    So a time lies in at most one period of a key, and a key's days are work
    for different tasks. A period includes its start and not its end.
    """
    day = F.explode(F.sequence(F.floor(F.col("since") / DAY), F.floor((F.col("until") - 1) / DAY)))
    cut = (periods.where("since < until").select(*by, "since", "until", day.alias("day"))
           .groupBy(*by, "day", F.greatest("since", F.col("day") * DAY).alias("since"))
           .agg(F.max(F.least("until", (F.col("day") + 1) * DAY)).alias("until")))
    order = Window.partitionBy(*by, "day").orderBy("since")
    latest = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (cut.withColumn("begins", F.when(F.col("since") <= latest, 0).otherwise(1))
            .withColumn("number", F.sum("begins").over(order))
            .groupBy(*by, "day", "number").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("number"))


def timed_ends(flows: DataFrame, ends: Column) -> DataFrame:
    """Each flow once for every struct in ``ends``, with its arrival in microseconds and day."""
    at = F.unix_micros("ingestion_time")
    return (flows.where("ingestion_time IS NOT NULL")
            .select("ingestion_time", "in_bytes", at.alias("at"), F.floor(at / DAY).alias("day"), F.explode(ends).alias("end"))
            .select("*", "end.*").drop("end"))


def threat_matches(flows: DataFrame, listed: DataFrame) -> DataFrame:
    """Hosts in contact with ``listed`` networks (network, listed_from, listed_until): flows, bytes, first and last arrival.

    A flow matches a network like ``198.18.5.0/24`` if one of its ends lies in
    it while it is listed; the host is the flow's other end, NULL included.
    With both ends in the network both are hosts. A flow counts for every
    matching network, but once for each however many periods cover it. Rows of
    ``listed`` without a valid network, start or end match nothing.

    Flows meet the list by network and day. Only the list's prefix lengths, 33
    at most, come to the driver; a flow is looked up once for each.
    """
    parts = F.split("network", "/")
    length = F.try_element_at(parts, F.lit(2)).try_cast("int")
    width = F.pow(F.lit(2.0), 32 - F.col("length")).cast("bigint")
    base = F.col("address") - F.pmod(F.col("address"), width)
    nets = (listed.select(address_number(parts[0]).alias("address"), length.alias("length"),
                          F.unix_micros("listed_from").alias("since"), F.unix_micros("listed_until").alias("until"))
            .where("address IS NOT NULL AND length BETWEEN 0 AND 32").select(base.alias("base"), "length", "since", "until"))
    lengths = sorted(r.length for r in nets.select("length").distinct().collect())

    def looked_up(end: str, other: str) -> list[Column]:
        number = address_number(F.col(end))
        return [F.struct((number - F.pmod(number, F.lit(2 ** (32 - n)))).alias("base"), F.lit(n).alias("length"), F.col(other).alias("host"))
                for n in lengths]

    # A flow from an address to itself has one other end.
    ends = F.array_distinct(F.array(*looked_up("src_ip", "dst_ip"), *looked_up("dst_ip", "src_ip"))) if lengths else F.expr(
        "CAST(array() AS array<struct<base: bigint, length: int, host: string>>)")
    text = F.concat_ws(".", *[F.pmod(F.shiftright("base", s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    return (timed_ends(flows, ends).where("base IS NOT NULL").join(days_apart(nets, "base", "length"), ["base", "length", "day"])
            .where("at >= since AND at < until")
            .groupBy("base", "length", "host").agg(
                F.count(F.lit(1)).alias("flow_count"), F.sum("in_bytes").alias("total_bytes"),
                F.min("ingestion_time").alias("first_seen"), F.max("ingestion_time").alias("last_seen"))
            .select(F.concat(text, F.lit("/"), F.col("length").cast("string")).alias("network"), "host", "flow_count",
                    "total_bytes", "first_seen", "last_seen"))


def named_addresses(message: str) -> Column:
    """The IPv4 addresses that a message names, each once; runs like ``1.2.3.4.5`` are none."""
    runs = F.regexp_extract_all(message, F.lit("[0-9.]+"), F.lit(0))
    return F.array_distinct(F.filter(F.transform(runs, lambda r: F.btrim(r, F.lit("."))), lambda r: r.rlike(IPV4)))


def logged_address_traffic(logs: DataFrame, flows: DataFrame, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per address that log messages name: mentions, devices, and its flows at most ``window`` from any mention.

    A flow counts once however many mentions are near. Addresses without flows
    have zeros. Messages and flows without an arrival time are left out.

    Mentions within twice the window of each other cover all the time between
    them, so they fold into one period before they meet at their address.
    """
    reach = window // dt.timedelta(microseconds=1)
    mentions = (logs.where("ingestion_time IS NOT NULL AND message IS NOT NULL")
                .select(F.explode(named_addresses("message")).alias("ip"), F.col("source").alias("device"), "ingestion_time",
                        F.floor(F.unix_micros("ingestion_time") / max(2 * reach, 1)).alias("span")))
    folded = mentions.groupBy("ip", "span", "device").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingestion_time").alias("first"), F.max("ingestion_time").alias("last"))
    named = folded.groupBy("ip").agg(F.sum("n").alias("mentions"), F.count_distinct("device").alias("devices"),
                                     F.min("first").alias("first_named"), F.max("last").alias("last_named"))
    periods = folded.groupBy("ip", "span").agg((F.unix_micros(F.min("first")) - reach).alias("since"),
                                               (F.unix_micros(F.max("last")) + reach + 1).alias("until"))
    end = lambda ip, sent, received: F.struct(F.col(ip).alias("ip"), F.lit(sent).alias("sent"), F.lit(received).alias("received"))
    ends = F.when(F.col("src_ip") == F.col("dst_ip"), F.array(end("src_ip", 1, 1))).otherwise(
        F.array(end("src_ip", 1, 0), end("dst_ip", 0, 1)))
    near = (timed_ends(flows, ends).where("ip IS NOT NULL").join(days_apart(periods, "ip"), ["ip", "day"])
            .where("at >= since AND at < until")
            .groupBy("ip").agg(F.count(F.lit(1)).alias("flow_count"), F.sum(F.col("in_bytes") * F.col("sent")).alias("sent_bytes"),
                               F.sum(F.col("in_bytes") * F.col("received")).alias("received_bytes")))
    return named.join(near, "ip", "left").fillna(0, ["flow_count", "sent_bytes", "received_bytes"])


LOGGED_ADDRESS_TRAFFIC_SQL = r"""
WITH runs AS (SELECT rowid AS row, source, ingestion_time, unnest(list_distinct(list_transform(
                regexp_extract_all(message, '[0-9.]+'), lambda r: trim(r, '.')))) AS ip
              FROM (SELECT row_number() OVER () AS rowid, * FROM event_logs WHERE ingestion_time IS NOT NULL)),
mentions AS (SELECT * FROM runs WHERE regexp_full_match(ip, '(0|[1-9][0-9]{0,2})([.](0|[1-9][0-9]{0,2})){3}')
             AND list_max(list_transform(string_split(ip, '.'), lambda p: CAST(p AS INTEGER))) <= 255),
flows AS (SELECT row_number() OVER () AS flow, src_ip, dst_ip, in_bytes, ingestion_time AS arrived
          FROM (SELECT * FROM netflow_v9 UNION ALL BY NAME SELECT * FROM branch_flows)),
ends AS (SELECT flow, src_ip AS ip, in_bytes, arrived FROM flows UNION SELECT flow, dst_ip, in_bytes, arrived FROM flows),
near AS (SELECT DISTINCT flow, ip FROM ends JOIN mentions USING (ip)
         WHERE arrived BETWEEN ingestion_time - INTERVAL 1 HOUR AND ingestion_time + INTERVAL 1 HOUR),
sums AS (SELECT ip, COUNT(*) AS flow_count, SUM(CASE WHEN src_ip = ip THEN in_bytes END) AS sent,
                SUM(CASE WHEN dst_ip = ip THEN in_bytes END) AS received
         FROM near JOIN flows USING (flow) GROUP BY ip)
SELECT ip, COUNT(*) AS mentions, COUNT(DISTINCT source) AS devices, MIN(ingestion_time) AS first_named,
       MAX(ingestion_time) AS last_named, COALESCE(ANY_VALUE(flow_count), 0) AS flow_count,
       CAST(COALESCE(ANY_VALUE(sent), 0) AS BIGINT) AS sent_bytes, CAST(COALESCE(ANY_VALUE(received), 0) AS BIGINT) AS received_bytes
FROM mentions LEFT JOIN sums USING (ip)
GROUP BY ip
"""
