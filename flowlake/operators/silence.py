"""Periods in which a device that normally sends telemetry fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def telemetry_gaps(arrivals: DataFrame, factor: float = 20, min_seconds: float = 300) -> DataFrame:
    """Gaps in ``arrivals`` (kind, device, at): from when to when, whole seconds and the usual interval.

    What is usual is the median interval that begins in the same UTC hour of
    day, as nights are quieter. A gap is longer than ``factor`` times that and
    than ``min_seconds``. The time from a device's last arrival to the latest of
    its kind is tested alike; such a gap is open and has NULL ``silent_until``.
    Arrivals without device or time don't count, repeated ones count once.

    Neighbours are found within a device's hours, then between the hours, so a
    busy device is many small tasks' work. Intervals add up to the history's length:
    a device has few different ones, which are counted before the median.
    """
    key = ["kind", "device"]
    seen = (arrivals.where((F.col("device") != "") & F.col("at").isNotNull())
            .select(*key, F.date_trunc("hour", "at").alias("period"), F.unix_micros("at").alias("at")).distinct())
    in_period = seen.withColumn("next", F.lead("at").over(Window.partitionBy(*key, "period").orderBy("at")))
    periods = (seen.groupBy(*key, "period").agg(F.min("at").alias("first"), F.max("at").alias("at"))
            .withColumn("next", F.lead("first").over(Window.partitionBy(*key).orderBy("period"))))
    intervals = in_period.where("next IS NOT NULL").select(*key, "at", "next").unionByName(
        periods.select(*key, "at", "next")).withColumn("hour", F.hour(F.timestamp_micros("at")))

    length = F.col("next") - F.col("at")
    usual = (intervals.where("next IS NOT NULL").groupBy(*key, "hour", length.alias("length")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*key, "hour").agg(F.percentile("length", 0.5, F.col("n")).alias("usual")))
    # One row for each kind of telemetry.
    latest = F.broadcast(arrivals.where("device <> ''").groupBy("kind").agg(F.unix_micros(F.max("at")).alias("latest")))
    silent = F.coalesce("next", "latest") - F.col("at")
    return (intervals.where(F.col("next").isNull() | (length > min_seconds * MICROS)).join(latest, "kind")
            .join(usual, [*key, "hour"])
            .where((silent > min_seconds * MICROS) & (silent > factor * F.col("usual")))
            .select(*key, F.timestamp_micros("at").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"),
                    F.floor(silent / MICROS).alias("silent_seconds"), (F.col("usual") / MICROS).alias("usual_seconds")))


TELEMETRY_GAPS_SQL = """
WITH arrivals AS (SELECT 'flows' AS kind, agent_host AS device, ingestion_time AS arrived FROM netflow_v9
                  UNION SELECT 'flows', agent_host, ingestion_time FROM branch_flows
                  UNION SELECT 'logs', source, ingestion_time FROM event_logs
                  UNION SELECT 'traps', agent_address, ingestion_time FROM snmp_traps),
seen AS (SELECT *, LEAD(arrived) OVER (PARTITION BY kind, device ORDER BY arrived) AS next, MAX(arrived) OVER (PARTITION BY kind) AS latest
         FROM arrivals WHERE device <> '' AND arrived IS NOT NULL),
usual AS (SELECT kind, device, hour(arrived) AS hour, quantile_cont(epoch_us(next) - epoch_us(arrived), 0.5) AS usual
          FROM seen WHERE next IS NOT NULL GROUP BY ALL),
silent AS (SELECT *, epoch_us(COALESCE(next, latest)) - epoch_us(arrived) AS length
           FROM seen JOIN usual USING (kind, device) WHERE usual.hour = hour(arrived))
SELECT kind, device, arrived AS silent_from, next AS silent_until, length // 1000000 AS silent_seconds, usual / 1e6 AS usual_seconds
FROM silent
WHERE length > 20 * usual AND length > 300000000
"""
